"""Parse and validate raw API responses for ingest."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from threadlake import schemas
from threadlake.functions.binding import let
from threadlake.functions.json import JsonValue, is_json_object, parse, top_level_keys
from threadlake.operators.joins import is_broadcastable, bloom_prefilter, lookup_join
from threadlake.operators.keyed import first_per_key
from threadlake.operators.parsing import compute_once, repartition_if_needed

ARRIVAL_ORDER = ("fetch_at", "response_id")
REQUEST_KEY_COLUMNS = ("kind", "post_id", "page_cursor")

_ENVELOPE_SCHEMA = {
    "post": {"id": "string"},
    "id": "string",
    "has_more": "string",
    "next_cursor": "string",
}


def validate_responses(
    responses: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Add validation and pagination columns, so that downstream steps need not parse the body.

    * ``reason``: null if valid, otherwise ``not_object``, ``no_post_id`` or ``no_cursor``;
    * ``post_key``: for a valid post, ``post.id``, or ``id`` if the body has no ``post`` key;
    * ``has_more``: for a page, whether it reports more pages;
    * ``next_cursor``: the cursor of the next page, if ``has_more`` is set.

    ``only`` holds distinct ``post_id`` values to filter by. If small enough to broadcast, it is
    joined first to avoid parsing other responses. Otherwise it is joined last, so that callers
    that drop the body do not shuffle it, and a Bloom filter avoids the unnecessary parsing.
    """
    if only is None:
        return _with_validation_columns(repartition_if_needed(responses))
    if is_broadcastable(only):
        return _with_validation_columns(
            lookup_join(repartition_if_needed(responses), only, "post_id")
        )
    return lookup_join(
        _with_validation_columns(
            bloom_prefilter(repartition_if_needed(responses), only, "post_id")
        ),
        only,
        "post_id",
    )


def get_first_valid_responses(validated: DataFrame) -> DataFrame:
    """Return the earliest valid post response for each requested ID."""
    valid = validated.dropna(subset=["post_key"]).select(
        "post_id", "post_key", *ARRIVAL_ORDER
    )
    return first_per_key(valid, ["post_id"], *ARRIVAL_ORDER)


def parse_page_comments(body: Column, *keys: str) -> Column:
    """Parse a page's top-level comments, keeping those with a truthy ``id``.

    Each element is a struct of its ``position`` on the page, raw ``text`` and ``parsed`` keys.
    """
    fields = schemas.select_fields(schemas.COMMENT, ("id", *keys))
    page = parse(body, {"comments": "array<string>"})
    comments = let(page, lambda parsed: JsonValue(body, parsed)["comments"].objects())
    return F.filter(
        transform(
            comments, lambda item: item.withField("parsed", parse(item["text"], fields))
        ),
        lambda item: JsonValue(item["text"], item["parsed"])["id"].truthy(),
    )


def explode_page_comments(pages: DataFrame, *keys: str) -> DataFrame:
    """Explode pages into one raw row per top-level comment, with its position and extra keys."""
    keys = ("post_id", *keys)
    comment = JsonValue(col("text"), col("parsed"))
    return pages.select(
        *ARRIVAL_ORDER, inline(parse_page_comments(col("body"), *keys))
    ).select(
        comment["id"].parsed.alias("comment_id"),
        *(comment[key].read(schemas.COMMENT[key]).alias(key) for key in keys),
        *ARRIVAL_ORDER,
        "position",
        col("text").alias("raw_data"),
    )


def filter_parseable(responses: DataFrame, kind: str) -> DataFrame:
    """Return responses of one kind whose body is a JSON object, regardless of ledger status."""
    filtered = repartition_if_needed(responses.filter(col("kind") == kind))
    flagged = compute_once(filtered, "_is_object", is_json_object(col("body")))
    return flagged.filter("_is_object").drop("_is_object")


def with_bodies(selected: DataFrame, responses: DataFrame) -> DataFrame:
    """Join bodies onto the distinct ``selected`` responses, deduplicating repeated deliveries."""
    bodies = lookup_join(
        responses.select("response_id", "body"), selected, "response_id"
    )
    return bodies.dropDuplicates(["response_id"])


def request_key() -> Column:
    """Build a null-safe join key for a request, so that null cursors match each other."""
    return array(*REQUEST_KEY_COLUMNS).alias("_request")


def get_invalid_responses(validated: DataFrame) -> DataFrame:
    """Return distinct invalid responses, flagged ``repaired`` if another attempt was valid."""
    valid_requests = validated.filter(isnull("reason")).select(request_key()).distinct()
    invalid = validated.dropna(subset=["reason"]).select(
        "response_id", *REQUEST_KEY_COLUMNS, "fetch_at", "reason"
    )
    joined = lookup_join(
        invalid.distinct().select("*", request_key()),
        valid_requests.withColumn("repaired", lit(True)),
        "_request",
        "left",
    )
    return joined.drop("_request").fillna({"repaired": False})


def _with_validation_columns(responses: DataFrame) -> DataFrame:
    envelope, extracted_fields, reason = _validation_expressions()
    parsed = compute_once(
        compute_once(responses, "_envelope", envelope), "_findings", extracted_fields
    )
    return parsed.select(*responses.columns, reason.alias("reason"), "_findings.*")


@cache
def _validation_expressions() -> tuple[Column, Column, Column]:
    """Build the parsed ``_envelope``, extracted ``_findings`` and rejection reason expressions."""
    text = col("body")
    is_post = col("kind") == "post"
    body = JsonValue(text, col("_envelope"))
    nested_id = body["post"]["id"]
    cursor = body["next_cursor"]
    use_top_level_id = body["id"].truthy() & ~array_contains(
        top_level_keys(text), "post"
    )
    post_key = when(nested_id.truthy(), nested_id.parsed).when(
        use_top_level_id, body["id"].parsed
    )
    has_more = ~is_post & body["has_more"].truthy()
    extracted_fields = struct(
        when(is_post, post_key).alias("post_key"),
        has_more.alias("has_more"),
        when(has_more & cursor.truthy(), cursor.parsed).alias("next_cursor"),
    )
    reason = (
        when(body.parsed.isNull(), "not_object")
        .when(is_post & isnull("_findings.post_key"), "no_post_id")
        .when(col("_findings.has_more") & isnull("_findings.next_cursor"), "no_cursor")
    )
    return (
        when(is_json_object(text), parse(text, _ENVELOPE_SCHEMA)),
        extracted_fields,
        reason,
    )
