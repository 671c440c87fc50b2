"""Cursor pagination for a post's comments, where each page holds the cursor of the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    when,
)

from threadlake.operators.chains import traverse_chains
from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import first_per_key
from threadlake.plans.ingest.ledger import get_pending_ids
from threadlake.plans.ingest.responses import (
    ARRIVAL_ORDER,
    REQUEST_KEY_COLUMNS,
    validate_responses,
    parse_page_comments,
    request_key,
)
from threadlake.runtime.scratch import materialize


def validate_pages(
    responses: DataFrame, post_ids: DataFrame | None = None
) -> DataFrame:
    """Validate comment responses and replace each body with its comment count (``offered``)."""
    validated = validate_responses(
        responses.filter(col("kind") == "comments"), post_ids
    )
    return validated.withColumn("offered", size(parse_page_comments(col("body")))).drop(
        "body", "post_key"
    )


def deduplicate_pages(validated: DataFrame) -> DataFrame:
    """Keep one page per post and cursor, preferring valid pages and then the earliest."""
    is_page = (col("kind") == "comments") & ~col("reason").eqNullSafe("not_object")
    is_invalid = isnotnull("reason")
    return first_per_key(
        validated.filter(is_page),
        ["post_id", "page_cursor"],
        is_invalid,
        *ARRIVAL_ORDER,
    )


def get_reachable_pages(validated: DataFrame) -> DataFrame:
    """Return the deduplicated pages reachable in each post's cursor chain, with ``page_no`` from 1.

    Traversal stops at the last page, after an invalid page, or when the next page is missing or
    already visited.
    """
    reachable_pages = traverse_chains(
        deduplicate_pages(validated), "post_id", "page_cursor", "next_cursor"
    )
    return reachable_pages.withColumnRenamed("step", "page_no")


def get_pagination_status(
    posts: DataFrame, validated: DataFrame, **aggregations: Column
) -> DataFrame:
    """Return each post's pagination status, with any ``aggregations`` over its reachable pages.

    ``status`` is ``complete``, ``broken``, ``cycle`` or ``waiting``. ``last_cursor`` is the cursor
    of the last reachable page, and ``open_cursor`` is that page's next cursor.
    """
    reachable_pages = materialize(get_reachable_pages(validated))
    chain_summaries = reachable_pages.groupBy("post_id").agg(
        count("*").alias("pages"),
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        max_by("has_more", "page_no").alias("_has_more"),
        max_by("page_cursor", "page_no").alias("last_cursor"),
        max_by("next_cursor", "page_no").alias("open_cursor"),
    )
    visited = reachable_pages.select(
        "post_id", col("page_cursor").alias("open_cursor"), "page_no"
    )
    status = (
        when(~col("_has_more"), "complete")
        .when(col("_has_more") & isnull("open_cursor"), "broken")
        .when(isnotnull("page_no"), "cycle")
        .otherwise("waiting")
    )
    return (
        posts.join(
            chain_summaries.join(visited, ["post_id", "open_cursor"], "left"),
            "post_id",
            "left",
        )
        .fillna(0, ["pages", *aggregations])
        .select(
            "post_id",
            status.alias("status"),
            "pages",
            *aggregations,
            "open_cursor",
            "last_cursor",
        )
    )


def build_pending_requests(
    ledger: DataFrame, responses: DataFrame, base_url: str = ""
) -> DataFrame:
    """Build the next request for each pending post or comment fetch, with its prior attempt count.

    Cyclic cursor chains are skipped, since no further request would complete them.
    """
    validated = materialize(validate_responses(responses).drop("body"))
    fetched_post_ids = (
        validated.dropna(subset=["post_key"]).select("post_id").distinct()
    )
    post_requests = get_pending_ids(ledger, "post_fetched").join(
        fetched_post_ids, "post_id", "left_anti"
    )

    posts_pending_comments = get_pending_ids(ledger, "comment_fetched")
    # An invalid page has no next cursor, so retry that page.
    cursor = coalesce("open_cursor", "last_cursor")
    page_requests = (
        get_pagination_status(
            posts_pending_comments,
            lookup_join(validated, posts_pending_comments, "post_id"),
        )
        .filter(col("status").isin("waiting", "broken"))
        .select(lit("comments").alias("kind"), "post_id", cursor.alias("page_cursor"))
    )

    pending_requests = page_requests.unionByName(
        post_requests.withColumn("kind", lit("post")), allowMissingColumns=True
    )
    path_suffix = (
        when(col("kind") == "post", "")
        .when(isnull("page_cursor"), "/comments")
        .otherwise(concat(lit("/comments/?cursor="), "page_cursor"))
    )
    path = concat(lit(f"{base_url}posts/"), "post_id", path_suffix)
    attempts = validated.groupBy(request_key()).agg(
        count_distinct("response_id").alias("attempts")
    )
    return (
        pending_requests.select(*REQUEST_KEY_COLUMNS, path.alias("path"), request_key())
        .join(attempts, "_request", "left")
        .drop("_request")
        .fillna({"attempts": 0})
    )
