"""Expand raw JSON rows into one row per post or comment, without applying filter rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, size, struct, when

from threadlake import schemas
from threadlake.functions.flags import parse_text_flag
from threadlake.functions.json import JsonValue, members, parse
from threadlake.functions.time import to_instant
from threadlake.functions.trees import TreeReader
from threadlake.operators.discovery import (
    infer_column_types,
    extract_typed_column,
    alias_columns,
)
from threadlake.operators.parsing import compute_once, repartition_if_needed
from threadlake.plans.prepare.rules import COMMUNITY_KEY, MAX_DEPTH
from threadlake.runtime.scratch import materialize

_NODE_COLUMNS = (
    "root_id",
    "root_post_id",
    "path",
    "level",
    "enclosing_id",
    "json",
    "parsed",
)


def expand_posts(
    raw_posts: DataFrame,
    *keys: str,
    community_key: str = COMMUNITY_KEY,
    also: Sequence[Column | str] = (),
) -> DataFrame:
    """Return ``fetch_at``, ``id`` and the given keys for each response that contains a post.

    Only these keys are parsed; use dot notation such as ``author.id`` for nested fields.
    Requesting ``is_deleted`` adds the boolean ``flagged``, and ``created_at`` adds the timestamp
    ``created``. ``also`` lists extra columns, which can reference the raw row and the post's JSON
    string, ``json``.
    """
    response, post_json, value_columns = _post_expressions(
        frozenset(keys), community_key
    )
    return (
        compute_once(repartition_if_needed(raw_posts), "_response", response)
        .filter(isnotnull("_response.post"))
        .withColumn("json", post_json if also else lit(None))
        .select("fetch_at", *value_columns, *also)
        .withColumnRenamed(community_key, "community")
    )


def expand_comments(
    raw_comments: DataFrame,
    *keys: str,
    max_depth: int | None = MAX_DEPTH,
    also: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per comment and reply, with its tree position, ``id`` and the given keys.

    The position is ``root_id``, ``path`` and ``level``. Replies inherit only ``fetch_at`` from the
    raw row. Keys work as in ``expand_posts``. ``also`` lists extra columns, which can reference
    the comment's JSON string ``json``, its reply count ``replies``, ``enclosing_id`` and the raw
    row's ``root_post_id``. ``max_depth=None`` disables the depth limit.
    """
    reader, reply_count, value_columns = _comment_expressions(
        frozenset(keys), max_depth
    )
    return (
        reader.read(repartition_if_needed(raw_comments).drop(*_NODE_COLUMNS))
        .withColumnsRenamed({"comment_id": "root_id", "post_id": "root_post_id"})
        .withColumn("replies", reply_count if also else lit(None))
        .select("root_id", "path", "level", "fetch_at", *value_columns, *also)
    )


def flatten_reply_trees(
    raw_comments: DataFrame, max_depth: int | None = 10
) -> DataFrame:
    """Return one row per comment down to ``max_depth``, without filtering or deduplication."""
    keys = ("post_id", "parent_id", "author_id", "created_at", "content", "collapsed")
    return expand_comments(raw_comments, *keys, max_depth=max_depth).drop("created")


def wide_posts(raw_posts: DataFrame) -> DataFrame:
    """Return all posts, with a typed column for each top-level key found in any post."""
    return _expand_keys_to_columns(expand_posts(raw_posts, also=["json"]), "fetch_at")


def wide_comments(raw_comments: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Return all comments and replies, with a typed column for each top-level key found.

    ``replies`` holds the reply count, except with ``max_depth=0``, where it remains the list.
    Top-level comments also keep any raw table columns beyond the standard four.
    """
    raw_df, passthrough_columns = with_extra_columns(raw_comments)
    count_columns = [] if max_depth == 0 else ["replies"]
    nodes = expand_comments(
        raw_df, max_depth=max_depth, also=["json", *count_columns, *passthrough_columns]
    )
    return _expand_keys_to_columns(
        nodes, "root_id", "path", "level", "fetch_at", *count_columns
    )


def with_extra_columns(raw_comments: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Pack any extra raw columns into a ``raw_extra`` struct.

    Return the DataFrame and the columns to pass as ``also`` to preserve them during expansion.
    They describe the raw row, so they apply only to its top-level comment and not to replies.
    """
    extra_names = [
        name for name in raw_comments.columns if name not in schemas.RAW_COMMENTS
    ]
    if not extra_names:
        return raw_comments, []
    extra_struct = struct(
        *(struct("*")[name].alias(name) for name in extra_names)
    ).alias("raw_extra")
    passthrough_column = when(col("level") == 0, col("raw_extra")).alias("raw_extra")
    return raw_comments.select(*schemas.RAW_COMMENTS, extra_struct), [
        passthrough_column
    ]


def extra_columns(expanded_df: DataFrame) -> dict[str, Column]:
    """Return the extra raw columns stored in ``raw_extra``, keyed by name."""
    names = (
        expanded_df.schema["raw_extra"].dataType.names
        if "raw_extra" in expanded_df.columns
        else []
    )
    return {name: col("raw_extra")[name] for name in names}


def _expand_keys_to_columns(df: DataFrame, *fixed_columns: str) -> DataFrame:
    json_members = members(col("json"))
    if "replies" in fixed_columns:
        json_members = F.filter(json_members, lambda member: member["key"] != "replies")
    members_df = materialize(df.withColumn("members", json_members).drop("json", "id"))
    key_types = infer_column_types(members_df, "members")
    columns = {
        key: extract_typed_column("members", key, dtype)
        for key, dtype in key_types.items()
    }
    return members_df.select(
        *fixed_columns,
        *alias_columns(columns, fixed_columns, then=extra_columns(members_df)),
    )


# Cached because building these takes thousands of JVM calls, and streams need them every batch.
@cache
def _post_expressions(
    keys: frozenset[str], community_key: str
) -> tuple[Column, Column, list[Column]]:
    selected_fields = schemas.select_fields(schemas.POST, ("id", *keys))
    raw_json = col("raw_data")
    fields = {
        community_key if key == "community" else key: dtype
        for key, dtype in selected_fields.items()
    }
    post = JsonValue(raw_json, col("_response"))["post"]
    post_json = parse(raw_json, {"post": "string"})["post"]
    return parse(raw_json, {"post": fields}), post_json, _typed_columns(post, fields)


@cache
def _comment_expressions(
    keys: frozenset[str], max_depth: int | None
) -> tuple[TreeReader, Column, list[Column]]:
    fields = schemas.select_fields(schemas.COMMENT, ("id", *keys))
    node = JsonValue(col("json"), col("parsed"))
    reader = TreeReader("raw_data", fields, "replies", max_depth)
    return reader, size(node["replies"].objects()), _typed_columns(node, fields)


def _typed_columns(value: JsonValue, fields: schemas.Fields) -> list[Column]:
    columns = [value[key].read(dtype).alias(key) for key, dtype in fields.items()]
    if "is_deleted" in fields:
        columns.append(parse_text_flag(value["is_deleted"].parsed).alias("flagged"))
    if "created_at" in fields:
        columns.append(to_instant(value["created_at"].parsed).alias("created"))
    return columns
