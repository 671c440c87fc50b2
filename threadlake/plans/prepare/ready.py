"""Define the source rows and output columns of the five ready tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    exists,
    split,
    struct,
    transform,
    when,
)

from threadlake import schemas
from threadlake.functions.binding import let
from threadlake.functions.json import members, object_at, top_level_keys
from threadlake.operators.discovery import (
    infer_column_types,
    extract_typed_column,
    alias_columns,
)
from threadlake.operators.keyed import union_by_name
from threadlake.plans.prepare.payloads import (
    expand_comments,
    expand_posts,
    extra_columns,
    with_extra_columns,
)
from threadlake.plans.prepare.rules import Rules
from threadlake.plans.prepare.screening import FilterResult, get_latest_snapshots
from threadlake.runtime.session import run_concurrently

# Maps each ready table to its raw source table.
SOURCE_TABLES = {
    "posts": "posts",
    "post_authors": "posts",
    "post_communities": "posts",
    "comments": "comments",
    "comment_authors": "comments",
}

# Columns that follow ``id`` and ``fetch_at`` in the fixed-schema tables.
_VOTE_COLUMNS = ("upvotes", "downvotes")
POST_VALUE_COLUMNS = (
    "author_id",
    "created_at",
    "title",
    "content",
    "url",
    *_VOTE_COLUMNS,
    "comment_count",
)
COMMENT_VALUE_COLUMNS = (
    "post_id",
    "parent_id",
    "author_id",
    "created_at",
    "content",
    *_VOTE_COLUMNS,
)
EMBEDDED_COMMUNITY_KEYS = ("id", "name", "display_name")


def author_columns() -> list[Column]:
    """Return ``fetch_at`` and the twelve known fields of the embedded author, in snake case."""
    aliases = {key: re.sub("([A-Z])", r"_\1", key).lower() for key in schemas.AUTHOR}
    return [
        col("fetch_at"),
        *(col("author")[key].alias(name) for key, name in aliases.items()),
    ]


def embedded_community_columns() -> list[Column]:
    """Return the ID and name columns of a post's embedded community snapshot."""
    return [
        col("community")[key].alias(f"community_{key}")
        for key in EMBEDDED_COMMUNITY_KEYS
    ]


def post_columns() -> list[Column]:
    """Return the known post fields as flattened columns."""
    return [
        *map(col, ("id", "fetch_at", *POST_VALUE_COLUMNS)),
        *embedded_community_columns(),
    ]


def build_posts_table(posts: FilterResult) -> DataFrame:
    """Return the retained posts with a fixed schema."""
    return posts.retained.select(*post_columns())


def build_comments_table(comments: FilterResult) -> DataFrame:
    """Return the retained comments with a fixed schema."""
    return comments.retained.select("id", "fetch_at", *COMMENT_VALUE_COLUMNS)


def build_authors_table(filter_result: FilterResult) -> DataFrame:
    """Return the latest snapshot of each non-deleted author of the given posts or comments."""
    return filter_result.retained_authors.select(*author_columns())


def build_communities_table(posts: FilterResult) -> DataFrame:
    """Return each community's latest snapshot from the retained posts, with a fixed schema."""
    value_columns = (f"community.{key}" for key in schemas.COMMUNITY if key != "id")
    return get_latest_snapshots(posts.retained, "community").select(
        "community.id", "fetch_at", *value_columns
    )


def expand_whole_posts(raw_posts: DataFrame, rules: Rules) -> DataFrame:
    """Expand posts, preserving both known and unknown keys for ``open_columns``."""
    key_lists = _post_key_lists(rules.community_key)
    return expand_posts(
        raw_posts, *schemas.POST, community_key=rules.community_key, also=key_lists
    )


def expand_whole_comments(raw_comments: DataFrame, rules: Rules) -> DataFrame:
    """Expand comments, preserving both known and unknown keys for ``open_columns``."""
    keys = _key_list(
        col("json"), schemas.COMMENT, unlisted=("author", "replies")
    ).alias("keys")
    raw_df, passthrough_columns = with_extra_columns(raw_comments)
    return expand_comments(
        raw_df,
        *schemas.COMMENT,
        max_depth=rules.max_depth,
        also=[keys, *passthrough_columns],
    )


def source_rows(posts: FilterResult, comments: FilterResult) -> dict[str, DataFrame]:
    """Return the source posts or comments for each ready table, one per output row."""
    return {
        "posts": posts.retained,
        "post_authors": posts.retained_authors,
        "post_communities": get_latest_snapshots(posts.retained, "community"),
        "comments": comments.retained,
        "comment_authors": comments.retained_authors,
    }


def open_columns(
    posts: DataFrame, retained_posts: DataFrame, comments: DataFrame
) -> dict[str, list[Column]]:
    """Infer the columns to select from ``source_rows`` for each ready table.

    Every key in the data is included, even if it is always null or appears only in dropped rows.
    The exception is community keys, which come from retained posts only. Author tables always
    have the same 13 columns. Extra raw columns are appended to comments and are null for replies.
    """
    post_keys, community_keys, comment_keys = run_concurrently(
        posts.sparkSession,
        partial(_discover_key_types, posts, "keys"),
        partial(_discover_key_types, retained_posts, "community_keys"),
        partial(_discover_key_types, comments, "keys"),
    )
    post_exprs = _value_columns(post_keys, "keys", schemas.POST)
    comment_exprs = _value_columns(comment_keys, "keys", schemas.COMMENT)
    community_exprs = _value_columns(
        community_keys, "community_keys", schemas.COMMUNITY, "community."
    )
    fetch_at = col("fetch_at")
    community_aliases = [f"community_{key}" for key in EMBEDDED_COMMUNITY_KEYS]
    return {
        "posts": [
            fetch_at,
            *alias_columns(post_exprs, ["fetch_at", *community_aliases]),
            *embedded_community_columns(),
        ],
        "post_authors": author_columns(),
        "post_communities": [fetch_at, *alias_columns(community_exprs, ["fetch_at"])],
        "comments": [
            fetch_at,
            *alias_columns(comment_exprs, ["fetch_at"], then=extra_columns(comments)),
        ],
        "comment_authors": author_columns(),
    }


def _scalar_field_names(fields: schemas.Fields) -> list[str]:
    return [key for key, dtype in fields.items() if isinstance(dtype, str)]


@cache
def _post_key_lists(community_key: str) -> tuple[Column, Column]:
    post_json = col("json")
    community_keys = let(
        object_at(post_json, community_key),
        lambda obj: _key_list(obj, schemas.COMMUNITY),
    )
    post_keys = _key_list(post_json, schemas.POST, unlisted=("author", community_key))
    return post_keys.alias("keys"), community_keys.alias("community_keys")


def _key_list(
    json_text: Column, fields: schemas.Fields, unlisted: Sequence[str] = ()
) -> Column:
    """Split a JSON object's keys into ``known`` (comma-separated) and ``extra`` (as ``members``).

    Most objects have no extra keys, in which case only their key names are scanned.
    """
    expected_keys = [*_scalar_field_names(fields), *unlisted]

    def classify_keys(keys: Column) -> Column:
        known_keys = array_join(
            F.filter(keys, lambda key: key.isin(_scalar_field_names(fields))), ","
        )
        has_extra = exists(keys, lambda key: ~key.isin(expected_keys))
        extra_members = F.filter(
            members(json_text), lambda member: ~member["key"].isin(expected_keys)
        )
        return struct(
            known_keys.alias("known"), when(has_extra, extra_members).alias("extra")
        )

    return let(top_level_keys(json_text), classify_keys)


def _discover_key_types(rows: DataFrame, key_list: str) -> dict[str, str]:
    """Collect all keys in a ``_key_list`` column and infer the types of the extra ones."""
    known_keys = array_remove(split("known", ","), "")
    known_members = transform(known_keys, lambda key: struct(key.alias("key"))).alias(
        "extra"
    )
    key_sets = rows.select(f"{key_list}.known").distinct()
    member_dfs = [rows.select(f"{key_list}.extra"), key_sets.select(known_members)]
    return infer_column_types(union_by_name(member_dfs), "extra")


def _value_columns(
    key_types: dict[str, str], key_list: str, fields: schemas.Fields, prefix: str = ""
) -> dict[str, Column]:
    """Map each discovered key to its parsed column if known, or else its value in ``key_list``."""
    known_columns = {
        key: col(prefix + key)
        for key in _scalar_field_names(fields)
        if key in key_types
    }
    extra_keys = [key for key in key_types if key not in known_columns]
    return known_columns | {
        key: extract_typed_column(f"{key_list}.extra", key, key_types[key])
        for key in extra_keys
    }
