"""Audit the rows removed by each filter of the preparation job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    nvl2,
    when,
)

from threadlake.functions.flags import parse_numeric_flag
from threadlake.functions.json import type_at
from threadlake.operators.keyed import union_by_name, union_with_label
from threadlake.plans.prepare.payloads import expand_comments, expand_posts
from threadlake.plans.prepare.rules import MAX_DEPTH, Rules
from threadlake.plans.prepare.screening import (
    COMMENT_RULE_KEYS,
    FilterResult,
    author_is_deleted,
    find_busy_posts,
    classify_live_comment_timing,
    prepare_posts,
    filter_comments,
)


def depth_counts(raw_comments: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Count the ``replies``, distinct ``trees`` and direct ``children`` at each reply level.

    The children of the last level are the first replies truncated by the depth limit.
    """
    comments = expand_comments(raw_comments, max_depth=max_depth, also=["replies"])
    return (
        comments.filter("level > 0")
        .groupBy("level")
        .agg(
            count("*").alias("replies"),
            count_distinct("root_id").alias("trees"),
            F.sum("replies").alias("children"),
        )
    )


def flag_counts(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Count the excluded and retained rows for each raw value of ``is_deleted``.

    Preparation reads the flag as a string because its JSON type varies. ``deleted_if_typed`` shows
    where a typed column would give a different result, for example for the number 2.
    """
    extra_columns = [type_at(col("json"), "is_deleted").alias("json_type")]
    dfs_by_kind = {
        "posts": expand_posts(raw_posts, "is_deleted", also=extra_columns),
        "comments": expand_comments(raw_comments, "is_deleted", also=extra_columns),
    }
    is_flagged = col("flagged")
    raw_flag = col("is_deleted")
    numeric_flag = parse_numeric_flag(col("flag_value").try_cast("double"))
    return (
        union_with_label("kind", dfs_by_kind)
        .groupBy(
            "kind",
            nvl2(raw_flag, col("json_type"), lit("none")).alias("json_type"),
            coalesce(raw_flag, lit("")).alias("flag_value"),
            is_flagged,
        )
        .agg(
            count_if(is_flagged).alias("excluded"),
            count_if(~is_flagged).alias("retained"),
        )
        .withColumn(
            "deleted_if_typed",
            when(col("json_type") == "number", numeric_flag).otherwise(is_flagged),
        )
        .drop("flagged")
    )


def window_counts(
    raw_posts: DataFrame, raw_comments: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return one row of unflagged comment counts by timing relative to the post's window."""
    placement = col("placement")
    return classify_live_comment_timing(raw_posts, raw_comments, rules=rules).agg(
        count_if(placement == "within").alias("within_window"),
        count_if(placement.isin("before_post", "too_late")).alias("outside_window"),
        count_if(placement == "before_post").alias("before_post"),
        count_if(placement == "no_post").alias("no_post"),
        count_if(placement == "no_time").alias("no_time"),
    )


def author_counts(results: Mapping[str, FilterResult]) -> DataFrame:
    """Count the authors and rows that the deleted-author filter excludes and retains, per kind."""
    is_deleted = author_is_deleted()
    is_excluded = col("by_deleted_author")
    partial_counts = []
    for kind, result in results.items():
        label = lit(kind).alias("kind")
        partial_counts += [
            result.authors.agg(
                label,
                count_if(is_deleted).alias("deleted_authors"),
                count_if(~is_deleted).alias("retained_authors"),
            ),
            result.judged.filter("eligible").agg(
                label,
                count_if(is_excluded).alias("excluded_rows"),
                count_if(~is_excluded).alias("retained_rows"),
            ),
        ]
    counts_df = union_by_name(partial_counts)
    return counts_df.groupBy("kind").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )


def deleted_author_report(results: Mapping[str, FilterResult]) -> DataFrame:
    """List deleted authors per kind, with rows removed and whether the other kind retains them."""
    snapshot_columns = [
        col("author.id").alias("author_id"),
        "fetch_at",
        col("author.deletedAt").alias("deleted_at"),
        author_is_deleted().alias("deleted"),
    ]
    snapshots = {
        kind: result.authors.select(*snapshot_columns)
        for kind, result in results.items()
    }
    author_ids = {
        kind: result.eligible.select("author_id") for kind, result in results.items()
    }
    row_counts_df = (
        union_with_label("kind", author_ids)
        .groupBy("kind", "author_id")
        .agg(count("*").alias("rows_removed"))
    )
    # Authors are already deduplicated to one row per kind, so the window partitions are tiny.
    is_retained = bool_or(~col("deleted")).over(Window.partitionBy("author_id"))
    return (
        union_with_label("kind", snapshots)
        .withColumn("kept_elsewhere", is_retained)
        .filter(col("deleted") & isnotnull("author_id"))
        .join(row_counts_df, ["kind", "author_id"], "left")
        .fillna({"rows_removed": 0})
        .select(
            "kind",
            "author_id",
            "fetch_at",
            "deleted_at",
            "rows_removed",
            "kept_elsewhere",
        )
    )


def comment_outcomes(
    raw_posts: DataFrame, raw_comments: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Count fetched comments at any depth by post and filter ``outcome``."""
    comments = expand_comments(
        raw_comments, *COMMENT_RULE_KEYS, max_depth=None, also=["root_post_id"]
    )
    # Flag comments beyond the depth limit so they cannot affect the filtering of other rows.
    too_deep = col("level") > rules.max_depth
    comments = comments.withColumn("flagged", col("flagged") | too_deep)
    posts = prepare_posts(raw_posts).retained
    busy_posts = find_busy_posts(raw_comments)
    outcome = (
        when(too_deep, "too_deep")
        .when(col("flagged"), "flagged")
        .when(col("eligible") & col("by_deleted_author"), "deleted_author")
        .when(col("eligible"), "kept")
        .when(isnull("id"), "no_id")
        .otherwise(col("placement"))
    )
    return (
        filter_comments(comments, posts, rules.window, busy_posts)
        .judged.groupBy(col("root_post_id").alias("post_id"), outcome.alias("outcome"))
        .agg(count("*").alias("nodes"))
    )
