"""Evaluate multiple depth limits and time windows from a single parse of the comments.

Every rule is evaluated per setting without duplicating comment rows. Each setting is assigned one
bit, and each comment's ``mask`` is a bitmask of the settings under which it is still retained.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from threadlake.functions.time import to_micros
from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import first_per_key, union_with_label
from threadlake.plans.prepare.rules import Rules
from threadlake.plans.prepare.screening import (
    COMMENT_RULE_KEYS,
    author_is_deleted,
    classify_live_comment_timing,
    snapshot_order,
)
from threadlake.runtime.scratch import materialize

DEPTHS = (0, 1, 2, 5, 10)
WINDOW_HOURS = (1, 6, 24, 48, 168)
MAX_SETTINGS = 63


class _Setting(NamedTuple):
    bit: int
    max_depth: int
    window_hours: int


def comments_by_setting(
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    depths: Sequence[int] = DEPTHS,
    window_hours: Sequence[int] = WINDOW_HOURS,
) -> DataFrame:
    """Count retained comments and their distinct posts and authors per (depth, window) pair."""
    settings = [
        _Setting(1 << i, *pair) for i, pair in enumerate(product(depths, window_hours))
    ]
    if not 0 < len(settings) <= MAX_SETTINGS:
        raise ValueError(f"Give between 1 and {MAX_SETTINGS} pairs of depth and window")
    rules = Rules(max_depth=max(depths))
    classified_df = classify_live_comment_timing(
        raw_posts, raw_comments, *COMMENT_RULE_KEYS, rules=rules
    )
    return _count_by_setting(
        _apply_author_filter(_apply_window(classified_df, settings), settings), settings
    )


def _apply_window(classified_df: DataFrame, settings: list[_Setting]) -> DataFrame:
    """Compute each comment's ``mask`` from the depth and time window filters.

    A bit is set if the comment is within the depth limit and any row with its ID passes both.
    """
    depth_mask = window_mask = lit(0).cast("bigint")
    for depth in {setting.max_depth for setting in settings}:
        bits = sum(setting.bit for setting in settings if setting.max_depth == depth)
        depth_mask += when(col("level") <= depth, bits).otherwise(0)
    for hours in {setting.window_hours for setting in settings}:
        bits = sum(setting.bit for setting in settings if setting.window_hours == hours)
        in_window = col("delay_us").between(0, to_micros(timedelta(hours=hours)))
        window_mask += when(in_window, bits).otherwise(0)

    columns = ("id", "root_id", "path", "fetch_at", "post_id", "author_id", "author")
    masks = (
        depth_mask.alias("shallow"),
        depth_mask.bitwiseAND(window_mask).alias("qualifies"),
    )
    comments = materialize(
        classified_df.filter(isnotnull("id")).select(*columns, *masks)
    )
    # Only IDs whose duplicates have different masks need a cross-row lookup.
    conflicting_ids_df = (
        comments.groupBy("id")
        .agg(
            bit_or("qualifies").alias("any_copy"),
            bit_and("qualifies").alias("every_copy"),
        )
        .filter("any_copy != every_copy")
    )
    mask = col("shallow").bitwiseAND(coalesce("any_copy", "qualifies"))
    return lookup_join(comments, materialize(conflicting_ids_df), "id", "left").select(
        *columns, mask.alias("mask")
    )


def _apply_author_filter(comments: DataFrame, settings: list[_Setting]) -> DataFrame:
    """Clear the mask bits of settings under which the author's latest snapshot is deleted.

    Snapshots are first deduplicated by author and mask, since only the latest in each group can
    be the latest for any setting.
    """
    order = snapshot_order(comments)
    candidates_df = first_per_key(comments, ["author.id", "mask"], *order)
    deleted_df = (
        first_per_key(
            candidates_df.select("*", _explode_mask_bits(settings)),
            ["author.id", "bit"],
            *order,
        )
        .filter(author_is_deleted())
        .groupBy(col("author.id").alias("author_id"))
        .agg(bit_or("bit").alias("deleted"))
    )
    retained_mask = bitwise_not(coalesce("deleted", lit(0)))
    joined_df = lookup_join(comments, materialize(deleted_df), "author_id", "left")
    return joined_df.withColumn("mask", col("mask").bitwiseAND(retained_mask))


def _count_by_setting(comments: DataFrame, settings: list[_Setting]) -> DataFrame:
    """Count retained comments per setting, and the posts and authors with at least one of them."""
    masks = {"comments": comments.select("mask")}
    for measure, key in (("posts", "post_id"), ("authors", "author_id")):
        non_null_df = comments.filter(isnotnull(key))
        masks[measure] = non_null_df.groupBy(key).agg(bit_or("mask").alias("mask"))
    counts_df = (
        union_with_label("measure", masks)
        .groupBy("measure", "mask")
        .count()
        .select("measure", "count", _explode_mask_bits(settings))
        .groupBy("bit")
        .pivot("measure", list(masks))
        .sum("count")
    )
    settings_array = array(*(struct(*map(lit, setting)) for setting in settings))
    settings_df = comments.sparkSession.tvf.inline(settings_array).toDF(
        *_Setting._fields
    )
    return settings_df.join(counts_df, "bit", "left").drop("bit").fillna(0)


def _explode_mask_bits(settings: list[_Setting]) -> Column:
    bits = lit([setting.bit for setting in settings])
    return explode(F.filter(bits, lambda bit: col("mask").bitwiseAND(bit) != 0)).alias(
        "bit"
    )
