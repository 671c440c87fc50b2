"""Approximate aggregations using bounded-size sketches that each task builds before the shuffle."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from threadlake.functions.time import seconds_between, utc_day
from threadlake.operators.joins import lookup_join
from threadlake.plans.analytics.activity import community_activities
from threadlake.plans.archive.tables import current_comments
from threadlake.plans.prepare.payloads import expand_comments, expand_posts

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def author_sketches(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count ``activities`` and build a HyperLogLog ``sketch`` of authors per community and day."""
    return (
        community_activities(posts, comments)
        .filter(isnotnull("author_id") & isnotnull("created_at"))
        .groupBy("community_id", utc_day("created_at").alias("day"))
        .agg(
            count("*").alias("activities"),
            # Hash the ID first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("author_id"), _HLL_PRECISION).alias("sketch"),
        )
    )


def authors_in_period(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``authors`` per community over a date range from ``author_sketches``."""
    period_sketches = sketches.filter(col("day").between(start_date, end_date))
    author_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return period_sketches.groupBy("community_id").agg(author_count.alias("authors"))


def active_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct authors for each day with activity."""
    is_same_day = col("days_ago") == 0
    return (
        sketches.withColumn("days_ago", explode(sequence(lit(0), lit(6))))
        .groupBy("community_id", date_add("day", col("days_ago")).alias("day"))
        .agg(
            F.sum(when(is_same_day, col("activities"))).alias("activities"),
            F.sum(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "daily_authors"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_authors"),
        )
        .filter(isnotnull("activities"))
    )


def delay_quantiles(
    raw_posts: DataFrame, raw_comments: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate post-to-comment delay quantiles in seconds per community, excluding flagged rows."""
    posts = (
        expand_posts(raw_posts, "created_at", "is_deleted", "community.id")
        .filter(~col("flagged") & isnotnull("community.id"))
        .select(
            col("id").alias("post_id"),
            col("created").alias("posted"),
            col("community.id").alias("community_id"),
        )
    )
    comments = expand_comments(raw_comments, "post_id", "created_at", "is_deleted")
    delay = seconds_between("posted", "created")
    quantiles = percentile_approx(
        delay, list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        lookup_join(comments.filter("NOT flagged"), posts, "post_id")
        .filter(delay >= 0)
        .groupBy("community_id")
        .agg(count("*").alias("comments"), quantiles.alias("quantiles"))
        .select("community_id", "comments", *quantile_cols)
    )


def find_heavy_hitters(
    comments: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all authors with more than ``share`` of the comments and none below ``share - error``.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the total.
    It is sized for half of ``error``, and the reporting threshold is midway between the two bounds.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    max_authors = math.ceil(1 / (share - error))
    num_counters = math.ceil(8 / error)
    sketch_args = lit(max_authors), lit(max(max_authors, num_counters))
    top_authors = call_function("approx_top_k", col("author_id"), *sketch_args)
    return (
        current_comments(comments)
        .filter(isnotnull("author_id"))
        .agg(top_authors.alias("frequent"), count("*").alias("total"))
        .select(inline("frequent").alias("author_id", "estimate"), "total")
        .filter(col("estimate") > col("total") * (share - error / 2))
    )
