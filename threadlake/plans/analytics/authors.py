"""Author activity profiles, cohort retention and sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, desc, isnotnull

from threadlake.functions.time import time_bucket, utc_day, utc_week
from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import first_per_key, union_with_label
from threadlake.operators.ordered import sessionize_slots
from threadlake.plans.analytics.activity import activities, activity_count_aggs, score
from threadlake.runtime.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def build_author_profiles(
    posts: DataFrame,
    comments: DataFrame,
    post_authors: DataFrame,
    comment_authors: DataFrame,
) -> DataFrame:
    """Return the latest name and karma, counts, score and active period per author in any input."""
    snapshots = union_with_label(
        "seen_on", {"post": post_authors, "comment": comment_authors}
    )
    latest = first_per_key(
        snapshots, ["id"], desc("fetch_at"), col("seen_on") != "post"
    )
    totals = (
        activities(posts, comments)
        .filter(isnotnull("author_id"))
        .groupBy("author_id")
        .agg(
            *activity_count_aggs(),
            F.sum(score()).alias("score"),
            count_distinct(utc_day("created_at")).alias("active_days"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    return (
        latest.select(col("id").alias("author_id"), "name", "karma")
        .join(totals, "author_id", "full")
        .fillna(0, ["posts", "comments", "score", "active_days"])
    )


def cohort_retention(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute weekly retention for author cohorts, defined by their first active week.

    Both windows process at most one row per week in each partition.
    """
    cohort_week = F.min("week").over(Window.partitionBy("author_id"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        dated_activities(posts, comments)
        .select("author_id", utc_week("created_at").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("authors"))
        .withColumn(
            "cohort_size", F.max("authors").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("authors") / col("cohort_size"))
    )


def build_sessions(
    posts: DataFrame, comments: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each author's activity, splitting on inactivity longer than ``gap``."""
    events = materialize(
        dated_activities(posts, comments).select(
            "author_id", "created_at", "post_id", "is_post"
        )
    )
    session_buckets = sessionize_slots(events, ["author_id"], "created_at", gap)
    bucketed_events = events.withColumn("slot", time_bucket("created_at", gap))
    return (
        lookup_join(bucketed_events, session_buckets, ["author_id", "slot"])
        .groupBy("author_id", "started_at")
        .agg(
            F.max("created_at").alias("ended_at"),
            *activity_count_aggs(),
            count_distinct("post_id").alias("threads"),
        )
    )


def dated_activities(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return activities with a non-null author and timestamp."""
    return activities(posts, comments).filter(
        isnotnull("author_id") & isnotnull("created_at")
    )
