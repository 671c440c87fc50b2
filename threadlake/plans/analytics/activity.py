"""Combine posts and current comments into the activity table used by most reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit

from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import union_by_name
from threadlake.plans.archive.tables import current_comments


def activities(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Union posts and current comments with an ``is_post`` flag. A post's ``post_id`` is its ID."""
    return _union_activities(posts, current_comments(comments))


def community_activities(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return activities whose post is archived and has a community, with its ``community_id``."""
    community_posts = posts.filter(isnotnull("community_id"))
    community_lookup = community_posts.select(
        col("id").alias("post_id"), "community_id"
    )
    return _union_activities(
        community_posts,
        lookup_join(current_comments(comments), community_lookup, "post_id"),
    )


def activity_count_aggs() -> list[Column]:
    """Return aggregate expressions that count the ``posts`` and ``comments`` among activities."""
    return [
        count_if("is_post").alias("posts"),
        count_if(~col("is_post")).alias("comments"),
    ]


def activity_sum_aggs() -> list[Column]:
    """Return aggregate expressions that roll up ``activity_count_aggs`` to a coarser grain."""
    return [F.sum("posts").alias("posts"), F.sum("comments").alias("comments")]


def score() -> Column:
    """Return upvotes minus downvotes, treating null counts as 0."""
    return coalesce("upvotes", lit(0)) - coalesce("downvotes", lit(0))


def _union_activities(posts: DataFrame, comments: DataFrame) -> DataFrame:
    post_activities = posts.withColumns({"post_id": col("id"), "is_post": lit(True)})
    return union_by_name([post_activities, comments.withColumn("is_post", lit(False))])
