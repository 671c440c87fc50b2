"""Entry points that run the analytics reports on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators.forests import find_roots
from threadlake.plans.analytics import authors, communities, sketches, threads
from threadlake.plans.analytics.activity import community_activities
from threadlake.plans.archive.tables import (
    COMMENT_AUTHORS,
    COMMENTS,
    COMMUNITIES,
    POST_AUTHORS,
    POSTS,
    current_comments,
)
from threadlake.runtime.scratch import materialize, create_scratch_folder
from threadlake.sources.tables import (
    read_archive,
    read_raw,
    read_table,
    read_tables,
    write_table,
)


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comment counts, commenter counts and response times for each archived post."""
    return threads.engagement(*read_archive(spark, data_dir))


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flat comment's thread root, depth and descendant count from parent IDs."""
    comments = current_comments(read_table(spark, data_dir, COMMENTS))
    return find_roots(materialize(comments.select("id", "parent_id")))


def thread_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each stored reply tree to distinguish deep threads from wide ones."""
    return threads.reply_tree_metrics(read_table(spark, data_dir, "raw_comments"))


def community_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, comments and active authors per community and day, with totals."""
    return communities.activity_rollup(
        *read_tables(spark, data_dir, POSTS, COMMENTS, COMMUNITIES)
    )


def top_posts_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring posts per community and week, with their authors."""
    return communities.weekly_top_posts(
        *read_tables(spark, data_dir, POSTS, POST_AUTHORS)
    )


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each community's comments are among its authors."""
    return communities.comment_concentration(*read_archive(spark, data_dir))


def community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of communities with shared members, as input for a community graph."""
    memberships = community_activities(*read_archive(spark, data_dir))
    return communities.member_overlap(memberships).filter("community_a < community_b")


def trending_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words with the largest week-over-week gain in post titles for each week."""
    return communities.trending_words(read_table(spark, data_dir, POSTS))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per author across posts and comments."""
    table_names = (POSTS, COMMENTS, POST_AUTHORS, COMMENT_AUTHORS)
    return authors.build_author_profiles(*read_tables(spark, data_dir, *table_names))


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly author cohort."""
    return authors.cohort_retention(*read_archive(spark, data_dir))


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each author's sessions, which end after more than 30 minutes of inactivity."""
    return authors.build_sessions(*read_archive(spark, data_dir))


def approx_active_authors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches per community and day, then use them to estimate daily and weekly authors."""
    path = f"{out_dir or create_scratch_folder(spark, 'sketches')}/active_authors"
    daily_sketches = write_table(
        sketches.author_sketches(*read_archive(spark, data_dir)), path
    )
    return sketches.active_authors(daily_sketches)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post-to-comment delay quantiles per community, to help size the time window."""
    return sketches.delay_quantiles(*read_raw(spark, data_dir))


def approx_heavy_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors who wrote more than 0.5% of all comments, with estimated counts."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, COMMENTS))
