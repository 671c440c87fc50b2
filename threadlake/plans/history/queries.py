"""History queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.plans.history import snapshots
from threadlake.plans.prepare.rules import COMMUNITY_KEY
from threadlake.sources.tables import read_raw, read_table


def author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's profile versions with their validity periods."""
    return snapshots.build_author_versions(*read_raw(spark, data_dir))


def community_name_history(
    spark: SparkSession, data_dir: str, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """Return every observed name of each community, for tracing posts that use an old name."""
    return snapshots.build_community_name_history(
        read_table(spark, data_dir, "raw_posts"), community_key
    )


def karma_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its author's last known karma before posting, to avoid data leakage."""
    return snapshots.join_karma_as_of_post(*read_raw(spark, data_dir))
