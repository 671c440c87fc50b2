"""The archive's five flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from threadlake.operators.keyed import first_per_key
from threadlake.sources.tables import read_tables

POSTS = "archive_posts"
COMMENTS = "archive_comments"
POST_AUTHORS = "archive_post_authors"
COMMENT_AUTHORS = "archive_comment_authors"
COMMUNITIES = "archive_communities"


def read_archive_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given archive tables (all five by default) into a dict keyed by table name."""
    names = names or (POSTS, COMMENTS, POST_AUTHORS, COMMENT_AUTHORS, COMMUNITIES)
    return dict(zip(names, read_tables(spark, data_dir, *names)))


def current_comments(comments: DataFrame) -> DataFrame:
    """Return the latest record for each comment. The archive keeps every fetch."""
    return first_per_key(comments, ["id"], desc("fetch_at"))
