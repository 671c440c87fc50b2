"""Queries that build the reply network and run graph algorithms on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.plans.network import replies
from threadlake.plans.network.coordination import find_coordinated_pairs
from threadlake.sources.tables import read_archive, read_table


def reply_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted author-to-author reply graph, including reverse reply counts."""
    return replies.build_reply_edges(*read_archive(spark, data_dir))


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank in the reply network."""
    return replies.attention(reply_network(spark, data_dir))


def author_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of authors linked by reciprocal replies."""
    return replies.mutual_groups(reply_network(spark, data_dir))


def author_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's k-core number, which separates the dense core from the periphery."""
    return replies.cores(reply_network(spark, data_dir))


def author_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors who mostly reply to each other, regardless of where they post."""
    return replies.circles(reply_network(spark, data_dir))


def author_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's triangle count and local clustering coefficient."""
    return replies.clustering(reply_network(spark, data_dir))


def coordinated_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that commented within a minute of each other on several posts."""
    return find_coordinated_pairs(read_table(spark, data_dir, "archive_comments"))
