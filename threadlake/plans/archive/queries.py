"""Archive maintenance over a directory of tables. Output goes to ``out_dir`` or scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from threadlake.operators.keyed import union_with_label
from threadlake.plans.archive import exports, merges
from threadlake.plans.archive.references import find_dangling_references
from threadlake.plans.archive.tables import (
    COMMENT_AUTHORS,
    COMMENTS,
    COMMUNITIES,
    POST_AUTHORS,
    POSTS,
    read_archive_tables,
)
from threadlake.plans.archive.update import update_archive
from threadlake.plans.prepare import ready
from threadlake.plans.prepare.queries import ready_comments
from threadlake.plans.prepare.rules import COMMUNITY_KEY, Rules
from threadlake.plans.prepare.screening import prepare_posts_and_comments, prepare_posts
from threadlake.runtime.scratch import create_scratch_folder
from threadlake.runtime.session import run_concurrently_by_name
from threadlake.sources.tables import read_archive, read_raw, read_table, read_tables


def raw_to_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    community_key: str = COMMUNITY_KEY,
) -> DataFrame:
    """Merge the raw store into all five archive tables, publish them together and return the rows."""
    rules = Rules(community_key=community_key)
    tables = update_archive(spark, data_dir, data_dir, rules, _folder(spark, out_dir))
    return union_with_label("table_name", tables).select(
        "table_name", "id", "source", "fetch_at", "author_id", "post_id", "community_id"
    )


def check_archive_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dangling foreign key references between the archive's tables."""
    return find_dangling_references(read_archive_tables(spark, data_dir))


def refresh_raw_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the raw posts that holds the latest available response for each."""
    raw_posts, responses = read_tables(spark, data_dir, "raw_posts", "api_responses")
    merged = merges.merge_raw_posts(
        raw_posts, responses, f"{_folder(spark, out_dir)}/raw_posts"
    )
    return merged.select("post_id", "fetch_at", "response_id", "action", "raw_data")


def archive_upsert_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    community_key: str = COMMUNITY_KEY,
) -> DataFrame:
    """Upsert the prepared posts into the archive and remove posts that have since been deleted."""
    raw_posts, archived = read_tables(spark, data_dir, "raw_posts", POSTS)
    rules = Rules(community_key=community_key)
    posts = prepare_posts(
        raw_posts, *ready.POST_VALUE_COLUMNS, "community", rules=rules
    )
    output_columns = (
        "author_id",
        "created_at",
        "title",
        "upvotes",
        "comment_count",
        "community_id",
    )
    merged = merges.merge_posts(archived, posts, f"{_folder(spark, out_dir)}/{POSTS}")
    return merged.select("id", "action", "fetch_at", *output_columns)


def archive_upsert_dimensions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    community_key: str = COMMUNITY_KEY,
) -> DataFrame:
    """Upsert the prepared authors and communities into the archive, keeping the latest fetch."""
    raw_tables = read_raw(spark, data_dir)
    rules = Rules(community_key=community_key)
    prepared = prepare_posts_and_comments(
        *raw_tables, "author", post_keys=["author", "community"], rules=rules
    )
    posts, comments = prepared.values()
    incoming = {
        POST_AUTHORS: ready.build_authors_table(posts),
        COMMENT_AUTHORS: ready.build_authors_table(comments),
        COMMUNITIES: ready.build_communities_table(posts),
    }

    def upsert_dimension(name: str) -> DataFrame:
        stored = read_table(spark, data_dir, name)
        return merges.merge_latest(
            stored, incoming[name], f"{_folder(spark, out_dir)}/{name}"
        )

    return union_with_label(
        "table_name", run_concurrently_by_name(spark, upsert_dimension, incoming)
    ).select("table_name", "id", "action", "fetch_at", "name", "description", "karma")


def archive_merge_comments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the prepared comments into the archive, deduplicated by ID and partitioned by day."""
    archived = read_table(spark, data_dir, COMMENTS)
    incoming = ready_comments(spark, data_dir)
    merged = merges.merge_comments(
        archived, incoming, f"{_folder(spark, out_dir)}/{COMMENTS}"
    )
    return merged.select(
        "id",
        "source",
        "copies",
        "fetch_at",
        "post_id",
        "author_id",
        "created_day",
        "upvotes",
    )


def archive_purge_authors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propagate author deletions from the new collection to the archive."""
    archive = read_archive_tables(
        spark, data_dir, POSTS, COMMENTS, POST_AUTHORS, COMMENT_AUTHORS
    )
    prepared = prepare_posts_and_comments(*read_raw(spark, data_dir))
    deleted_author_ids = (
        prepared["posts"].deleted_author_ids,
        prepared["comments"].deleted_author_ids,
    )
    return merges.purge_authors(archive, *deleted_author_ids, _folder(spark, out_dir))


def export_id_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archive's post IDs that are missing from the ledger as input for the collector."""
    tables = read_tables(spark, data_dir, POSTS, COMMENTS, "fetch_status")
    return exports.export_unknown_ids(*tables, f"{_folder(spark, out_dir)}/ids")


def export_nested_threads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each archived post's reply tree and write it as one nested JSON document."""
    posts, comments = read_archive(spark, data_dir)
    return exports.export_threads(posts, comments, f"{_folder(spark, out_dir)}/threads")


def sample_threads(
    spark: SparkSession, data_dir: str, seed: int = 0, out_dir: str | None = None
) -> DataFrame:
    """Write 10% of each community's posts with their comments and authors, and return the posts."""
    sample_dir = _folder(spark, out_dir)
    sample = exports.export_sample(
        read_archive_tables(spark, data_dir), sample_dir, seed=seed
    )
    comment_counts = (
        sample[COMMENTS].groupBy("post_id").agg(count("*").alias("comments"))
    )
    posts = sample[POSTS].select(col("id").alias("post_id"), "community_id", "weight")
    return posts.join(comment_counts, "post_id", "left").fillna({"comments": 0})


def _folder(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or create_scratch_folder(spark, "archive")
