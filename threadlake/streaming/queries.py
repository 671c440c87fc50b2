"""Queries that run each streaming job to completion by replaying the tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from threadlake.plans.ingest.job import seed_store
from threadlake.plans.prepare.rules import COMMUNITY_KEY
from threadlake.plans.prepare.screening import find_busy_posts
from threadlake.runtime.scratch import create_scratch_folder
from threadlake.sources.tables import read_archive, read_raw, read_table
from threadlake.sources.working_copy import copy_id_list, copy_store
from threadlake.streaming import content, responses
from threadlake.streaming.replay import replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses in batches ordered by fetch time, and return the status of each post ID."""
    store = copy_store(spark, data_dir)
    seed_store(store, copy_id_list(spark, data_dir))
    job = responses.IngestStream(spark, _create_stream_folder(spark), store.path)
    responses_df = read_table(spark, data_dir, "api_responses")
    return replay(job, responses_df, order=unix_micros("fetch_at"))


def stream_chain_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each post's comment pagination chain as pages arrive in any order."""
    job = responses.ChainStatusStream(spark, _create_stream_folder(spark))
    return replay(job, read_table(spark, data_dir, "api_responses"))


def stream_first_seen_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each top-level comment exactly once, when it first arrives."""
    job = responses.FirstSeenCommentsStream(spark, _create_stream_folder(spark))
    return replay(
        job, read_table(spark, data_dir, "api_responses"), order=col("response_id")
    )


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a crawl's responses, volume and malformed bodies over a one-hour sliding window."""
    job = responses.CrawlProgressStream(spark, _create_stream_folder(spark))
    return replay(job, read_table(spark, data_dir, "api_responses"))


def stream_latest_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest snapshot of each comment author as raw comments arrive."""
    job = content.LatestAuthorsStream(spark, _create_stream_folder(spark))
    return replay(job, read_table(spark, data_dir, "raw_comments"))


def stream_ready_posts(
    spark: SparkSession, data_dir: str, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """Maintain the ready posts, removing or restoring them as author deletion status changes."""
    job = content.ReadyPostsStream(spark, _create_stream_folder(spark), community_key)
    posts = replay(job, read_table(spark, data_dir, "raw_posts"))
    return posts.select(
        "id", "fetch_at", "author_id", "created_at", "title", "community_id"
    )


def stream_comments_in_window(
    spark: SparkSession, data_dir: str, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """Join the comment and post streams, and emit comments made within two days of their post."""
    raw_posts, raw_comments = read_raw(spark, data_dir)
    busy_posts = find_busy_posts(raw_comments)
    job = content.CommentsInWindowStream(
        spark, _create_stream_folder(spark), busy_posts, community_key
    )
    return replay(job, raw_posts, raw_comments)


def stream_community_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts per community, handling late and duplicate comments."""
    posts, comments = read_archive(spark, data_dir)
    job = content.CommunityHourlyStream(
        spark, _create_stream_folder(spark), posts, find_busy_posts(comments)
    )
    return replay(job, comments)


def _create_stream_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")
