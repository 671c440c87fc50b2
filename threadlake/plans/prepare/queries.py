"""Queries for the preparation job, its five tables and its individual steps on a data directory."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, octet_length

from threadlake import schemas
from threadlake.functions.flags import parse_flag_column
from threadlake.operators.discovery import align_column_types
from threadlake.operators.keyed import union_with_label
from threadlake.plans.prepare import payloads, ready
from threadlake.plans.prepare.job import ingest_and_prepare, prepare
from threadlake.plans.prepare.refresh import IncrementalReadyTables, changes_by_id
from threadlake.plans.prepare.rules import COMMUNITY_KEY, MAX_DEPTH, Rules
from threadlake.plans.prepare.screening import (
    FilterResult,
    get_latest_snapshots,
    classify_live_comment_timing,
    prepare_posts_and_comments,
    prepare_posts,
)
from threadlake.plans.prepare.validation import ROW_KEYS, validate
from threadlake.runtime.scratch import create_scratch_folder
from threadlake.runtime.session import run_concurrently
from threadlake.sources.raw_store import read_stored_tables
from threadlake.sources.tables import (
    conform_to_schema,
    read_raw,
    read_table,
    write_tables,
)
from threadlake.sources.working_copy import copy_id_list, copy_store

LAST_REFRESH = datetime(2025, 3, 14, tzinfo=UTC)


def raw_to_ready(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    community_key: str = COMMUNITY_KEY,
) -> DataFrame:
    """Validate the raw tables, write the five ready tables, and return a summary of each."""
    rules = Rules(community_key=community_key)
    result = prepare(
        spark, data_dir, out_dir or create_scratch_folder(spark, "ready"), rules
    )
    summaries = {
        name: conform_to_schema(df, {"id": "string", "fetch_at": "timestamp"}).agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.max("fetch_at").alias("latest_fetch_at"),
            lit(",".join(sorted(df.columns))).alias("column_names"),
        )
        for name, df in result.tables.items()
    }
    return union_with_label("table_name", summaries)


def ids_to_ready(
    spark: SparkSession, data_dir: str, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """Run ingestion and preparation, and return ready posts with comment and commenter counts."""
    store = copy_store(spark, data_dir)
    existing_posts = store.read("posts").select(
        col("post_id").alias("id"), lit(False).alias("is_new")
    )
    tables = ingest_and_prepare(
        spark,
        copy_id_list(spark, data_dir),
        read_table(spark, data_dir, "api_responses"),
        store.path,
        create_scratch_folder(spark, "ready"),
        Rules(community_key=community_key),
    ).tables
    comment_counts = (
        conform_to_schema(
            tables["comments"], {"post_id": "string", "author_id": "string"}
        )
        .groupBy(col("post_id").alias("id"))
        .agg(
            count("*").alias("comments"),
            count_distinct("author_id").alias("commenters"),
        )
    )
    post_schema = schemas.select_fields(
        schemas.ARCHIVE_POSTS, ["id", "fetch_at", "author_id", "community_id"]
    )
    return (
        conform_to_schema(tables["posts"], post_schema)
        .join(existing_posts, "id", "left")
        .join(comment_counts, "id", "left")
        .fillna({"is_new": True, "comments": 0, "commenters": 0})
    )


def ready_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    last_refresh: datetime = LAST_REFRESH,
    community_key: str = COMMUNITY_KEY,
) -> DataFrame:
    """Build the ready tables as of ``last_refresh``, refresh them, and return the changes."""
    raw_tables = read_stored_tables(spark, data_dir)
    before_cutoff = col("fetch_at") < last_refresh
    rules = Rules(community_key=community_key)
    tables = IncrementalReadyTables(spark, create_scratch_folder(spark, "ready"), rules)
    tables.refresh(
        raw_tables["posts"].filter(before_cutoff),
        raw_tables["comments"].filter(before_cutoff),
    )
    before = tables.read()
    tables.refresh(
        raw_tables["posts"].filter(~before_cutoff),
        raw_tables["comments"].filter(~before_cutoff),
    )
    return changes_by_id(before, tables.read())


def ready_posts(
    spark: SparkSession, data_dir: str, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """Return flattened posts, excluding deleted posts and posts by deleted authors."""
    keys = (*ready.POST_VALUE_COLUMNS, "community")
    return ready.build_posts_table(
        _load_filtered_posts(spark, data_dir, *keys, community_key=community_key)
    )


def ready_post_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each post author, excluding deleted authors."""
    return ready.build_authors_table(_load_filtered_posts(spark, data_dir, "author"))


def ready_communities(
    spark: SparkSession, data_dir: str, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """Return the latest snapshot of each community from the retained posts."""
    posts = _load_filtered_posts(
        spark, data_dir, "community", community_key=community_key
    )
    return ready.build_communities_table(posts)


def ready_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments and replies created within two days of a retained post.

    Deleted comments and comments by deleted authors are excluded.
    """
    return ready.build_comments_table(
        _load_filtered_tables(spark, data_dir, *ready.COMMENT_VALUE_COLUMNS)["comments"]
    )


def ready_comment_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-deleted author's latest snapshot from comments within the time window."""
    return ready.build_authors_table(
        _load_filtered_tables(spark, data_dir, "author")["comments"]
    )


def expand_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all posts and reply levels as two unfiltered wide tables, and return their union."""
    raw_posts, raw_comments = read_raw(spark, data_dir)
    posts, comments = run_concurrently(
        spark,
        partial(payloads.wide_posts, raw_posts),
        partial(payloads.wide_comments, raw_comments),
    )
    output_path = out_dir or create_scratch_folder(spark, "wide")
    written = write_tables({"posts": posts, "comments": comments}, output_path)
    return union_with_label("_table", align_column_types(written))


def flatten_replies(
    spark: SparkSession, data_dir: str, max_depth: int = 10
) -> DataFrame:
    """Return one row per comment down to ``max_depth``, unfiltered, with its tree position."""
    return payloads.flatten_reply_trees(
        read_table(spark, data_dir, "raw_comments"), max_depth
    )


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw tables, then list their rows with the size of each payload."""
    raw_tables = read_stored_tables(spark, data_dir)
    validate(spark, raw_tables)
    payload_size = octet_length("raw_data").alias("payload_bytes")
    row_summaries = {
        name: raw_tables[name].select(
            col(key).alias("row_id"), "post_id", "fetch_at", payload_size
        )
        for name, key in ROW_KEYS.items()
    }
    return union_with_label("table_name", row_summaries)


def expand_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts in the raw responses, with a typed column for every key found."""
    return payloads.wide_posts(read_table(spark, data_dir, "raw_posts"))


def expand_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level comments, with a typed column for every key found."""
    return payloads.wide_comments(
        read_table(spark, data_dir, "raw_comments"), max_depth=0
    )


def union_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reply levels down to ``MAX_DEPTH`` in one table, with nulls for missing keys."""
    return payloads.wide_comments(
        read_table(spark, data_dir, "raw_comments"), MAX_DEPTH
    )


def next_reply_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct replies to top-level comments."""
    return payloads.flatten_reply_trees(
        read_table(spark, data_dir, "raw_comments"), 1
    ).filter("level = 1")


def deleted_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's raw ``is_deleted`` value and the boolean parsed from it."""
    posts = _load_expanded_posts(spark, data_dir, "is_deleted")
    return posts.select("id", "is_deleted", parse_flag_column(posts).alias("deleted"))


def drop_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that are not flagged as deleted."""
    posts = _load_expanded_posts(spark, data_dir, "is_deleted", "author_id", "title")
    return posts.filter(~col("flagged")).select("id", "fetch_at", "author_id", "title")


def conform_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each post's author snapshot to the 13-column author table schema."""
    posts = _load_expanded_posts(spark, data_dir, "author")
    return posts.select(col("id").alias("post_id"), *ready.author_columns())


def lift_community(
    spark: SparkSession, data_dir: str, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """Extract the ID and names from each post's embedded community snapshot."""
    posts = _load_expanded_posts(
        spark, data_dir, "community", community_key=community_key
    )
    return posts.select("id", *ready.embedded_community_columns())


def latest_entity(
    spark: SparkSession, data_dir: str, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """Return the latest snapshot of every author and community from the unfiltered posts."""
    load_posts = partial(
        _load_expanded_posts, spark, data_dir, community_key=community_key
    )
    latest_snapshots = {
        entity: get_latest_snapshots(load_posts(entity), entity).select(
            f"{entity}.id", "fetch_at", f"{entity}.name", f"{entity}.description"
        )
        for entity in ("author", "community")
    }
    return union_with_label("entity", latest_snapshots)


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted comments whose own timestamp is within two days of a retained post."""
    in_window_df = classify_live_comment_timing(*read_raw(spark, data_dir)).filter(
        "placement = 'within'"
    )
    return in_window_df.select("root_id", "path", "id", "post_id", "delay_us")


def comments_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted comments that pass the window filter, directly or via a duplicate ID."""
    eligible_df = _load_filtered_tables(spark, data_dir)["comments"].eligible
    return eligible_df.select("root_id", "path", "id", "post_id", "placement")


def retained_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post and comment authors that pass the author filter."""
    authors = {
        kind: result.retained_authors.select(
            col("author.id").alias("author_id"), "fetch_at"
        )
        for kind, result in _load_filtered_tables(spark, data_dir).items()
    }
    return union_with_label("kind", authors)


def drop_by_deleted_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts and comments that remain after dropping those by deleted authors."""
    filter_results = _load_filtered_tables(spark, data_dir)
    retained = {
        kind: result.retained.select("id", "author_id")
        for kind, result in filter_results.items()
    }
    return union_with_label("kind", retained)


def _load_filtered_posts(
    spark: SparkSession, data_dir: str, *keys: str, **rule_options: str
) -> FilterResult:
    return prepare_posts(
        read_table(spark, data_dir, "raw_posts"), *keys, rules=Rules(**rule_options)
    )


def _load_filtered_tables(
    spark: SparkSession, data_dir: str, *comment_keys: str
) -> dict[str, FilterResult]:
    return prepare_posts_and_comments(*read_raw(spark, data_dir), *comment_keys)


def _load_expanded_posts(
    spark: SparkSession, data_dir: str, *keys: str, **options: str
) -> DataFrame:
    return payloads.expand_posts(
        read_table(spark, data_dir, "raw_posts"), *keys, **options
    )
