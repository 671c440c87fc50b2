"""Queries that run ingest and its steps on a data directory. Jobs write to a copy of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nvl2

from threadlake import schemas
from threadlake.functions.json import JsonValue, parse
from threadlake.operators import keyed
from threadlake.operators.joins import flag_matches
from threadlake.operators.parsing import compute_once, repartition_if_needed
from threadlake.plans.ingest import ledger, pages, responses, upkeep
from threadlake.plans.ingest.job import ingest, seed_store
from threadlake.runtime.scratch import materialize, create_scratch_folder
from threadlake.sources.id_list import read_id_list
from threadlake.sources.raw_store import STATUS_COLUMNS, RawStore, merge_ledger_entries
from threadlake.sources.tables import read_table, write_table
from threadlake.sources.working_copy import copy_id_list, copy_store


def ingest_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest comments and posts, and return the progress of each ledger ID."""
    store = copy_store(spark, data_dir)
    ingest(
        spark,
        copy_id_list(spark, data_dir),
        _read_responses(spark, data_dir),
        store.path,
    )
    return ledger.get_store_progress(store)


def ingest_new_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store from the ID list and responses, and return the progress of each ID."""
    store = RawStore(spark, f"{create_scratch_folder(spark, 'store')}/raw")
    ingest(
        spark,
        copy_id_list(spark, data_dir),
        _read_responses(spark, data_dir),
        store.path,
    )
    return ledger.get_store_progress(store)


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest comments only, and return the raw comments table with new rows flagged."""
    comments = _ingest_one_table(spark, data_dir, "comments", "comment_id")
    comment = JsonValue(col("raw_data"), col("_comment"))
    parsed = compute_once(
        comments, "_comment", parse(comment.text, {"replies": "array<string>"})
    )
    reply_count = F.size(comment["replies"].objects())
    return parsed.select(*schemas.RAW_COMMENTS, reply_count.alias("replies"), "is_new")


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts only, and return the raw posts table with new rows flagged."""
    posts = _ingest_one_table(spark, data_dir, "posts", "post_id")
    body = JsonValue(col("raw_data"), col("_body"))
    title_schema = {"title": "string"}
    parsed = compute_once(
        posts, "_body", parse(body.text, {"post": title_schema, **title_schema})
    )
    nested_title = body["post"]["title"].read("string")
    top_level_title = body["title"].read("string")
    title = nvl2(body["post"].parsed, nested_title, top_level_title)
    return parsed.select(*schemas.RAW_POSTS, title.alias("title"), "is_new")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop before each completion update, restart, and list the stored rows."""
    store = copy_store(spark, data_dir)
    id_file = copy_id_list(spark, data_dir)
    for stop_stage in ("comments", "posts", None):
        ingest(
            spark,
            id_file,
            _read_responses(spark, data_dir),
            store.path,
            stop_before_marking=stop_stage,
        )
    tables = {
        "posts": store.read("posts").select(col("post_id").alias("row_id"), "fetch_at"),
        "comments": store.read("comments").select(
            col("comment_id").alias("row_id"), "fetch_at"
        ),
        "fetch_status": store.ledger().withColumnRenamed("post_id", "row_id"),
    }
    return keyed.union_with_label("table_name", tables)


def reopen_incomplete_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reset IDs to pending if their post is missing or their comments were fetched too early."""
    target = RawStore(spark, out_dir or create_scratch_folder(spark, "store"))
    reopened = upkeep.reopen_incomplete(copy_store(spark, data_dir), target.path)
    defaults = {"post_reopened": False, "comments_reopened": False, "roots_removed": 0}
    progress = (
        ledger.get_store_progress(target)
        .join(reopened, "post_id", "left")
        .fillna(defaults)
    )
    return progress.select("post_id", *STATUS_COLUMNS, *defaults, "stored_roots")


def seed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ID list into the ledger, count each ID's occurrences in it, and flag new IDs."""
    store = copy_store(spark, data_dir, "fetch_status")
    id_file = copy_id_list(spark, data_dir)
    before = store.read("fetch_status")
    seed_store(store, id_file)
    id_counts = (
        read_id_list(spark, id_file)
        .groupBy("post_id")
        .agg(count("*").alias("times_listed"))
    )
    ledger_with_counts = (
        store.ledger().join(id_counts, "post_id", "left").fillna({"times_listed": 0})
    )
    new_ids = _added_keys(before, store.read("fetch_status"), "post_id")
    return flag_matches(ledger_with_counts, new_ids, "post_id", "is_new")


def audit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page reachable by pagination for a pending post, with its comment count."""
    validated = pages.validate_pages(
        _read_responses(spark, data_dir), _get_posts_pending_comments(spark, data_dir)
    )
    reachable = pages.get_reachable_pages(validated)
    return reachable.select(
        "post_id", "page_no", "response_id", "page_cursor", "has_more", "offered"
    )


def next_work_batch(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Return the next ``size`` pending IDs and the backlog size for each fetch type."""
    return ledger.get_pending_batch(
        read_table(spark, data_dir, "fetch_status"), size=size
    )


def request_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending fetch requests, each resuming where fetching stopped for its post."""
    return pages.build_pending_requests(
        materialize(_read_seeded_ledger(spark, data_dir)),
        _read_responses(spark, data_dir),
    )


def response_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses, flagging those whose request succeeded on another attempt."""
    raw_responses = _read_responses(spark, data_dir)
    invalid = responses.get_invalid_responses(
        materialize(responses.validate_responses(raw_responses).drop("body"))
    )
    path = f"{out_dir or create_scratch_folder(spark, 'quarantine')}/rejects"
    return write_table(responses.with_bodies(invalid, raw_responses), path).drop("body")


def id_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs in the CSV list, including duplicates."""
    return read_id_list(spark, copy_id_list(spark, data_dir))


def pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending ledger IDs for each fetch type."""
    fetch_status = read_table(spark, data_dir, "fetch_status")
    backlogs = {
        flag: ledger.get_pending_ids(fetch_status, flag) for flag in STATUS_COLUMNS
    }
    return keyed.union_with_label("status_column", backlogs)


def post_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage key and requested ID of each post response."""
    return (
        _read_validated_responses(spark, data_dir, "post")
        .select("response_id", "post_id", "post_key")
        .distinct()
    )


def check_post_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post responses that are JSON objects but have no ID."""
    invalid = _read_validated_responses(spark, data_dir, "post").filter(
        col("reason") == "no_post_id"
    )
    return invalid.select("response_id", "post_id", "fetch_at").distinct()


def check_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment pages that set ``has_more`` but have no next cursor."""
    invalid = _read_validated_responses(spark, data_dir, "comments").filter(
        col("reason") == "no_cursor"
    )
    return invalid.select(
        "response_id", "post_id", "page_cursor", "fetch_at"
    ).distinct()


def explode_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level comments of every fetched page, with their positions on the page."""
    page_comments = _read_page_comments(spark, data_dir)
    return page_comments.select(
        "response_id", "position", "comment_id", "post_id", "fetch_at"
    ).distinct()


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record of each fetched comment that is not already in the store."""
    incoming = _read_page_comments(spark, data_dir)
    existing = read_table(spark, data_dir, "raw_comments")
    new_comments = keyed.insert_if_absent(
        incoming, existing, "comment_id", *responses.ARRIVAL_ORDER, "position"
    )
    return new_comments.drop("raw_data")


def resolve_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination status of each post whose comments are pending."""
    pending_posts = _get_posts_pending_comments(spark, data_dir)
    validated = pages.validate_pages(_read_responses(spark, data_dir), pending_posts)
    return pages.get_pagination_status(
        pending_posts, validated, offered=F.sum("offered")
    )


def resolve_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid response for each pending post that has one."""
    pending_posts = ledger.get_pending_ids(
        _read_seeded_ledger(spark, data_dir), "post_fetched"
    )
    return responses.get_first_valid_responses(
        _read_validated_responses(spark, data_dir, "post")
    ).join(pending_posts, "post_id")


def mark_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with ``post_fetched`` set for every ID whose post is stored."""
    fetch_status = read_table(spark, data_dir, "fetch_status")
    raw_posts = read_table(spark, data_dir, "raw_posts")
    return merge_ledger_entries(
        fetch_status.unionByName(
            ledger.build_completion_entries(fetch_status, raw_posts, "post_fetched")
        )
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _read_validated_responses(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    return responses.validate_responses(
        _read_responses(spark, data_dir).filter(col("kind") == kind)
    )


def _read_page_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.explode_page_comments(
        responses.filter_parseable(_read_responses(spark, data_dir), "comments")
    )


def _read_seeded_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.add_pending_ids(
        read_table(spark, data_dir, "fetch_status"), id_list_scan(spark, data_dir)
    )


def _get_posts_pending_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        ledger.get_pending_ids(_read_seeded_ledger(spark, data_dir), "comment_fetched")
    )


def _ingest_one_table(
    spark: SparkSession, data_dir: str, table: str, key: str
) -> DataFrame:
    store = copy_store(spark, data_dir, table, "fetch_status")
    before = store.read(table)
    ingest(
        spark,
        copy_id_list(spark, data_dir),
        _read_responses(spark, data_dir),
        store.path,
        table,
    )
    after = store.read(table)
    return flag_matches(
        repartition_if_needed(after), _added_keys(before, after, key), key, "is_new"
    )


def _added_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    return materialize(after.select(key).join(before, key, "left_anti"))
