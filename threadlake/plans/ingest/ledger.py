"""The progress ledger, which tracks whether each post and its comments have been stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number

from threadlake.operators.keyed import union_by_name
from threadlake.sources.raw_store import STATUS_COLUMNS, RawStore, merge_ledger_entries


def build_entries(ids: DataFrame, status_column: str | None = None) -> DataFrame:
    """Build ledger entries for ``ids`` with only the ``status_column`` flag set, if given."""
    return ids.select(
        "post_id",
        *(lit(int(flag == status_column)).alias(flag) for flag in STATUS_COLUMNS),
    )


def build_new_entries(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Build one pending entry for each ID that is not yet in the ledger."""
    return build_entries(
        ids.select("post_id").distinct().join(ledger, "post_id", "left_anti")
    )


def build_completion_entries(
    ledger: DataFrame, ids: DataFrame, status_column: str
) -> DataFrame:
    """Build entries that set ``status_column`` for ``ids``, skipping unknown and finished IDs."""
    finished_ids = get_pending_ids(ledger, status_column).join(
        ids.select("post_id").distinct(), "post_id"
    )
    return build_entries(finished_ids, status_column)


def add_pending_ids(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the ledger with ``ids`` added as pending, preserving existing progress."""
    return merge_ledger_entries(
        ledger.select("post_id", *STATUS_COLUMNS).unionByName(build_entries(ids))
    )


def get_pending_ids(ledger: DataFrame, status_column: str) -> DataFrame:
    """Return the IDs whose ``status_column`` flag is not yet set."""
    if status_column not in STATUS_COLUMNS:
        raise ValueError(
            f"Unknown status column {status_column!r}; use one of {STATUS_COLUMNS}"
        )
    return ledger.filter(col(status_column) == 0).select("post_id")


def get_pending_batch(
    ledger: DataFrame, status_columns: Sequence[str] = STATUS_COLUMNS, size: int = 50
) -> DataFrame:
    """Return the first ``size`` pending IDs for each status column, with its total backlog size."""
    backlogs = [
        get_pending_ids(ledger, flag).select(
            lit(flag).alias("status_column"), "post_id"
        )
        for flag in status_columns
    ]
    batch = union_by_name(
        backlog.orderBy("post_id").limit(size) for backlog in backlogs
    )
    totals = (
        union_by_name(backlogs)
        .groupBy("status_column")
        .agg(count("*").alias("pending_total"))
    )
    position = row_number().over(Window.partitionBy("status_column").orderBy("post_id"))
    return batch.withColumn("position", position).join(totals, "status_column")


def get_store_progress(store: RawStore) -> DataFrame:
    """Return a store's ledger with each post's ``post_stored`` flag and root comment count."""
    posts = store.read("posts").select("post_id", lit(True).alias("post_stored"))
    root_counts = (
        store.read("comments").groupBy("post_id").agg(count("*").alias("stored_roots"))
    )
    joined = (
        store.ledger()
        .join(posts, "post_id", "left")
        .join(root_counts, "post_id", "left")
    )
    return joined.fillna({"post_stored": False, "stored_roots": 0})
