"""Build a raw store from existing ones. Sources are not modified and the target must be new."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, min_by, struct

from threadlake.functions.time import to_instant
from threadlake.operators.joins import lookup_join, flag_matches
from threadlake.operators.keyed import first_per_key, union_by_name, union_with_label
from threadlake.plans.prepare.rules import Rules
from threadlake.plans.quality.collection import coverage
from threadlake.runtime.scratch import materialize, scratch_scope
from threadlake.runtime.session import run_concurrently_by_name
from threadlake.sources.raw_store import (
    EXPORT_TABLE_NAMES,
    TABLES,
    RawStore,
    merge_ledger_entries,
    write_store,
)
from threadlake.sources.sqlite import read_sqlite, get_sqlite_columns
from threadlake.sources.tables import conform_to_schema

ROW_KEYS = {
    "posts": "post_id",
    "comments": "comment_id",
    "fetch_status": "post_id",
    "rejects": "response_id",
}


def compact_store(store: RawStore, target_dir: str) -> RawStore:
    """Rewrite a store, merging its ledger entries and compacting small files.

    Run this between ingest runs, and point later runs at the new store.
    """
    tables = {
        name: df.hint("rebalance") for name, df in _read_store_tables(store).items()
    }
    return write_store(store.spark, target_dir, tables)


def import_sqlite_store(
    spark: SparkSession, databases: str | Sequence[str], target_dir: str
) -> RawStore:
    """Import the ``posts``, ``comments`` and ``fetch_status`` tables of SQLite files into a store.

    Each table must have the store's columns, with ``fetch_at`` as ISO 8601 text; only the ledger
    is optional. The files must hold disjoint rows of one collection, as nothing is filtered or
    repaired. Ingest can then resume where the collection stopped.
    """
    paths_by_table = {table: [] for table in EXPORT_TABLE_NAMES}
    for path in [databases] if isinstance(databases, str) else databases:
        for table in EXPORT_TABLE_NAMES:
            if columns := get_sqlite_columns(path, table):
                paths_by_table[table].append(path)
            elif table != "fetch_status":
                raise ValueError(f"{path} lacks the table {table}")
            if columns and (missing := sorted(set(TABLES[table]) - set(columns))):
                raise ValueError(
                    f"Table {table} of {path} lacks the column(s) {','.join(missing)}"
                )

    def read_source_table(table: str) -> DataFrame:
        df = read_sqlite(spark, paths_by_table[table], table, list(TABLES[table]))
        if "fetch_at" in df.columns:
            df = df.withColumn("fetch_at", to_instant(col("fetch_at")))
        return conform_to_schema(df, TABLES[table])

    with scratch_scope():
        return write_store(
            spark,
            target_dir,
            run_concurrently_by_name(spark, read_source_table, EXPORT_TABLE_NAMES),
        )


def merge_stores(stores: Sequence[RawStore], target_dir: str) -> RawStore:
    """Merge stores from separate runs, preserving the progress of each.

    Posts and reply trees are deduplicated by keeping the entire earliest fetch, with ties broken
    by store order. A status flag is set if it is set in any ledger. Rejected responses are not
    merged, because response IDs are specific to each run.
    """
    tables = {
        name: first_per_key(
            _union_across_stores(stores, name), [ROW_KEYS[name]], "fetch_at", "source"
        )
        for name in ("posts", "comments")
    }
    tables = {name: df.drop("source") for name, df in tables.items()}
    tables["fetch_status"] = merge_ledger_entries(
        union_by_name(store.read("fetch_status") for store in stores)
    )
    return write_store(stores[0].spark, target_dir, tables)


def get_merge_lineage(stores: Sequence[RawStore]) -> DataFrame:
    """Return each merged row's ``stores`` count and, for raw rows, its 1-based ``source`` index."""

    def get_table_lineage(table: str) -> DataFrame:
        aggregations = [count_distinct("source").cast("int").alias("stores")]
        if table != "fetch_status":
            aggregations.append(
                min_by("source", struct("fetch_at", "source")).alias("source")
            )
        return (
            _union_across_stores(stores, table)
            .groupBy(col(ROW_KEYS[table]).alias("row_id"))
            .agg(*aggregations)
        )

    return union_with_label(
        "table_name", {table: get_table_lineage(table) for table in EXPORT_TABLE_NAMES}
    )


def reopen_incomplete(
    store: RawStore, target_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Write a new store in which fetches marked complete prematurely are reset to pending.

    A post is reopened if it is not stored. Comments are reopened if they were fetched while their
    window was still open, and their reply trees are dropped, since they would block newer versions.
    Returns the affected IDs with ``post_reopened``, ``comments_reopened`` and ``roots_removed``.
    The operation is idempotent: rerunning it on the new store reopens nothing.
    """
    tables = _read_store_tables(store)
    fetched_early = coverage(store.read("posts"), store.read("comments"), rules).filter(
        "window_open"
    )
    ledger = flag_matches(tables["fetch_status"], tables["posts"], "post_id", "stored")
    reopen_flags = {
        "post_reopened": (col("post_fetched") == 1) & ~col("stored"),
        "comments_reopened": (col("comment_fetched") == 1) & col("early"),
    }
    ledger = materialize(
        flag_matches(ledger, fetched_early, "post_id", "early").withColumns(
            reopen_flags
        )
    )

    refetch_ids = materialize(ledger.filter("comments_reopened").select("post_id"))
    removed_by_post = lookup_join(tables["comments"], refetch_ids, "post_id").groupBy(
        "post_id"
    )
    tables["comments"] = lookup_join(
        tables["comments"], refetch_ids, "post_id", "left_anti"
    )
    tables["fetch_status"] = ledger.selectExpr(
        "post_id",
        "if(post_reopened, 0, post_fetched) AS post_fetched",
        "if(comments_reopened, 0, comment_fetched) AS comment_fetched",
    )
    write_store(store.spark, target_dir, tables)
    return (
        ledger.filter("post_reopened OR comments_reopened")
        .select("post_id", *reopen_flags)
        .join(removed_by_post.agg(count("*").alias("roots_removed")), "post_id", "left")
        .fillna({"roots_removed": 0})
    )


def list_rows(store: RawStore) -> DataFrame:
    """Union a store's raw rows and ledger into one table keyed by ``table_name`` and ``row_id``."""
    tables = {name: store.read(name) for name in EXPORT_TABLE_NAMES} | {
        "fetch_status": store.ledger()
    }
    keyed_tables = {
        name: tables[name].selectExpr(f"{ROW_KEYS[name]} AS row_id", "*")
        for name in tables
    }
    return union_with_label("table_name", keyed_tables).drop("comment_id")


def _read_store_tables(store: RawStore) -> dict[str, DataFrame]:
    tables = {name: store.read(name, as_written=True) for name in TABLES}
    return tables | {"fetch_status": store.ledger()}


def _union_across_stores(stores: Sequence[RawStore], table: str) -> DataFrame:
    return union_with_label(
        "source", {index: store.read(table) for index, store in enumerate(stores, 1)}
    )
