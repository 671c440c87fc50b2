"""The collector's raw store: a single-writer directory of append-only Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadlake import schemas
from threadlake.runtime import files
from threadlake.runtime.session import run_concurrently_by_name
from threadlake.sources.parts import MultipartTable
from threadlake.sources.tables import empty_table

TABLES = {
    "posts": schemas.RAW_POSTS,
    "comments": schemas.RAW_COMMENTS,
    "fetch_status": schemas.LEDGER,
    "rejects": schemas.REJECTS,
}
# Maps store table names to their names in an export directory of ``<name>.parquet`` tables.
EXPORT_TABLE_NAMES = {
    "posts": "raw_posts",
    "comments": "raw_comments",
    "fetch_status": "fetch_status",
}
STATUS_COLUMNS = ("post_fetched", "comment_fetched")


@dataclass(frozen=True)
class RawStore:
    """Storage for raw posts, raw comments, rejected responses and progress ledger entries."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        """Return the path of a table's directory."""
        return f"{self.path}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table exists in the store."""
        return files.exists(self.spark, self.location(table))

    def create(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        run_concurrently_by_name(
            self.spark, self._create, [table for table in TABLES if not self.has(table)]
        )

    def read(self, table: str, as_written: bool = False) -> DataFrame:
        """Read a table with its declared schema, or its stored schema if ``as_written``."""
        return self._parts(table).read(as_written)

    def append(self, table: str, df: DataFrame) -> int:
        """Cast ``df`` to the table's schema, append it and return the number of rows written."""
        columns = (col(name).cast(dtype) for name, dtype in TABLES[table].items())
        return self._parts(table).append(df.select(*columns))

    def ledger(self) -> DataFrame:
        """Return the progress ledger, with one row per post ID."""
        return merge_ledger_entries(self.read("fetch_status"))

    def _create(self, table: str) -> None:
        self.append(table, empty_table(self.spark, TABLES[table]))

    def _parts(self, table: str) -> MultipartTable:
        return MultipartTable(self.spark, self.location(table), TABLES[table])


def write_store(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame]
) -> RawStore:
    """Initialize a store with the given tables, failing if any of them already exists."""
    store = RawStore(spark, path)
    if existing_paths := [
        store.location(table) for table in tables if store.has(table)
    ]:
        raise FileExistsError(
            f"A new store cannot be written over {', '.join(existing_paths)}"
        )

    def write(table: str) -> int:
        return MultipartTable(spark, store.location(table), TABLES[table]).append(
            tables[table]
        )

    run_concurrently_by_name(spark, write, tables)
    return store


def read_stored_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the raw ``posts`` and ``comments`` from a store or its export, skipping missing tables.

    No schema is enforced, so each table has the columns it was written with.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no raw store at {path}; run ingest first")
    store, tables = RawStore(spark, path), {}
    for table in ("posts", "comments"):
        export_path = f"{path}/{EXPORT_TABLE_NAMES[table]}.parquet"
        if store.has(table):
            tables[table] = store.read(table, as_written=True)
        elif files.exists(spark, export_path):
            tables[table] = spark.read.parquet(export_path)
    return tables


def merge_ledger_entries(entries_df: DataFrame) -> DataFrame:
    """Aggregate ledger entries to one row per post ID. A flag is set if any entry sets it."""
    return entries_df.groupBy("post_id").agg(
        *(F.max(flag).alias(flag) for flag in STATUS_COLUMNS)
    )
