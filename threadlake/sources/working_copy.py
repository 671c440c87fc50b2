"""Writable copies of exported tables, so jobs that write can run against a read-only export."""

from __future__ import annotations

from pyspark.sql import SparkSession

from threadlake.runtime.scratch import create_scratch_folder
from threadlake.sources.raw_store import EXPORT_TABLE_NAMES, RawStore, write_store
from threadlake.sources.tables import read_table, read_tables


def copy_store(spark: SparkSession, data_dir: str, *tables: str) -> RawStore:
    """Copy the given tables (all by default) from a raw store export into a scratch store."""
    names = tables or tuple(EXPORT_TABLE_NAMES)
    exported_dfs = read_tables(
        spark, data_dir, *(EXPORT_TABLE_NAMES[name] for name in names)
    )
    return write_store(
        spark, create_scratch_folder(spark, "store"), dict(zip(names, exported_dfs))
    )


def copy_id_list(spark: SparkSession, data_dir: str) -> str:
    """Write the ``post_id_lines`` table as CSV to a scratch directory and return its path."""
    path = f"{create_scratch_folder(spark, 'ids')}/post_ids"
    read_table(spark, data_dir, "post_id_lines").select("line_text").write.text(path)
    return path
