"""Read and write plain Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadlake.runtime import files
from threadlake.runtime.session import run_concurrently_by_name
from threadlake.schemas import Fields


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (file or directory) in ``data_dir``, falling back to ``<name>``."""
    path = f"{data_dir}/{name}.parquet"
    return spark.read.parquet(
        path if files.exists(spark, path) else f"{data_dir}/{name}"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, listing their files concurrently."""
    return list(
        run_concurrently_by_name(
            spark, partial(read_table, spark, data_dir), names
        ).values()
    )


def read_raw(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw posts and raw comments from ``data_dir``."""
    return read_tables(spark, data_dir, "raw_posts", "raw_comments")


def read_archive(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the archived posts and comments from ``data_dir``."""
    return read_tables(spark, data_dir, "archive_posts", "archive_comments")


def empty_table(spark: SparkSession, fields: Fields) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0, numPartitions=1).select(), fields)


def conform_to_schema(df: DataFrame, fields: Fields) -> DataFrame:
    """Select and cast columns to match the given schema, filling missing columns with null."""
    columns = {name: col(name) if name in df.columns else lit(None) for name in fields}
    return df.select(
        *(columns[name].cast(dtype).alias(name) for name, dtype in fields.items())
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table to ``<output_dir>/<name>`` concurrently, using ``write_table``."""

    def write(name: str) -> DataFrame:
        return write_table(tables[name], f"{output_dir}/{name}")

    return run_concurrently_by_name(
        next(iter(tables.values())).sparkSession, write, tables
    )
