"""Deduplication, top-N selection and merges by key for tables without constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with ``union_by_name``, prepending each table's name as ``label_col``."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1.

    Spark applies the rank limit both before and after the shuffle, so each task shuffles at most
    ``n`` rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Null is treated as a regular key."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def insert_if_absent(
    incoming: DataFrame, existing: DataFrame, key: str, *order_by: Column | str
) -> DataFrame:
    """Return the rows to append, with first-write-wins semantics per key within and across runs."""
    return first_per_key(incoming, [key], *order_by).join(
        existing.select(key), key, "left_anti"
    )


def detect_upserts(
    existing: DataFrame, incoming: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return incoming rows with a new key or a strictly newer version, tagged with an ``action``.

    The action is ``inserted`` or ``updated``. Both tables must have one row per key.
    """
    stored_version = col("_stored_version")
    return (
        incoming.join(
            existing.select(key, col(version_col).alias("_stored_version")), key, "left"
        )
        .filter(stored_version.isNull() | (col(version_col) > stored_version))
        .withColumn(
            "action", when(stored_version.isNull(), "inserted").otherwise("updated")
        )
        .drop("_stored_version")
    )


def apply_changes(existing: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows from ``changes`` and delete those whose ``action`` is ``deleted``.

    New columns in ``changes`` are added to the schema.
    """
    upserts = changes.filter(col("action") != "deleted").drop("action")
    return union_by_name(
        [existing.join(changes.select(key), key, "left_anti"), upserts]
    )
