"""Parallelize expensive per-row work, such as JSON parsing, and avoid recomputing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, spark_partition_id

_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_BYTES_FOR_SKEW_CHECK = 4 * 1024 * 1024
_MAX_ROW_GROUP_BYTES = 256 * 1024 * 1024


def compute_once(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of re-evaluating its expression.

    Catalyst pushes a filter through a projection by inlining the projected expression. Wrapping
    the expression in a generator blocks that predicate pushdown.
    """
    return rows.withColumn(output_col, explode(array(expr)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition an input that has too few files or row groups to use the available cores.

    Large inputs already have enough splits and are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        num_tasks < 2
        or size_bytes >= num_cores * _MAX_ROW_GROUP_BYTES
        or not (files := rows.inputFiles())
    ):
        return rows
    is_skewed = (
        len(files) < num_tasks
        if size_bytes < _MIN_BYTES_FOR_SKEW_CHECK
        else _max_partition_fraction(rows) >= 2 / num_tasks
    )
    return rows.repartition(num_tasks) if is_skewed else rows


def _max_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, without reading any columns."""
    partition_counts = rows.groupBy(spark_partition_id()).count()
    return partition_counts.agg(F.max("count") / F.sum("count")).first()[0] or 0.0
