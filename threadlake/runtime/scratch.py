"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor and cuts the lineage. Unlike a cached one it is also read
back by column and with its true size, so Spark broadcasts it only if it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from threadlake.runtime.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set unless in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = ManagedFolder(spark, tempfile.gettempdir(), "threadlake").path
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, deleted when its ``scratch_scope`` or the application exits."""
    return _create_managed_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside this block on exit.

    Jobs that write their results elsewhere run in a scope so that long-running applications,
    such as streaming jobs, do not accumulate intermediate tables.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back to avoid recomputation."""
    spark = df.sparkSession
    folder = _create_managed_folder(spark, "table")
    df.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *aggregates)), observation.get


def materialize_with_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or only those matching ``where`` if given."""
    count = F.count("*") if where is None else count_if(where)
    materialized_df, metrics = materialize_with_metrics(df, count=count)
    return materialized_df, metrics["count"]


def release_materialized(df: DataFrame) -> None:
    """Delete a materialized table that is no longer needed. No-op for other DataFrames."""
    if folder := _materialized_folders.pop(df, None):
        folder.remove()


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, get_shared_folder(spark), f"threadlake-{label}")
    scope = _scope.get()
    if scope is not None:
        scope.append(folder)
    return folder
