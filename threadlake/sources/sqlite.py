"""Read SQLite tables in parallel, for migrating data collected on a single machine to Spark.

SQLite can only open local paths, so the files must be on a volume that is also mounted on the
executors. They are opened read-only and must not be modified during the read.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadlake.runtime.scratch import materialize_with_count

ROWS_PER_TASK = 100_000
_ROWS_PER_FETCH = 1000


def get_sqlite_columns(path: str, table: str) -> list[str]:
    """Return a table's column names, or an empty list if the table does not exist."""
    with closing(sqlite3.connect(_build_read_only_uri(path), uri=True)) as connection:
        cursor = connection.execute("SELECT name FROM pragma_table_info(?)", [table])
        return [name for (name,) in cursor]


def read_sqlite(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: str,
    columns: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Read the given columns as strings from one or more SQLite files.

    The first column must be the primary key. One task per file computes key ranges with an
    index-only scan, then one task per range reads the rows.
    """
    uris = [
        _build_read_only_uri(path)
        for path in ([paths] if isinstance(paths, str) else paths)
    ]
    key = f"[{columns[0]}]"
    select_list = ", ".join(f"CAST([{name}] AS TEXT)" for name in columns)
    row_number_sql = (
        f"SELECT {key} AS k, row_number() OVER (ORDER BY {key}) - 1 AS n FROM [{table}]"
    )
    bounds_sql = f"SELECT quote(k) FROM ({row_number_sql} WHERE k IS NOT NULL) WHERE n % ? = 0 ORDER BY n"

    def compute_key_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (
            uris[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            with closing(sqlite3.connect(uri, uri=True)) as connection:
                bounds = [
                    bound
                    for (bound,) in connection.execute(bounds_sql, [rows_per_task])
                ]
            ranges = [
                f"{key} >= {lower} AND {key} < {upper}"
                for lower, upper in pairwise(bounds)
            ]
            ranges += [
                f"{key} IS NULL",
                *(f"{key} >= {lower}" for lower in bounds[-1:]),
            ]
            yield pa.record_batch({"uri": [uri] * len(ranges), "range": ranges})

    def read_key_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch.to_pylist()):
            with closing(sqlite3.connect(task["uri"], uri=True)) as connection:
                cursor = connection.execute(
                    f"SELECT {select_list} FROM [{table}] WHERE {task['range']}"
                )
                while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                    arrays = [pa.array(values, pa.string()) for values in zip(*rows)]
                    yield pa.record_batch(arrays, list(columns))

    file_indexes_df = spark.range(len(uris), numPartitions=max(len(uris), 1))
    tasks_df, num_tasks = materialize_with_count(
        file_indexes_df.mapInArrow(compute_key_ranges, "uri string, range string")
    )
    schema = ", ".join(f"`{name}` string" for name in columns)
    return tasks_df.repartition(max(num_tasks, 1)).mapInArrow(read_key_ranges, schema)


def _build_read_only_uri(path: str) -> str:
    return f"{Path(path).resolve(strict=True).as_uri()}?mode=ro"
