"""Tables written in numbered batches, for streaming and incremental jobs.

Each attempt at a batch writes to its own Parquet directory, and readers use the latest committed
attempt. A job can therefore stop at any point and replay its last batch without deleting files
that a reader is using.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import first_per_key
from threadlake.runtime import files


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    path: str

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(self._committed())

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch as a new attempt that supersedes any previous attempts."""
        prefix = f"{self.path}/_batch={batch_id}/_attempt="
        attempts = (
            _parse_batch_and_attempt(path)[1]
            for path in files.glob_paths(self.spark, f"{prefix}*")
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{prefix}{max(attempts, default=0) + 1}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch ID in a ``_batch`` column.

        The schema comes from the last batch, so later batches may add columns.
        """
        committed = self._committed()
        paths = [
            committed[batch_id]
            for batch_id in (committed if batch_ids is None else batch_ids)
        ]
        if not paths:
            raise FileNotFoundError(f"No batch has been written to {self.path}")
        schema = self.spark.read.parquet(paths[-1]).schema.add("_batch", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("_attempt")

    def _committed(self) -> dict[int, str]:
        """Map each batch ID to the path of its latest committed attempt, ordered by batch ID."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/_batch=*/_attempt=*/_SUCCESS"
        )
        paths = sorted(
            (marker.removesuffix("/_SUCCESS") for marker in markers),
            key=_parse_batch_and_attempt,
        )
        return {_parse_batch_and_attempt(path)[0]: path for path in paths}


class UpsertTable:
    """A merge-on-read table with one row per key.

    Batches store only changes, so write cost scales with the number of changed rows. A full
    snapshot is written every ``snapshot_every`` batches, and reads start from the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ) -> None:
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._changes = BatchTable(spark, f"{path}/changes")
        self._snapshots = BatchTable(spark, f"{path}/snapshots")

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self._changes.next_batch(), self._snapshots.next_batch())

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``. Keys must be unique across both."""
        changes_df = df.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes.write(changes_df, batch_id)
        if (
            batch_id + 1
        ) % self.snapshot_every == 0 and batch_id not in self._snapshots.batches():
            self.replace(self.read(batch_id), batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as a full snapshot, replacing the table's contents as of ``batch_id``."""
        self._snapshots.write(df.withColumn("_removed", lit(False)), batch_id)

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the given batch (the latest by default).

        ``among`` holds some or all key columns and filters rows with a semi join before the merge.
        """
        end_id = self.next_batch() - 1 if as_of is None else as_of
        snapshot_id = max(
            (batch_id for batch_id in self._snapshots.batches() if batch_id <= end_id),
            default=-1,
        )
        change_ids = [
            batch_id
            for batch_id in self._changes.batches()
            if snapshot_id < batch_id <= end_id
        ]
        df = (
            self._snapshots.read([snapshot_id])
            if snapshot_id >= 0
            else self._changes.read(change_ids)
        )
        if snapshot_id >= 0 and change_ids:
            df = self._changes.read(change_ids).unionByName(
                df, allowMissingColumns=True
            )
        if among is not None:
            df = lookup_join(df, among, among.columns, "left_semi")
        if len(change_ids) + (snapshot_id >= 0) > 1:
            df = first_per_key(df, self.keys, desc("_batch"))
        return df.filter(~col("_removed")).drop("_removed", "_batch")


def _parse_batch_and_attempt(folder: str) -> list[int]:
    return [int(segment.partition("=")[2]) for segment in folder.split("/")[-2:]]
