"""Base classes for streaming jobs. Each job stores its checkpoint and tables in one directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadlake.runtime.scratch import scratch_scope
from threadlake.runtime.session import settings
from threadlake.schemas import Fields, to_table_ddl
from threadlake.sources.batches import UpsertTable

# State is unbounded without a watermark, so keep it on disk. Session config takes precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that streams Parquet files from one landing directory per schema in ``inputs``."""

    inputs: Sequence[Fields]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's output table."""

    def start(
        self,
        *landing_dirs: str,
        every: str | None = None,
        max_bytes_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval, e.g. ``1 minute``.

        Without ``every``, the query processes all available files and then stops.
        """
        streams = []
        for fields, path in zip(self.inputs, landing_dirs, strict=True):
            reader = self.spark.readStream.schema(to_table_ddl(fields))
            if max_bytes_per_batch:
                reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
            streams.append(reader.parquet(path))
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        state_conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        # The query copies the session config on start, so a temporary override is enough.
        with settings(self.spark, state_conf):
            return writer.trigger(**trigger).start()

    def catch_up(self, *landing_dirs: str) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(*landing_dirs).awaitTermination()


class ForeachBatchJob(StreamJob):
    """A ``foreachBatch`` job. Micro-batches may be replayed, so ``process`` must be idempotent."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch_df, batch_id)

        return streams[0].writeStream.foreachBatch(process_and_clean_up)


class AggregatingJob(StreamJob):
    """A streaming aggregation job that upserts the groups updated by each micro-batch."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.keys)

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate the input stream by ``keys``."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        update_writer = self.aggregate(*streams).writeStream.outputMode("update")
        return update_writer.foreachBatch(self.table.upsert)

    def result(self) -> DataFrame:
        return self.table.read()
