"""An append-only table that writes each append to a new directory, so files are never moved."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from threadlake.runtime import files
from threadlake.schemas import Fields, to_table_ddl
from threadlake.sources.tables import empty_table


@dataclass(frozen=True)
class MultipartTable:
    """A table made up of a directory's committed parts and any top-level Parquet files.

    A part is visible only once Spark writes its ``_SUCCESS`` marker, so an interrupted append
    exposes no partial data. Part names are unique, so concurrent appends are safe.
    """

    spark: SparkSession
    path: str
    fields: Fields

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as a new part and return the number of rows written.

        An empty part is discarded unless it is the first, which is kept to record the schema.
        """
        part = files.ManagedFolder(self.spark, self.path, f"_part={time.time_ns()}")
        observation = Observation()
        try:
            writer = df.observe(observation, count("*").alias("rows")).write.mode(
                "append"
            )
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.parquet(part.path)
        except BaseException:
            part.remove()
            raise
        part.keep()
        if not observation.get["rows"] and len(self._locations()) > 1:
            part.remove()
        return observation.get["rows"]

    def read(self, as_written: bool = False) -> DataFrame:
        """Read the table using ``fields``, or the schema of its oldest files if ``as_written``."""
        locations = self._locations()
        if not locations:
            return empty_table(self.spark, self.fields)
        file_schema = (
            self.spark.read.parquet(locations[0]).schema if as_written else None
        )
        return self.spark.read.schema(file_schema or to_table_ddl(self.fields)).parquet(
            *locations
        )

    def _locations(self) -> list[str]:
        """Return the table's data paths, oldest first."""
        top_level_glob = f"{self.path}/*.parquet"
        markers = sorted(files.glob_paths(self.spark, f"{self.path}/_part=*/_SUCCESS"))
        parts = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return (
            [top_level_glob, *parts]
            if files.glob_exists(self.spark, top_level_glob)
            else parts
        )
