"""Backfill a streaming job from static tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, xxhash64

from threadlake.operators.parsing import estimated_bytes, repartition_if_needed
from threadlake.runtime.scratch import create_scratch_folder
from threadlake.runtime.session import (
    run_concurrently,
    settings,
    get_shuffle_partitions,
)
from threadlake.streaming.job import StreamJob

BATCHES = 3

_BYTES_PER_PARTITION = 32 * 1024 * 1024


def replay(
    job: StreamJob,
    *tables: DataFrame,
    order: Column | None = None,
    num_batches: int = BATCHES,
) -> DataFrame:
    """Replay the tables through the job in batches and return its final result.

    The job stops after each batch and resumes from its checkpoint, like a scheduled run. Rows are
    split into batches by ranges of the numeric ``order`` column if given. Otherwise they are split
    by a hash of each table's first column, so that most rows arrive late.
    """
    spark = job.spark
    batch_id_cols = [_assign_batch_number(df, order, num_batches) for df in tables]
    landing_dirs = [create_scratch_folder(spark, "landing") for _ in tables]
    for batch_id in range(num_batches):
        write_actions = (
            partial(
                repartition_if_needed(
                    df.filter(batch_id_col == batch_id)
                ).write.parquet,
                f"{landing_dir}/{batch_id}",
            )
            for df, batch_id_col, landing_dir in zip(
                tables, batch_id_cols, landing_dirs
            )
        )
        run_concurrently(spark, *write_actions)
        with settings(
            spark,
            {"spark.sql.shuffle.partitions": str(_estimate_state_partitions(*tables))},
        ):
            query = job.start(*(f"{landing_dir}/*" for landing_dir in landing_dirs))
        query.awaitTermination()
    return job.result()


def _assign_batch_number(
    df: DataFrame, order: Column | None, num_batches: int
) -> Column:
    if order is None:
        return pmod(xxhash64(df.columns[0]), lit(num_batches))
    quantiles = [(batch_id + 1) / num_batches for batch_id in range(num_batches)]
    upper_bounds = df.select(percentile_approx(order, quantiles)).first()[0] or []
    return sum(((order > bound).cast("int") for bound in upper_bounds[:-1]), lit(0))


def _estimate_state_partitions(*tables: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced for small inputs.

    Spark never coalesces state store partitions, so they must be sized up front.
    """
    spark = tables[0].sparkSession
    target_partitions = sum(map(estimated_bytes, tables)) // _BYTES_PER_PARTITION
    return min(
        get_shuffle_partitions(spark),
        max(target_partitions, spark.sparkContext.defaultParallelism),
    )
