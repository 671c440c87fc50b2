"""Write a table as balanced shards in seeded random order, using a two-pass external shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from threadlake.llm.frames import choose_group_count, unwrap_row, row_struct
from threadlake.operators.ordered import with_exclusive_prefix_sum
from threadlake.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from threadlake.runtime.session import eager_shuffle_cleanup

_MIN_BUCKETS = 64
_TASK_BYTES = 128 << 20
_BUCKETS_PER_BLOCK = 4096


def write_shuffled_shards(
    df: DataFrame,
    path: str,
    shards: int = 8,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Shuffle all rows, write them to the new directory ``path`` and return the written table.

    Each row gets a ``shard`` (the partition column) and a ``slot`` (its zero-based index in the
    shard). Shard row counts differ by at most one. The first pass partitions rows by a seeded hash
    into buckets of about ``bucket_bytes``. The second shuffles each bucket in memory with
    Fisher-Yates, then splits the concatenated buckets into shards. The task count scales with the
    table so that each task processes about 128 MB.

    The output depends only on the rows and arguments, not on input order, partitioning or task
    retries. Nulls are treated as ordinary values, duplicate rows are shuffled independently, and
    an empty table produces no data files. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if min(shards, bucket_bytes) < 1 or seed < 0:
        raise ValueError(
            "shards and bucket_bytes must be positive, and the seed not negative"
        )
    with scratch_scope(), eager_shuffle_cleanup(df.sparkSession):
        keyed = _with_key_and_size(df, seed)
        unique_keys, metrics = materialize_with_metrics(
            keyed.groupBy("key").agg(
                count("*").alias("copies"), F.sum("size").alias("size")
            ),
            count=F.sum("copies"),
            size=F.sum("size"),
            most_copies=F.max("copies"),
        )
        if (metrics["most_copies"] or 0) > 1:
            unique_keys = keyed = materialize(_salt_duplicate_keys(keyed))
        total_bytes = metrics["size"] or 0
        num_buckets = max(_MIN_BUCKETS, -(-total_bytes // bucket_bytes))
        bucket = pmod("key", lit(num_buckets)).alias("bucket")

        offsets = _compute_bucket_offsets(unique_keys.groupBy(bucket).count())
        num_tasks = choose_group_count(df, total_bytes, _TASK_BYTES)
        shuffled = _shuffle_buckets(
            keyed.select("row", "key", bucket), offsets, seed, num_tasks
        )
        sharded = unwrap_row(shuffled, **_shard_and_slot(metrics["count"] or 1, shards))
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(items: list, rng: np.random.Generator) -> list:
    """Shuffle a list in place and return it. Every permutation is equally likely."""
    indices = np.arange(len(items) - 1, 0, -1)
    for i, j in zip(indices.tolist(), rng.integers(indices + 1).tolist()):
        items[i], items[j] = items[j], items[i]
    return items


def _shuffle_buckets(
    bucketed: DataFrame, offsets: DataFrame, seed: int, num_tasks: int
) -> DataFrame:
    """Assign each ``row`` its shuffled global ``position``. Deterministic across task retries."""
    schema = StructType([bucketed.schema["row"], StructField("position", LongType())])
    arrow_schema = to_arrow_schema(schema)

    def shuffle_bucket(rows: pa.Table, offset_table: pa.Table) -> pa.Table:
        if offset_table["count"].to_pylist() != [len(rows)]:
            raise ValueError("The input changed between the two passes")
        [offset] = offset_table.to_pylist()
        rng = np.random.default_rng([seed, offset["bucket"]])
        order = fisher_yates(pc.sort_indices(rows["key"]).to_pylist(), rng)
        positions = offset["position"] + np.arange(len(rows))
        return pa.table([rows["row"].take(order), positions], schema=arrow_schema)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartition(num_tasks, "bucket").groupBy("bucket")

    return (
        group_by_bucket(bucketed)
        .cogroup(group_by_bucket(offsets))
        .applyInArrow(shuffle_bucket, schema)
    )


def _with_key_and_size(df: DataFrame, seed: int) -> DataFrame:
    values = [_as_bytes(field) for field in df.schema]
    size = sum((coalesce(octet_length(value), lit(0)) + 8 for value in values), lit(0))
    key = xxhash64(lit(seed), *values, *map(isnull, values))
    return df.select(row_struct()).withColumns({"key": key, "size": size})


def _as_bytes(field: StructField) -> Column:
    """Return a field of ``row`` as a string or binary column for hashing and size estimation."""
    value = col("row")[field.name]
    if field.dataType == TimestampType():
        value = unix_micros(value)
    return value if field.dataType == BinaryType() else value.cast("string")


def _salt_duplicate_keys(keyed: DataFrame) -> DataFrame:
    """Give each duplicate row its own salted key, expanding hot keys across multiple tasks."""
    last_index = col("count") - 1
    salts = sequence("first", least(col("first") + _BUCKETS_PER_BLOCK - 1, last_index))
    return (
        keyed.groupBy("key", "row")
        .count()
        .withColumn(
            "first", explode(sequence(lit(0), last_index, lit(_BUCKETS_PER_BLOCK)))
        )
        .repartition("key", "first")
        .withColumn("copy", explode(salts))
        .select("row", xxhash64("key", "copy").alias("key"))
    )


def _compute_bucket_offsets(counts: DataFrame) -> DataFrame:
    """Compute each bucket's row offset. The single-task step sees one total per 4,096 buckets."""
    block = floor(col("bucket") / _BUCKETS_PER_BLOCK)
    return with_exclusive_prefix_sum(counts, [], block, ["bucket"], "count", "position")


def _shard_and_slot(total: int, shards: int) -> dict[str, Column]:
    shard = call_function("div", col("position") * shards, lit(total))
    shard_start = call_function("div", shard * total + shards - 1, lit(shards))
    return {"slot": col("position") - shard_start, "shard": shard.cast("int")}
