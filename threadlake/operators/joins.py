"""Joins between a skewed fact table and a dimension table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from threadlake.operators.parsing import estimated_bytes
from threadlake.runtime.session import get_shuffle_partitions

_MIN_SALT_BUCKETS = 1024
_MAX_HOT_KEYS = 100_000
_BLOOM_WORDS = 1 << 20
_MIN_BYTES_TO_SALT = 8 * 1024 * 1024


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    step relies on the join's partitioning. Grouping the dimension or the result by the join key
    silently disables this. Adding a hash of the key to the join keys gives the join its own
    partitioning, so both conditions hold. Spark may still broadcast the dimension instead, based
    on its size estimate.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    cast_keys = (col(key).try_cast(facts.schema[key].dataType) for key in join_keys)
    key_hash = xxhash64(*cast_keys).alias("_digest")
    joined = facts.select("*", key_hash).join(
        dimension.select("*", key_hash), ["_digest", *join_keys], how
    )
    return joined.drop("_digest")


def shuffle_lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` without broadcasting either side, for state in iterative algorithms.

    A broadcast would collect the entire state to the driver on every iteration.
    """
    return lookup_join(facts, dimension.hint("shuffle_hash"), on, how)


def is_broadcastable(dimension: DataFrame) -> bool:
    """Return whether the dimension's estimated size is within Spark's auto-broadcast threshold."""
    threshold = dimension.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimated_bytes(dimension) <= threshold


def bloom_prefilter(facts: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep the facts that match ``keys``, plus some false positives, without shuffling the facts.

    Only a Bloom filter of the keys, at most about a million 64-bit words, is broadcast. Its false
    positive rate is low up to roughly ten million keys and rises beyond that.
    """
    word_index = pmod(xxhash64(on), lit(_BLOOM_WORDS)).alias("_word")
    one = lit(1).cast("bigint")
    hash_bits = (
        call_function("shiftleft", one, F.hash(lit(seed), on)) for seed in range(3)
    )
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), hash_bits)
    bloom_filter = keys.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    joined = facts.select("*", word_index).join(broadcast(bloom_filter), "_word")
    return joined.filter(col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_word", "_bits"
    )


def flag_matches(
    facts: DataFrame, distinct_keys: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean column marking rows that match ``distinct_keys``. Null keys never match."""
    flags = distinct_keys.select(on, lit(True).alias(flag_col))
    return lookup_join(facts, flags, on, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return keys, including null, with over 1% of the rows or over one shuffle partition's share.

    Frequencies are estimated with a sketch of the key column. Small tables return an empty list
    without being scanned, since their skew cannot cause straggler tasks.
    """
    if estimated_bytes(df) < _MIN_BYTES_TO_SALT:
        return []
    max_keys = min(max(100, get_shuffle_partitions(df.sparkSession)), _MAX_HOT_KEYS)
    max_tracked = max(10 * max_keys, 10_000)
    sketch = call_function("approx_top_k", col(key), lit(max_keys), lit(max_tracked))
    top_keys, total_rows = df.agg(sketch, F.count("*")).first()
    return [value for value, count in top_keys if count > total_rows / max_keys]


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    salt_by: Column | str,
    num_salts: Column | int | None = None,
    how: str = "inner",
    only: Sequence | None = None,
) -> DataFrame:
    """Run ``lookup_join`` with each key salted into ``num_salts`` buckets by hashing ``salt_by``.

    This does not rely on AQE, which is disabled for stateful streams and only splits very large
    partitions. Each dimension row is replicated once per salt, so either keep the dimension narrow
    or pass the result of ``find_hot_keys`` as ``only``. The default number of salts is enough to
    cover every shuffle partition.
    """
    if only is not None and not only:
        return lookup_join(facts, dimension, on, how)
    is_hot = lit(True) if only is None else col(on).isin(*only) | isnull(on)
    if num_salts is None:
        num_salts = max(
            _MIN_SALT_BUCKETS, 4 * get_shuffle_partitions(facts.sparkSession)
        )
    salts_per_key = when(is_hot, num_salts).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(salt_by), salts_per_key))
    replicated_dim = dimension.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return lookup_join(salted_facts, replicated_dim, [on, "_salt"], how).drop("_salt")
