"""Deterministic holdout splits and stratified sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import top_n_per_key
from threadlake.runtime.scratch import materialize

_HASH_RANGE = 1 << 62


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a row is in the holdout set, the third of IDs reserved for evaluation."""
    return coalesce(crc32(col(id_col).cast("string")) % 3 == 1, lit(False))


def sample_per_class(
    df: DataFrame, label_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per non-null label, taking the smallest hashes.

    Only hashes are shuffled until each class is downsampled to about ``2 * max_rows`` distinct
    rows, so ranking a class is always a small task. The sample depends only on the distinct rows,
    not on their order, partitioning or duplicate counts.
    """
    row_hash = pmod(xxhash64(lit(seed), *df.columns), lit(_HASH_RANGE))
    counts = df.groupBy(label_col).agg(count_distinct(row_hash).alias("_size"))
    class_sizes = materialize(counts.repartition(1))
    sampled = lookup_join(df, class_sizes, label_col).filter(
        row_hash / _HASH_RANGE < 2 * max_rows / col("_size")
    )
    deduplicated = sampled.select(*df.columns).distinct()
    return top_n_per_key(deduplicated, [label_col], [row_hash], max_rows).select(
        *df.columns
    )
