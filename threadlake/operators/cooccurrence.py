"""Count the members that groups have in common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

# Block size, in members and in groups, for each matrix product. Bounds per-task memory.
_BLOCK_SIZE = 1024


def count_shared_members(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Count the ``shared`` members of each overlapping pair of groups ``a`` and ``b``.

    Pairs appear in both orders, and a group paired with itself gives its size. Duplicate
    memberships count once.

    Group pairs are never exploded per member. Each block of members forms a binary incidence
    matrix ``M``, and ``M.T @ M`` counts all its pairs at once, so a task emits each pair of groups
    once per block.
    """

    def count_block_pairs(group_lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
        encoded = group_lists.flatten().dictionary_encode()
        names = encoded.dictionary
        lengths = group_lists.value_lengths().to_numpy()
        incidence = np.zeros((len(group_lists), len(names)), np.float32)
        incidence[
            np.repeat(np.arange(len(group_lists)), lengths), encoded.indices.to_numpy()
        ] = 1
        for offset in range(0, len(names), _BLOCK_SIZE):
            counts = incidence[:, offset : offset + _BLOCK_SIZE].T @ incidence
            a, b = np.nonzero(counts)
            columns = [
                names.take(offset + a),
                names.take(b),
                counts[a, b].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["a", "b", "shared"])

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _BLOCK_SIZE):
                yield from count_block_pairs(batch["groups"].slice(offset, _BLOCK_SIZE))

    return (
        memberships.dropna(subset=[member_col, group_col])
        .groupBy(member_col)
        .agg(collect_set(group_col).alias("groups"))
        .select("groups")
        .mapInArrow(count_partition_pairs, "a string, b string, shared bigint")
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
