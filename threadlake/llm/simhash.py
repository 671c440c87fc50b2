"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from threadlake.llm.arrays import find_runs
from threadlake.llm.bit_planes import BITS, find_hamming_pairs, pack_bits, unpack_bits
from threadlake.llm.components import union_components, find_connected_components
from threadlake.llm.frames import (
    text_or_empty,
    unwrap_row,
    row_struct,
    with_computed_columns,
)
from threadlake.llm.text import word_windows
from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import first_per_key
from threadlake.runtime.scratch import materialize, materialize_with_count

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_TARGET_BUCKET_SIZE = 2048
_MAX_TABLES = 128


@dataclass(frozen=True)
class SimHash:
    """Cluster documents whose fingerprints differ in at most ``radius`` of 64 bits.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, after ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle.
    Null text and text without words get fingerprint 0 and are matched like any other.

    The search is exact. Fingerprints are deduplicated, then bucketed under several masks such that
    every pair within the radius shares at least one bucket. Each bucket is compared using bit
    slicing. Skewed buckets are split into tiles of about ``tile_size``, and each pair of tiles is
    compared independently. Tasks emit a spanning forest of their edges rather than all pairs.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_size: int = 8192
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if not 0 <= self.radius < BITS or min(self.shingle_words, self.tile_size) < 1:
            raise ValueError(
                "The radius must be 0 to 63, and shingles and tiles at least 1 long"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ID, ``fingerprint`` and ``component_id`` (its cluster's minimum ID).

        Duplicate rows are preserved. Rows with null IDs are clustered normally, but
        ``component_id`` is null only if every ID in the cluster is. Other columns are not read.
        """
        members, representatives = self._members_and_leaders(docs)
        return lookup_join(members, representatives, "fingerprint").select(
            col("member.id").alias(self.id_col),
            "fingerprint",
            col("leader.id").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, the one with the minimum ID, with all its columns.

        Null IDs sort last, and the text hash breaks ties. Among rows with the same ID and text, an
        arbitrary one is kept.
        """
        _, representatives = self._members_and_leaders(docs)
        keys_to_keep = representatives.select(col("leader").alias("member")).distinct()
        # Match the join key types so the ranking and the join share a single shuffle of the texts.
        join_key = (
            self._identity()
            .cast(keys_to_keep.schema["member"].dataType)
            .alias("member")
        )
        unique_rows = first_per_key(
            docs.select(row_struct(), join_key), ["member"], "member"
        )
        return unwrap_row(unique_rows.join(keys_to_keep, "member", "left_semi"))

    def links(self, fingerprints: DataFrame, count: int) -> DataFrame:
        """Return edges spanning all near-duplicate pairs among ``count`` distinct fingerprints."""
        keys = (
            xxhash64(lit(table), col("fingerprint").bitwiseAND(mask))
            for table, mask in enumerate(bucket_masks(count, self.radius))
        )
        bucketed = fingerprints.select(
            "fingerprint", explode(array(*keys)).alias("bucket")
        )
        tile_counts = bucketed.groupBy("bucket").agg(
            ceil(F.count("*") / self.tile_size).alias("tiles")
        )
        num_tiles = coalesce("tiles", lit(2))
        tile = pmod(xxhash64("fingerprint"), num_tiles)
        tile_pair_key = xxhash64(
            "bucket", least(tile, "other"), greatest(tile, "other")
        )
        return (
            lookup_join(bucketed, tile_counts.filter("tiles > 2"), "bucket", "left")
            .withColumn(
                "other", explode(array_remove(sequence(lit(0), num_tiles - 1), tile))
            )
            .select(tile_pair_key.alias("cell"), "fingerprint")
            .repartition("cell")
            .sortWithinPartitions("cell", "fingerprint")
            .mapInArrow(
                partial(_find_spanning_edges, self.radius), "source long, target long"
            )
        )

    def _identity(self) -> Column:
        """Build the row key, whose sort order determines each cluster's representative."""
        return struct(
            isnull(self.id_col).alias("nameless"),
            col(self.id_col).alias("id"),
            xxhash64(self.text_col).alias("digest"),
        ).alias("member")

    def _members_and_leaders(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's fingerprint and each distinct fingerprint's cluster representative."""
        texts = docs.select(
            self._identity(), text_or_empty(self.text_col).alias("text")
        )
        compute = partial(_compute_fingerprints, self.shingle_words)
        fingerprinted = with_computed_columns(
            texts, col("text").cast("binary"), "fingerprint long", compute
        )
        members = materialize(fingerprinted.drop("text"))
        deduplicated = first_per_key(members, ["fingerprint"], "member")
        nodes, num_nodes = materialize_with_count(deduplicated)

        components = find_connected_components(self.links(nodes, num_nodes))
        clustered = materialize(
            nodes.join(
                components.withColumnRenamed("node", "fingerprint"),
                "fingerprint",
                "left",
            )
        ).withColumn("label", coalesce("label", "fingerprint"))
        representatives = clustered.groupBy("label").agg(
            F.min("member").alias("leader")
        )
        return members, lookup_join(clustered, representatives, "label").select(
            "fingerprint", "leader"
        )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = word_windows(words, max(1, min(shingle_words, len(words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int(pack_bits(2 * bit_counts > num_shingles).view(np.int64)[0])


def bucket_masks(count: int, radius: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one.

    The bits are split into blocks. At most ``radius`` blocks can differ, so there is one mask per
    combination of the remaining blocks. More blocks mean more masks but smaller buckets; this uses
    the fewest blocks that keep the expected bucket size small for ``count`` fingerprints.
    """
    num_blocks = radius + 1
    while (
        count >> (BITS * (num_blocks - radius) // num_blocks) > _TARGET_BUCKET_SIZE
        and comb(num_blocks + 1, radius) <= _MAX_TABLES
        and num_blocks < BITS
    ):
        num_blocks += 1
    block_ids = np.arange(BITS) % num_blocks
    masks = [
        np.isin(block_ids, blocks)
        for blocks in combinations(range(num_blocks), num_blocks - radius)
    ]
    return pack_bits(np.array(masks)).view(np.int64).ravel().tolist()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    return {
        "fingerprint": [fingerprint(text, shingle_words) for text in texts.to_pylist()]
    }


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _rebatch_by_cell(batches):
        starts, sizes = find_runs(cells)
        roots = node_ids = np.arange(len(cells))
        for pairs in find_hamming_pairs(
            fingerprints, np.repeat(starts + sizes, sizes), radius
        ):
            roots = union_components(roots, *pairs)
        is_non_root = roots != node_ids
        edges = {
            "source": fingerprints[roots[is_non_root]],
            "target": fingerprints[is_non_root],
        }
        yield pa.record_batch(edges)


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by ``cell`` (tile pair) so that no cell spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        if complete.size:
            yield complete
    if pending.size:
        yield pending
