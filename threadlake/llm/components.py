"""Compute connected components of a graph with 64-bit node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, min_by

from threadlake.operators.graphs.components import compose_labels, relabel_edges
from threadlake.operators.graphs.numbering import ENDPOINT_COLUMNS
from threadlake.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_with_count,
)

# Multiplying by an odd constant permutes the 64-bit integers, giving a collision-free hash.
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find array that maps each node to its component's lowest node."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[unmerged]], roots[right[unmerged]]
        left = np.minimum(*endpoint_roots)
        right = np.maximum(*endpoint_roots)
        np.minimum.at(roots, right, left)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_connected_components(
    edges: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Return each connected ``node`` with a ``label`` that identifies its component.

    Each iteration repartitions the edges (``source``, ``target``) evenly, so high-degree nodes do
    not cause skew. Each task runs union-find on its own edges, every node is relabeled with its
    lowest-ranked root across tasks, and edges between different roots go into the next iteration.
    """
    label_mappings = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        partitioned_edges = edges.repartition(-(-edge_count // links_per_task))
        by_node = partitioned_edges.mapInArrow(
            _find_local_roots, "node long, root long, rank long"
        ).groupBy("node")
        label_mappings.append(
            materialize(by_node.agg(min_by("root", "rank").alias("label")))
        )
        remaining_edges, edge_count = _deduplicate_edges(
            relabel_edges(edges, label_mappings[-1])
        )
        release_materialized(edges)
        edges = remaining_edges
    return (
        compose_labels(label_mappings)
        if label_mappings
        else edges.toDF("node", "label")
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.select(
        least(*ENDPOINT_COLUMNS).alias("source"),
        greatest(*ENDPOINT_COLUMNS).alias("target"),
    )
    return materialize_with_count(canonical_edges.filter("source != target").distinct())


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch[column].to_numpy() for column in ENDPOINT_COLUMNS])
        for batch in batches
    ]
    if endpoints:
        endpoint_ids = np.concatenate(endpoints, axis=1).ravel()
        ranks, first_indices, local_ids = np.unique(
            endpoint_ids * _HASH_MULTIPLIER, return_index=True, return_inverse=True
        )
        nodes = endpoint_ids[first_indices]
        roots = union_components(np.arange(len(nodes)), *local_ids.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )
