"""Compute connected components by contracting the graph until no edges remain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    struct,
    xxhash64,
)

from threadlake.operators.graphs.numbering import ENDPOINT_COLUMNS, symmetrize_edges
from threadlake.operators.joins import shuffle_lookup_join
from threadlake.runtime.scratch import materialize, materialize_with_count


def connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct ``id`` with the ``label`` of its connected component.

    Each pass merges every node into the node with the minimum hash among itself and its neighbors.
    Ordering by hash rather than by ID shrinks even a long path by a constant fraction, so the
    number of passes is logarithmic and each has fewer edges than the last.
    """
    label_maps = [ids.select(col("id").alias("node"), col("id").alias("label"))]
    while True:
        canonical_edges = edges.select(
            least(*ENDPOINT_COLUMNS).alias("source"),
            greatest(*ENDPOINT_COLUMNS).alias("target"),
        )
        edges, edge_count = materialize_with_count(
            canonical_edges.filter("source != target").distinct()
        )
        if not edge_count:
            return compose_labels(label_maps).withColumnRenamed("node", "id")
        ranked = (
            struct(xxhash64(endpoint).alias("rank"), col(endpoint).alias("id"))
            for endpoint in ENDPOINT_COLUMNS
        )
        by_node = symmetrize_edges(edges).groupBy(col("source").alias("node"))
        label_maps.append(
            materialize(by_node.agg(F.min(least(*ranked))["id"].alias("label")))
        )
        edges = relabel_edges(edges, label_maps[-1])


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with the ``label`` of the matching ``node``."""
    for endpoint in ENDPOINT_COLUMNS:
        edges = shuffle_lookup_join(
            edges, labels.select(col("node").alias(endpoint), "label"), endpoint
        )
        edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


def compose_labels(label_maps: list[DataFrame]) -> DataFrame:
    """Compose successive mappings to give each ``node`` in the first its final ``label``."""
    final_labels = label_maps[-1].select("node", "label")
    for label_map in reversed(label_maps[:-1]):
        lookup = final_labels.select(
            col("node").alias("label"), col("label").alias("later")
        )
        label = coalesce("later", "label").alias("label")
        final_labels = shuffle_lookup_join(label_map, lookup, "label", "left").select(
            "node", label
        )
    return final_labels


def assign_group_ids(labels: DataFrame, prefix: str) -> DataFrame:
    """Replace ``label`` with its minimum ``id`` as ``<prefix>_id``, and add ``<prefix>_size``."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return shuffle_lookup_join(labels, groups, "label").drop("label")
