"""Exact triangle counting, with each edge oriented toward its higher-degree endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    inline,
    lit,
    size,
    struct,
    transform,
)

from threadlake.operators.graphs.numbering import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    index_nodes,
)
from threadlake.operators.joins import lookup_join
from threadlake.runtime.scratch import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return the ``id``, ``degree`` and number of ``triangles`` of each node with a neighbour.

    Edge direction and duplicate edges are ignored. Adjacency lists hold only higher-degree
    neighbours, so with ``m`` edges they have at most ``sqrt(2 m)`` entries, even for a hub.
    Intersecting the lists of each edge's endpoints avoids enumerating neighbour pairs.
    """
    graph = index_nodes(edges.select(*ENDPOINT_COLUMNS).filter("source != target"))
    symmetric_edges = materialize(symmetrize_edges(graph.edges).distinct())
    degrees = materialize(
        symmetric_edges.groupBy("source").agg(F.count("*").alias("degree"))
    )
    for endpoint in ENDPOINT_COLUMNS:
        rank = struct("degree", "source").alias(f"{endpoint}_rank")
        symmetric_edges = lookup_join(
            symmetric_edges,
            degrees.select(col("source").alias(endpoint), rank),
            endpoint,
        )
    oriented_edges = materialize(
        symmetric_edges.filter("source_rank < target_rank").select(*ENDPOINT_COLUMNS)
    )

    adjacency = materialize(
        oriented_edges.groupBy("source").agg(collect_list("target"))
    )
    for endpoint in ENDPOINT_COLUMNS:
        oriented_edges = lookup_join(
            oriented_edges, adjacency.toDF(endpoint, f"above_{endpoint}"), endpoint
        )
    common_neighbours = array_intersect("above_source", "above_target").alias("thirds")
    endpoint_counts = (
        _triangle_count_struct(col(endpoint), size("thirds"))
        for endpoint in ENDPOINT_COLUMNS
    )
    neighbour_counts = transform(
        "thirds", lambda node: _triangle_count_struct(node, lit(1))
    )
    triangle_counts = (
        oriented_edges.select(*ENDPOINT_COLUMNS, common_neighbours)
        .select(inline(concat(array(*endpoint_counts), neighbour_counts)))
        .groupBy("node")
        .agg(F.sum("found").alias("triangles"))
    )
    node_stats = degrees.withColumnRenamed("source", "node").join(
        triangle_counts, "node", "left"
    )
    return graph.named(node_stats.fillna({"triangles": 0}))


def _triangle_count_struct(node: Column, count: Column) -> Column:
    return struct(node.alias("node"), count.alias("found"))
