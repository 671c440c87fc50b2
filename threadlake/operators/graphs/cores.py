"""Exact k-core decomposition by h-index iteration (Montresor, De Pellegrini and Miorandi, 2013)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, least, when

from threadlake.operators.graphs.components import connected_components
from threadlake.operators.graphs.numbering import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    index_nodes,
)
from threadlake.operators.joins import lookup_join, flag_matches, shuffle_lookup_join
from threadlake.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_with_count,
)

STEPS_PER_PASS = 4
LARGE_GRAPH_EDGE_THRESHOLD = 2_000_000
_STEPS_BEFORE_SHORTCUT = 24


def core_numbers(
    edges: DataFrame, many_links: int = LARGE_GRAPH_EDGE_THRESHOLD
) -> DataFrame:
    """Return the ``degree`` and ``core_number`` of each ``id`` that has a neighbor.

    Edge direction and duplicate edges are ignored. A node's upper bound starts at its degree. Each
    step lowers it to the largest ``h`` for which ``h`` neighbors have a bound of at least ``h``.
    The bounds converge to the core numbers.

    Most steps change few bounds. With at least ``many_links`` links, it is cheaper to find the
    affected nodes and shuffle only their links. Smaller graphs run several full steps per pass.
    A decrement propagates only one hop per step, so if the bounds have not converged after many
    steps, cascading decrements are applied all at once.
    """
    graph = index_nodes(edges.select(*ENDPOINT_COLUMNS).filter("source != target"))
    adjacency, link_count = materialize_with_count(
        symmetrize_edges(graph.edges).distinct()
    )
    degrees = adjacency.groupBy(col("source").alias("node")).agg(
        count("*").alias("degree")
    )
    # Self-loops carry each node's own bound through a step so that changes can be detected.
    links = adjacency.union(graph.names.select("node", "node"))

    bounds = degrees.withColumnRenamed("degree", "bound")
    changed_count = None
    steps = 0
    while changed_count != 0:
        if steps >= _STEPS_BEFORE_SHORTCUT:
            new_bounds = _cascade_bound_decrements(bounds, adjacency)
            steps = 0
        elif changed_count and link_count >= many_links:
            new_bounds = _update_affected_bounds(bounds, links)
            steps = steps + 1
        else:
            new_bounds = reduce(_update_bounds, [links] * STEPS_PER_PASS, bounds)
            steps += STEPS_PER_PASS
        new_bounds, changed_count = materialize_with_count(
            new_bounds, where=col("bound") < col("before")
        )
        release_materialized(bounds)
        bounds = new_bounds
    cores = bounds.select("node", col("bound").cast("int").alias("core_number"))
    return graph.named(shuffle_lookup_join(degrees, cores, "node"))


def _cascade_bound_decrements(bounds: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Decrement every bound that has too few supporting neighbors, or depends on one that does.

    A node with no slack must be decremented whenever a neighbor with the same bound is. Such nodes
    form components, which are found in a logarithmic number of passes and decremented together.
    """
    for endpoint in ENDPOINT_COLUMNS:
        endpoint_bounds = bounds.select(
            col("node").alias(endpoint), col("bound").alias(f"{endpoint}_bound")
        )
        adjacency = shuffle_lookup_join(adjacency, endpoint_bounds, endpoint)
    slack = count_if(col("target_bound") >= col("source_bound")) - F.max("source_bound")
    node_slack = adjacency.groupBy(col("source").alias("id")).agg(slack.alias("spare"))
    critical_nodes = materialize(node_slack.filter("spare <= 0"))
    same_bound_edges = adjacency.filter("source_bound = target_bound")
    for endpoint in ENDPOINT_COLUMNS:
        same_bound_edges = lookup_join(
            same_bound_edges,
            critical_nodes.withColumnRenamed("id", endpoint),
            endpoint,
            "left_semi",
        )

    components = materialize(
        connected_components(critical_nodes, same_bound_edges).join(
            critical_nodes, "id"
        )
    )
    to_decrement = lookup_join(
        components, components.filter("spare < 0").select("label").distinct(), "label"
    )
    flagged = flag_matches(
        bounds, to_decrement.withColumnRenamed("id", "node"), "node", "falls"
    )
    return flagged.selectExpr("node", "bound - int(falls) AS bound", "bound AS before")


def _update_affected_bounds(bounds: DataFrame, links: DataFrame) -> DataFrame:
    """Run one step only for nodes with a neighbor whose bound just dropped below their own."""
    changes = bounds.selectExpr("node AS source", "before", "bound AS after").filter(
        "after < before"
    )
    target_bounds = bounds.selectExpr("node AS target", "bound")
    candidate_links = shuffle_lookup_join(
        lookup_join(links, materialize(changes), "source"), target_bounds, "target"
    )
    invalidated_links = candidate_links.filter("after < bound AND bound <= before")
    affected = materialize(invalidated_links.select("target").distinct())
    new_bounds = _update_bounds(bounds, lookup_join(links, affected, "target"))
    unaffected = target_bounds.join(affected, "target", "left_anti")
    return new_bounds.unionByName(
        unaffected.selectExpr("target AS node", "bound", "bound AS before")
    )


def _update_bounds(bounds: DataFrame, links: DataFrame) -> DataFrame:
    """Run one h-index step, pre-aggregating by bound so high-degree nodes have few rows to sort."""
    is_self_loop = col("source") == col("target")
    running_count = F.sum("neighbours").over(
        Window.partitionBy("node").orderBy(desc("bound"))
    )
    return (
        shuffle_lookup_join(
            links, bounds.select(col("node").alias("source"), "bound"), "source"
        )
        .groupBy(col("target").alias("node"), "bound")
        .agg(
            count_if(~is_self_loop).alias("neighbours"),
            bool_or(is_self_loop).alias("own"),
        )
        .withColumn("supported", least("bound", running_count))
        .groupBy("node")
        .agg(
            F.max("supported").alias("bound"),
            F.max(when(col("own"), col("bound"))).alias("before"),
        )
    )
