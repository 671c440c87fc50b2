"""Modularity-based community detection, following the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when, xxhash64

from threadlake.operators.graphs.components import compose_labels, relabel_edges
from threadlake.operators.graphs.numbering import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    index_nodes,
)
from threadlake.operators.joins import shuffle_lookup_join
from threadlake.operators.keyed import union_by_name
from threadlake.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``strength`` and community ``label``. Weights must be integers.

    Edge direction is ignored. Nodes move to the neighboring community with the highest modularity
    gain until modularity stops improving. Each community is then contracted into a node, and the
    process repeats until no nodes merge. Labels propagate only along edges, so disconnected nodes
    never share one. All randomness comes from hashing the IDs, so the result is deterministic.
    """
    graph = index_nodes(edges.select(*ENDPOINT_COLUMNS, "weight"))
    links, metrics = materialize_with_metrics(
        _sum_edge_weights(symmetrize_edges(graph.edges)), total=F.sum("weight")
    )
    node_hashes = graph.names.select("node", xxhash64("id").alias("lot")).hint(
        "shuffle_hash"
    )
    levels = []
    while True:
        by_node = links.groupBy(col("source").alias("node"))
        strengths = by_node.agg(F.sum("weight").alias("strength"))
        singletons = materialize(
            strengths.join(node_hashes, "node").withColumn("label", col("node"))
        )
        nodes = _move_until_converged(singletons, links, metrics["total"] or 1)
        levels.append(nodes)
        if nodes is singletons:
            base_strengths = levels[0].select("node", "strength")
            return graph.named(
                shuffle_lookup_join(base_strengths, compose_labels(levels), "node")
            )
        links = materialize(_sum_edge_weights(relabel_edges(links, nodes)))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*ENDPOINT_COLUMNS).agg(F.sum("weight").alias("weight"))


def _move_until_converged(
    nodes: DataFrame, links: DataFrame, total_weight: int
) -> DataFrame:
    """Return the last assignment that improved modularity, or ``nodes`` itself if none did."""
    best_nodes, best_score = nodes, None
    for iteration in count():
        members = materialize(_with_group_stats(nodes))
        # Computing the next moves also yields the metrics that score the current assignment.
        next_nodes, metrics = materialize_with_metrics(
            _move_nodes(members, links, total_weight, iteration),
            inside=F.sum("inside"),
            expected=F.sum("expected"),
            moves=count_if(col("label") != col("home")),
        )
        release_materialized(members)
        score = (metrics["inside"] or 0) * total_weight - int(metrics["expected"] or 0)
        if iteration and score <= best_score:
            return best_nodes
        if iteration:
            release_materialized(best_nodes)
        if not metrics["moves"]:
            return nodes
        best_nodes = nodes
        best_score = score
        nodes = next_nodes


def _with_group_stats(nodes: DataFrame) -> DataFrame:
    stats = nodes.groupBy("label").agg(
        F.sum("strength").alias("mass"), F.min("lot").alias("draw")
    )
    return shuffle_lookup_join(
        nodes.select("node", "strength", "lot", "label"), stats, "label"
    )


def _move_nodes(
    members: DataFrame, links: DataFrame, total_weight: int, iteration: int
) -> DataFrame:
    """Move every node to its best eligible community in one synchronous step.

    Two neighbors that join each other's community would only swap labels. To limit this
    oscillation, a move to a community with higher total strength (``mass``) is always allowed,
    while a move to one with lower total strength depends on a hash-based coin flip.
    """
    community_cols = ("label", "mass", "draw")
    neighbor_communities = shuffle_lookup_join(
        links, members.select(col("node").alias("target"), *community_cols), "target"
    ).withColumnRenamed("source", "node")
    is_self_loop = col("node") == col("target")
    candidates = (
        union_by_name([neighbor_communities, members.select("node", *community_cols)])
        .groupBy("node", *community_cols)
        .agg(
            F.sum(when(~is_self_loop, col("weight")).otherwise(0)).alias("pull"),
            F.sum("weight").alias("inside"),
        )
    )
    assignments = members.select(
        "node", "strength", "lot", struct("mass", "draw", "label").alias("home")
    )

    is_current = col("label") == col("home.label")
    strength = col("strength")
    is_larger_or_same = struct("mass", "draw", "label") >= col("home")
    allow_smaller = lit(iteration > 0) & (xxhash64("lot", lit(iteration)) > 0)
    other_members_strength = col("mass") - when(is_current, strength).otherwise(0)
    gain = col("pull") - strength * (other_members_strength / total_weight)
    return (
        shuffle_lookup_join(candidates, assignments, "node")
        .filter(is_larger_or_same | allow_smaller)
        .groupBy("node", "strength", "lot")
        .agg(
            F.max(struct(gain, is_current, "draw", "label"))["label"].alias("label"),
            F.max("home.label").alias("home"),
            F.sum(when(is_current, col("inside"))).alias("inside"),
            F.sum(when(is_current, strength.cast("decimal(19)") * col("mass"))).alias(
                "expected"
            ),
        )
    )
