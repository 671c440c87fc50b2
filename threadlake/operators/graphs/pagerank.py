"""Weighted PageRank using power iteration with extrapolation."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from threadlake.operators.graphs.numbering import index_nodes
from threadlake.operators.joins import shuffle_lookup_join
from threadlake.operators.keyed import union_by_name
from threadlake.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

STEPS_PER_PASS = 11


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_passes: int = 200,
) -> DataFrame:
    """Return each ``id`` with its ``score``. Edges need a positive ``weight``. Scores sum to 1.

    Dangling nodes (those without outgoing edges) distribute their score uniformly. Since that only
    rescales the solution, the iteration drops their contribution and normalizes once at the end.
    Iteration stops when no score's relative change in a step exceeds ``tolerance``.

    Each pass keeps its iterates, and the next starts from the combination of them with the minimum
    residual (reduced rank extrapolation). This halves the steps on clustered graphs. Extrapolation
    is disabled if it ever converges more slowly than plain power iteration is guaranteed to.
    """
    graph = index_nodes(edges.select("source", "target", "weight"))
    weighted_edges = materialize(graph.edges)
    out_weights = weighted_edges.groupBy("source").agg(F.sum("weight").alias("sent"))
    transition_weight = (damping * col("weight") / col("sent")).alias("share")
    # Self-loops with a null ``share`` carry each node's earlier iterates through the aggregation.
    self_loops = graph.names.select(
        col("node").alias("source"), col("node").alias("target")
    )
    transitions = shuffle_lookup_join(weighted_edges, out_weights, "source").select(
        "source", "target", transition_weight
    )
    links = materialize(union_by_name([transitions, self_loops]))

    scores = graph.names.select("node")
    initial_score = lit(1.0)
    use_extrapolation = True
    max_residual = float("inf")
    for _ in range(max_passes):
        previous_scores = scores
        scores = scores.select("node", initial_score.alias("s0"))
        for step in range(STEPS_PER_PASS):
            scores = _power_iteration_step(scores, links, step, damping)
        scores, metrics = materialize_with_metrics(scores, **_convergence_metrics())
        release_materialized(previous_scores)
        if metrics["total"] is None or metrics["worst"] <= tolerance:
            score = col(f"s{STEPS_PER_PASS}") / lit(metrics["total"])
            return graph.named(scores.select("node", score.alias("score")))
        use_extrapolation = use_extrapolation and metrics["moved"] <= max_residual
        max_residual = metrics["moved"] * damping ** (STEPS_PER_PASS - 1)
        initial_score = (
            _extrapolate_scores(metrics["products"])
            if use_extrapolation
            else col(f"s{STEPS_PER_PASS}")
        )
    raise RuntimeError(f"PageRank did not converge in {max_passes} passes")


def _power_iteration_step(
    scores: DataFrame, links: DataFrame, step: int, damping: float
) -> DataFrame:
    """Compute the next iterate from ``s<step>`` and add it as a new column."""
    prior_iterates = (
        expr(f"max(if(share IS NULL, s{n}, NULL)) AS s{n}") for n in range(step + 1)
    )
    incoming_score = coalesce(F.sum(col("share") * col(f"s{step}")), lit(0.0))
    return (
        shuffle_lookup_join(links, scores.withColumnRenamed("node", "source"), "source")
        .groupBy(col("target").alias("node"))
        .agg(*prior_iterates, (1 - damping + incoming_score).alias(f"s{step + 1}"))
    )


def _convergence_metrics() -> dict[str, Column]:
    """Build aggregates for the score total, last residuals and inner products of relative deltas."""
    last_col = f"s{STEPS_PER_PASS}"
    relative_deltas = [
        f"try_divide(s{n + 1} - s{n}, {last_col})" for n in range(STEPS_PER_PASS)
    ]
    inner_products = (
        f"sum({a} * {b})" for a, b in combinations_with_replacement(relative_deltas, 2)
    )
    return {
        "total": F.sum(last_col),
        "worst": expr(f"max(abs({relative_deltas[-1]}))"),
        "moved": expr(f"sum(abs({last_col} - s{STEPS_PER_PASS - 1}))"),
        "products": expr(f"array({', '.join(inner_products)})"),
    }


def _extrapolate_scores(inner_products: list[float]) -> Column:
    """Combine a pass's iterates, using weights that sum to 1 and minimize the residual."""
    gram = np.zeros((STEPS_PER_PASS, STEPS_PER_PASS))
    gram[np.triu_indices(STEPS_PER_PASS)] = inner_products
    gram += np.triu(gram, 1).T
    scale = np.sqrt(np.diag(gram))
    weights = (
        np.linalg.lstsq(gram / np.outer(scale, scale), 1 / scale, rcond=1e-14)[0]
        / scale
    )
    weights /= weights.sum()
    return sum(float(weight) * col(f"s{n + 1}") for n, weight in enumerate(weights))
