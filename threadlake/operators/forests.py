"""Resolve parent-child hierarchies of any depth stored in a flat table.

Uses pointer jumping. Each node has a pointer, ``_jump``, initially to its parent. Each pass joins
a node to the ancestor it points at, ``_up``, and copies that ancestor's pointer, doubling the
distance. A node with a null pointer is resolved to its root; depth ``d`` takes ``log2(d)`` passes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import union_by_name
from threadlake.runtime.scratch import materialize_with_count


def find_roots(nodes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Find the root of each unique ``id`` by following ``parent_id``.

    ``status`` is ``rooted`` if the path ends at a node with a null parent, ``orphaned`` if it ends
    at one whose parent is missing, and ``cycle`` if it never ends. ``top_id``, ``depth`` and the
    ``descendants`` count are null for cycles. A parent must also match on the ``within`` columns.
    """
    # ``_below`` counts the node itself and its descendants less than one jump away.
    initial_state = _init_pointers(nodes, within).select(
        "id",
        "_jump",
        when(isnull("parent_id"), "rooted").otherwise("orphaned").alias("status"),
        col("id").alias("top_id"),
        lit(0).alias("depth"),
        lit(1).cast("bigint").alias("_below"),
    )

    def sum_by_ancestor(unresolved: DataFrame) -> DataFrame:
        return unresolved.groupBy(col("_jump").alias("id")).agg(
            F.sum("_below").alias("_handed")
        )

    def merge_ancestor(joined: DataFrame, unresolved: DataFrame) -> DataFrame:
        updates = {
            "status": col("_up.status"),
            "top_id": col("_up.top_id"),
            "depth": col("depth") + 1 + col("_up.depth"),
            "_below": col("_below") + coalesce("_handed", lit(0)),
        }
        return joined.join(sum_by_ancestor(unresolved), "id", "left").withColumns(
            updates
        )

    states = _run_pointer_jumping(initial_state, merge_ancestor)
    descendant_counts = sum_by_ancestor(_filter_unresolved(union_by_name(states)))
    descendants = coalesce("_handed", lit(0)).alias("descendants")
    resolved = _filter_resolved(union_by_name(states)).join(
        descendant_counts, "id", "left"
    )
    cyclic = _filter_unresolved(states[-1]).select("id", lit("cycle").alias("status"))
    return union_by_name(
        [resolved.select("id", "status", "top_id", "depth", descendants), cyclic]
    )


def sum_over_ancestors(nodes: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` over each unique ``id`` and all its ancestors, as ``total``.

    Nodes in a cycle, and their descendants, are omitted.
    """
    initial_state = _init_pointers(nodes).select(
        "id", "_jump", col(value_col).alias("total")
    )

    def merge_ancestor(joined: DataFrame, _unresolved: DataFrame) -> DataFrame:
        return joined.withColumn("total", col("_up.total") + col("total"))

    return _filter_resolved(
        union_by_name(_run_pointer_jumping(initial_state, merge_ancestor))
    ).select("id", "total")


def _init_pointers(nodes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Initialize ``_jump`` to the parent's ID, or null if the parent does not exist."""
    parents = nodes.select(
        col("id").alias("parent_id"), *within, col("id").alias("_jump")
    )
    children = nodes.filter(isnotnull("parent_id"))
    joined = lookup_join(children, parents, ["parent_id", *within], "left")
    return union_by_name([joined, nodes.filter(isnull("parent_id"))])


def _run_pointer_jumping(
    initial_state: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> list[DataFrame]:
    """Run pointer jumping and return all states. ``merge_fn`` merges ``_up`` into a node's columns.

    Each pass processes only unresolved nodes and their possible targets. A node that is not a
    target in one pass has no descendants at twice that distance, so it is not looked up again.

    Every pass resolves at least one node as long as any can still reach a root, so a pass that
    resolves none means that only cycles remain.
    """
    state, unresolved_count = materialize_with_count(
        initial_state, where=isnotnull("_jump")
    )
    states = [state]
    candidates = state
    previous_count = None
    while unresolved_count not in (0, previous_count):
        targets = candidates.select(col("id").alias("_jump"), struct("*").alias("_up"))
        doubled = (
            merge_fn(
                lookup_join(_filter_unresolved(state), targets, "_jump"),
                _filter_unresolved(state),
            )
            .withColumn("_jump", col("_up._jump"))
            .select(
                *initial_state.columns, when(isnull("_jump"), col("_up")).alias("_up")
            )
        )
        previous_count = unresolved_count
        doubled, unresolved_count = materialize_with_count(
            doubled, where=isnotnull("_jump")
        )
        state = doubled.drop("_up")
        states.append(state)
        candidates = state.unionByName(
            _filter_resolved(doubled).select("_up.*").distinct()
        )
    return states


def _filter_resolved(state: DataFrame) -> DataFrame:
    return state.filter(isnull("_jump"))


def _filter_unresolved(state: DataFrame) -> DataFrame:
    return state.filter(isnotnull("_jump"))
