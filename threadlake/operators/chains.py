"""Traverse linked lists stored as one row per link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from threadlake.operators.joins import lookup_join
from threadlake.operators.parsing import compute_once
from threadlake.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_with_count,
)

MAX_LINKS_PER_ROW = 1000


def traverse_chains(
    links: DataFrame,
    key_col: str,
    node_col: str,
    successor_col: str,
    max_links_per_row: int = MAX_LINKS_PER_ROW,
) -> DataFrame:
    """Return the links reachable from each key's head, with their 1-based position as ``step``.

    ``links`` has one narrow row per key and node. The head is the row whose node is null.
    Traversal stops at a successor that is null, missing or already visited.

    Keys with at most ``max_links_per_row`` links are collected and traversed within one row. Larger
    keys are never collected: they are traversed with joins, in O(log(chain length)) passes.
    """
    links, link_count = materialize_with_count(links)
    if link_count <= max_links_per_row:
        return _traverse_in_row(links, key_col, node_col, successor_col)
    key_counts = links.groupBy(key_col).count()
    large_keys, large_key_count = materialize_with_count(
        key_counts.filter(col("count") > max_links_per_row)
    )
    if not large_key_count:
        return _traverse_in_row(links, key_col, node_col, successor_col)
    short_chains, long_chains = (
        lookup_join(links, large_keys, key_col, how)
        for how in ("left_anti", "left_semi")
    )
    return _traverse_in_row(short_chains, key_col, node_col, successor_col).unionByName(
        _traverse_by_pointer_jumping(
            materialize(long_chains), key_col, node_col, successor_col
        )
    )


def _traverse_in_row(
    links: DataFrame, key_col: str, node_col: str, successor_col: str
) -> DataFrame:
    other_cols = [name for name in links.columns if name not in (key_col, node_col)]
    chain = col("_chain")
    next_positions = col("_follows")
    # Sorting puts the head, whose node is null, at position 1.
    chains = (
        links.groupBy(key_col)
        .agg(sort_array(collect_list(struct(node_col, *other_cols))).alias("_chain"))
        .filter(chain[0][node_col].isNull())
    )
    chains = compute_once(chains, "_nodes", chain[node_col])
    positions = transform(
        chain[successor_col], lambda node: array_position("_nodes", node)
    )
    chains = compute_once(chains, "_follows", positions.cast("array<int>"))

    def advance(visited: Column, _link: Column) -> Column:
        next_position = element_at(next_positions, element_at(visited, -1))
        return when(next_position > 0, array_append(visited, next_position)).otherwise(
            visited
        )

    # A cycle only repeats positions until the aggregate ends, and array_distinct drops the repeats.
    path = array_distinct(
        aggregate(next_positions, array(lit(1)).cast("array<int>"), advance)
    )
    path_links = transform(
        path, lambda pos, i: element_at(chain, pos).withField("step", i + 1)
    )
    return chains.select(key_col, inline(path_links))


def _traverse_by_pointer_jumping(
    links: DataFrame, key_col: str, node_col: str, successor_col: str
) -> DataFrame:
    """Traverse chains with joins, doubling ``stride`` on each pass.

    Invariant: each link points ``stride`` steps ahead, and the first ``stride`` have a ``step``.
    """
    # Wrap the node in an array so that the head's null matches as a join key.
    node_key = array(node_col).alias("_node")
    pointer = when(col(successor_col).isNotNull(), array(successor_col)).alias("_ahead")
    state = links.select(
        key_col, node_key, pointer, when(col(node_col).isNull(), 1).alias("step")
    )
    stride, newly_reached = 1, True
    while newly_reached:
        step_updates = (
            state.dropna(subset=["step", "_ahead"])
            .groupBy(key_col, col("_ahead").alias("_node"))
            .agg((F.min("step") + stride).alias("_arrival"))
        )
        next_pointers = state.select(
            key_col, col("_node").alias("_ahead"), col("_ahead").alias("_next")
        )
        doubled = lookup_join(state, next_pointers, [key_col, "_ahead"], "left")
        previous_state = state
        state, newly_reached = materialize_with_count(
            doubled.join(step_updates, [key_col, "_node"], "left").select(
                key_col,
                "_node",
                col("_next").alias("_ahead"),
                coalesce("step", "_arrival").alias("step"),
            ),
            where=col("step") > stride,
        )
        release_materialized(previous_state)
        stride *= 2
    steps = state.dropna(subset=["step"]).drop("_ahead")
    return links.select("*", node_key).join(steps, [key_col, "_node"]).drop("_node")
