"""Map node IDs to integers, which are far cheaper than strings to shuffle and compare each step."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    monotonically_increasing_id,
    struct,
)

from threadlake.operators.joins import shuffle_lookup_join
from threadlake.runtime.scratch import materialize

ENDPOINT_COLUMNS = ("source", "target")


@dataclass(frozen=True)
class IndexedGraph:
    """A graph whose ``edges`` use integer indices. ``names`` maps each ``id`` to its ``node``."""

    names: DataFrame
    edges: DataFrame

    def named(self, nodes: DataFrame) -> DataFrame:
        """Replace the ``node`` index with the original ``id``."""
        return self.names.hint("shuffle_hash").join(nodes, "node").drop("node")


def index_nodes(edges: DataFrame) -> IndexedGraph:
    """Assign node indices in ID order. Indices are not contiguous and may vary between runs."""
    edges = materialize(edges)
    ids = edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("id")).distinct()
    id_map = materialize(
        ids.orderBy("id").withColumn("node", monotonically_increasing_id())
    )
    for endpoint in ENDPOINT_COLUMNS:
        edges = shuffle_lookup_join(
            edges, id_map.withColumnRenamed("id", endpoint), endpoint
        )
        edges = edges.drop(endpoint).withColumnRenamed("node", endpoint)
    return IndexedGraph(id_map, edges)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, scanning the input once."""
    reverse = struct(col("target").alias("source"), col("source").alias("target"))
    other_cols = (name for name in edges.columns if name not in ENDPOINT_COLUMNS)
    return edges.select(inline(array(struct(*ENDPOINT_COLUMNS), reverse)), *other_cols)
