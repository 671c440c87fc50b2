"""Build the reply network, and rank and group its authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nvl2,
    try_divide,
)

from threadlake.operators.graphs.components import (
    connected_components,
    assign_group_ids,
)
from threadlake.operators.graphs.cores import core_numbers
from threadlake.operators.graphs.modularity import detect_communities
from threadlake.operators.graphs.numbering import ENDPOINT_COLUMNS
from threadlake.operators.graphs.pagerank import pagerank
from threadlake.operators.graphs.triangles import count_triangles
from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import union_with_label
from threadlake.plans.archive.tables import current_comments
from threadlake.runtime.scratch import materialize


def build_reply_edges(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Build ``source`` to ``target`` author edges with reply counts and first and last reply times.

    A comment replies to its parent, or to its post if ``parent_id`` is null. A parent missing from
    the data never falls back to the post. Self-replies are excluded. ``replies_back`` counts
    replies in the reverse direction.
    """
    current_df = materialize(
        current_comments(comments).select(
            "id", "post_id", "parent_id", "author_id", "created_at"
        )
    )
    target_columns = (col("id").alias("answered"), col("author_id").alias("target"))
    targets = {
        "post": posts.select(*target_columns),
        "comment": current_df.select(*target_columns),
    }
    replies_df = current_df.select(
        nvl2("parent_id", lit("comment"), lit("post")).alias("kind"),
        coalesce("parent_id", "post_id").alias("answered"),
        col("author_id").alias("source"),
        "created_at",
    )
    pair_total = F.sum("replies").over(
        Window.partitionBy(least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS))
    )
    return (
        lookup_join(replies_df, union_with_label("kind", targets), ["kind", "answered"])
        .filter("source != target")
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            count("*").alias("replies"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .withColumn("replies_back", pair_total - col("replies"))
        .select(*ENDPOINT_COLUMNS, "replies", "replies_back", "first_at", "last_at")
    )


def attention(edges: DataFrame) -> DataFrame:
    """Compute each author's PageRank, weighted by replies; rank flows to the author replied to."""
    return _rename_id_to_author_id(
        pagerank(edges.withColumnRenamed("replies", "weight"))
    )


def mutual_groups(edges: DataFrame) -> DataFrame:
    """Assign each author to a connected component, using only reciprocal edges."""
    edges = materialize(edges.select(*ENDPOINT_COLUMNS, "replies_back"))
    authors = edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("id")).distinct()
    components = connected_components(authors, edges.filter("replies_back > 0"))
    return _rename_id_to_author_id(assign_group_ids(components, "component"))


def cores(edges: DataFrame) -> DataFrame:
    """Compute each author's degree and k-core number."""
    return _rename_id_to_author_id(core_numbers(edges))


def circles(edges: DataFrame) -> DataFrame:
    """Assign each author a ``circle`` using community detection weighted by reply count."""
    clusters = detect_communities(edges.withColumnRenamed("replies", "weight"))
    return _rename_id_to_author_id(assign_group_ids(clusters, "circle"))


def clustering(edges: DataFrame) -> DataFrame:
    """Compute each author's triangle count and local clustering coefficient."""
    neighbour_pairs = col("degree") * (col("degree") - 1) / 2
    coefficient = try_divide("triangles", neighbour_pairs)
    return _rename_id_to_author_id(count_triangles(edges)).withColumn(
        "clustering", coefficient
    )


def _rename_id_to_author_id(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("id", "author_id")
