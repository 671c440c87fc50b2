"""Post engagement and reply tree metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    bool_or,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from threadlake.functions.binding import let
from threadlake.functions.json import JsonValue
from threadlake.functions.time import micros_between
from threadlake.functions.trees import TreeReader
from threadlake.operators.joins import lookup_join
from threadlake.operators.ordered import exact_median
from threadlake.operators.parsing import compute_once, repartition_if_needed
from threadlake.plans.archive.tables import current_comments
from threadlake.runtime.scratch import materialize


def engagement(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute each post's comment and commenter counts, and its first and median comment delays.

    Delays are in seconds. Comments that have no timestamp or predate the post are counted but
    excluded from the delays.
    """
    post_lookup = posts.select(
        col("id").alias("post_id"),
        col("author_id").alias("poster"),
        col("created_at").alias("posted_at"),
    )
    delay = micros_between("posted_at", "created_at")
    post_comments = materialize(
        lookup_join(current_comments(comments), post_lookup, "post_id").select(
            "post_id",
            "author_id",
            isnull("parent_id").alias("is_top_level"),
            (col("author_id") == col("poster")).alias("by_poster"),
            when(delay >= 0, delay).alias("delay_us"),
        )
    )
    comment_stats = post_comments.groupBy("post_id").agg(
        count("*").alias("comments"),
        count_if("is_top_level").alias("top_level"),
        count_distinct("author_id").alias("commenters"),
        bool_or("by_poster").alias("author_replied"),
        (F.min("delay_us") / 1e6).alias("first_delay"),
    )
    median_delays = exact_median(post_comments, "post_id", "delay_us").select(
        "post_id", (col("median") / 1e6).alias("median_delay")
    )
    return (
        post_lookup.select("post_id")
        .join(comment_stats, "post_id", "left")
        .join(median_delays, "post_id", "left")
        .fillna(
            {"comments": 0, "top_level": 0, "commenters": 0, "author_replied": False}
        )
    )


def reply_tree_metrics(raw_comments: DataFrame) -> DataFrame:
    """Compute size, depth, leaves, width, authors and mean distance for reply trees of any depth.

    ``mean_distance`` averages over all comment pairs without enumerating them. The edge above a
    subtree with ``s`` of the ``n`` nodes is on the path between ``s * (n - s)`` pairs, so only
    subtree sizes are needed. Each tree is one raw row, so all metrics are computed within that row.
    """
    reader = TreeReader(
        "raw_data", {"id": "string", "author_id": "string"}, "replies", None
    )
    trees = reader.read(
        repartition_if_needed(raw_comments),
        lambda nodes: explode(array(nodes)).alias("tree"),
    )
    trees = compute_once(trees, "sizes", _subtree_sizes(col("tree.path")))

    def get_author_id(node: Column) -> Column:
        return JsonValue(node["json"], node["parsed"])["author_id"].read("string")

    def count_items(values: Column | str) -> Column:
        return F.size(values).cast("bigint")

    num_nodes = count_items("sizes")
    total_distance = aggregate(
        "sizes", lit(0.0), lambda acc, size: acc + size * (num_nodes - size)
    )
    return trees.filter(num_nodes > 0).select(
        col("comment_id").alias("root_id"),
        num_nodes.alias("nodes"),
        array_max("tree.level").alias("depth"),
        count_items(F.filter("sizes", lambda size: size == 1)).alias("leaves"),
        _longest_run(col("tree.level")).cast("bigint").alias("max_width"),
        count_items(
            array_distinct(array_compact(transform("tree", get_author_id)))
        ).alias("authors"),
        try_divide(2 * total_distance, num_nodes * (num_nodes - 1)).alias(
            "mean_distance"
        ),
    )


def _subtree_sizes(paths: Column) -> Column:
    """Return the size of the subtree rooted at each path, in no particular order.

    Each path gets a start and an end marker, which sort before and after all of its descendants.
    The subtree size is derived from the difference between the two markers' ranks.
    """

    def make_markers(path: Column, node_index: Column) -> Column:
        markers = (concat(path, lit(suffix)).alias("mark") for suffix in "./")
        return array(*(struct(marker, node_index.alias("node")) for marker in markers))

    def compute_sizes(ranks: Column) -> Column:
        return transform(
            paths, lambda _, i: ceil((ranks[2 * i + 1] - ranks[2 * i]) / 2)
        )

    sorted_nodes = sort_array(flatten(transform(paths, make_markers)))["node"]
    node_ranks = transform(
        sorted_nodes, lambda node, rank: struct(node, rank.alias("rank"))
    )
    return let(sort_array(node_ranks)["rank"], compute_sizes)


def _longest_run(values: Column) -> Column:
    """Return the length of the longest run of consecutive equal values in an integer array."""

    def make_state(value: Column, run_length: Column, max_length: Column) -> Column:
        return struct(
            value.alias("value"), run_length.alias("run"), max_length.alias("longest")
        )

    def update_state(acc: Column, value: Column) -> Column:
        run_length = when(value == acc["value"], acc["run"] + 1).otherwise(1)
        return make_state(value, run_length, greatest(run_length, acc["longest"]))

    return aggregate(values, make_state(lit(0), lit(0), lit(0)), update_state)[
        "longest"
    ]
