"""Export the archive as a list of IDs to collect, as nested JSON threads, or as a sample."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    create_map,
    explode,
    floor,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from threadlake.functions.time import time_bucket
from threadlake.operators.forests import find_roots, sum_over_ancestors
from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import union_by_name
from threadlake.operators.ordered import (
    TIME_BLOCK,
    filter_by_rank_range,
    with_exclusive_prefix_sum,
)
from threadlake.plans.archive.tables import (
    COMMENT_AUTHORS,
    COMMENTS,
    COMMUNITIES,
    POST_AUTHORS,
    POSTS,
    current_comments,
)
from threadlake.runtime.scratch import materialize
from threadlake.sources.id_list import clean_ids, write_id_list
from threadlake.sources.tables import write_tables

_FRAGMENTS_PER_PART = 4096
_SAMPLE_BLOCK_BITS = 12


def export_unknown_ids(
    posts: DataFrame, comments: DataFrame, ledger: DataFrame, path: str
) -> DataFrame:
    """Write an ID list of the posts referenced in the archive but missing from the ledger."""
    post_refs = union_by_name(
        [posts.select(col("id").alias("post_id")), comments.select("post_id", "id")]
    )
    unknown_ids = materialize(
        clean_ids(post_refs)
        .groupBy("post_id")
        .agg(
            bool_or(isnull("id")).alias("has_post"),
            count_distinct("id").alias("comments"),
        )
        .join(ledger, "post_id", "left_anti")
    )
    write_id_list(unknown_ids, path)
    return unknown_ids


def build_thread_json_parts(comments: DataFrame) -> DataFrame:
    """Serialize reply trees as JSON parts that concatenate into each post's top-level comments.

    A comment is top-level if its parent is not a current comment of the same post. Siblings are
    ordered by creation time (nulls last), then by ID. Comments in or below a cycle are excluded.

    Each comment emits an opening and a closing fragment, numbered by position in the thread. Each
    ``part`` covers a fixed-size range of positions, regardless of the thread's size or depth.
    """
    latest_comments = materialize(
        current_comments(comments)
        .filter(isnotnull("post_id"))
        .select("id", "post_id", "parent_id", "created_at", "content")
    )
    comment_struct = struct(
        "id", "content", array().cast("array<int>").alias("replies")
    )
    separator = when(col("earlier") > 0, ",").otherwise("")
    opening_fragment = concat(
        separator,
        _strip_closing_brackets(to_json(comment_struct, {"ignoreNullFields": "false"})),
    )
    closes_at = col("opens_at") + 2 * col("size") - 1
    fragments = explode(create_map("opens_at", opening_fragment, closes_at, lit("]}")))
    is_opening = col("at") == col("opens_at")
    sorted_fragments = sort_array(collect_list(struct("at", "text")))
    return (
        latest_comments.join(
            _compute_preorder_positions(latest_comments.drop("content")), "id"
        )
        .select("post_id", "id", "depth", "opens_at", fragments.alias("at", "text"))
        .groupBy("post_id", floor(col("at") / _FRAGMENTS_PER_PART).alias("part"))
        .agg(
            array_join(sorted_fragments["text"], "").alias("text"),
            count_if(is_opening).alias("comments"),
            count_if(is_opening & (col("depth") == 0)).alias("top_level"),
            F.max("depth").alias("max_level"),
            max_by("id", when(is_opening, col("at"))).alias("last_id"),
        )
    )


def export_threads(posts: DataFrame, comments: DataFrame, path: str) -> DataFrame:
    """Write one nested ``document`` per post as JSON Lines, and return them with thread statistics.

    Each document is a single value, so it must fit Spark's 2 GB row limit. For larger threads,
    write the output of ``build_thread_json_parts`` instead.
    """
    sorted_parts = sort_array(collect_list(struct("part", "text")))
    threads = (
        build_thread_json_parts(comments)
        .groupBy("post_id")
        .agg(
            array_join(sorted_parts["text"], "").alias("text"),
            F.sum("comments").alias("comments"),
            F.sum("top_level").alias("top_level"),
            F.max("max_level").alias("max_level"),
            max_by("last_id", when(col("comments") > 0, col("part"))).alias("last_id"),
        )
    )
    post_struct = struct(
        col("post_id").alias("id"), array().cast("array<int>").alias("comments")
    )
    document = concat(
        _strip_closing_brackets(to_json(post_struct)), "text", lit("]}")
    ).alias("document")
    documents = materialize(
        posts.select(col("id").alias("post_id"))
        .join(threads, "post_id", "left")
        .fillna({"text": "", "comments": 0, "top_level": 0})
        .select("post_id", document, "comments", "top_level", "max_level", "last_id")
    )
    documents.select("document").write.text(path)
    return documents


def sample_posts(posts: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Return a sample of post IDs stratified by community, with their sampling ``weight``.

    Each community contributes exactly one in ``one_in`` of its posts, rounded up. Posts are ranked
    by a seeded hash of their ID, so each is equally likely to be selected and the result does not
    depend on row order or task retries.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1: {one_in}")

    def sample_size(total: Column) -> Column:
        return ceil(total / one_in)

    # The array makes the join key null-safe, so posts without a community form one group.
    hashed_posts = posts.select(
        "id",
        array("community_id").alias("group"),
        xxhash64(lit(seed), "id").alias("lot"),
    )
    block = shiftright("lot", 64 - _SAMPLE_BLOCK_BITS)
    sampled_posts = filter_by_rank_range(
        hashed_posts,
        "group",
        block,
        ["lot", "id"],
        lambda total: (lit(1), sample_size(total)),
    )
    return sampled_posts.select(
        "id", (col("total") / sample_size(col("total"))).alias("weight")
    )


def export_sample(
    archive: Mapping[str, DataFrame], out_dir: str, one_in: int = 10, seed: int = 0
) -> dict[str, DataFrame]:
    """Write sampled posts, their current comments, and only the dimension rows they reference."""
    sampled_posts = materialize(sample_posts(archive[POSTS], one_in, seed))
    sampled_post_ids = sampled_posts.select(col("id").alias("post_id"))
    # Find the latest fetch using only key columns, so unsampled comment text is never shuffled.
    latest_comments = lookup_join(
        current_comments(archive[COMMENTS]), sampled_post_ids, "post_id"
    )
    comment_keys = materialize(latest_comments.select("id", "fetch_at"))
    comments = lookup_join(
        archive[COMMENTS], comment_keys, ["id", "fetch_at"]
    ).dropDuplicates(["id"])
    facts = write_tables(
        {POSTS: archive[POSTS].join(sampled_posts, "id"), COMMENTS: comments}, out_dir
    )

    def get_referenced_rows(
        dimension_table: str, fact_table: str, foreign_key: str
    ) -> DataFrame:
        return archive[dimension_table].join(
            facts[fact_table].select(col(foreign_key).alias("id")).distinct(), "id"
        )

    dimensions = {
        POST_AUTHORS: get_referenced_rows(POST_AUTHORS, POSTS, "author_id"),
        COMMENT_AUTHORS: get_referenced_rows(COMMENT_AUTHORS, COMMENTS, "author_id"),
        COMMUNITIES: get_referenced_rows(COMMUNITIES, POSTS, "community_id"),
    }
    return facts | write_tables(dimensions, out_dir)


def _compute_preorder_positions(comments: DataFrame) -> DataFrame:
    """Compute each comment's ``depth``, subtree ``size`` and opening position (``opens_at``).

    The position is the parent's plus one, plus two per comment in the subtrees of ``earlier``
    siblings.
    """
    tree_stats = find_roots(comments, within=["post_id"]).dropna(subset="depth")
    parent_id = when(col("depth") > 0, col("parent_id"))
    nodes = materialize(
        comments.join(tree_stats, "id").select(
            "id",
            "created_at",
            "depth",
            (col("descendants") + 1).alias("size"),
            parent_id.alias("parent_id"),
            array("post_id", parent_id).alias("family"),
        )
    )
    block = coalesce(time_bucket("created_at", TIME_BLOCK), lit(2**62))
    sibling_order = [asc_nulls_last("created_at"), "id"]
    sibling_offsets = materialize(
        with_exclusive_prefix_sum(
            nodes, ["family"], block, sibling_order, "size", "earlier"
        )
    )
    opening_positions = sum_over_ancestors(
        sibling_offsets.withColumn("step", 1 + 2 * col("earlier")), "step"
    )
    node_stats = sibling_offsets.select("id", "depth", "size", "earlier")
    return node_stats.join(opening_positions.toDF("id", "opens_at"), "id")


def _strip_closing_brackets(json_text: Column) -> Column:
    """Strip the trailing ``]}`` from a JSON object that ends in an empty array."""
    return left(json_text, length(json_text) - 2)
