"""Detect accounts that repeatedly comment at the same time, a sign of a shared operator."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from threadlake.functions.time import to_micros, micros_between, time_bucket
from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import union_by_name, top_n_per_key
from threadlake.plans.archive.tables import current_comments
from threadlake.runtime.scratch import materialize

_AUTHORS_PER_TASK = 256
_PAIR_COLUMNS = ("author_a", "author_b")


def find_coordinated_pairs(
    comments: DataFrame, max_gap: timedelta = timedelta(minutes=1), least_posts: int = 2
) -> DataFrame:
    """Find author pairs who commented at most ``max_gap`` apart on at least ``least_posts`` posts.

    ``posts_met`` counts those posts, ``posts_a`` and ``posts_b`` count the posts each author
    commented on, and ``overlap`` is ``posts_met / min(posts_a, posts_b)``.

    Comments are aggregated to one row per post, author and time bucket, and only rows in the same
    or adjacent buckets are joined. Skewed buckets are salted in proportion to their size.

    Most pairs on a hot post co-occur nowhere else, so candidate pairs are generated without each
    author's ``least_posts - 1`` hottest posts, which are then checked for those candidates only.
    No pair is missed: the lowest-ranked post that a qualifying pair shares cannot be among either
    author's hottest.
    """
    valid_comments = current_comments(comments).dropna(
        subset=["author_id", "post_id", "created_at"]
    )
    activity = materialize(
        valid_comments.groupBy(
            "post_id", "author_id", time_bucket("created_at", max_gap).alias("slot")
        ).agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
    )
    active_authors = materialize(_active_authors(activity, least_posts))
    non_hot_activity = lookup_join(activity, active_authors, "author_id").filter(
        "NOT array_contains(busiest, post_id)"
    )
    candidates = materialize(
        _count_cooccurring_posts(
            _find_cooccurrences(
                materialize(non_hot_activity.select(activity.columns)), max_gap
            )
        )
    )
    pairs = (
        union_by_name(
            [
                candidates,
                _count_cooccurring_posts(
                    _find_hot_post_cooccurrences(
                        candidates, active_authors, activity, max_gap
                    )
                ),
            ]
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("posts_met").alias("posts_met"))
        .filter(col("posts_met") >= least_posts)
    )
    pairs = _join_pair_authors(pairs, active_authors, "posts")
    overlap = (col("posts_met") / least("posts_a", "posts_b")).alias("overlap")
    return pairs.select(*_PAIR_COLUMNS, "posts_met", "posts_a", "posts_b", overlap)


def _active_authors(activity: DataFrame, least_posts: int) -> DataFrame:
    """Return authors who commented on at least ``least_posts`` posts.

    ``posts`` counts those posts, ``visits`` counts the author's activity rows, and ``busiest``
    lists their hottest posts. Posts are ranked in the same order for all authors, by the number of
    author pairs that share a time bucket.
    """
    author_posts = materialize(activity.groupBy("author_id", "post_id").count())
    bucket_sizes = activity.groupBy("post_id", "slot").count()
    pair_counts = bucket_sizes.groupBy("post_id").agg(
        F.sum(col("count") * col("count")).alias("load")
    )
    order = [desc("load"), "post_id"]
    ranked = top_n_per_key(
        lookup_join(author_posts, pair_counts, "post_id"),
        ["author_id"],
        order,
        least_posts - 1,
    )
    hot_posts = ranked.groupBy("author_id").agg(
        collect_list("post_id").alias("busiest")
    )
    return (
        author_posts.groupBy("author_id")
        .agg(count("*").alias("posts"), F.sum("count").alias("visits"))
        .filter(col("posts") >= least_posts)
        .join(hot_posts, "author_id", "left")
        .withColumn("busiest", coalesce("busiest", array()))
    )


def _join_pair_authors(
    pairs: DataFrame, authors: DataFrame, *columns: str
) -> DataFrame:
    for side in "ab":
        suffixed_columns = (col(name).alias(f"{name}_{side}") for name in columns)
        join_key = f"author_{side}"
        pairs = lookup_join(
            pairs,
            authors.select(col("author_id").alias(join_key), *suffixed_columns),
            join_key,
        )
    return pairs


def _count_cooccurring_posts(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy(*_PAIR_COLUMNS).agg(
        count_distinct("post_id").alias("posts_met")
    )


def _find_hot_post_cooccurrences(
    pairs: DataFrame, authors: DataFrame, activity: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Find where ``pairs`` co-occur on either author's hot posts, probing from the less active."""
    probe_from_a = col("visits_a") <= col("visits_b")
    probes = _join_pair_authors(pairs, authors, "visits", "busiest").select(
        when(probe_from_a, col("author_a"))
        .otherwise(col("author_b"))
        .alias("author_id"),
        when(probe_from_a, col("author_b")).otherwise(col("author_a")).alias("other"),
        explode(array_union("busiest_a", "busiest_b")).alias("post_id"),
    )
    nearby_buckets = explode(sequence(col("slot") - 1, col("slot") + 1))
    probe_activity = probes.join(activity, ["post_id", "author_id"]).withColumn(
        "slot", nearby_buckets
    )
    other_activity = activity.withColumnsRenamed(
        {"author_id": "other", "first_at": "other_first_at", "last_at": "other_last_at"}
    )
    gap = greatest(
        micros_between("last_at", "other_first_at"),
        micros_between("other_last_at", "first_at"),
    )
    joined = lookup_join(probe_activity, other_activity, ["post_id", "other", "slot"])
    return _normalize_pairs(joined.filter(gap <= to_micros(max_gap)))


def _find_cooccurrences(activity: DataFrame, max_gap: timedelta) -> DataFrame:
    join_keys = ["post_id", "slot"]
    salt_counts = activity.groupBy(*join_keys).agg(
        ceil(count("*") / _AUTHORS_PER_TASK).alias("tasks")
    )
    salted = lookup_join(activity, salt_counts, join_keys).select(
        *join_keys,
        pmod(xxhash64("author_id"), "tasks").alias("task"),
        "author_id",
        "first_at",
    )
    same_and_next_bucket = explode(array("slot", col("slot") + 1)).alias("slot")
    expanded = activity.select(
        "post_id", same_and_next_bucket, col("author_id").alias("other"), "last_at"
    )
    all_salts = explode(sequence(lit(0), col("tasks") - 1))
    replicated = lookup_join(expanded, salt_counts, join_keys).withColumn(
        "task", all_salts
    )
    is_within_gap = micros_between("last_at", "first_at") <= to_micros(max_gap)
    joined = salted.join(replicated, [*join_keys, "task"])
    return _normalize_pairs(
        joined.filter(is_within_gap & (col("author_id") != col("other")))
    )


def _normalize_pairs(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.select(
        "post_id",
        least("author_id", "other").alias("author_a"),
        greatest("author_id", "other").alias("author_b"),
    )
