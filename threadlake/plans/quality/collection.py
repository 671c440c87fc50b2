"""Audit the completeness and freshness of the collected data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    try_subtract,
    when,
)

from threadlake.functions.flags import true_condition_names
from threadlake.functions.time import to_micros, micros_between, seconds_between
from threadlake.operators.keyed import first_per_key, union_by_name
from threadlake.operators.ordered import sessionize_slots
from threadlake.plans.ingest.responses import explode_page_comments, filter_parseable
from threadlake.plans.prepare.payloads import expand_comments, expand_posts
from threadlake.plans.prepare.rules import Rules

RETRY_WAIT = timedelta(minutes=5)


def find_ledger_mismatches(
    ledger: DataFrame, raw_posts: DataFrame, raw_comments: DataFrame
) -> DataFrame:
    """Reconcile the ledger with the raw tables, returning one row per post ID and mismatch."""
    sources = [
        ledger,
        raw_posts.select("post_id", "fetch_at", lit(True).alias("is_post")),
        raw_comments.select("post_id", "fetch_at", lit(True).alias("is_tree")),
    ]
    has_post = count("is_post") > 0
    has_trees = count("is_tree") > 0
    post_flag = F.max("post_fetched")
    comment_flag = F.max("comment_fetched")
    problems = {
        "marked_not_stored": (post_flag == 1) & ~has_post,
        "stored_not_marked": (post_flag == 0) & has_post,
        "comments_unfinished": (comment_flag == 0) & has_trees,
        "not_in_ledger": post_flag.isNull(),
        "comments_without_post": has_trees & ~has_post,
    }
    return (
        union_by_name(sources)
        .filter(isnotnull("post_id"))
        .groupBy("post_id")
        .agg(
            true_condition_names(problems).alias("problems"),
            count("is_tree").alias("stored_roots"),
            F.max("fetch_at").alias("last_fetch_at"),
        )
        .select(
            "post_id",
            explode("problems").alias("problem"),
            "stored_roots",
            "last_fetch_at",
        )
    )


def coverage(
    raw_posts: DataFrame, raw_comments: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Compare declared and stored comment counts for each unflagged post.

    ``window_open`` indicates whether the post's comment window was still open when last fetched.
    """
    counts_df = (
        expand_comments(raw_comments, max_depth=rules.max_depth, also=["root_post_id"])
        .groupBy("root_post_id")
        .agg(count_distinct("id").alias("stored"), F.max("fetch_at").alias("trees_at"))
    )
    posts = expand_posts(raw_posts, "is_deleted", "created_at", "comment_count")
    declared_count = col("comment_count")
    stored_count = coalesce("stored", lit(0))
    seen_at = coalesce("trees_at", "fetch_at")
    joined_df = posts.filter("NOT flagged").join(
        counts_df, col("id") == col("root_post_id"), "left"
    )
    return joined_df.select(
        col("id").alias("post_id"),
        declared_count.alias("declared"),
        stored_count.alias("stored"),
        (declared_count - least(declared_count, stored_count)).alias("shortfall"),
        seen_at.alias("seen_at"),
        (micros_between("created", seen_at) < to_micros(rules.window)).alias(
            "window_open"
        ),
    )


def detect_post_changes(raw_posts: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare each stored post with its latest refetched version."""
    keys = ("is_deleted", "title", "content", "upvotes", "comment_count")
    post_responses_df = filter_parseable(responses, "post").withColumnRenamed(
        "body", "raw_data"
    )
    versions_df = expand_posts(post_responses_df, *keys, also=["response_id"])
    latest_df = first_per_key(
        versions_df, ["id"], desc("fetch_at"), desc("response_id")
    ).alias("new")
    same_text = equal_null("old.title", "new.title") & equal_null(
        "old.content", "new.content"
    )
    return (
        expand_posts(raw_posts, *keys)
        .alias("old")
        .join(latest_df, "id")
        .filter("new.fetch_at > old.fetch_at")
        .select(
            col("id").alias("post_id"),
            col("old.fetch_at").alias("stored_at"),
            col("new.fetch_at").alias("refetched_at"),
            col("old.flagged").alias("was_deleted"),
            col("new.flagged").alias("now_deleted"),
            (~same_text).alias("edited"),
            try_subtract("new.upvotes", "old.upvotes").alias("upvote_change"),
            try_subtract("new.comment_count", "old.comment_count").alias(
                "comment_count_change"
            ),
        )
    )


def detect_tree_changes(raw_comments: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare each stored reply tree with its latest refetched version."""
    fetched_df = explode_page_comments(filter_parseable(responses, "comments"))
    latest_first = (desc("fetch_at"), desc("response_id"), "position")
    versions_df = (
        raw_comments.alias("old")
        .join(
            first_per_key(fetched_df, ["comment_id"], *latest_first).alias("new"),
            "comment_id",
        )
        .filter("new.fetch_at > old.fetch_at")
        .select(
            "comment_id",
            "old.fetch_at",
            col("new.fetch_at").alias("refetched_at"),
            posexplode(array("old.raw_data", "new.raw_data")).alias("copy", "raw_data"),
        )
    )
    # The deleted flag of an ID in each version; null if the ID is absent from that version.
    old_flag, new_flag = (F.max(when(col("copy") == i, col("flagged"))) for i in (0, 1))
    has_id = isnotnull("id")
    return (
        expand_comments(versions_df, "is_deleted", also=["refetched_at", "copy"])
        .withColumnsRenamed({"root_id": "comment_id", "fetch_at": "stored_at"})
        .groupBy("comment_id", "stored_at", "refetched_at", "id")
        .agg(old_flag.alias("was"), new_flag.alias("now"))
        .groupBy("comment_id", "stored_at", "refetched_at")
        .agg(
            count_if(has_id & isnull("was")).alias("new_replies"),
            count_if(has_id & isnull("now")).alias("vanished_replies"),
            count_if(has_id & col("now") & ~col("was")).alias("newly_flagged"),
        )
    )


def detect_outages(
    responses: DataFrame, gap_threshold: timedelta = RETRY_WAIT
) -> DataFrame:
    """Find response gaps longer than ``gap_threshold``, with the prior session's response count.

    Responses are first aggregated into time slots of that length, so the global sort handles at
    most 288 rows per day at the default threshold, regardless of response volume.
    """
    response_count = count_distinct("response_id").alias("responses")
    sessions_df = (
        sessionize_slots(responses, [], "fetch_at", gap_threshold, response_count)
        .groupBy("started_at")
        .agg(
            F.max("last_at").alias("gap_start"),
            F.sum("responses").alias("responses_before"),
        )
    )
    gap_seconds = seconds_between("gap_start", "gap_end").alias("gap_seconds")
    return (
        sessions_df.withColumn(
            "gap_end", lead("started_at").over(Window.orderBy("started_at"))
        )
        .filter(isnotnull("gap_end"))
        .select("gap_start", "gap_end", gap_seconds, "responses_before")
    )
