"""Community activity, trends and membership overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    unix_date,
)

from threadlake.functions.text import words
from threadlake.functions.time import utc_day, utc_week
from threadlake.operators.cooccurrence import count_shared_members
from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import top_n_per_key
from threadlake.plans.analytics.activity import (
    community_activities,
    activity_count_aggs,
    activity_sum_aggs,
    score,
)
from threadlake.runtime.scratch import materialize

# Grain names for the cube, indexed by grouping ID.
_GRAINS = ["community_day", "community", "day", "total"]


def activity_rollup(
    posts: DataFrame, comments: DataFrame, communities: DataFrame
) -> DataFrame:
    """Count posts, comments and exact distinct authors at every grain of a community/day cube."""
    community_names = communities.select(
        col("id").alias("community_id"), col("name").alias("community_name")
    )
    cube = (
        community_activities(posts, comments)
        .filter(isnotnull("created_at"))
        .groupBy("community_id", utc_day("created_at").alias("day"), "author_id")
        .agg(*activity_count_aggs())
        .cube("community_id", "day")
        .agg(
            lit(_GRAINS)[grouping_id()].alias("grain"),
            *activity_sum_aggs(),
            count_distinct("author_id").alias("authors"),
        )
    )
    return cube.join(community_names, "community_id", "left").select(
        "grain", "community_id", "day", "community_name", "posts", "comments", "authors"
    )


def weekly_top_posts(posts: DataFrame, authors: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` posts by score per community and week. Ties go to the earlier post."""
    scored_posts = posts.filter(
        isnotnull("community_id") & isnotnull("created_at")
    ).withColumns(
        {"post_id": col("id"), "week": utc_week("created_at"), "score": score()}
    )
    order_by = [desc("score"), "created_at", "id"]
    top_posts = top_n_per_key(scored_posts, ["community_id", "week"], order_by, n)
    author_names = authors.select(
        col("id").alias("author_id"), col("name").alias("author_name")
    )
    return lookup_join(top_posts, author_names, "author_id", "left").select(
        "community_id", "week", "position", "post_id", "title", "score", "author_name"
    )


def comment_concentration(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Measure how concentrated each community's comments are among its authors.

    Authors are aggregated into a histogram of comment counts before sorting. ``n`` comments yield
    at most ``sqrt(2n)`` distinct counts, so the window stays small even for the largest community.
    """
    histogram = (
        community_activities(posts, comments)
        .filter(~col("is_post") & isnotnull("author_id"))
        .groupBy("community_id", "author_id")
        .agg(count("*").alias("each"))
        .groupBy("community_id", "each")
        .agg(count("*").alias("size"))
    )
    comments_per_author = col("each")
    num_authors = col("size")
    community_window = Window.partitionBy("community_id")
    cumulative_window = community_window.orderBy(comments_per_author.desc())
    with_totals = histogram.withColumns(
        {
            "comments": F.sum(comments_per_author * num_authors).over(community_window),
            "authors": F.sum(num_authors).over(community_window),
            "authors_above": F.sum(num_authors).over(cumulative_window) - num_authors,
            "comments_above": F.sum(comments_per_author * num_authors).over(
                cumulative_window
            )
            - comments_per_author * num_authors,
        }
    )
    authors_above = col("authors_above")
    authors_below = col("authors") - authors_above - num_authors
    # Pairwise differences add each count once per author below it and subtract it per author above.
    gini = F.sum(
        (comments_per_author * num_authors)
        / col("comments")
        * (authors_below - authors_above)
    ) / col("authors")
    authors_needed = ceil(
        (col("comments") - 2 * col("comments_above")) / (2 * comments_per_author)
    )
    return with_totals.groupBy("community_id", "comments", "authors").agg(
        gini.alias("gini"),
        (F.max(comments_per_author) / col("comments")).alias("top_share"),
        F.sum(least(num_authors, greatest(authors_needed, lit(0)))).alias(
            "authors_for_half"
        ),
    )


def member_overlap(memberships: DataFrame) -> DataFrame:
    """Compute member counts, shared members and Jaccard similarity for community pairs.

    Each pair with at least one author in common is returned in both orders.
    """
    counts = materialize(count_shared_members(memberships, "author_id", "community_id"))
    pairs = counts.filter("a != b")
    for side in ("a", "b"):
        sizes = counts.filter("a = b").select(
            side, col("shared").alias(f"members_{side}")
        )
        pairs = pairs.join(sizes, side)
    union_size = col("members_a") + col("members_b") - col("shared")
    return pairs.select(
        col("a").alias("community_a"),
        col("b").alias("community_b"),
        "members_a",
        "members_b",
        "shared",
        (col("shared") / union_size).alias("jaccard"),
    )


def trending_words(posts: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's top ``n`` title words by gain in post count, excluding the first week."""
    titles = posts.filter(isnotnull("title") & isnotnull("created_at")).select(
        utc_week("created_at").alias("week"), "title"
    )
    weekly_counts = (
        titles.select(
            "week", explode(array_distinct(words(col("title")))).alias("word")
        )
        .groupBy("week", "word")
        .agg(count("*").alias("posts"))
    )
    prev_week_window = (
        Window.partitionBy("word").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    first_week = titles.select(F.min("week")).scalar()
    gains = (
        weekly_counts.withColumn(
            "previous_posts", coalesce(F.sum("posts").over(prev_week_window), lit(0))
        )
        .withColumn("gain", col("posts") - col("previous_posts"))
        .filter((col("gain") > 0) & (col("week") > first_week))
    )
    top_words = top_n_per_key(gains, ["week"], [desc("gain"), "word"], n)
    return top_words.select(
        "week", "position", "word", "posts", "previous_posts", "gain"
    )
