"""Author behaviour clustering and community recommendations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    log1p,
    sort_array,
    struct,
)

from threadlake.functions.time import utc_day
from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import union_by_name, top_n_per_key
from threadlake.plans.analytics.authors import dated_activities
from threadlake.plans.analytics.communities import member_overlap
from threadlake.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

BEHAVIOUR_FEATURES = ("posts", "top_level", "replies", "active_days")
# Kept small so that popularity mainly ranks communities with no similarity score.
_POPULARITY_WEIGHT = 0.001


def cluster_by_behaviour(
    posts: DataFrame, comments: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each author's ``BEHAVIOUR_FEATURES`` and k-means ``cluster_id``.

    Features are log-transformed for clustering. Many authors have identical counts, so the model
    is fitted on the distinct feature vectors, weighted by author count.
    """
    is_post = col("is_post")
    is_reply = isnotnull("parent_id")
    author_features, num_authors = materialize_with_count(
        dated_activities(posts, comments)
        .groupBy("author_id")
        .agg(
            count_if(is_post).alias("posts"),
            count_if(~is_post & ~is_reply).alias("top_level"),
            count_if(is_reply).alias("replies"),
            count_distinct(utc_day("created_at")).alias("active_days"),
        )
    )
    if not num_authors:
        return author_features.withColumn("cluster_id", lit(0))
    feature_vector = array_to_vector(array(*map(log1p, BEHAVIOUR_FEATURES)))
    training_data = materialize(
        author_features.groupBy(*BEHAVIOUR_FEATURES).count()
    ).withColumn("features", feature_vector)
    model = KMeans(
        k=num_clusters, seed=seed, weightCol="count", predictionCol="cluster_id"
    ).fit(training_data)
    return model.transform(author_features.withColumn("features", feature_vector)).drop(
        "features"
    )


def recommend(
    activities: DataFrame, top_n: int = 3, num_neighbours: int = 10
) -> DataFrame:
    """Recommend to each author the ``top_n`` communities in which they have no activity.

    Uses an item-based nearest-neighbour model. A candidate's score is a small popularity term plus
    a similarity term for each of the author's communities that has it among its ``num_neighbours``
    nearest neighbours by membership, weighted by the author's activity in that community.

    The ranking is exact over all communities, without an author-community cross join.
    """
    key = ["author_id", "community_id"]
    memberships = materialize(activities.dropna(subset=key).groupBy(*key).count())
    community_sizes = memberships.groupBy("community_id").agg(
        count("*").alias("members")
    )
    candidates = (
        union_by_name(
            [
                _similar_community_candidates(memberships, num_neighbours),
                _popular_community_candidates(memberships, community_sizes, top_n),
            ]
        )
        .groupBy(*key)
        .agg(coalesce(F.sum("likeness"), lit(0.0)).alias("likeness"))
        .join(memberships, key, "left_anti")
    )
    # Round to nine decimals so that floating-point summation order does not break ties.
    score = F.round(col("likeness") + _POPULARITY_WEIGHT * log1p("members"), 9)
    scored = lookup_join(candidates, community_sizes, "community_id").withColumn(
        "score", score
    )
    recommendations = top_n_per_key(
        scored, ["author_id"], [desc("score"), "community_id"], top_n
    )
    return recommendations.select("author_id", "position", "community_id", "score")


def _similar_community_candidates(
    memberships: DataFrame, num_neighbours: int
) -> DataFrame:
    order = [desc("jaccard"), "community_b"]
    neighbours = top_n_per_key(
        member_overlap(memberships), ["community_a"], order, num_neighbours
    )
    candidates = lookup_join(
        memberships,
        neighbours.withColumnRenamed("community_a", "community_id"),
        "community_id",
    )
    return candidates.select(
        "author_id",
        col("community_b").alias("community_id"),
        (log1p("count") * col("jaccard")).alias("likeness"),
    )


def _popular_community_candidates(
    memberships: DataFrame, community_sizes: DataFrame, top_n: int
) -> DataFrame:
    """Return enough of the largest communities per author to include ``top_n`` new to them.

    A smaller community can outrank these only on similarity, which already makes it a candidate.
    """
    candidate_counts = memberships.groupBy("author_id").agg(
        (count("*") + top_n).cast("int").alias("needed")
    )
    candidate_counts, metrics = materialize_with_metrics(
        candidate_counts, most=F.max("needed")
    )
    sort_key = struct(-col("members"), "community_id")
    largest = community_sizes.orderBy(sort_key).limit(metrics["most"] or 0)
    ranked_ids = largest.agg(
        sort_array(collect_list(sort_key))["community_id"]
    ).scalar()
    candidate_ids = F.slice(ranked_ids, 1, col("needed"))
    return candidate_counts.select(
        "author_id", explode(candidate_ids).alias("community_id")
    )
