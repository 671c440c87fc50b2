"""Queries that run the models on a data directory. Predictions use a time-based holdout."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from threadlake.operators.joins import flag_matches
from threadlake.plans.analytics.activity import community_activities
from threadlake.plans.archive.tables import POSTS, current_comments
from threadlake.plans.models import authors, topics
from threadlake.plans.models.posts import (
    predict_community,
    predict_outcome,
    train_community_model,
    train_outcome_model,
)
from threadlake.plans.prepare.payloads import expand_posts
from threadlake.plans.prepare.rules import COMMUNITY_KEY
from threadlake.runtime.scratch import materialize, create_scratch_folder
from threadlake.sources.tables import read_archive, read_table

ARCHIVE_CUTOFF = datetime(2025, 2, 17, tzinfo=UTC)
STORE_CUTOFF = datetime(2025, 3, 12, tzinfo=UTC)


def predict_post_commented(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = ARCHIVE_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict which archived posts get a comment: train before ``cutoff``, score from it on."""
    posts, comments = read_archive(spark, data_dir)
    commented_ids = current_comments(comments).select("post_id").distinct()
    posts = posts.withColumnRenamed("id", "post_id")
    labelled = flag_matches(posts, commented_ids, "post_id", "commented")
    return _train_and_score(labelled, "commented", cutoff, _model_dir(spark, out_dir))


def predict_post_deletion(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = STORE_CUTOFF,
    out_dir: str | None = None,
    community_key: str = COMMUNITY_KEY,
) -> DataFrame:
    """Predict which stored posts get deleted: train before ``cutoff``, score from it on."""
    keys = (
        "title",
        "content",
        "url",
        "author_id",
        "created_at",
        "is_deleted",
        "community.id",
    )
    raw_posts = read_table(spark, data_dir, "raw_posts")
    posts = expand_posts(raw_posts, *keys, community_key=community_key).withColumns(
        {"community_id": col("community.id"), "created_at": col("created")}
    )
    labelled = posts.withColumnsRenamed({"id": "post_id", "flagged": "deleted"})
    return _train_and_score(
        materialize(labelled), "deleted", cutoff, _model_dir(spark, out_dir)
    )


def classify_post_community(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = ARCHIVE_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a text classifier and predict a community for every post outside the training set."""
    posts = read_table(spark, data_dir, POSTS)
    model_dir = _model_dir(spark, out_dir)
    is_training = (isnotnull("community_id") & (col("created_at") < cutoff)).eqNullSafe(
        True
    )
    train_community_model(posts.filter(is_training), model_dir)
    predictions = predict_community(posts.filter(~is_training), model_dir)
    return predictions.select(
        col("id").alias("post_id"), "community_id", "predicted_id"
    )


def cluster_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into five clusters by their post, comment, reply and active-day counts."""
    return authors.cluster_by_behaviour(*read_archive(spark, data_dir))


def recommend_communities(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Recommend the three communities that each author is most likely to join after ``cutoff``."""
    activities = community_activities(*read_archive(spark, data_dir))
    return authors.recommend(activities.filter(col("created_at") < cutoff))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on archived posts and return topic shares by community and week."""
    posts = read_table(spark, data_dir, POSTS)
    return topics.topic_shares(posts, topics.fit_topic_model(posts))


def _train_and_score(
    posts: DataFrame, label_column: str, cutoff: datetime, model_dir: str
) -> DataFrame:
    is_training = col("created_at") < cutoff
    train_outcome_model(posts.filter(is_training), label_column, model_dir)
    scored = predict_outcome(posts.filter(~is_training), model_dir)
    return scored.select("post_id", label_column, "probability")


def _model_dir(spark: SparkSession, out_dir: str | None) -> str:
    return f"{out_dir or create_scratch_folder(spark, 'model')}/model"
