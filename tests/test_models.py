"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, translate

from tests.support import (
    at,
    create_df,
    collect_dicts,
    run_sql,
    get_shared_data_dir,
    run_reference_sql,
    collect_sorted_tuples,
)
from threadlake.plans.models import authors, posts, queries, topics
from threadlake.plans.models.queries import ARCHIVE_CUTOFF, STORE_CUTOFF
from threadlake.sources.tables import read_archive

POST_SCHEMA = dict.fromkeys(
    ("title", "content", "url", "author_id", "community_id"), "string"
)


@pytest.fixture(scope="module")
def large_dir():
    return get_shared_data_dir("sf0.1")


def area_under_curve(rows):
    scores = {
        label: np.array([p for _, y, p in rows if y == label])
        for label in (True, False)
    }
    return (np.sign(scores[True][:, None] - scores[False]).mean() + 1) / 2


def test_post_commented_model_meets_auc_threshold(spark, large_dir):
    commented_ids = {
        row["post_id"]
        for row in collect_dicts(run_reference_sql("current_comments", large_dir))
    }
    sql = f"SELECT id FROM archive_posts WHERE created_at >= '{ARCHIVE_CUTOFF}'"
    holdout = run_sql(sql, large_dir)
    predictions = collect_sorted_tuples(
        queries.predict_post_commented(spark, large_dir)
    )
    assert [row[:2] for row in predictions] == [
        (post_id, post_id in commented_ids)
        for (post_id,) in collect_sorted_tuples(holdout)
    ]
    assert area_under_curve(predictions) >= 0.62


def test_post_deletion_model_meets_auc_threshold(spark, large_dir):
    wrapped_posts = collect_sorted_tuples(
        run_reference_sql("wrapped_posts", large_dir), "id", "flagged", "created"
    )
    holdout = [row[:2] for row in wrapped_posts if row[2] and row[2] >= STORE_CUTOFF]
    predictions = collect_sorted_tuples(queries.predict_post_deletion(spark, large_dir))
    assert [row[:2] for row in predictions] == holdout
    assert area_under_curve(predictions) >= 0.7


def test_community_classifier_beats_majority_class_baseline(spark, large_dir):
    rows = collect_sorted_tuples(
        run_sql("SELECT id, community_id, created_at FROM archive_posts", large_dir)
    )
    train_labels = {
        post_id: label
        for post_id, label, created_at in rows
        if label and created_at and created_at < ARCHIVE_CUTOFF
    }
    [(majority_class, _)] = Counter(train_labels.values()).most_common(1)
    predictions = collect_sorted_tuples(
        queries.classify_post_community(spark, large_dir)
    )
    assert [row[:2] for row in predictions] == [
        row[:2] for row in rows if row[0] not in train_labels
    ]
    assert {row[2] for row in predictions} <= set(train_labels.values())
    accuracy_gains = [
        (label == predicted) - (label == majority_class)
        for _, label, predicted in predictions
        if label
    ]
    assert np.mean(accuracy_gains) >= 0.05


@pytest.mark.parametrize("labels", [[True, False], [False], [True]])
def test_saved_model_scores_edge_case_posts(spark, tmp_path, labels):
    rows = [
        ("spam" if label else "ham", None, None, "a", "c", label)
        for label in labels * 10
    ]
    posts.train_outcome_model(
        create_df(spark, POST_SCHEMA | {"bad": "boolean"}, rows),
        "bad",
        f"{tmp_path}/model",
    )
    edge_cases = [
        (title, None, "::", "stranger", None)
        for title in ("SPAM!", "ham", "unseen", "", None)
    ]
    predictions_df = posts.predict_outcome(
        create_df(spark, POST_SCHEMA, edge_cases), f"{tmp_path}/model"
    )
    probabilities = dict(collect_sorted_tuples(predictions_df, "title", "probability"))
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    assert (
        len(labels) == 1
        or probabilities["SPAM!"] > probabilities["unseen"] > probabilities["ham"]
    )


def test_out_of_vocabulary_post_falls_back_to_majority_class(spark, tmp_path):
    rows = [("cats", None, None, None, "pets")] * 12 + [
        ("taxes", "", None, None, "money")
    ] * 6
    posts.train_community_model(
        create_df(spark, POST_SCHEMA, rows), f"{tmp_path}/model"
    )
    edge_cases_df = create_df(
        spark,
        POST_SCHEMA,
        [(title, None, None, None, None) for title in (None, "TAXES", "new")],
    )
    predictions = collect_sorted_tuples(
        posts.predict_community(edge_cases_df, f"{tmp_path}/model"),
        "title",
        "predicted_id",
    )
    assert predictions == [(None, "pets"), ("TAXES", "money"), ("new", "pets")]


def test_rejects_empty_training_set(spark, tmp_path):
    with pytest.raises(ValueError, match="no posts"):
        posts.train_community_model(
            create_df(spark, POST_SCHEMA, []), f"{tmp_path}/model"
        )


def test_author_clusters_have_low_within_cluster_variance(spark, data_dir):
    rows = collect_sorted_tuples(queries.cluster_authors(spark, data_dir))
    active_days = defaultdict(set)
    post_counts = Counter()
    activity_counts = Counter()
    activities = run_reference_sql("all_activities", data_dir)
    for author, day, is_post in collect_sorted_tuples(
        activities, "author_id", "day", "is_post"
    ):
        if author is not None and day:
            active_days[author].add(day)
            post_counts[author] += is_post
            activity_counts[author] += 1
    expected_counts = [
        (author, post_counts[author], activity_counts[author], len(active_days[author]))
        for author in sorted(active_days)
    ]
    assert [(row[0], row[1], sum(row[1:4]), row[4]) for row in rows] == expected_counts

    features = np.log1p([row[1:5] for row in rows])
    cluster_ids = np.array([row[5] for row in rows])
    assert set(cluster_ids) <= set(range(5))
    within_cluster_sse = sum(
        features[cluster_ids == n].var(axis=0).sum() * (cluster_ids == n).sum()
        for n in set(cluster_ids)
    )
    assert within_cluster_sse <= 0.35 * features.var(axis=0).sum() * len(features)


def recommendation_hits(spark, data_dir):
    """Validate the recommendations and return a hit flag for each evaluated author."""
    train_communities = defaultdict(set)
    holdout_communities = defaultdict(set)
    activities = run_reference_sql("all_activities", data_dir)
    for row in collect_sorted_tuples(
        activities, "author_id", "community_id", "created_at"
    ):
        if None not in row:
            (train_communities if row[2] < ARCHIVE_CUTOFF else holdout_communities)[
                row[0]
            ].add(row[1])
    recommendations = defaultdict(list)
    for author, *recommendation in collect_sorted_tuples(
        queries.recommend_communities(spark, data_dir)
    ):
        recommendations[author].append(recommendation)
    assert recommendations.keys() <= train_communities.keys()

    active_communities = set().union(*train_communities.values())
    hits = []
    for author, joined_communities in train_communities.items():
        candidates = active_communities - joined_communities
        recommended = {row[1] for row in recommendations[author]}
        assert recommended <= candidates and len(recommended) == min(3, len(candidates))
        assert [row[0] for row in recommendations[author]] == list(
            range(1, len(recommended) + 1)
        )
        assert recommendations[author] == sorted(
            recommendations[author], key=lambda row: -row[2]
        )
        if holdout_communities[author] & candidates:
            hits.append(bool(holdout_communities[author] & recommended))
    return hits


def test_recommendations_meet_hit_rate_threshold(spark, large_dir):
    assert np.mean(recommendation_hits(spark, large_dir)) >= 0.35


def test_recommends_all_candidates_when_few_are_available(spark, unruly_dir):
    recommendation_hits(spark, unruly_dir)


def test_recommends_largest_communities_when_none_are_similar(spark):
    sizes = {"alone": 1, "small": 2, "middle": 3, "large": 4, "largest": 5}
    rows = [
        (f"{community}{n}", community)
        for community, size in sizes.items()
        for n in range(size)
    ]
    recommendations_df = authors.recommend(
        create_df(spark, {"author_id": "string", "community_id": "string"}, rows)
    )
    actual = collect_sorted_tuples(
        recommendations_df.filter("author_id = 'largest0'"), "position", "community_id"
    )
    assert actual == [(1, "large"), (2, "middle"), (3, "small")]


def test_topic_model_recovers_synthetic_topics_in_unseen_posts(spark):
    rng = random.Random(0)
    topic_words = {
        "pets": "cat dog fur paw tail bark",
        "money": "tax loan bank rent debt coin",
    }

    def generate_posts(posts_per_topic):
        rows = [
            (None, " ".join(rng.choices(vocabulary.split(), k=30)), community, at())
            for community, vocabulary in topic_words.items()
            for _ in range(posts_per_topic)
        ]
        schema = {"title": "string", "content": "string", "community_id": "string"}
        post_without_tokens = (None, "123", None, None)
        return create_df(
            spark, schema | {"created_at": "timestamp"}, [*rows, post_without_tokens]
        )

    shares_df = topics.topic_shares(
        generate_posts(10), topics.fit_topic_model(generate_posts(60), topics=2)
    )
    dominant_topics = collect_sorted_tuples(
        shares_df.filter(col("share") > 0.9), "community_id", "posts", "top_words"
    )
    assert [row[:2] for row in dominant_topics] == [("money", 10), ("pets", 10)]
    assert all(
        set(words.split()[:6]) == set(topic_words[community].split())
        for community, _, words in dominant_topics
    )


def test_topic_model_trains_on_all_posts_and_terms(spark):
    unique_term = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    posts_df = spark.range(16_000).select(
        unique_term.alias("title"), lit("the").alias("content")
    )
    hasher, vectorizer, lda = topics.fit_topic_model(posts_df, topics=2).pipeline.stages
    hash_buckets = (
        hasher.transform(posts_df.select(array("title").alias("terms")))
        .select("slots")
        .collect()
    )
    assert set(vectorizer.vocabulary) == {bucket for ([bucket],) in hash_buckets}
    # A term not seen in any iteration would keep only its prior, which sums to 1 over both topics.
    assert lda.topicsMatrix().toArray().sum(axis=1).min() > 1.01


def test_topic_shares_sum_to_one_per_community_and_week(spark, data_dir):
    totals_df = (
        queries.post_topics(spark, data_dir)
        .groupBy("community_id", "week")
        .sum("share")
    )
    sums = [row[-1] for row in collect_sorted_tuples(totals_df)]
    assert sums and sums == pytest.approx([1] * len(sums))


def test_no_leakage_from_votes_comment_counts_or_other_scored_posts(spark, tmp_path):
    posts_df, comments_df = read_archive(spark, get_shared_data_dir("sf0.01"))
    zeroed_columns = dict.fromkeys(("upvotes", "downvotes", "comment_count"), lit(0))
    subset_df = posts_df.filter(
        (col("created_at") < ARCHIVE_CUTOFF) | (col("id") < "8")
    )
    subset_df.withColumns(zeroed_columns).repartition(3).write.parquet(
        f"{tmp_path}/archive_posts"
    )
    comments_df.write.parquet(f"{tmp_path}/archive_comments")
    baseline_scores, modified_scores = (
        dict(
            collect_sorted_tuples(
                queries.predict_post_commented(spark, input_dir),
                "post_id",
                "probability",
            )
        )
        for input_dir in (get_shared_data_dir("sf0.01"), str(tmp_path))
    )
    assert modified_scores and modified_scores == pytest.approx(
        {post_id: baseline_scores[post_id] for post_id in modified_scores}, abs=1e-9
    )
