"""Test reports with no SQL equivalent: tree metrics by brute force, estimates by error bounds."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, timestamp_seconds, when

from tests.support import at, collect_dicts, run_reference_sql, collect_sorted_tuples
from threadlake.plans.analytics import queries, sketches


def test_thread_shapes_match_brute_force(spark, data_dir):
    trees = defaultdict(dict)
    for node in collect_dicts(run_reference_sql("comment_nodes", data_dir)):
        trees[node["root_id"]][tuple(node["path"].split("."))] = node["author_id"]
    shapes = collect_dicts(queries.thread_shapes(spark, data_dir))
    assert sorted(shape["root_id"] for shape in shapes) == sorted(trees)
    for shape in shapes:
        nodes = trees[shape.pop("root_id")]
        distances = [
            len(a) + len(b) - 2 * len(commonprefix([a, b]))
            for a, b in combinations(nodes, 2)
        ]
        assert shape == {
            "nodes": len(nodes),
            "depth": max(map(len, nodes)) - 1,
            "leaves": len(nodes.keys() - {path[:-1] for path in nodes}),
            "max_width": max(Counter(map(len, nodes)).values()),
            "authors": len(set(nodes.values()) - {None}),
            "mean_distance": (
                pytest.approx(statistics.mean(distances)) if distances else None
            ),
        }


def test_active_author_estimates_are_within_tolerance(spark, data_dir):
    authors = defaultdict(list)
    for row in collect_sorted_tuples(
        run_reference_sql("all_activities", data_dir),
        "community_id",
        "day",
        "author_id",
    ):
        if None not in row:
            authors[row[:2]].append(row[2])
    estimates = collect_sorted_tuples(queries.approx_active_authors(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(authors)
    for community, day, activity_count, daily_estimate, weekly_estimate in estimates:
        trailing_week = [
            authors[community, day - timedelta(days=days_ago)] for days_ago in range(7)
        ]
        assert activity_count == len(trailing_week[0])
        assert daily_estimate == pytest.approx(len(set(trailing_week[0])), rel=0.05)
        assert weekly_estimate == pytest.approx(
            len(set().union(*trailing_week)), rel=0.05
        )


def test_sketches_have_bounded_size_and_merge_across_days(spark):
    posts = spark.range(300_000).select(
        col("id").cast("string"),
        (col("id") % 200_000).cast("string").alias("author_id"),
        timestamp_seconds(col("id") % 3 * 86_400).alias("created_at"),
        lit("c").alias("community_id"),
    )
    empty_comments = posts.limit(0).selectExpr(
        "id", "id AS post_id", "created_at AS fetch_at"
    )
    daily_sketches = sketches.author_sketches(posts, empty_comments)
    assert daily_sketches.agg(F.max(octet_length("sketch"))).first()[0] < 17_000
    [(_, author_count)] = collect_sorted_tuples(
        sketches.authors_in_period(daily_sketches, date(1970, 1, 1), date(1970, 1, 3))
    )
    assert author_count == pytest.approx(200_000, rel=0.03)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    def collect_valid_rows(query_name):
        rows = collect_dicts(run_reference_sql(query_name, data_dir))
        return [row for row in rows if row["created"] and not row["flagged"]]

    posts = {
        post["id"]: post
        for post in collect_valid_rows("wrapped_posts")
        if post["community_id"] is not None
    }
    delays = defaultdict(list)
    for node in collect_valid_rows("comment_nodes"):
        post = posts.get(node["post_id"])
        if post and node["level"] <= 5 and node["created"] >= post["created"]:
            delays[post["community_id"]].append(
                (node["created"] - post["created"]).total_seconds()
            )
    estimates = collect_sorted_tuples(queries.approx_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (key, len(group)) for key, group in delays.items()
    )
    for community, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in delays[community]
            assert (
                sum(delay <= value for delay in delays[community])
                >= (quantile - 0.005) * count
            )
            assert (
                sum(delay < value for delay in delays[community])
                <= (quantile + 0.005) * count
            )


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    reported_authors = {author for author, _, _ in estimates}
    assert {
        author for author, count in exact_counts.items() if count > 0.005 * total
    } <= reported_authors
    for author, estimate, reported_total in estimates:
        assert reported_total == total and exact_counts[author] >= 0.004 * total
        assert abs(estimate - exact_counts[author]) <= 0.001 * total


def test_heavy_commenters(spark, data_dir):
    author_ids = (
        row["author_id"]
        for row in collect_dicts(run_reference_sql("current_comments", data_dir))
    )
    counts = Counter(author for author in author_ids if author is not None)
    assert_heavy_hitters(
        collect_sorted_tuples(queries.approx_heavy_commenters(spark, data_dir)), counts
    )


def test_heavy_commenters_with_far_more_authors_than_counters(spark):
    bucket = col("id") % 10_000
    author = (
        when(bucket < 51, "just above")
        .when(bucket < 90, "just below")
        .when(bucket < 3400, "flood")
    )
    id_col = col("id").cast("string")
    comments = spark.range(400_000).select(
        id_col, author.otherwise(id_col).alias("author_id"), lit(at()).alias("fetch_at")
    )
    counts = dict(collect_sorted_tuples(comments.groupBy("author_id").count()))
    assert_heavy_hitters(
        collect_sorted_tuples(sketches.find_heavy_hitters(comments)), counts
    )
