"""Tests for streaming state across micro-batches and idempotent batch replay."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    make_post_response,
    assert_same_rows,
    at,
    author_fields,
    comment,
    page,
    plans_run,
    raw_comments,
    raw_posts,
    collect_dicts,
    responses,
    run_reference_sql,
    collect_sorted_tuples,
)
from threadlake.plans.ingest.job import plan_tasks, seed_store
from threadlake.plans.ingest.ledger import build_entries
from threadlake.runtime.session import settings
from threadlake.sources.raw_store import write_store
from threadlake.sources.tables import read_table
from threadlake.streaming import content, queries
from threadlake.streaming.responses import (
    ChainStatusStream,
    CrawlProgressStream,
    FirstSeenCommentsStream,
    IngestStream,
)


def land_batch(job, *input_dfs):
    """Append a batch to the landing directory of each job input and return the directories."""
    landing_dirs = [f"{job.folder}/landing{index}" for index in range(len(input_dfs))]
    for df, landing_dir in zip(input_dfs, landing_dirs):
        df.write.mode("append").parquet(landing_dir)
    return landing_dirs


def feed(job, *input_dfs):
    job.catch_up(*land_batch(job, *input_dfs))
    return job.result()


@pytest.fixture
def feed_with_a_crash(monkeypatch):
    """Like ``feed``, but fail the batch after all its writes so that the restart replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up failure")

        return original_foreach_batch(writer, process_then_fail)

    def run_with_restart(job, *input_dfs):
        landing_dirs = land_batch(job, *input_dfs)
        expect_failure = pytest.raises(StreamingQueryException, match="made-up")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job.catch_up(*landing_dirs)
        job.catch_up(*landing_dirs)
        return job.result()

    return run_with_restart


@pytest.fixture(params=[1, 20])
def ingest_stream(spark, tmp_path, request):
    Path(tmp_path, "ids.csv").write_text("p\nq\n")
    job = IngestStream(
        spark, str(tmp_path), f"{tmp_path}/store", repark_every=request.param
    )
    seed_store(job.store, f"{tmp_path}/ids.csv")
    return job


def test_streaming_ingest_matches_batch_except_for_repaired_pages(spark, data_dir):
    status_columns = ("post_id", "post_fetched", "comment_fetched", "post_stored")
    stream_result = queries.stream_ingest(spark, data_dir)
    batch_result = run_reference_sql("ingest_round", data_dir)
    assert collect_sorted_tuples(
        stream_result, *status_columns
    ) == collect_sorted_tuples(batch_result, *status_columns)

    invalid_page_ids = {
        row["response_id"]
        for row in collect_dicts(run_reference_sql("check_cursor", data_dir))
    }
    page_comments = collect_sorted_tuples(
        run_reference_sql("explode_page", data_dir),
        "response_id",
        "post_id",
        "comment_id",
    )
    batch_root_counts = dict(
        collect_sorted_tuples(batch_result, "post_id", "stored_roots")
    )
    for post_id, stream_root_count in collect_sorted_tuples(
        stream_result, "post_id", "stored_roots"
    ):
        allowed_extra_ids = {
            comment_id
            for page_id, page_post_id, comment_id in page_comments
            if page_id in invalid_page_ids and page_post_id == post_id
        }
        assert (
            0
            <= stream_root_count - batch_root_counts[post_id]
            <= len(allowed_extra_ids)
        )


def test_late_page_unblocks_buffered_pages(spark, ingest_stream, feed_with_a_crash):
    batches = [
        [
            page("p", "3", "c3"),
            make_post_response("p"),
            page("q", None, "kept", has_more=True),
        ],
        [page("p", None, "c1", then="2"), page("q", None, "repaired")],
        [
            page("p", "2", "c1", "c2", then="3"),
            make_post_response("p", {"id": "too late"}),
        ],
    ]
    expected_progress = [
        [("p", 1, 0, True, 0), ("q", 0, 0, False, 1)],
        [("p", 1, 0, True, 1), ("q", 0, 1, False, 2)],
        [("p", 1, 1, True, 3), ("q", 0, 1, False, 2)],
    ]
    for batch_id, (batch, expected) in enumerate(zip(batches, expected_progress)):
        responses_df = responses(spark, *batch, first=10 * batch_id)
        assert (
            collect_sorted_tuples(feed_with_a_crash(ingest_stream, responses_df))
            == expected
        )
    assert collect_sorted_tuples(ingest_stream.store.read("posts"), "post_id") == [
        ("p",)
    ]
    rejects_df = ingest_stream.store.read("rejects")
    assert collect_sorted_tuples(rejects_df, "response_id", "reason") == [
        (2, "no_cursor")
    ]


def test_ingests_id_seeded_after_its_responses_arrive(spark, tmp_path):
    job = IngestStream(spark, str(tmp_path), f"{tmp_path}/store")

    def seed_post_id(post_id):
        Path(tmp_path, f"{post_id}.csv").write_text(post_id)
        seed_store(job.store, f"{tmp_path}/{post_id}.csv")

    seed_post_id("p")
    early_responses_df = responses(
        spark,
        make_post_response("q"),
        page("q", None, "c1", then="2"),
        page("q", "3", "c3"),
    )
    assert collect_sorted_tuples(feed(job, early_responses_df)) == [
        ("p", 0, 0, False, 0)
    ]
    seed_post_id("q")
    job.catch_up(f"{job.folder}/landing0")
    assert collect_sorted_tuples(job.result())[1] == ("q", 1, 0, True, 1)
    missing_page_df = responses(spark, page("q", "2", "c2", then="3"), first=10)
    assert collect_sorted_tuples(feed(job, missing_page_df))[1] == ("q", 1, 1, True, 3)


def test_micro_batch_filters_ledger_with_broadcast_join_before_shuffle(spark, tmp_path):
    ids_df = spark.range(20_000).selectExpr("string(id) AS post_id")
    store = write_store(spark, str(tmp_path), {"fetch_status": build_entries(ids_df)})
    with plans_run(spark) as plans:
        [task] = plan_tasks(
            store, responses(spark, make_post_response("7")), "posts", few=True
        )
    assert collect_sorted_tuples(task.finished_ids()) == [("7",)]
    [aggregation_plan] = [plan for plan in plans if "max(post_fetched" in plan]
    operators_above_scan = re.findall(
        "Exchange|BroadcastHashJoin", aggregation_plan.partition("Scan parquet")[0]
    )
    assert operators_above_scan[-1] == "BroadcastHashJoin"


def test_salt_counts_use_shuffle_partitions_from_first_run(spark, tmp_path):
    posts = spark.createDataFrame([("busy",), ("quiet",)], "post_id string")
    with settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        content.CommentsInWindowStream(spark, str(tmp_path), ["busy"]).salts()
    salt_count = content.CommentsInWindowStream(spark, str(tmp_path), ["quiet"]).salts()
    assert collect_sorted_tuples(posts.withColumn("salts", salt_count)) == [
        ("busy", 1600),
        ("quiet", 20),
    ]


def test_chain_status_after_each_batch(spark, tmp_path):
    job = ChainStatusStream(spark, str(tmp_path))
    steps = [
        (page("p", "2", "b", has_more=True), ("waiting", 0, 0, None)),
        (page("p", None, "a", then="2"), ("broken", 2, 2, None)),
        (page("p", "2", then="3"), ("waiting", 2, 1, "3")),
        (page("p", "3", "c", "c", then="2"), ("cycle", 3, 3, "2")),
    ]
    for batch_id, (response, expected_status) in enumerate(steps):
        assert collect_sorted_tuples(
            feed(job, responses(spark, response, first=batch_id))
        ) == [("p", *expected_status)]


def test_posts_are_removed_and_restored_by_latest_author_snapshot(spark, tmp_path):
    posts = raw_posts(
        spark,
        {"id": "0"} | author_fields("a", deletedAt="an older snapshot that lands last"),
        {"id": "1"} | author_fields("a"),
        {"id": "2"} | author_fields("a", deletedAt="x"),
        {"id": "3"} | author_fields("a"),
        {"id": "4"} | author_fields("b"),
    )
    job = content.ReadyPostsStream(spark, str(tmp_path))
    for input_ids, expected_ids in [
        ("14", "14"),
        ("2", "4"),
        ("3", "1234"),
        ("0", "01234"),
    ]:
        result = feed(job, posts.filter(col("post_id").isin(*input_ids)))
        assert collect_sorted_tuples(result, "id") == [
            (post_id,) for post_id in expected_ids
        ]


def test_stream_join_emits_matches_regardless_of_arrival_order(spark, tmp_path):
    job = content.CommentsInWindowStream(spark, str(tmp_path))
    future_post = {"id": "z", "created_at": at(10_000).isoformat()}
    early_comments = raw_comments(spark, comment("early"))
    assert feed(
        job, raw_posts(spark, {"id": "q"}, future_post), early_comments
    ).isEmpty()
    late_comments = raw_comments(spark, comment("late", post_id="q"))
    result = feed(job, raw_posts(spark, {"id": "p"}), late_comments)
    assert collect_sorted_tuples(result, "comment_id", "post_id") == [
        ("early", "p"),
        ("late", "q"),
    ]


@pytest.mark.parametrize(
    ("stream", "table", "name"),
    [
        (ChainStatusStream, "api_responses", "stream_chain_status"),
        (FirstSeenCommentsStream, "api_responses", "stream_first_seen_comments"),
        (CrawlProgressStream, "api_responses", "stream_crawl_progress"),
        (content.LatestAuthorsStream, "raw_comments", "stream_latest_authors"),
        (content.ReadyPostsStream, "raw_posts", "stream_ready_posts"),
        (content.CommunityHourlyStream, "archive_comments", "stream_community_hourly"),
    ],
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, unruly_dir, tmp_path, feed_with_a_crash, stream, table, name
):
    static_dfs = (
        [read_table(spark, unruly_dir, "archive_posts")]
        if table == "archive_comments"
        else []
    )
    job = stream(spark, str(tmp_path), *static_dfs)
    input_df = read_table(spark, unruly_dir, table)
    keys = collect_sorted_tuples(input_df, input_df.columns[0])
    in_first_half = input_df[0] < keys[len(keys) // 2][0]
    feed_with_a_crash(job, input_df.filter(in_first_half))
    result = feed_with_a_crash(job, input_df.filter(~in_first_half))
    expected = run_reference_sql(name, unruly_dir)
    assert_same_rows(result.select(*expected.column_names), expected)
