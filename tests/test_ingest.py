"""Tests for the ingest job: stored rows, ledger updates, rejects and failure recovery."""

from __future__ import annotations

import json
import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    make_post_response,
    at,
    comment,
    create_df,
    page,
    responses,
    collect_sorted_tuples,
)
from threadlake import schemas
from threadlake.plans.ingest.job import ingest
from threadlake.plans.ingest.ledger import get_pending_ids, get_pending_batch
from threadlake.plans.ingest.pages import build_pending_requests
from threadlake.plans.ingest.upkeep import (
    compact_store,
    import_sqlite_store,
    merge_stores,
    reopen_incomplete,
)
from threadlake.sources.raw_store import EXPORT_TABLE_NAMES, TABLES, RawStore

# Synthetic responses, some of them deliberately malformed.
LANDED_RESPONSES = [
    page("whole", "2", "c2", "c3"),
    page("whole", None, "c1", "c2", then="2"),
    page("quiet", None),
    page("ended", None, next_cursor="2"),
    page("ended", "2", "past the end"),
    page("broken", None, "on a broken page", has_more=True),
    page("gap", None, "before the gap", then="2"),
    page("gap", "3", "after the gap"),
    page("ring", None, then="2"),
    page("ring", "2", "in the ring", then="2"),
    page("nameless", None, comments=[comment("", comment("lost with its parent"))]),
    page("unlisted", None, "not asked for"),
    ("post", "whole", None, '{"post": {"id": "who'),
    make_post_response("whole", {"post": {"id": "whole", "title": "first"}}),
    make_post_response("whole", {"post": {"id": "whole", "title": "second"}}),
    make_post_response("quiet", {"id": "quiet"}),
    make_post_response("ended", {"post": {"id": "moved"}}),
    make_post_response("broken", {"post": None, "id": "broken"}),
    make_post_response("unlisted"),
]
LISTED_POST_IDS = [
    "whole",
    "quiet",
    "ended",
    "broken",
    "gap",
    "ring",
    "nameless",
    "silent",
]
EXPECTED_LEDGER = [
    ("broken", 0, 0),
    ("ended", 1, 1),
    ("gap", 0, 0),
    ("nameless", 0, 1),
    ("quiet", 1, 1),
    ("ring", 0, 0),
    ("silent", 0, 0),
    ("whole", 1, 1),
]


@pytest.fixture(scope="module")
def id_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("ids") / "ids.csv"
    path.write_text("\n".join([*LISTED_POST_IDS, "whole"]))
    return str(path)


@pytest.fixture(scope="module")
def store(spark, id_file, tmp_path_factory):
    """Return a store populated by one successful ingest run."""
    store = RawStore(spark, str(tmp_path_factory.mktemp("ingested") / "new" / "store"))
    ingest(spark, id_file, responses(spark, *LANDED_RESPONSES), store.path)
    return store


def collect_store_tables(store):
    return {table: collect_sorted_tuples(store.read(table)) for table in TABLES}


def test_ledger_marks_only_completed_fetches(store):
    assert collect_sorted_tuples(store.ledger()) == EXPECTED_LEDGER


def test_keeps_earliest_record_per_comment_from_reachable_pages(store):
    assert collect_sorted_tuples(store.read("comments"), "comment_id", "fetch_at") == [
        ("before the gap", at(6)),
        ("c1", at(1)),
        ("c2", at(0)),
        ("c3", at(0)),
        ("in the ring", at(9)),
        ("on a broken page", at(5)),
    ]


def test_stores_full_post_payload_keyed_by_payload_id(store):
    stored_posts = collect_sorted_tuples(store.read("posts"), "post_id", "raw_data")
    assert {post_id: json.loads(payload) for post_id, payload in stored_posts} == {
        "whole": {"post": {"id": "whole", "title": "first"}},
        "quiet": {"id": "quiet"},
        "moved": {"post": {"id": "moved"}},
    }


def test_malformed_responses_are_written_to_rejects_with_body(store):
    assert collect_sorted_tuples(
        store.read("rejects"), "response_id", "reason", "body"
    ) == [
        (response_id, reason, LANDED_RESPONSES[response_id][-1])
        for response_id, reason in [
            (5, "no_cursor"),
            (12, "not_object"),
            (17, "no_post_id"),
        ]
    ]


def test_rerun_writes_no_files(spark, id_file, store):
    files_before = sorted(Path(store.path).rglob("*"))
    counts = ingest(spark, id_file, responses(spark, *LANDED_RESPONSES), store.path)
    assert set(counts.values()) == {0}
    assert sorted(Path(store.path).rglob("*")) == files_before


def test_pending_requests_resume_pagination_from_last_cursor(spark, store):
    requests_df = build_pending_requests(
        store.ledger(), responses(spark, *LANDED_RESPONSES), "api/"
    )
    assert collect_sorted_tuples(
        requests_df.filter("kind = 'comments'"), "path", "attempts"
    ) == [
        ("api/posts/broken/comments", 1),
        ("api/posts/gap/comments/?cursor=2", 0),
        ("api/posts/silent/comments", 0),
    ]


@pytest.mark.parametrize("failing_table", ["comments", "posts", "rejects"])
def test_failed_write_leaves_posts_pending_and_rerun_recovers(
    spark, id_file, store, tmp_path, monkeypatch, failing_table
):
    original_append = RawStore.append

    def append_or_fail(self, table, rows):
        if table == failing_table:
            raise OSError("made-up failure")
        return original_append(self, table, rows)

    resumed_store = RawStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(RawStore, "append", append_or_fail)
        ingest(spark, id_file, responses(spark, *LANDED_RESPONSES), resumed_store.path)
    assert resumed_store.ledger().filter("post_fetched = 1").isEmpty()
    ingest(spark, id_file, responses(spark, *LANDED_RESPONSES), resumed_store.path)
    assert collect_store_tables(resumed_store) == collect_store_tables(store)


def test_stop_before_ledger_update_leaves_written_rows_pending(
    spark, id_file, store, tmp_path
):
    interrupted_store = RawStore(spark, str(tmp_path))
    ingest(
        spark,
        id_file,
        responses(spark, *LANDED_RESPONSES),
        interrupted_store.path,
        stop_before_marking="comments",
    )
    assert (
        collect_store_tables(interrupted_store)["comments"]
        == collect_store_tables(store)["comments"]
    )
    assert collect_sorted_tuples(interrupted_store.ledger()) == [
        (post_id, 0, 0) for post_id in sorted(LISTED_POST_IDS)
    ]


def test_posts_and_comments_modes_are_independent(spark, id_file, store, tmp_path):
    incremental_store = RawStore(spark, str(tmp_path))
    responses_df = responses(spark, *LANDED_RESPONSES)
    ingest(
        spark,
        id_file,
        responses_df.union(responses_df),
        incremental_store.path,
        "posts",
    )
    assert incremental_store.read("comments").isEmpty()
    assert collect_sorted_tuples(incremental_store.ledger()) == [
        (post_id, post_fetched, 0) for post_id, post_fetched, _ in EXPECTED_LEDGER
    ]
    ingest(
        spark,
        id_file,
        responses_df.union(responses_df).repartition(5),
        incremental_store.path,
        "comments",
    )
    assert collect_store_tables(incremental_store) == collect_store_tables(store)


def test_refetch_recovers_from_malformed_page(spark, id_file, tmp_path):
    store = RawStore(spark, str(tmp_path))
    malformed_page = page("gap", None, "old", has_more=True)
    ingest(spark, id_file, responses(spark, malformed_page), store.path, "comments")
    with_refetch_df = responses(spark, malformed_page, page("gap", None, "new"))
    ingest(spark, id_file, with_refetch_df, store.path, "comments")
    assert collect_sorted_tuples(store.read("comments"), "comment_id") == [
        ("new",),
        ("old",),
    ]
    assert collect_sorted_tuples(
        store.ledger().filter("comment_fetched = 1"), "post_id"
    ) == [("gap",)]


def test_compaction_preserves_rows_and_keeps_one_ledger_entry_per_id(store, tmp_path):
    compacted_store = compact_store(store, str(tmp_path))
    assert collect_store_tables(compacted_store) == collect_store_tables(store) | {
        "fetch_status": EXPECTED_LEDGER
    }


def test_ingest_resumes_from_sqlite_import(spark, id_file, store, tmp_path):
    expected = collect_store_tables(store) | {"fetch_status": EXPECTED_LEDGER}
    with closing(sqlite3.connect(tmp_path / "old.db")) as connection, connection:
        for table in EXPORT_TABLE_NAMES:
            rows = [
                [str(v) if isinstance(v, datetime) else v for v in r]
                for r in expected[table]
            ]
            placeholders = ", ".join("?" * len(TABLES[table]))
            connection.execute(f"CREATE TABLE {table} ({', '.join(TABLES[table])})")
            connection.executemany(f"INSERT INTO {table} VALUES ({placeholders})", rows)
    imported_store = import_sqlite_store(
        spark, str(tmp_path / "old.db"), str(tmp_path / "store")
    )
    ingest(spark, id_file, responses(spark, *LANDED_RESPONSES), imported_store.path)
    assert all(
        collect_sorted_tuples(imported_store.read(table)) == expected[table]
        for table in EXPORT_TABLE_NAMES
    )


@pytest.mark.parametrize(
    ("statement", "message"),
    [
        ("CREATE TABLE other (a)", "lacks the table posts"),
        ("CREATE TABLE posts (a)", "raw_data"),
    ],
)
def test_import_rejects_missing_or_incomplete_sqlite_file(
    spark, tmp_path, statement, message
):
    with pytest.raises(FileNotFoundError, match="old.db"):
        import_sqlite_store(spark, [f"{tmp_path}/old.db"], f"{tmp_path}/store")
    with closing(sqlite3.connect(tmp_path / "old.db")) as connection:
        connection.execute(statement)
    with pytest.raises(ValueError, match=message):
        import_sqlite_store(spark, [f"{tmp_path}/old.db"], f"{tmp_path}/store")
    assert not (tmp_path / "store").exists()


def test_merge_matches_single_run_and_is_idempotent(spark, id_file, store, tmp_path):
    source_stores = [
        RawStore(spark, f"{tmp_path}/{mode}") for mode in ("posts", "comments")
    ]
    for source_store in source_stores:
        ingest(
            spark,
            id_file,
            responses(spark, *LANDED_RESPONSES),
            source_store.path,
            Path(source_store.path).name,
        )
    merged_store = merge_stores(source_stores, f"{tmp_path}/merged")
    assert collect_store_tables(merged_store) == collect_store_tables(store) | {
        "fetch_status": EXPECTED_LEDGER,
        "rejects": [],
    }
    assert collect_store_tables(
        merge_stores([source_stores[1], merged_store, store], f"{tmp_path}/again")
    ) == collect_store_tables(merged_store)
    with pytest.raises(FileExistsError):
        merge_stores(source_stores, merged_store.path)


def test_incomplete_fetches_are_reset_to_pending_only_once(spark, store, tmp_path):
    assert collect_sorted_tuples(reopen_incomplete(store, f"{tmp_path}/once")) == [
        ("ended", True, False, 0)
    ]
    reopened_store = RawStore(spark, f"{tmp_path}/once")
    assert ("ended", 0, 1) in collect_sorted_tuples(reopened_store.ledger())
    assert reopen_incomplete(reopened_store, f"{tmp_path}/twice").isEmpty()


def test_rejects_unknown_modes_and_status_columns(spark, id_file, tmp_path):
    with pytest.raises(ValueError, match="mode"):
        ingest(spark, id_file, responses(spark), str(tmp_path / "store"), "all")
    assert not list(tmp_path.iterdir())
    ledger_df = create_df(spark, schemas.LEDGER, EXPECTED_LEDGER)
    with pytest.raises(ValueError, match="status column"):
        get_pending_ids(ledger_df, "post_id")
    with pytest.raises(ValueError, match="status column"):
        get_pending_batch(ledger_df, ["post_id"])
