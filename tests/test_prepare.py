"""Tests for the preparation rules on hand-written payloads and the jobs that write ready tables."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, regexp_replace

from tests.support import (
    make_post_response,
    assert_same_rows,
    at,
    author_fields,
    comment,
    make_deep_tree_json,
    create_df,
    raw_comments,
    raw_posts,
    collect_dicts,
    responses,
    run_reference_sql,
    collect_sorted_tuples,
)
from threadlake import schemas
from threadlake.plans.analytics.threads import reply_tree_metrics
from threadlake.plans.prepare import queries, ready
from threadlake.plans.prepare.job import (
    ingest_and_prepare,
    prepare,
    prepare_tables,
    read_ready,
)
from threadlake.plans.prepare.payloads import (
    expand_comments,
    flatten_reply_trees,
    wide_comments,
)
from threadlake.plans.prepare.refresh import IncrementalReadyTables
from threadlake.plans.prepare.rules import Rules
from threadlake.plans.prepare.screening import (
    classify_comment_timing,
    prepare_posts_and_comments,
    prepare_posts,
)
from threadlake.plans.prepare.validation import InvalidStoreError, check_stores
from threadlake.plans.quality.filters import comment_outcomes
from threadlake.sources.batches import UpsertTable
from threadlake.sources.raw_store import read_stored_tables
from threadlake.sources.tables import read_raw


def line(depth):
    """Build a linear reply chain in which each comment's ID is its level."""
    tree = comment(str(depth))
    for level in reversed(range(depth)):
        tree = comment(str(level), tree)
    return tree


def get_retained_comment_ids(spark, *trees, posts=({"id": "p"},), rules=Rules()):
    prepared = prepare_posts_and_comments(
        raw_posts(spark, *posts), raw_comments(spark, *trees), rules=rules
    )
    return [
        comment_id
        for (comment_id,) in collect_sorted_tuples(prepared["comments"].retained, "id")
    ]


def test_depth_limits(spark):
    trees_df = raw_comments(spark, line(12))
    assert [flatten_reply_trees(trees_df, depth).count() for depth in (0, 5, None)] == [
        1,
        6,
        13,
    ]
    assert flatten_reply_trees(trees_df).count() == 11
    assert get_retained_comment_ids(spark, line(7)) == list("012345")


@pytest.mark.parametrize("levels", [520, 5000])
def test_deeply_nested_tree_is_ingested_prepared_and_fully_counted(
    spark, tmp_path, levels
):
    (tmp_path / "ids.csv").write_text("p")
    body = f'{{"comments": [{make_deep_tree_json(levels)}, {json.dumps(comment("plain"))}]}}'
    post = make_post_response(
        "p", {"post": {"id": "p", "created_at": at().isoformat()}}
    )
    responses_df = responses(spark, ("comments", "p", None, body), post)
    output_dirs = (f"{tmp_path}/raw", f"{tmp_path}/ready")
    prepared = ingest_and_prepare(
        spark, f"{tmp_path}/ids.csv", responses_df, *output_dirs
    )
    expected = [*(f"deep{level}" for level in range(6)), "plain"]
    assert collect_sorted_tuples(prepared.tables["comments"], "id") == [
        (comment_id,) for comment_id in expected
    ]
    assert prepared.replies == dict.fromkeys(range(1, 6), 1)

    posts, comments = read_stored_tables(spark, output_dirs[0]).values()
    assert collect_sorted_tuples(comments, "comment_id", "raw_data")[0] == (
        "deep0",
        make_deep_tree_json(levels),
    )
    outcomes = collect_sorted_tuples(
        comment_outcomes(posts, comments), "outcome", "nodes"
    )
    assert outcomes == [("kept", 7), ("too_deep", levels - 6)]
    expected_metrics = (
        "deep0",
        levels,
        levels - 1,
        1,
        1,
        3,
        pytest.approx((levels + 1) / 3),
    )
    assert collect_sorted_tuples(reply_tree_metrics(comments))[0] == expected_metrics


def test_split_and_unsplit_trees_flatten_to_same_nodes(spark, unruly_dir):
    _, trees_df = read_raw(spark, unruly_dir)
    padded_json = regexp_replace(
        "raw_data", r"}\s*\z", ', "padding": "' + "[]" * 1001 + '"}'
    )
    expected_df = flatten_reply_trees(trees_df, None)
    assert_same_rows(
        flatten_reply_trees(trees_df.withColumn("raw_data", padded_json), None),
        expected_df,
    )


def test_rejects_truncated_tree_json(spark):
    # The payload is synthetic and deliberately corrupted.
    trees_df = create_df(
        spark, schemas.RAW_COMMENTS, [("k", "p", at(), make_deep_tree_json(700)[:-1])]
    )
    for max_depth in (5, None):
        with pytest.raises(SparkRuntimeException, match="raw_data is not valid JSON"):
            flatten_reply_trees(trees_df, max_depth).count()


def test_comment_window_is_inclusive_and_uses_elapsed_time(spark):
    timestamps = {
        "too early": at(microseconds=-1).isoformat(),
        "at once": "2025-03-08T02:00:00+02:00",
        "last moment": at(48).isoformat(),
        "too late": at(48, microseconds=1).isoformat(),
        "undated": None,
    }
    trees = [
        comment(comment_id, created_at=timestamp)
        for comment_id, timestamp in timestamps.items()
    ]
    assert get_retained_comment_ids(spark, *trees, comment("orphan", post_id="x")) == [
        "at once",
        "last moment",
    ]
    assert get_retained_comment_ids(
        spark, *trees, rules=Rules(window=timedelta(hours=1))
    ) == ["at once"]


def test_replies_are_filtered_independently_of_parent(spark):
    replies = [comment("live"), comment(None), comment("no post", post_id=None)]
    assert get_retained_comment_ids(
        spark, comment("flagged", *replies, is_deleted="Yes")
    ) == ["live"]


def test_retains_all_unflagged_duplicates_if_one_is_in_window(spark):
    late_timestamp = at(60).isoformat()
    retained_tree = comment(
        "a", comment("a", created_at=late_timestamp), comment("a", is_deleted=True)
    )
    dropped_tree = comment("b", comment("b", created_at=late_timestamp), is_deleted=1)
    assert get_retained_comment_ids(spark, retained_tree, dropped_tree) == ["a", "a"]


def test_comment_author_deletion_uses_latest_eligible_comment(spark):
    posts = [{"id": "p"}, {"id": "q"} | author_fields("poster", deletedAt="x")]
    trees = [
        comment("gone on posts only", **author_fields("poster")),
        comment("under a dropped post", post_id="q"),
        comment("came back 1", **author_fields("back", deletedAt="x")),
        comment("came back 2", **author_fields("back", deletedAt="  ")),
        comment(
            "late snapshot",
            created_at=at(60).isoformat(),
            **author_fields("back", deletedAt="x"),
        ),
        comment("left 1", **author_fields("left")),
        comment("left 2", **author_fields("left", deletedAt="not a date")),
        comment("left 3", author_id="left"),
    ]
    expected = ["came back 1", "came back 2", "gone on posts only"]
    assert get_retained_comment_ids(spark, *trees, posts=posts) == expected


def test_dimensions_use_latest_full_snapshot_and_posts_keep_embedded_values(spark):
    raw_df = raw_posts(
        spark,
        {"id": "1", "community": {"id": "c", "name": "old"}}
        | author_fields("a", name="old", karma=3),
        {"id": "2", "community": {"id": "c", "name": "new"}}
        | author_fields("a", name=None, extra=1),
        {"id": "3", "community": {"id": "hidden"}, "is_deleted": True}
        | author_fields("a", name="flagged"),
        {"id": "4", "community": "only text"},
        {"id": "5"},
    )
    posts = prepare_posts(raw_df, *schemas.POST)
    authors = ready.build_authors_table(posts)
    assert len(authors.columns) == 13
    assert collect_sorted_tuples(authors, "id", "name", "karma") == [
        (None, None, None),
        ("a", None, None),
    ]
    assert collect_sorted_tuples(
        ready.build_communities_table(posts), "id", "name"
    ) == [(None, None), ("c", "new")]
    community_names = dict(
        collect_sorted_tuples(ready.build_posts_table(posts), "id", "community_name")
    )
    assert community_names == {"1": "old", "2": "new", "4": None, "5": None}


def test_written_tables_match_reference_sql(spark, unruly_dir, tmp_path):
    raw_tables = dict(zip(("posts", "comments"), read_raw(spark, unruly_dir)))
    spark.range(1).write.parquet(str(tmp_path / "posts"))
    prepared = prepare_tables(spark, raw_tables, str(tmp_path))
    published = read_ready(spark, str(tmp_path))
    assert published.keys() == prepared.tables.keys()
    for name, actual_df in published.items():
        expected = run_reference_sql(
            f"ready_{name}".replace("post_communities", "communities"), unruly_dir
        )
        assert_same_rows(actual_df.select(*expected.column_names), expected)
    for row in collect_dicts(run_reference_sql("audit_authors", unruly_dir)):
        kind, *counts = row.values()
        assert prepared.filters[f"deleted_{kind[:-1]}_authors"] == tuple(counts[:2])
        assert prepared.filters[f"{kind}_by_deleted_authors"] == tuple(counts[2:])
    assert (
        sum(prepared.filters["comment_window"])
        == prepared.filters["flagged_comments"][1]
    )


def test_unknown_keys_become_typed_columns(spark, tmp_path):
    posts = raw_posts(
        spark,
        {
            "id": "p",
            "title": "t",
            "Title": 1,
            "fetch_at": True,
            "tags": ["a"],
            "a.b `c`": 1.5,
        },
        {
            "id": "q",
            "is_deleted": True,
            "only_dropped": None,
            "community": {"unseen": 1},
        },
        {"id": "r", "a.b `c`": 2, "community": {"id": "c", "rules": {"no": "spam"}}},
    )
    trees_df = raw_comments(
        spark, comment("a", comment("b", comment("c", pinned=True)))
    )
    tables = prepare_tables(
        spark, {"posts": posts, "comments": trees_df}, str(tmp_path)
    ).tables
    columns = (
        "id",
        "title",
        "Title_2",
        "fetch_at_2",
        "tags",
        "a.b `c`",
        "only_dropped",
    )
    assert collect_sorted_tuples(tables["posts"], *columns) == [
        ("p", "t", 1, True, ["a"], 1.5, None),
        ("r", None, None, None, None, 2.0, None),
    ]
    assert tables["post_communities"].columns == ["fetch_at", "id", "rules"]
    assert collect_sorted_tuples(tables["comments"], "id", "pinned") == [
        ("a", None),
        ("b", None),
        ("c", True),
    ]


def test_community_key_is_configurable(spark, tmp_path):
    raw_tables = {
        "posts": raw_posts(spark, {"id": "p", "board": {"id": "b", "name": "n"}}),
        "comments": raw_comments(spark, comment("a")),
    }
    tables = prepare_tables(
        spark, raw_tables, str(tmp_path), Rules(community_key="board")
    ).tables
    assert "board" not in tables["posts"].columns
    assert collect_sorted_tuples(tables["posts"], "community_id", "community_name") == [
        ("b", "n")
    ]
    assert collect_sorted_tuples(tables["post_communities"], "id", "name") == [
        ("b", "n")
    ]


def test_supports_posts_with_many_keys(spark, tmp_path):
    posts = raw_posts(spark, {"id": "p"} | {f"key{n}": n for n in range(2001)})
    raw_tables = {"posts": posts, "comments": raw_comments(spark, comment("a"))}
    [post] = collect_dicts(
        prepare_tables(spark, raw_tables, str(tmp_path)).tables["posts"]
    )
    assert [post[f"key{n}"] for n in range(2001)] == list(range(2001))


@pytest.mark.parametrize(
    ("query", "max_depth"),
    [
        (queries.expand_posts, -1),
        (queries.expand_comments, 0),
        (queries.union_levels, 5),
        (queries.expand_payloads, None),
    ],
)
def test_wide_tables_preserve_all_values(spark, data_dir, query, max_depth):
    nodes = collect_dicts(run_reference_sql("comment_nodes", data_dir))
    source_rows = [
        node for node in nodes if max_depth is None or node["level"] <= max_depth
    ]
    if max_depth in (-1, None):
        source_rows += collect_dicts(run_reference_sql("wrapped_posts", data_dir))

    def get_row_key(row):
        return (row["root_id"], row["path"]) if row.get("path") else row["id"]

    wide_rows = collect_dicts(query(spark, data_dir))
    rows_by_key = {get_row_key(row): row for row in wide_rows}
    assert len(wide_rows) == len(rows_by_key) == len(source_rows)
    for source_row in source_rows:
        row = rows_by_key[get_row_key(source_row)]
        for key, value in json.loads(source_row["doc"]).items():
            if key != "replies":
                assert row[key] == value or json.loads(row[key]) == value
            elif max_depth != 0:
                replies = value if isinstance(value, list) else []
                assert row[key] == sum(isinstance(reply, dict) for reply in replies)
            elif isinstance(row[key], list):
                assert list(map(json.loads, row[key])) == value
            else:
                assert row[key] == value or json.loads(row[key]) == value


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda df: None, "table comments is missing"),
        (
            lambda df: df.drop("raw_data", "post_id"),
            r"lacks the column\(s\) post_id,raw_data",
        ),
        (lambda df: df.limit(0), "table comments has no rows"),
        (lambda df: df.withColumn("raw_data", lit(1)), "not a text column"),
        (lambda df: df.withColumn("raw_data", lit(None).cast("string")), "'a' is null"),
        (lambda df: df.withColumn("raw_data", lit("{}\n" + "x" * 200)), "'{} x{117}'"),
    ],
)
def test_rejects_invalid_store_before_writing(spark, tmp_path, spoil, message):
    raw_posts(spark, {"id": "p"}).write.parquet(str(tmp_path / "raw/posts"))
    comments = spoil(raw_comments(spark, comment("a")))
    if comments is not None:
        comments.write.parquet(str(tmp_path / "raw/comments"))
    with pytest.raises(InvalidStoreError, match=message):
        prepare(spark, str(tmp_path / "raw"), str(tmp_path / "ready"))
    assert not (tmp_path / "ready").exists()


def test_check_stores_reports_first_error_per_table(spark):
    posts = raw_posts(spark, {"id": "p"})
    comments = raw_comments(spark, comment("a"))
    stores = {
        "sound": {"posts": posts, "comments": comments},
        "narrow": {"posts": posts.drop("raw_data", "post_id"), "comments": comments},
        "hollow": {"posts": posts.limit(0)},
    }
    assert collect_sorted_tuples(check_stores(spark, stores)) == [
        ("hollow", "comments", "missing_table", None, None, False),
        ("hollow", "posts", "empty", None, 0, False),
        ("narrow", "comments", "ok", None, 1, False),
        ("narrow", "posts", "missing_columns", "post_id,raw_data", 1, False),
        ("sound", "comments", "ok", None, 1, True),
        ("sound", "posts", "ok", None, 1, True),
    ]


def test_missing_store_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        prepare(spark, str(tmp_path / "nowhere"), str(tmp_path / "ready"))


def test_ready_tables_cannot_overwrite_raw_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="would replace"):
        prepare(spark, str(tmp_path), f"file://{tmp_path}/")


def test_incremental_refresh_matches_full_rebuild(spark, unruly_dir, tmp_path):
    posts, comments = read_raw(spark, unruly_dir)
    tables = IncrementalReadyTables(spark, str(tmp_path / "kept"))
    tables.refresh(posts.limit(0), comments.filter("comment_id < 'k5'"))
    tables.refresh(posts.filter("post_id < 'p03'"), comments.limit(0))
    tables.refresh(posts, comments)
    paths_before = sorted(tmp_path.rglob("kept/[cp]*/*/*/*"))
    assert set(tables.refresh(posts, comments).values()) == {0}
    assert sorted(tmp_path.rglob("kept/[cp]*/*/*/*")) == paths_before

    rebuilt = prepare_tables(
        spark, {"posts": posts, "comments": comments}, str(tmp_path / "whole")
    )
    for name, df in tables.read().items():
        assert_same_rows(df, rebuilt.tables[name])


def test_refresh_writes_only_inserted_or_deleted_rows(spark, tmp_path):
    posts = raw_posts(
        spark,
        {"id": "p"} | author_fields("a"),
        {"id": "q"} | author_fields("b"),
        {"id": "r"} | author_fields("a", deletedAt="x"),
    )
    comments = raw_comments(spark, comment("on p"), comment("on q", post_id="q"))
    tables = IncrementalReadyTables(spark, str(tmp_path))
    tables.refresh(posts.filter("post_id < 'r'"), comments)
    change_counts = tables.refresh(posts, comments)
    assert (
        change_counts["posts"],
        change_counts["comments"],
        change_counts["post_authors"],
    ) == (1, 1, 1)
    assert collect_sorted_tuples(tables.read()["comments"], "id") == [("on q",)]


def test_refresh_rejects_malformed_new_row(spark, tmp_path):
    posts = raw_posts(spark, {"id": "p"}).withColumn("raw_data", lit('{"post":'))
    with pytest.raises(InvalidStoreError, match="posts.raw_data of 'p'"):
        IncrementalReadyTables(spark, str(tmp_path)).refresh(
            posts, raw_comments(spark, comment("a"))
        )
    assert not list(tmp_path.iterdir())


def test_salting_skewed_posts_preserves_timing_classification(spark, unruly_dir):
    raw_tables = read_raw(spark, unruly_dir)
    inputs = (
        expand_comments(raw_tables[1], "post_id", "created_at"),
        prepare_posts(raw_tables[0]).retained,
    )
    unsalted_df = classify_comment_timing(*inputs, timedelta(days=2), busy_posts=[])
    salted_df = classify_comment_timing(
        *inputs, timedelta(days=2), busy_posts=["p00", "p03", None]
    )
    assert_same_rows(salted_df, unsalted_df)


def test_refresh_recovers_from_partial_failure(spark, tmp_path, monkeypatch):
    posts = raw_posts(
        spark,
        {"id": "p"} | author_fields("a"),
        {"id": "q"} | author_fields("a", deletedAt="x"),
    )
    comments = raw_comments(spark, comment("c"))
    tables = IncrementalReadyTables(spark, str(tmp_path))
    tables.refresh(posts.filter("post_id = 'p'"), comments)

    def fail_upsert(*_args, **_kwargs):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(UpsertTable, "upsert", fail_upsert)
        tables.refresh(posts, comments)
    tables.refresh(posts, comments)
    assert all(df.isEmpty() for df in tables.read().values())


def test_extra_raw_columns_propagate_to_top_level_comments_only(spark, tmp_path):
    extra_columns = {"worker.no": lit(7), "id": lit("x"), "level": lit("y")}
    raw_df = raw_comments(spark, comment("a", comment("b"))).withColumns(extra_columns)
    expected = [("a", 7, "x", "y"), ("b", None, None, None)]
    assert (
        collect_sorted_tuples(
            wide_comments(raw_df), "id", "worker.no", "id_2", "level_2"
        )
        == expected
    )
    raw_tables = {"posts": raw_posts(spark, {"id": "p"}), "comments": raw_df}
    ready_comments = prepare_tables(spark, raw_tables, str(tmp_path)).tables["comments"]
    assert (
        collect_sorted_tuples(ready_comments, "id", "worker.no", "id_2", "level")
        == expected
    )


def test_key_with_conflicting_types_keeps_its_type_per_wide_table(spark, tmp_path):
    raw_posts(spark, {"id": "p", "a.b": 1}).write.parquet(f"{tmp_path}/raw_posts")
    raw_comments(spark, comment("c") | {"a.b": True}).write.parquet(
        f"{tmp_path}/raw_comments"
    )
    combined_df = queries.expand_payloads(spark, str(tmp_path), f"{tmp_path}/wide")
    assert collect_sorted_tuples(combined_df, "id", "a.b") == [
        ("c", "true"),
        ("p", "1"),
    ]
    for name, dtype in (("posts", "bigint"), ("comments", "boolean")):
        assert ("a.b", dtype) in spark.read.parquet(f"{tmp_path}/wide/{name}").dtypes
