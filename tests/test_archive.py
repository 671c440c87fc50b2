"""Tests for the output and idempotency of the archive jobs."""

from __future__ import annotations

import json
import math
import shutil
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, regexp_replace

from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    run_sql,
    run_reference_sql,
    collect_sorted_tuples,
)
from threadlake import catalog, schemas
from threadlake.plans.archive import exports, merges, queries
from threadlake.plans.archive.tables import (
    COMMENT_AUTHORS,
    COMMENTS,
    COMMUNITIES,
    POST_AUTHORS,
    POSTS,
    read_archive_tables,
)
from threadlake.plans.archive.update import update_archive
from threadlake.plans.prepare import queries as prepared
from threadlake.plans.prepare.screening import prepare_posts_and_comments, prepare_posts
from threadlake.sources.id_list import read_id_list
from threadlake.sources.tables import (
    conform_to_schema,
    read_archive,
    read_raw,
    read_table,
    read_tables,
)
from threadlake.sources.versions import get_current_version_path


def merge_twice(spark, merge_fn, existing, incoming, output_dir):
    """Assert that the merge is idempotent and return the first run's report and merged table."""
    report = merge_fn(existing, incoming, f"{output_dir}/once")
    merged_df = spark.read.parquet(f"{output_dir}/once")
    merge_fn(merged_df, incoming, f"{output_dir}/twice")
    assert_same_rows(spark.read.parquet(f"{output_dir}/twice"), merged_df)
    return report, merged_df


def test_merge_posts_preserves_schema_and_drops_deleted_rows(spark, data_dir, tmp_path):
    archived, raw_posts = read_tables(spark, data_dir, POSTS, "raw_posts")
    posts = prepare_posts(raw_posts, *schemas.POST)
    report, merged_df = merge_twice(
        spark, merges.merge_posts, archived, posts, tmp_path
    )
    assert merged_df.dtypes == archived.dtypes
    assert_same_rows(merged_df, report.filter("action != 'deleted'").drop("action"))


def test_merge_communities_adds_new_column(spark, unruly_dir, tmp_path):
    archived = read_table(spark, unruly_dir, COMMUNITIES)
    incoming = prepared.ready_communities(spark, unruly_dir)
    _, merged_df = merge_twice(spark, merges.merge_latest, archived, incoming, tmp_path)
    assert merged_df.columns == [*archived.columns, "description"]


def test_merge_comments_partitions_by_day(spark, unruly_dir, tmp_path):
    archived = read_table(spark, unruly_dir, COMMENTS)
    incoming = prepared.ready_comments(spark, unruly_dir)
    _, merged_df = merge_twice(
        spark, merges.merge_comments, archived, incoming, tmp_path
    )
    assert merged_df.dtypes == [*archived.dtypes, ("created_day", "date")]
    days = set(collect_sorted_tuples(merged_df, "created_day"))
    assert (None,) in days and len(list(tmp_path.glob("once/created_day=*"))) == len(
        days
    )


def test_merge_raw_posts_preserves_schema(spark, unruly_dir, tmp_path):
    raw_posts, responses = read_tables(spark, unruly_dir, "raw_posts", "api_responses")
    _, merged_df = merge_twice(
        spark, merges.merge_raw_posts, raw_posts, responses, tmp_path
    )
    assert merged_df.dtypes == raw_posts.dtypes


def test_purge_removes_only_reported_rows_and_is_idempotent(
    spark, unruly_dir, tmp_path
):
    archive = read_archive_tables(
        spark, unruly_dir, POSTS, COMMENTS, POST_AUTHORS, COMMENT_AUTHORS
    )
    screened_by_kind = prepare_posts_and_comments(*read_raw(spark, unruly_dir))
    deleted_author_ids = [
        screened.deleted_author_ids for screened in screened_by_kind.values()
    ]
    report = collect_sorted_tuples(
        merges.purge_authors(archive, *deleted_author_ids, f"{tmp_path}/once"),
        "table_name",
        "id",
    )
    purged = {name: spark.read.parquet(f"{tmp_path}/once/{name}") for name in archive}
    for name, df in archive.items():
        removed_ids = [row_id for table, row_id in report if table == name]
        assert removed_ids
        assert_same_rows(purged[name], df.filter(~col("id").isin(removed_ids)))
    assert merges.purge_authors(
        purged, *deleted_author_ids, f"{tmp_path}/twice"
    ).isEmpty()


def test_exported_ids_round_trip_without_duplicates(spark, unruly_dir, tmp_path):
    inputs = read_tables(spark, unruly_dir, POSTS, COMMENTS, "fetch_status")
    exported = exports.export_unknown_ids(*inputs, f"{tmp_path}/ids")
    assert_same_rows(read_id_list(spark, f"{tmp_path}/ids"), exported.select("post_id"))


def reference_nested_thread(post_id, comments):
    comment_ids = {row["id"] for row in comments}
    children = defaultdict(list)
    preorder = []
    for row in sorted(
        comments, key=lambda c: (not c["created_at"], c["created_at"], c["id"])
    ):
        children[row["parent_id"] if row["parent_id"] in comment_ids else None].append(
            row
        )

    def build_subtree(row, level):
        preorder.append((row["id"], level))
        replies = [build_subtree(child, level + 1) for child in children[row["id"]]]
        return {"id": row["id"], "content": row["content"], "replies": replies}

    roots = [build_subtree(row, 0) for row in children[None]]
    return {
        "post_id": post_id,
        "document": {"id": post_id, "comments": roots},
        "comments": len(preorder),
        "top_level": len(roots),
        "max_level": max((level for _, level in preorder), default=None),
        "last_id": preorder[-1][0] if preorder else None,
    }


def test_nested_threads_match_recursive_reference(spark, data_dir, tmp_path):
    comments_by_post = defaultdict(list)
    for row in collect_dicts(run_reference_sql("current_comments", data_dir)):
        comments_by_post[row["post_id"]].append(row)
    post_ids = collect_sorted_tuples(run_sql("SELECT id FROM archive_posts", data_dir))
    expected = [
        reference_nested_thread(post_id, comments_by_post[post_id])
        for (post_id,) in post_ids
    ]

    exported = exports.export_threads(
        *read_archive(spark, data_dir), f"{tmp_path}/threads"
    )
    rows = collect_dicts(exported.orderBy("post_id"))
    assert [row | {"document": json.loads(row["document"])} for row in rows] == expected
    lines = b"".join(
        path.read_bytes() for path in tmp_path.glob("threads/part-*")
    ).splitlines()
    documents = sorted(map(json.loads, lines), key=lambda document: document["id"])
    assert documents == [row["document"] for row in expected]


def test_exports_deeply_nested_reply_chain(spark, tmp_path):
    length = 50_000
    chain = spark.range(length).selectExpr(
        "string(id) AS id",
        "string(id - 1) AS parent_id",
        "'p' AS post_id",
        "'é' AS content",
    )
    posts = create_df(spark, {"id": "string"}, [("p",)])
    comments = conform_to_schema(chain, schemas.ARCHIVE_COMMENTS)
    [row] = collect_sorted_tuples(
        exports.export_threads(posts, comments, f"{tmp_path}/threads")
    )
    nested = "".join(f'{{"id":"{n}","content":"é","replies":[' for n in range(length))
    assert row[1] == '{"id":"p","comments":[' + nested + "]}" * (length + 1)
    assert row[2:] == (length, 1, length - 1, str(length - 1))


def test_update_is_published_atomically(spark, unruly_dir, tmp_path, monkeypatch):
    archive_dir = str(shutil.copytree(unruly_dir, tmp_path / "archive"))
    first_version = update_archive(spark, unruly_dir, archive_dir)
    published_path = get_current_version_path(spark, archive_dir)
    for name, df in read_archive_tables(spark, archive_dir).items():
        assert set(df.dtypes) <= set(first_version[name].dtypes)

    def fail_write(*_args):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(merges, "write_by_day", fail_write)
        update_archive(spark, unruly_dir, archive_dir)
    assert get_current_version_path(spark, archive_dir) == published_path != archive_dir
    second_version = update_archive(spark, unruly_dir, archive_dir)
    assert get_current_version_path(spark, archive_dir) > published_path
    for name, df in first_version.items():
        columns = df.drop("source").columns
        assert set(collect_sorted_tuples(df, *columns)) <= set(
            collect_sorted_tuples(second_version[name], *columns)
        )


@pytest.mark.parametrize(
    "name",
    [
        "raw_to_archive",
        "community_name_history",
        "stream_ready_posts",
        "ready_communities",
    ],
)
def test_community_key_is_configurable(spark, unruly_dir, tmp_path, name):
    site_dir = shutil.copytree(
        unruly_dir, tmp_path / "site", ignore=shutil.ignore_patterns("raw_p*")
    )
    renamed_payload = regexp_replace("raw_data", '"community"', '"board"')
    raw_posts = read_table(spark, unruly_dir, "raw_posts").withColumn(
        "raw_data", renamed_payload
    )
    raw_posts.write.parquet(f"{site_dir}/raw_posts.parquet")
    result = catalog.queries()[name](spark, str(site_dir), community_key="board")
    assert_same_rows(result, run_reference_sql(name, unruly_dir))


def test_stratified_sample_takes_ten_percent_per_community_with_complete_threads(
    spark, data_dir
):
    posts = collect_sorted_tuples(
        run_sql("SELECT community_id FROM archive_posts", data_dir)
    )
    community_sizes = Counter(community for (community,) in posts)
    comment_counts = Counter(
        row["post_id"]
        for row in collect_dicts(run_reference_sql("current_comments", data_dir))
    )
    sample = collect_dicts(queries.sample_threads(spark, data_dir))
    sample_sizes = Counter(row["community_id"] for row in sample)
    assert sample_sizes == {
        community: math.ceil(size / 10) for community, size in community_sizes.items()
    }
    assert len({row["post_id"] for row in sample}) == len(sample)
    assert sum(row["weight"] for row in sample) == pytest.approx(
        sum(community_sizes.values())
    )
    assert all(row["comments"] == comment_counts[row["post_id"]] for row in sample)


def test_sample_contains_exactly_the_referenced_rows(spark, unruly_dir, tmp_path):
    archive = read_archive_tables(spark, unruly_dir)
    sample = exports.export_sample(archive, str(tmp_path), one_in=4)
    for dimension_table, fact_table, foreign_key in [
        (POST_AUTHORS, POSTS, "author_id"),
        (COMMENT_AUTHORS, COMMENTS, "author_id"),
        (COMMUNITIES, POSTS, "community_id"),
    ]:
        referenced_ids = [
            value for (value,) in collect_sorted_tuples(sample[fact_table], foreign_key)
        ]
        assert_same_rows(
            sample[dimension_table],
            archive[dimension_table].filter(col("id").isin(referenced_ids)),
        )
    current_comments = spark.createDataFrame(
        run_reference_sql("current_comments", unruly_dir)
    )
    sampled_post_ids = [
        post_id for (post_id,) in collect_sorted_tuples(sample[POSTS], "id")
    ]
    assert_same_rows(
        sample[COMMENTS], current_comments.filter(col("post_id").isin(sampled_post_ids))
    )


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    posts = spark.range(20_000).select(
        col("id").cast("string"), lit("c").alias("community_id")
    )
    first_sample = collect_sorted_tuples(exports.sample_posts(posts, seed=1), "id")
    assert (
        collect_sorted_tuples(exports.sample_posts(posts.repartition(7), seed=1), "id")
        == first_sample
    )
    second_sample = collect_sorted_tuples(exports.sample_posts(posts, seed=2), "id")
    assert 140 < len(set(first_sample) & set(second_sample)) < 260
    assert all(
        400 < n < 600
        for n in Counter(int(post_id) // 5000 for (post_id,) in first_sample).values()
    )
