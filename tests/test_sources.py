"""Tests for file-based storage: the ID list, appends, batch tables and scratch space."""

from __future__ import annotations

import csv
import random
import sqlite3
from contextlib import closing
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import create_df, collect_sorted_tuples
from threadlake.runtime import files
from threadlake.runtime.scratch import (
    release_materialized,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from threadlake.runtime.session import run_concurrently, settings
from threadlake.sources.batches import BatchTable, UpsertTable
from threadlake.sources.id_list import read_id_list, write_id_list
from threadlake.sources.parts import MultipartTable
from threadlake.sources.sqlite import read_sqlite
from threadlake.sources.versions import get_current_version_path, new_version

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def test_id_list_matches_standard_csv_reader(spark, tmp_path):
    path = tmp_path / "ids.csv"
    path.write_bytes(
        b'\ta ,x,y\r\n\n"b,1"\n"c""d","two\nlines"\n,e\n#f\n a\ng\\\n "h"\nnull\nlast'
    )
    with path.open(newline="") as csv_file:
        expected = [
            (row[0].strip(),) for row in csv.reader(csv_file) if row and row[0].strip()
        ]
    assert collect_sorted_tuples(
        read_id_list(spark, str(path), quoted_line_breaks=True)
    ) == sorted(expected)


def test_random_single_line_records_match_standard_csv_reader(spark, tmp_path):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('ab""", \\é', k=rng.randrange(9))) for _ in range(5000)
    ]
    lines += ['"a2" ,x', "wide" + ",x" * 30_000, '"' + '""' * 30_000 + '"']
    (tmp_path / "ids.csv").write_text("\n".join(lines), encoding="utf-8")
    first_fields = (
        field.strip()
        for line in lines
        for row in csv.reader([line])
        for field in row[:1]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        ids_df = read_id_list(spark, str(tmp_path / "ids.csv"))
        assert collect_sorted_tuples(ids_df) == sorted(
            (post_id,) for post_id in first_fields if post_id
        )
        assert len(set(ids_df.selectExpr("spark_partition_id()").collect())) > 1


def test_id_list_round_trip(spark, tmp_path):
    ids = sorted(
        (post_id,)
        for post_id in ['"q"', "a,b", "two\nlines", "back\\", "#hash", "é", "null"]
    )
    write_id_list(create_df(spark, {"post_id": "string"}, ids), str(tmp_path / "ids"))
    assert (
        collect_sorted_tuples(
            read_id_list(spark, str(tmp_path / "ids"), quoted_line_breaks=True)
        )
        == ids
    )


@pytest.mark.parametrize("size", [0, 6, 7])
def test_sqlite_ranges_cover_every_row_once(spark, tmp_path, size):
    rows = [(None, "keyless"), *((f"k{n}", "é" * n or None) for n in range(size))]
    with closing(sqlite3.connect(tmp_path / "a b.db")) as connection, connection:
        connection.execute("CREATE TABLE pairs (key TEXT PRIMARY KEY, value)")
        connection.executemany("INSERT INTO pairs VALUES (?, ?)", rows)
    actual_df = read_sqlite(
        spark, str(tmp_path / "a b.db"), "pairs", ["key", "value"], rows_per_task=3
    )
    assert collect_sorted_tuples(actual_df) == rows


def test_append_ignores_uncommitted_files(spark, tmp_path):
    table = MultipartTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    create_df(spark, KEY_VALUE_SCHEMA, [("stored", 1)]).write.parquet(table.path)
    for uncommitted_dir in ("_temporary/0/task_1_0001_m_000000", "_part=0"):
        create_df(spark, KEY_VALUE_SCHEMA, [("lost", 2)]).write.parquet(
            f"{table.path}/{uncommitted_dir}"
        )
        Path(table.path, uncommitted_dir, "_SUCCESS").unlink()
    assert table.append(create_df(spark, KEY_VALUE_SCHEMA, [("new", 3)])) == 1
    assert collect_sorted_tuples(table.read()) == [("new", 3), ("stored", 1)]


def test_empty_append_leaves_no_new_files(spark, tmp_path):
    table = MultipartTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    paths_before = sorted(tmp_path.rglob("*"))
    assert table.append(create_df(spark, KEY_VALUE_SCHEMA, [])) == 0
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_batch_table_reads_only_latest_committed_attempt(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(create_df(spark, KEY_VALUE_SCHEMA, [("first try", 0)]), 0)
    snapshot_df = table.read()
    table.write(create_df(spark, KEY_VALUE_SCHEMA, [("replay", 0)]), 0)
    uncommitted_writer = create_df(spark, KEY_VALUE_SCHEMA, [("unfinished", 1)]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    for attempt_dir in ("_batch=0/_attempt=3", "_batch=1/_attempt=1"):
        uncommitted_writer.parquet(str(tmp_path / attempt_dir))
    assert collect_sorted_tuples(table.read(), "key") == [("replay",)]
    assert collect_sorted_tuples(snapshot_df, "key") == [("first try",)]
    assert table.next_batch() == 1
    table.write(create_df(spark, KEY_VALUE_SCHEMA, [("finished", 1)]), 1)
    assert collect_sorted_tuples(table.read()) == [("finished", 1, 1), ("replay", 0, 0)]


def test_version_publish_is_atomic_and_retains_previous_versions(spark, tmp_path):
    def publish(value: int, fail: bool = False) -> None:
        with new_version(spark, str(tmp_path)) as version_path:
            spark.range(value, value + 1).write.parquet(f"{version_path}/rows")
            if fail:
                raise OSError("made-up failure")

    def read_current_version():
        return spark.read.parquet(
            f"{get_current_version_path(spark, str(tmp_path))}/rows"
        )

    publish(1)
    with pytest.raises(OSError, match="made-up"):
        publish(2, fail=True)
    snapshot_df = read_current_version()
    publish(3)
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(read_current_version()),
    ) == ([(1,)], [(3,)])
    assert len(list(tmp_path.iterdir())) == 2


def test_upserts_across_snapshots_and_replays(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    changes = [
        (["a", "b", None], []),
        (["a"], ["b"]),
        (["b", None], []),
        ([], ["a"]),
        (["c"], []),
    ]
    for batch_id, (upserted_keys, deleted_keys) in enumerate(changes):
        updates_df = create_df(
            spark, KEY_VALUE_SCHEMA, [(key, batch_id) for key in upserted_keys]
        )
        for _attempt in range(2):
            table.upsert(
                updates_df,
                batch_id,
                create_df(spark, KEY_VALUE_SCHEMA, [(key, 0) for key in deleted_keys]),
            )
        previous_state = expected
        expected = {
            key: value
            for key, value in previous_state.items()
            if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, batch_id)
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert (
        dict(collect_sorted_tuples(table.read(as_of=len(changes) - 2)))
        == previous_state
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = create_scratch_folder(spark, "outer")
    with scratch_scope():
        [inner_dir] = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "inner")
        )
        assert Path(inner_dir).parent == Path(get_shared_folder(spark))
        assert files.exists(spark, inner_dir)
    assert files.exists(spark, outer_dir) and not files.exists(spark, inner_dir)


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    materialized_df = materialize(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    materialized_df.write.parquet(str(tmp_path / "kept"))
    external_df = spark.read.parquet(str(tmp_path / "kept"))
    release_materialized(external_df)
    release_materialized(materialized_df)
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (external_df, materialized_df)
    ] == [True, False]


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
