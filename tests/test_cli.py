"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import pytest

from tests.support import make_post_response, at, page, responses, collect_sorted_tuples
from threadlake import catalog, cli
from threadlake.plans.prepare.job import read_ready
from threadlake.plans.prepare.refresh import IncrementalReadyTables


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test session and puts path options under ``tmp_path``."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    (tmp_path / "ids").write_text("p\nq\n")
    post = {"post": {"id": "p", "created_at": at().isoformat()}}
    responses(spark, make_post_response("p", post), page("p", None, "c")).write.parquet(
        f"{tmp_path}/responses"
    )

    def run_command(command, path_options, *extra_args):
        cli.main(
            [
                command,
                *(f"--{name}={tmp_path / name}" for name in path_options.split()),
                *extra_args,
            ]
        )

    return run_command


def test_collect_then_prepare_with_shorter_window(spark, tmp_path, run):
    run("collect", "ids responses store ready")
    assert collect_sorted_tuples(
        read_ready(spark, f"{tmp_path}/ready")["comments"], "id"
    ) == [("c",)]
    run("prepare", "store ready", "--window-hours=0.5")
    assert read_ready(spark, f"{tmp_path}/ready")["comments"].isEmpty()


def test_ingest_then_list_pending_requests(spark, tmp_path, run):
    run("ingest", "ids responses store", "--mode=posts")
    run("requests", "responses store out")
    paths = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"), "path")
    assert paths == [("posts/q",), ("posts/q/comments",)]


def test_stream_then_refresh(spark, tmp_path, run):
    run("stream", "ids responses store")
    run("refresh", "store ready")
    assert collect_sorted_tuples(
        IncrementalReadyTables(spark, f"{tmp_path}/ready").read()["comments"], "id"
    ) == [("c",)]


def test_lists_and_runs_queries_and_rejects_unknown_names(unruly_dir, run, capsys):
    run("queries", "")
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.queries())
    run("query", "", "audit_depth", f"--data={unruly_dir}")
    assert "children" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query", "", "no_such_query", f"--data={unruly_dir}")


def test_saved_sample_is_valid_input_for_other_queries(
    spark, unruly_dir, tmp_path, run
):
    sample_dir = f"{tmp_path}/sample"
    result_dir = f"{tmp_path}/result"
    run(
        "query",
        "",
        "sample_threads",
        f"--data={unruly_dir}",
        f"--out-dir={sample_dir}",
        "--seed=3",
    )
    run("query", "", "post_engagement", f"--data={sample_dir}", f"--out={result_dir}")
    expected_df = catalog.queries()["sample_threads"](spark, unruly_dir, seed=3)
    columns = ("post_id", "comments")
    assert collect_sorted_tuples(
        spark.read.parquet(result_dir), *columns
    ) == collect_sorted_tuples(expected_df, *columns)
