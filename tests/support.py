"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from threadlake import plain_sql, schemas

JSON_COLUMNS = {"raw_data", "document"}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a UTC timestamp at the given offset from a fixed base time."""
    return datetime(2025, 3, 8, tzinfo=UTC) + timedelta(hours=hours, **timedelta_kwargs)


def create_arrow_table(fields: schemas.Fields, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from the given fields and rows."""
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in fields.items()})
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, fields: schemas.Fields, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from the given fields and rows."""
    return spark.createDataFrame(create_arrow_table(fields, rows))


def raw_posts(spark: SparkSession, *posts: dict) -> DataFrame:
    """Build raw post rows fetched an hour apart. ``created_at`` defaults to the base time."""
    payloads = [{"post": {"created_at": at().isoformat()} | post} for post in posts]
    rows = [
        (body["post"]["id"], at(100 + n), json.dumps(body))
        for n, body in enumerate(payloads)
    ]
    return create_df(spark, schemas.RAW_POSTS, rows)


def raw_comments(spark: SparkSession, *trees: dict) -> DataFrame:
    """Build raw rows for top-level comments, fetched an hour apart."""
    rows = [
        (tree["id"], tree.get("post_id"), at(100 + n), json.dumps(tree))
        for n, tree in enumerate(trees)
    ]
    return create_df(spark, schemas.RAW_COMMENTS, rows)


def comment(comment_id: str | None, *replies: dict, **overrides) -> dict:
    """Build a comment payload, by default on post ``p`` and created an hour after it."""
    defaults = {"id": comment_id, "post_id": "p", "created_at": at(1).isoformat()}
    return defaults | {"replies": list(replies)} | overrides


def author_fields(author_id: str, **snapshot) -> dict:
    """Return the author fields for a post or comment payload."""
    return {"author_id": author_id, "author": {"id": author_id} | snapshot}


def page(
    post_id: str,
    cursor: str | None,
    *comment_ids: str,
    then: str | None = None,
    **overrides,
) -> tuple:
    """Build a request/response tuple for a page of comments, with ``then`` as the next cursor."""
    comments = [comment(comment_id, post_id=post_id) for comment_id in comment_ids]
    body = {
        "comments": comments,
        "has_more": then is not None,
        "next_cursor": then,
    } | overrides
    return "comments", post_id, cursor, json.dumps(body)


def make_post_response(post_id: str, body: dict | None = None) -> tuple:
    """Build a request/response tuple for a post."""
    return (
        "post",
        post_id,
        None,
        json.dumps({"post": {"id": post_id}} if body is None else body),
    )


def responses(spark: SparkSession, *records: tuple, first: int = 0) -> DataFrame:
    """Build a DataFrame of API responses received in the given order, an hour apart."""
    rows = [
        (n, *request, at(n), body) for n, (*request, body) in enumerate(records, first)
    ]
    return create_df(spark, schemas.RESPONSES, rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan from adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with each action's physical plan, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    start_ms = spark._jvm.System.currentTimeMillis()
    yield plans
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    while (
        executions.hasNext()
        and (execution := executions.next()).submissionTime() >= start_ms
    ):
        plans.append(execution.physicalPlanDescription())


def get_shuffle_columns(plans: list[str]) -> list[str]:
    """Return the input columns of every shuffle in the final physical plans."""
    shuffle_columns = []
    for plan in plans:
        for node_id in re.findall(
            r"\bExchange (\(\d+\))", plan.partition("== Initial Plan")[0]
        ):
            shuffle_columns += re.findall(
                rf"^{re.escape(node_id)} Exchange\nInput (.*)", plan, re.MULTILINE
            )
    return shuffle_columns


def make_deep_tree_json(depth: int, id_prefix: str = "deep") -> str:
    """Build JSON for a reply chain on post ``p`` that is nested too deeply for ``json.dumps``."""
    serialized_comments = (
        json.dumps(comment(f"{id_prefix}{n}", author_id=f"a{n % 3}"))
        for n in range(depth)
    )
    prefixes, suffixes = zip(*(text.split("[]") for text in serialized_comments))
    return "[".join(prefixes) + "[]" + "]".join(reversed(suffixes))


def get_shared_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query from ``plain_sql`` and return its result."""
    return run_sql(plain_sql.statement(name), data_dir)


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return _to_arrow(table).to_pylist()


def collect_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row[name] for name in columns or row) for row in collect_dicts(table)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. JSON is parsed before comparison."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _normalize_schema(actual) == _normalize_schema(expected), (
        _normalize_schema(actual),
        _normalize_schema(expected),
    )
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    actual_counts, expected_counts = (
        Counter(row_key for row_key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:2]}; missing: {missing[:2]}"
    for (row_key, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-12), (
            row_key,
            actual_floats,
            expected_floats,
        )


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
    ]


def _normalize_rows(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Return the rows as sorted pairs of (non-float values as JSON, float values)."""
    rows = []
    for row in table.to_pylist():
        for name in JSON_COLUMNS & row.keys():
            row[name] = row[name] and json.loads(row[name])
        floats = [row.pop(name) for name in list(row) if isinstance(row[name], float)]
        rows.append((json.dumps(row, sort_keys=True, default=str), floats))
    return sorted(rows)
