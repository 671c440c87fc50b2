"""Incrementally refresh the ready tables as rows are appended to the raw store."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    isnotnull,
    struct,
    when,
)

from threadlake.operators.keyed import union_with_label
from threadlake.plans.prepare import ready
from threadlake.plans.prepare.rules import Rules
from threadlake.plans.prepare.screening import (
    find_busy_posts,
    filter_comments,
    filter_posts,
)
from threadlake.plans.prepare.validation import ROW_KEYS, validate_payloads
from threadlake.runtime.scratch import materialize_with_count, scratch_scope
from threadlake.runtime.session import run_concurrently_by_name, run_concurrently
from threadlake.sources.batches import BatchTable, UpsertTable
from threadlake.sources.tables import conform_to_schema

log = logging.getLogger(__name__)


class IncrementalReadyTables:
    """Maintain the five ready tables so that each ``refresh`` matches a full rebuild.

    New rows can change earlier filter results: a late-arriving post makes its comments eligible,
    and a newer snapshot can remove or restore an author's rows. Filters are therefore re-evaluated
    over all rows, using only a few stored columns. The expensive steps are incremental: only new
    raw rows are parsed, and only inserts and deletes are written. To support this, each ready row
    is keyed by ``_origin``, its source post ID or reply tree position.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = Rules()) -> None:
        self.spark = spark
        self.rules = rules
        self._expanded = {
            "posts": BatchTable(spark, f"{path}/expanded_posts"),
            "comments": BatchTable(
                spark, f"{path}/expanded_comments_to_depth_{rules.max_depth}"
            ),
        }
        self._tables = {
            name: UpsertTable(spark, f"{path}/{name}", ["_origin"])
            for name in ready.SOURCE_TABLES
        }

    def read(self) -> dict[str, DataFrame]:
        """Return a snapshot of the tables that is unaffected by later refreshes."""
        tables = self._tables
        return run_concurrently_by_name(
            self.spark, lambda name: tables[name].read().drop("_origin"), tables
        )

    def refresh(self, raw_posts: DataFrame, raw_comments: DataFrame) -> dict[str, int]:
        """Process new raw rows and return the number of changed rows per table.

        The input may be the whole raw store or only the appended rows. Rerun an interrupted
        refresh to complete it.
        """
        raw_tables = {"posts": raw_posts, "comments": raw_comments}
        with scratch_scope():
            unprocessed = run_concurrently_by_name(
                self.spark,
                lambda kind: self._unseen(kind, raw_tables[kind]),
                raw_tables,
            )
            new_rows = {kind: df for kind, df in unprocessed.items() if df is not None}
            if new_rows:
                validate_payloads(new_rows)
            expanded = run_concurrently_by_name(
                self.spark,
                lambda kind: self._take_in(kind, new_rows.get(kind)),
                raw_tables,
            )
            sources, columns = self._decide(expanded["posts"], expanded["comments"])

            def update_table(name: str) -> int:
                kind = ready.SOURCE_TABLES[name]
                source_df = expanded[kind].select("_origin", *columns[name])
                return _sync_table(
                    self._tables[name], sources[name].select(_origin(kind)), source_df
                )

            change_counts = run_concurrently_by_name(
                self.spark, update_table, self._tables
            )
        log.info("Rows that entered or left: %s", change_counts)
        return change_counts

    def _unseen(self, kind: str, raw_df: DataFrame) -> DataFrame | None:
        """Return the raw rows that have not been expanded yet, or ``None`` if there are none."""
        table, key = self._expanded[kind], ROW_KEYS[kind]
        if not table.batches():
            return raw_df
        existing_keys = table.read().select(col("_raw_key").alias(key))
        new_keys, new_count = materialize_with_count(
            raw_df.select(key).join(existing_keys, key, "left_anti")
        )
        return raw_df.join(new_keys, key, "left_semi") if new_count else None

    def _take_in(self, kind: str, new_df: DataFrame | None) -> DataFrame:
        """Expand and store any new raw rows, and return all expanded rows."""
        table = self._expanded[kind]
        if new_df is not None:
            expand = _expand_posts if kind == "posts" else _expand_comments
            table.write(expand(new_df, self.rules), table.next_batch())
        return table.read()

    def _decide(
        self, posts: DataFrame, comments: DataFrame
    ) -> tuple[dict[str, DataFrame], dict[str, list[Column]]]:
        """Apply the filters and return each ready table's source rows and output columns."""
        post_result = filter_posts(
            _select_rule_columns(posts, "community", "community_keys")
        )
        comment_result = filter_comments(
            _select_rule_columns(comments, "post_id", "root_id", "path"),
            post_result.retained,
            self.rules.window,
            find_busy_posts(comments),
        )
        sources, columns = run_concurrently(
            self.spark,
            partial(ready.source_rows, post_result, comment_result),
            partial(ready.open_columns, posts, post_result.retained, comments),
        )
        return sources, columns


def changes_by_id(
    before: dict[str, DataFrame], after: dict[str, DataFrame]
) -> DataFrame:
    """Return each table's IDs whose row count or latest fetch time differs between snapshots."""

    def union_keys(tables: dict[str, DataFrame]) -> DataFrame:
        schema = {"id": "string", "fetch_at": "timestamp"}
        return union_with_label(
            "table_name",
            {name: conform_to_schema(tables[name], schema) for name in tables},
        )

    is_before = col("state") == "before"
    is_after = col("state") == "after"
    change_type = (
        when(~bool_or(is_before), "added")
        .when(~bool_or(is_after), "removed")
        .otherwise("changed")
    )
    return (
        union_with_label(
            "state", {"before": union_keys(before), "after": union_keys(after)}
        )
        .filter(isnotnull("id"))
        .groupBy("table_name", "id")
        .agg(
            change_type.alias("change"),
            count_if(is_before).alias("rows_before"),
            count_if(is_after).alias("rows_after"),
            F.max(when(is_before, col("fetch_at"))).alias("fetch_before"),
            F.max(when(is_after, col("fetch_at"))).alias("fetch_after"),
        )
        .filter("rows_before != rows_after OR fetch_before != fetch_after")
    )


def _origin(kind: str) -> Column:
    origin_key = col("id") if kind == "posts" else concat_ws("/", "root_id", "path")
    return origin_key.alias("_origin")


def _expand_posts(raw_posts: DataFrame, rules: Rules) -> DataFrame:
    key_columns = {"_raw_key": col("id"), "_origin": _origin("posts")}
    return ready.expand_whole_posts(raw_posts, rules).withColumns(key_columns)


def _expand_comments(raw_comments: DataFrame, rules: Rules) -> DataFrame:
    key_columns = {"_raw_key": col("root_id"), "_origin": _origin("comments")}
    return ready.expand_whole_comments(raw_comments, rules).withColumns(key_columns)


def _select_rule_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    author = struct("author.id", "author.deletedAt").alias("author")
    common_columns = ("id", "fetch_at", "author_id", "created", "flagged")
    return df.select(*common_columns, author, *extra_columns)


def _sync_table(
    table: UpsertTable, desired_keys: DataFrame, source_df: DataFrame
) -> int:
    """Sync a table to the source rows with ``_origin`` in ``desired_keys``, writing only changes."""
    batch_id = table.next_batch()
    current_df = table.read() if batch_id else None
    if current_df is None or not set(current_df.dtypes) <= set(source_df.dtypes):
        # Full overwrite: the table is new, or a column was dropped or changed type.
        origin_keys, count = materialize_with_count(desired_keys)
        table.replace(source_df.join(origin_keys, "_origin", "left_semi"), batch_id)
        return count

    changed_keys, count = materialize_with_count(
        union_with_label(
            "side", {"wanted": desired_keys, "current": current_df.select("_origin")}
        )
        .groupBy("_origin")
        .agg(
            F.count("*").alias("sides"),
            bool_or(col("side") == "wanted").alias("enters"),
        )
        .filter("sides = 1")
    )
    if count or current_df.dtypes != source_df.dtypes:
        inserts_df = source_df.join(
            changed_keys.filter("enters"), "_origin", "left_semi"
        )
        table.upsert(inserts_df, batch_id, removed=changed_keys.filter("NOT enters"))
    return count
