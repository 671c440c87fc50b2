"""The preparation job: validate the raw store, then build and replace the five ready tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if

from threadlake.plans.ingest.job import ingest
from threadlake.plans.prepare import ready
from threadlake.plans.prepare.rules import Rules
from threadlake.plans.prepare.screening import FilterResult, screen_both
from threadlake.plans.prepare.validation import (
    ROW_KEYS,
    validate_structure,
    validate_payloads,
)
from threadlake.runtime import files
from threadlake.runtime.scratch import scratch_scope
from threadlake.runtime.session import run_concurrently
from threadlake.sources.raw_store import read_stored_tables
from threadlake.sources.tables import read_tables, write_tables
from threadlake.sources.versions import get_current_version_path, new_version

log = logging.getLogger(__name__)


class FilterCount(NamedTuple):
    """Number of input rows that a filter excluded and retained."""

    excluded: int
    retained: int


@dataclass(frozen=True)
class PrepareResult:
    """The written ready tables, row counts per filter, and unfiltered reply counts per level."""

    tables: dict[str, DataFrame]
    filters: dict[str, FilterCount]
    replies: dict[int, int]


def prepare(
    spark: SparkSession, store_dir: str, ready_dir: str, rules: Rules = Rules()
) -> PrepareResult:
    """Rebuild the ready tables in ``ready_dir`` from the raw store in ``store_dir``.

    All five are published atomically as a new version, available through ``read_ready``. If the
    run fails, the previous version remains current.
    """
    if files.qualify_path(spark, store_dir) == files.qualify_path(spark, ready_dir):
        raise ValueError(f"The ready tables would replace the raw ones in {store_dir}")
    return prepare_tables(spark, read_stored_tables(spark, store_dir), ready_dir, rules)


def prepare_tables(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    ready_dir: str,
    rules: Rules = Rules(),
) -> PrepareResult:
    """Like ``prepare``, but accept raw ``posts`` and ``comments`` DataFrames from any source.

    The JSON is expanded once into scratch storage, concurrently with validation. Key discovery,
    the filters, their counts and all five tables then reuse the materialized columns.
    """
    validate_structure(spark, raw_tables)
    run_validation = partial(
        validate_payloads, {name: raw_tables[name] for name in ROW_KEYS}
    )
    run_filters = partial(
        screen_both,
        partial(ready.expand_whole_posts, raw_tables["posts"], rules),
        partial(ready.expand_whole_comments, raw_tables["comments"], rules),
        raw_tables["comments"],
        rules.window,
    )
    with scratch_scope():
        _, filter_results = run_concurrently(spark, run_validation, run_filters)
        posts, comments = filter_results.values()
        levels = range(1, rules.max_depth + 1)
        level_counts = array(*(count_if(col("level") == level) for level in levels))
        (final_comments, comment_totals), post_totals, columns = run_concurrently(
            spark,
            partial(comments.settled, **_filter_count_aggs(), replies=level_counts),
            posts.judged.agg(
                *(expr.alias(name) for name, expr in _filter_count_aggs().items())
            ).first,
            partial(ready.open_columns, posts.rows, posts.retained, comments.whole),
        )
        sources = ready.source_rows(posts, final_comments)
        tables = {name: df.select(*columns[name]) for name, df in sources.items()}
        with new_version(spark, ready_dir) as version_path:
            written = write_tables(tables, version_path)
        post_counts, comment_counts = run_concurrently(
            spark,
            partial(_filter_counts, "post", post_totals, posts, written),
            partial(_filter_counts, "comment", comment_totals, comments, written),
        )
    filter_counts = post_counts | comment_counts
    reply_counts = dict(zip(levels, comment_totals["replies"]))
    log.info("Replies per level, before any filter: %s", reply_counts)
    for name, count in filter_counts.items():
        log.info(
            "Filter %s excluded %d and retained %d",
            name,
            count.excluded,
            count.retained,
        )
    return PrepareResult(written, filter_counts, reply_counts)


def read_ready(spark: SparkSession, ready_dir: str) -> dict[str, DataFrame]:
    """Read the latest published version of the five tables. It stays readable after later runs."""
    version_path = get_current_version_path(spark, ready_dir)
    return dict(
        zip(ready.SOURCE_TABLES, read_tables(spark, version_path, *ready.SOURCE_TABLES))
    )


def ingest_and_prepare(
    spark: SparkSession,
    id_file: str,
    responses: DataFrame,
    store_dir: str,
    ready_dir: str,
    rules: Rules = Rules(),
) -> PrepareResult:
    """Ingest the listed IDs and landed responses, then rebuild the ready tables from the store."""
    ingest(spark, id_file, responses, store_dir)
    return prepare(spark, store_dir, ready_dir, rules)


def _filter_count_aggs() -> dict[str, Column]:
    """Return aggregate expressions that count all rows and the rows passing each filter."""
    return {
        "all": F.count("*"),
        "unflagged": count_if(~col("flagged")),
        "in_window": count_if("eligible"),
        "retained": count_if(col("eligible") & ~col("by_deleted_author")),
    }


def _filter_counts(
    kind: str,
    totals: Mapping[str, int],
    screened: FilterResult,
    written: Mapping[str, DataFrame],
) -> dict[str, FilterCount]:
    """Return row counts for the post or comment filters, in the order they are applied."""
    total_rows, unflagged, in_window, retained = (
        totals[name] for name in _filter_count_aggs()
    )
    authors = written[f"{kind}_authors"]
    deleted_author_count = screened.deleted_author_ids.count()
    counts = {f"flagged_{kind}s": FilterCount(total_rows - unflagged, unflagged)}
    if kind == "comment":
        counts["comment_window"] = FilterCount(unflagged - in_window, in_window)
    counts[f"deleted_{kind}_authors"] = FilterCount(
        deleted_author_count, authors.count()
    )
    counts[f"{kind}s_by_deleted_authors"] = FilterCount(in_window - retained, retained)
    return counts
