"""Merge a new collection into the archive, keeping the latest fetch of each record.

Parquet cannot be updated in place, so each merge writes the next version of a table to a separate
directory and leaves its input untouched. Merges are idempotent: merging the same rows into that
version changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from threadlake.functions.time import to_instant, utc_day
from threadlake.operators.joins import lookup_join, flag_matches
from threadlake.operators.keyed import (
    apply_changes,
    first_per_key,
    detect_upserts,
    union_by_name,
    union_with_label,
)
from threadlake.plans.archive.tables import (
    COMMENT_AUTHORS,
    COMMENTS,
    POST_AUTHORS,
    POSTS,
    current_comments,
)
from threadlake.plans.ingest.responses import validate_responses, with_bodies
from threadlake.plans.prepare.ready import COMMENT_VALUE_COLUMNS, build_posts_table
from threadlake.plans.prepare.screening import FilterResult
from threadlake.runtime import files
from threadlake.runtime.scratch import materialize
from threadlake.sources.tables import write_table, write_tables


def detect_dimension_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming snapshots that are new or newer than the stored row, with their ``action``."""
    return detect_upserts(stored, incoming.filter(isnotnull("id")), "id", "fetch_at")


def merge_latest(stored: DataFrame, incoming: DataFrame, path: str) -> DataFrame:
    """Upsert newer snapshots into a dimension, write it, and return each row with its ``action``."""
    return _write_merged(stored, detect_dimension_changes(stored, incoming), "id", path)


def detect_post_changes(archived: DataFrame, posts: FilterResult) -> DataFrame:
    """Return post upserts, plus ``deleted`` rows for archived posts flagged in a later fetch."""
    flagged = posts.rows.filter("flagged").select(
        "id", col("fetch_at").alias("flagged_at")
    )
    deletions = (
        archived.join(flagged, "id")
        .filter("flagged_at > fetch_at")
        .select(*archived.columns, lit("deleted").alias("action"))
    )
    return union_by_name(
        [
            detect_dimension_changes(
                archived, _cast_created_at(build_posts_table(posts))
            ),
            deletions,
        ]
    )


def merge_posts(archived: DataFrame, posts: FilterResult, path: str) -> DataFrame:
    """Upsert new and refetched posts, delete those flagged in a later fetch, and write the table.

    Returns every written row with its ``action``, plus ``deleted`` rows with their archived values.
    """
    return _write_merged(archived, detect_post_changes(archived, posts), "id", path)


def merge_raw_posts(raw_posts: DataFrame, responses: DataFrame, path: str) -> DataFrame:
    """Write a raw post table that holds each post's latest response rather than its first.

    Returns every written row with its ``action`` and the ``response_id`` that changed it.
    """
    valid_responses = (
        validate_responses(responses.filter(col("kind") == "post"))
        .filter(isnotnull("post_key"))
        .select(col("post_key").alias("post_id"), "fetch_at", "response_id")
    )
    latest = first_per_key(
        valid_responses, ["post_id"], desc("fetch_at"), desc("response_id")
    )
    changes = with_bodies(
        detect_upserts(raw_posts, latest, "post_id", "fetch_at"), responses
    )
    changes = changes.withColumnRenamed("body", "raw_data")
    return _write_merged(raw_posts, changes, "post_id", path, "response_id")


def merge_comments(archived: DataFrame, ready: DataFrame, path: str) -> DataFrame:
    """Deduplicate comments across both tables and write them partitioned by UTC creation day.

    Returns every written row with its ``source`` and its row count before deduplication
    (``copies``).
    """
    all_comments = union_comment_sources(archived, ready)
    provenance = all_comments.groupBy("id").agg(
        max_by("source", struct("fetch_at", col("source") == "archive")).alias(
            "source"
        ),
        count("*").alias("copies"),
    )
    return write_by_day(deduplicate_comments(all_comments).drop("source"), path).join(
        provenance, "id"
    )


def union_comment_sources(archived: DataFrame, ready: DataFrame) -> DataFrame:
    """Union both tables, setting each row's ``source`` to ``archive`` or ``ready``."""
    tables = {"archive": archived.drop("source"), "ready": _cast_created_at(ready)}
    return union_with_label("source", tables)


def deduplicate_comments(comments: DataFrame) -> DataFrame:
    """Keep the latest fetch per ID from ``union_comment_sources``, preferring the archive on ties."""
    tiebreakers = map(asc_nulls_last, COMMENT_VALUE_COLUMNS)
    return first_per_key(
        comments, ["id"], desc("fetch_at"), col("source") != "archive", *tiebreakers
    )


def write_by_day(comments: DataFrame, path: str) -> DataFrame:
    """Write comments partitioned by UTC creation day, and return the written table."""
    spark = comments.sparkSession
    comments_with_day = comments.withColumn("created_day", utc_day("created_at"))
    # Unlike a repartition, a rebalance splits a skewed day across multiple tasks.
    comments_with_day.hint("rebalance", "created_day").write.partitionBy(
        "created_day"
    ).parquet(path)
    if not files.glob_exists(spark, f"{path}/created_day=*"):
        comments_with_day.limit(0).write.parquet(path, "append")
    return spark.read.schema(comments_with_day.schema).parquet(path)


def purge_authors(
    archive: Mapping[str, DataFrame],
    post_authors: DataFrame,
    comment_authors: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write the archive without the given authors, and return each removed ID with its ``reason``.

    The two lists of distinct ``author_id`` values are applied separately. A comment is removed if
    its latest row references a purged author or post. Deletes do not cascade to its replies.
    """
    author_reason = lit("author").alias("reason")
    purged_posts = materialize(
        lookup_join(archive[POSTS], post_authors, "author_id").select(
            "id", author_reason
        )
    )
    comments_with_flags = flag_matches(
        current_comments(archive[COMMENTS]), comment_authors, "author_id", "own"
    )
    comments_with_flags = flag_matches(
        comments_with_flags,
        purged_posts.withColumnRenamed("id", "post_id"),
        "post_id",
        "under",
    )
    reason = when(col("own"), "author").when(col("under"), "post").alias("reason")
    purged_comments = materialize(
        comments_with_flags.filter("own OR under").select("id", reason)
    )
    purged_ids = {POSTS: purged_posts, COMMENTS: purged_comments}
    for name, authors in (
        (POST_AUTHORS, post_authors),
        (COMMENT_AUTHORS, comment_authors),
    ):
        purged_ids[name] = authors.select(col("author_id").alias("id"), author_reason)

    retained_rows = {
        name: lookup_join(archive[name], ids, "id", "left_anti")
        for name, ids in purged_ids.items()
    }
    write_tables(retained_rows, out_dir)
    purged_rows = {
        name: lookup_join(archive[name].select("id"), ids, "id")
        for name, ids in purged_ids.items()
    }
    return (
        union_with_label("table_name", purged_rows)
        .groupBy("table_name", "id", "reason")
        .agg(count("*").alias("rows_removed"))
    )


def _cast_created_at(ready: DataFrame) -> DataFrame:
    return ready.withColumn("created_at", to_instant(col("created_at")))


def _write_merged(
    stored: DataFrame, changes: DataFrame, key: str, path: str, *audit_columns: str
) -> DataFrame:
    """Apply the changes, write the table, and return written and deleted rows with their ``action``.

    Changes are materialized first so that, if they are small, the stored rows need no shuffle.
    """
    changes = materialize(changes)
    written = write_table(
        apply_changes(stored, changes.drop(*audit_columns), key), path
    )
    with_actions = written.join(
        changes.select(key, "action", *audit_columns), key, "left"
    )
    return union_by_name(
        [with_actions.fillna({"action": "kept"}), changes.filter("action = 'deleted'")]
    )
