"""End-to-end archive update: merge a new collection into all five tables and publish them together.

An archive is a directory of numbered versions (see ``sources.versions``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import apply_changes
from threadlake.plans.archive import merges
from threadlake.plans.archive.tables import (
    COMMENT_AUTHORS,
    COMMENTS,
    COMMUNITIES,
    POST_AUTHORS,
    POSTS,
    read_archive_tables,
)
from threadlake.plans.prepare import ready
from threadlake.plans.prepare.rules import Rules
from threadlake.plans.prepare.screening import FilterResult, prepare_posts_and_comments
from threadlake.plans.prepare.validation import validate
from threadlake.runtime.scratch import materialize, scratch_scope
from threadlake.runtime.session import run_concurrently
from threadlake.sources.raw_store import read_stored_tables
from threadlake.sources.tables import write_tables
from threadlake.sources.versions import get_current_version_path, new_version


def update_archive(
    spark: SparkSession,
    store_dir: str,
    archive_dir: str,
    rules: Rules = Rules(),
    publish_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Validate and prepare a raw store, merge it into an archive, and return the new version.

    Keeps the latest fetch of each ID, preferring the archive on ties, and records each row's origin
    in ``source``. Posts flagged in a later fetch are removed along with their comments, as is all
    content by deleted authors. The version is added to ``publish_dir`` if given, otherwise to the
    archive.
    """
    raw_tables = read_stored_tables(spark, store_dir)
    validate(spark, raw_tables)
    archive = read_archive_tables(spark, get_current_version_path(spark, archive_dir))
    with scratch_scope(), new_version(spark, publish_dir or archive_dir) as version_dir:
        post_keys = (*ready.POST_VALUE_COLUMNS, "author", "community")
        comment_keys = (*ready.COMMENT_VALUE_COLUMNS, "author")
        prepared = prepare_posts_and_comments(
            *raw_tables.values(), *comment_keys, post_keys=post_keys, rules=rules
        )
        tables = _build_updated_tables(archive, **prepared)
        comments = tables.pop(COMMENTS)
        run_concurrently(
            spark,
            lambda: merges.write_by_day(comments, f"{version_dir}/{COMMENTS}"),
            lambda: write_tables(tables, version_dir),
        )
    return read_archive_tables(spark, version_dir)


def _build_updated_tables(
    archive: Mapping[str, DataFrame], posts: FilterResult, comments: FilterResult
) -> dict[str, DataFrame]:
    incoming = {
        POST_AUTHORS: ready.build_authors_table(posts),
        COMMENT_AUTHORS: ready.build_authors_table(comments),
        COMMUNITIES: ready.build_communities_table(posts),
    }
    changes = {
        name: merges.detect_dimension_changes(archive[name], incoming[name])
        for name in incoming
    }
    changes[POSTS] = materialize(merges.detect_post_changes(archive[POSTS], posts))
    tables = {
        name: apply_changes(
            archive[name].withColumn("source", lit("archive")),
            table_changes.withColumn("source", lit("ready")),
            "id",
        )
        for name, table_changes in changes.items()
    }
    all_comments = merges.union_comment_sources(
        archive[COMMENTS], ready.build_comments_table(comments)
    )

    deleted_post_authors = posts.deleted_author_ids
    deleted_comment_authors = comments.deleted_author_ids
    flagged_post_ids = changes[POSTS].filter("action = 'deleted'").select("id")
    purged_post_ids = lookup_join(
        tables[POSTS], deleted_post_authors, "author_id"
    ).select("id")
    deleted_post_ids = materialize(flagged_post_ids.union(purged_post_ids))
    active_author_comments = _anti_join(
        merges.deduplicate_comments(all_comments), "author_id", deleted_comment_authors
    )
    return tables | {
        POSTS: _anti_join(tables[POSTS], "id", deleted_post_ids),
        COMMENTS: _anti_join(active_author_comments, "post_id", deleted_post_ids),
        POST_AUTHORS: _anti_join(tables[POST_AUTHORS], "id", deleted_post_authors),
        COMMENT_AUTHORS: _anti_join(
            tables[COMMENT_AUTHORS], "id", deleted_comment_authors
        ),
    }


def _anti_join(df: DataFrame, join_key: str, excluded_keys: DataFrame) -> DataFrame:
    return lookup_join(df, excluded_keys.toDF(join_key), join_key, "left_anti").select(
        *df.columns
    )
