"""Entry points that run the data quality audits on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators.keyed import union_with_label
from threadlake.plans.prepare.rules import COMMUNITY_KEY
from threadlake.plans.prepare.screening import prepare_posts_and_comments
from threadlake.plans.prepare.validation import find_invalid_json
from threadlake.plans.quality import collection, filters, payloads, sensitivity
from threadlake.sources.tables import read_raw, read_table, read_tables

_JSON_COLUMNS = {
    "raw_posts": ("post_id", "raw_data"),
    "raw_comments": ("comment_id", "raw_data"),
    "api_responses": ("response_id", "body"),
}


def check_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored payloads and response bodies that are invalid JSON, with a preview of each."""
    reports = {
        name: find_invalid_json(read_table(spark, data_dir, name), key, column)
        for name, (key, column) in _JSON_COLUMNS.items()
    }
    return union_with_label("table_name", reports).distinct()


def discover_keys(
    spark: SparkSession, data_dir: str, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """List every top-level payload key with its JSON types and when it was first and last seen."""
    return payloads.profile_payload_keys(*read_raw(spark, data_dir), community_key)


def payload_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reply trees with inconsistent IDs, parents or authors."""
    return payloads.find_tree_inconsistencies(
        read_table(spark, data_dir, "raw_comments")
    )


def audit_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replies at each level before filtering, and those truncated by the depth limit."""
    return filters.depth_counts(read_table(spark, data_dir, "raw_comments"))


def audit_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and comments excluded and retained for each raw value of the deleted flag."""
    return filters.flag_counts(*read_raw(spark, data_dir))


def audit_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments inside and outside the two-day window, and those with unknown timing."""
    return filters.window_counts(*read_raw(spark, data_dir))


def audit_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deleted and retained authors, and the rows removed by the author filter."""
    return filters.author_counts(prepare_posts_and_comments(*read_raw(spark, data_dir)))


def deleted_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deleted authors, flagging those whose status differs between posts and comments."""
    return filters.deleted_author_report(
        prepare_posts_and_comments(*read_raw(spark, data_dir))
    )


def comment_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's fetched comments by outcome: retained, or the reason they were dropped."""
    return filters.comment_outcomes(*read_raw(spark, data_dir))


def window_depth_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments that would be retained under other depth limits and time windows."""
    return sensitivity.comments_by_setting(*read_raw(spark, data_dir))


def ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find post IDs whose ledger status does not match the raw tables."""
    ledger = read_table(spark, data_dir, "fetch_status")
    return collection.find_ledger_mismatches(ledger, *read_raw(spark, data_dir))


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each post's comment completeness and whether its window was open when last fetched."""
    return collection.coverage(*read_raw(spark, data_dir))


def refetch_post_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deletions, edits and vote changes between stored posts and later responses."""
    return collection.detect_post_changes(
        *read_tables(spark, data_dir, "raw_posts", "api_responses")
    )


def refetch_comment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replies and deletions missed because only each tree's first version is stored."""
    return collection.detect_tree_changes(
        *read_tables(spark, data_dir, "raw_comments", "api_responses")
    )


def crawl_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than five minutes in which the collector received no responses."""
    return collection.detect_outages(read_table(spark, data_dir, "api_responses"))
