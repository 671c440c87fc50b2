"""Tests for physical plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when, xxhash64

from tests.support import (
    assert_same_rows,
    get_final_plan,
    plans_run,
    get_shuffle_columns,
    run_reference_sql,
)
from threadlake import catalog
from threadlake.operators.joins import lookup_join
from threadlake.operators.parsing import repartition_if_needed
from threadlake.plans.analytics import queries as analytics
from threadlake.plans.prepare import queries as prepare
from threadlake.plans.quality import queries as quality
from threadlake.runtime.session import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    facts_df = spark.range(100_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    dimension_df = facts_df.groupBy("key").count().filter("count != 14")
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        joined_df = lookup_join(facts_df, dimension_df, "key", how)
        plan = get_final_plan(
            joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))
        )
    assert "skew=true" in plan


def test_large_row_group_among_small_files_triggers_repartition(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(150_000).select(sha2(col("id").cast("string"), 256).alias("text"))
    df.repartition(num_cores).write.parquet(f"{tmp_path}/even")
    df.coalesce(1).write.parquet(f"{tmp_path}/uneven")
    df.limit(num_cores).repartition(num_cores).write.parquet(
        f"{tmp_path}/uneven", "append"
    )
    balanced_df, skewed_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("even", "uneven")
    )
    assert repartition_if_needed(balanced_df) is balanced_df
    assert num_cores == 1 or "RoundRobin" in get_final_plan(
        repartition_if_needed(skewed_df).agg(F.max("text"))
    )


def test_flatten_replies_scans_once_without_shuffle_or_python_udf(spark, unruly_dir):
    plan = get_final_plan(prepare.flatten_replies(spark, unruly_dir))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_filters_do_not_reparse_post_json(spark, unruly_dir):
    plan = get_final_plan(prepare.drop_deleted(spark, unruly_dir))
    assert not [
        line for line in plan.splitlines() if "Filter" in line and "from_json" in line
    ]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("ready_comments", 1), ("ready_comment_authors", 0), ("raw_to_ready", 1)],
)
def test_comment_text_is_shuffled_at_most_once(spark, unruly_dir, name, shuffles):
    with settings(spark, NO_BROADCAST_CONF), plans_run(spark) as plans:
        catalog.queries()[name](spark, unruly_dir).collect()
    comment_shuffles = [
        columns for columns in get_shuffle_columns(plans) if "title#" not in columns
    ]
    assert sum("content#" in columns for columns in comment_shuffles) == shuffles


def test_thread_shapes_does_not_shuffle(spark, unruly_dir):
    assert "Exchange" not in get_final_plan(analytics.thread_shapes(spark, unruly_dir))


def test_cohort_retention_deduplicates_before_shuffle_and_prunes_content(
    spark, unruly_dir
):
    plan = get_final_plan(analytics.author_cohort_retention(spark, unruly_dir))
    assert "row_number(), 1, Partial" in plan
    assert "content" not in plan


def test_ledger_reconcile_prunes_payload_column(spark, unruly_dir):
    assert "raw_data" not in get_final_plan(quality.ledger_reconcile(spark, unruly_dir))


@pytest.mark.parametrize("name", ["ingest_round", "ready_comments", "thread_roots"])
def test_results_match_reference_with_auto_broadcast_disabled(spark, unruly_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            catalog.queries()[name](spark, unruly_dir),
            run_reference_sql(name, unruly_dir),
        )
