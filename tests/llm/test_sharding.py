"""Test that the external shuffle preserves all rows, balances shards and is deterministic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import desc

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    with_conflicting_columns,
)
from tests.support import plans_run, collect_sorted_tuples
from threadlake.llm import sharding
from threadlake.llm.sharding import fisher_yates, write_shuffled_shards


def assert_shards_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    positions = collect_sorted_tuples(sharded_df, "shard", "slot")
    sizes = [sum(shard == n for shard, _ in positions) for n in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert positions == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates([0, 1, 2, 3], rng)) for _ in range(24_000)
    )
    assert len(permutation_counts) == 24 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )
    assert fisher_yates([], rng) == [] and fisher_yates([1], rng) == [1]


def test_order_is_random_and_depends_only_on_rows_and_seed(spark, tmp_path):
    docs = corpus(spark, [f"text {n}" for n in range(1003)])
    baseline_df = write_shuffled_shards(docs, f"{tmp_path}/a", bucket_bytes=5)
    same_seed_df = write_shuffled_shards(
        docs.orderBy(desc("text")), f"{tmp_path}/b", bucket_bytes=5
    )
    other_seed_df = write_shuffled_shards(docs, f"{tmp_path}/c", seed=1)
    assert (
        collect_sorted_tuples(baseline_df)
        == collect_sorted_tuples(same_seed_df)
        != collect_sorted_tuples(other_seed_df)
    )
    assert collect_sorted_tuples(
        baseline_df, "doc_id", "text"
    ) == collect_sorted_tuples(docs)
    assert_shards_balanced_and_contiguous(baseline_df, 8)
    shuffled_ids = [
        doc_id
        for *_, doc_id in collect_sorted_tuples(baseline_df, "shard", "slot", "doc_id")
    ]
    assert abs(np.corrcoef(shuffled_ids, range(1003))[0, 1]) < 0.1
    for file in tmp_path.glob("c/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shuffled_shards(docs, f"{tmp_path}/a")


def test_preserves_edge_case_rows_and_shuffles_duplicates(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000, *["copy"] * 5000]
    ids = [None, *range(6), *[7] * 5000]
    docs = with_conflicting_columns(corpus(spark, texts, ids), "shard", "slot", "count")
    docs = docs.selectExpr(
        "*", "map('a', doc_id) AS tags", "timestamp_seconds(doc_id) AS at"
    )
    sharded_df = write_shuffled_shards(docs, f"{tmp_path}/a", shards=3)
    assert collect_sorted_tuples(
        sharded_df, "doc_id", "text", "at"
    ) == collect_sorted_tuples(docs, "doc_id", "text", "at")
    assert_shards_balanced_and_contiguous(sharded_df, 3)
    assert_conflicting_columns_preserved(sharded_df)
    slots = [
        slot
        for doc_id, slot in collect_sorted_tuples(sharded_df, "doc_id", "slot")
        if doc_id != 7
    ]
    assert any(10 < slot < 1650 for slot in slots)


def test_partition_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "_TASK_BYTES", 400)
    docs = corpus(spark, ["x" * 81] * 100, range(100, 200))
    with plans_run(spark) as plans:
        sharded_df = write_shuffled_shards(docs, f"{tmp_path}/a")
    assert_shards_balanced_and_contiguous(sharded_df, 8)
    assert any(re.search(r"hashpartitioning\(bucket#\w+, 25\)", plan) for plan in plans)


def test_fewer_rows_than_shards(spark, tmp_path):
    assert_shards_balanced_and_contiguous(
        write_shuffled_shards(corpus(spark, "abc"), f"{tmp_path}/a"), 8
    )
