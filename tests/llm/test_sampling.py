"""Tests for sampling model training data."""

from __future__ import annotations

from collections import Counter

from threadlake.llm.sampling import sample_per_class


def test_duplicates_do_not_reduce_sample_size(spark):
    distinct_df = spark.range(503).selectExpr("id", "if(id < 3, 'few', 'many') AS c")
    duplicates_df = spark.range(20_000).selectExpr(
        "id % 2 * 3 AS n", "if(id % 2 = 0, 'few', 'many')"
    )
    sample = sorted(
        sample_per_class(distinct_df.union(duplicates_df), "c", 50).collect()
    )
    assert Counter(row.c for row in sample) == {"many": 50, "few": 3}
    assert sample == sorted(sample_per_class(distinct_df, "c", 50).collect())
