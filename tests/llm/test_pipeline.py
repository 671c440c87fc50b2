"""Tests for the corpus pipeline, using a small corpus seeded with a case for each stage."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import generate_labeled_corpus
from threadlake.llm.queries import load_word_codec

GOOD_DOC_IDS = [doc_id for doc_id in range(100) if doc_id % 5]
LEAKED = generate_text(random.Random(1), 40)
CLEAN = generate_text(random.Random(2), 300)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts, _, labels = generate_labeled_corpus(100, 0)
    # The password below is a dummy test value.
    texts += [texts[1], texts[2].replace("\n", " "), f"{texts[3][:900]} {LEAKED}"]
    texts += [f"{CLEAN} password = made-up-one"]
    tables = {
        "documents": {
            "doc_id": range(104),
            "text": texts,
            "n_chars": list(map(len, texts)),
        },
        "labels": {"doc_id": range(100), "quality": labels},
        "benchmark": {"item_id": [1], "text": [LEAKED]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    tokens = collect_by_id(corpus_pipeline.run(spark, folder), "token_ids")
    assert sorted(tokens) == [*GOOD_DOC_IDS, 103]
    assert (
        tokens[103]
        == load_word_codec().encode_texts([f"{CLEAN} password = [REDACTED]"])[0].as_py()
    )


def test_redaction_updates_n_chars(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    redacted_df = corpus_pipeline.redact_secrets(spark, docs, folder)
    assert redacted_df.dtypes == docs.dtypes
    assert all(row.n_chars == len(row.text) for row in redacted_df.collect())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, folder, name, stage):
    base_df = corpus(
        spark,
        [CLEAN, CLEAN, CLEAN, CLEAN * 200, *EDGE_CASE_TEXTS],
        [0, 0, None, *range(1, 8)],
    )
    docs = with_conflicting_columns(
        base_df, "predicted", "contaminated", "matches", "findings", "token_ids"
    )
    result_df = stage(spark, docs, folder)
    ids = [row.doc_id for row in result_df.select("doc_id").collect()]
    assert (ids.count(0), ids.count(None)) == ((1, 0) if "dedup" in name else (2, 1))
    if stage is not corpus_pipeline.encode_tokens:
        assert result_df.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(result_df)
    assert stage(spark, docs.limit(0), folder).collect() == []
