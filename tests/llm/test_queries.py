"""Tests for the corpus queries on the shared dataset and on empty tables."""

from __future__ import annotations

import hashlib
import html
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import collect_by_id, corpus
from tests.llm.test_secrets import reference_findings
from tests.llm.test_simhash import plain_fingerprint
from tests.support import (
    assert_same_rows,
    plans_run,
    collect_dicts,
    get_shared_data_dir,
    get_shuffle_columns,
    run_reference_sql,
)
from threadlake.llm import queries
from threadlake.runtime.session import settings

QUERIES = [
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.shuffled_shards,
    queries.document_languages,
    queries.secret_findings,
    queries.benchmark_contamination,
    queries.token_round_trip,
    queries.page_texts,
]


@pytest.fixture(scope="module")
def folder() -> str:
    return get_shared_data_dir("sf0.01")


def table(folder: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def pair_inputs_with_results(
    query, spark, folder: str, table_name: str = "documents"
) -> list[tuple[dict, dict]]:
    results = collect_by_id(query(spark, folder))
    assert len(results) == len(table(folder))
    return [(row, results[row["doc_id"]]) for row in table(folder, table_name)]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_produce_no_rows(spark, folder, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (queries.near_duplicate_classes, 0),
        (queries.quality_verdicts, 0),
        (queries.document_languages, 0),
        (queries.token_round_trip, 0),
        (queries.repeated_passages, 1),
        (queries.secret_findings, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_texts_are_shuffled_at_most_once_and_never_cross_joined(spark, query, shuffles):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), plans_run(spark) as plans:
        query(spark, get_shared_data_dir("sf0.001")).collect()
    assert sum("text#" in columns for columns in get_shuffle_columns(plans)) == shuffles
    assert not re.search("NestedLoop|Cartesian|BatchEvalPython", "".join(plans))


def test_near_duplicate_classes(spark, folder):
    component_by_text = {}
    for doc, row in pair_inputs_with_results(
        queries.near_duplicate_classes, spark, folder
    )[:200]:
        assert row["fingerprint"] == f"{plain_fingerprint(doc['text']):016x}"
        assert row["component_id"] == component_by_text.setdefault(
            doc["text"], row["component_id"]
        )


def test_repeated_passages_match_reference_sql(spark, folder):
    assert_same_rows(
        queries.repeated_passages(spark, folder),
        run_reference_sql("repeated_passages", folder),
    )


def test_quality_classifier_accuracy_on_held_out_labels(spark, folder):
    pairs = pair_inputs_with_results(queries.quality_scores, spark, folder, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for _, row in pairs
    )
    is_correct = [
        label["quality"] == row["predicted"] for label, row in pairs if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_quality_verdicts_match_reference_sql_and_labels(spark, folder):
    expected = run_reference_sql("quality_counts", folder)
    result_df = queries.quality_verdicts(spark, folder)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    kept_by_id = collect_by_id(result_df.filter("NOT base_failed"), "kept")
    labels = {row["doc_id"]: row["quality"] for row in table(folder, "labels")}
    is_correct = [
        kept_by_id[doc_id] == labels[doc_id]
        for doc_id in kept_by_id.keys() & labels.keys()
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_shuffled_shards_contain_every_document(spark, folder):
    for doc, row in pair_inputs_with_results(queries.shuffled_shards, spark, folder):
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )


def test_language_identification_accuracy_on_held_out_documents(spark, folder):
    pairs = pair_inputs_with_results(queries.document_languages, spark, folder)
    is_correct = [
        doc["lang"] == row["lang_pred"] for doc, row in pairs if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_secret_findings(spark, folder):
    for doc, row in pair_inputs_with_results(queries.secret_findings, spark, folder):
        spans = ",".join(
            "{}:{}:{}".format(*finding)
            for finding in reference_findings(doc["text"], "assign")
        )
        assert (row["spans"], row["base_sha256"]) == (spans, digest(spans))
        assert (row["n_assign"], row["n_hex"]) == (
            spans.count("assign"),
            spans.count("hex"),
        )


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are dummy test values.
    expected_spans = {
        "é😀 Api_Key' : 'made-up'": "assign:3:22",
        "token=" + "0123abcd" * 3: "assign:0:30,hex:6:30",
        "passwd=short secret: AKIA" + "EXAMPLE0" * 2: "assign:13:41,access:21:41",
        "secret=token = made-up": "",
        None: "",
    }
    corpus(spark, list(expected_spans)).write.parquet(f"{tmp_path}/documents.parquet")
    results = collect_by_id(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, expected in enumerate(expected_spans.values()):
        row = results[doc_id]
        assert (row["spans"], row["base_sha256"]) == (expected, digest(expected))
        assert all(
            row[f"n_{kind}"] == expected.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_contamination_flags_only_documents_containing_benchmark_items(spark, folder):
    benchmark_texts = [item["text"].casefold() for item in table(folder, "benchmark")]
    for doc, row in pair_inputs_with_results(
        queries.benchmark_contamination, spark, folder
    ):
        assert row["contaminated"] == any(
            map(doc["text"].casefold().__contains__, benchmark_texts)
        )


def test_token_round_trip(spark, folder):
    reference = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    for doc, row in pair_inputs_with_results(queries.token_round_trip, spark, folder)[
        ::3
    ]:
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            digest(" ".join(map(str, ids))),
        )
        assert row["decoded_sha256"] == digest(
            reference.decode(ids, skip_special_tokens=False)
        )


def test_page_texts_match_article_content(spark, folder):
    texts = {
        row["page_id"]: row["text"]
        for row in collect_dicts(queries.page_texts(spark, folder))
    }
    for page in table(folder, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        assert texts[page["page_id"]] == "\n".join(filter(None, blocks))
