"""Test substring deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from threadlake.llm import substrings
from threadlake.llm.recurrence import find_duplicate_windows
from threadlake.llm.substrings import SubstringDeduplicator


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def reference_duplicate_starts(rows: list[tuple], width: int) -> dict[tuple, list[int]]:
    def iter_ngrams(text):
        return zip(*(split_words(text)[n:] for n in range(width)))

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_ngram |= dict.fromkeys(iter_ngrams(text), doc_id)
    return {
        (doc_id, text): [
            n
            for n, ngram in enumerate(iter_ngrams(text))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        for doc_id, text in rows
    }


def assert_equals_brute_force(spark, rows: list[tuple], width: int) -> None:
    expected = []
    for (doc_id, text), starts in reference_duplicate_starts(rows, width).items():
        removed_indices = {start + n for start in starts for n in range(width)}
        remaining_words = [
            word for n, word in enumerate(split_words(text)) if n not in removed_indices
        ]
        expected.append(
            (doc_id, len(split_words(text)), len(removed_indices), remaining_words)
        )
    ids, texts = zip(*rows)
    result = SubstringDeduplicator(width).remove(
        with_conflicting_columns(corpus(spark, texts, ids), "n_words")
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 150)
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "start " + long_text,
        "la " * 13,
        "la " * 5000,
        passage.upper(),
    ]
    texts += [
        f"{generate_text(rng, n)} {passage}\n{generate_text(rng, 20)}"
        for n in range(40)
    ]
    texts += [" ".join(passage.split()[60 : 60 + n]) for n in (12, 13, 14)] + [
        passage + "x"
    ]
    assert_equals_brute_force(spark, list(enumerate(texts, -3)), 13)


@pytest.mark.parametrize("width", [1, 5])
def test_dense_repeats_with_null_and_duplicate_ids_across_multiple_automata(
    spark, monkeypatch, width
):
    monkeypatch.setattr(substrings, "_AUTOMATON_BYTES", 100)
    rng = random.Random(width)
    words = ["a", "aa", "é", "A"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(90))) for _ in range(60)]
    rows = [(rng.choice([None, *range(25)]), text) for text in texts]
    assert_equals_brute_force(spark, rows + rows[:10], width)


def test_preserves_remaining_whitespace_and_intra_document_duplicates(spark):
    docs = corpus(spark, ["a b c a b c", " x\n\na  b\tc y\nz a b c"])
    actual = collect_by_id(SubstringDeduplicator(3).remove(docs))
    assert actual[0]["text"] == "a b c a b c"
    assert actual[1]["text"] == " x\n\ny\nz "
    assert actual[1]["removed"] == [{"start": 1, "end": 4}, {"start": 6, "end": 9}]


def test_multi_stage_shuffle_finds_correct_source_windows(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=40)) for _ in range(50)]
    docs = corpus(spark, texts).selectExpr(
        "doc_id AS id", "0 AS digest", "binary(text) AS text"
    )
    duplicates_df = find_duplicate_windows(docs, 6, groups=27, most_fan=3)
    duplicates = duplicates_df.selectExpr(
        "*", "source_start + shift AS start"
    ).collect()

    starts_by_doc = reference_duplicate_starts(list(enumerate(texts)), 6)
    expected = [
        (doc_id, start)
        for (doc_id, _), starts in starts_by_doc.items()
        for start in starts
    ]
    assert sorted((row.id, row.start) for row in duplicates) == expected
    words = np.array([text.split() for text in texts])
    for row in duplicates:
        source = words[row.source_id, row.source_start :][:6]
        assert (
            row.source_id < row.id and (source == words[row.id, row.start :][:6]).all()
        )
