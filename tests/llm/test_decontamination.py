"""Tests that the q-gram filter finds every match that a full alignment finds."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import plans_run, collect_dicts, get_shuffle_columns
from threadlake.llm import qgrams
from threadlake.llm.decontamination import find_contamination
from threadlake.llm.qgrams import EditBudget, PassageIndex

BUDGETS = [EditBudget(), EditBudget(40, 12, 20, q=3), EditBudget(9, 5, 0, q=5)]


def codes(text: str) -> np.ndarray:
    return np.array([ord(character) for character in text], np.uint32)


def edit_distances_by_end(pattern: str, text: str) -> np.ndarray:
    """Return the minimum edit distance from ``pattern`` to a substring ending at each offset."""
    row = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    text_codes = codes(text)
    for code_point in codes(pattern):
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_codes != code_point))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row


def edited(text: str, num_edits: int, rng: random.Random, letters: str = "qx") -> str:
    edit_ops = rng.choice([[(0, 1)], [(1, 0)], [(1, 1)], [(0, 1), (1, 0), (1, 1)]])
    for num_deleted, num_inserted in rng.choices(edit_ops, k=num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(letters) * num_inserted
            + text[position + num_deleted :]
        )
    return text


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
@pytest.mark.parametrize("budget", BUDGETS)
def test_search_matches_full_alignment(monkeypatch, letters, budget):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 20_000 if letters == "ab" else 300)
    rng = random.Random(0)
    items = [
        "".join(rng.choices(letters, k=size)) for size in (3, 30, 31, 64, 100, 128, 210)
    ]
    edited_items = [
        edited(item, rng.randint(0, len(item) // 5), rng, letters) for item in items * 6
    ]
    text = items[4][5:] + "".join(edited_items) + items[3][:-4]

    index = PassageIndex([codes(item) for item in items], budget)
    expected = {}
    for passage_idx, (item_idx, start) in enumerate(
        zip(index.passage_items, index.passage_starts)
    ):
        pattern = items[item_idx][start:][: budget.passage_chars]
        for end, edits in enumerate(edit_distances_by_end(pattern, text)):
            if edits <= budget.edits(len(pattern)):
                expected[passage_idx, end] = edits
    matches = np.sort(np.concatenate(list(index.search(codes(text)))), order="edits")[
        ::-1
    ]
    actual = {
        (match["passage"], match["end"]): match["edits"]
        for match in matches
        if match["end"] <= len(text)
    }
    assert expected and actual == expected


def test_edited_excerpts_match_brute_force_over_all_offsets(spark):
    rng = random.Random(3)
    item = "".join(rng.choices("abcdefgh", k=520))
    windows = [item[start : start + 100] for start in range(421)]
    # Synthetic leaks, deliberately corrupted both within and beyond the edit budget.
    texts = [
        edited(window, num_edits, rng)
        for window in windows[12::198]
        for num_edits in (0, 5, 10, 14)
    ]
    texts += [edited(item[350:], 9, rng) + item[380:490], item]
    results = collect_by_id(
        find_contamination(
            corpus(spark, texts), create_benchmark_df(spark, [(1, item)])
        )
    )
    for doc_id, text in enumerate(texts):
        match_distances = [
            edits
            for window in windows
            if (edits := edit_distances_by_end(window, text).min()) <= 10
        ]
        expected = (
            [(min(match_distances), len(match_distances) / len(windows))]
            if match_distances
            else []
        )
        assert [
            (match["edits"], match["coverage"]) for match in results[doc_id]["matches"]
        ] == expected


def test_flags_any_thirteen_word_excerpt_as_contaminated(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(100)]
    leaked_texts, clean_texts = (
        [" ".join(words[i : i + size]) for i in range(88)] for size in (13, 8)
    )
    # Synthetic leaks, deliberately corrupted. Collapsing spaces can push them over the edit budget.
    edited_texts = [
        " ".join(edited(text, len(text) // 10, rng).split()) for text in leaked_texts
    ]
    within_budget = [
        edit_distances_by_end(old, new).min() <= len(old) // 10
        for old, new in zip(leaked_texts, edited_texts)
    ]
    docs = corpus(spark, leaked_texts + edited_texts + clean_texts)
    results = collect_by_id(
        find_contamination(docs, create_benchmark_df(spark, [(1, " ".join(words))]))
    )
    assert [results[i]["contaminated"] for i in sorted(results)] == [
        True
    ] * 88 + within_budget + [False] * 88


def test_warns_about_items_below_minimum_length(spark):
    benchmark_df = create_benchmark_df(spark, [(1, "a" * 30), (2, "a" * 29 + "?!")])
    with pytest.warns(
        UserWarning, match=r"under 30 characters are not searched for: \[2\]"
    ):
        find_contamination(corpus(spark, ["text"]), benchmark_df)


@pytest.mark.parametrize("block_chars", [2_000_000, 400])
def test_flags_only_contaminated_documents(spark, block_chars):
    rng = random.Random(1)
    a, b, c = (
        generate_text(rng, num_words).rstrip(".,") for num_words in (30, 30, 120)
    )
    items = [
        (1, a),
        (1, a),
        (None, b),
        (3, c),
        (4, None),
        (5, ""),
        (6, "the"),
        (7, "la " * 40),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        a[:60],
        a[60:120],
        *(generate_text(rng, 300) for _ in range(20)),
    ]
    leaked_texts = [
        f"Ünï  😀 {a} and again {a}",
        a.upper().replace(" ", " ** "),
        f"{generate_text(rng, 200_000)} {edited(b, 8, rng)}",
        f"{generate_text(rng, 20)} {c[300:440]} {generate_text(rng, 20)}",
        f"{a}\n{c}",
        "la " * 3000,
    ]
    docs = with_conflicting_columns(
        corpus(spark, leaked_texts + clean_texts), "matches"
    )
    flagged_df = find_contamination(
        docs, create_benchmark_df(spark, items), block_chars=block_chars
    )
    assert_conflicting_columns_preserved(flagged_df)
    results = collect_by_id(flagged_df)
    matched_ids = [
        [match["item_id"] for match in results[i]["matches"]] for i in sorted(results)
    ]
    assert matched_ids == [[1], [1], [None], [3], [1, 3], [7]] + [[]] * len(clean_texts)
    assert all(row["contaminated"] == bool(row["matches"]) for row in results.values())
    full_match = {
        "item_id": 1,
        "edits": 0,
        "coverage": 1,
        "start": 7,
        "end": 7 + len(a),
    }
    assert results[0]["matches"] == [full_match]
    assert (
        0 < results[2]["matches"][0]["edits"] <= 8
        and results[3]["matches"][0]["coverage"] < 0.2
    )


def test_multi_block_search_matches_single_block_without_writing_or_shuffling_text(
    spark,
):
    rng = random.Random(2)
    items = [(i // 2, generate_text(rng, 20)) for i in range(6)]
    texts = [
        None,
        " ".join(text for _, text in items),
        *(text for _, text in items),
    ] * 2
    docs = corpus(spark, texts, [*range(8)] * 2)
    benchmark_df = create_benchmark_df(spark, items)
    with plans_run(spark) as plans:
        multi_block_rows = collect_dicts(
            find_contamination(docs, benchmark_df, block_chars=300)
        )
    single_block_rows = collect_dicts(find_contamination(docs, benchmark_df))
    assert sorted(multi_block_rows, key=repr) == sorted(single_block_rows, key=repr)
    assert sorted(len(row["matches"]) for row in multi_block_rows) == [
        0,
        0,
        *[1] * 12,
        6,
        6,
    ]
    written_columns = [
        columns
        for plan in plans
        for columns in re.findall(r"\) WriteFiles\nInput (.*)", plan)
    ]
    assert written_columns and not any(
        "row#" in columns for columns in written_columns + get_shuffle_columns(plans)
    )


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = find_contamination(
        corpus(spark, ["text"]), create_benchmark_df(spark, [])
    )
    assert collect_by_id(flagged_df, "contaminated") == {0: False}


def test_rejects_edit_budget_too_large_for_qgram_lemma():
    with pytest.raises(ValueError, match="need not share"):
        EditBudget(error_percent=20)
