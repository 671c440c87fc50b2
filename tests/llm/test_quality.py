"""Tests for the quality classifier and rule-based quality filters."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from threadlake.llm.divergence import jensen_shannon, evaluate_quality
from threadlake.llm.profiles import build_language_profiles
from threadlake.llm.quality import fit_quality_classifier, score_quality
from threadlake.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic
from threadlake.llm.sampling import sample_per_class

# Deliberate corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(len(words) // 8)),
]


def generate_labeled_corpus(
    num_docs: int, seed: int
) -> tuple[list[str], list[str], list[int]]:
    """Return texts, languages and quality labels. Every fifth text is corrupted and labeled 0."""
    rng = random.Random(seed)
    langs = rng.choices(list(LANGUAGES), k=num_docs)
    texts = [generate_text(rng, rng.randint(200, 400), lang) for lang in langs]
    texts[::5] = [rng.choice(TEXT_CORRUPTIONS)(text.split()) for text in texts[::5]]
    return texts, langs, [int(i % 5 > 0) for i in range(num_docs)]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(500, bool), rng.random((500, 12)) < 0.4])
    labels = (rng.random(500) < 0.15 + 0.7 * design_matrix[:, 1]).astype(float)
    penalties = np.array([0] + [8.0] * 12)
    weights = lasso_logistic(design_matrix, labels, penalties)
    gradient = design_matrix.T @ (1 / (1 + np.exp(-(design_matrix @ weights))) - labels)
    assert weights[1] > 2 and (weights == 0).sum() >= 8
    assert (np.abs(gradient) <= penalties + 0.05).all()
    assert np.abs(gradient + penalties * np.sign(weights))[weights != 0].max() < 0.05


def test_compiled_rules_recover_a_conjunction(spark):
    rng = np.random.default_rng(1)
    train_features, test_features = (
        {name: rng.random(2000) for name in "abcd"} for _ in range(2)
    )
    model = fit_rule_ensemble(
        train_features,
        ((train_features["a"] > 0.3) & (train_features["b"] <= 0.6)).astype(float),
    )
    rows = (
        spark.createDataFrame(pa.table(test_features))
        .withColumn("p", model.probability())
        .collect()
    )
    assert (
        np.mean([(row.p >= 0.5) == (row.a > 0.3 and row.b <= 0.6) for row in rows])
        > 0.99
    )
    assert len(model.weights) <= 10 and " and " in str(model)


def test_classifier_predicts_held_out_labels_and_scores_edge_cases(spark):
    texts, _, labels = generate_labeled_corpus(300, 0)
    labels_df = create_labels_df(
        spark, [*enumerate(labels), (0, 0), (None, 1), (1, None), (2, 7), (999, 0)]
    )
    model = fit_quality_classifier(
        with_conflicting_columns(corpus(spark, texts), "quality"), labels_df, 100
    )

    test_texts, _, test_labels = generate_labeled_corpus(100, 1)
    docs = corpus(
        spark,
        [
            *test_texts,
            *EDGE_CASE_TEXTS,
            generate_text(random.Random(2), 150_000),
            test_texts[1],
        ],
    )
    scored_df = score_quality(with_conflicting_columns(docs, "predicted"), model)
    assert_conflicting_columns_preserved(scored_df, "Score")
    results = collect_by_id(scored_df)
    assert [results[i]["predicted"] for i in range(100)] == test_labels
    for row in results.values():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    assert (
        results[100]["score"] == results[101]["score"]
        and results[1]["score"] == results[107]["score"]
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0), (1, 0)], 0)]
)
def test_classifier_predicts_constant_with_fewer_than_two_classes(
    spark, labels, predicted
):
    docs = corpus(spark, ["some text", None])
    model = fit_quality_classifier(docs, create_labels_df(spark, labels))
    assert collect_by_id(score_quality(docs, model), "predicted") == {
        0: predicted,
        1: predicted,
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id > 9, 'a', if(id > 4, 'b', NULL)) AS c"
    )
    samples = (
        sample_per_class(input_df, "c", 50) for input_df in (df, df.repartition(5))
    )
    first, second = (sorted(sample.collect()) for sample in samples)
    assert first == second and Counter(row.c for row in first) == {"a": 50, "b": 5}


def test_jensen_shannon_distance():
    assert jensen_shannon(np.array([[1, 0], [0, 1]]), np.array([1, 0])).tolist() == [
        0,
        1,
    ]
    expected_divergence = 0.5 * math.log2(4 / 3) + 0.25 * math.log2(2 / 3) + 0.25
    assert jensen_shannon(np.array([1, 0]), np.array([0.5, 0.5])) == pytest.approx(
        expected_divergence**0.5
    )


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_and_only_base_rules_apply_without_profiles(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "é😀", "#<", " ", " ", " ", "\n", "\n", "\r", "\x0b", "\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c",
        "x x x x",
        "x x x x",
        generate_text(rng, 150_000),
    ]
    evaluated_df = evaluate_quality(
        with_conflicting_columns(corpus(spark, texts), "kept"), {}
    )
    assert_conflicting_columns_preserved(evaluated_df)
    metric_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    for doc_id, row in collect_by_id(evaluated_df).items():
        assert tuple(map(row.get, metric_columns)) == reference_counts(
            texts[doc_id] or ""
        )
        assert (row["kept"], row["word_distance"]) == (not row["base_failed"], None)


def test_rules_keep_prose_and_drop_text_matching_no_language_profile(spark):
    texts, langs, labels = generate_labeled_corpus(200, 4)
    rng = random.Random(5)
    gibberish = " ".join("".join(rng.choices("qwxzkj", k=6)) for _ in range(2000))
    extra_texts = [gibberish, generate_text(rng, 300, "de"), *EDGE_CASE_TEXTS]
    docs = corpus(
        spark,
        texts + extra_texts,
        lang=[*langs, "rare", None, *["en"] * len(EDGE_CASE_TEXTS)],
    )
    profiles = build_language_profiles(with_conflicting_columns(docs, "word", "class"))
    assert list(profiles) == ["de", "el", "en"]
    assert set(list(profiles["de"].words)[:5]) == set(LANGUAGES["de"][1])

    results = collect_by_id(evaluate_quality(docs, profiles))
    assert [results[i]["kept"] for i in range(208)] == [
        *map(bool, labels),
        False,
        True,
        *[False] * 6,
    ]
    assert all(results[i]["nearest_lang"] == langs[i] for i in range(200) if labels[i])


def test_rules_drop_short_gibberish_and_keep_short_prose(spark):
    rng, sizes = random.Random(6), range(50, 141, 10)
    train_df = corpus(
        spark, [generate_text(rng, 300) for _ in range(30)], lang=["en"] * 30
    )
    profiles, texts = build_language_profiles(train_df), [
        generate_text(rng, size) for size in sizes
    ]
    # Generate gibberish by randomizing lowercase letters, which preserves character classes.
    texts += [re.sub("[a-z]", lambda _: rng.choice("qwxzkj"), text) for text in texts]
    kept_by_id = collect_by_id(evaluate_quality(corpus(spark, texts), profiles), "kept")
    assert [kept_by_id[i] for i in sorted(kept_by_id)] == [True] * len(sizes) + [
        False
    ] * len(sizes)
