"""Tests for GRU gradients and language identification on held-out text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.support import (
    LANGUAGES,
    assert_conflicting_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from threadlake.llm.gru import PADDING, ByteTagger
from threadlake.llm.language import fit_language_model


@pytest.fixture
def tagger() -> ByteTagger:
    base_tagger = ByteTagger.random(3, 4, np.random.default_rng(0))
    return ByteTagger(
        *(weights.astype(float) * 1.7 for weights in vars(base_tagger).values())
    )


def test_backpropagation_matches_finite_differences(tagger):
    symbols = np.array([[1, 2, 3, 1, 4], [3, 3, 2, PADDING, PADDING]]).T
    labels = np.array([2, 0])

    def compute_loss() -> float:
        return -np.log(tagger.probabilities(symbols)[:, labels, [0, 1]])[
            symbols != PADDING
        ].mean()

    for weights, gradient in zip(
        vars(tagger).values(), tagger.gradients(symbols, labels)
    ):
        for index in np.ndindex(weights[:, :9].shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_tagger_is_bidirectional_and_ignores_padding(tagger):
    def predict_proba(*symbols: int) -> np.ndarray:
        return tagger.probabilities(np.array([symbols]).T)

    assert np.allclose(
        predict_proba(1, 2, 3), predict_proba(1, 2, 3, PADDING, PADDING)[:3]
    )
    assert not np.allclose(predict_proba(1, 2, 3)[1], predict_proba(9, 2, 3)[1])
    assert not np.allclose(predict_proba(1, 2, 3)[1], predict_proba(1, 2, 9)[1])


def test_identifies_held_out_long_mixed_and_edge_case_texts(spark):
    rng = random.Random(0)
    langs = rng.choices(list(LANGUAGES), [8, 1, 1], k=300)
    texts = [generate_text(rng, rng.randint(10, 80), lang) for lang in langs]
    train_df = corpus(
        spark, [*texts[:200], None, "12", "ab"], lang=[*langs[:200], "xx", "xx", None]
    )
    model = fit_language_model(
        with_conflicting_columns(train_df, "excerpt"), most_per_language=50
    )
    assert model.languages == ["de", "el", "en"]

    mostly_german_text = (
        f"{generate_text(rng, 60_000, 'en')} {generate_text(rng, 140_000, 'de')}"
    )
    docs = corpus(
        spark, [*texts[200:], mostly_german_text, None, "", "12 !\n", "語", texts[200]]
    )
    predictions_df = model.identify(with_conflicting_columns(docs, "lang_pred"))
    assert_conflicting_columns_preserved(predictions_df, "Score")
    results = collect_by_id(predictions_df)
    assert [results[i]["lang_pred"] for i in range(101)] == [*langs[200:], "de"]
    assert results[100]["lang_shares"] == pytest.approx([0.72, 0, 0.28], abs=0.05)
    assert {
        (results[i]["lang_pred"], results[i]["score"]) for i in (101, 102, 103)
    } == {("und", 0)}
    assert (
        results[104]["lang_pred"] in model.languages and 0 < results[104]["score"] <= 1
    )
    assert results[105]["score"] == pytest.approx(results[0]["score"])


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("en", ("en", 1))])
def test_model_trained_on_zero_or_one_language(spark, lang, expected):
    docs = corpus(spark, ["some text"], lang=[lang])
    assert (
        fit_language_model(docs).identify(docs).select("lang_pred", "score").first()
        == expected
    )
