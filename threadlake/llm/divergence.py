"""Document quality checks for length, repetition and divergence from language profiles.

Each document has two histograms: character classes, and a language's common words plus one
out-of-vocabulary (OOV) bin. Each is compared with the language profile by Jensen-Shannon distance,
which ranges from 0 (identical) to 1 (disjoint). Per-word bins suffer from sampling noise in short
texts, so the word histogram is also compared after pooling it into two bins: common and OOV.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from threadlake.llm.frames import text_or_empty, with_computed_columns
from threadlake.llm.profiles import LanguageProfile, NormalizedWords, normalize_counts
from threadlake.llm.text import (
    CHARACTER_CLASSES,
    EncodedSegments,
    count_character_classes,
    line_counts,
)

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, nearest_lang string, "
    "character_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality checks.

    Short texts diverge from their language profile through sampling noise alone. Texts under
    ``least_words`` are therefore rejected unscored, and for longer texts the distance thresholds
    are widened to allow for the expected noise.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    most_character_distance: float = 0.15
    most_word_distance: float = 0.3


def evaluate_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add text statistics, distances to the ``nearest_lang`` profile, and a ``kept`` flag.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line) and ``n_repeat_words`` (words in repeated
    trigrams). ``base_failed`` flags too few words or too much repetition, and is true for null and
    empty texts. Other texts are kept if they meet every threshold for at least one language, or if
    there are no profiles. Unscored texts have null distances, and ties go to the first profile. Any
    existing language label is ignored, and duplicate rows are evaluated independently.
    """
    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        _RESULT_SCHEMA,
        partial(_compute_quality_metrics, profiles, limits),
    )


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance between distributions along the last axis."""

    def entropy(probabilities: np.ndarray) -> np.ndarray:
        return -(
            probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
        ).sum(axis=-1)

    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def _compute_quality_metrics(
    profiles: Mapping[str, LanguageProfile], limits: QualityThresholds, texts: pa.Array
) -> dict:
    words = EncodedSegments.words(texts)
    char_class_counts = count_character_classes(texts)
    repeat_counts = words.in_repeated_windows(3)
    too_short = words.counts < limits.least_words
    base_failed = too_short | (
        100 * repeat_counts > limits.most_repeat_percent * words.counts
    )

    normalized_words = NormalizedWords(words)
    nearest_lang = np.full(len(texts), None)
    distances = np.zeros((2, len(texts)))
    best_ratio = np.full(len(texts), np.inf if profiles else 0)
    for lang, profile in profiles.items():
        expected_word_freqs = [
            *profile.words.values(),
            max(0, 1 - sum(profile.words.values())),
        ]
        word_histograms = normalized_words.histograms(list(profile.words))
        profile_distances, threshold_ratios = zip(
            _compare_to_profile(
                char_class_counts,
                profile.characters,
                words.counts,
                limits.most_character_distance,
            ),
            _compare_to_profile(
                word_histograms,
                expected_word_freqs,
                words.counts,
                limits.most_word_distance,
            ),
        )
        _, pooled_ratio = _compare_to_profile(
            _pool_common_words(word_histograms),
            _pool_common_words(expected_word_freqs),
            words.counts,
            limits.most_word_distance,
        )
        max_ratio = np.max([*threshold_ratios, pooled_ratio], axis=0)
        is_closer = (max_ratio < best_ratio) & ~too_short
        nearest_lang[is_closer], best_ratio[is_closer] = lang, max_ratio[is_closer]
        distances[:, is_closer] = np.array(profile_distances)[:, is_closer]

    unscored = too_short | (not profiles)
    return {
        "n_words": words.counts,
        "word_chars": words.characters(),
        "n_symbols": char_class_counts[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": line_counts(texts)[1],
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (best_ratio <= 1),
        "nearest_lang": nearest_lang,
        "character_distance": pa.array(distances[0], mask=unscored),
        "word_distance": pa.array(distances[1], mask=unscored),
    }


def _pool_common_words(histograms: ArrayLike) -> np.ndarray:
    """Pool word histograms into two bins: common words and OOV words."""
    bins = np.asarray(histograms)
    return np.stack([bins[..., :-1].sum(axis=-1), bins[..., -1]], axis=-1)


def _compare_to_profile(
    histograms: np.ndarray,
    expected_freqs: ArrayLike,
    word_counts: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance from ``expected_freqs`` and its ratio to the threshold.

    By the chi-squared approximation, sampling noise adds (bins - 1) / (8 n ln 2) to the squared
    distance for n independent samples (here, words). The squared threshold is raised by twice that.
    """
    distance = jensen_shannon(normalize_counts(histograms), np.array(expected_freqs))
    sampling_noise = (len(expected_freqs) - 1) / (
        8 * np.log(2) * np.maximum(word_counts, 1)
    )
    return distance, distance / np.sqrt(threshold**2 + 2 * sampling_noise)
