"""Classify text quality with a sparse rule ensemble over document-level features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from threadlake.llm.frames import (
    text_or_empty,
    unwrap_row,
    row_struct,
    with_computed_columns,
)
from threadlake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from threadlake.llm.sampling import sample_per_class
from threadlake.llm.text import (
    CHARACTER_CLASSES,
    EncodedSegments,
    count_character_classes,
    line_counts,
)

FEATURE_NAMES = (
    "words",
    "word_length",
    "line_length",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_phrases",
    "letterless_words",
    "repeated_lines",
    *(f"{name}_characters" for name in CHARACTER_CLASSES),
)
_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURE_NAMES)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> RuleEnsemble:
    """Train a classifier on the documents that ``labels`` marks as 1 (good) or 0 (bad).

    Training uses a deterministic sample of at most ``max_per_label`` IDs per label, and only their
    features are collected to the driver. Other label values, null IDs and labels without a matching
    document are ignored. An ID counts once per distinct label; if it has several texts, the
    lexicographically smallest is used.
    """
    labeled_ids = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    valid_labels = labeled_ids.filter(col("label").isin(0, 1)).join(
        texts, "id", "left_semi"
    )
    sample = broadcast(sample_per_class(valid_labels, "label", max_per_label))
    examples = (
        texts.join(sample, "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    )
    features_df = with_computed_columns(
        examples, col("text"), _FEATURE_SCHEMA, text_statistics
    )
    table = features_df.select("label", *FEATURE_NAMES).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    features = {name: table[name].to_numpy() for name in FEATURE_NAMES}
    return fit_rule_ensemble(features, table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and the ``predicted`` label.

    The label is 1 if the score is at least 0.5, otherwise 0. Scores depend only on the text, so
    identical texts get the same score. Null text is scored as an empty string.
    """
    texts = docs.select(row_struct(), text_or_empty(text_col).alias("text"))
    features_df = with_computed_columns(
        texts, col("text"), _FEATURE_SCHEMA, text_statistics
    )
    scored_df = features_df.withColumn("score", model.probability())
    return unwrap_row(
        scored_df, score="score", predicted=(col("score") >= 0.5).cast("int")
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``FEATURE_NAMES`` for each text. All but the first three are fractions; 0/0 is 0."""
    words = EncodedSegments.words(texts)
    class_counts = count_character_classes(texts)
    n_lines, n_repeated_lines = line_counts(texts)
    term_counts = np.bincount(words.own_codes)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, words.owners[words.first_uses()], term_counts)
    has_letter = pc.match_substring_regex(words.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_totals = {
        "word_length": words.characters(),
        "distinct_words": words.distinct_counts(),
        "commonest_word": max_term_counts,
        "stuttered_words": words.total(np.diff(words.own_codes, prepend=-1) == 0),
        "repeated_phrases": words.in_repeated_windows(3),
        "letterless_words": words.total(~has_letter[words.codes]),
    }
    class_freqs = class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    return {
        "words": words.counts.astype(float),
        "line_length": words.counts / np.maximum(n_lines, 1),
        "repeated_lines": n_repeated_lines / np.maximum(n_lines, 1),
        **{
            name: total / np.maximum(words.counts, 1)
            for name, total in word_totals.items()
        },
        **{
            f"{name}_characters": freqs
            for name, freqs in zip(CHARACTER_CLASSES, class_freqs.T)
        },
    }
