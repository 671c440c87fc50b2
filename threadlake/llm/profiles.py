"""Build per-language profiles of character class and common word frequencies in a corpus."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when
from pyspark.sql.pandas.types import from_arrow_schema

from threadlake.llm.arrays import batch_slices
from threadlake.llm.frames import text_or_empty
from threadlake.llm.text import EncodedSegments, count_character_classes
from threadlake.operators.keyed import top_n_per_key
from threadlake.runtime.scratch import materialize, scratch_scope

_FREQUENCY_BINS = 1000
_BYTES_PER_BATCH = 4 << 20
_KEY_FIELDS = {
    "lang": pa.string(),
    "word": pa.string(),
    "class": pa.int64(),
    "step": pa.int64(),
}
_COUNT_COLUMNS = ("documents", "uses")
_COUNTS_SCHEMA = pa.schema(_KEY_FIELDS | dict.fromkeys(_COUNT_COLUMNS, pa.int64()))


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of the character classes and common words in one language."""

    characters: Sequence[float]
    words: Mapping[str, float]


class NormalizedWords:
    """The words in a batch of texts, lowercased and stripped of surrounding ASCII punctuation."""

    def __init__(self, words: EncodedSegments) -> None:
        normalized = pc.ascii_trim(pc.utf8_lower(words.dictionary), string.punctuation)
        encoded = normalized.dictionary_encode()
        self.dictionary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[words.codes]
        self.owners = words.owners
        self.counts = words.counts

    def histograms(self, vocab: Sequence[str]) -> np.ndarray:
        """Return one row per text with counts of each ``vocab`` word, then of all other words."""
        n_bins = len(vocab) + 1
        bins = pc.index_in(self.dictionary, pa.array(vocab, pa.string())).fill_null(
            n_bins - 1
        )
        flat_idx = self.owners * n_bins + bins.to_numpy()[self.codes]
        return np.bincount(flat_idx, minlength=len(self.counts) * n_bins).reshape(
            -1, n_bins
        )

    def tally(self, text_mask: np.ndarray) -> pa.Table:
        """Count the ``documents`` and occurrences (``uses``) per ``word`` in the selected texts."""
        mask = text_mask[self.owners]
        vocab_size = len(self.dictionary)
        pairs = pa.array(self.owners[mask] << 32 | self.codes[mask]).unique().to_numpy()
        totals = (
            np.bincount(codes, minlength=vocab_size)
            for codes in (pairs % (1 << 32), self.codes[mask])
        )
        table = pa.table([self.dictionary, *totals], ["word", *_COUNT_COLUMNS])
        return table.filter(
            pc.and_(pc.greater(table["uses"], 0), pc.not_equal(table["word"], ""))
        )


def build_language_profiles(
    docs: DataFrame,
    n_common_words: int = 32,
    least_words: int = 50,
    min_documents: int = 5,
    lang_col: str = "lang",
    text_col: str = "text",
) -> dict[str, LanguageProfile]:
    """Profile each language from its documents with at least ``least_words`` words.

    Languages with fewer than ``min_documents`` such documents are skipped. Character class
    frequencies are medians across documents, and common words are ranked by document frequency
    with ties broken in code-point order, so profiles are robust to a minority of junk documents.
    Rows with a null language are dropped, and duplicate rows are counted separately. Each task
    pre-aggregates its counts before the shuffle, and only the final profiles are collected.
    """
    lang = col(lang_col).cast("string")
    texts = docs.select(lang.alias("lang"), text_or_empty(text_col).alias("text"))
    partial_counts = texts.dropna().mapInArrow(
        partial(_count_features, least_words), from_arrow_schema(_COUNTS_SCHEMA)
    )
    with scratch_scope():
        counts = materialize(
            partial_counts.groupBy(*_KEY_FIELDS).agg(
                *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
            )
        )
        medians = _median_bins(counts.dropna(subset="class")).collect()
        order = [desc("documents"), "word"]
        top_words = top_n_per_key(
            counts.dropna(subset="word"), ["lang"], order, n_common_words
        ).collect()

    bins = defaultdict(list)
    word_freqs = defaultdict(dict)
    total_words = {row["lang"]: row["uses"] for row in medians}
    for row in sorted(medians):
        if row["documents"] >= min_documents:
            bins[row["lang"]].append(row["step"])
    for row in sorted(top_words, key=lambda row: row["position"]):
        word_freqs[row["lang"]][row["word"]] = row["uses"] / total_words[row["lang"]]
    return {
        name: LanguageProfile(normalize_counts(bins[name]).tolist(), word_freqs[name])
        for name in bins
    }


def normalize_counts(counts: ArrayLike) -> np.ndarray:
    """Divide counts by their sum along the last axis, treating 0/0 as 0."""
    return counts / np.maximum(np.sum(counts, axis=-1, keepdims=True), 1)


def _count_features(
    least_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-language document and word counts by word and by character class frequency bin."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in batch_slices(
                pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
            ):
                words = NormalizedWords(EncodedSegments.words(texts[chunk]))
                mask = words.counts >= least_words
                class_counts = _aggregate_class_counts(
                    count_character_classes(texts[chunk])[mask], words.counts[mask]
                )
                combined = pa.concat_tables(
                    [words.tally(mask), class_counts], promote_options="default"
                )
                with_lang = combined.append_column(
                    "lang", pa.repeat(lang, len(combined))
                )
                yield from with_lang.select(_COUNTS_SCHEMA.names).to_batches()


def _aggregate_class_counts(
    class_counts: np.ndarray, word_counts: np.ndarray
) -> pa.Table:
    bins = np.rint(normalize_counts(class_counts) * _FREQUENCY_BINS).astype(np.int64)
    text_idx, class_idx = np.indices(bins.shape).reshape(2, -1)
    table = pa.table(
        {"class": class_idx, "step": bins.ravel(), "words": word_counts[text_idx]}
    )
    grouped = table.group_by(["class", "step"], use_threads=False)
    totals = grouped.aggregate([("words", "count"), ("words", "sum")])
    return totals.rename_columns(["class", "step", *_COUNT_COLUMNS])


def _median_bins(counts: DataFrame) -> DataFrame:
    """Return the median bin (``step``) and document and word totals per language and class."""
    window = Window.partitionBy("lang", "class")
    running_total, total = (
        F.sum("documents").over(w) for w in (window.orderBy("step"), window)
    )
    return (
        counts.withColumn("step", when(2 * running_total >= total, col("step")))
        .groupBy("lang", "class")
        .agg(F.min("step").alias("step"), *(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
    )
