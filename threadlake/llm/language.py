"""Language identification using a recurrent network that classifies every byte of a document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from threadlake.llm.arrays import offsets, owners, concat_ranges
from threadlake.llm.frames import text_or_empty, with_computed_columns
from threadlake.llm.gru import PADDING, ByteTagger
from threadlake.llm.sampling import sample_per_class

UNDETERMINED = "und"

# Input sequence length in bytes, for both training and inference.
_SEQUENCE_LENGTH = 64
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 96
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, with ``languages`` ordered by the network's class index."""

    languages: list[str]
    tagger: ByteTagger

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, its ``score``, and ``lang_shares`` for all the model's languages.

        The shares are the mean per-byte probabilities of each language, so they also reveal
        mixed-language text. The score is the largest share; ties go to the first language. Null
        texts and texts without letters are labeled ``und`` with score 0, as is every text if the
        model has no languages. Duplicate rows are labeled independently.
        """
        schema_ddl = "lang_pred string, score double, lang_shares array<double>"
        return with_computed_columns(
            docs, text_or_empty(text_col), schema_ddl, self._identify
        )

    def label_bytes(
        self, texts: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text indices and (time, language, sequence) probabilities per batch of sequences.

        Each text's sequences are yielded in order. Probabilities are 0 at padded positions.
        """
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = offsets([len(text) for text in texts])
        sequence_counts = -(-np.diff(bounds) // _SEQUENCE_LENGTH)
        text_indices = owners(sequence_counts)
        starts = bounds[text_indices] + _SEQUENCE_LENGTH * concat_ranges(
            np.zeros_like(sequence_counts), sequence_counts
        )
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            tokens = _build_padded_sequences(
                data, starts[batch_slice], bounds[text_indices[batch_slice] + 1]
            )
            yield text_indices[batch_slice], self.tagger.probabilities(tokens) * (
                tokens != PADDING
            )[:, None]

    def _identify(self, texts: pa.Array) -> dict:
        encoded_texts = [
            text.encode() if self.languages and _LETTER.search(text) else b""
            for text in texts.to_pylist()
        ]
        # Column 0 is the undetermined language; argmax selects it only when no byte was labeled.
        shares = np.zeros((len(texts), 1 + len(self.languages)))
        for text_indices, probabilities in self.label_bytes(encoded_texts):
            np.add.at(shares[:, 1:], text_indices, probabilities.sum(axis=0).T)
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 0.5)
        return {
            "lang_pred": np.array([UNDETERMINED, *self.languages], object)[
                shares.argmax(axis=1)
            ],
            "score": shares.max(axis=1),
            "lang_shares": list(shares[:, 1:]),
        }


def fit_language_model(
    docs: DataFrame,
    most_per_language: int = 1000,
    units: int = 8,
    steps: int = 200,
    seed: int = 0,
    lang_col: str = "lang",
    text_col: str = "text",
    excerpt_bytes: int = 1024,
) -> LanguageModel:
    """Train a network with ``units`` hidden units per direction, weighting all languages equally.

    Training uses a deterministic sample of at most ``most_per_language`` distinct excerpts per
    language, each up to ``excerpt_bytes`` long and taken from a pseudorandom offset in a document.
    Rows with no language label or no letters are ignored.
    """
    text = text_or_empty(text_col)
    num_positions = greatest(octet_length(text) - excerpt_bytes + 1, lit(1))
    start = 1 + pmod(xxhash64(text), num_positions)
    excerpt = substring(text.cast("binary"), start.cast("int"), excerpt_bytes)
    excerpts = docs.filter(text.rlike(_LETTER.pattern)).select(
        col(lang_col).cast("string").alias("lang"), excerpt.alias("excerpt")
    )
    examples = sorted(
        sample_per_class(excerpts, "lang", most_per_language, seed).collect()
    )

    example_langs = np.array([lang for lang, _ in examples], object)
    languages, labels, class_counts = np.unique(
        example_langs, return_inverse=True, return_counts=True
    )
    data = np.frombuffer(b"".join(excerpt for _, excerpt in examples), np.uint8)
    bounds = offsets([len(excerpt) for _, excerpt in examples])
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        indices = rng.choice(
            len(examples),
            _TRAINING_BATCH_SIZE,
            p=1 / class_counts[labels] / len(class_counts),
        )
        excerpt_starts = bounds[indices]
        excerpt_ends = bounds[indices + 1]
        starts = np.maximum(
            excerpt_starts,
            rng.integers(excerpt_starts - _SEQUENCE_LENGTH, excerpt_ends),
        )
        return _build_padded_sequences(data, starts, excerpt_ends), labels[indices]

    tagger = ByteTagger.random(units, len(languages), rng)
    tagger.train(sample_batch, steps if len(languages) > 1 else 0)
    return LanguageModel(languages.tolist(), tagger)


def _build_padded_sequences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of byte tokens per start offset, padded past the end of its text."""
    positions = starts + np.arange(_SEQUENCE_LENGTH)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip").astype(np.intp), PADDING
    )
