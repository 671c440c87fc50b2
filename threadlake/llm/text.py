"""Word, line and character statistics for text batches. Words are split on ASCII whitespace."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from threadlake.llm.arrays import owners

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "lower",
    "accented",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "emphasis",
    "symbol",
    "other",
)


def word_windows(words: list[bytes], width: int) -> Iterator[bytes]:
    """Return every sliding window of ``width`` words, joined by spaces."""
    joined = b" ".join([b"", *words, b""])
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    return map(
        joined.__getitem__, map(slice, (spaces + 1).tolist(), spaces[width:].tolist())
    )


def map_characters(
    text: str, map_fn: Callable[[str], int], dtype: DTypeLike
) -> np.ndarray:
    """Map each character to a number, calling ``map_fn`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    counts = np.bincount(code_points)
    distinct_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_points] = [
        map_fn(chr(code_point)) for code_point in distinct_points
    ]
    return lookup_table[code_points]


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return one row per text with its character count for each of the ``CHARACTER_CLASSES``."""
    num_classes = len(CHARACTER_CLASSES)
    class_indices = map_characters(
        "".join(texts.to_pylist()), _char_class_index, np.uint8
    )
    flat_indices = (
        owners(pc.utf8_length(texts).to_numpy()) * num_classes + class_indices
    )
    return np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = EncodedSegments(
        line_lists, pc.match_substring_regex(line_lists.flatten(), r"[^\x20\x09-\x0D]")
    )
    return lines.counts, lines.counts - lines.distinct_counts()


class EncodedSegments:
    """Dictionary-encoded segments (words or lines), each with the index of its parent text.

    Two segments share a value in ``own_codes`` if they are equal and belong to the same text.
    """

    def __init__(self, segment_lists: pa.ListArray, wanted: pa.BooleanArray) -> None:
        encoded = segment_lists.flatten().filter(wanted).dictionary_encode()
        self.dictionary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = pc.list_parent_indices(segment_lists).filter(wanted).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(segment_lists))
        self.own_codes = _factorize_pairs(self.owners, self.codes)

    @classmethod
    def words(cls, texts: pa.Array) -> EncodedSegments:
        """Split each text into words and encode them."""
        word_lists = pc.ascii_split_whitespace(texts)
        return cls(word_lists, pc.not_equal(word_lists.flatten(), ""))

    def total(self, segment_values: np.ndarray) -> np.ndarray:
        """Sum per-segment integer values for each text."""
        return np.bincount(self.owners, segment_values, len(self.counts)).astype(
            np.int64
        )

    def characters(self) -> np.ndarray:
        """Count the code points in each text's segments."""
        return self.total(pc.utf8_length(self.dictionary).to_numpy()[self.codes])

    def first_uses(self) -> np.ndarray:
        """Return a mask marking the first occurrence of each segment within its text."""
        return np.diff(np.maximum.accumulate(self.own_codes), prepend=-1) > 0

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct segments in each text."""
        return self.total(self.first_uses())

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Count each text's segments covered by a ``width``-segment window that it repeats."""
        window_codes = self.own_codes
        for offset in range(1, width):
            window_codes = _factorize_pairs(window_codes[:-1], self.own_codes[offset:])
        duplicate_starts = np.flatnonzero(np.bincount(window_codes)[window_codes] > 1)
        covered = np.zeros(len(self.codes), bool)
        for offset in range(width):
            covered[duplicate_starts + offset] = True
        return self.total(covered)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based code, in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _char_class_index(character: str) -> int:
    category = unicodedata.category(character)
    if character in SYMBOLS:
        class_name = "symbol"
    elif character in "!?¡¿":
        class_name = "emphasis"
    elif character.isspace():
        class_name = "space"
    elif category == "Ll":
        class_name = "lower" if character.isascii() else "accented"
    elif category in ("Lu", "Lt"):
        class_name = "upper"
    else:
        class_by_category = {
            "L": "caseless",
            "M": "caseless",
            "N": "digit",
            "P": "punctuation",
        }
        class_name = class_by_category.get(category[0], "other")
    return CHARACTER_CLASSES.index(class_name)
