"""Encode documents as BPE token IDs and decode them, matching the output of ``tokenizers``."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from threadlake.llm.arrays import offsets
from threadlake.llm.frames import text_or_empty, with_computed_columns
from threadlake.llm.merges import MergeTable
from threadlake.llm.pieces import BYTE_ALPHABET, PreTokenizer, spelled_bytes

# Merges run once per distinct word in a batch, so larger batches save work but use more memory.
_BYTES_PER_BATCH = 3 << 20


class BytePairCodec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    It does not insert special tokens, pad or truncate. The text of an added token, such as an
    end-of-text marker, encodes to that token and decodes back to the same text. Raises
    ``ValueError`` if the tokenizer config uses an unsupported feature.
    """

    def __init__(self, config: dict) -> None:
        _check_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(merges, np.int32))
        self._splitter = PreTokenizer(config)
        self._inner_symbols = np.array(
            [vocabulary[ch] for ch in BYTE_ALPHABET], np.int32
        )
        self._final_symbols = np.array(
            [vocabulary[ch + suffix] for ch in BYTE_ALPHABET], np.int32
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        has_decoder = config["decoder"] is not None
        to_bytes = spelled_bytes if has_decoder else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 2)]
        )
        self._separator = b"" if has_decoder else b" "

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a ``tokenizers`` JSON file. Executors do not need access to it."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(
        self, docs: DataFrame, text_col: str = "text", decoded: bool = False
    ) -> DataFrame:
        """Add a ``token_ids`` column for the full text, and optionally a ``decoded`` column.

        Null and empty texts produce no tokens. Duplicate rows are preserved and encoded.
        """

        def encode_batch(texts: pa.Array) -> dict:
            ids = self.encode_texts(texts.to_pylist())
            return {
                "token_ids": ids,
                "decoded": self.decode_lists(ids) if decoded else None,
            }

        fields = "token_ids array<int>" + ", decoded string" * decoded
        return with_computed_columns(
            docs, text_or_empty(text_col), fields, encode_batch, _BYTES_PER_BATCH
        )

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add a ``decoded`` text column, treating null arrays as empty and skipping unknown IDs."""

        def decode_batch(ids: pa.ListArray) -> dict:
            return {"decoded": self.decode_lists(ids)}

        return with_computed_columns(
            df, coalesce(ids_col, array()), "decoded string", decode_batch
        )

    def encode_texts(self, texts: list[str]) -> pa.ListArray:
        """Return the token IDs of each text, running merges once per distinct word in the batch."""
        added_ids = list(self._added.values())
        piece_to_id = defaultdict(
            count(len(added_ids)).__next__, zip(added_ids, count())
        )
        piece_ids = [
            np.fromiter(map(piece_to_id.__getitem__, self._pieces(text)), np.int32)
            for text in texts
        ]

        words = [piece.encode() for piece in list(piece_to_id)[len(added_ids) :]]
        word_bytes = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64)
        symbols = self._inner_symbols[word_bytes]
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = self._final_symbols[word_bytes[word_ends]]
        tokens, token_counts = self._merges.apply(symbols, lengths)

        bounds = offsets(
            np.concatenate([np.ones(len(added_ids), np.int64), token_counts])
        ).astype(np.int32)
        token_lookup = pa.ListArray.from_arrays(
            bounds, np.concatenate([np.int32(added_ids), tokens])
        )
        encoded_pieces = token_lookup.take(
            np.concatenate([np.empty(0, np.int32), *piece_ids])
        )
        text_bounds = encoded_pieces.offsets.take(
            offsets([len(ids) for ids in piece_ids])
        )
        return pa.ListArray.from_arrays(text_bounds, encoded_pieces.values)

    def decode_lists(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of IDs. Tokens are joined with spaces if the config has no decoder."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(flat_ids < 0, unk_id, np.minimum(flat_ids, unk_id))
        )
        valid_offsets = offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        ).astype(np.int32)
        bounds = valid_offsets[offsets(ids.value_lengths().to_numpy())]
        token_lists = pa.ListArray.from_arrays(bounds, tokens.drop_null())
        joined = pc.binary_join(token_lists, self._separator)
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _pieces(self, text: str) -> Iterator[str | int]:
        """Pre-tokenize text into words, replacing each added token with its ID."""
        return chain.from_iterable(
            [self._added[part]] if i % 2 else self._splitter.split(part)
            for i, part in enumerate(self._added_pattern.split(text))
        )


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [
        *(option for option in options if model.get(option)),
        *(
            flag
            for flag in flags
            if any(token[flag] for token in config["added_tokens"])
        ),
        *([model["type"]] if model["type"] != "BPE" else []),
        *([decoder["type"]] if decoder and decoder["type"] != "ByteLevel" else []),
    ]
    if unsupported:
        raise ValueError(f"Unsupported in a tokenizer: {', '.join(unsupported)}")
