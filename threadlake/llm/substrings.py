"""Remove passages duplicated from earlier documents, using sharded Aho-Corasick automata."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    col,
    expr,
    floor,
    getbit,
    inline,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadlake.llm.arrays import batch_slices
from threadlake.llm.frames import choose_group_count, text_or_empty
from threadlake.llm.recurrence import GROUP_BYTES, find_duplicate_windows
from threadlake.operators.joins import lookup_join
from threadlake.runtime.scratch import materialize
from threadlake.runtime.session import eager_shuffle_cleanup

# Passages are split at every 64th source window, which bounds the number of passages per source.
_WINDOWS_PER_BLOCK = 64
_AUTOMATON_BYTES = 1 << 20
_REQUEST_SCHEMA = pa.schema(
    {"id": pa.int64(), "digest": pa.int32(), "first": pa.int64(), "last": pa.int64()}
)
_PHRASE_SCHEMA = _REQUEST_SCHEMA.append(pa.field("phrase", pa.binary()))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Remove each window of ``window_words`` words that also occurs in a document with a lower ID.

    1. Match each duplicate window to an earlier source document by hash (see ``recurrence``).
    2. Merge windows that are consecutive in both documents into passages, and verify each passage
       by reading its words from the source.
    3. Partition the corpus into shards of about ``shard_bytes``. Each shard compiles the phrases
       that its documents reference into automata, and scans all its documents with them.

    Only exact word-for-word matches are removed. No automaton holds the phrases of the whole
    corpus, and each document is scanned in a single shard, so the work is linear.
    """

    window_words: int = 13
    shard_bytes: int = 1 << 20
    id_col: str = "doc_id"
    text_col: str = "text"

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return each document's integer ID, text, ``n_words``, ``n_removed`` and ``removed``.

        ``removed`` lists the word spans removed from the text, end exclusive. Each span is removed
        with its trailing whitespace, and the rest of the text is unchanged. Duplicates are detected
        against the original input, and repeats within the same ID are kept. Null text is treated as
        empty. A document with a null ID is never a source or a duplicate. Rows with the same ID and
        text count as one document. Other columns are not read.
        """
        text = text_or_empty(self.text_col).cast("binary")
        texts = docs.select(
            col(self.id_col).cast("long").alias("id"), text.alias("text")
        )
        texts = texts.withColumn("digest", F.hash("text"))
        total_bytes = docs.agg(F.sum(octet_length(self.text_col))).first()[0] or 0
        shard = pmod(
            xxhash64("id", "digest"),
            choose_group_count(docs, total_bytes, self.shard_bytes),
        )

        texts_with_id = texts.dropna(subset="id")
        repeats = find_duplicate_windows(
            texts_with_id,
            self.window_words,
            choose_group_count(docs, total_bytes, GROUP_BYTES),
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            requests = materialize(_build_phrase_requests(repeats, shard))

        doc_shards = (
            texts.withColumn("shard", shard)
            .repartition("shard")
            .distinct()
            .groupBy("shard")
        )
        request_shards = (
            requests.drop("shard")
            .distinct()
            .withColumn("shard", shard)
            .groupBy("shard")
        )
        read_phrases = partial(_read_phrases, width=self.window_words)
        phrases = doc_shards.cogroup(request_shards).applyInArrow(
            read_phrases, from_arrow_schema(_PHRASE_SCHEMA)
        )
        shard_phrases = lookup_join(requests, phrases, _REQUEST_SCHEMA.names).select(
            "shard", "id", "phrase"
        )
        cogrouped = doc_shards.cogroup(shard_phrases.groupBy("shard"))
        result = cogrouped.applyInArrow(
            _deduplicate_shard, from_arrow_schema(_RESULT_SCHEMA)
        )
        return result.toDF(self.id_col, self.text_col, *_RESULT_SCHEMA.names[2:])


def _build_phrase_requests(repeats: DataFrame, shard: Column) -> DataFrame:
    """Return the passages each shard needs, keyed by source and ``first`` and ``last`` window.

    Windows with the same offset from their source window are aggregated into one bitmask per
    block. Each run of set bits is a passage.
    """
    window_bit = expr(f"shiftleft(1L, source_start % {_WINDOWS_PER_BLOCK})")
    block = floor(col("source_start") / _WINDOWS_PER_BLOCK).alias("block")

    def find_run_boundaries(neighbor_mask: Column) -> Column:
        boundary_mask = col("windows").bitwiseAND(bitwise_not(neighbor_mask))
        positions = F.filter(
            lit(list(range(_WINDOWS_PER_BLOCK))),
            lambda pos: getbit(boundary_mask, pos) == 1,
        )
        return transform(positions, lambda pos: col("block") * _WINDOWS_PER_BLOCK + pos)

    run_starts = find_run_boundaries(shiftleft("windows", 1))
    run_ends = find_run_boundaries(shiftrightunsigned("windows", 1))
    return (
        repeats.groupBy("id", "digest", "source_id", "source_digest", "shift", block)
        .agg(bit_or(window_bit).alias("windows"))
        .select(
            shard,
            "source_id",
            "source_digest",
            inline(arrays_zip(run_starts, run_ends)),
        )
        .toDF("shard", *_REQUEST_SCHEMA.names)
        .distinct()
    )


def _read_phrases(sources: pa.Table, requests: pa.Table, width: int) -> pa.Table:
    """Extract the words of each requested passage from its source document."""
    requests_by_source = defaultdict(list)
    for request in requests.to_pylist():
        requests_by_source[request["id"], request["digest"]].append(request)
    phrases = []
    for source in sources.to_pylist():
        if source_requests := requests_by_source.get((source["id"], source["digest"])):
            words = source["text"].split()
            phrases += (
                request
                | {
                    "phrase": b" ".join(
                        words[request["first"] : request["last"] + width]
                    )
                }
                for request in source_requests
                if request["last"] + width <= len(words)
            )
    return pa.Table.from_pylist(phrases, _PHRASE_SCHEMA)


def _deduplicate_shard(docs: pa.Table, phrases: pa.Table) -> pa.Table:
    ids = docs["id"].to_pylist()
    texts = docs["text"].to_pylist()
    padded_texts = [b" ".join([b"", *text.split(), b""]) for text in texts]
    match_masks = [np.zeros(len(text), bool) for text in padded_texts]
    for automaton in _build_automata(phrases):
        for doc_id, text, mask in zip(ids, padded_texts, match_masks):
            for match_end, (source_id, length) in automaton.iter(
                text.decode("latin-1")
            ):
                if doc_id is not None and source_id < doc_id:
                    mask[match_end - length - 1 : match_end] = True

    rows = []
    for doc_id, text, padded_text, mask in zip(ids, texts, padded_texts, match_masks):
        space_offsets = np.flatnonzero(
            np.frombuffer(padded_text, np.uint8) == ord(" ")
        )[:-1]
        rows.append({"id": doc_id} | _remove_words(text, mask[space_offsets]))
    return pa.Table.from_pylist(rows, _RESULT_SCHEMA)


def _build_automata(phrases: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that map whole-word phrase matches to their lowest source ID."""
    min_ids = phrases.group_by("phrase", use_threads=False).aggregate([("id", "min")])
    entries = list(zip(min_ids["phrase"].to_pylist(), min_ids["id_min"].to_pylist()))
    for batch_slice in batch_slices(
        [len(phrase) for phrase, _ in entries], _AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton()
        for phrase, source_id in entries[batch_slice]:
            automaton.add_word(
                f" {phrase.decode('latin-1')} ", (source_id, len(phrase))
            )
        automaton.make_automaton()
        yield automaton


def _remove_words(text: bytes, removed: np.ndarray) -> dict:
    """Remove the words flagged in the ``removed`` mask and return the result fields."""
    span_bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    if len(span_bounds):
        word_offsets = [
            *(word.start() for word in re.finditer(rb"\S+", text)),
            len(text),
        ]
        byte_bounds = [0, *(word_offsets[i] for i in span_bounds), len(text)]
        text = b"".join(
            text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
        )
    return {
        "text": text.decode(),
        "n_words": len(removed),
        "n_removed": np.count_nonzero(removed),
        "removed": list(zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist())),
    }
