"""Detect benchmark contamination in documents by approximate passage matching."""

from __future__ import annotations

import unicodedata
import warnings
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from threadlake.llm.arrays import offsets, concat_ranges, find_runs
from threadlake.llm.frames import (
    text_or_empty,
    unwrap_row,
    row_struct,
    with_computed_columns,
)
from threadlake.llm.qgrams import MATCH_DTYPE, EditBudget, PassageIndex
from threadlake.llm.text import map_characters
from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import union_by_name
from threadlake.runtime.scratch import materialize

_SPACE = ord(" ")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    block_chars: int = 2_000_000,
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Search each full text for benchmark items and add ``contaminated`` and ``matches`` columns.

    Matching is case-insensitive and treats each run of non-alphanumeric characters as one space.
    A match holds the item ID, the minimum ``edits`` over its passages, the ``coverage`` (fraction
    of its passages found), and the ``start`` and ``end`` code point offsets of the span covering
    their best occurrences (the earliest on a tie). Null and empty texts match nothing. Benchmark
    rows are deduplicated; documents are not. A warning lists items too short to search for.

    The benchmark is shipped to executors in blocks of about ``block_chars`` characters, with one
    corpus scan per block. All but one of the scans materialize only their matches, which are joined
    back on the text digest. The corpus is therefore never rewritten, and is shuffled only if those
    matches are too large to broadcast.
    """
    item_type = benchmark.schema[item_col].dataType.simpleString()
    match_type = f"struct<item_id {item_type}, edits long, coverage double, start long, end long>"
    wrapped_df = docs.select(row_struct())
    text = text_or_empty(f"row.`{text_col}`")

    def search_block(block: DataFrame) -> DataFrame:
        items = block.toArrow()
        normalized, _, bounds = _normalize_texts(items["text"].to_pylist(), gap=1)
        trimmed = [
            _strip_trailing_space(normalized[start : end - 1])
            for start, end in zip(bounds, bounds[1:])
        ]
        index = PassageIndex(trimmed, budget)
        item_ids = items["item_id"].combine_chunks()
        if short_item_ids := item_ids.filter(index.passage_counts == 0).to_pylist():
            message = f"Items under {budget.least_chars} characters are not searched for: {short_item_ids}"
            warnings.warn(message, stacklevel=3)
        match_fn = partial(_find_matches, index, item_ids)
        return with_computed_columns(
            wrapped_df, text, f"matches array<{match_type}>", match_fn
        )

    first_block, *other_blocks = _partition_benchmark(
        benchmark, item_col, text_col, block_chars
    )
    results_df = search_block(first_block)
    matches = col("matches")
    if other_blocks:
        digest = unhex(sha2(text, 256)).alias("digest")
        block_matches_df = union_by_name(
            [_matches_by_digest(search_block(block), digest) for block in other_blocks]
        )
        extra_matches_df = block_matches_df.groupBy("digest").agg(
            flatten(collect_list("matches")).alias("more")
        )
        results_df = lookup_join(
            results_df.select("*", digest),
            materialize(extra_matches_df),
            "digest",
            "left",
        )
        matches = concat(matches, coalesce("more", array()))
    return unwrap_row(
        results_df, contaminated=size(matches) > 0, matches=sort_array(matches)
    )


def _partition_benchmark(
    benchmark: DataFrame, item_col: str, text_col: str, block_chars: int
) -> list[DataFrame]:
    """Deduplicate items and hash-partition them into blocks of about ``block_chars`` characters."""
    items = (
        benchmark.select(item_col, text_or_empty(text_col))
        .toDF("item_id", "text")
        .distinct()
    )
    num_blocks = -(
        -(items.agg(F.sum(length("text") + 1)).first()[0] or 1) // block_chars
    )
    block_id = pmod(xxhash64("item_id", "text"), num_blocks)
    return [items.filter(block_id == i) for i in range(num_blocks)]


def _matches_by_digest(results_df: DataFrame, digest: Column) -> DataFrame:
    """Materialize one row per distinct text that has matches, keyed by digest."""
    matched_df = results_df.filter(size("matches") > 0)
    return materialize(
        matched_df.groupBy(digest).agg(F.min("matches").alias("matches"))
    )


def _normalize_texts(
    texts: list[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize and concatenate texts, padding each with ``gap`` zeros that never match.

    Return the code points, their positions before normalization, and the offsets of the texts.
    """
    lengths = np.array([len(text) + gap for text in texts], np.int64)
    code_points = map_characters(
        (" " * gap).join([*texts, ""]), _normalize_code_point, np.uint32
    )
    code_points[concat_ranges(offsets(lengths)[1:] - gap, np.full(len(texts), gap))] = 0
    retained = code_points != _SPACE
    retained[1:] |= code_points[:-1] > _SPACE
    retained = np.flatnonzero(retained)
    return code_points[retained], retained, np.searchsorted(retained, offsets(lengths))


def _normalize_code_point(character: str) -> int:
    return (
        ord(character.casefold()[0])
        if unicodedata.category(character)[0] in "LMN"
        else _SPACE
    )


def _strip_trailing_space(code_points: np.ndarray) -> np.ndarray:
    return (
        code_points[:-1]
        if len(code_points) and code_points[-1] == _SPACE
        else code_points
    )


def _find_matches(index: PassageIndex, item_ids: pa.Array, texts: pa.Array) -> dict:
    gap = index.budget.edits(index.budget.passage_chars) + 1
    raw_texts = texts.to_pylist()
    normalized, raw_positions, bounds = _normalize_texts(raw_texts, gap)

    def get_text_indices(hits: np.ndarray) -> np.ndarray:
        return np.searchsorted(bounds, (hits["start"] + hits["end"]) // 2, "right") - 1

    def select_best_hits(hit_batches: list[np.ndarray]) -> np.ndarray:
        hits = np.concatenate(hit_batches)
        hits = hits[
            np.lexsort(
                [
                    *(hits[name] for name in reversed(MATCH_DTYPE.names)),
                    get_text_indices(hits),
                ]
            )
        ]
        return hits[find_runs(get_text_indices(hits), hits["passage"])[0]]

    hit_batches = [np.empty(0, MATCH_DTYPE)]
    for batch in index.search(normalized, bounds):
        hit_batches.append(select_best_hits([batch]))
        if sum(map(len, hit_batches[1:])) > len(hit_batches[0]):
            hit_batches = [select_best_hits(hit_batches)]
    best_hits = select_best_hits(hit_batches)

    text_indices = get_text_indices(best_hits)
    item_indices = index.passage_items[best_hits["passage"]]
    group_starts, hit_counts = find_runs(text_indices, item_indices)
    text_indices = text_indices[group_starts]
    item_indices = item_indices[group_starts]
    start = np.maximum(
        np.minimum.reduceat(best_hits["start"], group_starts), bounds[text_indices]
    )
    end = np.minimum(
        np.maximum.reduceat(best_hits["end"], group_starts),
        bounds[text_indices + 1] - gap,
    )
    text_starts = offsets([len(text) + gap for text in raw_texts])[text_indices]
    fields = {
        "item_id": item_ids.take(item_indices),
        "edits": np.minimum.reduceat(best_hits["edits"], group_starts),
        "coverage": hit_counts / index.passage_counts[item_indices],
        "start": raw_positions[start] - text_starts,
        "end": raw_positions[end - 1] + 1 - text_starts,
    }
    matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    match_offsets = offsets(np.bincount(text_indices, minlength=len(texts))).astype(
        np.int32
    )
    return {"matches": pa.ListArray.from_arrays(match_offsets, matches)}
