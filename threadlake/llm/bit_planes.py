"""Bit-sliced Hamming distance: each word operation compares a query with 64 fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from threadlake.llm.arrays import owners, batch_slices, concat_ranges

BITS = 64
_BLOCKS_PER_BATCH = 8192
_LANE_SUFFIX_MASKS = np.array(
    [(1 << BITS) - (1 << lane) for lane in range(BITS + 1)], np.uint64
)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    raw_bytes = words.astype("<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, least significant bit first."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits.

    Fingerprints are transposed into bit planes: word ``w`` of plane ``b`` holds bit ``b`` of the
    block of fingerprints ``64 w`` to ``64 w + 63``, one per lane. Pairs are yielded in bounded
    batches.
    """
    fingerprints = fingerprints.astype(np.uint64)
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).T
    )
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    for batch in batch_slices(block_counts, _BLOCKS_PER_BATCH):
        query_idx = batch.start + owners(block_counts[batch])
        blocks = concat_ranges(starts[batch] // BITS, block_counts[batch])
        lo, hi = (
            np.clip(bounds[query_idx] - blocks * BITS, 0, BITS)
            for bounds in (starts, ends)
        )
        lanes = _LANE_SUFFIX_MASKS[lo] & ~_LANE_SUFFIX_MASKS[hi]
        matches, lanes = _within_radius(
            planes, fingerprints[query_idx], blocks, lanes, radius
        )
        rows, lane_idx = np.nonzero(unpack_bits(lanes))
        yield query_idx[matches[rows]], blocks[matches[rows]] * BITS + lane_idx


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the query-block pairs with a match, and their matching lane masks.

    ``counters[d]`` holds bit ``d`` of 64 running distances. The counters are biased to overflow
    exactly when a distance exceeds the radius, which masks out that lane. Blocks with no active
    lanes are pruned before the next planes are read.
    """
    counter_bits = max(3, radius.bit_length())
    planes_per_step = 1 << counter_bits
    bias = planes_per_step - 1 - radius
    counters = [lanes * np.uint64(bias >> digit & 1) for digit in range(counter_bits)]
    candidates = np.arange(len(lanes))
    for first_bit in range(0, BITS, planes_per_step):
        bits = range(first_bit, first_bit + planes_per_step)
        carries = [planes[bit][blocks] ^ -(queries >> bit & 1) for bit in bits]
        for digit in range(counter_bits):
            addends, carries = carries, []
            for a, b in zip(addends[::2], addends[1::2]):
                counters[digit], carry = _carry_save_add(counters[digit], a, b)
                carries.append(carry)
        lanes = lanes & ~carries[0]
        active_idx = np.flatnonzero(lanes)
        state = (candidates, queries, blocks, lanes, *counters)
        candidates, queries, blocks, lanes, *counters = (
            values[active_idx] for values in state
        )
    return candidates, lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
