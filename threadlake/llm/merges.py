"""Vectorized BPE merges for a batch of words, applied iteratively to a flat symbol array."""

from __future__ import annotations

import numpy as np

from threadlake.llm.arrays import owners, find_runs

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of BPE merges, built from (left, right, result) rows in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self._results = merges.astype(np.int32).reshape(-1, 3).T
        ranks = np.arange(len(left), dtype=np.int32)
        rank_by_token = np.full(merges.max(initial=0) + 1, -1)
        rank_by_token[self._results] = ranks
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError("A merge must rank after the merges that make its parts")
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_MERGE))

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of concatenated words and return the tokens and token count per word.

        Each iteration merges all occurrences of every word's lowest-ranked pair, left to right.
        Only pairs adjacent to a merge are looked up again, and finished words are removed from the
        working array.
        """
        symbols = symbols.astype(np.int32)
        word_ids = owners(lengths).astype(np.int32)
        ranks = self._rank_at(symbols, word_ids, np.arange(len(symbols)))
        finished = [(word_ids[:0], symbols[:0])]
        while len(symbols):
            starts, sizes = find_runs(word_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            finished.append((word_ids[~is_active], symbols[~is_active]))

            merge_idx = _drop_overlaps(np.flatnonzero(is_active & (ranks == min_ranks)))
            symbols[merge_idx] = self._results[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._rank_at(symbols, word_ids, stale_idx)

        word_ids, tokens = map(np.concatenate, zip(*finished))
        return tokens[np.argsort(word_ids, kind="stable")], np.bincount(
            word_ids, minlength=len(lengths)
        )

    def _rank_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position using binary search."""
        next_idx = np.minimum(at + 1, len(symbols) - 1)
        keys = _pair_keys(symbols[at], symbols[next_idx])
        key_idx = np.searchsorted(self._keys, keys)
        mergeable = (
            (self._keys[key_idx] == keys)
            & (word_ids[at] == word_ids[next_idx])
            & (at < next_idx)
        )
        return np.where(mergeable, self._ranks[key_idx], _NO_MERGE)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlaps(at: np.ndarray) -> np.ndarray:
    """Keep every other position of each consecutive run (as in "aaaa"), starting with the first."""
    run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
    return at[(at - run_start) % 2 == 0]
