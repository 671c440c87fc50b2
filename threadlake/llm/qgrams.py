"""Approximate search for many passages in a text, using the q-gram lemma and banded alignment.

One edit changes at most q of a passage's q-grams. A passage of m characters that occurs with at
most k edits therefore shares at least m - q + 1 - k q of them with the text, all on k + 1 adjacent
diagonals. Bands of diagonals with fewer hits are pruned without false negatives, and only the rest
are aligned (Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches
over a given length", 2006).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from threadlake.llm.arrays import (
    offsets,
    owners,
    batch_slices,
    concat_ranges,
    find_runs,
)

MATCH_DTYPE = np.dtype(
    [(name, np.int64) for name in ("passage", "edits", "start", "end")]
)

_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_PER_BATCH = 4096
_STARTS_PER_GROUP = 25
_STARTS_PER_SECTION = 16 * _STARTS_PER_GROUP
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class EditBudget:
    """Passage length and edit distance thresholds for matching an item.

    Every sliding window of ``passage_chars`` characters is a passage, so partial matches are found
    too; a shorter item is used whole. Every run of ``passage_words`` words that is shorter than the
    window is also a passage, extended to ``least_chars`` if necessary. Items shorter than
    ``least_chars`` are too generic to search for. A match's edit distance may be up to
    ``error_percent`` of the passage length.
    ``q`` only affects performance: larger is faster, as long as the lemma still prunes candidates.
    """

    passage_chars: int = 100
    least_chars: int = 30
    error_percent: int = 10
    q: int = 7
    passage_words: int = 13

    def __post_init__(self) -> None:
        lengths = np.arange(self.least_chars, self.passage_chars + 1)
        if not len(lengths) or self.q < 1 or self.least_shared(lengths).min() < 1:
            raise ValueError(
                "With these lengths and errors, a match need not share any q-gram"
            )
        if self.passage_words < 1:
            raise ValueError("A passage needs at least one word")

    def edits(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance for a passage of the given length."""
        return length * self.error_percent // 100

    def least_shared(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a passage of this length shares with any match."""
        return length - self.q + 1 - self.q * self.edits(length)


class PassageIndex:
    """An inverted q-gram index over items, given as arrays of positive character codes.

    Adjacent passages share most of their q-grams, so q-grams are indexed once per section of many
    passages. Hits are counted per group of passages before they are counted per passage. A short
    item forms a single section.
    """

    def __init__(self, items: Sequence[np.ndarray], budget: EditBudget) -> None:
        self.budget = budget
        self._characters = np.concatenate([np.empty(0, np.uint32), *items])
        self._most_edits = budget.edits(budget.passage_chars)
        self._strip_bits = self._most_edits.bit_length()

        lengths = np.array([len(item) for item in items], np.int64)
        self.passage_items, self.passage_starts, self._widths = self._passages(items)
        self.passage_counts = np.bincount(self.passage_items, minlength=len(items))
        self._passages_at = offsets(lengths)[self.passage_items] + self.passage_starts

        section_starts, sizes = find_runs(
            self.passage_items, self.passage_starts // _STARTS_PER_SECTION
        )
        self._places = self._passages_at - np.repeat(
            self._passages_at[section_starts], sizes
        )
        self._gram_ends = self._places + self._widths - budget.q + 1
        self._needed = budget.least_shared(self._widths)
        self._place_bits = int(self._gram_ends.max(initial=0)).bit_length()

        group_starts, sizes = find_runs(
            self.passage_items, self.passage_starts // _STARTS_PER_GROUP
        )
        self._first_passages = group_starts
        self._group_sizes = sizes
        self._group_places = self._places[group_starts]
        self._group_ends = np.maximum.reduceat(self._gram_ends, group_starts)
        self._group_needed = np.minimum.reduceat(self._needed, group_starts)

        self._first_groups = np.searchsorted(group_starts, section_starts)
        self._section_sizes = np.diff(self._first_groups, append=len(group_starts))
        self._section_needed = np.minimum.reduceat(self._needed, section_starts)
        gram_counts = np.maximum.reduceat(self._gram_ends, section_starts)
        self._list_grams(self._passages_at[section_starts], gram_counts)

    def search(
        self, text: np.ndarray, bounds: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield arrays of ``MATCH_DTYPE`` records that include the best match of every occurrence.

        Results may contain duplicates. If ``bounds`` splits the text into documents, a match is
        assigned to the one containing its midpoint, and approximate matches may be omitted when
        that document also has an exact match of the passage.
        """
        for passages, diagonals in self._bands(text):
            if bounds is not None:
                exact_matches = self._exact(text, passages, diagonals)
                yield exact_matches
                needs_alignment = ~self._settled(
                    exact_matches, bounds, passages, diagonals
                )
                passages = passages[needs_alignment]
                diagonals = diagonals[needs_alignment]
            for start in range(0, len(passages), _ALIGNMENTS_PER_BATCH):
                batch = slice(start, start + _ALIGNMENTS_PER_BATCH)
                yield self._verify(text, passages[batch], diagonals[batch])

    def _passages(self, items: Sequence[np.ndarray]) -> np.ndarray:
        """Return the passages as three rows (item index, start, width), sorted by those keys."""
        budget = self.budget
        passages = [np.empty((3, 0), np.int64)]
        for item_idx, item in enumerate(items):
            if len(item) < budget.least_chars:
                continue
            window_size = min(len(item), budget.passage_chars)
            window_starts = np.arange(len(item) - window_size + 1)
            word_offsets = np.concatenate(
                [[0], np.flatnonzero(item == ord(" ")) + 1, [len(item) + 1]]
            )
            starts = word_offsets[: -budget.passage_words]
            ends = word_offsets[budget.passage_words :] - 1
            widths = np.maximum(ends - starts, budget.least_chars)
            is_valid = (widths < window_size) & (starts + widths <= len(item))
            starts = np.concatenate([starts[is_valid], window_starts])
            widths = np.concatenate(
                [widths[is_valid], np.full_like(window_starts, window_size)]
            )
            order = np.argsort(starts, kind="stable")
            passages.append(
                [np.full_like(starts, item_idx), starts[order], widths[order]]
            )
        return np.concatenate(passages, axis=1)

    def _bands(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate passages and diagonals, limiting the number of q-gram hits per batch."""
        slots = self._slots(text)
        positions = np.flatnonzero(self._slot_is_used[slots])
        slots = slots[positions]
        starts = self._slot_starts[slots]
        counts = self._slot_starts[slots + 1] - starts
        overlap = self.budget.passage_chars + self._most_edits
        for batch in batch_slices(counts, _HITS_AT_ONCE):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + overlap),
            )
            grams = concat_ranges(starts[batch], counts[batch])
            yield self._candidates(grams, np.repeat(positions[batch], counts[batch]))

    def _list_grams(self, section_offsets: np.ndarray, counts: np.ndarray) -> None:
        """Index the q-grams by hash, storing each one's section and its position within it."""
        self._slot_bits = min(int(counts.sum()).bit_length() + 4, 24)
        slots = self._slots(self._characters)[concat_ranges(section_offsets, counts)]
        order = np.argsort(slots, kind="stable")
        self._gram_sections = owners(counts)[order]
        self._gram_places = concat_ranges(np.zeros_like(counts), counts)[order]
        slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._slot_is_used, self._slot_starts = slot_sizes > 0, offsets(
            slot_sizes
        ).astype(np.int32)

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        """Hash each q-gram. Collisions only inflate counts, so they cause no false negatives."""
        hashes = np.zeros(max(0, len(characters) - self.budget.q + 1), np.uint32)
        for offset in range(self.budget.q):
            hashes += characters[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> (32 - self._slot_bits)).astype(np.intp)

    def _candidates(
        self, grams: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages with enough q-gram hits in a band, and that band's first diagonal.

        Diagonals are partitioned into strips wider than any edit budget. A band is two adjacent
        strips, so bands overlap by half and one of them contains all the q-grams of a match.
        Hits per band are counted by section first, then for the remaining groups and passages.
        Each q-gram of an item counts once per band, even if the text repeats it there.
        """
        positions = self._gram_places[grams]
        origin = at[0] - (1 << self._place_bits)
        strip_count = ((at[-1] - origin) >> self._strip_bits) + 2
        strips = (at - positions - origin) >> self._strip_bits
        band_ids = self._gram_sections[grams] * strip_count + strips
        hits = _deduplicate_sorted(band_ids << self._place_bits | positions)

        starts, hit_counts = find_runs(hits >> self._place_bits)
        band_ids = hits[starts] >> self._place_bits
        hit_counts[:-1] += hit_counts[1:] * (np.diff(band_ids) == 1)
        is_candidate = hit_counts >= self._section_needed[band_ids // strip_count]
        band_ids, starts, hit_counts = (
            band_ids[is_candidate],
            starts[is_candidate],
            hit_counts[is_candidate],
        )
        positions = hits[concat_ranges(starts, hit_counts)] % (1 << self._place_bits)
        band_hits = _deduplicate_sorted(
            np.repeat(band_ids, hit_counts) << self._place_bits | positions
        )

        def count_hits(
            band_ids: np.ndarray, start: np.ndarray, end: np.ndarray
        ) -> np.ndarray:
            base_keys = band_ids << self._place_bits
            return np.searchsorted(band_hits, base_keys + end) - np.searchsorted(
                band_hits, base_keys + start
            )

        sections = band_ids // strip_count
        groups = concat_ranges(
            self._first_groups[sections], self._section_sizes[sections]
        )
        band_ids = np.repeat(band_ids, self._section_sizes[sections])
        hit_counts = count_hits(
            band_ids, self._group_places[groups], self._group_ends[groups]
        )
        is_candidate = hit_counts >= self._group_needed[groups]
        groups, band_ids = groups[is_candidate], band_ids[is_candidate]

        passages = concat_ranges(
            self._first_passages[groups], self._group_sizes[groups]
        )
        band_ids = np.repeat(band_ids, self._group_sizes[groups])
        hit_counts = count_hits(
            band_ids, self._places[passages], self._gram_ends[passages]
        )
        is_candidate = hit_counts >= self._needed[passages]
        return passages[is_candidate], origin + (
            (band_ids[is_candidate] % strip_count) << self._strip_bits
        )

    def _exact(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Find the exact matches of each candidate in the first strip of its band."""
        results, widths = [], self._widths[passages]
        pattern_starts = self._passages_at[passages]
        band_starts = diagonals + self._places[passages]
        for lane in range(1 << self._strip_bits):
            starts = band_starts + lane
            idx = np.flatnonzero((starts >= 0) & (starts + widths <= len(text)))
            for offset in (np.zeros_like(widths), widths // 2, widths - 1):
                idx = idx[
                    text[(starts + offset)[idx]]
                    == self._characters[(pattern_starts + offset)[idx]]
                ]
            for batch in batch_slices(widths[idx], _HITS_AT_ONCE):
                batch_idx, sizes = idx[batch], widths[idx[batch]]
                patterns = self._characters[
                    concat_ranges(pattern_starts[batch_idx], sizes)
                ]
                is_equal = text[concat_ranges(starts[batch_idx], sizes)] == patterns
                batch_idx = batch_idx[
                    np.logical_and.reduceat(is_equal, offsets(sizes)[:-1])
                ]
                matches = np.zeros(len(batch_idx), MATCH_DTYPE)
                matches["passage"], matches["start"] = (
                    passages[batch_idx],
                    starts[batch_idx],
                )
                matches["end"] = starts[batch_idx] + widths[batch_idx]
                results.append(matches)
        return np.concatenate([np.empty(0, MATCH_DTYPE), *results])

    def _settled(
        self,
        exact_matches: np.ndarray,
        bounds: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Flag candidates that can only match in a document where their passage matches exactly."""

        def make_keys(passages: np.ndarray, midpoints: np.ndarray) -> np.ndarray:
            return (
                np.searchsorted(bounds, midpoints, "right") * len(self._widths)
                + passages
            )

        midpoints = diagonals + self._places[passages] + self._widths[passages] // 2
        min_keys = make_keys(passages, midpoints - self._most_edits)
        max_keys = make_keys(
            passages, midpoints + (1 << self._strip_bits) + self._most_edits
        )
        exact_keys = make_keys(
            exact_matches["passage"],
            (exact_matches["start"] + exact_matches["end"]) // 2,
        )
        return (min_keys == max_keys) & np.isin(min_keys, exact_keys)

    def _verify(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Align each candidate around its band's first strip, and keep those within the budget."""
        widths = self._widths[passages]
        n_lanes = (1 << self._strip_bits) + 2 * self._most_edits
        char_offsets = np.arange(widths.max() + n_lanes)[:, None]
        patterns = self._characters.take(
            self._passages_at[passages] + char_offsets, mode="clip"
        )
        window_starts = diagonals + self._places[passages] - self._most_edits
        positions = window_starts + char_offsets
        windows = text.take(positions, mode="clip") * (
            (positions >= 0) & (positions < len(text))
        )

        max_edits = self.budget.edits(widths)
        match_idx, edits, start_lanes, end_lanes = banded_alignments(
            patterns, widths, max_edits, windows
        )
        matches = np.empty(len(match_idx), MATCH_DTYPE)
        matches["passage"], matches["edits"] = passages[match_idx], edits
        matches["start"] = window_starts[match_idx] + start_lanes
        matches["end"] = window_starts[match_idx] + widths[match_idx] + end_lanes
        return matches


def banded_alignments(
    patterns: np.ndarray, widths: np.ndarray, max_edits: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Align the first ``widths`` characters of each column with any substring of its window.

    The band has one lane (diagonal) for each row of ``windows`` beyond the widest pattern: after
    ``i`` characters, lane ``l`` is at window position ``i + l``. A column is pruned once all its
    lanes exceed ``max_edits``. Return four rows: column, edit distance, start lane and end lane.
    """
    n_lanes = len(windows) - widths.max().item()
    # Pack each cost as edits * n_lanes + start lane, so a single minimum tracks both.
    costs = np.repeat(np.arange(n_lanes, dtype=np.int32)[:, None], len(widths), axis=1)
    columns, results = np.arange(len(widths)), []
    for i in range(widths.max()):
        deletion_costs = costs[1:] + n_lanes
        mismatches = windows[i : i + n_lanes, columns] != patterns[i, columns]
        costs += mismatches * np.int32(n_lanes)
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for n_inserts in (
            1 << bit for bit in range(max_edits.max().item().bit_length())
        ):
            np.minimum(
                costs[n_inserts:],
                costs[:-n_inserts] + n_inserts * n_lanes,
                out=costs[n_inserts:],
            )

        within_budget = costs < (max_edits[columns] + 1) * n_lanes
        is_complete = widths[columns] == i + 1
        end_lanes, match_idx = np.nonzero(within_budget & is_complete)
        results.append(
            [
                columns[match_idx],
                *np.divmod(costs[end_lanes, match_idx], n_lanes),
                end_lanes,
            ]
        )
        is_active = within_budget.any(axis=0) & ~is_complete
        columns = columns[is_active]
        costs = costs[:, is_active]
    return np.concatenate(results, axis=1)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_runs(values)[0]]
