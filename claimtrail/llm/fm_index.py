"""A compressed FM-index (Ferragina and Manzini, 2000) over one shard, with batched pattern search.

The index stores neither the text nor its full suffix array, only the Burrows-Wheeler transform, as a bit-packed
wavelet tree, and the position of every eighth suffix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from claimtrail.llm.ragged import lengths_to_bounds, group_start_mask, concat_ranges


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_bounds(np.bitwise_count(self._words)).astype(np.int32)
        self.nbytes = self._words.nbytes + self._before.nbytes

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6].view(np.int64) >> (positions & 63)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A sequence of non-negative integers, stored as one bit vector per symbol bit.

    With a word-level alphabet, node pointers would take more space than the bits. The wavelet matrix layout
    (Claude et al., 2015) avoids them: each level stores all left children and then all right children, so descending
    takes a single rank query. Levels start at the least significant bit, so symbols are sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for shift in range(max(int(symbols.max()).bit_length(), 1)):
            goes_right = (symbols >> shift & 1).astype(bool)
            self._levels.append(
                (BitVector(goes_right), len(symbols) - np.count_nonzero(goes_right))
            )
            symbols = np.concatenate([symbols[~goes_right], symbols[goes_right]])
        self.nbytes = sum(bits.nbytes for bits, _ in self._levels)

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count of all smaller symbols plus the count of equal ones before each position (LF mapping).

        `symbols` defaults to the symbols stored at `positions`.
        """
        for shift, (bits, left_size) in enumerate(self._levels):
            goes_right = bits[positions] if symbols is None else symbols >> shift & 1
            ones = bits.rank(positions)
            zeros = positions - ones
            positions = zeros + goes_right * (left_size + ones - zeros)
        return positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end with a unique 0 terminator."""
    ranks, prefix_len = text, 1
    while True:
        keys = ranks << 32
        keys[:-prefix_len] |= ranks[prefix_len:]
        order = np.argsort(keys)
        is_new_key = group_start_mask(keys[order])
        if is_new_key.all():
            return order
        ranks = np.empty_like(order)
        prefix_len = 2 * prefix_len
        ranks[order] = np.cumsum(is_new_key)


class Matches(NamedTuple):
    """The match length and suffix array interval `[low, high)` for each pattern."""

    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray


class FMIndex:
    """An FM-index over a sequence of non-negative integers."""

    def __init__(self, text: np.ndarray, sample_every: int = 8) -> None:
        text = np.append(text.astype(np.int64) + 1, 0)
        suffix_array = _build_suffix_array(text)
        is_sampled = suffix_array % sample_every == 0
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled].astype(np.int32)
        self.nbytes = (
            self._transform.nbytes + self._sampled.nbytes + self._samples.nbytes
        )

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, limit: int, times: int = 1
    ) -> Matches:
        """Find the longest span of `query` ending at each of `ends` that occurs at least `times` times in the text.

        Match lengths are capped at `limit`. No symbol in `query` may exceed the largest symbol in the text.
        All backward searches run in lockstep.
        """
        lengths = np.zeros(len(ends), np.int64)
        intervals = np.stack([lengths, lengths + self._rows])
        active = np.arange(len(ends))
        for length in range(1, limit + 1):
            active = active[ends[active] >= length]
            narrowed = self._transform.sorted_rank(
                intervals[:, active], query[ends[active] - length] + 1
            )
            matched = narrowed[1] - narrowed[0] >= times
            active = active[matched]
            intervals[:, active], lengths[active] = narrowed[:, matched], length
        return Matches(lengths, *intervals)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text offset of each suffix array row by following the LF mapping to a sampled suffix."""
        starts = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows] == 1
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return starts


def first_occurrences(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the offset of the first occurrence in `text` of the `length`-symbol span at each of `starts`."""
    index = FMIndex(text)
    # The text is queried against its own index, so every span matches itself and duplicates match at least twice.
    matches = index.matching_statistics(text, starts + length, length, times=2)
    is_duplicate = matches.lengths == length
    low, unique_idx, inverse_idx = np.unique(
        matches.low[is_duplicate], return_index=True, return_inverse=True
    )
    sizes = matches.high[is_duplicate][unique_idx] - low
    first_offsets = starts.copy()
    first_offsets[is_duplicate] = np.minimum.reduceat(
        index.locate(concat_ranges(low, sizes)), lengths_to_bounds(sizes)[:-1]
    )[inverse_idx]
    return first_offsets
