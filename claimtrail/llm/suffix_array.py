"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) and LCP array construction for one shard.

Only *S-type* (rising) suffixes, those smaller than their successors, are sorted directly. L-type suffixes are induced
in one scan over the first-symbol buckets: they come first in their bucket, in the order of their successors.
"""

from __future__ import annotations

import numpy as np

from claimtrail.llm.ragged import (
    lengths_to_bounds,
    group_starts,
    group_start_mask,
    concat_ranges,
)

_KEY_BITS = 63


class SuffixArray:
    """Suffix array of a text over a small zero-based integer alphabet, such as bytes.

    `order` holds the start offsets of the sorted suffixes, empty suffix first. Runtime grows with repeat length.
    """

    def __init__(self, text: np.ndarray) -> None:
        self._text = np.append(text + 1, 0).astype(np.uint16)
        self._bits = max(int(self._text.max()).bit_length(), 1)
        self._width = _KEY_BITS // self._bits
        self._keys = self._leading_symbols()
        is_s_type = self._rising()
        self.order = self._induce(
            self._sort_directly(np.flatnonzero(is_s_type)), is_s_type
        )

    def _leading_symbols(self) -> np.ndarray:
        """Pack the first `_width` symbols of each suffix into an order-preserving integer key."""
        padded = np.append(self._text, np.zeros(self._width, np.int64))
        keys = np.zeros(len(self._text), np.int64)
        for offset in range(self._width):
            keys <<= self._bits
            keys |= padded[offset : offset + len(keys)]
        return keys

    def _rising(self) -> np.ndarray:
        """Return a mask of the S-type suffixes. In a run of equal symbols, all suffixes have the type of the last."""
        run_starts = group_starts(self._text)
        symbols = self._text[run_starts]
        return np.repeat(
            np.append(symbols[:-1] < symbols[1:], True),
            np.diff(run_starts, append=len(self._text)),
        )

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes with an MSD radix sort, reading further symbols only for those that are still tied."""
        suffixes = suffixes[np.argsort(self._keys[suffixes])]
        rows = np.arange(len(suffixes))
        keys = self._keys[suffixes]
        depth = self._width
        while True:
            is_group_start = group_start_mask(keys)
            is_tied = ~(is_group_start & np.roll(is_group_start, -1))
            if not is_tied.any():
                return suffixes
            # Prefix the next symbols with the tie group id, so a single sort refines all groups.
            rows = rows[is_tied]
            group_ids = np.cumsum(is_group_start[is_tied])
            step = (_KEY_BITS - int(group_ids[-1]).bit_length()) // self._bits
            tied_suffixes = suffixes[rows]
            keys = group_ids << (step * self._bits) | self._keys[
                tied_suffixes + depth
            ] >> ((self._width - step) * self._bits)
            order = np.argsort(keys, kind="stable")
            suffixes[rows], keys, depth = (
                tied_suffixes[order],
                keys[order],
                depth + step,
            )

    def _induce(self, sorted_s_type: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
        """Place S-type suffixes at the ends of their buckets, then induce each L-type suffix from its successor."""
        bucket_offsets = lengths_to_bounds(np.bincount(self._text))
        heads = bucket_offsets[:-1].copy()
        s_type_counts = np.bincount(self._text[sorted_s_type], minlength=len(heads))
        s_type_starts = bucket_offsets[1:] - s_type_counts
        order = np.empty(len(self._text), np.int64)
        order[concat_ranges(s_type_starts, s_type_counts)] = sorted_s_type

        def induce_range(start: int, end: int) -> None:
            # The predecessor of the full text wraps around to the empty suffix, which counts as S-type.
            predecessors = order[start:end] - 1
            predecessors = predecessors[~is_s_type[predecessors]]
            symbols = self._text[predecessors]
            counts = np.bincount(symbols, minlength=len(heads))
            order[concat_ranges(heads, counts)] = predecessors[
                np.argsort(symbols, kind="stable")
            ]
            heads[:] += counts

        for symbol, cursor in enumerate(bucket_offsets[:-1]):
            # Runs of the same symbol append to the bucket while it is being scanned.
            while cursor < (head := heads[symbol]):
                induce_range(cursor, head)
                cursor = head
            induce_range(s_type_starts[symbol], bucket_offsets[symbol + 1])
        return order

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length between each suffix in `order` and the previous one.

        If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of their predecessors.
        Only the remaining pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
        """
        prev_suffix = np.empty_like(self.order)
        prev_suffix[self.order] = np.roll(self.order, 1)
        match_ends = np.arange(len(self.order))
        starts = np.flatnonzero(np.roll(self._text, 1) != self._text[prev_suffix - 1])
        pos, prev_pos = starts, prev_suffix[starts]
        place_values = 1 << (self._bits * np.arange(self._width))
        while len(starts):
            diff_bits = self._keys[pos] ^ self._keys[prev_pos]
            match_ends[starts] = (
                pos
                + self._width
                - np.searchsorted(place_values, diff_bits, side="right")
            )
            is_match = diff_bits == 0
            starts = starts[is_match]
            pos = pos[is_match] + self._width
            prev_pos = prev_pos[is_match] + self._width
        return np.maximum.accumulate(match_ends)[self.order] - self.order


def first_occurrences(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the offset of the first occurrence in `text` of the `length`-symbol substring at each of `starts`."""
    suffixes = SuffixArray(text)
    run_starts = np.flatnonzero(suffixes.common_prefixes() < length)
    first_offsets = np.empty_like(suffixes.order)
    first_offsets[suffixes.order] = np.repeat(
        np.minimum.reduceat(suffixes.order, run_starts),
        np.diff(run_starts, append=len(first_offsets)),
    )
    return first_offsets[starts]
