"""Represent a batch of texts as a single sequence of bytes or words.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from claimtrail.llm.batches import to_binary_array, flatten_to_bytes
from claimtrail.llm.hashing import span_hashes
from claimtrail.llm.ragged import lengths_to_bounds, concat_ranges


class ByteSymbols:
    """Byte-level view of a batch of texts. Text i covers the symbol range `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_bounds = flatten_to_bytes(texts)
        self.bounds = self.byte_bounds

    @property
    def lengths(self) -> np.ndarray:
        """The number of symbols in each text."""
        return np.diff(self.bounds)

    @property
    def values(self) -> np.ndarray:
        """An unsigned integer per symbol, stable across batches, for use in hashing."""
        return self.data

    def codes(self) -> np.ndarray:
        """Dictionary-encode the symbols as dense zero-based integers. Codes are only valid within this batch."""
        return (
            np.cumsum(np.bincount(self.data, minlength=256) > 0, dtype=np.int32) - 1
        )[self.data]

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol spans to byte offsets in `data`."""
        return starts, ends

    def characters_across(self, split_points: np.ndarray) -> np.ndarray:
        """Return the sorted offsets in `data` of all bytes of the UTF-8 characters that straddle a split point."""
        is_continuation = np.append(self.data & 0xC0 == 0x80, False)
        is_continuation[self.byte_bounds] = False
        starts = ends = split_points[is_continuation[split_points]]
        # A UTF-8 character has at most three continuation bytes.
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        return np.unique(concat_ranges(starts, ends - starts))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each symbol span. Spans must be non-empty."""
        data, (byte_starts, byte_ends) = memoryview(self.data), self.byte_spans(
            starts, ends
        )
        return pa.array(
            [
                data[start:end].tobytes()
                for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
            ],
            pa.binary(),
        )


class WordSymbols(ByteSymbols):
    """Word-level view of a batch of texts. Word i is `data[starts[i]:ends[i]]`."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.in_word > continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    @cached_property
    def values(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def codes(self) -> np.ndarray:
        words = to_binary_array(
            self.data[self.in_word], lengths_to_bounds(self.ends - self.starts)
        )
        return words.dictionary_encode().indices.to_numpy()

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]
