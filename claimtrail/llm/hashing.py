"""Vectorized 64-bit polynomial hashing of array spans, using prefix sums."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np

from claimtrail.llm.ragged import group_starts

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Hash arrays in chunks so that temporaries fit in the CPU cache regardless of text length.
STRIDE = 2**15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that leaves every output bit well mixed."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return `count` consecutive powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    return np.cumprod(np.full(count, GOLDEN_RATIO_64)) * GOLDEN_RATIO_64, np.cumprod(
        np.full(count, inverse)
    )


def _prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the polynomial prefix sums and the inverse powers that make their differences position-independent."""
    powers, inverse_powers = _powers(max(len(values), 2 * STRIDE))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums, inverse_powers


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of `length` consecutive unsigned values. Only the high bits are well mixed."""
    sums, inverse_powers = _prefix_sums(values)
    return (sums[length:] - sums[:-length]) * inverse_powers[: len(sums) - length]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the unsigned values in each non-empty span. `starts` and `ends` must both be non-decreasing."""
    hashes = (ends - starts).astype(np.uint64)
    for start, stop in pairwise([*group_starts(starts // STRIDE), len(starts)]):
        offset = starts[start]
        sums, inverse_powers = _prefix_sums(values[offset : ends[stop - 1]])
        low = starts[start:stop] - offset
        high = ends[start:stop] - offset
        hashes[start:stop] = mix64(
            hashes[start:stop] + (sums[high] - sums[low]) * inverse_powers[low]
        )
    return hashes
