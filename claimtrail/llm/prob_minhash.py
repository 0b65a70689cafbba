"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures (Ertl, 2020).

Probability Jaccard similarity (Moulton and Jiang, 2018) compares weighted sets. A shingle that occurs n times has
weight 1 + ln n: with raw counts, one heavily repeated phrase would make unrelated texts look like duplicates.
For texts with no repeated shingles, it reduces to ordinary Jaccard similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimtrail.llm.batches import SLICE_ROWS, slice_text_batches
from claimtrail.llm.hashing import GOLDEN_RATIO_64, mix64, span_hashes
from claimtrail.llm.ragged import (
    lengths_to_bounds,
    group_starts,
    parent_indices,
    concat_ranges,
)
from claimtrail.llm.symbols import WordSymbols

# Reserve the high bits for the text index, so a single sort groups by both text and shingle hash.
_SHINGLE_BITS = 64 - SLICE_ROWS.bit_length()
_REGISTER_BITS = 20


class ShingleBags(NamedTuple):
    """Ragged arrays of each text's sorted, distinct `shingles` and their `weights`, delimited by `bounds`."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> slice:
        """Return the slice that selects one text's shingles and weights."""
        return slice(self.bounds[text_idx], self.bounds[text_idx + 1])


def build_shingle_bags(texts: pa.Array, size: int) -> ShingleBags:
    """Build weighted `size`-word shingles for each text. A shorter text yields one shingle, or none if it is blank."""
    chunks = []
    for batch in slice_text_batches([pa.record_batch({"text": texts})]):
        words = WordSymbols(batch["text"])
        counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
        text_idx = parent_indices(counts)
        starts = concat_ranges(words.bounds[:-1], counts)
        hashes = span_hashes(
            words.values, starts, np.minimum(starts + size, words.bounds[text_idx + 1])
        )
        keys = np.sort(
            text_idx.view(np.uint64) << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS)
        )
        run_starts = group_starts(keys)
        weights = 1 + np.log(np.diff(run_starts, append=len(keys)))
        distinct_counts = np.bincount(text_idx[run_starts], None, len(counts))
        chunks.append(
            (keys[run_starts] & (2**_SHINGLE_BITS - 1), weights, distinct_counts)
        )
    shingles, weights, distinct_counts = map(np.concatenate, zip(*chunks))
    return ShingleBags(shingles, weights, lengths_to_bounds(distinct_counts))


def minhash_signatures(bags: ShingleBags, num_registers: int) -> np.ndarray:
    """Compute one signature per text. Two signatures match in a register with probability equal to their similarity.

    Each shingle seeds a Poisson process with its weight as the rate, and each point is assigned to a random register.
    A register stores the shingle with the earliest arrival time. A process stops once it passes the arrival times in
    all of its text's registers, so most shingles in a long text draw only one point.
    """
    num_texts = len(bags.bounds) - 1
    min_arrivals = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_idx = parent_indices(np.diff(bags.bounds))
    shingles = bags.shingles
    weights = bags.weights
    last_arrivals = np.zeros(len(shingles))
    num_drawn = 0
    while len(shingles):
        # Short texts need hundreds of points per shingle, so draw them in increasingly large batches.
        batch_size = max(num_drawn // 2, 1)
        bits = mix64(
            shingles
            + GOLDEN_RATIO_64
            * np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
        )
        uniform = ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (
            64 - _REGISTER_BITS
        )
        arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0) / weights
        register_idx = text_idx * num_registers + (
            (bits.view(np.int64) & (2**_REGISTER_BITS - 1)) * num_registers
            >> _REGISTER_BITS
        )
        np.minimum.at(min_arrivals, register_idx.ravel(), arrivals.ravel())
        min_idx = np.flatnonzero(arrivals == min_arrivals[register_idx])
        signatures[register_idx.ravel()[min_idx]] = shingles[min_idx % len(shingles)]
        active = np.flatnonzero(
            arrivals[-1]
            < min_arrivals.reshape(num_texts, num_registers).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        shingles = shingles[active]
        weights = weights[active]
        last_arrivals = arrivals[-1][active]
        num_drawn += batch_size
    return signatures.reshape(num_texts, num_registers)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to a signed 64-bit LSH bucket key."""
    salted = mix64(
        signatures + GOLDEN_RATIO_64 * np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def probability_jaccard(bags: ShingleBags, a: int, b: int) -> float:
    """Compute the exact probability Jaccard similarity of the texts at indices `a` and `b`."""
    shingles_a = bags.shingles[bags.of(a)]
    shingles_b = bags.shingles[bags.of(b)]
    weights_a = bags.weights[bags.of(a)]
    weights_b = bags.weights[bags.of(b)]
    _, shared_idx_a, shared_idx_b = np.intersect1d(
        shingles_a, shingles_b, assume_unique=True, return_indices=True
    )
    # Each shared shingle i adds 1 / sum_j max(x_j / x_i, y_j / y_i). Sorting by x / y reduces this to two prefix sums.
    order = np.argsort(weights_a[shared_idx_a] / weights_b[shared_idx_b])
    x = weights_a[shared_idx_a[order]]
    y = weights_b[shared_idx_b[order]]
    x_suffix_sum = weights_a.sum() - np.cumsum(x)
    y_prefix_sum = weights_b.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))
