"""Vectorized byte-pair encoding (BPE) merges over a batch of sequences stored as one ragged array.

Each iteration finds every sequence's lowest-ranked pair and merges all its occurrences, left to right. A sequence
with no mergeable pair is removed from the array, and its remaining symbols are its tokens.

A sequence can be a megabyte without whitespace, which would need one iteration per rank in the vocabulary. However,
only merges within the maximum token length of a pair can consume one of its symbols. Longer sequences therefore merge
every pair that has the lowest rank within that distance in the same iteration, which produces identical tokens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from claimtrail.llm.ragged import (
    group_starts,
    group_start_mask,
    parent_indices,
    concat_ranges,
)

_NO_PAIR = np.iinfo(np.int32).max


def byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: Latin-1 if visible, otherwise a code point from U+0100 onwards."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class MergeTable:
    """Lookup table for the BPE `merges` of a byte-level `vocabulary`, given in rank order."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        alphabet = byte_level_alphabet()
        if not vocabulary.keys() >= set(alphabet):
            raise ValueError("the vocabulary must have a token for every byte")
        ids = [
            [vocabulary[token] for token in (left, right, left + right)]
            for left, right in merges
        ]
        left, right, self._merged = np.array(ids, np.int32).reshape(-1, 3).T.copy()
        self._byte_symbols = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._pairs = pd.Index(_pair_keys(left, right))
        self._reach = max(map(len, vocabulary))

        ranks = np.arange(len(ids))
        creation_rank = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_rank, self._merged, ranks)
        if (
            not self._pairs.is_unique
            or (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any()
        ):
            raise ValueError(
                "each merge must be listed once, and after all merges that make its parts"
            )

    def count_symbols(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's token count after merging. `data` concatenates byte sequences of these `lengths`."""
        counts = np.zeros(len(lengths), np.int64)
        symbols, seq_ids = self._byte_symbols[data], parent_indices(lengths).astype(
            np.int32
        )
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, seq_ids)
        while len(symbols):
            seq_starts = group_starts(seq_ids)
            sizes = np.diff(seq_starts, append=len(symbols))
            finished = np.minimum.reduceat(ranks, seq_starts) == _NO_PAIR
            counts[seq_ids[seq_starts[finished]]] = sizes[finished]

            merge_idx = self._lowest_pairs(ranks, seq_ids)
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            keep_mask, is_merged = np.repeat(~finished, sizes), np.zeros(
                len(symbols), bool
            )
            keep_mask[merge_idx + 1], is_merged[merge_idx] = False, True
            keep_idx = np.flatnonzero(keep_mask)
            symbols, seq_ids, ranks, is_merged = (
                array[keep_idx] for array in (symbols, seq_ids, ranks, is_merged)
            )

            changed_idx = np.flatnonzero(is_merged | np.roll(is_merged, -1))
            ranks[changed_idx] = self._ranks_at(changed_idx, symbols, seq_ids)
        return counts

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, seq_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or `_NO_PAIR` if it has none."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            _pair_keys(symbols[positions], symbols[next_positions])
        )
        is_pair = (
            (ranks >= 0)
            & (next_positions > positions)
            & (seq_ids[next_positions] == seq_ids[positions])
        )
        return np.where(is_pair, ranks, _NO_PAIR).astype(np.int32)

    def _lowest_pairs(self, ranks: np.ndarray, seq_ids: np.ndarray) -> np.ndarray:
        """Return the start positions of the pairs to merge in this iteration."""
        is_block_start = group_start_mask(seq_ids)
        is_block_start[:: self._reach] = True
        block_starts = np.flatnonzero(is_block_start)
        block_min = np.minimum.reduceat(ranks, block_starts)
        local_min = block_min.copy()
        continuation_idx = np.flatnonzero(~group_start_mask(seq_ids[block_starts]))
        local_min[continuation_idx] = np.minimum(
            local_min[continuation_idx], block_min[continuation_idx - 1]
        )
        local_min[continuation_idx - 1] = np.minimum(
            local_min[continuation_idx - 1], block_min[continuation_idx]
        )
        positions = np.flatnonzero(
            (ranks == np.repeat(local_min, np.diff(block_starts, append=len(ranks))))
            & (ranks < _NO_PAIR)
        )

        # Pairs overlap in a run of identical symbols, so merge every other pair, counting from the run's true start.
        run_offsets = group_starts(positions - np.arange(len(positions)))
        run_starts = positions[run_offsets]
        run_lengths = np.diff(run_offsets, append=len(positions))
        is_true_start = (run_starts == 0) | (ranks[run_starts - 1] != ranks[run_starts])
        return positions[
            np.repeat(is_true_start, run_lengths)
            & (concat_ranges(0, run_lengths) % 2 == 0)
        ]
