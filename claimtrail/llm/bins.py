"""Bin packing within one partition: best-fit decreasing, and a lower bound for measuring packing quality."""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np

_STAIR_COUNTS = range(1, 13)
_THRESHOLDS = 128


def _pop_allowed_bin(bins: list[int], excluded: set[int]) -> int | None:
    """Remove and return the last bin that is not in `excluded`, or return None if there is none."""
    return next(
        (
            bins.pop(index)
            for index in reversed(range(len(bins)))
            if bins[index] not in excluded
        ),
        None,
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int, conflict_keys: np.ndarray | None = None
) -> np.ndarray:
    """Return each item's zero-based bin id. Items are placed longest first, each in the fullest bin it fits in.

    If `conflict_keys` is given, items with the same key never share a bin.
    """
    order = np.argsort(-lengths, kind="stable")
    conflict_keys = order if conflict_keys is None else conflict_keys[order]
    bins_by_key = defaultdict(set)
    bins_by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r of `space_mask` is set if some bin has a remaining capacity of exactly r.
    space_mask, num_bins, assignments = 0, 0, []
    for length, key in zip(lengths[order].tolist(), conflict_keys.tolist()):
        fit_mask, bin_id = space_mask >> length, None
        while fit_mask and bin_id is None:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = _pop_allowed_bin(bins_by_space[free_space], bins_by_key[key])
            fit_mask = fit_mask & fit_mask - 1
        if bin_id is None:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        elif not bins_by_space[free_space]:
            space_mask ^= 1 << free_space
        bins_by_key[key].add(bin_id)
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


@lru_cache(maxsize=2)
def dual_feasible_functions(capacity: int) -> np.ndarray:
    """Tabulate dual feasible functions, one per row: mappings of item length under which a feasible bin stays feasible.

    These are the two families of Fekete and Schepers (2001) and their compositions, scaled to integers. The first
    maps lengths below a threshold to zero and those above `capacity - threshold` to the full capacity. The second is
    a step function that rounds lengths down.
    """
    lengths = np.arange(capacity + 1, dtype=np.int32)
    thresholds = np.unique(
        np.linspace(0, (capacity + 1) // 2, _THRESHOLDS + 1).astype(np.int32)
    )[:, None]
    thresholded = np.where(
        lengths > capacity - thresholds,
        capacity,
        np.where(lengths < thresholds, 0, lengths),
    )
    functions = [thresholded]
    for num_steps in _STAIR_COUNTS:
        step, remainder = np.divmod(lengths * (num_steps + 1), capacity)
        functions.append(
            np.where(remainder == 0, step * num_steps, step * (num_steps + 1))[
                thresholded
            ]
        )
    return np.concatenate(functions)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack these items."""
    functions = dual_feasible_functions(capacity)
    totals = np.einsum(
        "fl,l->f", functions, np.bincount(lengths, minlength=capacity + 1)
    )
    return int(np.max(-(-totals // functions[:, capacity])))
