"""Helpers for ragged arrays stored as one flat NumPy array, where list i is the slice `bounds[i]:bounds[i + 1]`."""

from __future__ import annotations

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(group_start_mask(*keys))


def true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list index and list-relative start and end of each maximal run of true values within a list."""
    boundaries = np.union1d(group_starts(mask), bounds)
    is_true_run = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_true_run]
    ends = boundaries[1:][is_true_run]
    list_idx = np.searchsorted(bounds, starts, side="right") - 1
    return list_idx, starts - bounds[list_idx], ends - bounds[list_idx]


def merge_intervals(
    list_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals within each list. Starts and ends are offsets into the flat array."""
    order = np.argsort(starts, kind="stable")
    list_idx = list_idx[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = group_start_mask(list_idx)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return list_idx[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given undirected edges (`src`, `dst`)."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent
