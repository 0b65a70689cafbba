"""Split texts into passages so that identical windows, at any position, fall in passages with the same key.

A window's *anchor* is its minimizer: the n-gram of a fixed, shorter length with the smallest hash (winnowing:
Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's own symbols, and adjacent windows usually
share it. A *passage* is a run of windows with the same anchor. Passages overlap, but each window belongs to only one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from claimtrail.llm.hashing import STRIDE, ngram_hashes
from claimtrail.llm.ragged import group_starts, group_start_mask
from claimtrail.llm.symbols import ByteSymbols


class Passages(NamedTuple):
    """Per-passage arrays: text index, span in the batch's symbols, anchor hash, and whether the anchor repeats."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _anchor_runs(values: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return a (3, n) array with the first window, anchor position and anchor hash of each run of windows."""
    runs = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(values) - window + 1, STRIDE):
        hashes = ngram_hashes(
            values[offset : offset + STRIDE + window - 1], anchor
        ).view(np.int64)
        # Pack the position into the low bits, so the minimum also gives the argmin and ties resolve to the leftmost.
        position_mask = (1 << (STRIDE + window).bit_length()) - 1
        minima = _sliding_minimum(
            hashes & ~position_mask | np.arange(len(hashes)), window - anchor + 1
        )
        starts = group_starts(minima)
        positions = minima[starts] & position_mask
        runs.append(np.stack([starts + offset, positions + offset, hashes[positions]]))
    all_runs = np.concatenate(runs, axis=1)
    return all_runs[:, group_start_mask(all_runs[1])]


def split_passages(texts: ByteSymbols, window: int, anchor: int) -> Passages:
    """Split `texts` into passages for the given window and anchor lengths. Each is at most three windows long."""
    starts, positions, anchors = _anchor_runs(texts.values, window, anchor)
    text_ids = np.searchsorted(texts.bounds, positions, side="right") - 1
    # Exclude windows that cross a text boundary.
    stops = np.minimum(
        np.append(starts, texts.bounds[-1])[1:], texts.bounds[text_ids + 1] - window + 1
    )
    starts = np.maximum(starts, texts.bounds[text_ids])
    text_ids, starts, stops, anchors = (
        column[starts < stops] for column in (text_ids, starts, stops, anchors)
    )

    # In periodic text the same anchor repeats every few symbols. Merge these runs, up to a maximum length.
    is_first = group_start_mask(
        text_ids, anchors, (starts - texts.bounds[text_ids]) // window
    )
    is_last = np.roll(is_first, -1)
    return Passages(
        text_ids[is_first],
        starts[is_first],
        stops[is_last] + window - 1,
        anchors[is_first],
        ~is_last[is_first],
    )
