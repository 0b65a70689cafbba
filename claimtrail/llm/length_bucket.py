"""Exact top-k inner product search over vectors bucketed by norm (Teflioudi, Gemulla, Mykytiuk, 2015).

Each query has a *minimum score*, a known lower bound for its results. Dividing it by the query norm and the bucket's
largest norm gives a *local threshold* on cosine similarity. Above 1, the bucket is pruned. Near 1, each coordinate of
a match lies in a narrow range, so candidates come from sorted coordinate lists. Otherwise, or if too many vectors fall
in that range (e.g. duplicates), candidates are filtered by norm. They are then verified by exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np

from claimtrail.llm.ragged import group_starts, parent_indices, concat_ranges
from claimtrail.llm.vectors import l2_normalize

# Relax every bound by this tolerance so that rounding errors never prune a tie.
SCORE_TOLERANCE = 1e-6

_FOCUS_COORDINATES = 5
_QUERIES_PER_STEP = 128
_EXTRA_CANDIDATES = 32
_VALUES_PER_STEP = 2**21

SearchHits = tuple[np.ndarray, np.ndarray, np.ndarray]


class LengthBucket:
    """A bucket of vectors sorted by id. A coordinate range is used only if it covers at most `range_share` of them."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, range_share: float = 0.1
    ) -> None:
        order = np.argsort(ids)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.range_share = range_share
        self.lengths = np.linalg.norm(self.vectors, axis=1)

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        coordinates_from: float,
    ) -> SearchHits:
        """Return query ids, vector ids and scores for each query's top `k` matches that meet its minimum score.

        Self-matches are excluded.
        """
        query_norms = np.linalg.norm(queries, axis=1)
        max_norm = self.lengths.max()
        min_scores = min_scores - np.abs(min_scores) * SCORE_TOLERANCE
        # A non-positive minimum score allows no pruning by norm, so use a local threshold of 0.
        min_norms = np.divide(
            min_scores,
            query_norms,
            out=np.zeros(len(ids)),
            where=(min_scores > 0) & (query_norms > 0),
        )
        min_cosines = (
            min_norms / max_norm if max_norm > 0 else np.where(min_norms > 0, np.inf, 0)
        )
        use_coords = (min_cosines >= coordinates_from) & (min_cosines <= 1)
        if use_coords.any():
            *_, sizes = self._coordinate_ranges(
                queries[use_coords], min_cosines[use_coords]
            )
            use_coords[np.flatnonzero(use_coords)] = sizes <= self.range_share * len(
                self.ids
            )

        hits = [(ids[:0], ids[:0], queries[:0, 0])]
        for query_mask in (use_coords, ~use_coords & (min_cosines <= 1)):
            query_order = np.flatnonzero(query_mask)[
                np.argsort(min_cosines[query_mask])
            ]
            for start in range(0, len(query_order), _QUERIES_PER_STEP):
                batch = query_order[start : start + _QUERIES_PER_STEP]
                if query_mask is use_coords:
                    query_idx, vector_idx, scores = self._by_coordinates(
                        queries[batch], min_cosines[batch]
                    )
                else:
                    query_idx, vector_idx, scores = self._by_length(
                        queries[batch], min_norms[batch].min(), min_scores[batch], k
                    )
                is_hit = (scores >= min_scores[batch][query_idx]) & (
                    ids[batch][query_idx] != self.ids[vector_idx]
                )
                hits.append(
                    _best(
                        ids[batch][query_idx[is_hit]],
                        self.ids[vector_idx[is_hit]],
                        scores[is_hit],
                        k,
                    )
                )
        return tuple(map(np.concatenate, zip(*hits)))

    def _by_length(
        self, queries: np.ndarray, min_norm: float, min_scores: np.ndarray, k: int
    ) -> SearchHits:
        """Score the vectors whose norm is at least `min_norm`, allowing one extra hit for a possible self-match."""
        candidates = np.flatnonzero(self.lengths >= min_norm)
        scores = queries @ self.vectors[candidates].T
        is_hit = scores >= min_scores[:, None]
        needs_pruning = np.count_nonzero(is_hit, axis=1) > k + _EXTRA_CANDIDATES
        if needs_pruning.any():
            is_hit[needs_pruning] = _top_scores_mask(scores[needs_pruning], k + 1)
        query_idx, candidate_idx = np.unravel_index(
            np.flatnonzero(is_hit), is_hit.shape
        )
        return query_idx, candidates[candidate_idx], scores[query_idx, candidate_idx]

    @cached_property
    def _coordinate_lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unit vectors, and their sort order and sorted values for each coordinate.

        Values of coordinate c are offset by 4c so that all lists form a single sorted array.
        """
        unit_vectors = l2_normalize(self.vectors).astype(np.float64)
        order = np.argsort(unit_vectors.T, axis=1)
        values = (
            np.take_along_axis(unit_vectors.T, order, axis=1)
            + 4 * np.arange(unit_vectors.shape[1])[:, None]
        )
        return unit_vectors, order.ravel(), values.ravel()

    def _coordinate_ranges(
        self, queries: np.ndarray, min_cosines: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's largest coordinates, their feasible bounds, and the first range's start and size."""
        _, _, values = self._coordinate_lists
        unit_queries = l2_normalize(queries).astype(np.float64)
        focus_dims = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
        # Triangle inequality: the angles of a query and a match to an axis differ by at most the angle between them.
        angles = np.arccos(
            np.take_along_axis(unit_queries, focus_dims, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(min_cosines.astype(np.float64))[:, None]
        low = np.cos(np.minimum(angles + max_angles, np.pi)) - SCORE_TOLERANCE
        high = np.cos(np.maximum(angles - max_angles, 0)) + SCORE_TOLERANCE
        starts, ends = (
            np.searchsorted(values, bound[:, 0] + 4 * focus_dims[:, 0])
            for bound in (low, high)
        )
        return focus_dims, low, high, starts, ends - starts

    def _by_coordinates(
        self, queries: np.ndarray, min_cosines: np.ndarray
    ) -> SearchHits:
        """Score the vectors that lie within the feasible bounds on each query's largest coordinates."""
        unit_vectors, sorted_idx, _ = self._coordinate_lists
        focus_dims, low, high, starts, sizes = self._coordinate_ranges(
            queries, min_cosines
        )
        query_idx, vector_idx = (
            parent_indices(sizes),
            sorted_idx[concat_ranges(starts, sizes)],
        )
        for i in range(1, focus_dims.shape[1]):
            values = unit_vectors[vector_idx, focus_dims[query_idx, i]]
            in_range = (values >= low[query_idx, i]) & (values <= high[query_idx, i])
            query_idx, vector_idx = query_idx[in_range], vector_idx[in_range]
        batches = np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * unit_vectors.shape[1] // _VALUES_PER_STEP + 1,
        )
        scores = [
            np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self.vectors[vector_idx[batch]]
            )
            for batch in batches
        ]
        return query_idx, vector_idx, np.concatenate(scores)


def build_length_buckets(
    ids: np.ndarray, vectors: np.ndarray, size: int
) -> Iterator[LengthBucket]:
    """Yield buckets of up to `size` vectors in descending order of norm."""
    order = np.argsort(-np.linalg.norm(vectors, axis=1))
    for start in range(0, len(order), size):
        indices = order[start : start + size]
        yield LengthBucket(ids[indices], vectors[indices])


def search_buckets(
    buckets: Iterable[LengthBucket],
    ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
    coordinates_from: float,
) -> SearchHits:
    """Run `LengthBucket.search` across buckets, raising each query's minimum score to its k-th best so far."""
    top_hits = (ids[:0], ids[:0], queries[:0, 0])
    min_scores = min_scores.copy()
    id_order = np.argsort(ids)
    for bucket in buckets:
        top_hits = _best(
            *map(
                np.concatenate,
                zip(
                    top_hits,
                    bucket.search(ids, queries, min_scores, k, coordinates_from),
                ),
            ),
            k,
        )
        query_ids, _, scores = top_hits
        is_kth = _ranks(query_ids) == k - 1
        np.maximum.at(
            min_scores,
            id_order[np.searchsorted(ids, query_ids[is_kth], sorter=id_order)],
            scores[is_kth],
        )
    return top_hits


def _top_scores_mask(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a mask covering each row's top `count` scores, with fewer than `2 * count` set. Leftmost ties win."""
    cutoffs = np.partition(scores, -count, axis=1)[:, [-count]]
    tied = scores == cutoffs
    return (scores > cutoffs) | tied & (
        np.cumsum(tied, axis=1, dtype=np.int32) <= count
    )


def _ranks(query_ids: np.ndarray) -> np.ndarray:
    return concat_ranges(0, np.diff(group_starts(query_ids), append=len(query_ids)))


def _best(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> SearchHits:
    order = np.lexsort((ids, -scores, query_ids))
    top_idx = order[_ranks(query_ids[order]) < k]
    return query_ids[top_idx], ids[top_idx], scores[top_idx]
