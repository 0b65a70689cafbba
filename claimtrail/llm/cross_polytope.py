"""Multiprobe cross-polytope LSH with fast rotations (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

A unit vector is rotated and hashed to the nearest signed axis. Three layers of random sign flips and Hadamard
transforms approximate a random rotation. Each table's key combines several hashes. The next closest buckets are
also probed, which finds more neighbours than adding tables would.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from claimtrail.llm.hashing import GOLDEN_RATIO_64, mix64
from claimtrail.llm.vectors import l2_normalize

_LAYERS = 3
# Shorter vectors are padded because the Hadamard layers produce only a few distinct rotations in low dimensions.
MIN_WIDTH = 64
# Maximum and minimum number of random pairs for estimating recall, and the component budget that sets the count.
_MOST_TRIALS = 2000
_FEWEST_TRIALS = 16
_TRIAL_VALUES = 2**21


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. Column length must be a power of two."""
    width, count = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(-1, 2, count << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, count) / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index over vectors padded to `width`: `tables` tables, `hashes` hashes per key, `probes` probes per table."""

    width: int
    hashes: int
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        dimension: int,
        cosine: float,
        recall: float,
        bucket_size: int,
        probes: int,
        seed: int = 0,
    ) -> CrossPolytopeIndex:
        """Create an index for `n_vectors` vectors with an average bucket size of at most `bucket_size`.

        Uses enough tables to reach `recall` for pairs with similarity exactly `cosine`; recall is higher for closer
        pairs. The per-table collision probability does not depend on the data, so it is estimated from random pairs.
        """
        width = max(1 << (dimension - 1).bit_length(), MIN_WIDTH)
        hashes = max(math.ceil(math.log(max(n_vectors, 1) / bucket_size, 2 * width)), 1)
        index = cls(width, hashes, 1, min(probes, width), seed)
        trials = min(_MOST_TRIALS, max(_TRIAL_VALUES // width, _FEWEST_TRIALS))
        anchors, noise = np.random.default_rng(seed).standard_normal((2, trials, width))
        anchors = l2_normalize(anchors)
        orthogonal = l2_normalize(
            noise - anchors * np.sum(noise * anchors, axis=1, keepdims=True)
        )
        a = index.keys(anchors)[:, 0]
        b = index.keys(cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal)[:, 0]
        miss_rate = 1 - np.mean(((a == b[:, :1]) | (b == a[:, :1])).any(axis=1))
        miss_rate = np.clip(miss_rate, 1 / trials, 1 - 1 / trials)
        return replace(index, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return 32-bit bucket keys per vector and table: the primary bucket first, then the next most likely."""
        shape = (self.tables, self.hashes, _LAYERS, self.width, 1)
        signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], shape)
        columns = np.ascontiguousarray(unit_vectors.T)
        return np.stack(
            [self._probe(columns, table_signs) for table_signs in signs], axis=1
        )

    def _probe(self, columns: np.ndarray, table_signs: np.ndarray) -> np.ndarray:
        n_vectors = columns.shape[1]
        keys = np.zeros((n_vectors, 1), np.uint64)
        costs = np.zeros((n_vectors, 1))
        for hash_signs in table_signs:
            rotated = columns
            for signs in hash_signs:
                rotated = hadamard_transform(rotated * signs)
            axes = np.argsort(-np.abs(rotated.T), axis=1, kind="stable")[
                :, : self.probes
            ]
            top_coords = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = (2 * axes + (top_coords < 0)).astype(np.uint64)
            # A probe's cost is the sum of squared gaps to the largest absolute coordinate. Keep the lowest-cost probes.
            squared_gaps = (np.abs(top_coords[:, :1]) - np.abs(top_coords)) ** 2
            keys = mix64(
                keys[:, :, None] + GOLDEN_RATIO_64 + vertices[:, None, :]
            ).reshape(n_vectors, -1)
            costs = (costs[:, :, None] + squared_gaps[:, None, :]).reshape(
                n_vectors, -1
            )
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best_probes, axis=1)
            costs = np.take_along_axis(costs, best_probes, axis=1)
        return keys.astype(np.int32)
