"""Find near-duplicate vectors using multiprobe cross-polytope LSH, verified by exact cosine similarity.

In each hash table, a vector has one primary bucket and probes a few more. It is compared with every vector that hashes
to or probes its primary bucket, in tiles of bounded size. Tiles never emit pairs, only the number of new links per
vector and a root for each connected component. A pair may collide in several tables, so each vector carries all its
keys and a pair is counted only at its first collision. Pairs within a dense core (see `cores`) need no comparison.

Larger inputs need more tables. Tables are processed sequentially, so the shuffle data on disk at any time holds about
one copy of each vector per probe.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    isnotnull,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)

from claimtrail.llm.batches import Batches, map_batches, map_groups
from claimtrail.llm.cores import core_links, with_cores, exclude_intra_core_pairs
from claimtrail.llm.cross_polytope import MIN_WIDTH, CrossPolytopeIndex
from claimtrail.llm.frames import in_tiles
from claimtrail.llm.ragged import group_starts, min_component_labels
from claimtrail.llm.vectors import (
    as_matrix,
    l2_normalize,
    is_finite,
    deduplicate_vectors,
    padded_width,
    iter_normalized_slices,
)
from claimtrail.operators.components import connected_components, relabel_nodes
from claimtrail.operators.joins import lookup_join
from claimtrail.session import checkpointed

# Maximum number of vector components per tile side. A side always has room for at least one vector.
_TILE_VALUES = 2**22


def _with_lsh_keys(vectors: DataFrame, index: CrossPolytopeIndex) -> DataFrame:
    """Add a `keys` array with the LSH key of every table and probe, ordered by table."""

    def add_keys(batches: Batches) -> Iterator[list]:
        for rows, unit_vectors in iter_normalized_slices(batches, index.width):
            keys = index.keys(unit_vectors)
            offsets = np.arange(rows.num_rows + 1, dtype=np.int32) * (
                index.tables * index.probes
            )
            yield [*rows.columns, pa.ListArray.from_arrays(offsets, keys.ravel())]

    return map_batches(
        vectors,
        add_keys,
        vectors.withColumn("keys", lit(None).cast("array<int>")).schema,
    )


def _new_candidate_pairs(
    left: np.ndarray, right: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in a tile that collide for the first time.

    The tile's rows must be sorted by id, and `keys` must end with the tile's table.
    """
    for table in range(keys.shape[1]):
        forward_hit, reverse_hit = (
            (keys[probe_idx, table] == keys[primary_idx, table, :1]).any(axis=1)
            for primary_idx, probe_idx in ((left, right), (right, left))
        )
        # If both vectors probe each other in the current table, count the pair in the lower id's primary bucket.
        is_new = (
            ~(forward_hit | reverse_hit)
            if table < keys.shape[1] - 1
            else ~reverse_hit | (left < right)
        )
        left, right = left[is_new], right[is_new]
    return left, right


def _link_tiles(rows: pa.RecordBatch, index: CrossPolytopeIndex, cosine: float) -> list:
    """Compare the vectors within each tile of the index's last table.

    For each tile and vector with new links, returns the id, the link count weighted by `copies`, and the local root.
    """
    rows = rows.sort_by([(name, "ascending") for name in ("bucket", "tile", "vec_id")])
    unit_vectors = l2_normalize(as_matrix(rows["embedding"], index.width))
    keys = (
        rows["keys"]
        .flatten()
        .to_numpy()
        .reshape(rows.num_rows, index.tables, index.probes)
    )
    ids, copies, core, bucket, tile, is_query, is_candidate = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("vec_id", "copies", "core", "bucket", "tile", "asks", "answers")
    )
    link_counts = np.zeros_like(ids)
    roots = ids.copy()
    tile_starts = group_starts(bucket, tile)
    for start, size in zip(tile_starts, np.diff(tile_starts, append=len(ids))):
        span = slice(start, start + size)
        queries = np.flatnonzero(is_query[span])
        candidates = np.flatnonzero(is_candidate[span])
        # Vectors outside every core have a NaN `core`, which never compares equal.
        pair_mask = (queries[:, None] != candidates) & (
            core[span][queries, None] != core[span][candidates]
        )
        query_idx, candidate_idx = np.nonzero(
            (unit_vectors[span][queries] @ unit_vectors[span][candidates].T >= cosine)
            & pair_mask
        )
        a, b = _new_candidate_pairs(
            queries[query_idx], candidates[candidate_idx], keys[span]
        )
        if len(a):
            link_counts[span] = np.bincount(a, copies[span][b], size) + np.bincount(
                b, copies[span][a], size
            )
            roots[span] = ids[span][min_component_labels(size, a, b)]
    return [column[link_counts > 0] for column in (ids, link_counts, roots)]


def _find_table_links(
    table: int,
    hashed: DataFrame,
    index: CrossPolytopeIndex,
    cosine: float,
    side: int,
    has_cores: bool,
) -> DataFrame:
    """Run `_link_tiles` for one hash table, dropping the keys of later tables first."""
    index = replace(index, tables=table + 1)
    probes = posexplode(F.slice("keys", -index.probes, index.probes)).alias(
        "probe", "key"
    )
    members = hashed.withColumn(
        "keys", F.slice("keys", 1, index.tables * index.probes)
    ).select("*", probes)
    bucket_cols = [
        xxhash64("group", "key").alias("bucket"),
        (col("probe") == 0).alias("asks"),
    ]
    members = members.select(
        *bucket_cols,
        lit(True).alias("answers"),
        "vec_id",
        "copies",
        "core",
        "embedding",
        "keys",
    )
    tiles = in_tiles(
        exclude_intra_core_pairs(members) if has_cores else members, "vec_id", side
    )
    kernel = partial(_link_tiles, index=index, cosine=cosine)
    schema = "vec_id long, gained long, root long"
    return checkpointed(
        map_groups(tiles, ["bucket", "tile"], kernel, schema, min_rows=side), "links"
    )


def _linked(
    vectors: DataFrame, index: CrossPolytopeIndex, cosine: float, side: int
) -> DataFrame:
    """Return `digest`, `n_links` and `component` for each distinct linked vector. Exact duplicates are hashed once."""
    deduped = vectors.groupBy("digest", "group").agg(
        F.min("vec_id").alias("vec_id"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    hashed, has_cores = with_cores(
        checkpointed(_with_lsh_keys(deduped, index), "hashed"),
        index.width,
        cosine,
        crowd=side,
    )
    table_links = [
        _find_table_links(table, hashed, index, cosine, side, has_cores)
        for table in range(index.tables)
    ]
    links = reduce(
        DataFrame.unionByName,
        [*table_links, core_links(hashed)] if has_cores else table_links,
    )

    link_counts = links.groupBy("vec_id").agg(F.sum("gained").alias("gained"))
    n_links = (zeroifnull("gained") + col("copies") - 1).alias("n_links")
    linked = hashed.join(link_counts, "vec_id", "left").select(
        "digest", n_links, col("vec_id").alias("component")
    )
    return relabel_nodes(
        linked.filter("n_links > 0"),
        "component",
        connected_components(links.select("vec_id", "root")),
    )


def link_near_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.999,
    probes: int = 3,
    bucket_size: int = 256,
    tile_side: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link `embedding` vectors with the same `label` whose double-precision cosine similarity is at least `cosine`.

    Returns `vec_id`, `n_links`, `component_id` (the lowest id in its connected component) and `kept` (true for that
    id). Pairs below `cosine` are never linked. Each padded width gets its own index, sized for its largest label to
    reach `recall` at the threshold and higher recall for closer pairs. Identical vectors are always linked.

    - Vectors that are null, empty or all zeros, have a null or non-finite component, or lack a label are never linked.
    - Vectors of different lengths are not compared, so a very long vector adds no cost for the others.
    - Rows with a null `vec_id` are dropped. Duplicate ids are resolved by keeping the smallest valid label and vector.
    - Other columns are ignored, regardless of name. Empty input returns an empty DataFrame.
    """
    if (
        not (0 < cosine <= 1 and 0 < recall < 1)
        or min(probes, bucket_size, tile_side) < 1
    ):
        raise ValueError(
            "cosine and recall must lie between 0 and 1, and every count must be at least 1"
        )
    is_valid = (
        isnotnull("label")
        & is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    digest = unhex(sha2(to_json(struct("label", "embedding")), 256))
    rows = checkpointed(
        deduplicate_vectors(vectors, is_valid, "label", "embedding").withColumn(
            "digest", digest
        ),
        "vectors",
    )
    valid_df = rows.filter("embedding IS NOT NULL").withColumn(
        "group", xxhash64("label", F.size("embedding"))
    )
    valid_df = valid_df.withColumn("width", padded_width("embedding", MIN_WIDTH))
    # Widths are powers of two, so there are fewer than 32 distinct values.
    width_stats = (
        valid_df.groupBy("width", "group")
        .count()
        .filter("count > 1")
        .groupBy("width")
        .max("count")
        .take(32)
    )

    linked = [
        rows.selectExpr("digest", "0L AS n_links", "vec_id AS component").limit(0)
    ]
    for width, max_group_size in width_stats:
        index = CrossPolytopeIndex.sized_for(
            max_group_size, width, cosine, recall, bucket_size, probes, seed
        )
        side = max(min(tile_side, _TILE_VALUES // width), 1)
        linked.append(
            _linked(valid_df.filter(col("width") == width), index, cosine, side)
        )
    linked = reduce(DataFrame.unionByName, linked)
    component = coalesce("component", "vec_id")
    return lookup_join(rows, checkpointed(linked, "linked"), ["digest"], "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )
