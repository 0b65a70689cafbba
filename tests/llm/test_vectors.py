"""Tests for vector deduplication and top-k search against brute-force pairwise inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from claimtrail.llm import embedding_dedup, length_bucket, queries, top_k
from claimtrail.llm.cross_polytope import CrossPolytopeIndex
from claimtrail.llm.embedding_dedup import link_near_vectors
from claimtrail.llm.length_bucket import (
    LengthBucket,
    build_length_buckets,
    search_buckets,
)
from claimtrail.llm.top_k import top_inner_products
from tests.llm.corpus import (
    create_df,
    find_connected_components,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELLED_VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
INTEGER_VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def expected_similarity_clusters(rows, cosine=0.93):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (key, count, roots[key], key == roots[key])
        for key, count in zip(ids.tolist(), adjacency.sum(axis=1))
    )


def expected_top_k(query_rows, rows, k):
    expected = []
    for key, query in sorted(query_rows):
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vec)), vec_id)
            for vec_id, vec in rows
            if vec_id != key
        )
        expected += [
            (key, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return expected


def test_links_in_dense_clusters_are_counted_once(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 24))
    clustered = [centroids[0] + 0.1 * rng.standard_normal(24) for _ in range(150)] + [
        centroids[1]
    ] * 40
    clustered += [
        centroid + 0.12 * rng.standard_normal(24)
        for centroid in centroids
        for _ in range(6)
    ]
    arc = [
        math.cos(angle) * np.eye(24)[0] + math.sin(angle) * np.eye(24)[1]
        for angle in np.arange(0, 3, 0.12)
    ]
    rows = [
        (i * 7 % 1009, vector.tolist(), i % 2)
        for i, vector in enumerate(clustered + arc)
    ]
    assert collect_sorted_rows(
        link_near_vectors(create_df(spark, rows, LABELLED_VECTORS_SCHEMA), tile_side=16)
    ) == expected_similarity_clusters(rows)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = [
        *(1 + 0.05 * rng.standard_normal((1000, 32))),
        *(1 + 0.25 * rng.standard_normal((4, 32))),
    ]
    rows = [(key, vector.tolist(), 0) for key, vector in enumerate(vectors)]
    tile_row_counts = []
    map_groups = embedding_dedup.map_groups

    def map_groups_spy(tiles_df, *args, **kwargs):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args, **kwargs)

    monkeypatch.setattr(embedding_dedup, "map_groups", map_groups_spy)
    result_df = link_near_vectors(
        create_df(spark, rows, LABELLED_VECTORS_SCHEMA), recall=1 - 1e-6, tile_side=20
    )
    assert collect_sorted_rows(result_df) == expected_similarity_clusters(rows)
    # Tiled pairwise comparison would need 100 rows per vector in the first hash table alone.
    assert sum(tile_row_counts[:3]) < 30 * len(rows)


@pytest.mark.parametrize("bucket_size", [1, 256])
def test_high_recall_just_above_threshold_and_no_links_just_below(spark, bucket_size):
    rng, rows = np.random.default_rng(1), []
    for pair in range(1200):
        first, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = 0.9301 if pair < 1000 else 0.9299
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair, first.tolist(), 0),
            (2 * pair + 1, (3 * second).tolist(), 0),
        ]
    link_counts = dict(
        collect_sorted_rows(
            link_near_vectors(
                create_df(spark, rows, LABELLED_VECTORS_SCHEMA), bucket_size=bucket_size
            ),
            "vec_id",
            "n_links",
        )
    )
    assert np.mean([link_counts[key] == 1 for key in range(2000)]) >= 0.99
    assert not any(link_counts[key] for key in range(2000, 2400))


def test_invalid_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(key, vector, 0) for key, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    rows += [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (31, [1e200, 1e200], 0),
        (32, [1e-200, 1e-200], 0),
    ]
    singletons = [(key, 0, key, True) for key in [*range(12), 20, 21, 22]]
    result_df = link_near_vectors(
        with_conflicting_columns(create_df(spark, rows, LABELLED_VECTORS_SCHEMA))
    )
    assert collect_sorted_rows(result_df) == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_embedding_dedup_query_matches_brute_force(spark, sample_data, tmp_path):
    rows, rng = read_rows(
        sample_data, "embeddings", "vec_id", "embedding", "label"
    ), np.random.default_rng(6)
    rows += [
        (-1 - key, (x + rng.normal(0, 0.02, len(x))).tolist(), label)
        for key, x, label in rows[::5]
    ]
    create_df(spark, rows, LABELLED_VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = collect_sorted_rows(queries.embedding_dedup(spark, str(tmp_path)))
    assert (
        actual == expected_similarity_clusters(rows)
        and sum(not kept for *_, kept in actual) >= len(rows) // 6
    )


def test_high_dimensional_vectors_do_not_affect_low_dimensional_index(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    sized_for = CrossPolytopeIndex.sized_for
    indexes = []
    monkeypatch.setattr(
        CrossPolytopeIndex,
        "sized_for",
        lambda *args: indexes.append(sized_for(*args)) or indexes[-1],
    )
    low_dim = [
        (key, (1 + 0.1 * rng.standard_normal(24)).tolist(), 0) for key in range(20)
    ]
    high_dim = [
        (key, (1 + 0.1 * rng.standard_normal(3000)).tolist(), 0) for key in (20, 21)
    ]
    result_df = link_near_vectors(
        create_df(
            spark,
            [*low_dim, *high_dim, (22, [1.0] * 100_000, 0)],
            LABELLED_VECTORS_SCHEMA,
        )
    )
    assert collect_sorted_rows(result_df) == [
        *expected_similarity_clusters(low_dim),
        *expected_similarity_clusters(high_dim),
        (22, 0, 22, True),
    ]
    assert sized_for(20, 24, 0.93, 0.999, 256, 3) in indexes and sorted(
        index.width for index in indexes
    ) == [64, 4096]


def test_high_dimensional_vector_search_is_exact_and_does_not_widen_other_tiles(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    tile_shapes = []
    map_groups = top_k.map_groups

    def map_groups_spy(tiles_df, keys, *args):
        tile_shapes.extend(
            collect_sorted_rows(
                tiles_df.groupBy(*keys)
                .agg(F.max(size("embedding")), F.count("*"))
                .drop(*keys)
            )
        )
        return map_groups(tiles_df, keys, *args)

    monkeypatch.setattr(top_k, "map_groups", map_groups_spy)
    rows = [(key, rng.permutation([9, -3, 5, 1]).tolist()) for key in range(300)]
    rows.append((300, rng.integers(-9, 10, 100_000).tolist()))
    result_df = top_inner_products(
        create_df(spark, rows[::10], INTEGER_VECTORS_SCHEMA),
        create_df(spark, rows, INTEGER_VECTORS_SCHEMA),
    )
    assert collect_sorted_rows(result_df) == expected_top_k(rows[::10], rows, 5)
    assert (4, 330) in tile_shapes and [
        shape for shape in tile_shapes if shape[0] > 4
    ] == [(100_000, 2)]


def test_top_k_search_query_matches_brute_force(spark, sample_data):
    rows = read_rows(sample_data, "embeddings", "vec_id", "embedding")
    rows = [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows]
    result_df = queries.top_k_search(spark, sample_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == expected_top_k(
        [row for row in rows if row[0] % 50 == 0], rows, 5
    )


@pytest.mark.parametrize("tile_values", [64, 4000])
def test_search_is_exact_with_varied_norms_ties_and_negative_scores(spark, tile_values):
    rng = np.random.default_rng(2)
    vectors = (
        (np.abs(rng.standard_normal((400, 4))) * rng.lognormal(3, 0.6, (400, 1)))
        .astype(int)
        .tolist()
    )
    vectors += [[90, 90, 90, 90]] * 200 + [
        [0, 0, 0, 0],
        [],
        [5],
        [-9, -9, -9, -9],
        [-1, 300, 0, 0],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    query_rows = rows[::9] + rows[-5:-2] + rows[-1:]
    result_df = top_inner_products(
        create_df(spark, query_rows, INTEGER_VECTORS_SCHEMA),
        create_df(spark, rows, INTEGER_VECTORS_SCHEMA),
        4,
        16,
        tile_values,
        0.7,
    )
    assert collect_sorted_rows(result_df) == expected_top_k(query_rows, rows, 4)


@pytest.mark.parametrize("coordinates_from", [0.01, 2.0])
def test_each_pruning_strategy_finds_all_scores_above_threshold(coordinates_from):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 10, (300, 6))
    query_vectors = rng.integers(-9, 10, (200, 6))
    expected = expected_top_k(
        list(enumerate(query_vectors.tolist())), list(enumerate(vectors.tolist())), 3
    )
    thresholds = np.array([score for _, rank, _, score in expected if rank == 3], float)
    bucket = LengthBucket(np.arange(300), vectors.astype(float), range_share=1)
    hits = bucket.search(
        np.arange(200), query_vectors.astype(float), thresholds, 3, coordinates_from
    )
    assert set(zip(*hits)) == {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }


def test_rising_score_thresholds_prune_low_norm_buckets(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.standard_normal((2000, 3)) * rng.lognormal(3, 1, (2000, 1)))
    ids = rng.permutation(2000)
    visited = set()
    by_length = LengthBucket._by_length
    monkeypatch.setattr(
        LengthBucket,
        "_by_length",
        lambda self, *args: visited.add(self) or by_length(self, *args),
    )
    hits = search_buckets(
        build_length_buckets(ids, vectors, 50),
        ids[:40],
        vectors[:40],
        np.full(40, -np.inf),
        3,
        0.5,
    )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert list(zip(*hits)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in expected_top_k(rows[:40], rows, 3)
    ]
    assert len(visited) < 5


def test_bucket_of_duplicates_yields_few_candidates_per_query(monkeypatch):
    ids = np.arange(3000)[::-1]
    vectors = np.full((3000, 8), 2.0)
    candidate_counts = []
    best = length_bucket._best
    monkeypatch.setattr(
        length_bucket,
        "_best",
        lambda *args: candidate_counts.append(len(args[0])) or best(*args),
    )
    hits = LengthBucket(ids, vectors).search(
        np.array([1, 2999]), vectors[:2], np.full(2, 32.0), 2, 0.9
    )
    assert list(zip(*hits)) == [(1, 0, 32), (1, 2, 32), (2999, 0, 32), (2999, 1, 32)]
    assert sum(candidate_counts) < 12


def test_search_handles_large_values_invalid_vectors_and_duplicate_rows(spark):
    valid_rows = [(1, [2**31 + 1, 1]), (2, [2**31 - 1, 2]), (3, [2**31 - 1, 3])]
    edge_case_rows = [valid_rows[1], (4, None), (5, [1, None]), (None, [1, 1])]
    int_df = with_conflicting_columns(
        create_df(spark, valid_rows + edge_case_rows, INTEGER_VECTORS_SCHEMA)
    )
    assert collect_sorted_rows(top_inner_products(int_df, int_df)) == expected_top_k(
        valid_rows, valid_rows, 5
    )
    float_df = create_df(
        spark,
        [(1, [0.5, 1.0], 0), (2, [math.nan, 1.0], 0), (3, [0.5, 0.0], None)],
        LABELLED_VECTORS_SCHEMA,
    )
    assert collect_sorted_rows(top_inner_products(float_df, float_df)) == [
        (1, 1, 3, 0.25),
        (3, 1, 1, 0.25),
    ]


def test_empty_inputs_return_empty_results(spark):
    empty_df = create_df(spark, [], LABELLED_VECTORS_SCHEMA)
    assert link_near_vectors(empty_df).isEmpty()
    assert top_inner_products(
        create_df(spark, [(1, [1.0], 0)], LABELLED_VECTORS_SCHEMA), empty_df
    ).isEmpty()
