"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter, defaultdict

from claimtrail.llm import near_dedup, queries
from claimtrail.llm.near_dedup import NearDuplicateDetector
from tests.llm.corpus import (
    create_df,
    find_connected_components,
    generate_text,
    read_rows,
    compute_shingle_weights,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def expected_clusters(rows, size=5, threshold=0.8):
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = split_words(text)
        bags[doc_id] = compute_shingle_weights(
            tuple(words[pos : pos + size])
            for pos in range(max(len(words) - size + 1, bool(words)))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)

    def similarity(x, y):
        pair_counts = Counter(
            (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
        )
        denominators = {
            (a, b): sum(n * max(c / a, d / b) for (c, d), n in pair_counts.items())
            for a, b in pair_counts
            if a and b
        }
        return sum(
            pair_counts[weight_pair] / denominator
            for weight_pair, denominator in denominators.items()
        )

    candidate_pairs = {
        pair
        for doc_ids in inverted_index.values()
        for pair in itertools.combinations(doc_ids, 2)
    }
    clusters = find_connected_components(
        bags,
        [
            (a, b)
            for a, b in candidate_pairs
            if similarity(bags[a], bags[b]) >= threshold - 1e-9
        ],
    )
    return sorted(
        (doc_id, min_doc_id, doc_id == min_doc_id)
        for doc_id, min_doc_id in clusters.items()
    )


def test_minhash_dedup_query_matches_brute_force(spark, sample_data):
    expected = expected_clusters(read_rows(sample_data, "documents", "doc_id", "text"))
    assert collect_sorted_rows(queries.minhash_dedup(spark, sample_data)) == expected


def test_finds_all_near_duplicates_in_oversized_buckets(spark, monkeypatch):
    rng = random.Random(0)
    template = generate_text(rng, 150)
    chain_words = generate_text(rng, 700).split()
    long_text = generate_text(rng, 60_000)
    texts = [
        f"{template} {generate_text(rng, rng.randrange(1, 60))}" for _ in range(70)
    ]
    # Each sliding window matches only its neighbours and has no unique shingle, so neither comparing
    # against a hub document nor pruning by a similarity bound can resolve these pairs.
    texts += [" ".join(chain_words[pos : pos + 200]) for pos in range(0, 500, 18)]
    blocks = [generate_text(rng, 12) for _ in range(12)]
    shared_prefix = generate_text(rng, 110)
    texts += [
        " ".join([shared_prefix, *sorted(rng.sample(blocks, 4))]) for _ in range(50)
    ]
    texts += [texts[3]] * 20 + [
        long_text,
        long_text + " more",
        None,
        None,
        "",
        " ",
        "two words",
        "two\nwords",
        "two",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    tiling_calls = []
    original_in_tiles = near_dedup.in_tiles
    monkeypatch.setattr(
        near_dedup,
        "in_tiles",
        lambda *args: tiling_calls.append(True) or original_in_tiles(*args),
    )
    assert collect_sorted_rows(
        NearDuplicateDetector(tile_side=8).classes(create_df(spark, rows))
    ) == expected_clusters(rows)
    assert tiling_calls


def test_single_bucket_clusters_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(doc_id, " ".join(rng.sample("abcdefghijklmn", 5))) for doc_id in range(40)]

    class SingleBucketDetector(NearDuplicateDetector):
        def _sketch(self, batches):
            for batch in batches:
                yield [batch["doc_id"], batch["digest"], [[0]] * batch.num_rows]

    clusters_df = SingleBucketDetector(
        threshold=0.6, shingle_words=1, tile_side=3
    ).classes(create_df(spark, rows))
    assert collect_sorted_rows(clusters_df) == expected_clusters(
        rows, size=1, threshold=0.6
    )


def test_threshold_is_inclusive_and_similarity_is_weighted(spark):
    rows = [(1, "a b c d"), (2, "a b c d e"), (3, "x y"), (4, "x x x x x x x x x y")]
    assert collect_sorted_rows(
        NearDuplicateDetector(shingle_words=1).classes(create_df(spark, rows)),
        "class_id",
    ) == [(1,), (1,), (3,), (4,)]


def test_shared_repeated_phrase_does_not_cause_false_positive(spark):
    rows = [
        (doc_id, generate_text(random.Random(doc_id), 60) + " Buy now." * 500)
        for doc_id in (1, 2)
    ]
    assert collect_sorted_rows(
        NearDuplicateDetector().classes(create_df(spark, rows)), "kept"
    ) == [(True,), (True,)]


def test_drop_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, "same"),
        (5, "same"),
        (7, "same"),
        (None, "no id"),
        (8, None),
        (9, "first"),
        (9, "other"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = NearDuplicateDetector().drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "rows") == [
        (5, "same", "rows"),
        (8, None, "rows"),
        (9, "first", "rows"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicateDetector().classes(create_df(spark, [])).isEmpty()
