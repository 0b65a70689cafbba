"""The numpy kernels that run inside tasks, against their definitions."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimtrail.llm import anchors, fm_index, suffix_array
from claimtrail.llm.batches import SLICE_ROWS, slice_text_batches, rebatch_by_group
from claimtrail.llm.bins import (
    best_fit_decreasing,
    dual_feasible_functions,
    bin_count_lower_bound,
)
from claimtrail.llm.cross_polytope import CrossPolytopeIndex, hadamard_transform
from claimtrail.llm.prob_minhash import (
    build_shingle_bags,
    minhash_signatures,
    probability_jaccard,
)
from claimtrail.llm.ragged import min_component_labels
from claimtrail.llm.symbols import ByteSymbols, WordSymbols
from claimtrail.llm.tokens import Encoder, default_tokenizer_file
from claimtrail.llm.weak_labels import fit_label_model
from tests.llm.corpus import (
    find_connected_components,
    generate_text,
    compute_shingle_weights,
    split_words,
)

property_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
small_texts = st.lists(st.integers(0, 3), min_size=1, max_size=120)


def brute_force_first_occurrences(text, length):
    windows = [
        tuple(text[start : start + length]) for start in range(len(text) - length + 1)
    ]
    return [windows.index(window) for window in windows]


@property_settings
@given(
    small_texts
    | st.builds(lambda unit, times: unit * times, small_texts, st.integers(2, 4))
)
def test_two_stage_sorting_gives_the_suffix_array_and_its_common_prefixes(text):
    index = suffix_array.SuffixArray(np.array(text))
    order = sorted(range(len(text) + 1), key=lambda start: text[start:])
    assert index.order.tolist() == order
    pairs = (zip(text[a:], text[b:]) for a, b in itertools.pairwise(order))
    shared = [
        sum(1 for _ in itertools.takewhile(lambda both: both[0] == both[1], pair))
        for pair in pairs
    ]
    assert index.common_prefixes().tolist() == [0, *shared]


@pytest.mark.parametrize("module", [suffix_array, fm_index])
@property_settings
@given(text=small_texts, length=st.integers(1, 6))
def test_both_indexes_find_first_occurrences(module, text, length):
    starts = np.arange(max(len(text) - length + 1, 0))
    found = module.first_occurrences(np.array(text), starts, length)
    assert found.tolist() == brute_force_first_occurrences(text, length)


@property_settings
@given(small_texts, small_texts)
def test_matching_statistics_of_a_foreign_stream(text, stream):
    text = [*text, 3]
    index = fm_index.FMIndex(np.array(text))
    matches = index.matching_statistics(
        np.array(stream), np.arange(1, len(stream) + 1), limit=9
    )
    for end, (length, low, high) in enumerate(zip(*matches), 1):
        assert length == max(
            n
            for n in range(min(end, 9) + 1)
            if bytes(stream[end - n : end]) in bytes(text)
        )
        places = [
            at
            for at in range(len(text) + 1)
            if text[at : at + length] == stream[end - length : end]
        ]
        assert sorted(index.locate(np.arange(low, high))) == places


def test_the_fm_index_is_smaller_than_the_text_it_replaces():
    words = WordSymbols(pa.array([generate_text(random.Random(0), 60_000)]))
    assert fm_index.FMIndex(words.codes()).nbytes < len(words.data)


@property_settings
@given(
    st.lists(st.none() | st.text("ab é\n\t\xa0", max_size=12), min_size=1, max_size=6)
)
def test_words_end_with_their_text_and_equal_words_hash_alike(texts):
    words = WordSymbols(pa.array(["x", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert words.lengths.tolist() == list(map(len, expected))
    flat = [word for text in expected for word in text]
    assert [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ] == flat
    for numbers in (words.values, words.codes()):
        assert len(set(zip(flat, numbers))) == len(set(flat)) == len(set(numbers))


def test_each_window_is_in_one_passage_and_equal_windows_share_their_anchor(
    monkeypatch,
):
    monkeypatch.setattr(anchors, "STRIDE", 64)
    rng = random.Random(1)
    texts = ByteSymbols(
        pa.array(
            ["".join(rng.choices("ab", k=size)) for size in (0, 9, 10, 900, 3, 700)]
            + ["c" * 200]
        )
    )
    anchor_of, seen = {}, []
    for _, start, end, anchor, _ in zip(
        *anchors.split_passages(texts, window=10, anchor=4)
    ):
        assert end - start <= 30
        for at in range(start, end - 9):
            assert (
                anchor_of.setdefault(texts.data[at : at + 10].tobytes(), anchor)
                == anchor
            )
            seen.append(at)
    assert seen == [
        at
        for low, high in itertools.pairwise(texts.bounds)
        for at in range(low, high - 9)
    ]


@property_settings
@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=40),
    st.integers(1, 7),
    st.integers(1, 9),
)
def test_regrouping_never_parts_a_group(keys, batch_rows, min_rows):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_rows)
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, ["key"], min_rows)
    ]
    assert list(itertools.chain(*groups)) == sorted(keys)
    for group, following in itertools.pairwise(groups):
        assert group[-1] != following[0] and len(group) >= min_rows > len(
            group
        ) - group.count(group[-1])


def test_slices_are_bounded_in_rows_and_bytes():
    batch = pa.record_batch({"text": [None] * 9000 + ["x" * 700_000] * 5})
    sizes = [part.num_rows for part in slice_text_batches([batch])]
    assert sum(sizes) == 9005 and max(sizes) <= SLICE_ROWS and sizes[-1] <= 2


@property_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_local_components(links):
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    assert dict(enumerate(min_component_labels(20, a, b))) == find_connected_components(
        range(20), links
    )


@pytest.mark.parametrize("capacity", [1, 2, 7, 12])
def test_no_dual_feasible_function_overfills_a_bin(capacity):
    functions = dual_feasible_functions(capacity).astype(np.int64)
    fullest = np.zeros_like(functions)
    for room in range(1, capacity + 1):
        fullest[:, room] = (fullest[:, :room] + functions[:, room:0:-1]).max(axis=1)
    assert (fullest[:, capacity] == functions[:, capacity]).all()


@property_settings
@given(st.lists(st.integers(1, 20), min_size=1, max_size=30))
def test_best_fit_decreasing_follows_its_rule_and_respects_the_bound(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        fitting = [load for load in loads if load + length <= 20]
        loads.append(length + (loads.pop(loads.index(max(fitting))) if fitting else 0))
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(lengths), 20), lengths)
    ) == sorted(loads)
    assert (
        -(-sum(lengths) // 20)
        <= bin_count_lower_bound(np.array(lengths), 20)
        <= len(loads)
    )


def test_the_bound_sees_what_the_total_length_cannot():
    assert bin_count_lower_bound(np.full(30, 600), 1024) == 30
    assert bin_count_lower_bound(np.full(30, 350), 1024) == 15


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_the_encoder_gives_the_ids_of_the_tokenizer(name):
    tokenizer = Tokenizer.from_file(
        default_tokenizer_file().replace("byte_bpe_50k", name)
    )
    rng = random.Random(2)
    pieces = [
        *"   \n\n\t\xa0\u3000\x85'éíßà×Ж漢²!.,",
        "the",
        "A",
        "'s",
        "42",
        "<|endoftext|>",
    ]
    texts = [
        None,
        *("".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(20_000)),
    ]
    texts += [f"a{chr(point)}b {chr(point)}" for point in range(0x600)]
    encoder = Encoder(tokenizer.to_str())
    for batch in (texts[:1], texts[:1500], texts[1000:]):
        ids, bounds = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == expected


def test_sketches_agree_as_often_as_the_probability_jaccard_says():
    texts = ["a a a a b c d", "a b b c e", "a b c d", "z"]
    bags = build_shingle_bags(pa.array(texts), 1)
    sketches = minhash_signatures(bags, 4000)
    for a, b in itertools.combinations(range(len(texts)), 2):
        x, y = compute_shingle_weights(texts[a].split()), compute_shingle_weights(
            texts[b].split()
        )
        expected = sum(
            1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y
        )
        assert probability_jaccard(bags, a, b) == pytest.approx(expected)
        assert np.mean(sketches[a] == sketches[b]) == pytest.approx(expected, abs=0.03)


def test_a_sketch_does_not_depend_on_the_other_texts_of_its_batch():
    texts = [
        generate_text(random.Random(seed), size)
        for seed, size in enumerate([2, 40, 3000])
    ]
    together = minhash_signatures(build_shingle_bags(pa.array(texts), 5), 120)
    for text, sketch in zip(texts, together):
        assert (
            minhash_signatures(build_shingle_bags(pa.array([text]), 5), 120)[0]
            == sketch
        ).all()


def test_the_fast_hadamard_transform_equals_the_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


def test_an_index_grows_its_keys_with_the_data_and_probes_save_tables():
    def sized(vectors, probes):
        return CrossPolytopeIndex.sized_for(vectors, 64, 0.93, 0.99, 256, probes)

    assert sized(1000, 3).hashes == 1 and sized(10**8, 3).hashes == 3
    assert sized(10**6, 4).tables < sized(10**6, 1).tables / 2


def test_expectation_maximisation_recovers_planted_accuracies():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    truth = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, truth, -truth) * (
        rng.random((40_000, 5)) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
