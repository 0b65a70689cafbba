"""Tests for substring and suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import itertools
import random
from collections import Counter

import pytest

from claimtrail.llm import queries
from claimtrail.llm.substring_dedup import remove_repeated_words
from claimtrail.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    create_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def compute_repeat_masks(sequences: dict, window: int, keep_first: bool) -> dict:
    """Return a mask for each ID that flags the symbols inside a repeated window."""
    positions = [
        (key, start)
        for key in sorted(sequences)
        for start in range(len(sequences[key]) - window + 1)
    ]
    window_counts = Counter(
        hash(sequences[key][start : start + window]) for key, start in positions
    )
    seen = set()
    masks = {key: bytearray(len(sequence)) for key, sequence in sequences.items()}
    for key, start in positions:
        ngram = sequences[key][start : start + window]
        if window_counts[hash(ngram)] > 1:
            if ngram in seen or not keep_first:
                masks[key][start : start + window] = b"\1" * window
            seen.add(ngram)
    return masks


def expected_word_dedup(rows, window):
    texts = {key: tuple(split_words(text)) for key, text in rows}
    masks = compute_repeat_masks(texts, window, keep_first=True)
    return [
        (
            key,
            len(texts[key]),
            sum(masks[key]),
            " ".join(w for w, masked in zip(texts[key], masks[key]) if not masked),
        )
        for key in sorted(texts)
    ]


def expected_byte_dedup(rows, window, keep_first=False):
    texts = {key: (text or "").encode() for key, text in rows}
    masks = compute_repeat_masks(texts, window, keep_first)
    span_counts = {
        key: sum(masked for masked, _ in itertools.groupby(masks[key])) for key in texts
    }
    kept_bytes = {
        key: bytes(byte for byte, masked in zip(texts[key], masks[key]) if not masked)
        for key in texts
    }
    return [
        (key, len(texts[key]), sum(masks[key]), span_counts[key], kept_bytes[key])
        for key in sorted(texts)
    ]


@pytest.fixture(scope="module")
def tangled():
    """Return rows with duplicates, periodic and very long text, and a passage that a third share in varied contexts."""
    rng = random.Random(0)
    passage = generate_text(rng, 14)
    duplicate = generate_text(rng, 50)
    long_text = generate_text(rng, 40_000)
    texts = [
        None,
        "",
        " \n",
        "short",
        "é" * 90,
        "la " * 60,
        long_text,
        long_text[200_000:200_300] + " end",
    ]
    texts += [duplicate] * 12 + [
        duplicate.replace(" ", "\t\n"),
        f"{duplicate} {duplicate}",
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(9))} {passage} {generate_text(rng, rng.randrange(9))}"
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices(["ab", "ba"], k=40)) for _ in range(20)] + [
        generate_text(rng, 30) for _ in range(30)
    ]
    return list(zip(rng.sample(range(-(2**61), 2**61, 2**50), len(texts)), texts))


@pytest.mark.parametrize("crowd", [6, 2048])
def test_word_dedup_matches_brute_force(spark, tangled, crowd):
    actual = collect_sorted_rows(
        remove_repeated_words(create_df(spark, tangled), 7, crowd),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert [
        (*row[:3], " ".join(split_words(row[3]))) for row in actual
    ] == expected_word_dedup(tangled, 7)


@pytest.mark.parametrize(("keep_first", "crowd"), [(False, 6), (True, 2048)])
def test_byte_dedup_matches_brute_force(spark, tangled, keep_first, crowd):
    deduped_df = remove_repeated_bytes(create_df(spark, tangled), 31, keep_first, crowd)
    actual = collect_sorted_rows(
        deduped_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(removed)", "kept")
    )
    assert actual == expected_byte_dedup(tangled, 31, keep_first)


def test_substring_dedup_query_hashes_remaining_text(spark, sample_data):
    expected = expected_word_dedup(
        read_rows(sample_data, "documents", "doc_id", "text"), 20
    )
    expected_hashed = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert (
        collect_sorted_rows(queries.substring_dedup(spark, sample_data))
        == expected_hashed
    )


def test_suffix_array_dedup_query_hashes_remaining_bytes(spark, sample_data):
    expected = expected_byte_dedup(
        read_rows(sample_data, "documents", "doc_id", "text"), 200
    )
    expected_hashed = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert (
        collect_sorted_rows(queries.suffix_array_dedup(spark, sample_data))
        == expected_hashed
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "w x y z"),
        (2, "q a b c d"),
        (2, "w x y z"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    word_dedup_df = remove_repeated_words(docs_df, window=3)
    assert collect_sorted_rows(word_dedup_df, "doc_id", "text") == [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "q "),
        (2, "w x y z"),
    ]
    byte_dedup_df = remove_repeated_bytes(docs_df, window=5).select(
        "doc_id", "text", "n_removed", "start", "`odd.name`"
    )
    expected = [(1, "", 7), (1, "", 7), (2, "q ", 7), (2, "w x y z", 0)]
    assert collect_sorted_rows(byte_dedup_df) == [
        (*row, "start", "odd.name") for row in expected
    ]


def test_salted_duplicate_rows_count_as_one_document(spark):
    deduped_df = remove_repeated_bytes(
        create_df(spark, [(1, "said only here")] * 30), window=5, crowd=8
    )
    assert collect_sorted_rows(deduped_df, "text") == [("said only here",)] * 30


def test_partial_character_removal_leaves_valid_utf8(spark):
    deduped_df = remove_repeated_bytes(
        create_df(spark, [(1, "<sharedé>"), (2, "[sharedè]")]), window=6
    )
    assert collect_sorted_rows(deduped_df, "kept", "text") == [
        (b"<\xa9>", "<>"),
        (b"[\xa8]", "[]"),
    ]


def test_partial_characters_do_not_recombine_and_intact_characters_are_preserved(spark):
    rows = [
        (1, "\ufffd<ésharedü>"),
        (2, "[©sharedß]"),
        (3, "😀common😁"),
        (4, "😃common😂"),
        (5, "é\ufffd"),
        (6, None),
    ]
    deduped_df = remove_repeated_bytes(create_df(spark, rows), window=6)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate(["\ufffd<>", "[]", "😀", "😃", "é\ufffd", ""], 1)
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_empty_result(spark, remove):
    assert remove(create_df(spark, [])).isEmpty()
