"""Tests for sequence packing: all tokens are preserved, sequences have no gaps, and reported lower bounds hold."""

import itertools
import random
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from claimtrail.llm import queries
from claimtrail.llm.packing import tokenize_and_split, assemble_sequences, pack_pieces
from claimtrail.llm.tokens import default_tokenizer_file
from tests.llm.corpus import (
    create_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, (start, end) in enumerate(
            itertools.pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        ):
            yield doc_id, chunk_index, start, end - start, struct.pack(
                f"<{end - start}I", *ids[start:end]
            )


def count_gapless_sequences(placements, capacity) -> int:
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packing_query_assigns_all_chunks_with_near_optimal_sequence_count(
    spark, sample_data
):
    packed_rows = collect_sorted_rows(queries.best_fit_packing(spark, sample_data))
    expected = list(
        expected_chunks(read_rows(sample_data, "documents", "doc_id", "text"), 1024)
    )
    assert [row[:5] for row in packed_rows] == sorted(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    num_sequences = count_gapless_sequences(
        [(row[5], row[6], row[3]) for row in packed_rows], 1024
    )
    assert num_sequences <= 1.01 * sum(row[3] for row in expected) / 1024


def test_edge_case_documents_round_trip_through_sequences(spark):
    rng = random.Random(0)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 15),
        (5, " a" * 16),
    ]
    rows += [
        (6, " a" * 31),
        (7, generate_text(rng, 20_000)),
        *((doc_id, generate_text(rng, doc_id % 7)) for doc_id in range(10, 60)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            with_conflicting_columns(create_df(spark, rows)), capacity=16
        ),
        capacity=16,
    ).pieces
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    packed_rows = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    unpacked_chunks = [
        (*row[:4], sequences[row[4]][4 * row[5] : 4 * (row[5] + row[3])])
        for row in packed_rows
    ]
    assert Counter(unpacked_chunks) == Counter(expected_chunks(rows, 16))


def test_exchanges_reduce_sequence_count_and_lower_bounds_hold(spark):
    rng = random.Random(1)
    chunks_df = create_df(
        spark,
        [(key, rng.randint(1, 100)) for key in range(2000)],
        "key long, length long",
    )
    sequence_counts = []
    for exchanges in (0, None):
        packing = pack_pieces(
            chunks_df, capacity=100, partition_pieces=50, exchanges=exchanges
        )
        packed_rows = collect_sorted_rows(
            packing.pieces, "key", "sequence_id", "offset", "length"
        )
        assert [row[0] for row in packed_rows] == list(range(2000))
        sequence_counts.append(
            count_gapless_sequences([row[1:] for row in packed_rows], 100)
        )
    certificates = collect_sorted_rows(
        packing.certificates, "attempt", "sequences", "lower_bound"
    )
    num_full_chunks = sum(length == 100 for *_, length in packed_rows)
    assert (
        sequence_counts[1]
        < sequence_counts[0]
        == num_full_chunks
        + sum(count for attempt, count, _ in certificates if attempt == 0)
    )
    assert all(lower_bound <= count for _, count, lower_bound in certificates)
    assert any(lower_bound == count for _, count, lower_bound in certificates)


def test_duplicate_keys_stay_in_separate_sequences_after_exchanges_with_low_overhead(
    spark,
):
    rng = random.Random(2)
    rows = [(key, rng.randint(1, 50)) for key in range(300)] * 3 + [(None, 1)] * 400
    packing = pack_pieces(
        create_df(spark, rows, "key long, length long"),
        100,
        partition_pieces=200,
        apart="key",
    )
    packed_rows = collect_sorted_rows(
        packing.pieces, "key", "sequence_id", "offset", "length"
    )
    assert len({row[:2] for row in packed_rows if row[0] is not None}) == 900
    assert (
        count_gapless_sequences([row[1:] for row in packed_rows], 100)
        < 1.04 * sum(row[1] for row in rows) / 100
    )


def test_chunks_with_invalid_length_are_unassigned(spark):
    rows = [(None, "a", 1), (0, "b", 1), (9, "c", 1), (8, "d", 1)]
    chunks_df = create_df(spark, rows, "length int, item string, offset int")
    packed_df = pack_pieces(chunks_df, capacity=8).pieces
    assert collect_sorted_rows(packed_df, "item", "offset") == [
        ("a", None),
        ("b", None),
        ("c", None),
        ("d", 0),
    ]


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    assert pack_pieces(tokenize_and_split(create_df(spark, []))).pieces.isEmpty()
    with pytest.raises(ValueError):
        tokenize_and_split(create_df(spark, []), capacity=0)
