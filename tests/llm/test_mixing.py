"""Tests for source mixing: targets match iterative redistribution, and the output text meets those targets."""

import itertools
import math
import random
import re
import statistics
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from claimtrail.llm import queries
from claimtrail.llm.mixing import cycling_weights, mix_sources, permute_index
from tests.llm.corpus import (
    create_df,
    physical_plan,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: rank % 3 + 1 for rank, name in enumerate(names)}, {}
    while True:
        uncapped = [name for name in names if name not in capped]
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(usage, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    for actual, (doc_id, text, source) in zip(usage, sorted(rows), strict=True):
        assert actual[:4] == (
            doc_id,
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= actual[4] <= 3 * actual[1]
        sampled_counts[source] += actual[4]
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def uneven():
    """Return skewed rows with dominant, tiny, empty and null sources. Every word is unique."""
    rng = random.Random(0)
    sources = (
        ["big"] * 150
        + ["Zed"] * 30
        + ["é"] * 40
        + ["～", "\U0001f600", ""] * 3
        + [None] * 25
    )
    sizes = [9000, *(rng.randrange(60) for _ in sources[1:])]
    rows = [
        (doc_id, " \n".join(f"{doc_id}.{pos}" for pos in range(sizes[doc_id])), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (900, None, "hollow"), (901, " \t", "big")]


@pytest.fixture(scope="module")
def mix(spark, uneven):
    docs_df = with_conflicting_columns(
        create_df(
            spark, [*uneven, uneven[0], (None, "no id", "big")], SOURCE_DOCS_SCHEMA
        )
    )
    return mix_sources(
        docs_df, cycling_weights([1, 2, 3]), block_words=16, shard_blocks=50
    )


def test_source_mixing_query_meets_targets_without_python_udfs(spark, sample_data):
    usage_df = queries.source_mixing(spark, sample_data)
    assert_meets_targets(
        collect_sorted_rows(usage_df),
        read_rows(sample_data, "documents", "doc_id", "text", "source"),
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(usage_df)
    )


def test_redistributes_excess_from_capped_sources_deterministically(spark, uneven, mix):
    usage = collect_sorted_rows(mix.usage())
    assert_meets_targets(usage, uneven)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    reordered_df = create_df(session, uneven[::-1], SOURCE_DOCS_SCHEMA)
    rerun_mix = mix_sources(
        reordered_df, cycling_weights([1, 2, 3]), block_words=16, shard_blocks=50
    )
    assert collect_sorted_rows(rerun_mix.usage()) == usage


def test_block_and_document_word_counts_match_usage(mix):
    blocks = collect_sorted_rows(mix.blocks())
    docs_df = mix.documents()
    word_counts = Counter(word for *_, text in blocks for word in split_words(text))
    assert docs_df.columns == mix.docs.columns
    assert word_counts == Counter(
        word
        for (text,) in collect_sorted_rows(docs_df, "text")
        for word in split_words(text)
    )
    words_per_doc = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        dict(collect_sorted_rows(mix.usage(), "doc_id", "taken"))
    )
    assert max(word_counts.values()) == 3

    length_counts = Counter(len(split_words(text)) for *_, text in blocks)
    assert max(length_counts) == 16 and length_counts[16] > 0.95 * len(blocks)
    shards = defaultdict(list)
    for shard, slot, source, _ in blocks:
        assert slot == len(shards[shard])
        shards[shard].append(source == "big")
    big_fraction = statistics.mean(source == "big" for _, _, source, _ in blocks)
    binomial_stdev = (big_fraction * (1 - big_fraction) / 50) ** 0.5
    assert (
        0.5
        < statistics.stdev(map(statistics.mean, shards.values())) / binomial_stdev
        < 1.6
    )


def test_mixed_rows_are_contiguous_document_spans(mix):
    rows = [
        [int(word.split(".")[1]) for word in split_words(text)]
        for (text,) in collect_sorted_rows(mix.documents(), "text")
    ]
    assert all(
        positions == list(range(positions[0], positions[-1] + 1)) for positions in rows
    )
    assert max(map(len, rows)) > 16


def reference_xxhash64(type_codes: str, *values) -> int:
    """Compute Spark's `xxhash64` in Python. `type_codes` marks each value as string (s), int (i) or long (q)."""
    digest = 42
    for type_code, value in zip(type_codes, values, strict=True):
        digest = xxhash.xxh64_intdigest(
            value.encode() if type_code == "s" else struct.pack(f"<{type_code}", value),
            digest,
        )
    return digest - (digest >> 63 << 64)


def test_sampling_and_slot_assignment_match_reference(mix):
    sampled_blocks = {}
    for source, size, target in mix.sources.select(
        "source", "source_size", F.round("target").cast("long")
    ).collect():
        source_key, remaining = "" if source is None else f"={source}", target
        for epoch in range(3):
            order = list(range(size // 16))
            seed = reference_xxhash64("sqi", source_key, epoch, 0)
            for step, pos in itertools.product(range(32), range(len(order))):
                pair = order[pos], (
                    reference_xxhash64("qi", seed, step) - order[pos]
                ) % len(order)
                order[pos] = pair[reference_xxhash64("qiq", seed, step, max(pair)) < 0]
            for block in [*order, *[len(order)] * bool(size % 16)]:
                if remaining > 0:
                    sampled_blocks.setdefault(source_key, []).append(
                        (source, epoch, block)
                    )
                    remaining -= min(16, size - 16 * block)

    shards = [[] for _ in range(math.ceil(sum(map(len, sampled_blocks.values())) / 50))]
    for source_key, blocks in sampled_blocks.items():
        shard_ids = sorted(
            reference_xxhash64("sqi", source_key, draw, 0) % len(shards)
            for draw in range(len(blocks))
        )
        for index, (shard, block) in enumerate(zip(shard_ids, blocks)):
            shards[shard].append(
                (reference_xxhash64("qsi", index, source_key, 0), block)
            )
    expected = [
        (shard, slot, *row[1])
        for shard, rows in enumerate(shards)
        for slot, row in enumerate(sorted(rows))
    ]
    assert (
        collect_sorted_rows(
            mix.spans.select("shard", "slot", "source", "epoch", "block").distinct()
        )
        == expected
    )


def test_excludes_sources_missing_from_weights(spark):
    rows = [(1, "a " * 100, "x"), (2, "b " * 100, None), (3, "c " * 100, "unnamed")]
    usage_df = mix_sources(
        create_df(spark, rows, SOURCE_DOCS_SCHEMA), {"x": 1, None: 4}, share=0.5
    ).usage()
    assert collect_sorted_rows(usage_df, "doc_id", "taken") == [
        (1, 30),
        (2, 120),
        (3, 0),
    ]


def test_weights_and_caps_thousands_of_sources_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            "word " * int(rng.paretovariate(0.9)),
            f"host {doc_id}" if doc_id else None,
        )
        for doc_id in range(3000)
    ]
    mix = mix_sources(
        create_df(spark, rows, SOURCE_DOCS_SCHEMA), cycling_weights([1, 2, 3])
    )
    assert_meets_targets(collect_sorted_rows(mix.usage()), rows)
    assert 0 < mix.sources.where("target = 3 * source_size").count() < len(rows)
    assert max(
        collect_sorted_rows(mix.sources.groupBy(spark_partition_id()).count(), "count")
    ) < (len(rows) / 2,)


def test_targets_reach_cap_when_requested_share_is_infeasible(spark):
    rows = [
        (1, "a " * 10, "tiny"),
        (2, "b " * 10, "small"),
        (3, "c " * 10, "endless"),
        (4, "d " * 10, "unknown"),
    ]
    weights = {
        "tiny": 1e-300,
        "small": 3e-300,
        "endless": math.inf,
        "unknown": math.nan,
    }
    sources_df = mix_sources(
        create_df(spark, rows, SOURCE_DOCS_SCHEMA), weights, share=2
    ).sources
    assert dict(collect_sorted_rows(sources_df, "source", "target")) == {
        "tiny": 30,
        "small": 30,
        "endless": 0,
        "unknown": 0,
    }


def test_permute_index_returns_permutation_for_any_size(spark):
    indices_df = spark.range(1, 70, 4).select(
        "id", explode(sequence(lit(0), col("id") - 1)).alias("index")
    )
    permutations = defaultdict(list)
    for size, _, permuted_index in collect_sorted_rows(
        indices_df.withColumn("image", permute_index(col("index"), col("id"), lit(5)))
    ):
        permutations[size].append(permuted_index)
    assert all(
        sorted(permutation) == list(range(size))
        for size, permutation in permutations.items()
    )
    assert abs(statistics.correlation(permutations[69], range(69))) < 0.4


def test_empty_input_returns_empty_mix(spark):
    assert (
        queries.production_mix(create_df(spark, [], SOURCE_DOCS_SCHEMA))
        .usage()
        .isEmpty()
    )
