"""Tests that the Bloom filter join matches a regular join while shuffling far fewer rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from claimtrail import ATTEMPT, Inputs
from claimtrail.catalogue import get_all_queries
from claimtrail.operators.bloom import MAX_FILTER_BYTES_KEY, bloom_join, selective_join
from claimtrail.operators.joins import MAX_BROADCAST_BYTES_KEY
from claimtrail.session import checkpointed, clone_session
from tests.support import (
    NO_BROADCASTS,
    assert_matches_statement,
    get_physical_plan,
    collect_sorted_rows,
)

ROWS, KEYS = 100_000, 2_000
JOIN_KEYS = ["patient", "seq"]


def tables(session):
    """Build join inputs where 1 in 50 rows matches a composite key, though the keys cover every patient and seq."""
    rows_df = session.range(ROWS, numPartitions=8).selectExpr(
        "id % 500 AS patient", "string(id div 500) AS seq", "id"
    )
    keys_df = rows_df.filter("(patient + int(seq)) % 50 = 0").selectExpr(
        *JOIN_KEYS, "-id AS label"
    )
    edge_cases_df = session.sql("VALUES (NULL, '1', 1L), (3L, NULL, 2L), (0L, '0', 3L)")
    return checkpointed(rows_df.union(edge_cases_df), "rows"), checkpointed(
        keys_df.union(edge_cases_df), "keys"
    )


def get_shuffle_row_counts(df) -> list[int]:
    """Return the number of rows written by each shuffle. `df` must already have been collected."""

    def walk(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        plans = (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
        for child in plans:
            yield from walk(child)

    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


@pytest.mark.parametrize(
    ("how", "filter_bytes", "slices"), [("inner", 2**20, 1), ("left_semi", 400, 3)]
)
def test_bloom_join_is_exact_and_shuffles_few_unmatched_rows(
    spark, how, filter_bytes, slices
):
    rows_df, keys_df = tables(
        clone_session(spark, {MAX_FILTER_BYTES_KEY: str(filter_bytes)})
    )
    joined_df = bloom_join(rows_df, keys_df, JOIN_KEYS, how)
    assert get_physical_plan(joined_df).count("might_contain(") == slices
    assert sorted(joined_df.collect()) == collect_sorted_rows(
        rows_df.join(keys_df, JOIN_KEYS, how)
    )
    assert sum(get_shuffle_row_counts(joined_df)) < 2 * KEYS + ROWS * (
        0.02 if slices == 1 else 0.15
    )


def test_bloom_filter_is_not_built_when_oversized_or_unsafe(spark):
    rows_df, keys_df = tables(
        clone_session(spark, {MAX_FILTER_BYTES_KEY: "8", **NO_BROADCASTS})
    )
    small_keys_df = keys_df.filter("patient = 0")
    for right_df in (
        keys_df,
        small_keys_df.withColumn("patient", col("patient").cast("int")),
    ):
        joined_df = bloom_join(rows_df, right_df, JOIN_KEYS)
        assert "might_contain" not in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            rows_df.join(right_df, JOIN_KEYS)
        )
    assert bloom_join(rows_df, small_keys_df.limit(0), JOIN_KEYS).isEmpty()
    with pytest.raises(ValueError, match="a filter would drop"):
        bloom_join(rows_df, keys_df, JOIN_KEYS, "left")


def test_small_key_table_is_broadcast_and_session_conf_is_unchanged(spark):
    (rows_df, keys_df), original_conf = tables(spark), spark.conf.getAll
    assert "BroadcastHashJoin" in get_physical_plan(
        selective_join(rows_df, keys_df, JOIN_KEYS)
    )
    bloom_join(rows_df, keys_df, JOIN_KEYS).count()
    assert spark.conf.getAll == original_conf


def test_skewed_key_is_split_across_partitions(spark):
    conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "20k",
        "advisoryPartitionSizeInBytes": "20k",
    }
    rows_df, keys_df = tables(
        clone_session(
            spark, {f"spark.sql.adaptive.{name}": size for name, size in conf.items()}
        )
    )
    skewed_df = rows_df.selectExpr(
        "if(id % 3 = 0, 50, patient) AS patient",
        "if(id % 3 = 0, '0', seq) AS seq",
        "id",
    )
    partition_counts_df = (
        bloom_join(checkpointed(skewed_df, "hot"), keys_df, JOIN_KEYS)
        .groupBy(spark_partition_id())
        .agg(F.count("id"))
    )
    assert max(count for _, count in partition_counts_df.collect()) < ROWS / 6


def test_most_non_winning_claims_are_filtered_before_shuffle(spark, larger_data):
    # This threshold allows broadcasting the basket's drug codes, but not its join keys.
    session = clone_session(spark, {MAX_BROADCAST_BYTES_KEY: "20000"})
    winners_df = get_all_queries()["join_winning_claim"](session, larger_data).select(
        "patient_id", ATTEMPT.column("seq")
    )
    n_winners = len(winners_df.collect())
    n_candidates = get_all_queries()["filter_basket"](spark, larger_data).count()
    assert max(get_shuffle_row_counts(winners_df)) < n_winners + 0.03 * (
        n_candidates - n_winners
    )


@pytest.mark.parametrize("query", ["join_winning_claim", "milestone_source_claims"])
def test_winning_claims_match_reference_sql_with_broadcast_disabled(
    spark, awkward_data, query
):
    result_df = get_all_queries()[query](
        clone_session(spark, NO_BROADCASTS), awkward_data
    )
    assert_matches_statement(result_df, query, awkward_data)


def test_bloom_filter_precedes_every_shuffle_with_broadcast_disabled(
    spark, sample_data
):
    winners_df = get_all_queries()["join_winning_claim"](
        clone_session(spark, NO_BROADCASTS), sample_data
    )
    n_winners = len(winners_df.collect())
    assert (
        max(get_shuffle_row_counts(winners_df))
        < n_winners + 0.03 * Inputs(spark, sample_data).claims.count()
    )
