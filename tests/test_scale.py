"""Tests comparing skew-safe operators with naive equivalents and checking query plan shapes that matter at scale."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, row_number, spark_partition_id, when

from claimtrail import Inputs, Warehouse, patient_journey
from claimtrail.catalogue import get_all_queries
from claimtrail.operators.components import connected_components
from claimtrail.operators.joins import (
    MAX_BROADCAST_BYTES_KEY,
    estimate_memory_bytes,
    lookup_join,
)
from claimtrail.operators.repeats import repeat_rows
from claimtrail.operators.sequencing import with_next_value, with_row_number
from claimtrail.study import DEFAULT_STUDY
from tests.support import claim, collect_sorted_rows, write_tables


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 6,000 rows, half sharing one hot key and some with a null key."""
    key = when(col("id") % 2 == 0, 50).when(col("id") % 7 != 0, col("id") % 101)
    return spark.range(6000).select(
        key.alias("key"), F.hash("id").cast("string").alias("position"), "id"
    )


def get_max_partition_size(df) -> int:
    return max(
        Counter(
            row[-1]
            for row in df.withColumn("partition", spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(
    spark, skewed, without_broadcasts, plan_of, how
):
    lookup = spark.range(40, 60).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(skewed, lookup, ["key"], how)
    assert "Broadcast" not in plan_of(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


def test_join_side_size_is_measured_unless_estimate_is_clearly_small(spark):
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, 100_000)
    try:
        assert estimate_memory_bytes(spark.range(10**6).filter("id < 10")) < 1000
        assert (
            estimate_memory_bytes(
                spark.range(1000).selectExpr("repeat(string(id), 500)")
            )
            > 1_000_000
        )
    finally:
        spark.conf.unset(MAX_BROADCAST_BYTES_KEY)


def test_with_row_number_matches_window_and_splits_hot_key(skewed):
    df = skewed.dropna()
    numbered = with_row_number(df, ["key"], ["position"], "number")
    window = Window.partitionBy("key").orderBy("position")
    assert collect_sorted_rows(numbered) == collect_sorted_rows(
        df.withColumn("number", row_number().over(window))
    )
    assert get_max_partition_size(numbered) < 1500


def test_with_next_value_matches_window_lead(skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key").orderBy("position")
    actual = with_next_value(df, ["key"], ["position"], "id", "next")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        df.withColumn("next", lead("id").over(window))
    )


def test_repeat_rows_distributes_large_repeat_counts_across_partitions(spark):
    counts = [1, 9, 10, 11, 20, 1001]
    df = spark.createDataFrame(
        [(1, count) for count in counts], "patient_id long, times long"
    )
    repeated = repeat_rows(df, col("times"), rows_per_piece=10)
    assert Counter(times for _, times in collect_sorted_rows(repeated)) == {
        count: count for count in counts
    }
    assert get_max_partition_size(repeated) < 250


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)] + [
        (1000, leaf) for leaf in range(1001, 1400)
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)] + [
        (7, 7),
        (5000, 5000),
        (1, 0),
    ]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    actual = {}
    for node, label in collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        actual.setdefault(label, set()).add(node)
    assert {frozenset(nodes) for nodes in actual.values()} == {
        frozenset(members) for members in expected.values() if len(members) > 1
    }
    assert all(label == min(nodes) for label, nodes in actual.items())


def test_long_handoff_chain_forms_single_network(spark, tmp_path):
    prescribers = random.Random(2).sample(range(1, 10**6), 40)
    claims = [
        claim(
            2 * patient + offset,
            patient,
            "2023-01-01",
            status,
            provider_id=prescribers[patient + offset],
        )
        for patient in range(39)
        for offset, status in enumerate(["RJ", "PD"])
    ]
    networks = get_all_queries()["prescriber_handoff_networks"](
        spark, write_tables(tmp_path, rx_claims=claims)
    )
    assert collect_sorted_rows(networks) == [
        (prescriber, min(prescribers), 40, 39) for prescriber in sorted(prescribers)
    ]


@pytest.mark.parametrize("query", ["join_milestones", "join_class_flags"])
def test_step_table_joins_scan_fact_table_once(spark, awkward_data, query):
    claims = Inputs(spark, awkward_data).claims
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_inputs = Inputs(
        spark, awkward_data, rx_claims=claims.mapInArrow(count_rows, claims.schema)
    )
    get_all_queries()[query](spark, instrumented_inputs).collect()
    assert rows_read.value == claims.count()


def test_join_winning_claim_shuffles_only_basket_claims(spark, sample_data, plan_of):
    # This threshold allows broadcasting the basket's drug codes, but not its thousands of join keys.
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, 20_000)
    try:
        plan = plan_of(get_all_queries()["join_winning_claim"](spark, sample_data))
    finally:
        spark.conf.unset(MAX_BROADCAST_BYTES_KEY)
    assert re.search(
        r"(?s)Exchange hashpartitioning\(_key.*BroadcastHashJoin \[ndc_cd.*rx_claims.parquet",
        plan,
    )
    assert plan.count("rx_claims.parquet") == 1


def test_journey_scans_fact_table_once_and_shuffles_claims_twice(
    spark, sample_data, plan_of
):
    plan = plan_of(
        patient_journey(Inputs(spark, sample_data), DEFAULT_STUDY).repartition(
            8, "patient_id"
        )
    )
    scans = [line for line in plan.splitlines() if "rx_claims.parquet" in line]
    assert len(scans) == 1
    assert any(
        "In(claim_typ" in scan and "IsNotNull(patient_id)" in scan for scan in scans
    )
    assert plan.count("Exchange hashpartitioning(patient_id") == 2
    assert not re.search("payer_msg|SortMergeJoin|NestedLoop|Cartesian|Python", plan)


def test_claims_bucketed_by_patient_are_not_shuffled(spark, sample_data, plan_of):
    claims = Warehouse.at(spark, None).write(
        "claims", Inputs(spark, sample_data).claims, cluster_by=["patient_id"]
    )
    plan = plan_of(
        patient_journey(Inputs(spark, sample_data, rx_claims=claims), DEFAULT_STUDY)
    )
    assert "Exchange hashpartitioning(patient_id" not in plan


def test_report_prunes_unused_columns(spark, sample_data, plan_of):
    plan = plan_of(get_all_queries()["journey_funnel"](spark, sample_data))
    assert plan.count("rx_claims.parquet") == 1
    assert not re.search("SortAggregate|reject_cd|final_opc", plan)


def test_top_prescribers_applies_group_limit_before_shuffle(
    spark, sample_data, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(get_all_queries()["top_prescribers"](spark, sample_data)),
    )
