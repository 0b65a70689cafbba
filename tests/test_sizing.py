"""Tests that larger inputs increase the task count rather than the memory used per task."""

import re
import uuid
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import least, lit

from claimtrail import Inputs, JourneyBuild, Warehouse
from claimtrail.operators.sizing import (
    MAX_TASK_BYTES_KEY,
    deduplicate_wide_rows,
    estimate_task_count,
)
from claimtrail.operators.timeline import build_basket_timelines
from claimtrail.plans.history import ClaimHistory
from claimtrail.plans.loading import StoredFact
from claimtrail.session import SHUFFLE_PARTITIONS_KEY, cached, clone_session
from claimtrail.streaming.landing import ClaimsLanding
from claimtrail.study import DEFAULT_STUDY
from tests.support import (
    NO_BROADCASTS,
    assert_matches_statement,
    claim,
    get_physical_plan,
    collect_sorted_rows,
    update,
    write_tables,
)

NUM_CLAIMS = 3000
NUM_PARTITIONS = 2


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    claims = [
        claim(n, n // 2 or None, "2023-01-01", ndc=("Q1", "T1")[n % 2])
        for n in range(NUM_CLAIMS)
    ]
    updates = [
        update(n, "UD"[n % 2], claim(n, n, "2023-02-01"))
        for n in range(0, NUM_CLAIMS, 3)
    ]
    baskets = [
        {"basket_nm": name, "product_group": group}
        for name in "AB"
        for group in ("QUORVEX", "TELBRANO")
    ]
    tables = {
        "rx_claims": claims + claims[:50],
        "claim_updates": updates,
        "market_baskets": baskets,
    }
    return write_tables(tmp_path_factory.mktemp("sized"), **tables)


@pytest.fixture(scope="module")
def inputs(spark, data) -> Inputs:
    """Return the input tables in a session with far too few shuffle partitions for its per-task memory limit."""
    settings = {
        SHUFFLE_PARTITIONS_KEY: str(NUM_PARTITIONS),
        MAX_TASK_BYTES_KEY: "64000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    return Inputs(clone_session(spark, settings | NO_BROADCASTS), data)


def count_tasks_per_stage(spark, action) -> list[int]:
    """Run `action` and return the task count of each executed stage, in stage order."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        stage.numTasks
        for stage in map(tracker.getStageInfo, sorted(stage_ids))
        if stage and stage.numCompletedTasks
    ]


def test_task_count_scales_with_input_size(inputs):
    claims = inputs.loaded_claims
    assert estimate_task_count(claims) > 2 * NUM_PARTITIONS
    assert (
        estimate_task_count(claims.union(claims)) >= 2 * estimate_task_count(claims) - 1
    )
    assert (
        estimate_task_count(
            inputs.spark.createDataFrame(
                inputs.spark.sparkContext.emptyRDD(), "id long"
            )
        )
        == NUM_PARTITIONS
    )


def test_deduplication_shuffles_once_without_map_side_aggregation(inputs):
    deduplicated = deduplicate_wide_rows(inputs.loaded_claims, ["patient_id"])
    assert re.findall(
        r"(HashAggregate|Exchange) \(", get_physical_plan(deduplicated)
    ) == ["HashAggregate"] * 2 + ["Exchange"]
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        inputs.loaded_claims.distinct()
    )


def test_heavily_duplicated_rows_are_deduplicated_per_split(spark):
    df = spark.range(3_000_000, numPartitions=8).select(
        least("id", lit(5)).alias("key")
    )
    deduplicated = deduplicate_wide_rows(df, ["key"])
    assert re.search(
        r"hashpartitioning\(key#\w+, _split", get_physical_plan(deduplicated)
    )
    assert collect_sorted_rows(deduplicated) == [(key,) for key in range(6)]


def test_landing_task_count_scales_with_batch_size(inputs, data, tmp_path):
    job = ClaimsLanding(inputs.spark, str(tmp_path))
    batch = inputs.loaded_claims
    for _ in range(2):
        assert max(
            count_tasks_per_stage(inputs.spark, lambda: job.apply_batch(batch, 0))
        ) >= estimate_task_count(batch)
        assert_matches_statement(job.read(), "stream_claims_landing", data)
        assert collect_sorted_rows(job.quarantine(), "prim_claim_id", "reason") == [
            (0, "null_patient"),
            (1, "null_patient"),
        ]


def test_store_and_merge_task_counts_scale_with_fact_table_size(inputs, data, tmp_path):
    fact = StoredFact(inputs.spark, str(tmp_path))
    num_tasks = estimate_task_count(inputs.loaded_claims)
    assert (
        count_tasks_per_stage(inputs.spark, lambda: fact.store(inputs.loaded_claims))[
            -1
        ]
        == num_tasks
    )
    assert (
        count_tasks_per_stage(inputs.spark, lambda: fact.merge(inputs.claim_updates))[
            -1
        ]
        >= num_tasks
    )
    assert_matches_statement(fact.read(), "claims_merge_updates", data)


def test_write_and_read_task_counts_scale_with_history_size(inputs, data, tmp_path):
    history = ClaimHistory(inputs.spark, str(tmp_path))
    num_tasks = estimate_task_count(inputs.loaded_claims)
    assert (
        count_tasks_per_stage(
            inputs.spark, lambda: history.start(inputs.loaded_claims)
        )[-1]
        == num_tasks
    )
    assert (
        count_tasks_per_stage(
            inputs.spark, lambda: history.apply(inputs.claim_updates)
        )[-1]
        >= num_tasks
    )
    assert history.versions().rdd.getNumPartitions() >= num_tasks
    assert_matches_statement(history.as_of("9999-01-01"), "claims_merge_updates", data)


def test_basket_timeline_partition_count_scales_with_fact_table_size(inputs, data):
    session = clone_session(inputs.spark, dict.fromkeys(NO_BROADCASTS, str(2**20)))
    timelines = build_basket_timelines(Inputs(session, data), DEFAULT_STUDY)
    assert timelines.rdd.getNumPartitions() > 2 * NUM_PARTITIONS
    assert_matches_statement(timelines, "journey_all_baskets", data)


def test_build_caches_each_claim_once_across_milestones(spark, tmp_path, monkeypatch):
    statuses_by_patient = {
        1: ["PD"],
        2: ["RJ", "PD"],
        3: ["RV", "PD"],
        4: ["RJ", "RV", "PD"],
        5: ["RJ"],
        6: ["RV"],
    }
    claims = [
        claim(10 * patient + day, patient, f"2023-01-0{day}", status)
        for patient, statuses in statuses_by_patient.items()
        for day, status in enumerate(statuses, start=1)
    ]
    data_dir = write_tables(tmp_path, rx_claims=claims)
    monkeypatch.setattr(
        "claimtrail.plans.build.cached", cache_spy := Mock(wraps=cached)
    )
    build = JourneyBuild(
        Inputs(spark, data_dir), DEFAULT_STUDY, Warehouse.at(spark, None)
    )
    build.run()
    cached_rows = collect_sorted_rows(
        cache_spy.call_args.args[0], "rx.seq", "appr.seq", "fill.seq"
    )
    assert sum(seq is not None for row in cached_rows for seq in row) == len(claims)
    assert_matches_statement(
        build.warehouse.read("patient_journey"), "sort_journey", data_dir
    )
