"""Tests for table metrics collected on write and the data quality checks that use them."""

import re
import shutil
import time
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimtrail import Inputs, JourneyBuild, Warehouse, clean_up
from claimtrail.cli import main
from claimtrail.operators.steps import STEPS
from claimtrail.plans.signoff import StoredBuild
from claimtrail.plans.tracker import Tracker
from claimtrail.quality.profiles import content_checksum, reconcile_row_counts
from claimtrail.study import DEFAULT_STUDY
from tests.support import (
    claim,
    count_spark_jobs,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

# One duplicated claim, one other journey, one claim with a null patient and one with a null date.
CLAIMS = [*[claim(1, 1, "2023-01-01")] * 2, claim(2, 2, "2023-02-01", "RJ")]
CLAIMS += [claim(3, None, "2023-03-01"), claim(4, 4, None)]


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory) -> JourneyBuild:
    base_dir = tmp_path_factory.mktemp("profiled")
    inputs = Inputs(spark, write_tables(base_dir / "data", rx_claims=CLAIMS))
    build = JourneyBuild(
        inputs,
        replace(DEFAULT_STUDY, keep_repeats=True),
        Warehouse(spark, str(base_dir / "target")),
    )
    build.run()
    return build


def create_keys_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id AS patient_id", "'P' AS product_group", "string(id) AS first_rx_seq"
    )


@pytest.mark.parametrize("cluster_by", [[], ["patient_id"]])
@pytest.mark.parametrize("count", [0, 1000])
def test_tracking_adds_only_one_job_for_log_entry(spark, cluster_by, count):
    tracker = Tracker(Warehouse.at(spark, None))
    df = create_keys_df(spark, count)
    tracker.start_build("a test")
    baseline_jobs = count_spark_jobs(
        spark, lambda: tracker.warehouse.write("plain", df, cluster_by=cluster_by)
    )
    assert (
        count_spark_jobs(spark, lambda: tracker.store(STEPS[0], df, cluster_by))
        == baseline_jobs + 1
    )
    assert (
        collect_sorted_rows(tracker.read(), "row_count")
        == [(count,)]
        == [(tracker.warehouse.read(STEPS[0].table).count(),)]
    )


def test_metrics_are_collected_after_last_shuffle(spark, monkeypatch):
    warehouse = Warehouse.at(spark, None)
    monkeypatch.setattr(warehouse, "_save", save_spy := Mock(wraps=warehouse._save))
    metric_exprs = [F.count("*").alias("rows")]
    assert warehouse.write_measured(
        "keys", create_keys_df(spark, 9), metric_exprs, cluster_by=["patient_id"]
    ) == {"rows": 9}
    assert re.search(
        r"CollectMetrics \(\d+\)\s+\+- Exchange",
        get_physical_plan(save_spy.call_args.args[1]),
    )


def test_metrics_fall_back_to_table_scan_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr("claimtrail.sources.warehouse._REPORT_SECONDS", 0.01)
    monkeypatch.setattr(
        Observation, "get", property(lambda observation: time.sleep(5) or {"rows": -1})
    )
    metrics = Warehouse.at(spark, None).write_measured(
        "keys", create_keys_df(spark, 9), [F.count("*").alias("rows")]
    )
    assert metrics == {"rows": 9}


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def compute_checksum(*rows) -> str:
        df = spark.sql(
            f"SELECT int(a) AS a, int(b) AS b FROM VALUES {', '.join(rows)} AS t(a, b)"
        )
        return df.agg(content_checksum(df)).first()[0]

    assert compute_checksum("(1, NULL)", "(2, 3)") == compute_checksum(
        "(2, 3)", "(1, NULL)"
    )
    assert (
        len(
            {
                compute_checksum("(1, NULL)"),
                compute_checksum("(NULL, 1)"),
                compute_checksum(*["(1, NULL)"] * 3),
            }
        )
        == 3
    )


def test_reconciliation_accounts_for_dropped_rows_and_reports_duplicates_as_surplus(
    build,
):
    report = reconcile_row_counts(build.tracker.profiles()).filter(
        col("step").isin("1A", "1B", "4A", "5")
    )
    columns = (
        "step",
        "row_count",
        "unknown_patient_rows",
        "unsequenced_rows",
        "expected_rows",
        "surplus_rows",
    )
    assert collect_sorted_rows(report, *columns) == [
        ("1A", 4, 1, 1, None, None),
        ("1B", 3, 0, 0, 2, 1),
        ("4A", 4, 1, 1, 4, 0),
        ("5", 9, 0, 0, 3, 6),
    ]


def test_verify_detects_modified_values_when_row_counts_match(spark, build, tmp_path):
    ignore_data_files = shutil.ignore_patterns("*.parquet", "*.crc")
    target = shutil.copytree(
        build.warehouse.location.removeprefix("file:"),
        tmp_path / "target",
        ignore=lambda directory, names: (
            ignore_data_files(directory, names)
            if directory.endswith("first_fill")
            else []
        ),
    )
    modified_fills = build.warehouse.read("first_fill").replace("QUORVEX", "TELBRANO")
    modified_fills.write.parquet(str(target / "first_fill"), mode="append")

    stored_build = StoredBuild(Warehouse(spark, str(target)))
    results = collect_sorted_rows(
        stored_build.verify(), "is_intact", "step", "written_rows", "found_rows"
    )
    assert (
        results[0] == (False, "3A", 3, 3)
        and [row[0] for row in results[1:]] == [True] * 9
    )
    with pytest.raises(SystemExit, match="not as it was written"):
        main(["sign-off", "--target", str(target), "--verify"])


def test_profiles_are_scoped_to_current_build_and_existing_tables(spark):
    tracker = Tracker(Warehouse.at(spark, None))
    tracker.start_build("first")
    tracker.store(STEPS[0], create_keys_df(spark, 5))
    tracker.start_build("second")
    assert tracker.profiles().isEmpty()
    tracker.store(STEPS[0], create_keys_df(spark, 7), overwrite=True)
    assert collect_sorted_rows(
        tracker.profiles(), "step", "row_count", "first_seq", "last_seq"
    ) == [("1A", 7, "0", "6")]
    clean_up(tracker.warehouse)
    assert tracker.profiles().isEmpty()
