"""Tests for outlier and change-point detection on synthetic QC tracker histories."""

import random
from datetime import datetime, timedelta

import pytest

from claimtrail import Inputs, Warehouse
from claimtrail.catalogue import get_all_queries
from claimtrail.cli import main
from claimtrail.plans.tracker import TRACKER_TABLE
from claimtrail.quality.anomalies import (
    Tolerance,
    group_anomalies_into_incidents,
    detect_count_anomalies,
)
from tests.support import (
    assert_matches_statement,
    claim,
    collect_sorted_rows,
    write_tables,
)

LINEAR_SERIES = [1000 + 7 * run for run in range(30)]


def history(step: str = "5", **series: list[int]) -> list[dict]:
    start = datetime(2020, 1, 1)
    return [
        {
            "step": step,
            "table_name": name,
            "completed_time": start + timedelta(days=run),
            "row_count": count,
        }
        for name, counts in series.items()
        for run, count in enumerate(counts)
    ]


def create_qc_tracker(spark, data_dir, **series: list[int]):
    return Inputs(
        spark, write_tables(data_dir, qc_tracker=history(**series) * 2)
    ).qc_tracker


def test_linear_trends_are_not_flagged(spark, tmp_path):
    series = {
        f"by_{slope}": [slope * run for run in range(25)]
        for slope in (0, 1, 1000, 2**58)
    }
    verdicts_df = detect_count_anomalies(
        create_qc_tracker(spark, tmp_path, falling=LINEAR_SERIES[::-1], **series)
    )
    assert collect_sorted_rows(verdicts_df.groupBy("verdict").count()) == [
        ("ok", 85),
        ("unjudged", 45),
    ]


def test_distinguishes_transient_faults_from_level_shifts(spark, tmp_path):
    doubled = LINEAR_SERIES.copy()
    emptied = LINEAR_SERIES.copy()
    doubled[12], doubled[14], emptied[15:17] = (
        2 * LINEAR_SERIES[12],
        2 * LINEAR_SERIES[14],
        [0, 0],
    )
    shifted = [100] * 12 + [300] * 12
    recent = [100] * 12 + [10] * 2
    verdicts_df = detect_count_anomalies(
        create_qc_tracker(
            spark,
            tmp_path,
            doubled=doubled,
            emptied=emptied,
            shifted=shifted,
            recent=recent,
        )
    )
    incidents_df = group_anomalies_into_incidents(verdicts_df).selectExpr(
        "table_name",
        "incident_no",
        "day(first_time) - 1",
        "verdict",
        "kind",
        "flagged_counts",
        "round(level_ratio, 1)",
    )
    assert collect_sorted_rows(incidents_df) == [
        ("doubled", 1, 12, "high", "fault", 1, 2.1),
        ("doubled", 2, 14, "high", "fault", 1, 2.1),
        ("emptied", 1, 15, "low", "fault", 2, 0.0),
        ("recent", 1, 12, "low", "open", 2, 0.1),
        ("shifted", 1, 12, "high", "shift", 5, 3.0),
    ]


def test_tolerance_is_inclusive_and_configurable(spark, tmp_path):
    tracker_df = create_qc_tracker(
        spark,
        tmp_path,
        at=[100] * 9 + [110],
        beyond=[100] * 9 + [111],
        short=[100] * 3 + [106],
    )
    is_high = "verdict = 'high'"
    assert collect_sorted_rows(
        detect_count_anomalies(tracker_df).filter(is_high), "table_name"
    ) == [("beyond",)]
    assert (
        detect_count_anomalies(tracker_df, Tolerance(history=3, percent=5))
        .filter(is_high)
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="odd number"):
        Tolerance(history=8)


@pytest.mark.parametrize("query", ["tracker_anomalies", "tracker_incidents"])
def test_random_histories_with_ties_and_extreme_counts_match_reference_sql(
    spark, tmp_path, query
):
    rng = random.Random(0)
    counts = [*[100] * 9, 99, 101, 0, 200, 200, 200, -5, 2**63 - 1, -(2**63)]
    rows = history(a=rng.choices(counts, k=300), A=rng.choices(counts, k=50)) + history(
        a=rng.choices(counts, k=300)
    )
    data_dir = write_tables(
        tmp_path, qc_tracker=rows + history("5 ", a=rng.choices(counts[-3:], k=60))
    )
    assert_matches_statement(get_all_queries()[query](spark, data_dir), query, data_dir)


def test_build_warns_on_anomalous_row_count(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        rx_claims=[claim(1, 1, "2023-01-01")],
        qc_tracker=history(patient_journey=LINEAR_SERIES),
    )
    Warehouse(spark, str(tmp_path / "out")).write(
        TRACKER_TABLE, Inputs(spark, data_dir).qc_tracker
    )
    main(
        [
            "build",
            "--data",
            data_dir,
            "--target",
            str(tmp_path / "out"),
            "--journey-only",
        ]
    )
    assert "|low" in capsys.readouterr().out.partition("Unusual row counts:")[2]
