"""Tests for query guarantees beyond row content: sort order, timestamps and persisted intermediate tables."""

from datetime import datetime, timezone

import pyarrow.parquet as pq

from claimtrail import Inputs, patient_journey
from claimtrail.catalogue import get_all_queries
from claimtrail.study import DEFAULT_STUDY, MILESTONES
from tests.support import collect_sorted_rows

QUERIES = get_all_queries()


def read_rows_by_file(table_dir, *columns: str) -> list[list[tuple]]:
    tables = [
        pq.read_table(file, columns=list(columns))
        for file in table_dir.glob("*.parquet")
    ]
    return [
        list(zip(*table.to_pydict().values())) for table in tables if table.num_rows
    ]


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def test_sort_journey_orders_by_patient_and_product_group(spark, sample_data):
    keys = [
        (row.patient_id, row.product_group)
        for row in QUERIES["sort_journey"](spark, sample_data).collect()
    ]
    assert keys == sorted(keys)


def test_clustered_write_sorts_files_and_colocates_patient_rows(
    spark, sample_data, tmp_path
):
    QUERIES["clustered_write"](spark, sample_data, target=str(tmp_path))
    rows_by_file = read_rows_by_file(
        tmp_path / "first_fill", "patient_id", "product_group"
    )
    patient_ids = [
        patient_id for rows in rows_by_file for patient_id in {row[0] for row in rows}
    ]
    assert len(rows_by_file) > 1 and len(patient_ids) == len(set(patient_ids))
    assert all(rows == sorted(rows, key=nulls_first) for rows in rows_by_file)


def test_basket_claims_are_range_partitioned_and_sorted(spark, sample_data, tmp_path):
    QUERIES["basket_claims_table"](spark, sample_data, target=str(tmp_path))
    rows_by_file = read_rows_by_file(
        tmp_path / "basket_claims", "patient_id", "product_group", "seq"
    )
    concatenated_rows = [row for rows in sorted(rows_by_file) for row in rows]
    assert len(rows_by_file) > 1 and concatenated_rows == sorted(concatenated_rows)


def test_completion_time_is_wall_clock_time_after_write(spark, awkward_data, tmp_path):
    QUERIES["completion_time"](spark, awkward_data, target=str(tmp_path))
    [[(completed_time,)]] = read_rows_by_file(tmp_path / "qc_tracker", "completed_time")
    last_write_time = max(
        file.stat().st_mtime
        for file in (tmp_path / "patient_journey").glob("*.parquet")
    )
    assert (
        last_write_time
        <= completed_time.replace(tzinfo=timezone.utc).timestamp()
        <= datetime.now().timestamp()
    )


def test_exclusion_audit_quarantines_exactly_the_invalid_rows(
    spark, awkward_data, tmp_path
):
    report_df = QUERIES["claims_exclusion_audit"](
        spark, awkward_data, target=str(tmp_path)
    )
    invalid_counts_df = (
        report_df.filter("reason NOT IN ('usable', 'outside_basket')")
        .groupBy("reason")
        .sum("row_count")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "claim_quarantine"))
    assert (
        collect_sorted_rows(quarantine_df.groupBy("reason").count())
        == collect_sorted_rows(invalid_counts_df)
        != []
    )
    assert (
        quarantine_df.drop("reason")
        .exceptAll(Inputs(spark, awkward_data).loaded_claims)
        .isEmpty()
    )


def test_preview_is_stored_with_all_columns(spark, sample_data, tmp_path):
    QUERIES["preview_journey"](spark, sample_data, target=str(tmp_path))
    preview_df = spark.read.parquet(str(tmp_path / "journey_preview"))
    journey_df = patient_journey(Inputs(spark, sample_data), DEFAULT_STUDY)
    expected = sorted(
        journey_df.collect(), key=lambda row: (row.patient_id, row.product_group)
    )[:1000]
    assert len(preview_df.columns) == 88 and preview_df.collect() == expected


def test_stored_flags_match_class_definition_chosen_per_milestone(
    spark, sample_data, tmp_path
):
    report_df = QUERIES["class_definition_impact"](
        spark, sample_data, target=str(tmp_path), appr_class="unlisted"
    )
    chosen_rows = collect_sorted_rows(
        report_df.filter("is_chosen AND new_to_class > 0"),
        "milestone",
        "product_group",
        "new_to_class",
    )
    journey_df = spark.read.parquet(str(tmp_path / "patient_journey"))
    for milestone in MILESTONES:
        flag_counts_df = (
            journey_df.filter(f"{milestone.class_flag} = 'Y'")
            .groupBy("product_group")
            .count()
        )
        assert collect_sorted_rows(flag_counts_df) == [
            row[1:] for row in chosen_rows if row[0] == milestone.tag
        ]
        assert journey_df.filter(
            f"isnull({milestone.class_flag}) != isnull({milestone.column('seq')})"
        ).isEmpty()
    assert len(journey_df.columns) == 88 and {row[0] for row in chosen_rows} == {
        "rx",
        "fill",
    }
