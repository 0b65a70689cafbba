"""Tests for the tracked build: stored tables, reruns, resuming and cleanup."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from claimtrail import Inputs, JourneyBuild, Warehouse, clean_up
from claimtrail.catalogue import load_sql_statement
from claimtrail.operators.assembly import assemble_journey
from claimtrail.operators.steps import INTERMEDIATE_STEPS, STEPS, ClassStep, DetailStep
from claimtrail.plans.build import CHECK_TABLES
from claimtrail.plans.signoff import StoredBuild
from claimtrail.plans.tracker import TRACKER_TABLE
from claimtrail.reports import access, market, prescribers
from claimtrail.sources.schemas import SchemaError
from claimtrail.sources.warehouse import TableExistsError
from claimtrail.study import DEFAULT_STUDY
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def built_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("built")


@pytest.fixture(scope="module")
def build(spark, awkward_data, built_folder) -> JourneyBuild:
    build = JourneyBuild(
        Inputs(spark, awkward_data), DEFAULT_STUDY, Warehouse(spark, str(built_folder))
    )
    build.run()
    build.publish_checks()
    return build


@pytest.fixture
def earlier_target(build, built_folder, tmp_path) -> Path:
    """Copy a completed build to a path not registered in the session catalog, simulating a restart."""
    return shutil.copytree(built_folder, tmp_path / "a target")


def test_each_table_matches_reference_sql(build, awkward_data):
    for step in INTERMEDIATE_STEPS:
        assert_matches_statement(
            build.warehouse.read(step.table), step.table, awkward_data
        )
    assert_matches_statement(
        build.warehouse.read("patient_journey"), "sort_journey", awkward_data
    )


def test_tracker_logs_each_table(build, awkward_data):
    tracker_df = build.tracker.read()
    assert_matches_statement(
        tracker_df.drop("completed_time"), "built_table_sizes", awkward_data
    )
    assert (
        tracker_df.dtypes[2] == ("completed_time", "timestamp_ntz")
        and tracker_df.dropna().count() == 10
    )


def test_qc_tables_are_written(build, awkward_data):
    counts_df, grain_df, distribution_df = map(build.warehouse.read, CHECK_TABLES)
    assert collect_sorted_rows(counts_df, "step", "row_count") == collect_sorted_rows(
        build.tracker.read(), "step", "row_count"
    )
    assert collect_sorted_rows(grain_df, "tie_mode", "is_unique") == [("one", True)]
    assert_matches_statement(distribution_df, "qc_distribution", awkward_data)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (access.plan_scorecard, "plan_access_scorecard"),
        (access.secondary_savings, "secondary_payer_savings"),
        (market.class_flow, "class_attempt_to_fill_flow"),
        (prescribers.top_prescribers, "top_prescribers"),
    ],
)
def test_reports_run_on_stored_journey(build, awkward_data, report, statement):
    assert_matches_statement(
        report(build.warehouse.read("patient_journey")), statement, awkward_data
    )


def test_stored_tables_join_on_patient_id_without_shuffle(
    build, without_broadcasts, capsys
):
    build.warehouse.read("first_attempt").join(
        build.warehouse.read("first_fill"), "patient_id"
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_keep_repeats_build_matches_join_of_intermediate_tables(spark, awkward_data):
    inputs = Inputs(spark, awkward_data)
    study = replace(DEFAULT_STUDY, keep_repeats=True)
    build = JourneyBuild(inputs, study, Warehouse.at(spark, None))
    build.run()
    build.publish_checks()
    assert_matches_statement(
        build.warehouse.read("qc_step_counts"), "qc_step_counts", awkward_data
    )
    details, flags = (
        {
            step.milestone: build.warehouse.read(step.table)
            for step in STEPS
            if isinstance(step, step_type)
        }
        for step_type in (DetailStep, ClassStep)
    )
    joined_df = assemble_journey(details, flags, inputs.claims, study)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        build.warehouse.read("patient_journey")
    )


def test_missing_input_column_raises_before_any_write(spark, awkward_data, tmp_path):
    inputs = Inputs(spark, awkward_data, pharmacies=spark.range(1).toDF("pharmacy_id"))
    with pytest.raises(SchemaError, match="pharmacies has no column chnl_cd"):
        JourneyBuild(inputs, DEFAULT_STUDY, Warehouse(spark, str(tmp_path)))
    assert get_file_mtimes(tmp_path) == {}


def test_rerun_without_overwrite_leaves_files_unchanged(
    spark, awkward_data, earlier_target
):
    mtimes_before = get_file_mtimes(earlier_target)
    build = JourneyBuild(
        Inputs(spark, awkward_data),
        DEFAULT_STUDY,
        Warehouse(spark, str(earlier_target)),
    )
    with pytest.raises(TableExistsError):
        build.run()
    assert build.resume() == []
    assert get_file_mtimes(earlier_target) == mtimes_before


def test_resume_completes_interrupted_rerun_and_replaces_stale_tables(
    spark, awkward_data, sample_data, earlier_target, monkeypatch
):
    def create_build() -> JourneyBuild:
        return JourneyBuild(
            Inputs(spark, sample_data),
            DEFAULT_STUDY,
            Warehouse(spark, str(earlier_target)),
        )

    interrupted_build = create_build()
    original_append = interrupted_build.warehouse.append

    def append_or_fail_at_fill_step(name, df):
        if df.first().step >= "3A":
            raise OSError("the storage went away")
        original_append(name, df)

    monkeypatch.setattr(
        interrupted_build.warehouse, "append", append_or_fail_at_fill_step
    )
    with pytest.raises(OSError):
        interrupted_build.run(overwrite=True)
    completed_mtimes = [
        get_file_mtimes(earlier_target / step.table) for step in STEPS[:4]
    ]

    resumed_build = create_build()
    assert tuple(resumed_build.resume()) == STEPS[4:]
    assert [
        get_file_mtimes(earlier_target / step.table) for step in STEPS[:4]
    ] == completed_mtimes
    sizes_sql = load_sql_statement("built_table_sizes")
    expected_tracker_rows = run_sql(sizes_sql, awkward_data) + run_sql(
        sizes_sql, sample_data
    )
    assert_same_rows(
        resumed_build.tracker.read().drop("completed_time").collect(),
        expected_tracker_rows,
    )
    assert_matches_statement(
        resumed_build.warehouse.read("first_fill"), "first_fill", sample_data
    )
    assert_matches_statement(
        resumed_build.warehouse.read("patient_journey"), "sort_journey", sample_data
    )
    assert_matches_statement(
        resumed_build.warehouse.read("qc_distribution"), "qc_distribution", sample_data
    )


def test_overwrite_leaves_no_stale_qc_results(spark, empty_data, earlier_target):
    warehouse = Warehouse(spark, str(earlier_target))
    JourneyBuild(
        Inputs(spark, empty_data), DEFAULT_STUDY, warehouse, intermediates=False
    ).run(overwrite=True)
    assert [
        collect_sorted_rows(warehouse.read(table), "row_count")
        for table in CHECK_TABLES[:2]
    ] == [[(0,)], [(0,)]]
    assert warehouse.read("qc_distribution").isEmpty()
    stored_build = StoredBuild(
        Warehouse(
            spark,
            str(shutil.copytree(earlier_target, earlier_target.with_name("later"))),
        )
    )
    assert (
        len(stored_build.preview().columns) == 88 and stored_build.preview().isEmpty()
    )


def test_stored_build_preview_and_sign_off_need_only_target_directory(
    spark, build, built_folder, tmp_path
):
    target = shutil.copytree(
        built_folder, tmp_path / "target", ignore=shutil.ignore_patterns("first_fill")
    )
    mtimes_before = get_file_mtimes(target)
    stored_build = StoredBuild(Warehouse(spark.newSession(), str(target)))
    journeys = build.warehouse.read("patient_journey").collect()
    assert (
        stored_build.preview(20).collect()
        == sorted(journeys, key=lambda row: (row.patient_id, row.product_group))[:20]
    )
    report_df = stored_build.sign_off()
    assert collect_sorted_rows(
        report_df.filter("NOT passed"), "item", "found_count", "is_kept"
    ) == [("3A", None, False)]
    assert (
        report_df.filter("passed").count() == 10
        and report_df.filter("is_kept").count() == 9
    )
    assert get_file_mtimes(target) == mtimes_before


def test_stored_build_without_journey_table_fails_two_checks(
    spark, build, built_folder, tmp_path
):
    target = shutil.copytree(
        built_folder,
        tmp_path / "target",
        ignore=shutil.ignore_patterns("patient_journey"),
    )
    report_df = StoredBuild(Warehouse(spark, str(target))).check()
    assert collect_sorted_rows(report_df.filter("NOT passed"), "item") == [
        ("5",),
        ("grain",),
    ]


def test_resume_without_prior_build_does_not_overwrite(spark, awkward_data):
    warehouse = Warehouse.at(spark, None)
    warehouse.write("patient_journey", spark.range(1))
    with pytest.raises(TableExistsError):
        JourneyBuild(Inputs(spark, awkward_data), DEFAULT_STUDY, warehouse).resume()


def test_resume_with_different_settings_raises(spark, awkward_data, earlier_target):
    study = replace(DEFAULT_STUDY, basket=["QUORVEX"])
    with pytest.raises(ValueError, match="other settings"):
        JourneyBuild(
            Inputs(spark, awkward_data), study, Warehouse(spark, str(earlier_target))
        ).resume()


def test_clean_up_drops_only_requested_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for table in (
        "first_fill",
        "new_to_class_fill",
        "patient_journey",
        TRACKER_TABLE,
        "analyst_notes",
    ):
        warehouse.write(table, spark.range(1))
    assert clean_up(warehouse) == clean_up(warehouse) == []
    assert {path.name for path in tmp_path.iterdir()} == {
        "_tables",
        "patient_journey",
        TRACKER_TABLE,
        "analyst_notes",
    }
    assert clean_up(warehouse, journey=True, tracker=True) == []
    assert {path.name for path in tmp_path.iterdir()} == {"_tables", "analyst_notes"}


def test_clean_up_skips_and_reports_unmanaged_directories(spark, earlier_target):
    mtimes_before = get_file_mtimes(earlier_target)
    assert len(clean_up(Warehouse(spark, str(earlier_target)))) == 9
    assert get_file_mtimes(earlier_target) == mtimes_before
