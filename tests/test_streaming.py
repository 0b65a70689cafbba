"""Tests for streaming jobs across micro-batches, restarts and failures."""

import os
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimtrail import Inputs, Study
from claimtrail.session import clone_session
from claimtrail.sources import schemas
from claimtrail.streaming import queries
from claimtrail.streaming.corrections import FirstFillCorrections
from claimtrail.streaming.feeds import (
    MAX_BATCH_BYTES_KEY,
    read_source_stream,
    read_parquet_stream,
)
from claimtrail.streaming.landing import ClaimsLanding
from claimtrail.streaming.monitors import (
    LiveJourneys,
    OpenRejections,
    WeeklyClaimStatus,
)
from claimtrail.study import DEFAULT_STUDY
from tests.support import (
    TABLE_SCHEMAS,
    assert_matches_statement,
    claim,
    collect_sorted_rows,
    update,
    write_table,
    write_tables,
)


class StreamingJobHarness:
    """Run a streaming job against an input directory, recreating the job on each run to simulate a restart."""

    def __init__(self, spark, base_dir: Path, job_type, data_dir: str) -> None:
        self.inputs = Inputs(spark, data_dir)
        self.folder = base_dir
        self.job_type = job_type
        self.table = (
            "claim_updates" if job_type is FirstFillCorrections else "rx_claims"
        )
        self.files = 0

    def job(self, **options):
        spark = self.inputs.spark
        target = str(self.folder / "job")
        if self.job_type is ClaimsLanding:
            return ClaimsLanding(spark, target)
        job = self.job_type(
            spark, target, self.inputs.products, DEFAULT_STUDY, **options
        )
        if self.job_type is FirstFillCorrections:
            job.seed(self.inputs.claims)
        return job

    def add_file(self, rows, dated: int | None = None) -> None:
        self.files += 1
        path = self.folder / "inbox" / f"{self.files}.parquet"
        write_table(path, self.table, rows)
        os.utime(path, (dated or self.files,) * 2)

    def stream(self):
        return read_parquet_stream(
            self.inputs.spark,
            str(self.folder / "inbox"),
            TABLE_SCHEMAS[self.table],
            files_per_batch=1,
        )

    def deliver(self, *rows):
        self.add_file(rows)
        return self.job().catch_up(self.stream())


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (ClaimsLanding, "stream_claims_landing"),
        (LiveJourneys, "stream_journey_upsert"),
        (WeeklyClaimStatus, "stream_weekly_claim_status"),
        (OpenRejections, "stream_open_rejections"),
        (FirstFillCorrections, "stream_first_fill_corrections"),
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_data, tmp_path, job_type, statement
):
    harness = StreamingJobHarness(spark, tmp_path, job_type, awkward_data)
    rows = pq.read_table(f"{awkward_data}/{harness.table}.parquet").to_pylist()
    for start in range(3):
        harness.add_file(rows[start::3])
    failing_job = harness.job(compact_after=1)
    apply_batch = failing_job.apply_batch

    def write_then_fail(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("the job was killed")

    failing_job.apply_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="the job was killed"):
        failing_job.catch_up(harness.stream())
    assert_matches_statement(
        harness.job().catch_up(harness.stream()), statement, awkward_data
    )


def test_landing_deduplicates_redeliveries_and_quarantines_invalid_rows(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, ClaimsLanding, write_tables(tmp_path)
    )
    harness.deliver(claim(1, 1, "2023-01-01"), claim(2, None, "2023-01-01"))
    landed_df = harness.deliver(
        claim(1, 1, "2023-01-01"),
        claim(1, 1, "2023-01-01", "RV"),
        claim(3, 1, None, None),
    )
    assert collect_sorted_rows(landed_df, "prim_claim_id", "claim_typ") == [
        (1, "PD"),
        (1, "RV"),
    ]
    assert collect_sorted_rows(
        harness.job().quarantine(), "prim_claim_id", "reason"
    ) == [(2, "null_patient"), (3, "unknown_status")]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, ClaimsLanding, write_tables(tmp_path)
    )
    harness.add_file([claim(1, 1, "2023-01-01")], dated=10**9)
    harness.job().catch_up(harness.stream())
    assert harness.deliver(claim(2, 1, "2023-01-01")).count() == 2


def test_job_cannot_resume_with_different_study(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveJourneys, write_tables(tmp_path))
    with pytest.raises(ValueError, match="other settings"):
        LiveJourneys(
            spark,
            harness.job().folder,
            harness.inputs.products,
            Study(basket=["TELBRANO"]),
        )


def test_late_arriving_claim_reassigns_new_to_class_flag(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveJourneys, write_tables(tmp_path))
    columns = ("product_group", "new_to_class_rx_flag", "new_to_class_fill_flag")
    assert collect_sorted_rows(
        harness.deliver(claim(1, 1, "2024-06-01")), *columns
    ) == [("QUORVEX", "Y", "Y")]
    updated_df = harness.deliver(claim(2, 1, "2021-01-01", "RJ", "T1"))
    assert collect_sorted_rows(updated_df, *columns) == [
        ("QUORVEX", "N", "Y"),
        ("TELBRANO", "Y", None),
    ]


def test_approval_closes_rejection_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, OpenRejections, write_tables(tmp_path)
    )
    rejections = [
        claim(patient_id, patient_id, "2023-05-01", "RJ") for patient_id in (1, 2, 3)
    ]
    assert collect_sorted_rows(
        harness.deliver(*rejections[:2], claim(4, 3, "2023-06-01", "RV")), "patient_id"
    ) == [(1,), (2,)]
    open_rejections_df = harness.deliver(*rejections, claim(5, 1, "2022-01-01"))
    assert collect_sorted_rows(open_rejections_df, "patient_id", "rejections") == [
        (2, 1)
    ]


def test_deleted_first_fill_is_replaced_and_not_restored_by_stale_update(
    spark, tmp_path
):
    paid_claims = [
        claim(1, 1, "2023-01-01"),
        claim(2, 1, "2023-02-01"),
        claim(3, 2, "2023-03-01"),
    ]
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        FirstFillCorrections,
        write_tables(tmp_path, rx_claims=paid_claims),
    )
    expected = [(1, "QUORVEX", date(2023, 2, 1), 2, 1)]
    deletes = [
        update(20, "D", {"prim_claim_id": 1}),
        update(21, "D", {"prim_claim_id": 3}),
    ]
    assert collect_sorted_rows(harness.deliver(*deletes)) == expected
    assert (
        collect_sorted_rows(harness.deliver(update(10, "U", claim(1, 1, "2022-01-01"))))
        == expected
    )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_restart_processes_new_files_regardless_of_initial_file_count(
    spark, tmp_path, files
):
    def add_file(index: int) -> None:
        write_table(
            tmp_path / "rx_claims.parquet" / f"{index}.parquet",
            "rx_claims",
            [claim(index, 1, "2023-01-01")],
        )

    spark = clone_session(spark, {MAX_BATCH_BYTES_KEY: "1"})
    for index in range(files):
        add_file(index)
    assert (
        queries.stream_claims_landing(
            spark, str(tmp_path), str(tmp_path / "job")
        ).count()
        == files
    )
    add_file(files)
    landed_df = queries.stream_claims_landing(
        spark, str(tmp_path), str(tmp_path / "job")
    )
    assert collect_sorted_rows(landed_df) == collect_sorted_rows(
        Inputs(spark, str(tmp_path)).loaded_claims
    )
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == files + 1
    assert {path.name for path in (tmp_path / "job").iterdir()} == {
        "checkpoint",
        "rx_claims",
        "quarantine",
    }


def test_backlog_is_split_by_max_batch_bytes(spark, tmp_path):
    for index in range(6):
        write_table(
            tmp_path / "rx_claims.parquet" / f"{index}.parquet",
            "rx_claims",
            [claim(index, 1, "2023-01-01")],
        )
    file_bytes = (tmp_path / "rx_claims.parquet/0.parquet").stat().st_size
    session = clone_session(spark, {MAX_BATCH_BYTES_KEY: str(file_bytes * 7 // 2)})
    assert (
        queries.stream_claims_landing(
            session, str(tmp_path), str(tmp_path / "job")
        ).count()
        == 6
    )
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == 2


def test_non_streamable_source_is_rejected(spark, empty_data):
    claims_df = Inputs(spark, empty_data).loaded_claims
    claims_df.createOrReplaceTempView("viewed_claims")
    for source in (claims_df, "viewed_claims"):
        with pytest.raises(ValueError, match="cannot be followed"):
            read_source_stream(spark, source, schemas.LOADED_CLAIMS)


def corrupt_files(files) -> int:
    """Corrupt the given test files so that any read fails, and return the number of files corrupted."""
    return sum(bool(file.write_bytes(b"made-up bytes")) for file in files)


@contextmanager
def unreadable(*files: Path):
    """Temporarily corrupt the given Parquet test files, restoring them when the block exits normally."""
    assert files
    original_contents = {file: file.read_bytes() for file in files}
    corrupt_files(files)
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def find_files_without_value(table_dir: Path, column: str, value: int) -> list[Path]:
    return [
        file
        for file in table_dir.rglob("*.parquet")
        if value not in pq.ParquetFile(file).read()[column].to_pylist()
    ]


def test_batch_with_old_duplicate_reads_only_matching_month_partitions(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, ClaimsLanding, write_tables(tmp_path)
    )
    history = [
        claim(month, 1, "2023-01-01", loaded_ts=datetime(2023, month, 5))
        for month in range(1, 13)
    ]
    harness.deliver(*history)
    assert (
        corrupt_files(
            find_files_without_value(tmp_path / "job/rx_claims", "prim_claim_id", 2)
        )
        == 11
    )
    harness.deliver(history[1], claim(99, 1, "2024-01-01"))
    for month in (202302, 202501):
        assert (
            pq.read_table(tmp_path / f"job/rx_claims/load_month={month}").num_rows == 1
        )


def test_bulk_corrections_do_not_read_stored_tables(spark, tmp_path):
    paid_claims = [claim(n, n // 2, date(2023, 1 + n % 2, 1)) for n in range(6000)]
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        FirstFillCorrections,
        write_tables(tmp_path, rx_claims=paid_claims),
    )
    harness.deliver(update(0, "D", {"prim_claim_id": 0}))
    harness.add_file([update(n, "D", {"prim_claim_id": 2 * n}) for n in range(1, 1001)])
    with unreadable(
        *tmp_path.glob("job/table/*/*.parquet"),
        *tmp_path.glob("job/seed/*/paid/*.parquet"),
    ):
        harness.job().start(harness.stream()).awaitTermination()
    new_first_fills = collect_sorted_rows(
        harness.job().read().filter("paid_claims = 1"), "patient_id", "prim_claim_id"
    )
    assert new_first_fills == [
        (patient_id, 2 * patient_id + 1) for patient_id in range(1001)
    ]


def test_bulk_late_arriving_claims_do_not_read_stored_tables(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveJourneys, write_tables(tmp_path))
    harness.deliver(
        *[claim(patient_id, patient_id, "2023-05-01") for patient_id in range(3000)]
    )
    harness.add_file(
        [
            claim(-patient_id, patient_id, "2023-01-01", ndc="T1")
            for patient_id in range(1000)
        ]
    )
    with unreadable(*tmp_path.glob("job/table/*/*.parquet")):
        harness.job().start(harness.stream()).awaitTermination()
    unflagged_rows = collect_sorted_rows(
        harness.job().read().filter("new_to_class_fill_flag = 'N'"),
        "patient_id",
        "product_group",
    )
    assert unflagged_rows == [(patient_id, "QUORVEX") for patient_id in range(1000)]


def read_aggregate_state(job, first: bool = True):
    """Read the state store for the first or second of the job's two aggregations."""
    reader = job.spark.read.format("statestore").option("operatorId", int(first))
    return reader.load(f"{job.folder}/checkpoint").select("key.*", "value.*")


def test_skewed_patient_or_claim_id_is_split_across_state_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimtrail.streaming.corrections._STATE_ROW_CLAIMS", 10)
    paid_claims = [claim(claim_id, 1, "2023-01-01") for claim_id in range(100, 300)]
    paid_claims += [claim(7, patient_id, "2022-01-01") for patient_id in range(100)]
    updates = [
        update(1, "D", {"prim_claim_id": 100}),
        update(2, "U", claim(7, 5, "2024-01-01")),
    ]
    data_dir = write_tables(tmp_path, rx_claims=paid_claims, claim_updates=updates)
    harness = StreamingJobHarness(spark, tmp_path, FirstFillCorrections, data_dir)
    assert collect_sorted_rows(harness.job().read().filter("patient_id = 1")) == [
        (1, "QUORVEX", date(2022, 1, 1), 7, 201)
    ]
    assert_matches_statement(
        harness.deliver(*updates), "stream_first_fill_corrections", data_dir
    )
    assert read_aggregate_state(harness.job()).filter("prim_claim_id = 7").count() == 10
    assert (
        read_aggregate_state(harness.job(), first=False)
        .filter("patient_id = 1")
        .count()
        == 21
    )


def test_patient_id_skewed_only_by_updates_is_split_across_state_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimtrail.streaming.corrections._STATE_ROW_CLAIMS", 10)
    first_batch = [
        update(100 + claim_id, "U", claim(claim_id, 1, "2023-01-01"))
        for claim_id in range(200)
    ]
    second_batch = [
        update(2**63 - 1, "D", {"prim_claim_id": 0}),
        update(-(2**63), "U", claim(900, 1, "2024-01-01")),
        first_batch[5],
    ]
    data_dir = write_tables(
        tmp_path,
        rx_claims=[claim(7, 1, "2022-01-01")],
        claim_updates=first_batch + second_batch,
    )
    harness = StreamingJobHarness(spark, tmp_path, FirstFillCorrections, data_dir)
    assert collect_sorted_rows(harness.deliver(*first_batch)) == [
        (1, "QUORVEX", date(2023, 1, 1), 0, 200)
    ]
    assert_matches_statement(
        harness.deliver(*second_batch), "stream_first_fill_corrections", data_dir
    )
    assert max(collect_sorted_rows(harness.job().table.read(), "paid_claims")) == (10,)
    assert read_aggregate_state(harness.job(), first=False).count() == 22


def test_live_journeys_keep_sparse_state_and_write_only_changed_rows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveJourneys, write_tables(tmp_path))
    study = Study(basket=["QUORVEX", *(f"PRODUCT {n}" for n in range(200))])
    job = LiveJourneys(spark, str(tmp_path / "job"), harness.inputs.products, study)
    harness.add_file(
        [claim(patient_id, patient_id, "2023-05-01") for patient_id in range(3)]
    )
    harness.add_file([claim(7, 0, "2023-06-01"), claim(8, 1, "2023-04-01")])
    job.catch_up(harness.stream())
    for state_df, column_count in (
        (read_aggregate_state(job), 5),
        (read_aggregate_state(job, first=False), 2),
    ):
        assert (state_df.count(), len(state_df.columns)) == (3, column_count)
    (changes_dir,) = tmp_path.glob("job/table/*-changes-*")
    assert collect_sorted_rows(spark.read.parquet(str(changes_dir)), "patient_id") == [
        (1,)
    ]


def test_class_product_outside_basket_is_tracked_only_in_state(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveJourneys, write_tables(tmp_path))
    study = Study(basket=["QUORVEX"], class_basket=["QUORVEX", "TELBRANO"])
    job = LiveJourneys(spark, str(tmp_path / "job"), harness.inputs.products, study)
    harness.add_file([claim(1, 1, "2021-01-01", "RJ", "T1"), claim(2, 2, "2023-01-01")])
    job.catch_up(harness.stream())
    harness.add_file([claim(3, 1, "2023-01-01"), claim(4, 2, "2021-01-01", "PD", "T1")])
    query = job.start(harness.stream())
    query.awaitTermination()
    # Recomputing the micro-batch would double-count its groups in numRowsUpdated.
    assert [
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    ] == [2, 2]
    flags = collect_sorted_rows(
        job.read(), "patient_id", "new_to_class_rx_flag", "new_to_class_fill_flag"
    )
    assert flags == [(1, "N", "Y"), (2, "N", "N")]
    assert {path.name for path in (tmp_path / "job").iterdir() if path.is_dir()} == {
        "checkpoint",
        "table",
    }


def test_state_tracks_claim_reassigned_between_patients(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        FirstFillCorrections,
        write_tables(tmp_path, rx_claims=[claim(1, 1, "2023-01-01")]),
    )
    for update_id, patient_id, expected_patient_id in [
        (10, 2, 2),
        (30, 3, 3),
        (20, 4, 3),
    ]:
        fills_df = harness.deliver(
            update(update_id, "U", claim(1, patient_id, "2023-01-01"))
        )
        assert collect_sorted_rows(fills_df, "patient_id", "paid_claims") == [
            (expected_patient_id, 1)
        ]
    assert len(list(tmp_path.glob("job/seed/*"))) == 1
    assert collect_sorted_rows(
        read_aggregate_state(harness.job()), "prim_claim_id"
    ) == [(1,)]
