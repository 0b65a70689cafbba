"""Tests for the CLI, run on the shared test SparkSession."""

import shutil
from pathlib import Path

import pytest

from claimtrail.catalogue import get_all_queries
from claimtrail.cli import main
from claimtrail.plans.refresh import IncrementalJourney
from claimtrail.study import DEFAULT_STUDY
from tests.support import claim, collect_sorted_rows, update, write_table, write_tables


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        rx_claims=[claim(1, 1, "2023-01-01"), claim(2, 2, "2023-01-02", ndc="V1")],
    )


def test_build_writes_journey_and_fails_if_it_already_exists(
    spark, data_dir, tmp_path, capsys
):
    command = [
        "build",
        "--data",
        data_dir,
        "--target",
        str(tmp_path / "out"),
        "--basket",
        "VUNTORIX",
        "--journey-only",
    ]
    main(command)
    assert "3-FIRST FILL" in capsys.readouterr().out
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/patient_journey")), "patient_id"
    ) == [(2,)]
    with pytest.raises(SystemExit, match="already holds patient_journey"):
        main(command)


def test_previous_session_build_rejects_partial_cleanup_and_allows_sign_off(
    spark, data_dir, tmp_path, capsys
):
    main(["build", "--data", data_dir, "--target", str(tmp_path / "out")])
    earlier_target = str(shutil.copytree(tmp_path / "out", tmp_path / "earlier"))
    with pytest.raises(SystemExit, match="does not own them"):
        main(
            [
                "build",
                "--data",
                data_dir,
                "--target",
                earlier_target,
                "--overwrite",
                "--clean-up",
            ]
        )
    assert spark.read.parquet(f"{earlier_target}/qc_tracker").count() == 10
    capsys.readouterr()
    main(
        ["sign-off", "--target", earlier_target, "--preview", str(tmp_path / "preview")]
    )
    assert "grain" in capsys.readouterr().out
    assert len(spark.read.parquet(str(tmp_path / "preview")).first()) == 88


def test_deliveries_are_applied_incrementally(spark, data_dir, tmp_path):
    target = str(tmp_path / "out")
    for index, patient_id in enumerate([5, 6]):
        delivery_path = tmp_path / f"delivery_{index}.parquet"
        write_table(
            delivery_path,
            "claim_updates",
            [update(index, "U", claim(1, patient_id, "2023-01-01"))],
        )
        main(
            [
                "deliver",
                "--data",
                data_dir,
                "--claim-updates",
                str(delivery_path),
                "--target",
                target,
            ]
        )
        assert collect_sorted_rows(
            IncrementalJourney(spark, target, DEFAULT_STUDY).read(), "patient_id"
        ) == [(patient_id,)]


def test_stream_ingests_and_deduplicates_available_inbox_files(spark, tmp_path):
    write_table(
        tmp_path / "inbox/first.parquet", "rx_claims", [claim(1, 1, "2023-01-01")] * 2
    )
    main(
        [
            "stream",
            "landing",
            "--inbox",
            str(tmp_path / "inbox"),
            "--target",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out/rx_claims")).count() == 1


def test_query_writes_result_and_rejects_unsupported_options(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "first_fill",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "out"),
            "--basket",
            "VUNTORIX",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (2, "VUNTORIX", "2023-01-02-31-2")
    ]
    with pytest.raises(SystemExit, match="takes no study"):
        main(["query", "approx_heavy_keys", "--data", data_dir, "--basket", "VUNTORIX"])


def test_reads_inputs_from_catalog(spark, data_dir, capsys):
    spark.read.parquet(f"{data_dir}/rx_claims.parquet").write.saveAsTable(
        "stored_claims"
    )
    spark.read.parquet(f"{data_dir}/products.parquet").createOrReplaceTempView(
        "listed_products"
    )
    main(
        [
            "query",
            "stream_weekly_claim_status",
            "--claims",
            "stored_claims",
            "--products",
            "listed_products",
        ]
    )
    assert "QUORVEX|2022-12-26" in capsys.readouterr().out


def test_every_query_is_listed_and_in_readme(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_queries() if f"`{name}`" not in readme] == []
