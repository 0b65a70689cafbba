"""Tests for reading the fact table's date bounds from Parquet footer statistics, and for the scan fallback."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, struct

from claimtrail import Inputs
from claimtrail.sources.footers import (
    read_footer_date_bounds,
    build_bounds_pushdown_query,
)
from tests.support import claim, get_physical_plan, run_sql, write_table

PERIOD = (date(1, 1, 1), date(2024, 12, 31))
CLAIMS = [
    claim(1, 1, day, days_supply_cnt=30)
    for day in (PERIOD[1], None, "2023-05-05", PERIOD[0])
]


def get_service_period(spark, source) -> tuple:
    return tuple(
        spark.range(1).select(Inputs(spark, rx_claims=source).service_period).first()[0]
    )


def has_footer_period(spark, path) -> bool:
    return (
        read_footer_date_bounds(spark.read.parquet(str(path)), str(path), "svc_dt")
        is not None
    )


@pytest.fixture
def claims(spark, tmp_path):
    write_table(tmp_path / "claims.parquet", "rx_claims", CLAIMS)
    return spark.read.parquet(str(tmp_path / "claims.parquet"))


def test_min_and_max_are_pushed_down_without_changing_session_config(
    spark, sample_data
):
    path = f"{sample_data}/rx_claims.parquet"
    conf_before = spark.conf.getAll
    plan = get_physical_plan(
        build_bounds_pushdown_query(
            spark, path, spark.read.parquet(path).schema, "svc_dt"
        )
    )
    assert (
        "PushedAggregation: [MIN(svc_dt), MAX(svc_dt)]" in plan
        and has_footer_period(spark, path)
    )
    assert [get_service_period(spark, path)] == run_sql(
        "SELECT min(svc_dt), max(svc_dt) FROM rx_claims", sample_data
    )
    assert spark.conf.getAll == conf_before


def test_data_pages_are_not_read(spark, claims, tmp_path):
    # Deliberately corrupt the file by zeroing everything between the leading magic bytes and the footer.
    content = (tmp_path / "claims.parquet").read_bytes()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    (tmp_path / "hollow.parquet").write_bytes(
        content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
    )
    assert get_service_period(spark, str(tmp_path / "hollow.parquet")) == PERIOD


def test_uses_footers_across_appends_and_partitions(spark, claims, tmp_path):
    for predicate in ("svc_dt < '2024-01-01'", "svc_dt >= '2024-01-01'", "false"):
        claims.filter(predicate).write.parquet(
            str(tmp_path / "fact"), mode="append", partitionBy="patient_id"
        )
    assert (
        has_footer_period(spark, tmp_path / "fact")
        and get_service_period(spark, str(tmp_path / "fact")) == PERIOD
    )


def test_catalog_table_uses_footers_and_ignores_unregistered_partitions(
    spark, claims, tmp_path
):
    claims.write.saveAsTable(
        "footed_claims", partitionBy="patient_id", path=str(tmp_path / "a fact")
    )
    assert "Scan" not in get_physical_plan(
        spark.range(1).select(Inputs(spark, rx_claims="footed_claims").service_period)
    )
    assert get_service_period(spark, "footed_claims") == PERIOD
    unregistered_df = claims.withColumn("svc_dt", lit(date(2030, 1, 1))).drop(
        "patient_id"
    )
    unregistered_df.write.parquet(str(tmp_path / "a fact/patient_id=2"))
    assert get_service_period(spark, "footed_claims") == PERIOD


def test_bounds_are_correct_when_column_order_differs_between_files(
    spark, claims, tmp_path
):
    write_table(tmp_path / "fact/a.parquet", "rx_claims", [claim(1, 1, "2023-05-05")])
    swap = {"svc_dt": "days_supply_cnt", "days_supply_cnt": "svc_dt"}
    claims.select(*[swap.get(name, name) for name in claims.columns]).write.parquet(
        str(tmp_path / "fact"), "append"
    )
    assert get_service_period(spark, str(tmp_path / "fact")) == PERIOD


def test_bounds_are_correct_when_nested_column_precedes_date(spark, claims, tmp_path):
    nested_col = struct(*[lit(index).alias(f"n{index}") for index in range(9)]).alias(
        "nested"
    )
    claims.select(nested_col, "*").write.parquet(str(tmp_path / "fact"))
    assert get_service_period(spark, str(tmp_path / "fact")) == PERIOD


@pytest.mark.parametrize(
    ("files", "period"),
    [([CLAIMS, CLAIMS[1:2]], PERIOD), ([[]], None), ([CLAIMS[1:2]], None)],
)
def test_handles_empty_files_and_all_null_dates(spark, tmp_path, files, period):
    for index, rows in enumerate(files):
        write_table(tmp_path / f"fact/{index}.parquet", "rx_claims", rows)
    assert get_service_period(spark, str(tmp_path / "fact")) == (period or (None, None))


def test_sources_without_usable_footers_fall_back_to_single_column_scan(
    spark, claims, tmp_path
):
    claims.write.saveAsTable("dated_claims", "orc")
    claims.withColumn("svc_dt", col("svc_dt").cast("string")).write.parquet(
        str(tmp_path / "text")
    )
    claims.write.parquet(str(tmp_path / "by_day"), partitionBy="svc_dt")
    claims.toDF(*map(str.upper, claims.columns)).write.parquet(
        str(tmp_path / "capitals")
    )
    claims.createOrReplaceTempView("dated_view")
    spark.sql("CREATE VIEW stored_dated_view AS SELECT * FROM dated_claims")
    directories = [str(tmp_path / name) for name in ("text", "by_day", "capitals")]
    for source in (
        claims,
        "dated_claims",
        "dated_view",
        "stored_dated_view",
        *directories,
    ):
        assert get_service_period(spark, source) == PERIOD
    period_df = spark.range(1).select(Inputs(spark, rx_claims=claims).service_period)
    assert "ReadSchema: struct<svc_dt:date>" in get_physical_plan(period_df)
