"""Tests for merging deliveries with different schemas."""

import os
from decimal import Decimal
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from claimtrail import Inputs, Warehouse
from claimtrail.catalogue import get_all_queries, load_sql_statement
from claimtrail.cli import main
from claimtrail.plans.loading import (
    FACT_TABLE,
    read_claim_deliveries,
    consolidate,
    with_mixed_layouts,
)
from claimtrail.sources.file_layouts import read_by_layout
from claimtrail.sources.layouts import Deliveries
from claimtrail.sources.schemas import LOADED_CLAIMS, SchemaError
from claimtrail.sources.widening import find_widest_type
from tests.support import (
    assert_same_rows,
    claim,
    count_spark_jobs,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.mark.parametrize(
    ("kinds", "common"),
    [
        ("tinyint int smallint void", "int"),
        ("int bigint", "bigint"),
        ("decimal(18,2) decimal(20,4)", "decimal(20,4)"),
        ("decimal(18,2) decimal(5,4) bigint", "decimal(23,4)"),
        ("smallint float", "float"),
        ("int float", "double"),
        ("float double", "double"),
        ("date timestamp_ntz", "timestamp_ntz"),
        ("varchar(3) string", "string"),
        ("array<int> array<bigint>", "array<bigint>"),
        ("decimal(38,0) decimal(3,1)", None),
        ("bigint double", None),
        ("decimal(5,2) double", None),
        ("bigint string", None),
        ("timestamp timestamp_ntz", None),
        ("boolean int", None),
        ("array<int> array<date>", None),
    ],
)
def test_types_widen_only_when_lossless(spark, kinds, common):
    for data_types in permutations(map(DataType.fromDDL, kinds.split())):
        assert find_widest_type(data_types) == (common and DataType.fromDDL(common))


def test_merges_renamed_added_reordered_and_widened_columns(spark, tmp_path):
    spark.sql("SELECT 1 AS Oldest, 1.5BD AS cost FROM range(2)").write.parquet(
        str(tmp_path / "a")
    )
    spark.sql("SELECT 2 AS oldest, 'x' AS `odd.note`").write.parquet(
        str(tmp_path / "a"), mode="append"
    )
    spark.sql("SELECT 12.125BD AS cost, 9223372036854775807 AS old").write.saveAsTable(
        "second_delivery"
    )
    (tmp_path / "nothing").mkdir()
    sources = {
        "a": str(tmp_path / "a"),
        "b": "second_delivery",
        "c": spark.sql("SELECT 3S AS id, NULL AS cost"),
    }
    sources |= {
        "d": str(tmp_path / "nothing"),
        "e": spark.sql("SELECT 100 AS cost").limit(0),
    }
    for ordered_sources in (sources, dict(reversed(sources.items()))):
        deliveries = Deliveries(spark, ordered_sources, {"OLDEST": "old", "old": "id"})
        merged_df = deliveries.read()
        assert merged_df.dtypes[1:] == [
            ("cost", "decimal(13,3)"),
            ("id", "bigint"),
            ("odd.note", "string"),
        ]
        expected = [
            *[("a", Decimal("1.5"), 1, None)] * 2,
            ("a", None, 2, "x"),
            ("c", None, 3, None),
        ]
        assert_same_rows(
            merged_df.collect(), [*expected, ("b", Decimal("12.125"), 2**63 - 1, None)]
        )
    assert "Exchange" not in get_physical_plan(merged_df)
    assert [
        change[1:] for change in deliveries.changes() if change.delivery == "b"
    ] == [
        ("cost", "widened", "decimal(5,3)"),
        ("id", "renamed", "old"),
        ("odd.note", "missing", None),
    ]


@pytest.mark.parametrize(
    ("columns", "renames", "reason"),
    [
        (
            "'007' AS id",
            {},
            "no type holds every value of id, which is int in a, string in b",
        ),
        ("1 AS id, 2 AS old", {"old": "id"}, "two columns named id"),
        ("1 AS id, 'v0' AS delivery_nm", {}, "two columns named delivery_nm"),
        ("1 AS old", {}, "delivery b has no column id"),
        ("1 AS id", {"id": "old", "old": "id"}, "circle"),
    ],
)
def test_incompatible_schemas_and_invalid_renames_raise(
    spark, columns, renames, reason
):
    sources = {"a": spark.sql("SELECT 1 AS id"), "b": spark.sql(f"SELECT {columns}")}
    with pytest.raises(SchemaError, match=reason):
        Deliveries(spark, sources, renames, required=["id"])


def write_in_mtime_order(directory, tables: dict[str, pa.Table]) -> str:
    """Write each table to its named Parquet file, with modification times increasing by one second."""
    for mtime, (name, table) in enumerate(tables.items(), start=1):
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, directory / name)
        os.utime(directory / name, (mtime, mtime))
    return str(directory)


def test_partitioned_directory_with_mixed_schemas_reads_as_one_table(spark, tmp_path):
    files = {
        "feed=1/a [1].parquet": pa.table({"old": pa.array([1], "int32")}),
        "feed=1/b%20.parquet": pa.table({"id": [2**40], "note": ["added"]}),
        "feed=2/c.parquet": pa.table({"OLD": pa.array([3], "int32")}),
        "feed=x y/d.parquet": pa.table({"note": ["reordered"], "id": [4]}),
    }
    directory = write_in_mtime_order(tmp_path, files)
    assert len(read_by_layout(spark, directory)) == 2
    deliveries = Deliveries(spark, {"all": directory}, {"old": "id"}, required=["id"])
    expected = [
        ("1", 1, None),
        ("1", 2**40, "added"),
        ("2", 3, None),
        ("x y", 4, "reordered"),
    ]
    assert collect_sorted_rows(deliveries.read(), "feed", "id", "note") == expected
    changes = [change[1:] for change in deliveries.changes()]
    assert changes == [
        ("id", "renamed", "old"),
        ("id", "widened", "int"),
        ("note", "missing", None),
    ]
    plan = get_physical_plan(deliveries.read().filter("id = 3"))
    assert (
        "EqualTo(old,3)" in plan and "EqualTo(id,3)" in plan and "Exchange" not in plan
    )


def test_unmapped_rename_in_middle_file_raises_instead_of_nulling_key(spark, tmp_path):
    files = {
        f"{index}.parquet": pa.table({name: [index]})
        for index, name in enumerate(["id", "old", "id"])
    }
    with pytest.raises(SchemaError, match="has no column id"):
        Deliveries(
            spark, {"all": write_in_mtime_order(tmp_path, files)}, required=["id"]
        )


def test_detects_schema_change_without_one_spark_job_per_file(spark, tmp_path):
    dtypes = ["int32"] * 75 + ["int64"] * 125
    files = {
        f"{key % 10}-{key}.parquet": pa.table({"id": pa.array([key], dtype)})
        for key, dtype in enumerate(dtypes)
    }
    directory = write_in_mtime_order(tmp_path, files)
    dfs = []
    assert (
        0
        < count_spark_jobs(spark, lambda: dfs.extend(read_by_layout(spark, directory)))
        < 50
    )
    assert sorted([key for (key,) in collect_sorted_rows(df)] for df in dfs) == [
        [*range(75)],
        [*range(75, 200)],
    ]


def test_queries_read_mixed_schema_fact_table_in_place(spark, awkward_data, tmp_path):
    claims_df = Inputs(spark, awkward_data).loaded_claims
    fact_dir = str(tmp_path / "fact")
    claims_df.filter("year(loaded_ts) < 2023").withColumnRenamed(
        "patient_id", "pat_nbr"
    ).write.parquet(fact_dir)
    widened_columns = {
        "days_supply_cnt": claims_df.days_supply_cnt.cast("long"),
        "final_opc": claims_df.final_opc.cast("dec(20,4)"),
    }
    claims_df.filter("year(loaded_ts) >= 2023").withColumns(
        widened_columns
    ).write.parquet(fact_dir, mode="append")
    inputs = with_mixed_layouts(
        Inputs(spark, awkward_data, rx_claims=fact_dir), {"pat_nbr": "patient_id"}
    )
    journey_df = get_all_queries()["sort_journey"](spark, inputs)
    assert_same_rows(
        journey_df.collect(), run_sql(load_sql_statement("sort_journey"), awkward_data)
    )

    options = [
        "--data",
        awkward_data,
        "--claims",
        fact_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    main(["query", "first_fill", *options, "--mixed-layouts", "pat_nbr=patient_id"])
    fills_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        fills_df.collect(), run_sql(load_sql_statement("first_fill"), awkward_data)
    )


def test_mixed_type_files_read_as_single_or_separate_deliveries(spark, tmp_path):
    for dtype in ("int32", "int64"):
        pq.write_table(
            pa.table({"id": pa.array([1], dtype)}), tmp_path / f"{dtype}.parquet"
        )
    assert collect_sorted_rows(Deliveries(spark, {"all": str(tmp_path)}).read()) == [
        ("all", 1),
        ("all", 1),
    ]
    glob_deliveries = Deliveries(
        spark, {"narrow": f"{tmp_path}/*32.parquet", "wide": f"{tmp_path}/*64.parquet"}
    )
    assert collect_sorted_rows(glob_deliveries.read()) == [("narrow", 1), ("wide", 1)]


def test_no_deliveries_yield_empty_fact_table(spark):
    fact_df = consolidate(read_claim_deliveries(spark, {}), Warehouse.at(spark, None))
    assert fact_df.isEmpty() and fact_df.drop("delivery_nm").schema == LOADED_CLAIMS


@pytest.mark.parametrize(
    "query", ["sort_journey", "first_fill_persistence", "abandonment_by_cost_band"]
)
def test_queries_match_reference_sql_on_consolidated_fact_table(
    spark, awkward_data, query
):
    claims_df = Inputs(spark, awkward_data).loaded_claims
    warehouse = Warehouse.at(spark, None)
    widened_columns = {
        "days_supply_cnt": claims_df.days_supply_cnt.cast("long"),
        "final_opc": claims_df.final_opc.cast("dec(20,4)"),
    }
    sources = {
        "old": claims_df.filter("year(loaded_ts) < 2023").withColumnRenamed(
            "patient_id", "pat_nbr"
        ),
        "new": claims_df.filter("year(loaded_ts) >= 2023")
        .withColumns(widened_columns)
        .select(*reversed(claims_df.columns)),
    }
    consolidate(
        read_claim_deliveries(spark, sources, {"pat_nbr": "patient_id"}), warehouse
    )
    result_df = get_all_queries()[query](
        spark, Inputs(spark, awkward_data, rx_claims=warehouse.path(FACT_TABLE))
    )
    assert_same_rows(
        result_df.collect(), run_sql(load_sql_statement(query), awkward_data)
    )


def test_journey_preserves_values_that_require_widened_types(spark, tmp_path):
    data_dir = write_tables(tmp_path, rx_claims=[claim(1, 1, "2023-01-01")])
    widened_columns = {
        "days_supply_cnt": lit(2**40),
        "final_opc": lit(Decimal("1.2345")),
    }
    inputs = Inputs(
        spark,
        data_dir,
        rx_claims=Inputs(spark, data_dir).claims.withColumns(widened_columns),
    )
    journey_df = get_all_queries()["sort_journey"](spark, inputs)
    assert collect_sorted_rows(
        journey_df, "first_fill_days_supply_cnt", "first_fill_opc"
    ) == [(2**40, Decimal("1.2345"))]


def test_consolidate_command_lists_schema_changes_and_writes_nothing_on_error(
    spark, tmp_path, capsys
):
    current_path = f"{write_tables(tmp_path / 'data', rx_claims=[claim(1, 1, '2023-01-01', ndc='007')])}/rx_claims.parquet"
    claims_df = spark.read.parquet(current_path)
    claims_df.withColumnRenamed("pharmacy_id", "store").write.parquet(
        str(tmp_path / "old")
    )
    claims_df.withColumn("ndc_cd", lit(7)).write.parquet(str(tmp_path / "numeric"))
    command = ["consolidate", "--target", str(tmp_path / "out"), f"now={current_path}"]
    with pytest.raises(SystemExit, match="every value of ndc_cd"):
        main([*command, f"then={tmp_path}/numeric"])
    assert not (tmp_path / "out").exists()
    main([*command, f"then={tmp_path}/old", "--rename", "store=pharmacy_id"])
    assert capsys.readouterr().out == "then: pharmacy_id is renamed from store\n"
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / FACT_TABLE)), "delivery_nm"
    ) == [("now",), ("then",)]
