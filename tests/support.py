"""Test helpers for writing small tables, running reference SQL, and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from claimtrail.catalogue import load_sql_statement
from claimtrail.operators.joins import MAX_BROADCAST_BYTES_KEY
from claimtrail.sources import schemas

_PRODUCT_COLUMNS = ("ndc", "product_group", "mkted_prod_nm", "mkted_prod_typ_cd")
TABLE_SCHEMAS = {
    "rx_claims": schemas.LOADED_CLAIMS,
    "claim_updates": schemas.CLAIM_UPDATES,
    "claim_extract": schemas.CLAIM_EXTRACT,
    "patient_activity": schemas.PATIENT_ACTIVITY,
    "products": StructType(
        [StructField(name, StringType()) for name in _PRODUCT_COLUMNS]
    ),
    "pharmacies": schemas.PHARMACIES,
    "data_grades": schemas.DATA_GRADES,
    "market_baskets": schemas.MARKET_BASKETS,
    "qc_tracker": schemas.TRACKER,
}

# Two NDCs for one market basket product, one for another, and one outside the basket.
PRODUCTS = [
    {"ndc": "Q1", "product_group": "QUORVEX"},
    {"ndc": "Q2", "product_group": "QUORVEX"},
    {"ndc": "T1", "product_group": "TELBRANO"},
    {"ndc": "V1", "product_group": "VUNTORIX"},
]

# Disable broadcast joins by treating every lookup table as too large to broadcast.
NO_BROADCASTS = {
    MAX_BROADCAST_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def claim(
    claim_id, patient_id, day, status="PD", ndc="Q1", final="Y", **overrides
) -> dict:
    """Build a synthetic claim row. `day` is a date, an ISO date string or None; unspecified columns are null."""
    return {
        "prim_claim_id": claim_id,
        "patient_id": patient_id,
        "svc_dt": date.fromisoformat(day) if isinstance(day, str) else day,
        "claim_typ": status,
        "ndc_cd": ndc,
        "encounter_final_claim_yn": final,
        "loaded_ts": datetime(2025, 1, 1),
        **overrides,
    }


def update(update_id, change_code, row: Mapping) -> dict:
    """Build a synthetic claim update row."""
    return {
        "update_id": update_id,
        "change_cd": change_code,
        "loaded_ts": datetime(2025, 2, 1),
        **row,
    }


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with the schema of the input table `table_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir`. Omitted tables are empty, except products, which defaults to `PRODUCTS`."""
    rows.setdefault("products", PRODUCTS)
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, ())
        )
    return str(data_dir)


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples, selecting only `columns` if given."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or ["*"])).collect()), key=_sort_key
    )


def _sort_key(row: Sequence) -> list:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [
        (type(value).__name__, 0 if value is None else value)
        for value in non_float_values
    ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            are_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if are_floats
                else a == b
            ), (actual_row, expected_row)


def assert_matches_statement(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that `result_df` has the same column names, types and rows as the result of the named SQL statement."""
    assert_matches_sql(result_df, load_sql_statement(statement_name), data_dir)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the result of `sql`."""
    duckdb_dtypes = [
        (column, dtype.lower())
        for column, dtype, *_ in run_sql(f"DESCRIBE {sql}", data_dir)
    ]
    assert result_df.dtypes == [
        (column, _SPARK_TYPE_NAMES.get(dtype, dtype)) for column, dtype in duckdb_dtypes
    ]
    assert_same_rows(result_df.collect(), run_sql(sql, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the untruncated physical plan, including subqueries."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))
