"""Input table schemas and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from claimtrail.sources.widening import find_widest_type

_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_DATE = DateType()
_AMOUNT = DecimalType(18, 2)
_TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type or format."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


CLAIMS = _build_schema(
    prim_claim_id=_LONG,
    patient_id=_LONG,
    ndc_cd=_TEXT,
    svc_dt=_DATE,
    claim_typ=_TEXT,
    encounter_final_claim_yn=_TEXT,
    pharmacy_id=_LONG,
    provider_id=_LONG,
    data_grade=_TEXT,
    reject_cd=_TEXT,
    rjct_rsn_2_cd=_TEXT,
    rjct_rsn_3_cd=_TEXT,
    prim_plan_key=_LONG,
    days_supply_cnt=_INT,
    dspnsd_qty=DecimalType(18, 3),
    std_copay=_AMOUNT,
    prim_pat_pay_amt=_AMOUNT,
    prim_pat_pay_amt_30=_AMOUNT,
    prim_pat_pay_amt_index=_INT,
    prim_pat_pay_amt_30_index=_INT,
    final_opc=_AMOUNT,
    final_opc_30=_AMOUNT,
    final_opc_index=_INT,
    final_opc_30_index=_INT,
    rxs_30=_AMOUNT,
    sec_plan_key=_LONG,
    supplier_id=_LONG,
)
LOADED_CLAIMS = StructType([*CLAIMS, *_build_schema(loaded_ts=_TIME, payer_msg=_TEXT)])
CLAIM_UPDATES = StructType(
    [*_build_schema(update_id=_LONG, change_cd=_TEXT), *LOADED_CLAIMS]
)
CLAIM_EXTRACT = _build_schema(line_id=_LONG, file_nm=_TEXT, line_txt=_TEXT)
# A study may use any other column of the product table as its grouping column.
PRODUCTS = _build_schema(ndc=_TEXT)
DATA_GRADES = _build_schema(
    data_grade=_TEXT,
    lifecycle_status=_TEXT,
    plan_lvl=_TEXT,
    pt_fin_data_lvl=_TEXT,
    cob_yn=_TEXT,
)
PHARMACIES = _build_schema(pharmacy_id=_LONG, chnl_cd=_TEXT)
PATIENT_ACTIVITY = _build_schema(patient_id=_LONG, active_from=_DATE, active_to=_DATE)
MARKET_BASKETS = _build_schema(basket_nm=_TEXT, product_group=_TEXT)
TRACKER = _build_schema(
    step=_TEXT, table_name=_TEXT, completed_time=_TIME, row_count=_LONG
)

# Some sources use alphanumeric identifiers, so these columns remain strings when supplied as strings.
IDENTIFIERS = frozenset(
    "prim_claim_id patient_id pharmacy_id provider_id prim_plan_key sec_plan_key supplier_id".split()
)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    columns = [f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema]
    return spark.range(0).selectExpr(*columns).toDF(*schema.names).filter("false")


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise `SchemaError` if `df` is missing any of `columns` (case-insensitive)."""
    present = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in present]
    if missing:
        raise SchemaError(f"{table_name} has no column {', '.join(missing)}")


def _resolve_column_type(field: StructField, source_type: DataType) -> DataType:
    if field.name in IDENTIFIERS and source_type == _TEXT:
        return _TEXT
    dtypes = field.dataType, source_type
    same_family = any(
        all(isinstance(dtype, family) for dtype in dtypes)
        for family in (IntegralType, DecimalType)
    )
    return (find_widest_type(dtypes) or source_type) if same_family else field.dataType


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str, keep_extra: bool = False
) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, without narrowing wider integer or decimal types."""
    require_columns(df, schema.names, table_name)
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    select_exprs = []
    for field in schema:
        target_type = _resolve_column_type(field, source_types[field.name])
        select_exprs.append(
            f"CAST({field.name} AS {target_type.simpleString()}) AS {field.name}"
        )
    if keep_extra:
        select_exprs += [
            f"`{column}`" for column in df.columns if column.lower() not in schema.names
        ]
    return df.selectExpr(*select_exprs)
