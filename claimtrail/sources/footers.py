"""Read the min and max date of a Parquet table from its footer statistics, without scanning its rows.

Spark only supports MIN/MAX pushdown with the DataSource V2 Parquet reader, which is disabled by default, so the table
is read in a separate session. That reader has two limitations, and neither must affect the result:

- It fails on a row group without statistics, such as one whose dates are all null.
- It looks up statistics by column position, so it may use the wrong column in a file with a different schema.
"""

from __future__ import annotations

import json
import logging
from functools import lru_cache
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, struct, unix_date
from pyspark.sql.types import AtomicType, DateType, StructType

from claimtrail.session import clone_session, run_concurrently
from claimtrail.sources.files import HadoopPath

logger = logging.getLogger(__name__)

_PUSHDOWN = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.files.ignoreCorruptFiles": "false",
}


@lru_cache(maxsize=4)
def _get_footer_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a pushdown-enabled session, cached per `settings` because a new session recompiles all generated code."""
    return clone_session(spark, dict(settings) | _PUSHDOWN)


def get_parquet_location(spark: SparkSession, table: str) -> str | None:
    """Return a catalog table's storage location, or None if it is a view or is not stored as Parquet."""
    if spark.catalog.getTable(table).isTemporary:
        return None
    metadata = json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
        ).first()[0]
    )
    return (
        unquote(metadata["location"])
        if metadata.get("provider", "").lower() == "parquet"
        else None
    )


def build_bounds_pushdown_query(
    spark: SparkSession, path: str, schema: StructType, column: str
) -> DataFrame:
    """Build a query that reads the min (`first`) and max (`last`) of `column` from the Parquet footers at `path`."""
    session = _get_footer_session(spark, frozenset(spark.conf.getAll.items()))
    return (
        session.read.schema(schema)
        .parquet(path)
        .agg(F.min(column).alias("first"), F.max(column).alias("last"))
    )


def read_footer_date_bounds(df: DataFrame, path: str, column: str) -> Column | None:
    """Return the `first` and `last` date in `column` of the Parquet table `df` at `path`, as a literal struct.

    Returns None if the footer statistics are unusable, in which case the caller must scan the column. Bounds read from
    a directory are validated against `df`, so it may be a catalog table with only some of those files, or extra ones.
    """
    if [field.dataType for field in df.schema if field.name.lower() == column] != [
        DateType()
    ]:
        return None
    try:
        bounds = build_bounds_pushdown_query(df.sparkSession, path, df.schema, column)
        epoch_days = bounds.select(*map(unix_date, bounds.columns)).first()
    except (Py4JJavaError, PySparkException) as exc:
        if "FAILED_READ_FILE" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise
        logger.info(
            "%s has no usable statistics for %s, which will be scanned", path, column
        )
        return None
    first, last = (date_from_unix_date(lit(day).cast("int")) for day in epoch_days)
    # Column positions are only guaranteed to match the schema for a single file without nested columns.
    is_flat = all(isinstance(field.dataType, AtomicType) for field in df.schema)
    if (
        is_flat
        and HadoopPath(df.sparkSession, path).is_file()
        or _are_valid_bounds(df.select(column), first, last)
    ):
        return struct(first.alias("first"), last.alias("last"))
    return None


def _are_valid_bounds(df: DataFrame, first: Column, last: Column) -> bool:
    """Return whether both bounds occur in `df` and no date falls outside them.

    Predicate pushdown looks up statistics by column name. If the bounds are correct, the out-of-range filter skips
    every row group, and each equality filter stops at its first match.
    """
    date_col = df[0]
    predicates = [
        date_col == first,
        date_col == last,
        (date_col < first) | (date_col > last),
    ]
    return run_concurrently(
        df.sparkSession, lambda pred: df.filter(pred).isEmpty(), predicates
    ) == [False, False, True]
