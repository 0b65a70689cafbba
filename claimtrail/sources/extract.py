"""Parse text extracts into the 27 typed claim columns. Fields are pipe-delimited, unquoted and empty for null.

Spark's CSV reader parses numbers and dates leniently and does not report which field failed. Suppliers need
that detail, so each field is validated against the text format of its declared type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    nullif,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructType

from claimtrail.sources import schemas

SEPARATOR = "|"
OK = "ok"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def _get_type_pattern(data_type: DataType) -> str:
    """Return the regex for values of `data_type`. The subsequent cast checks numeric range and date validity."""
    if isinstance(data_type, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(data_type, DecimalType):
        return rf"-?0*[0-9]{{1,{data_type.precision - data_type.scale}}}(\.[0-9]{{1,{data_type.scale}}})?"
    return "-?[0-9]+"


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is empty or invalid."""
    if isinstance(data_type, StringType):
        return nullif(text, lit(""))
    return when(
        text.rlike(rf"\A{_get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )


def parse_extract(lines: DataFrame, schema: StructType = schemas.CLAIMS) -> DataFrame:
    """Parse each non-header `line_txt`, adding `outcome`, `bad_column` and the typed columns.

    The outcome is `field_count` if the line has the wrong number of fields, `bad_value` if a field is invalid for
    its type (`bad_column` names the first), and `ok` otherwise. The typed columns are only meaningful for `ok` rows.
    """
    line = col("line_txt")
    data_lines = lines.filter(
        line.isNull() | ~line.startswith(schema.names[0] + SEPARATOR)
    )
    parsed_cols = {
        field.name: _parse_field(get("_fields", i), field.dataType)
        for i, field in enumerate(schema)
    }
    # The lambda also excludes this projection from whole-stage codegen, which would put all the columns
    # into a single method too large for the JVM to compile.
    non_empty_flags = transform("_fields", lambda text: text != "")
    split_df = data_lines.withColumn(
        "_fields", split(line, re.escape(SEPARATOR), len(schema) + 1)
    )
    parsed_df = split_df.withColumns({"_given": non_empty_flags, **parsed_cols})

    count_matches = array_size("_given").eqNullSafe(len(schema))
    invalid_cols = [
        when(col(name).isNull() & get("_given", i), name)
        for i, name in enumerate(parsed_cols)
    ]
    outcome = (
        when(~count_matches, FIELD_COUNT)
        .when(col("bad_column").isNotNull(), BAD_VALUE)
        .otherwise(OK)
    )
    validated_df = parsed_df.withColumn(
        "bad_column", when(count_matches, coalesce(*invalid_cols))
    )
    return validated_df.select(
        *lines.columns, outcome.alias("outcome"), "bad_column", *schema.names
    )
