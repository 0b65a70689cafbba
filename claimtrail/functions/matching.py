"""Collation helpers that match codes like a database that ignores case and trailing spaces.

Code values are unchanged; only their collation is set. Every downstream comparison, join and grouping then uses it
implicitly, both in the journey and in any report on a stored journey.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collate, when

from claimtrail.functions.claims import FINAL_FLAG, REJECT_REASONS
from claimtrail.study import Study

# Ignores case and trailing spaces. Accents and other whitespace remain significant.
LOOSE_COLLATION = "UTF8_LCASE_RTRIM"

# Claim columns that the journey rules use in comparisons.
CODE_COLUMNS = ("claim_typ", FINAL_FLAG, "ndc_cd", "data_grade", *REJECT_REASONS)


def collate_loose(column: Column | str) -> Column:
    """Apply the loose collation to `column`."""
    return collate(column, LOOSE_COLLATION)


def collate_binary(column: Column | str) -> Column:
    """Apply the binary collation to `column`, overriding any existing collation."""
    return collate(column, "UTF8_BINARY")


def collate_for_study(column: Column, study: Study) -> Column:
    """Apply the loose collation to `column` if the study enables loose matching."""
    return collate_loose(column) if study.loose_matching else column


def collate_code_columns(df: DataFrame, study: Study) -> DataFrame:
    """Apply the loose collation to the code columns present in `df` if the study enables loose matching."""
    if not study.loose_matching:
        return df
    return df.withColumns(
        {name: collate_loose(name) for name in CODE_COLUMNS if name in df.columns}
    )


def canonicalize_name(names: Collection[str], column: Column) -> Column:
    """Return the first of `names` that equals `column` under the loose collation; null if none does."""
    return coalesce(*[when(collate_loose(column) == name, name) for name in names])
