"""Assemble a journey table from separate step tables.

A normal build never joins its steps. These joins are for externally supplied step tables, such as a
class table that an analyst has redefined, and for tracing a stored key back to its source claims.
They keep every match, so duplicate input rows fan out.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from claimtrail.functions.claims import has_required_keys, sequence_key
from claimtrail.functions.dates import day_gaps, service_period
from claimtrail.operators.bloom import selective_join
from claimtrail.operators.joins import fits_broadcast, lookup_join
from claimtrail.operators.journey import with_fact_dates
from claimtrail.operators.layout import JOURNEY_FIELDS, get_journey_columns
from claimtrail.study import APPROVAL, ATTEMPT, FILL, PATIENT, Milestone, Study

StepTables = Mapping[Milestone, DataFrame]


def claims_for_keys(
    keys: DataFrame, claims: DataFrame, codes: DataFrame, seq_col: str = "seq"
) -> DataFrame:
    """Return all claim rows, including duplicates, that match the materialized `keys` on patient and `seq_col`.

    If `keys` is too large to broadcast, a Bloom filter drops nearly all non-matching claims before the shuffle.
    Claims are restricted to the basket's drug `codes`; that filter runs first if `codes` can be broadcast.
    """
    codes = codes.select("ndc_cd")
    sequenced = claims.filter(has_required_keys()).withColumn(seq_col, sequence_key())
    if fits_broadcast(codes):
        matches = selective_join(
            sequenced.join(broadcast(codes), "ndc_cd", "left_semi"),
            keys,
            [PATIENT, seq_col],
        )
    else:
        matches = lookup_join(
            selective_join(sequenced, keys, [PATIENT, seq_col]),
            codes,
            ["ndc_cd"],
            "left_semi",
        )
    return matches.select(
        *dict.fromkeys([PATIENT, seq_col, *keys.columns, *claims.columns])
    )


def union_key_tables(keys: StepTables, group_col: str) -> DataFrame:
    """Union the key tables, with each row's milestone tag in `milestone` and its sequence key in `seq`."""
    tables = [
        table.select(PATIENT, group_col, lit(milestone.tag), milestone.column("seq"))
        for milestone, table in keys.items()
    ]
    return (
        reduce(DataFrame.union, tables)
        .toDF(PATIENT, group_col, "milestone", "seq")
        .dropna()
    )


def join_milestone_details(details: StepTables, group_col: str) -> DataFrame:
    """Left join the approval and fill details onto the attempt details by patient and product."""
    join_keys = [PATIENT, group_col]
    joined = details[ATTEMPT]
    for milestone in (APPROVAL, FILL):
        columns = [milestone.column(field) for field in JOURNEY_FIELDS[milestone]]
        joined = joined.join(
            details[milestone].select(*join_keys, *columns), join_keys, "left"
        )
    return joined


def with_class_flags(df: DataFrame, flags: StepTables) -> DataFrame:
    """Add each milestone's class flag by patient and sequence key; null where the milestone was not reached."""
    for milestone, table in flags.items():
        df = df.join(table, [PATIENT, milestone.column("seq")], "left")
    return df


def assemble_journey(
    details: StepTables, flags: StepTables, claims: DataFrame, study: Study
) -> DataFrame:
    """Build the 88-column journey table from three detail tables and three class tables."""
    journey = with_class_flags(
        join_milestone_details(details, study.group_col), flags
    ).withColumns(day_gaps())
    return with_fact_dates(journey, service_period(claims)).select(
        *get_journey_columns(study.group_col)
    )
