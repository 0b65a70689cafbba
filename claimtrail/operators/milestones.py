"""Build the key, detail and new-to-class tables for a single milestone.

The first claim is always found by aggregation, never by a window over claims. Each task aggregates partially before
the shuffle, so even a placeholder patient id with a third of the fact table costs only one row per task and product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from claimtrail.functions.measures import yes_no_flag
from claimtrail.operators.basket import basket_claims, select_class_candidates
from claimtrail.operators.dimensions import with_channel, with_data_grade
from claimtrail.operators.layout import (
    DETAIL_FIELDS,
    LEADING_COLUMNS,
    get_source_column,
)
from claimtrail.operators.repeats import (
    detail_multiplicity,
    repeat_rows,
    deduplicate_with_counts,
)
from claimtrail.sources.inputs import Inputs
from claimtrail.study import JOURNEY_KEY, PATIENT, PRODUCT, Milestone, Study


def in_basket(study: Study) -> Column:
    """Return whether a row's product is in the study's basket, rather than only in the wider drug class."""
    return col(PRODUCT).isin(*study.basket)


def build_sortable_claim(columns: Sequence[str]) -> Column:
    """Pack a claim into a struct that sorts by sequence key, nulls last."""
    other_cols = [column for column in columns if column != "seq"]
    return struct(col("seq").isNull().alias("unsequenced"), "seq", *other_cols)


def get_first_claim(claims: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the earliest claim in each group. Aggregating the full row as a struct avoids a self-join."""
    value_cols = [column for column in claims.columns if column not in by]
    # Build the struct before aggregating so that each claim is copied as one block rather than field by field.
    packed = claims.select(*by, build_sortable_claim(value_cols).alias("claim"))
    earliest = packed.groupBy(*by).agg(F.min("claim").alias("claim"))
    return earliest.select(*by, "claim.*").drop("unsequenced")


def get_first_sequence_key(
    claims: DataFrame, milestone: Milestone, by: Sequence[str] = JOURNEY_KEY
) -> DataFrame:
    """Return the minimum sequence key among each group's claims that qualify for `milestone`."""
    return (
        claims.filter(milestone.qualifier)
        .groupBy(*by)
        .agg(F.min("seq").alias(milestone.column("seq")))
    )


def min_class_sequence_key(
    seq: Column, in_class: Column, within: Sequence[str] = ()
) -> Column:
    """Return the patient's minimum `seq` across the drug class. Expects one row per patient and product."""
    return F.min(when(in_class, seq)).over(Window.partitionBy(PATIENT, *within))


def class_flag(milestone: Milestone, study: Study) -> Column:
    """Return `Y` if the milestone's key is the patient's first in its class. A null patient or key is never first."""
    seq = col(milestone.column("seq"))
    min_seq = min_class_sequence_key(
        seq, col(PRODUCT).isin(list(study.class_of(milestone)))
    )
    return yes_no_flag(col(PATIENT).isNotNull() & (seq == min_seq))


def enrich_claims(claims: DataFrame, inputs: Inputs) -> DataFrame:
    """Add data grade attributes and the pharmacy channel. Call this after aggregating the claims, not before."""
    return with_channel(with_data_grade(claims, inputs.data_grades), inputs.pharmacies)


def to_detail_table(claims: DataFrame, milestone: Milestone, study: Study) -> DataFrame:
    """Project enriched claims onto the 31 columns of the milestone's detail table."""
    field_exprs = [
        f"{get_source_column(milestone, field)} AS {milestone.column(field)}"
        for field in DETAIL_FIELDS
    ]
    return claims.selectExpr(*LEADING_COLUMNS, *field_exprs).withColumnRenamed(
        PRODUCT, study.group_col
    )


def milestone_keys(inputs: Inputs, study: Study, milestone: Milestone) -> DataFrame:
    """Return the milestone's sequence key for each patient and product that reached it.

    Claims with a null patient are grouped as one patient, and a pair with no sequenced claim gets a null key. The
    detail table excludes both, so the difference between the two row counts shows how many were dropped.
    """
    keys = get_first_sequence_key(
        select_class_candidates(inputs.claims, inputs.products, study), milestone
    )
    return keys.filter(in_basket(study)).withColumnRenamed(PRODUCT, study.group_col)


def build_milestone_detail(
    inputs: Inputs, study: Study, milestone: Milestone
) -> DataFrame:
    """Return the plan, cost, grade and channel of the milestone's claim for each patient and product."""
    claims = basket_claims(inputs.claims, inputs.products, study).filter(
        milestone.qualifier
    )
    first_claims = enrich_claims(
        get_first_claim(
            deduplicate_with_counts(claims) if study.keep_repeats else claims,
            JOURNEY_KEY,
        ),
        inputs,
    )
    if study.keep_repeats:
        first_claims = repeat_rows(first_claims, detail_multiplicity())
    return to_detail_table(first_claims, milestone, study)


def new_to_class(inputs: Inputs, study: Study, milestone: Milestone) -> DataFrame:
    """Flag whether each row of the key table is also the patient's first across the whole drug class."""
    seq_col = milestone.column("seq")
    keys = get_first_sequence_key(
        select_class_candidates(inputs.claims, inputs.products, study), milestone
    )
    flagged = keys.withColumn(milestone.class_flag, class_flag(milestone, study))
    return flagged.filter(in_basket(study)).select(
        PATIENT, seq_col, milestone.class_flag
    )
