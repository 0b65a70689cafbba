"""Build the journey table: each patient's first attempt, approval and fill of each product, in wide format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from claimtrail.functions.claims import has_required_keys
from claimtrail.functions.dates import day_gaps
from claimtrail.operators.basket import select_class_candidates
from claimtrail.operators.layout import (
    JOURNEY_FIELDS,
    LEADING_COLUMNS,
    get_journey_columns,
    get_source_column,
)
from claimtrail.operators.repeats import repeat_rows
from claimtrail.operators.winners import (
    journey_multiplicity,
    reached,
    select_milestone_claims,
)
from claimtrail.sources.inputs import Inputs
from claimtrail.study import (
    APPROVAL,
    ATTEMPT,
    FILL,
    JOURNEY_KEY,
    MILESTONES,
    PATIENT,
    PRODUCT,
    Study,
)

PREVIEW_ROWS = 1000


def patient_journey(inputs: Inputs, study: Study) -> DataFrame:
    """Build the 88-column journey table as a lazy plan that makes one pass over the claims."""
    candidates = select_class_candidates(
        inputs.claims.filter(has_required_keys()), inputs.products, study
    )
    return to_journey_table(
        select_milestone_claims(candidates, inputs, study), inputs.service_period, study
    )


def to_journey_table(
    milestone_claims: DataFrame, period: Column, study: Study
) -> DataFrame:
    """Convert `milestone_claims` to a journey table, adding the service `period` of their source fact table."""
    return with_fact_dates(
        flatten_milestone_claims(milestone_claims, study), period
    ).select(*get_journey_columns(study.group_col))


def flatten_milestone_claims(milestone_claims: DataFrame, study: Study) -> DataFrame:
    """Flatten the rows that have an attempt into the journey columns, excluding the two fact dates."""
    attempted = milestone_claims.filter(reached(ATTEMPT))
    if study.keep_repeats:
        attempted = repeat_rows(attempted, journey_multiplicity())
    null_unless_reached = {
        name: when(reached(milestone), col(name))
        for milestone in (APPROVAL, FILL)
        for name in (milestone.tag, milestone.class_flag)
    }
    flattened = attempted.withColumns(null_unless_reached).selectExpr(
        *[
            name if name in JOURNEY_KEY else f"{ATTEMPT.tag}.{name}"
            for name in LEADING_COLUMNS
        ],
        *[
            f"{milestone.tag}.{get_source_column(milestone, field)} AS {milestone.column(field)}"
            for milestone in MILESTONES
            for field in JOURNEY_FIELDS[milestone]
        ],
        *[milestone.class_flag for milestone in MILESTONES],
    )
    return flattened.withColumns(day_gaps()).withColumnRenamed(PRODUCT, study.group_col)


def with_fact_dates(df: DataFrame, period: Column) -> DataFrame:
    """Add the first and last service dates of the unfiltered fact table, given by `period`, to every row.

    A milestone is only "first" within this date range, so consumers need the range to interpret a journey.
    """
    dates = {
        "min_fact_date": col("_period.first").cast("timestamp_ntz"),
        "max_fact_date": col("_period.last").cast("timestamp_ntz"),
    }
    return df.withColumn("_period", period).withColumns(dates).drop("_period")


def summary(journey: DataFrame, study: Study) -> DataFrame:
    """Select the 31 most commonly used journey columns."""
    return journey.select(*get_journey_columns(study.group_col, summary=True))


def sort_by_patient_and_product(journey: DataFrame, study: Study) -> DataFrame:
    """Sort the journey table by patient and product."""
    return journey.orderBy(PATIENT, study.group_col)


def preview(
    journey: DataFrame, study: Study, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `num_rows` journeys by patient and product. Runs as a per-task top-N, avoiding a global sort."""
    return sort_by_patient_and_product(journey, study).limit(num_rows)
