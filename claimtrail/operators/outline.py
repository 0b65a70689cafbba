"""Compute a subset of the journey columns directly from the claims.

Reports and models read journey columns, so they run on a materialized journey table. When there is none, an
*outline* derives only the columns they need, under the same names, with a single shuffle of a few columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from claimtrail.functions.claims import STATUS_ORDER, has_status
from claimtrail.functions.dates import day_gaps
from claimtrail.operators.basket import basket_claims
from claimtrail.operators.dimensions import with_channel, with_data_grade
from claimtrail.operators.layout import get_source_column
from claimtrail.sources import schemas
from claimtrail.sources.inputs import Inputs
from claimtrail.study import ATTEMPT, JOURNEY_KEY, MILESTONES, Milestone, Study

_GRADE_FIELDS = set(schemas.DATA_GRADES.names) - {"data_grade"}
_LOAD_FIELDS = set(schemas.LOADED_CLAIMS.names) - set(schemas.CLAIMS.names)


def first_date(condition: Column) -> Column:
    """Build an aggregate expression for the date of the first claim matching `condition`."""
    return F.min(when(condition, col("svc_dt")))


def first_status(condition: Column) -> Column:
    """Build an aggregate expression for the status of the first claim matching `condition`.

    Only dates are compared, which lets Spark use hash aggregation instead of sorting by sequence key.
    """
    candidates = [
        when(first_date(condition & has_status(s)) == first_date(condition), s)
        for s in STATUS_ORDER
    ]
    return coalesce(*candidates)


def _build_claim_aggregates(milestone: Milestone, fields: set[str]) -> list[Column]:
    """Build aggregate expressions for the milestone's date and the given `fields` of its claim."""
    qualifies = col(milestone.qualifier)
    aggregates = {"date": first_date(qualifies)}
    if fields == {"status"}:
        aggregates["status"] = first_status(qualifies)
    elif fields:
        other_cols = [
            col(get_source_column(milestone, field)).alias(field)
            for field in sorted(fields - {"seq"})
        ]
        first_claim = F.min(when(qualifies, struct("seq", *other_cols)))
        aggregates |= {field: first_claim[field] for field in sorted(fields)}
    return [expr.alias(milestone.column(field)) for field, expr in aggregates.items()]


def journey_outline(inputs: Inputs, study: Study, **fields: Sequence[str]) -> DataFrame:
    """Return one row per journey with its three dates, its day gaps and the `fields` requested per milestone tag.

        journey_outline(inputs, study, rx=["status"], fill=["opc", "chnl_cd"])

    A field can be any detail table field or fact table column.
    """
    required = {
        milestone: set(fields.pop(milestone.tag, ())) for milestone in MILESTONES
    }
    if fields:
        raise ValueError(f"unknown milestones: {sorted(fields)}")
    grade_milestones = [
        milestone for milestone in MILESTONES if required[milestone] & _GRADE_FIELDS
    ]
    channel_milestones = [
        milestone for milestone in MILESTONES if "chnl_cd" in required[milestone]
    ]
    for milestone in grade_milestones:
        required[milestone] = required[milestone] - _GRADE_FIELDS | {"data_grade"}
    for milestone in channel_milestones:
        required[milestone] = required[milestone] - {"chnl_cd"} | {"pharmacy_id"}

    aggregates = [
        expr
        for milestone in MILESTONES
        for expr in _build_claim_aggregates(milestone, required[milestone])
    ]
    claims = (
        inputs.loaded_claims
        if any(names & _LOAD_FIELDS for names in required.values())
        else inputs.claims
    )
    outline = (
        basket_claims(claims, inputs.products, study)
        .groupBy(*JOURNEY_KEY)
        .agg(*aggregates)
    )
    outline = outline.dropna(subset=[ATTEMPT.column("date")])
    for milestone in grade_milestones:
        outline = with_data_grade(
            outline, inputs.data_grades, prefix=milestone.column("")
        )
    for milestone in channel_milestones:
        outline = with_channel(outline, inputs.pharmacies, prefix=milestone.column(""))
    return outline.withColumns(day_gaps())
