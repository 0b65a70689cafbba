"""Lightweight journey timelines: milestone dates and keys, day gaps and class flags, without claim details."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, when

from claimtrail.functions.claims import has_required_keys
from claimtrail.functions.dates import day_gaps
from claimtrail.functions.measures import yes_no_flag
from claimtrail.operators.basket import select_candidate_claims, select_class_candidates
from claimtrail.operators.dimensions import get_market_lookups
from claimtrail.operators.joins import lookup_join
from claimtrail.operators.milestones import min_class_sequence_key, in_basket
from claimtrail.operators.sizing import with_sized_shuffles
from claimtrail.sources.inputs import Inputs
from claimtrail.study import (
    ATTEMPT,
    JOURNEY_KEY,
    MILESTONES,
    PATIENT,
    PRODUCT,
    Milestone,
    Study,
)


def first_seq(milestone: Milestone) -> Column:
    """Return an aggregate for the earliest qualifying sequence key, aliased to the milestone's key column."""
    return F.min(when(col(milestone.qualifier), col("seq"))).alias(
        milestone.column("seq")
    )


def to_timeline(
    sequence_keys: DataFrame,
    get_first_class_key: Callable[[Milestone], Column],
    *leading_cols: str,
) -> DataFrame:
    """Derive dates, gaps and flags from the three sequence keys, and keep the rows that have an attempt.

    `get_first_class_key` returns the key of the patient's first claim in the class for a given milestone.
    """
    milestone_cols, flag_cols = {}, {}
    for milestone in MILESTONES:
        seq = col(milestone.column("seq"))
        milestone_cols[milestone.column("date")] = substring_index(seq, "-", 3).cast(
            "date"
        )
        milestone_cols[milestone.column("seq")] = seq
        flag_cols[milestone.class_flag] = when(
            seq.isNotNull(), yes_no_flag(seq == get_first_class_key(milestone))
        )
    gap_cols = day_gaps()
    timeline = (
        sequence_keys.withColumns(milestone_cols | flag_cols)
        .withColumns(gap_cols)
        .dropna(subset=[ATTEMPT.column("seq")])
    )
    return timeline.select(
        *leading_cols, *JOURNEY_KEY, *milestone_cols, *gap_cols, *flag_cols
    )


def build_study_timelines(inputs: Inputs, study: Study) -> DataFrame:
    """Build the timelines for one study. Only sequence keys are shuffled."""
    claims = select_class_candidates(
        inputs.claims.filter(has_required_keys()), inputs.products, study
    )
    sequence_keys = claims.groupBy(*JOURNEY_KEY).agg(*map(first_seq, MILESTONES))

    def get_first_class_key(milestone: Milestone) -> Column:
        return min_class_sequence_key(
            col(milestone.column("seq")),
            col(PRODUCT).isin(list(study.class_of(milestone))),
        )

    return (
        to_timeline(sequence_keys, get_first_class_key)
        .filter(in_basket(study))
        .withColumnRenamed(PRODUCT, study.group_col)
    )


def build_basket_timelines(inputs: Inputs, study: Study) -> DataFrame:
    """Build the timelines for every basket in `market_baskets`, using the claim rules of `study`.

    Milestones do not depend on the basket, so they are computed once per patient and product. Rows fan out
    to overlapping baskets only after the last shuffle, whose partitions are kept small enough to allow for that.
    """
    product_codes, basket_members = get_market_lookups(
        inputs.products, inputs.market_baskets.dropna(), study
    )
    claims = select_candidate_claims(
        inputs.claims.filter(has_required_keys()),
        product_codes.join(basket_members, PRODUCT, "left_semi"),
        study,
    )
    sequence_keys = (
        claims.groupBy(*JOURNEY_KEY)
        .agg(*map(first_seq, MILESTONES))
        .repartition(PATIENT)
    )

    def get_first_basket_key(milestone: Milestone) -> Column:
        return min_class_sequence_key(
            col(milestone.column("seq")), lit(True), within=["basket_nm"]
        )

    return with_sized_shuffles(
        to_timeline(
            lookup_join(sequence_keys, basket_members, [PRODUCT]),
            get_first_basket_key,
            "basket_nm",
        )
    )
