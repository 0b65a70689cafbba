"""Filter the fact table to the claims relevant to a study. Everything except `deduplicate_claims` is row-wise."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame

from claimtrail.functions.claims import (
    CLAIM_KEY,
    has_required_keys,
    qualifies_for_milestone,
    resolved_reject_code,
    sequence_key,
)
from claimtrail.functions.matching import collate_code_columns
from claimtrail.operators.dimensions import get_study_codes, with_product
from claimtrail.study import MILESTONES, Study


def select_candidate_claims(
    claims: DataFrame, codes: DataFrame, study: Study
) -> DataFrame:
    """Return the claims that qualify for any milestone, once per product that `codes` maps their drug code to.

    Adds the product, the sequence key `seq`, `resolved_reject_cd` and each milestone's qualifier column.
    Duplicates are kept, as are claims without a patient, date or id. `claims` may be a streaming DataFrame.
    """
    qualifiers = {
        milestone.qualifier: qualifies_for_milestone(milestone, study)
        for milestone in MILESTONES
    }
    candidates = with_product(
        collate_code_columns(claims, study).filter(
            reduce(operator.or_, qualifiers.values())
        ),
        codes,
    )
    derived_cols = {"seq": sequence_key(), "resolved_reject_cd": resolved_reject_code()}
    return candidates.withColumns(derived_cols | qualifiers)


def basket_claims(claims: DataFrame, products: DataFrame, study: Study) -> DataFrame:
    """Return the candidate claims for the study's basket that have a patient, a date and an id."""
    return select_candidate_claims(
        claims.filter(has_required_keys()), get_study_codes(products, study), study
    )


def select_class_candidates(
    claims: DataFrame, products: DataFrame, study: Study
) -> DataFrame:
    """Return the candidate claims for the basket and for all other products in the study's drug class."""
    return select_candidate_claims(
        claims, get_study_codes(products, study, study.basket_and_class), study
    )


def deduplicate_claims(claims: DataFrame, *columns: str) -> DataFrame:
    """Select the claim key and `columns`, and drop duplicate rows.

    Duplicates are combined before the shuffle, and the claim id spreads even a heavily skewed patient across all tasks.
    """
    return claims.select(*dict.fromkeys([*CLAIM_KEY, *columns])).distinct()
