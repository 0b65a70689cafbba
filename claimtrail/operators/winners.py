"""Compute all three milestones in one pass over the claims.

The result, the *milestone claims*, has one row per patient and product, with each milestone's selected claim as a
struct named by the milestone's tag. A struct is null if no claim qualified, and has a null `seq` if none of
the qualifying claims had a date and an id. All ten tables of a build are projections of these rows.

There are two shuffles. The first keeps the earliest claim for each patient, product and set of milestones that
the claim qualifies for, so a paid claim is shuffled once instead of three times. The second repartitions the few
remaining claims by patient. Milestone selection, the class flags and the clustered write all reuse that partitioning.
"""

from __future__ import annotations

import math
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    when,
)

from claimtrail.operators.basket import select_class_candidates
from claimtrail.operators.layout import DETAIL_FIELDS, LEADING_COLUMNS
from claimtrail.operators.milestones import (
    class_flag,
    enrich_claims,
    get_first_claim,
    in_basket,
    build_sortable_claim,
)
from claimtrail.operators.repeats import detail_multiplicity, deduplicate_with_counts
from claimtrail.sources.inputs import Inputs
from claimtrail.study import JOURNEY_KEY, MILESTONES, PATIENT, Milestone, Study

_RANKING_COLUMNS = (*JOURNEY_KEY, *(milestone.qualifier for milestone in MILESTONES))

# Fields to include in a milestone claim. The optimizer cannot prune fields inside an aggregated struct.
_MULTIPLICITY_COLUMNS = {"copies", "grade_rows", "pharmacy_rows"}
_TABLE_COLUMNS = {
    *LEADING_COLUMNS,
    *DETAIL_FIELDS.values(),
    "resolved_reject_cd",
} - set(JOURNEY_KEY)
_COUNTING_COLUMNS = {"seq", "prim_claim_id", "pharmacy_id", "data_grade"}


def select_milestone_claims(
    candidates: DataFrame, inputs: Inputs, study: Study
) -> DataFrame:
    """Select the milestone claims from `candidates`, with all output columns and the three class flags."""
    first_claims = get_first_claim(
        _select_candidate_columns(candidates, _TABLE_COLUMNS), _RANKING_COLUMNS
    )
    if study.keep_repeats:
        # Counting duplicates shuffles every distinct claim, so use only the key columns.
        join_keys = [*JOURNEY_KEY, "seq"]
        first_claims = first_claims.join(
            deduplicate_with_counts(candidates.select(*join_keys)).filter("copies > 1"),
            join_keys,
            "left",
        )
        first_claims = first_claims.fillna(1, ["copies"])
    milestone_claims = _winners(
        first_claims, _TABLE_COLUMNS, inputs, study, count_repeats=study.keep_repeats
    )
    flag_cols = {
        milestone.class_flag: class_flag(milestone, study) for milestone in MILESTONES
    }
    return milestone_claims.withColumns(flag_cols).filter(in_basket(study))


def get_milestone_multiplicities(inputs: Inputs, study: Study) -> DataFrame:
    """Return milestone claims with only the columns needed to compute each row's multiplicity."""
    candidates = select_class_candidates(inputs.claims, inputs.products, study).filter(
        in_basket(study)
    )
    first_claims = get_first_claim(
        deduplicate_with_counts(
            _select_candidate_columns(candidates, _COUNTING_COLUMNS)
        ),
        _RANKING_COLUMNS,
    )
    return _winners(first_claims, _COUNTING_COLUMNS, inputs, study, count_repeats=True)


def _select_candidate_columns(
    candidates: DataFrame, payload_cols: set[str]
) -> DataFrame:
    return candidates.select(
        *_RANKING_COLUMNS, *sorted(payload_cols.intersection(candidates.columns))
    )


def _winners(
    first_claims: DataFrame,
    payload_cols: set[str],
    inputs: Inputs,
    study: Study,
    count_repeats: bool,
) -> DataFrame:
    first_claims = enrich_claims(first_claims, inputs)
    payload_cols = (
        payload_cols | _MULTIPLICITY_COLUMNS if count_repeats else payload_cols
    )
    claim_struct = build_sortable_claim(
        sorted(payload_cols.intersection(first_claims.columns))
    )
    partitioned_df = first_claims.select(
        *_RANKING_COLUMNS, claim_struct.alias("claim")
    ).repartition(PATIENT)
    milestone_claims = partitioned_df.groupBy(*JOURNEY_KEY).agg(
        *chain.from_iterable(map(_build_milestone_columns, MILESTONES))
    )
    if not count_repeats:
        return milestone_claims
    basket_keys = {
        f"{milestone.tag}_keys": collect_list(
            when(in_basket(study), milestone_sequence_key(milestone))
        )
        for milestone in MILESTONES
    }
    return milestone_claims.withColumns(
        {
            name: keys.over(Window.partitionBy(PATIENT))
            for name, keys in basket_keys.items()
        }
    )


def _build_milestone_columns(milestone: Milestone) -> list[Column]:
    """Build aggregates for the earliest claim, plus its presence flag and key so narrow tables can skip the struct."""
    first_claim = F.min(when(col(milestone.qualifier), col("claim")))
    return [
        first_claim.alias(milestone.tag),
        first_claim.isNotNull().alias(f"has_{milestone.tag}"),
        first_claim["seq"].alias(milestone.column("seq")),
    ]


def compact_milestone_claims(milestone_claims: DataFrame) -> DataFrame:
    """Null out claims that equal the previous milestone's claim. Most do, so this is the form to cache."""
    return milestone_claims.withColumns(
        {
            current.tag: when(
                ~col(current.tag).eqNullSafe(col(previous.tag)), col(current.tag)
            )
            for previous, current in pairwise(MILESTONES)
        }
    )


def expand_milestone_claims(compacted_claims: DataFrame) -> DataFrame:
    """Restore each milestone's claim, reversing `compact_milestone_claims`."""
    tags = [milestone.tag for milestone in MILESTONES]
    return compacted_claims.withColumns(
        {
            milestone.tag: when(has_key_row(milestone), coalesce(*tags[index::-1]))
            for index, milestone in enumerate(MILESTONES[1:], start=1)
        }
    )


def milestone_sequence_key(milestone: Milestone) -> Column:
    """Return the sequence key of the milestone's selected claim."""
    return col(milestone.column("seq"))


def has_key_row(milestone: Milestone) -> Column:
    """Return whether any claim qualified. This is the row filter for the milestone's key and class tables."""
    return col(f"has_{milestone.tag}")


def reached(milestone: Milestone) -> Column:
    """Return whether the patient id and sequence key are non-null. This is the row filter for the detail table."""
    return col(PATIENT).isNotNull() & milestone_sequence_key(milestone).isNotNull()


def count_products_sharing_claim(milestone: Milestone) -> Column:
    """Count the patient's products that have this same claim as the milestone."""
    keys = col(f"{milestone.tag}_keys")
    return (
        array_size(keys)
        - array_size(array_remove(keys, milestone_sequence_key(milestone)))
    ).cast("long")


def milestone_multiplicity(milestone: Milestone) -> Column:
    """Return the number of rows produced in the milestone's detail table when duplicates are kept."""
    return detail_multiplicity(prefix=f"{milestone.tag}.")


def journey_multiplicity() -> Column:
    """Return the number of journey rows when duplicates are kept: one per combination of detail and class rows."""
    return math.prod(
        when(
            reached(milestone),
            milestone_multiplicity(milestone) * count_products_sharing_claim(milestone),
        ).otherwise(1)
        for milestone in MILESTONES
    )
