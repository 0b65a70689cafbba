"""Row-level claim expressions: sort order, milestone eligibility and code resolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    split_part,
    substring_index,
    try_element_at,
    when,
)

from claimtrail.study import (
    ATTEMPT,
    PAID,
    PATIENT,
    REJECTED,
    REVERSED,
    Milestone,
    Study,
)

FINAL_FLAG = "encounter_final_claim_yn"

# Deduplication key: rows that match on these columns are duplicates of one claim.
CLAIM_KEY = ("prim_claim_id", PATIENT, "svc_dt", "claim_typ")

# Sort order within a day: by status in plan adjudication order, then with the encounter's final claim first.
STATUS_ORDER = (REJECTED, REVERSED, PAID)
FINALITY_ORDER = ("Y", "N")

REJECT_REASONS = ("reject_cd", "rjct_rsn_2_cd", "rjct_rsn_3_cd")
# Primary reject codes that are overridden by a more informative second or third reason on the same claim.
REPLACEABLE_REJECT_CODES = ("69", "76", "56", "N8")

# Marketed product type codes.
PRODUCT_TYPES = {"T": "BRAND", "G": "GENERIC", "B": "BRANDED GENERIC"}


def _map_codes(code: Column, mapping: Mapping[str, object]) -> Column:
    return coalesce(*[when(code == key, value) for key, value in mapping.items()])


def _code_rank(code: Column, order: Sequence[str]) -> Column:
    ranks = {value: rank for rank, value in enumerate(order, start=1)}
    return coalesce(_map_codes(code, ranks), lit(len(order) + 1))


def status_rank(status: Column) -> Column:
    """Return 1 for rejected, 2 for reversed, 3 for paid and 4 for anything else."""
    return _code_rank(status, STATUS_ORDER)


def finality_rank(final_flag: Column) -> Column:
    """Return 1 for the final claim of an encounter, 2 for its other claims and 3 for anything else."""
    return _code_rank(final_flag, FINALITY_ORDER)


def sequence_key() -> Column:
    """Build the claim's sort key, such as `2023-01-04-31-102`; null if the date or claim id is null.

    The key concatenates the date, status and finality ranks, and claim id. It is a string, so id 10 sorts before id 9.
    """
    separator = lit("-")
    ranks = [status_rank(col("claim_typ")), finality_rank(col(FINAL_FLAG))]
    parts = [col("svc_dt"), separator, *ranks, separator, col("prim_claim_id")]
    return concat(*[part.cast("string") for part in parts])


def parse_sequence_key() -> dict[str, Column]:
    """Parse the date, status and final flag from a claim's `seq`. Unknown codes are returned as null."""
    date = substring_index("seq", "-", 3)
    rank_digits = split_part("seq", lit("-"), lit(4))
    status, finality = (
        try_element_at(lit(list(order)), rank_digits.substr(position, 1).cast("int"))
        for position, order in enumerate((STATUS_ORDER, FINALITY_ORDER), start=1)
    )
    return {"svc_dt": date.cast("date"), "claim_typ": status, FINAL_FLAG: finality}


def has_status(*statuses: str) -> Column:
    """Check whether the claim's status is one of `statuses`."""
    return col("claim_typ").isin(*statuses)


def in_encounter() -> Column:
    """Check whether the claim, final or not, belongs to a pharmacy encounter."""
    return col(FINAL_FLAG).isNotNull()


def is_final() -> Column:
    """Check whether the claim is the final claim of its pharmacy encounter."""
    return col(FINAL_FLAG) == "Y"


def has_required_keys() -> Column:
    """Check that the patient, service date and claim id needed to sequence the claim are all non-null."""
    return (
        col(PATIENT).isNotNull()
        & col("svc_dt").isNotNull()
        & col("prim_claim_id").isNotNull()
    )


def missing_key_reason() -> Column:
    """Return a reason code for the claim's first missing required key; null if all are present."""
    return (
        when(col(PATIENT).isNull(), "null_patient")
        .when(col("svc_dt").isNull(), "null_date")
        .when(col("prim_claim_id").isNull(), "null_claim_id")
    )


def unknown_status_reason() -> Column:
    """Return `unknown_status` for a claim that is not rejected, reversed or paid; otherwise null."""
    return when(has_status(*STATUS_ORDER), None).otherwise("unknown_status")


def qualifies_for_milestone(milestone: Milestone, study: Study) -> Column:
    """Check whether the claim is eligible for `milestone` under the study's settings."""
    encounter_condition = (
        is_final() if milestone.tag in study.final_only else in_encounter()
    )
    condition = has_status(*milestone.statuses) & encounter_condition
    if milestone == ATTEMPT and study.exclude_reject_codes:
        is_allowed_code = ~col("reject_cd").isin(*study.exclude_reject_codes)
        condition &= coalesce(is_allowed_code, lit(study.keep_null_reject))
    return condition


def resolved_reject_code() -> Column:
    """Return the first non-replaceable reject reason, falling back to `reject_cd`; null if `reject_cd` is null."""
    informative_codes = [
        when(~col(reason_col).isin(*REPLACEABLE_REJECT_CODES), col(reason_col))
        for reason_col in REJECT_REASONS
    ]
    return when(col("reject_cd").isNotNull(), coalesce(*informative_codes, "reject_cd"))


def product_type(type_code: Column) -> Column:
    """Map `type_code` to `BRAND`, `GENERIC` or `BRANDED GENERIC`; null for an unknown code."""
    return _map_codes(type_code, PRODUCT_TYPES)
