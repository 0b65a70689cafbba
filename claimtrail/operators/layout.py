"""Column names and ordering for the milestone detail tables and the journey table."""

from __future__ import annotations

from claimtrail.study import (
    APPROVAL,
    ATTEMPT,
    FILL,
    MILESTONES,
    PATIENT,
    PRODUCT,
    Milestone,
)

# Maps each milestone field to its source column in the enriched claims.
DETAIL_FIELDS = {
    "date": "svc_dt",
    "seq": "seq",
    "data_grade": "data_grade",
    "status": "claim_typ",
    "rej_code": "reject_cd",
    "prim_plan_key": "prim_plan_key",
    "days_supply_cnt": "days_supply_cnt",
    "dspnsd_qty": "dspnsd_qty",
    "std_copay": "std_copay",
    "prim_copay": "prim_pat_pay_amt",
    "prim_copay_30": "prim_pat_pay_amt_30",
    "prim_copay_index": "prim_pat_pay_amt_index",
    "prim_copay_30_index": "prim_pat_pay_amt_30_index",
    "opc": "final_opc",
    "opc_30": "final_opc_30",
    "opc_index": "final_opc_index",
    "opc_30_index": "final_opc_30_index",
    "rxs_30": "rxs_30",
    "sec_plan_key": "sec_plan_key",
    "lifecycle_status": "lifecycle_status",
    "plan_lvl": "plan_lvl",
    "pt_fin_data_lvl": "pt_fin_data_lvl",
    "cob_yn": "cob_yn",
    "chnl_cd": "chnl_cd",
    "provider_id": "provider_id",
    "supplier_id": "supplier_id",
}

# Unprefixed columns that come first in the detail and journey tables. The journey takes them from the attempt.
LEADING_COLUMNS = (PATIENT, "pharmacy_id", "provider_id", PRODUCT, "ndc_cd")
FACT_DATE_COLUMNS = ("min_fact_date", "max_fact_date")

# The journey omits uninformative fields: an approval's reject code, and a fill's reject code and status.
_EXCLUDED_JOURNEY_FIELDS = {
    ATTEMPT: (),
    APPROVAL: ("rej_code",),
    FILL: ("status", "rej_code"),
}
JOURNEY_FIELDS = {
    milestone: tuple(field for field in DETAIL_FIELDS if field not in excluded)
    for milestone, excluded in _EXCLUDED_JOURNEY_FIELDS.items()
}

# The most commonly used fields. Journey queries return only these but persist all fields.
SUMMARY_FIELDS = {
    ATTEMPT: (
        "date",
        "seq",
        "status",
        "rej_code",
        "prim_plan_key",
        "lifecycle_status",
        "chnl_cd",
    ),
    APPROVAL: ("date", "seq", "status", "prim_copay", "lifecycle_status", "chnl_cd"),
    FILL: ("date", "seq", "opc", "lifecycle_status", "chnl_cd"),
}


def get_source_column(milestone: Milestone, field: str) -> str:
    """Return the source claim column for a milestone field. Only the attempt uses the resolved reject code."""
    if milestone == ATTEMPT and field == "rej_code":
        return "resolved_reject_cd"
    return DETAIL_FIELDS.get(field, field)


def get_journey_columns(group_col: str = PRODUCT, summary: bool = False) -> list[str]:
    """Return the 88 journey columns, or the 31 summary columns. Each day gap follows the later of its milestones."""
    fields = SUMMARY_FIELDS if summary else JOURNEY_FIELDS
    columns = [
        *FACT_DATE_COLUMNS,
        *(group_col if name == PRODUCT else name for name in LEADING_COLUMNS),
    ]
    for index, milestone in enumerate(MILESTONES):
        columns += [milestone.column(field) for field in fields[milestone]]
        columns += [
            f"days_{earlier.tag}_to_{milestone.tag}" for earlier in MILESTONES[:index]
        ]
    return columns + [milestone.class_flag for milestone in MILESTONES]
