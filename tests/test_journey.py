"""Tests for the patient journey rules, using synthetic claims with hand-computed expected results."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col, to_timestamp_ntz

from claimtrail import FILL, Inputs, Study, journey_outline, patient_journey
from claimtrail.operators.layout import get_journey_columns
from claimtrail.operators.milestones import build_milestone_detail
from claimtrail.operators.winners import get_milestone_multiplicities
from claimtrail.quality import audits, checks
from claimtrail.sources.schemas import SchemaError
from tests.support import claim, collect_sorted_rows, write_tables

STUDY = Study(basket=["ALPHA", "BETA"])
PRODUCTS = [
    {"ndc": ndc, "product_group": group}
    for ndc, group in [
        ("N1", "ALPHA"),
        ("N2", "ALPHA"),
        ("N3", "BETA"),
        ("N9", "OMEGA"),
    ]
]


def rejected_claim(claim_id, patient_id, service_date, final_flag, *reject_codes):
    reject_fields = dict(
        zip(("reject_cd", "rjct_rsn_2_cd", "rjct_rsn_3_cd"), reject_codes)
    )
    return claim(
        claim_id, patient_id, service_date, "RJ", "N1", final_flag, **reject_fields
    )


PATIENT_7_PAID_CLAIM = claim(702, 7, "2018-07-01", "PD", "N1")
CLAIMS = [
    # A complete journey across two NDCs of the same product.
    rejected_claim(101, 1, "2018-01-01", "Y", "70", "75"),
    claim(102, 1, "2018-01-04", "RV", "N2"),
    claim(103, 1, "2018-01-11", "PD", "N1"),
    # Same-day ties are broken by status, then final flag, then claim ID compared as a string.
    claim(201, 2, "2018-02-01", "PD", "N1"),
    rejected_claim(202, 2, "2018-02-01", "N", "76", "75", "88"),
    rejected_claim(301, 3, "2018-03-01", "N", "70"),
    rejected_claim(302, 3, "2018-03-01", "Y", "69", "76", "88"),
    claim(9, 4, "2018-04-01", "PD", "N1"),
    claim(10, 4, "2018-04-01", "PD", "N1"),
    # The first attempt and the first fill are for different products.
    rejected_claim(501, 5, "2018-05-01", "Y", "56", None, "N8"),
    claim(502, 5, "2018-05-03", "PD", "N3"),
    claim(503, 5, "2019-01-02", "PD", "N1"),
    # A claim with a null final flag is filtered out; one with an unknown flag is kept.
    claim(601, 6, "2018-06-01", "PD", "N1", None),
    claim(602, 6, "2018-06-05", "RV", "N1", "U"),
    # Claims outside the basket still count toward the fact table's date bounds.
    claim(701, 7, "2017-01-01", "PD", "N9"),
    PATIENT_7_PAID_CLAIM,
    claim(703, 7, "2020-12-31", "PD", "NX"),
    claim(704, 7, "2018-06-01", "XX", "N1"),
    # A null service date and a null patient ID.
    claim(801, 8, None, "PD", "N1"),
    claim(802, None, "2018-08-01", "PD", "N1"),
    # A distribution rejection.
    rejected_claim(901, 9, "2018-09-01", "Y", "R6"),
    claim(902, 9, "2018-09-03", "PD", "N1"),
]

# Format: three milestone claim IDs | reject code | three gaps in days | three new-to-class flags.
EXPECTED = {
    (1, "ALPHA"): "101 102 103 | 70 | 3 10 7 | Y Y Y",
    (2, "ALPHA"): "202 201 201 | 75 | 0 0 0 | Y Y Y",
    (3, "ALPHA"): "302 - - | 88 | - - - | Y - -",
    (4, "ALPHA"): "10 10 10 | - | 0 0 0 | Y Y Y",
    (5, "ALPHA"): "501 503 503 | 56 | 246 246 0 | Y N N",
    (5, "BETA"): "502 502 502 | - | 0 0 0 | N Y Y",
    (6, "ALPHA"): "602 602 - | - | 0 - - | Y Y -",
    (7, "ALPHA"): "702 702 702 | - | 0 0 0 | Y Y Y",
    (9, "ALPHA"): "901 902 902 | R6 | 2 2 0 | Y Y Y",
}


def digest(journey_df) -> dict:
    def format_row(row) -> str:
        claim_ids = [
            seq and seq.split("-")[-1]
            for seq in (row.first_rx_seq, row.first_appr_seq, row.first_fill_seq)
        ]
        gaps = [row.days_rx_to_appr, row.days_rx_to_fill, row.days_appr_to_fill]
        parts = [claim_ids, [row.first_rx_rej_code], gaps, row[-3:]]
        return " | ".join(
            " ".join("-" if value is None else str(value) for value in part)
            for part in parts
        )

    return {
        (row.patient_id, row.product_group): format_row(row)
        for row in journey_df.collect()
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("history"), rx_claims=CLAIMS, products=PRODUCTS
    )


@pytest.fixture(scope="module")
def inputs(spark, data_dir) -> Inputs:
    return Inputs(spark, data_dir)


def test_default_journey(inputs):
    journey_df = patient_journey(inputs, STUDY)
    assert (
        len(journey_df.columns) == 88 and len(get_journey_columns(summary=True)) == 31
    )
    assert digest(journey_df) == EXPECTED
    assert set(collect_sorted_rows(journey_df, "min_fact_date", "max_fact_date")) == {
        (datetime(2017, 1, 1), datetime(2020, 12, 31))
    }


@pytest.mark.parametrize(
    ("settings", "changes"),
    [
        (
            {"final_only": ["rx", "appr", "fill"]},
            {2: "201 201 201 | - | 0 0 0 | Y Y Y", 6: None},
        ),
        ({"final_only": ["appr"]}, {6: "602 - - | - | - - - | Y - -"}),
        (
            {"exclude_reject_codes": ["R6", "4W"]},
            {9: "902 902 902 | - | 0 0 0 | Y Y Y"},
        ),
        (
            {"class_basket": ["ALPHA", "BETA", "OMEGA"]},
            {7: "702 702 702 | - | 0 0 0 | N N N"},
        ),
    ],
)
def test_settings_change_only_affected_journeys(inputs, settings, changes):
    expected = EXPECTED | {
        (patient_id, "ALPHA"): summary for patient_id, summary in changes.items()
    }
    actual = digest(patient_journey(inputs, replace(STUDY, **settings)))
    assert actual == {key: summary for key, summary in expected.items() if summary}


def test_product_with_excluded_attempt_still_affects_later_class_flags(inputs):
    study = replace(STUDY, exclude_reject_codes=["R6"], keep_null_reject=False)
    assert digest(patient_journey(inputs, study)) == {
        (n, "ALPHA"): EXPECTED[n, "ALPHA"] for n in (1, 2, 3, 5)
    }


def test_products_outside_class_basket_are_never_new_to_class(inputs):
    expected = {key: summary.replace("Y", "N") for key, summary in EXPECTED.items()}
    expected[5, "BETA"] = "502 502 502 | - | 0 0 0 | Y Y Y"
    assert (
        digest(patient_journey(inputs, replace(STUDY, class_basket=["BETA"])))
        == expected
    )


def test_step_counts_reflect_claims_with_null_patient_or_date(inputs):
    counts = dict(
        collect_sorted_rows(
            checks.compute_projected_step_counts(
                get_milestone_multiplicities(inputs, STUDY)
            ),
            "step",
            "row_count",
        )
    )
    assert counts == {
        "1A": 11,
        "1B": 9,
        "2A": 10,
        "2B": 8,
        "3A": 9,
        "3B": 7,
        "4A": 11,
        "4B": 10,
        "4C": 9,
        "5": 9,
    }


def test_duplicate_claim_fans_out_only_with_keep_repeats(spark, tmp_path):
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, rx_claims=[*CLAIMS, PATIENT_7_PAID_CLAIM], products=PRODUCTS * 2
        ),
    )
    repeats_study = replace(STUDY, keep_repeats=True)
    assert collect_sorted_rows(
        checks.check_journey_grain(patient_journey(inputs, STUDY), STUDY)
    ) == [("one", 9, 9, True)]
    assert collect_sorted_rows(
        checks.check_journey_grain(
            patient_journey(inputs, repeats_study), repeats_study
        )
    ) == [("all", 16, 9, False)]
    assert (
        build_milestone_detail(inputs, repeats_study, FILL)
        .filter("patient_id = 7")
        .count()
        == 2
    )


def test_ndc_mapped_to_two_products_fails_grain_check(spark, tmp_path):
    products = [*PRODUCTS, {"ndc": "N3", "product_group": "GAMMA"}]
    inputs = Inputs(spark, write_tables(tmp_path, rx_claims=CLAIMS, products=products))
    multiplicities = get_milestone_multiplicities(
        inputs, Study(basket=["ALPHA", "BETA", "GAMMA"])
    )
    assert collect_sorted_rows(checks.check_projected_grain(multiplicities)) == [
        ("all", 24, 10, False),
        ("one", 10, 10, True),
    ]


def test_grain_check_counts_duplicate_fan_out_without_materializing_it(spark, tmp_path):
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, rx_claims=[PATIENT_7_PAID_CLAIM] * 50_000, products=PRODUCTS
        ),
    )
    assert collect_sorted_rows(
        checks.check_projected_grain(get_milestone_multiplicities(inputs, STUDY))
    )[0] == ("all", 50_000**3, 1, False)


def test_conflicting_duplicates_are_reported_and_yield_one_journey(spark, tmp_path):
    conflicting_claims = [
        PATIENT_7_PAID_CLAIM | {"pharmacy_id": 5},
        PATIENT_7_PAID_CLAIM | {"provider_id": 5},
    ]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, rx_claims=conflicting_claims + CLAIMS[:1] * 3, products=PRODUCTS
        ),
    )
    (audit,) = audits.count_duplicates_by_supplier(inputs.claims).collect()
    assert (audit.repeated_claims, audit.conflicting_claims, audit.surplus_rows) == (
        2,
        1,
        3,
    )
    assert collect_sorted_rows(
        patient_journey(inputs, STUDY), "patient_id", "pharmacy_id", "provider_id"
    )[1:] == [(7, None, 5)]


def test_accepts_uppercase_columns_string_ids_and_timestamps(spark, data_dir, inputs):
    casts = {
        "prim_claim_id": col("prim_claim_id").cast("string"),
        "svc_dt": to_timestamp_ntz("svc_dt"),
    }
    claims_df = inputs.claims.withColumns(casts)
    claims_df.toDF(*map(str.upper, claims_df.columns)).createOrReplaceTempView(
        "supplied_claims"
    )
    assert (
        digest(
            patient_journey(Inputs(spark, data_dir, rx_claims="supplied_claims"), STUDY)
        )
        == EXPECTED
    )


def test_outline_matches_journey_on_shared_columns(spark, awkward_data):
    inputs = Inputs(spark, awkward_data)
    study = Study(
        basket=["QUORVEX", "TELBRANO"], final_only=["fill"], exclude_reject_codes=["70"]
    )
    outline_df = journey_outline(
        inputs,
        study,
        rx=["rej_code", "cob_yn"],
        appr=["status"],
        fill=["opc", "chnl_cd"],
    )
    journey_df = patient_journey(inputs, study)
    shared_columns = [
        column for column in outline_df.columns if column in journey_df.columns
    ]
    assert collect_sorted_rows(outline_df, *shared_columns) == collect_sorted_rows(
        journey_df, *shared_columns
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"basket": []},
        {"basket": "ALPHA"},
        {"basket": [None]},
        {"class_basket": []},
        {"final_only": ["paid"]},
    ],
)
def test_invalid_settings_raise(settings):
    with pytest.raises(ValueError):
        replace(STUDY, **settings)


def test_unknown_grouping_column_raises(inputs):
    with pytest.raises(SchemaError, match="products has no column molecule"):
        patient_journey(inputs, replace(STUDY, group_col="molecule"))
