"""Tests for loose matching: it ignores case and trailing spaces, and has no effect unless enabled."""

import json
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from claimtrail import Inputs, Study, patient_journey
from claimtrail.catalogue import get_all_queries, load_sql_statement
from claimtrail.functions.matching import CODE_COLUMNS
from claimtrail.operators.layout import get_journey_columns
from claimtrail.session import clone_session, run_concurrently
from claimtrail.study import DEFAULT_STUDY
from tests.support import (
    NO_BROADCASTS,
    TABLE_SCHEMAS,
    assert_matches_statement,
    assert_same_rows,
    claim,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

QUERIES = get_all_queries()
LOOSE_MATCHING_STUDY = replace(DEFAULT_STUDY, loose_matching=True)
# Together, these queries cover every place where a study's codes are compared.
MATCHING_QUERIES = (
    "sort_journey first_attempt_detail new_to_class_fill qc_distribution join_winning_claim filter_basket "
    "plan_access_scorecard reject_reason_recovery hidden_rejection_impact brand_generic_conversion claims_before_fill "
    "claims_exclusion_audit journey_incremental_refresh stream_journey_upsert stream_open_rejections "
    "stream_first_fill_corrections journey_all_baskets class_definition_impact"
).split()


def tidy(value):
    return value.rstrip(" ").upper() if isinstance(value, str) else value


def write_respelled_tables(data_dir: str, output_dir, respell) -> str:
    """Copy the tables, applying `respell` to every code and product name. Duplicate rows remain duplicates."""

    def respell_row(row: dict) -> dict:
        rng = random.Random(repr(row))
        columns = (*CODE_COLUMNS, "ndc", "product_group")
        return row | {
            name: respell(row[name], rng)
            for name in columns
            if row.get(name) is not None
        }

    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }
    # Drop claims whose status is already misspelled: respelling could give two distinct claims the same key.
    tables["rx_claims"] = [
        row for row in tables["rx_claims"] if row["claim_typ"] == tidy(row["claim_typ"])
    ]
    return write_tables(
        output_dir, **{name: map(respell_row, rows) for name, rows in tables.items()}
    )


@pytest.fixture(scope="module")
def tidy_data(awkward_data, tmp_path_factory) -> str:
    return write_respelled_tables(
        awkward_data, tmp_path_factory.mktemp("tidy"), lambda code, rng: tidy(code)
    )


@pytest.fixture(scope="module")
def misspelled_data(awkward_data, tmp_path_factory) -> str:
    def randomize_case_and_padding(code: str, rng) -> str:
        return rng.choice([code, code, code.lower(), code.title()]) + rng.choice(
            ["", "", "", " ", "  "]
        )

    return write_respelled_tables(
        awkward_data, tmp_path_factory.mktemp("misspelled"), randomize_case_and_padding
    )


def test_loose_matching_on_misspelled_data_equals_exact_matching_on_normalized_data(
    spark, misspelled_data, tidy_data
):
    def check_query(name: str) -> None:
        actual = QUERIES[name](
            spark.newSession(), misspelled_data, study=LOOSE_MATCHING_STUDY
        ).collect()
        expected = run_sql(load_sql_statement(name), tidy_data)
        assert_same_rows(
            *([(name, *map(tidy, row)) for row in rows] for rows in (actual, expected))
        )

    run_concurrently(spark, check_query, MATCHING_QUERIES)


@pytest.mark.parametrize(
    "query", ["journey_collation_reconciliation", "code_spelling_audit"]
)
@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["default", "no_broadcasts"]
)
def test_audits_report_misspellings_and_their_impact(
    spark, misspelled_data, query, settings
):
    assert_matches_statement(
        QUERIES[query](clone_session(spark, settings), misspelled_data),
        query,
        misspelled_data,
    )


def test_reconciliation_labels_change_types_and_writes_loose_journey(spark, tmp_path):
    claims = [
        claim(
            1,
            1,
            "2023-01-01",
            "rj ",
            ndc="q1",
            reject_cd="n8 ",
            rjct_rsn_2_cd="70",
            data_grade="g1",
        ),
        claim(2, 1, "2023-01-02", "RJ", ndc="T1"),
        claim(3, 1, "2023-01-03", "RJ"),
        claim(4, 2, "2023-01-04", "rJ", final="y"),
        claim(5, 3, "2023-01-05", "RJ", reject_cd="r6"),
        *[
            claim(6, 4, "2023-01-06", status)
            for status in (" RJ", "RJ\t", "RJ\xa0", "ŔJ", None)
        ],
    ]
    grades = [
        {"data_grade": grade, "lifecycle_status": "FULL"} for grade in ("G1", "G1 ")
    ]
    data_dir = write_tables(tmp_path / "data", rx_claims=claims, data_grades=grades)
    study = replace(DEFAULT_STUDY, exclude_reject_codes=["R6"])
    changes = QUERIES["journey_collation_reconciliation"](
        spark, data_dir, study, str(tmp_path / "out")
    )
    assert collect_sorted_rows(changes.drop("milestone")) == [
        (1, "QUORVEX", "2023-01-03-11-3", "N", "2023-01-01-11-1", "Y", "moved"),
        (1, "TELBRANO", "2023-01-02-11-2", "Y", "2023-01-02-11-2", "N", "reflagged"),
        (2, "QUORVEX", None, None, "2023-01-04-11-4", "Y", "added"),
        (3, "QUORVEX", "2023-01-05-11-5", "Y", None, None, "removed"),
    ]
    stored = spark.read.parquet(str(tmp_path / "out/patient_journey"))
    assert (
        stored.columns == get_journey_columns()
        and stored.filter("first_rx_status = 'RJ'").count() == stored.count() == 3
    )
    detail_columns = "ndc_cd", "first_rx_status", "first_rx_rej_code"
    assert collect_sorted_rows(
        stored.filter("first_rx_lifecycle_status = 'FULL'"), *detail_columns
    ) == [("q1", "rj ", "70")]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["default", "no_broadcasts"]
)
def test_product_has_one_canonical_spelling_across_market_baskets(
    spark, tmp_path, settings
):
    basket_products = [
        ("A", "quorvex"),
        ("A", "Vuntorix "),
        ("A", "vuntorix"),
        ("B", "vuntorix  "),
        ("B", None),
    ]
    data_dir = write_tables(
        tmp_path,
        rx_claims=[claim(1, 1, "2023-01-01", ndc="v1 "), claim(2, 1, "2023-01-02")],
        market_baskets=[
            {"basket_nm": basket, "product_group": name}
            for basket, name in basket_products
        ],
    )
    journeys = QUERIES["journey_all_baskets"](
        clone_session(spark, settings), data_dir, study=LOOSE_MATCHING_STUDY
    )
    assert collect_sorted_rows(
        journeys, "basket_nm", "product_group", "new_to_class_fill_flag"
    ) == [
        ("A", "QUORVEX", "N"),
        ("A", "Vuntorix ", "Y"),
        ("B", "Vuntorix ", "Y"),
    ]


def test_loose_matching_preserves_plan_shape_and_is_off_by_default(spark, sample_data):
    exact_plan, loose_plan = (
        get_physical_plan(patient_journey(Inputs(spark, sample_data), study))
        for study in (DEFAULT_STUDY, LOOSE_MATCHING_STUDY)
    )
    assert "collat" not in exact_plan and "UTF8_LCASE_RTRIM" in loose_plan
    assert all(
        exact_plan.count(node) == loose_plan.count(node)
        for node in ("BroadcastHashJoin", "SortMergeJoin", "Exchange")
    )


def test_study_deduplicates_product_spellings_and_keeps_json_backward_compatible():
    study = Study(
        ["Quorvex", "quorvex "],
        class_basket=["QUORVEX ", "Other"],
        rx_class=["OTHER"],
        loose_matching=True,
    )
    assert (study.basket, study.class_basket, study.rx_class) == (
        ("Quorvex",),
        ("Other", "Quorvex"),
        ("Other",),
    )
    assert Study.from_json(study.to_json()) == study
    assert "loose_matching" not in json.loads(DEFAULT_STUDY.to_json())
