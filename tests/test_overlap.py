"""Tests comparing patient overlap estimated from stored sketches with exact counts."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, octet_length

from claimtrail.catalogue import get_all_queries
from claimtrail.cli import main
from claimtrail.reports.overlap import (
    exclusive_reach,
    merge_patient_sketches,
    product_overlap,
    build_patient_sketches,
)
from claimtrail.session import checkpointed
from tests.support import assert_matches_statement, collect_sorted_rows, run_sql

APPROX_TO_EXACT_QUERY = {
    "approx_product_overlap": "exact_product_overlap",
    "approx_exclusive_reach": "exact_exclusive_reach",
}
# Patient id ranges for synthetic products, with far more patients than a sketch can count exactly.
PATIENTS_BY_PRODUCT = {
    "A": range(600_000),
    "B": range(590_000, 900_000),
    "C": range(100, 150),
    "D": range(10**6, 1_200_000),
}


def assert_close(estimates, exact_counts, union_size: int) -> None:
    for estimate, count in zip(estimates, exact_counts, strict=True):
        assert estimate >= 0 and abs(
            estimate - count
        ) <= 3 + 0.0005 * union_size + 0.04 * math.sqrt(count * union_size)


@pytest.fixture(scope="module")
def market(spark):
    """Return paid claims and drug codes for the synthetic products, all in a single basket."""
    range_queries = [
        f"SELECT id, '{name}' FROM range({ids.start}, {ids.stop}, 1, 3)"
        for name, ids in PATIENTS_BY_PRODUCT.items()
    ]
    claims = (
        spark.sql(" UNION ALL ".join(range_queries))
        .toDF("patient_id", "ndc_cd")
        .withColumn("claim_typ", lit("PD"))
    )
    codes = spark.range(1).select(
        explode(lit([*PATIENTS_BY_PRODUCT, "unused"])).alias("ndc_cd")
    )
    return claims, codes.selectExpr(
        "ndc_cd", "ndc_cd AS product_group", "'all' AS basket_nm"
    )


@pytest.fixture(scope="module")
def summaries(market):
    return checkpointed(build_patient_sketches(*market), "summaries")


@pytest.mark.parametrize("data", ["awkward_data", "sample_data", "empty_data"])
@pytest.mark.parametrize("query", APPROX_TO_EXACT_QUERY)
def test_low_cardinality_estimates_are_exact(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_statement(
        get_all_queries()[query](spark, data_dir),
        APPROX_TO_EXACT_QUERY[query],
        data_dir,
    )


def test_high_cardinality_sketches_stay_within_size_and_error_bounds(market, summaries):
    assert summaries.agg(F.max(octet_length("sketch"))).first()[0] <= 2**17 + 24
    patients = {name: set(ids) for name, ids in PATIENTS_BY_PRODUCT.items()}
    pairs = collect_sorted_rows(product_overlap(summaries, market[1]))
    assert [a + b for _, a, b, *_ in pairs] == ["AB", "AC", "AD", "BC", "BD", "CD"]
    for _, a, b, *estimates in pairs:
        counts = [
            len(subset)
            for subset in (
                patients[a] & patients[b],
                patients[a] - patients[b],
                patients[b] - patients[a],
                patients[a] | patients[b],
            )
        ]
        assert_close(estimates, counts, counts[-1])
    total_patients = len(set().union(*patients.values()))
    for _, name, *estimates in collect_sorted_rows(
        exclusive_reach(summaries, market[1])
    ):
        exclusive_patients = patients[name].difference(
            *(ids for other, ids in patients.items() if other != name)
        )
        assert_close(
            estimates,
            [len(patients[name]), len(exclusive_patients), total_patients],
            total_patients,
        )


def test_merged_sketches_of_overlapping_batches_match_full_dataset(
    market, summaries, without_broadcasts
):
    claims, codes = market
    batch_sketches = [
        build_patient_sketches(claims.filter(predicate), codes)
        for predicate in ("patient_id % 3 > 0", "patient_id % 3 < 2")
    ]
    merged = checkpointed(merge_patient_sketches(*batch_sketches), "merged")
    assert collect_sorted_rows(product_overlap(merged, codes)) == collect_sorted_rows(
        product_overlap(summaries, codes)
    )


def test_overlap_for_new_baskets_needs_only_stored_sketches(
    spark, sample_data, tmp_path
):
    get_all_queries()["approx_product_overlap"](
        spark, sample_data, target=str(tmp_path)
    )
    non_basket_products = run_sql(
        "SELECT product_group, list(patient_id) FROM rx_claims JOIN products ON ndc = ndc_cd "
        "ANTI JOIN market_baskets USING (product_group) WHERE claim_typ = 'PD' AND patient_id IS NOT NULL "
        "AND product_group IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 2",
        sample_data,
    )
    (a, patients_a), (b, patients_b) = (
        (name, set(ids)) for name, ids in non_basket_products
    )
    baskets = spark.range(1).select(
        lit("new").alias("basket_nm"), explode(lit([b, a])).alias("product_group")
    )
    baskets.write.parquet(str(tmp_path / "baskets"))
    input_args = [
        "--summaries",
        f"{tmp_path}/patient_summaries",
        "--baskets",
        f"{tmp_path}/baskets",
    ]
    main(["overlap", *input_args, "--output", f"{tmp_path}/out"])
    counts = map(
        len,
        (
            patients_a & patients_b,
            patients_a - patients_b,
            patients_b - patients_a,
            patients_a | patients_b,
        ),
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("new", a, b, *counts)
    ]
