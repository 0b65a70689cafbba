"""Validate approximate aggregations and patient panel sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from claimtrail.operators.journey import patient_journey
from claimtrail.operators.layout import FACT_DATE_COLUMNS
from claimtrail.plans.queries import patient_panel_sample
from claimtrail.plans.tables import in_panel, write_panel
from claimtrail.reports import queries
from claimtrail.sources.inputs import Inputs
from claimtrail.sources.warehouse import Warehouse
from claimtrail.study import DEFAULT_STUDY
from tests.support import claim, collect_sorted_rows, run_sql, write_tables


@pytest.fixture(params=["awkward_data", "larger_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    exact = run_sql(
        """
        SELECT grouping(product_group, svc_year), product_group, svc_year,
               count(DISTINCT patient_id), count(DISTINCT provider_id)
        FROM (SELECT *, year(svc_dt) AS svc_year FROM rx_claims JOIN products ON ndc = ndc_cd)
        WHERE claim_typ = 'PD' AND svc_dt IS NOT NULL AND product_group IS NOT NULL
        GROUP BY CUBE (product_group, svc_year)
        HAVING count(*) > 0
        """,
        data_dir,
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_patient_reach(spark, data_dir))
    }
    assert estimates.keys() == {row[:3] for row in exact}
    for row in exact:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.03, abs=1)


def test_cost_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        """
        SELECT product_group, chnl_cd, list(final_opc_30 ORDER BY final_opc_30)
        FROM (
            SELECT DISTINCT rx_claims.*, product_group, chnl_cd
            FROM rx_claims JOIN products ON ndc = ndc_cd LEFT JOIN pharmacies USING (pharmacy_id)
        )
        WHERE claim_typ = 'PD' AND final_opc_30 IS NOT NULL AND product_group IS NOT NULL
        GROUP BY ALL
        """,
        data_dir,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_cost_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for product, channel, costs in exact:
        count, *quantiles = estimates[product, channel]
        assert count == len(costs) and quantiles == sorted(quantiles)
        for fraction, value in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            min_rank = bisect_left(costs, value) + 1
            max_rank = bisect_right(costs, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_cost_quantiles_preserve_precision_of_large_decimals(spark, tmp_path):
    amounts = [
        Decimal("1234567890123456.01") + Decimal(cents) / 100
        for cents in range(0, 42, 2)
    ]
    amounts += [Decimal("-9999999999999999.99"), Decimal("9999999999999999.99")]
    claims = [
        claim(n, n, "2023-01-01", final_opc_30=amount)
        for n, amount in enumerate(amounts)
    ]
    (row,) = collect_sorted_rows(
        queries.approx_cost_quantiles(spark, write_tables(tmp_path, rx_claims=claims))
    )
    assert list(row[3:]) == [sorted(amounts)[position] for position in (5, 11, 17, 21)]


def test_heavy_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    ((total,),) = run_sql("SELECT count(*) FROM rx_claims", data_dir)
    counts = run_sql(
        "SELECT name, value, count(*) FROM (UNPIVOT rx_claims ON patient_id, pharmacy_id, provider_id, prim_plan_key)"
        " GROUP BY ALL",
        data_dir,
    )
    exact = {(column, key): count for column, key, count in counts}
    estimates = {
        (column, key): count
        for column, key, count in collect_sorted_rows(
            queries.approx_heavy_keys(spark, data_dir)
        )
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, count in estimates.items():
        assert exact[key] >= 0.005 * total and abs(count - exact[key]) <= 0.002 * total


def test_heavy_keys_include_all_keys_at_one_percent_threshold(spark, tmp_path):
    claims = [claim(n, n % 100, None, provider_id=n) for n in range(20_000)]
    heavy_keys_df = queries.approx_heavy_keys(
        spark, write_tables(tmp_path, rx_claims=claims)
    )
    assert collect_sorted_rows(heavy_keys_df) == [
        ("patient_id", patient_id, 200) for patient_id in range(100)
    ]


def test_panel_samples_ten_percent_of_patients_with_full_histories(spark, data_dir):
    histories = run_sql(
        "SELECT patient_id, count(*), min(svc_dt), max(svc_dt) FROM rx_claims WHERE patient_id NOT NULL GROUP BY ALL",
        data_dir,
    )
    panel_rows = collect_sorted_rows(patient_panel_sample(spark, data_dir))
    assert set(panel_rows) <= set(histories)
    assert (
        abs(len(panel_rows) - len(histories) / 10)
        <= 1.5 * math.sqrt(len(histories)) + 1
    )


def test_panel_membership_depends_only_on_patient_id(spark):
    patients_df = spark.range(-50_000, 50_000).toDF("patient_id")
    panel_ids = {
        patient_id
        for (patient_id,) in collect_sorted_rows(patients_df.filter(in_panel(0.1)))
    }
    subset_df = (
        patients_df.filter("patient_id >= 0").repartition(5).filter(in_panel(0.1))
    )
    assert {patient_id for (patient_id,) in collect_sorted_rows(subset_df)} == {
        patient_id for patient_id in panel_ids if patient_id >= 0
    }
    assert {
        patient_id
        for (patient_id,) in collect_sorted_rows(patients_df.filter(in_panel(0.02)))
    } < panel_ids
    for start in range(-50_000, 50_000, 10_000):
        assert 880 < len(panel_ids.intersection(range(start, start + 10_000))) < 1120


def test_panel_journeys_match_full_dataset_journeys(spark, sample_data):
    inputs = Inputs(spark, sample_data)
    panel_df = write_panel(inputs.loaded_claims, Warehouse.at(spark, None))
    actual_df = patient_journey(
        Inputs(spark, sample_data, rx_claims=panel_df), DEFAULT_STUDY
    )
    expected_df = patient_journey(inputs, DEFAULT_STUDY).filter(in_panel(0.1))
    assert (
        collect_sorted_rows(actual_df.drop(*FACT_DATE_COLUMNS))
        == collect_sorted_rows(expected_df.drop(*FACT_DATE_COLUMNS))
        != []
    )
