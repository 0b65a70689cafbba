"""Tests for the models, evaluated on held-out data and on synthetic data with known ground truth."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimtrail.models import forecast, queries, segments
from claimtrail.operators.outline import journey_outline
from claimtrail.sources.inputs import Inputs
from claimtrail.study import DEFAULT_STUDY
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    claim,
    collect_sorted_rows,
    write_tables,
)

# (model, SQL statement selecting the rows it scores, output column, valid output range)
MODELS = [
    (queries.rejection_risk_model, "recent_rejections", "risk", (0, 1)),
    (queries.abandonment_risk_model, "recent_abandonments", "risk", (0, 1)),
    (
        queries.first_fill_cost_imputation,
        "first_fill_costs",
        "predicted_opc_30",
        (0, 1e300),
    ),
    (queries.plan_access_segments, "plan_rates", "segment", (0, 3)),
]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(("model", "statement", "output", "bounds"), MODELS)
def test_models_score_expected_rows_within_bounds(
    spark, request, data, model, statement, output, bounds
):
    data_dir = request.getfixturevalue(data)
    scored = model(spark, data_dir)
    assert_matches_statement(scored.drop(output), statement, data_dir)
    assert all(
        bounds[0] <= value <= bounds[1]
        for (value,) in collect_sorted_rows(scored, output)
    )


@pytest.mark.parametrize("data", ["sample_data", "larger_data"])
@pytest.mark.parametrize(
    ("model", "outcome", "least_area"),
    [
        (queries.rejection_risk_model, "rejected", 0.62),
        (queries.abandonment_risk_model, "abandoned", 0.67),
    ],
)
def test_risk_models_meet_minimum_auc_on_held_out_data(
    spark, request, data, model, outcome, least_area
):
    scored = model(spark, request.getfixturevalue(data)).toPandas()
    assert compute_roc_auc(scored[outcome], scored["risk"]) >= least_area


@pytest.mark.parametrize("data", ["sample_data", "larger_data"])
def test_cost_model_beats_median_baseline_on_held_out_fills(spark, request, data):
    fills = queries.first_fill_cost_imputation(
        spark, request.getfixturevalue(data)
    ).toPandas()
    train, test = (
        fills[fills["split_nm"] == split].astype({"opc_30": float})
        for split in ("train", "test")
    )
    baseline_mae = (test["opc_30"] - train["opc_30"].median()).abs().mean()
    assert (
        test["opc_30"] - test["predicted_opc_30"]
    ).abs().mean() <= 0.85 * baseline_mae


def test_future_outcomes_do_not_leak_into_saved_model(spark, tmp_path):
    train_claims = [
        claim(n, n, "2023-12-31", "RJ" if n % 2 else "PD", prim_plan_key=n % 2)
        for n in range(60)
    ]
    risks = []
    for status in ("RJ", "PD"):
        test_claims = [
            claim(n, n, "2024-01-01", status, prim_plan_key=plan)
            for n, plan in enumerate([0, 1, 9, None], 100)
        ]
        data_dir = write_tables(tmp_path / status, rx_claims=train_claims + test_claims)
        scored = queries.rejection_risk_model(
            spark, data_dir, target=f"{data_dir}/model"
        )
        risks.append(collect_sorted_rows(scored, "patient_id", "risk"))
        assert len(PipelineModel.load(f"{data_dir}/model").stages) == 2
    assert_same_rows(*risks)
    lenient_plan_risk, strict_plan_risk, unseen_plan_risk, null_plan_risk = (
        risk for _, risk in risks[0]
    )
    assert lenient_plan_risk < unseen_plan_risk == null_plan_risk < strict_plan_risk


def test_model_predicts_constant_when_training_data_has_no_variance(spark, tmp_path):
    fills = [
        claim(1, 1, "2023-05-01", final_opc_30=Decimal(20)),
        claim(2, 2, "2024-05-01"),
    ]
    scored = queries.first_fill_cost_imputation(
        spark, write_tables(tmp_path, rx_claims=fills)
    )
    assert_same_rows(
        collect_sorted_rows(scored, "split_nm", "predicted_opc_30"),
        [("train", 20.0), ("impute", 20.0)],
    )


@pytest.mark.parametrize("data", ["sample_data", "larger_data"])
def test_segments_explain_most_of_the_variance(spark, request, data):
    plans = queries.plan_access_segments(
        spark, request.getfixturevalue(data)
    ).toPandas()
    rates = plans[["reject_rate", "unfilled_rate"]]
    within_cluster_sse = (
        ((rates - rates.groupby(plans["segment"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(plans["segment"]) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.4 * ((rates - rates.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 4, 5])
def test_equal_points_share_a_segment_and_all_possible_segments_are_used(
    spark, distinct_points
):
    points = [0.5] * 200 + [0.5 + n / 1000 for n in range(1, distinct_points)]
    rates = spark.createDataFrame(
        [(rate, 0.1) for rate in points], "reject_rate double, unfilled_rate double"
    )
    assignments = set(
        collect_sorted_rows(segments.segment_plans(rates), "reject_rate", "segment")
    )
    assert len(assignments) == distinct_points
    assert len({segment for _, segment in assignments}) == min(distinct_points, 4)


@pytest.mark.parametrize(
    "strays",
    [
        [],
        [
            claim(-1, -1, day, ndc="V1", loaded_ts=datetime(2026, 6, 1))
            for day in ("1990-01-01", "2031-01-01")
        ],
    ],
    ids=["clean", "stray_dates"],
)
def test_forecast_adjusts_for_late_arriving_fills_and_follows_trend(
    spark, tmp_path, strays
):
    # Month m has 8 * (m + 2) first fills, three quarters in plan 1; half of them load two months late.
    fills = []
    for month in range(24):
        service_date = date(2022 + month // 12, month % 12 + 1, 10)
        for n in range(8 * (month + 2)):
            loaded_ts = datetime.combine(
                service_date + timedelta(days=61 * (n % 2)), datetime.min.time()
            )
            plan = 1 if n % 8 < 6 else None
            fills.append(
                claim(
                    len(fills),
                    len(fills),
                    service_date,
                    prim_plan_key=plan,
                    loaded_ts=loaded_ts,
                )
            )
    end_of_data_claim = claim(
        None, None, "2023-12-31", loaded_ts=datetime(2023, 12, 31)
    )
    loaded_fills = [fill for fill in fills if fill["loaded_ts"].year < 2024]
    data_dir = write_tables(
        tmp_path,
        rx_claims=[*loaded_fills, *loaded_fills[:9], end_of_data_claim, *strays],
    )
    result = queries.new_start_forecast(spark, data_dir)
    expected = [
        (
            plan,
            date(2024, months_ahead, 1),
            share * 8 * (25 + months_ahead),
            share * 4 * (24 + 25),
        )
        for plan, share in ((1, 0.75), (None, 0.25))
        for months_ahead in range(1, 7)
    ]
    assert_same_rows(
        collect_sorted_rows(
            result, "prim_plan_key", "month_start", "forecast_fills", "unloaded_fills"
        ),
        expected,
    )


def test_forecast_includes_oldest_months(spark, tmp_path):
    days = [date(2019 + month // 12, month % 12 + 1, 28) for month in range(62)]
    fills = [
        claim(
            n,
            n,
            day,
            prim_plan_key=min(n, 1),
            loaded_ts=datetime(day.year, day.month, 28),
        )
        for n, day in enumerate(days)
    ]
    result = queries.new_start_forecast(
        spark, write_tables(tmp_path, rx_claims=fills)
    ).where("months_ahead = 1")
    (_, inactive_plan_forecast), (_, active_plan_forecast) = collect_sorted_rows(
        result, "prim_plan_key", "forecast_fills"
    )
    assert (
        0 < inactive_plan_forecast < 0.01
        and inactive_plan_forecast + active_plan_forecast == pytest.approx(1)
    )


def test_forecast_backtest_from_mid_2023_is_within_tolerance(spark, larger_data):
    inputs = Inputs(spark, larger_data)
    claims_at_cutoff = inputs.loaded_claims.where(
        "loaded_ts < TIMESTAMP_NTZ '2023-07-04'"
    )
    fills = journey_outline(
        Inputs(spark, larger_data, rx_claims=claims_at_cutoff),
        DEFAULT_STUDY,
        fill=["prim_plan_key", "loaded_ts"],
    )
    predicted = forecast.forecast_first_fills(
        fills, forecast.DataCalendar.of(claims_at_cutoff)
    )
    assert predicted.agg(F.min("month_start"), F.max("month_start")).first() == (
        date(2023, 7, 1),
        date(2023, 12, 1),
    )

    actual_fills = journey_outline(inputs, DEFAULT_STUDY, fill=["prim_plan_key"]).where(
        "first_fill_date BETWEEN '2023-07-01' AND '2023-12-31'"
    )
    errors = Counter(
        collect_sorted_rows(actual_fills, "product_group", "first_fill_prim_plan_key")
    )
    actual_total = errors.total()
    for product, plan, count in collect_sorted_rows(
        predicted, "product_group", "prim_plan_key", "forecast_fills"
    ):
        errors[product, plan] -= count
    assert abs(errors.total()) <= 0.05 * actual_total
    assert sum(map(abs, errors.values())) <= 0.45 * actual_total


def test_matching_recovers_true_effect_under_confounding(spark, tmp_path):
    # Rejection lowers fill probability by 0.2. Plan is a confounder: the strict plan also has a lower base fill rate.
    rng = random.Random(3)
    claims = [claim(None, None, "2024-12-31")]
    rejected_count = 0
    for patient in range(6000):
        plan, reject_rate, fill_rate = rng.choice([(1, 0.1, 0.9), (2, 0.7, 0.5)])
        is_rejected = rng.random() < reject_rate
        rejected_count += is_rejected
        common_fields = {"prim_plan_key": plan, "data_grade": "G1"}
        claims.append(
            claim(
                patient,
                patient,
                "2023-03-01",
                "RJ" if is_rejected else "RV",
                **common_fields,
            )
        )
        if rng.random() < fill_rate - 0.2 * is_rejected:
            claims.append(claim(patient, patient, "2023-03-05", **common_fields))
    claims += [
        claim(1, -1, "2023-03-01", "RJ", data_grade="G1", prim_plan_key=None),
        claim(2, -2, "2024-12-01", "RJ", data_grade="G1", prim_plan_key=1),
        claim(3, -3, "2023-03-01", "RJ", data_grade="G9", prim_plan_key=1),
    ]
    data_dir = write_tables(
        tmp_path,
        rx_claims=claims,
        data_grades=[{"data_grade": "G1", "lifecycle_status": "FULL"}],
    )
    (effect,) = queries.rejection_effect_on_fills(spark, data_dir).collect()
    assert (effect.measured, effect.matched_on_plan) == (
        rejected_count + 1,
        rejected_count,
    )
    assert (effect.rejected, effect.extrapolated) == (rejected_count + 3, 2)
    assert (
        effect.lost_fills_low
        < 0.2 * rejected_count
        < effect.lost_fills_high
        < effect.unadjusted_lost_fills
    )
    assert effect.lost_fills_high - effect.lost_fills_low < 0.1 * rejected_count


def test_effect_estimate_covers_all_rejected_journeys(spark, larger_data):
    effects = queries.rejection_effect_on_fills(spark, larger_data).toPandas()
    attempts = journey_outline(Inputs(spark, larger_data), DEFAULT_STUDY, rx=["status"])
    assert (
        effects["rejected"].sum()
        == attempts.where("first_rx_status = 'RJ'").count()
        > effects["measured"].sum()
    )
    fill_rate_gap = effects["expected_fill_rate"] - effects["rejected_fill_rate"]
    assert np.allclose(effects["lost_fills"], effects["rejected"] * fill_rate_gap)


@pytest.mark.parametrize(
    "estimate", [queries.new_start_forecast, queries.rejection_effect_on_fills]
)
def test_estimates_handle_edge_cases_and_empty_tables(
    spark, awkward_data, empty_data, estimate
):
    numeric_results = (
        estimate(spark, awkward_data)
        .drop("prim_plan_key")
        .toPandas()
        .select_dtypes("number")
    )
    assert len(numeric_results) and np.isfinite(numeric_results.to_numpy()).all()
    assert estimate(spark, empty_data).collect() == []
