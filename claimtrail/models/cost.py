"""Impute the 30-day out-of-pocket cost of first fills when the source does not report it."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, month, when

from claimtrail.models.training import (
    LABEL,
    TRAINING_END,
    cross_features,
    feature_columns,
    score,
    train,
)
from claimtrail.session import checkpointed
from claimtrail.study import JOURNEY_KEY, PRODUCT

# Fill fields that the model requires in the journey outline.
COST_FIELDS = ("opc_30", "ndc_cd", "prim_plan_key", "sec_plan_key", "days_supply_cnt")


def impute_fill_cost(
    journey: DataFrame, model_path: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the 30-day cost of every first fill from its product, drug code, plans, days' supply and month.

    `split_nm` is `impute` where the cost is missing or negative, otherwise `train` before `training_end` and `test`
    from then on. Costs are fitted on a log scale because tiers, coupons and supply have multiplicative effects, and
    to limit the influence of large outliers.
    """
    cost, plan, secondary_plan = (
        col(f"first_fill_{field}")
        for field in ("opc_30", "prim_plan_key", "sec_plan_key")
    )
    has_secondary_plan = secondary_plan.isNotNull()
    features = {
        "drug": cross_features("first_fill_ndc_cd", has_secondary_plan),
        "plan": cross_features(plan, has_secondary_plan),
        "tier": cross_features(plan, PRODUCT, has_secondary_plan),
        "secondary_plan": cross_features(secondary_plan),
        "supply": cross_features("first_fill_days_supply_cnt", has_secondary_plan),
        "month": cross_features(month("first_fill_date"), has_secondary_plan),
    }
    split = (
        when(cost.isNull() | (cost < 0), "impute")
        .when(col("first_fill_date") < training_end, "train")
        .otherwise("test")
    )
    fills = journey.dropna(subset=["first_fill_date"]).select(
        *JOURNEY_KEY,
        split.alias("split_nm"),
        cost.alias("opc_30"),
        *feature_columns(features),
    )
    fills = checkpointed(fills, "examples")
    train_df = fills.filter(col("split_nm") == "train").withColumn(
        LABEL, log1p("opc_30")
    )
    train(
        train_df,
        LinearRegression(solver="l-bfgs", maxIter=20, tol=1e-4),
        shrinkage=3.0,
        path=model_path,
    )
    predicted = greatest(expm1("log_cost"), lit(0.0)).alias("predicted_opc_30")
    return score(fills, model_path, "log_cost").select(
        *JOURNEY_KEY, "split_nm", "opc_30", predicted
    )
