"""Logistic regression models for the risk of first-attempt rejection and of abandonment after approval."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, log2, when

from claimtrail.models.training import (
    LABEL,
    TRAINING_END,
    cross_features,
    feature_columns,
    score,
    train,
)
from claimtrail.reports.access import abandoned, rejected_first
from claimtrail.session import checkpointed
from claimtrail.study import APPROVAL, ATTEMPT, JOURNEY_KEY, PRODUCT, Milestone

# Attempt and approval fields that the respective models require in the journey.
REJECTION_FIELDS = (
    "status",
    "prim_plan_key",
    "days_supply_cnt",
    "data_grade",
    "chnl_cd",
)
ABANDONMENT_FIELDS = (
    "opc",
    "opc_30_index",
    "days_supply_cnt",
    "prim_plan_key",
    "sec_plan_key",
    "chnl_cd",
)


def rejection_risk(
    journey: DataFrame, model_path: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on attempts before `training_end`, save the model, and predict the `risk` of each later attempt.

    To avoid target leakage, only fields known at submission are used: codes, amounts and the final flag are set
    at adjudication.
    """
    plan = col("first_rx_prim_plan_key")
    features = {
        "product": col(PRODUCT),
        "plan": plan,
        "formulary": cross_features(plan, PRODUCT),
        "supply": col("first_rx_days_supply_cnt"),
        "grade": col("first_rx_data_grade"),
        "channel": col("first_rx_chnl_cd"),
    }
    labelled = journey.withColumn("rejected", rejected_first())
    return _train_and_score(
        labelled, "rejected", features, ATTEMPT, model_path, training_end
    )


def abandonment_risk(
    journey: DataFrame, model_path: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on approvals before `training_end`, save the model, and predict the `risk` of each later approval."""
    features = {
        "product": col(PRODUCT),
        "cost_band": col("first_appr_opc_30_index"),
        "cost_magnitude": floor(log2(col("first_appr_opc") + 1)),
        "supply": col("first_appr_days_supply_cnt"),
        "channel": col("first_appr_chnl_cd"),
        "secondary_plan": col("first_appr_sec_plan_key").isNotNull(),
        # When the source reports no cost, the plans are the best available proxy.
        "plans_if_unpriced": when(
            col("first_appr_opc_30_index").isNull(),
            cross_features(
                "first_appr_prim_plan_key", col("first_appr_sec_plan_key").isNotNull()
            ),
        ),
    }
    labelled = journey.dropna(subset=["first_appr_date"]).withColumn(
        "abandoned", abandoned()
    )
    return _train_and_score(
        labelled, "abandoned", features, APPROVAL, model_path, training_end
    )


def _train_and_score(
    journey: DataFrame,
    outcome: str,
    features: Mapping[str, Column],
    milestone: Milestone,
    model_path: str,
    training_end: date,
) -> DataFrame:
    is_train = (col(milestone.column("date")) < training_end).alias("earlier")
    examples = checkpointed(
        journey.select(*JOURNEY_KEY, outcome, is_train, *feature_columns(features)),
        "examples",
    )
    train_df = examples.filter("earlier").withColumn(LABEL, col(outcome).cast("double"))
    train(
        train_df,
        LogisticRegression(maxIter=20, tol=1e-4),
        shrinkage=4.0,
        path=model_path,
    )
    return score(examples.filter("NOT earlier"), model_path, "risk").select(
        *JOURNEY_KEY, outcome, "risk"
    )
