"""Entry points that run the models and estimates on the tables in a data directory.

Trained models are saved to `target`, which defaults to a new directory in the shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimtrail.models import cost, effects, forecast, risk, segments
from claimtrail.operators.outline import journey_outline
from claimtrail.session import new_scratch_path
from claimtrail.sources.inputs import Data, Inputs
from claimtrail.study import DEFAULT_STUDY, Study


def rejection_risk_model(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Train a rejection risk model on historical attempts and score recent ones."""
    outline = journey_outline(Inputs(spark, data_dir), study, rx=risk.REJECTION_FIELDS)
    return risk.rejection_risk(
        outline, target or new_scratch_path(spark, "rejection-model")
    )


def abandonment_risk_model(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Train an abandonment risk model on historical approvals and score recent ones."""
    outline = journey_outline(
        Inputs(spark, data_dir), study, appr=risk.ABANDONMENT_FIELDS
    )
    return risk.abandonment_risk(
        outline, target or new_scratch_path(spark, "abandonment-model")
    )


def first_fill_cost_imputation(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Train a model of the 30-day cost of first fills and impute costs missing from the source."""
    outline = journey_outline(Inputs(spark, data_dir), study, fill=cost.COST_FIELDS)
    return cost.impute_fill_cost(
        outline, target or new_scratch_path(spark, "cost-model")
    )


def plan_access_segments(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster plans into four segments by how often their new patients are rejected or never fill."""
    outline = journey_outline(
        Inputs(spark, data_dir), study, rx=["status", "prim_plan_key"]
    )
    return segments.segment_plans(segments.plan_rates(outline))


def new_start_forecast(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast the next six months of first fills by product and plan, adjusting for late-arriving claims."""
    inputs = Inputs(spark, data_dir)
    outline = journey_outline(inputs, study, fill=["prim_plan_key", "loaded_ts"])
    return forecast.forecast_first_fills(
        outline, forecast.DataCalendar.of(inputs.loaded_claims)
    )


def rejection_effect_on_fills(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each product's first fills lost to rejections by matching rejected patients to approved controls."""
    inputs = Inputs(spark, data_dir)
    outline = journey_outline(inputs, study, rx=effects.EFFECT_FIELDS)
    return effects.estimate_fills_lost_to_rejections(
        outline, inputs.service_period["last"]
    )
