"""Entry points that run reports on the tables in a data directory. Each derives only the journey columns it needs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from claimtrail.operators.basket import basket_claims
from claimtrail.operators.dimensions import get_product_codes
from claimtrail.operators.outline import journey_outline
from claimtrail.plans.tables import write_journey
from claimtrail.reports import (
    access,
    classes,
    market,
    overlap,
    prescribers,
    sketches,
    therapy,
    timing,
)
from claimtrail.sources.inputs import Data, Inputs
from claimtrail.sources.warehouse import Warehouse
from claimtrail.study import DEFAULT_STUDY, Study


def _get_basket_claims(inputs: Inputs, study: Study) -> DataFrame:
    return basket_claims(inputs.claims, inputs.products, study)


def plan_access_scorecard(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report each plan's first-attempt rejection rate and how those rejections are resolved."""
    outline = journey_outline(
        Inputs(spark, data_dir),
        study,
        rx=["status", "prim_plan_key"],
        appr=["prim_plan_key"],
    )
    return access.plan_scorecard(outline)


def reject_reason_recovery(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report first-attempt rejections by reason, with the subsequent fill rate and time to fill."""
    outline = journey_outline(
        Inputs(spark, data_dir), study, rx=["status", "rej_code", "reject_cd"]
    )
    return access.compute_reject_recovery(outline)


def abandonment_by_cost_band(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the abandonment rate of approved new patients by out-of-pocket cost band."""
    outline = journey_outline(
        Inputs(spark, data_dir), study, appr=["status", "opc_30", "opc_30_index"]
    )
    return access.compute_abandonment_by_cost(outline)


def secondary_payer_savings(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute out-of-pocket savings from secondary plans at the first fill."""
    outline = journey_outline(
        Inputs(spark, data_dir),
        study,
        fill=["prim_copay", "opc", "sec_plan_key", "cob_yn"],
    )
    return access.secondary_savings(outline)


def channel_shift(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the pharmacy channel of the first attempt with that of the first fill."""
    pharmacy_cols = ["pharmacy_id", "chnl_cd"]
    return access.compute_channel_shift(
        journey_outline(
            Inputs(spark, data_dir), study, rx=pharmacy_cols, fill=pharmacy_cols
        )
    )


def hidden_rejection_impact(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare first attempts including hidden same-day rejections with those based on final claims only."""
    return access.hidden_rejection_impact(
        _get_basket_claims(Inputs(spark, data_dir), study)
    )


def claims_before_fill(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the rejections, reversals, days, plans and pharmacies leading up to each first fill."""
    return access.compute_effort_before_fill(
        _get_basket_claims(Inputs(spark, data_dir), study)
    )


def journey_funnel(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the attempt, approval and fill funnel for new patients by product and year, with subtotals."""
    return market.compute_funnel(
        journey_outline(Inputs(spark, data_dir), study, rx=["status"])
    )


def new_start_monthly_share(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute monthly new-to-brand volume and market share for each product."""
    return market.compute_monthly_share(journey_outline(Inputs(spark, data_dir), study))


def brand_generic_flag(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Classify each NDC as brand, generic or branded generic, and count its paid claims."""
    inputs = Inputs(spark, data_dir)
    return market.classify_product_types(inputs.claims, inputs.products)


def brand_generic_conversion(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute brand-to-generic and generic-to-brand conversion rates between first attempt and first fill."""
    inputs = Inputs(spark, data_dir)
    outline = journey_outline(inputs, study, rx=["ndc_cd"], fill=["ndc_cd"])
    return market.brand_generic_conversion(outline, inputs.products)


def class_attempt_to_fill_flow(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count new-to-class patients by first attempted product and first filled product."""
    return market.class_flow(
        journey_outline(
            Inputs(spark, data_dir), study, rx=["seq", "status"], fill=["seq"]
        )
    )


def source_of_business(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify each first fill as a new start, switch or add-on, and identify the prior product."""
    return market.classify_source_of_business(
        _get_basket_claims(Inputs(spark, data_dir), study)
    )


def product_share_projection(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast patient share over the next 24 fills, assuming observed switching rates stay constant."""
    return market.forecast_patient_share(
        market.count_fill_transitions(
            _get_basket_claims(Inputs(spark, data_dir), study)
        )
    )


def milestone_gap_percentiles(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute exact percentiles of the three milestone gaps, in days, by product and attempt status."""
    return timing.compute_gap_percentiles(
        journey_outline(Inputs(spark, data_dir), study, rx=["status"])
    )


def time_to_fill_curve(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the share of new patients without a fill by day, right-censoring journeys at the end of the data."""
    inputs = Inputs(spark, data_dir)
    return timing.compute_time_to_fill_curve(
        journey_outline(inputs, study), inputs.service_period["last"]
    )


def cohort_fill_conversion(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute fill rates for monthly attempt cohorts after 0, 7, 30 and 90 days."""
    inputs = Inputs(spark, data_dir)
    return timing.compute_cohort_conversion(
        journey_outline(inputs, study), inputs.service_period["last"]
    )


def top_prescribers(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the top 20 prescribers by new patient starts for each product and year."""
    return prescribers.top_prescribers(
        journey_outline(Inputs(spark, data_dir), study, rx=["provider_id"])
    )


def prescriber_deciles(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Assign prescribers to deciles of roughly equal new-to-brand volume."""
    return prescribers.compute_prescriber_deciles(
        journey_outline(Inputs(spark, data_dir), study, rx=["provider_id"])
    )


def prescriber_adoption(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count active, first-time and cumulative prescribers of new patients by product and month."""
    return prescribers.compute_prescriber_adoption(
        journey_outline(Inputs(spark, data_dir), study, rx=["provider_id"])
    )


def prescriber_handoff_networks(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group prescribers into care networks based on patients shared across milestones."""
    provider_cols = ["provider_id"]
    outline = journey_outline(
        Inputs(spark, data_dir),
        study,
        rx=provider_cols,
        appr=provider_cols,
        fill=provider_cols,
    )
    return prescribers.find_prescriber_networks(outline)


def journey_eligibility_flags(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    lookback_days: int = 365,
    lookforward_days: int = 90,
) -> DataFrame:
    """Flag whether each patient was continuously observed before and after the first attempt."""
    inputs = Inputs(spark, data_dir)
    outline = journey_outline(inputs, study)
    data_end = inputs.service_period["last"]
    return therapy.compute_eligibility_flags(
        outline, inputs.patient_activity, data_end, lookback_days, lookforward_days
    )


def new_starts_with_lookback(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find new starts and restarts: attempts with no claim for the product in a full one-year lookback period."""
    inputs = Inputs(spark, data_dir)
    return therapy.find_new_starts(
        _get_basket_claims(inputs, study), inputs.service_period["first"]
    )


def lines_of_therapy(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build each patient's lines of therapy across the basket: monotherapy, combinations, switches and restarts."""
    return therapy.build_therapy_lines(
        _get_basket_claims(Inputs(spark, data_dir), study)
    )


def class_definition_impact(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
    rx_class: str = "CLASS 00",
    appr_class: str = "CORE",
    fill_class: str = "FAMILY",
) -> DataFrame:
    """Compare market baskets as drug classes, and write the journey table using each milestone's selected class."""
    inputs = Inputs(spark, data_dir)
    class_names = {"rx": rx_class, "appr": appr_class, "fill": fill_class}
    overrides = {
        f"{tag}_class": classes.listed_products(inputs.market_baskets, name)
        for tag, name in class_names.items()
    }
    write_journey(inputs, replace(study, **overrides), Warehouse.at(spark, target))
    selected_class = coalesce(
        *[when(col("milestone") == tag, name) for tag, name in class_names.items()]
    )
    return classes.compute_class_impact(inputs, study).withColumn(
        "is_chosen", col("class_nm") == selected_class
    )


def first_fill_persistence(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each patient's persistence after the first fill and the proportion of days covered in that year."""
    inputs = Inputs(spark, data_dir)
    return therapy.compute_persistence(
        _get_basket_claims(inputs, study), inputs.service_period["last"]
    )


def repeat_attempt_episodes(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group each patient's attempts up to the first fill into 30-day episodes with their outcomes."""
    return therapy.build_attempt_episodes(
        _get_basket_claims(Inputs(spark, data_dir), study)
    )


def approx_patient_reach(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate distinct treated patients and prescribers by product and year, with totals."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_patient_reach(
        inputs.claims, get_product_codes(inputs.products)
    )


def _write_patient_sketches(inputs: Inputs, target: str | None) -> DataFrame:
    patient_sketches = overlap.build_patient_sketches(
        inputs.claims, get_product_codes(inputs.products)
    )
    return Warehouse.at(inputs.spark, target).write(
        overlap.SUMMARIES_TABLE, patient_sketches
    )


def approx_product_overlap(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Write per-product patient sketches and estimate patient overlap for each product pair in a basket."""
    inputs = Inputs(spark, data_dir)
    return overlap.product_overlap(
        _write_patient_sketches(inputs, target), inputs.market_baskets
    )


def approx_exclusive_reach(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Write per-product patient sketches and estimate the patients exclusive to each product in a basket."""
    inputs = Inputs(spark, data_dir)
    return overlap.exclusive_reach(
        _write_patient_sketches(inputs, target), inputs.market_baskets
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate quantiles of 30-day out-of-pocket cost by product and pharmacy channel."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_cost_quantiles(
        inputs.claims, get_product_codes(inputs.products), inputs.pharmacies
    )


def approx_heavy_keys(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find placeholder patient IDs, and pharmacies, prescribers and plans frequent enough to skew a study."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).claims)
