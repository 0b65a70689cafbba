"""Queries that run the data quality checks and audits on the tables in a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from claimtrail.operators.basket import basket_claims
from claimtrail.operators.milestones import milestone_keys
from claimtrail.operators.outline import journey_outline
from claimtrail.operators.queries import join_winning_claim
from claimtrail.operators.timeline import build_study_timelines
from claimtrail.operators.updates import apply_updates, latest_updates
from claimtrail.operators.winners import get_milestone_multiplicities
from claimtrail.plans.tables import write_journey
from claimtrail.quality import anomalies, audits, checks, spelling
from claimtrail.quality.drift import DriftDetector
from claimtrail.session import checkpointed, new_scratch_path, run_concurrently
from claimtrail.sources.inputs import Data, Inputs
from claimtrail.sources.warehouse import Warehouse
from claimtrail.study import ATTEMPT, DEFAULT_STUDY, FILL, Study

# Default cutoff for the drift queries: claims loaded at or after this time are treated as the refresh.
_REFRESH_START = "2024-01-01"


def _build_lifecycle_outline(
    spark: SparkSession, data_dir: Data, study: Study
) -> DataFrame:
    fields = ["lifecycle_status"]
    return journey_outline(
        Inputs(spark, data_dir), study, rx=fields, appr=fields, fill=fields
    )


def qc_step_counts(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the ten step row counts of a build that keeps duplicates, showing where rows fan out or are dropped."""
    return checks.compute_projected_step_counts(
        get_milestone_multiplicities(Inputs(spark, data_dir), study)
    )


def qc_unique_grain(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the journey row count with distinct patient and product pairs, with and without deduplication."""
    return checks.check_projected_grain(
        get_milestone_multiplicities(Inputs(spark, data_dir), study)
    )


def qc_distribution(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a numbered report of journey counts by milestone, year and source lifecycle status."""
    return checks.build_distribution_report(
        _build_lifecycle_outline(spark, data_dir, study)
    )


def tracker_history(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the tracker rows numbered in step order, with each step's run-over-run change in row count."""
    return checks.build_tracker_history(Inputs(spark, data_dir).qc_tracker)


def tracker_anomalies(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Classify each logged row count as high, low or ok against the previous nine, and flag sustained changes."""
    return anomalies.detect_count_anomalies(Inputs(spark, data_dir).qc_tracker)


def tracker_incidents(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Group consecutive high or low tracker row counts into incidents: transient anomalies and level shifts."""
    return anomalies.group_anomalies_into_incidents(tracker_anomalies(spark, data_dir))


def _build_refresh_drift_detector(
    spark: SparkSession, data_dir: Data, study: Study, target: str | None, since: str
) -> DriftDetector:
    """Write journeys `earlier` (claims loaded before `since`) and `later` (all claims), and return their detector."""
    inputs, target = Inputs(spark, data_dir), target or new_scratch_path(
        spark, "builds"
    )
    baseline_claims = inputs.loaded_claims.filter(
        col("loaded_ts") < lit(since).cast("timestamp_ntz")
    )
    build_inputs = {
        "earlier": Inputs(spark, inputs, rx_claims=baseline_claims),
        "later": inputs,
    }

    def write_build(name: str) -> DataFrame:
        return write_journey(
            build_inputs[name], study, Warehouse(spark, f"{target}/{name}")
        )

    return DriftDetector(
        *run_concurrently(spark, write_build, build_inputs), study.group_col
    )


def journey_drift_check(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
    since: str = _REFRESH_START,
) -> DataFrame:
    """Test seven attributes for distribution drift between the milestones added by a refresh and the earlier ones."""
    return (
        _build_refresh_drift_detector(spark, data_dir, study, target, since)
        .tests()
        .drop("p_value")
    )


def journey_drift_values(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
    since: str = _REFRESH_START,
) -> DataFrame:
    """Report which products, plans, suppliers and other values gain or lose share among a refresh's milestones."""
    return _build_refresh_drift_detector(spark, data_dir, study, target, since).values()


def journey_collation_reconciliation(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Write the journey ignoring case and trailing spaces, and list the milestones that differ from exact matching."""
    inputs = Inputs(spark, data_dir)
    loose = write_journey(
        inputs,
        replace(study, loose_matching=True, keep_repeats=False),
        Warehouse.at(spark, target),
    )
    exact = build_study_timelines(inputs, replace(study, loose_matching=False))
    return spelling.diff_exact_and_loose_journeys(exact, loose, study.group_col)


def code_spelling_audit(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List codes and product names that match only when case and trailing spaces are ignored, with claim row counts."""
    return spelling.find_misspelled_codes(Inputs(spark, data_dir), study)


def delivery_impact(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Dry-run the delivery and count the milestones it would add, remove, move or replace."""
    inputs = Inputs(spark, data_dir)
    merged = apply_updates(
        inputs.claims,
        checkpointed(latest_updates(inputs.claim_updates), "latest-updates"),
    )
    before, after = (
        journey_outline(snapshot, study, rx=["seq"], appr=["seq"], fill=["seq"])
        for snapshot in (inputs, Inputs(spark, data_dir, rx_claims=merged))
    )
    return checks.diff_journeys(before, after)


def claim_copy_audit(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count each supplier's duplicate claims, and how many of them have conflicting values."""
    return audits.count_duplicates_by_supplier(Inputs(spark, data_dir).loaded_claims)


def claims_exclusion_audit(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Count all claim rows by supplier and exclusion reason, and write the invalid rows to `claim_quarantine`."""
    inputs = Inputs(spark, data_dir)
    classified_claims = audits.with_exclusion_reason(
        inputs.loaded_claims, inputs.products, study
    )
    Warehouse.at(spark, target).write(
        "claim_quarantine", audits.get_invalid_claims(classified_claims)
    )
    return audits.count_exclusions_by_supplier(classified_claims)


def dimension_key_audit(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List missing, duplicate or conflicting dimension keys, with the number of claim rows each affects."""
    return audits.audit_dimension_keys(Inputs(spark, data_dir), study.group_col)


def journey_duplication_audit(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the milestone claims that make the grain check fail, with the cause of each duplication."""
    return audits.find_duplication_causes(
        get_milestone_multiplicities(Inputs(spark, data_dir), study)
    )


def journey_late_claim_changes(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List milestones whose date moved earlier because of a late-arriving claim."""
    inputs = Inputs(spark, data_dir)
    return audits.find_late_claim_changes(
        basket_claims(inputs.loaded_claims, inputs.products, study)
    )


def supplier_monthly_coverage(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Report each supplier's monthly volume, completeness and late arrivals, including months with no claims."""
    inputs = Inputs(spark, data_dir)
    return audits.compute_supplier_coverage(inputs.loaded_claims, inputs.data_grades)


def row_count(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Write the first-attempt key table and return the row count observed during the write."""
    keys = milestone_keys(Inputs(spark, data_dir), study, ATTEMPT)
    metrics = Warehouse.at(spark, target).write_measured(
        "first_attempt", keys, [count("*").alias("row_count")]
    )
    return spark.sql("SELECT bigint(:row_count) AS row_count", metrics)


def distinct_key_count(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Check the grain of the first-attempt claim rows. The check fails if a selected claim has duplicates."""
    return checks.check_journey_grain(
        join_winning_claim(spark, data_dir, study), study
    ).drop("tie_mode")


def count_by_year_status(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count journeys by year and lifecycle status for the fill milestone only."""
    return checks.count_milestones(
        _build_lifecycle_outline(spark, data_dir, study), [FILL]
    )


def union_milestone_counts(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the unsorted union of all three milestones' counts by year and lifecycle status."""
    return checks.count_milestones(_build_lifecycle_outline(spark, data_dir, study))


def sort_report(
    spark: SparkSession, data_dir: Data, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Sort the combined milestone counts by year and status first, so the milestones are easy to compare."""
    counts = union_milestone_counts(spark, data_dir, study)
    return checks.sort_and_number_report(
        counts, "first_rx_year", "first_rx_lifecycle_status", "category"
    )
