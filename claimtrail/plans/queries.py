"""Jobs that read input tables from a directory and persist their results.

Each job writes under `target`, which defaults to a new directory in the shared scratch space, and returns the
output read back from storage. The journey jobs write all 88 columns and return the 31 summary columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from claimtrail.functions.claims import CLAIM_KEY, FINAL_FLAG
from claimtrail.operators import journey
from claimtrail.operators.milestones import milestone_keys
from claimtrail.operators.steps import STEPS, KeyStep
from claimtrail.plans import tables
from claimtrail.plans.build import JourneyBuild, clean_up
from claimtrail.plans.history import ClaimHistory
from claimtrail.plans.loading import StoredFact, load_extract
from claimtrail.plans.refresh import IncrementalJourney
from claimtrail.plans.signoff import StoredBuild
from claimtrail.plans.tracker import TRACKER_TABLE, Tracker
from claimtrail.quality.profiles import reconcile_row_counts
from claimtrail.session import new_scratch_path
from claimtrail.sources import schemas
from claimtrail.sources.extract import OK
from claimtrail.sources.inputs import Data, Inputs
from claimtrail.sources.warehouse import Warehouse
from claimtrail.study import (
    DEFAULT_STUDY,
    DISTRIBUTION_REJECT_CODES,
    MILESTONES,
    PATIENT,
    Study,
)

# Variants of the default study.
ALL_TIES = replace(DEFAULT_STUDY, keep_repeats=True)
FINAL_CLAIMS_ONLY = replace(
    DEFAULT_STUDY, final_only=[milestone.tag for milestone in MILESTONES]
)
NO_DISTRIBUTION_REJECTS = replace(
    DEFAULT_STUDY, exclude_reject_codes=DISTRIBUTION_REJECT_CODES
)
NO_DISTRIBUTION_REJECTS_STRICT = replace(
    NO_DISTRIBUTION_REJECTS, keep_null_reject=False
)
NARROW_CLASS = replace(
    DEFAULT_STUDY, class_basket=("QUORVEX", "QUORVEX XR", "TELBRANO")
)
BROAD_CLASS = replace(
    DEFAULT_STUDY, class_basket=(*DEFAULT_STUDY.basket, "PELDRUZA", "VUNTORIX")
)
BY_MARKETED_NAME = Study(
    ("QUORVEX", "TELBRANO", "TELBRANO PEN", "DULKAPRENE"), group_col="mkted_prod_nm"
)


def patient_journey(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Build each patient's first attempt, approval and fill per product, with details, day gaps and class flags."""
    journey_df = tables.write_journey(
        Inputs(spark, data_dir), study, Warehouse.at(spark, target)
    )
    return journey.summary(journey_df, study)


def patient_journey_all_ties(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Build the journey without deduplication, so duplicate claim and dimension rows fan out."""
    return patient_journey(spark, data_dir, ALL_TIES, target)


def journey_final_claims_only(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Build the journey from only the final claims of pharmacy visits, which hides same-day rejections."""
    return patient_journey(spark, data_dir, FINAL_CLAIMS_ONLY, target)


def journey_without_distribution_rejects(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Build the journey with distribution rejections excluded from the attempt milestone."""
    return patient_journey(spark, data_dir, NO_DISTRIBUTION_REJECTS, target)


def journey_without_distribution_rejects_strict(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Build the journey, requiring the attempt to have a non-null, non-distribution reject code."""
    return patient_journey(spark, data_dir, NO_DISTRIBUTION_REJECTS_STRICT, target)


def journey_narrow_class(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Build the journey with "new to class" evaluated against three of the basket's products."""
    return patient_journey(spark, data_dir, NARROW_CLASS, target)


def journey_broad_class(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Build the journey with "new to class" evaluated against the basket plus two other products."""
    return patient_journey(spark, data_dir, BROAD_CLASS, target)


def journey_by_other_grouping(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Build the journey with drug codes grouped by marketed name."""
    return patient_journey(spark, data_dir, BY_MARKETED_NAME, target)


def journey_all_baskets(
    spark: SparkSession,
    data_dir: Data,
    target: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write milestones, day gaps and class flags for every market basket, partitioned by basket."""
    return tables.write_basket_journeys(
        Inputs(spark, data_dir), study, Warehouse.at(spark, target)
    )


def preview_journey(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Write the first 1,000 journeys by patient and product to `journey_preview`, with all columns."""
    preview_df = journey.preview(
        journey.patient_journey(Inputs(spark, data_dir), study), study
    )
    stored_df = Warehouse.at(spark, target).write("journey_preview", preview_df)
    return journey.preview(journey.summary(stored_df, study), study)


def basket_claims_table(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Write deduplicated, enriched basket claims, numbered within each journey and sorted by patient."""
    return tables.write_basket_claims(
        Inputs(spark, data_dir), study, Warehouse.at(spark, target)
    )


def patient_panel_sample(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Write all claims for a deterministic 10% patient sample; return each patient's claim count and date range."""
    panel = tables.write_panel(
        Inputs(spark, data_dir).loaded_claims, Warehouse.at(spark, target)
    )
    return panel.groupBy(PATIENT).agg(
        count("*").alias("claim_rows"),
        F.min("svc_dt").alias("min_svc_dt"),
        F.max("svc_dt").alias("max_svc_dt"),
    )


def journey_build_run(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Run the full build, writing ten tables and three quality reports, and return the tracker."""
    build = JourneyBuild(Inputs(spark, data_dir), study, Warehouse.at(spark, target))
    build.run()
    build.publish_checks()
    return build.tracker.read()


def build_reconciliation(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Run the build and reconcile each step's row counts from write-time metrics, without rereading the tables."""
    build = JourneyBuild(Inputs(spark, data_dir), study, Warehouse.at(spark, target))
    build.run()
    return reconcile_row_counts(build.tracker.profiles()).drop("checksum")


def milestone_source_claims(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Write the journey and its audit table `source_claims`, which holds the full claim rows for each milestone."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    warehouse.check_writable(["source_claims"])
    JourneyBuild(inputs, study, warehouse, intermediates=False).run()
    return warehouse.write(
        "source_claims", StoredBuild(warehouse).source_claims(inputs)
    )


def drop_intermediates(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Run the build, drop the intermediate tables, and report which of the eleven tables remain, with row counts.

    Cleanup runs twice to simulate a scheduler retry; the second run is a no-op.
    """
    warehouse = Warehouse.at(spark, target)
    JourneyBuild(Inputs(spark, data_dir), study, warehouse).run()
    clean_up(warehouse)
    clean_up(warehouse)
    return _build_table_inventory(
        warehouse, [*(step.table for step in STEPS), TRACKER_TABLE]
    )


def _build_table_inventory(warehouse: Warehouse, table_names: list[str]) -> DataFrame:
    def build_inventory_row(name: str) -> DataFrame:
        exists = warehouse.exists(name)
        count_df = (
            warehouse.read(name).groupBy().count()
            if exists
            else warehouse.spark.sql("VALUES (bigint(NULL))")
        )
        return count_df.select(lit(name), lit(exists), "*")

    return reduce(DataFrame.union, map(build_inventory_row, table_names)).toDF(
        "table_name", "is_present", "row_count"
    )


def tracker_append(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Write the three key tables sequentially, log each in the tracker, and return the logged row counts."""
    inputs = Inputs(spark, data_dir)
    tracker = Tracker(Warehouse.at(spark, target))
    tracker.start_build("key tables only")
    for step in STEPS:
        if isinstance(step, KeyStep):
            tracker.store(step, milestone_keys(inputs, study, step.milestone))
    return tracker.read().drop("completed_time")


def tracker_create(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Copy an existing tracker into a new warehouse and build the journey there, appending one tracker row."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    warehouse.write(TRACKER_TABLE, inputs.qc_tracker)
    build = JourneyBuild(inputs, study, warehouse, intermediates=False)
    build.run()
    return build.tracker.read().drop("completed_time")


def completion_time(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Build only the journey table and return its tracker row, flagging whether a completion time was recorded."""
    build = JourneyBuild(
        Inputs(spark, data_dir), study, Warehouse.at(spark, target), intermediates=False
    )
    build.run()
    return (
        build.tracker.read()
        .withColumn("is_timed", col("completed_time").isNotNull())
        .drop("completed_time")
    )


def claim_extract_load(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Load the text extract and return the parsed claim or the quarantine reason for each line."""
    claims, quarantine = load_extract(
        Inputs(spark, data_dir).claim_extract, Warehouse.at(spark, target)
    )
    lines = claims.withColumn("outcome", lit(OK)).unionByName(
        quarantine, allowMissingColumns=True
    )
    return lines.select(
        "line_id", "file_nm", "outcome", "bad_column", *schemas.CLAIMS.names
    )


def claims_merge_updates(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Write the fact table, merge in the batch of new, restated and withdrawn claims, and return the result."""
    inputs = Inputs(spark, data_dir)
    fact = StoredFact(spark, target or new_scratch_path(spark, "fact"))
    fact.store(inputs.loaded_claims)
    fact.merge(inputs.claim_updates)
    return fact.read()


def claim_version_history(
    spark: SparkSession,
    data_dir: Data,
    target: str | None = None,
    cutoffs: Sequence[str] = ("2025-01-24", "2025-02-01"),
) -> DataFrame:
    """Apply updates in batches, keeping every claim version with its validity period (SCD Type 2).

    Each load timestamp in `cutoffs` starts a new batch.
    """
    inputs = Inputs(spark, data_dir)
    history = ClaimHistory(spark, target or new_scratch_path(spark, "history"))
    history.start(inputs.loaded_claims)
    batch_id = sum(
        (
            (col("loaded_ts") >= lit(ts).cast("timestamp_ntz")).cast("int")
            for ts in cutoffs
        ),
        lit(0),
    )
    for i in range(len(cutoffs) + 1):
        history.apply(inputs.claim_updates.filter(batch_id == i))
    detail_cols = ["ndc_cd", FINAL_FLAG, "prim_plan_key", "final_opc"]
    return history.versions().select(
        *CLAIM_KEY, "update_id", *detail_cols, "valid_from", "valid_to", "closed_by"
    )


def journey_incremental_refresh(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Write the journey, then refresh it from the update batch, recomputing only the affected patients."""
    inputs = Inputs(spark, data_dir)
    incremental_journey = IncrementalJourney(
        spark, target or new_scratch_path(spark, "journey"), study
    )
    incremental_journey.build(inputs)
    incremental_journey.refresh(inputs, inputs.claim_updates)
    return journey.summary(incremental_journey.read(), study)
