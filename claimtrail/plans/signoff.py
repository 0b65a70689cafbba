"""Preview, validate and clean up a stored build from any session, given only its target location."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from claimtrail.functions.matching import collate_code_columns
from claimtrail.operators import journey
from claimtrail.operators.assembly import claims_for_keys, union_key_tables
from claimtrail.operators.dimensions import get_study_codes
from claimtrail.operators.steps import JOURNEY_STEP, STEPS, Step
from claimtrail.plans.build import clean_up
from claimtrail.plans.tracker import TRACKER_TABLE, Tracker
from claimtrail.quality import checks
from claimtrail.quality.anomalies import detect_count_anomalies
from claimtrail.quality.profiles import build_profile_aggregates
from claimtrail.session import checkpointed
from claimtrail.sources import schemas
from claimtrail.sources.inputs import Inputs
from claimtrail.sources.warehouse import Warehouse
from claimtrail.study import MILESTONES, Study

_REPORT = "check_nm string, item string, milestone_year int, lifecycle_status string, expected_count long, found_count long"


class StoredBuild:
    """The most recently started build in `warehouse`. The study is loaded from the build's saved settings."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.tracker = Tracker(warehouse)
        if (settings := self.tracker.latest_settings()) is None:
            raise ValueError(f"{warehouse.location} holds no build")
        self.study = Study.from_json(settings)

    def preview(self, num_rows: int = journey.PREVIEW_ROWS) -> DataFrame:
        """Return the first `num_rows` stored journeys, ordered by patient and product, with all columns."""
        return journey.preview(
            self.warehouse.read(JOURNEY_STEP.table), self.study, num_rows
        )

    def check(self) -> DataFrame:
        """Run three quality checks on the stored tables. A missing table has a null count and fails its check.

        `A` compares each step's row count with its latest tracker count. `B` compares the journey's row count with its
        distinct patient-product count. `C` is informational: journey counts by milestone, year and lifecycle status.
        """
        spark = self.warehouse.spark
        has_tracker = self.warehouse.has_data(TRACKER_TABLE)
        tracker_df = (
            self.tracker.read()
            if has_tracker
            else schemas.create_empty_table(spark, schemas.TRACKER)
        )
        expected_count = F.max(struct("completed_time", "row_count"))[
            "row_count"
        ].alias("expected_count")
        counts = reduce(DataFrame.union, map(self._size, STEPS))
        counts = counts.join(
            tracker_df.groupBy(col("step").alias("item")).agg(expected_count),
            "item",
            "left",
        )
        results = {"A": counts, "B": spark.sql("SELECT 'grain' AS item")}
        if self.warehouse.has_data(JOURNEY_STEP.table):
            journey_df = self.warehouse.read(JOURNEY_STEP.table)
            grain = checks.check_journey_grain(journey_df, self.study)
            results["B"] = grain.selectExpr(
                "'grain' AS item",
                "key_count AS expected_count",
                "row_count AS found_count",
            )
            distribution = checks.count_milestones(journey_df)
            results["C"] = distribution.toDF(
                "item", "milestone_year", "lifecycle_status", "found_count"
            )

        report = schemas.create_empty_table(spark, StructType.fromDDL(_REPORT))
        for name, result_df in results.items():
            report = report.unionByName(
                result_df.withColumn("check_nm", lit(name)), allowMissingColumns=True
            )
        counts_match = coalesce(col("expected_count") == col("found_count"), lit(False))
        return report.withColumn("passed", when(col("check_nm") != "C", counts_match))

    def verify(self) -> DataFrame:
        """Scan each stored table in full and flag it as `is_intact` if it matches its write-time profile."""
        expected = self.tracker.profiles()
        profiles = [expected.limit(0)]
        for step in STEPS:
            if self.warehouse.has_data(step.table):
                df = self.warehouse.read(step.table)
                profiles.append(
                    df.agg(
                        lit(step.label),
                        lit(step.table),
                        *build_profile_aggregates(step, df),
                    )
                )
        actual = reduce(DataFrame.union, profiles).select(
            "step", struct("*").alias("now")
        )
        is_intact = col("now").eqNullSafe(struct(*expected.columns)).alias("is_intact")
        count_cols = col("row_count").alias("written_rows"), col("now.row_count").alias(
            "found_rows"
        )
        return expected.join(actual, "step", "left").select(
            "step", "table_name", *count_cols, is_intact
        )

    def anomalies(self) -> DataFrame:
        """Check this build's row counts for anomalies against previous builds."""
        latest_entries = self.tracker.finished([step.table for step in STEPS])
        return detect_count_anomalies(self.tracker.read()).join(
            latest_entries, schemas.TRACKER.names, "left_semi"
        )

    def source_claims(self, inputs: Inputs) -> DataFrame:
        """Return the source fact rows for each stored journey milestone, with all 29 columns and any duplicates.

        One fact table scan covers all three milestones. An unmatched key means its claim was removed after the build.
        """
        journey_df = self.warehouse.read(JOURNEY_STEP.table)
        keys = union_key_tables(
            dict.fromkeys(MILESTONES, journey_df), self.study.group_col
        )
        keys = checkpointed(
            keys.distinct() if self.study.keep_repeats else keys, "milestone-keys"
        )
        claims = collate_code_columns(inputs.loaded_claims, self.study)
        return claims_for_keys(
            keys, claims, get_study_codes(inputs.products, self.study)
        )

    def sign_off(self, drop_intermediates: bool = False) -> DataFrame:
        """Run the checks, then optionally clean up, even if they fail. `is_kept` flags the tables that remain."""
        report = checkpointed(self.check(), "sign-off")
        if drop_intermediates:
            clean_up(self.warehouse)
        retained_steps = [
            step.label for step in STEPS if self.warehouse.has_data(step.table)
        ]
        return report.withColumn(
            "is_kept", when(col("check_nm") == "A", col("item").isin(retained_steps))
        )

    def _size(self, step: Step) -> DataFrame:
        if self.warehouse.has_data(step.table):
            count_df = self.warehouse.read(step.table).groupBy().count()
        else:
            count_df = self.warehouse.spark.sql("VALUES (bigint(NULL))")
        return count_df.select(lit(step.label), "*").toDF("item", "found_count")
