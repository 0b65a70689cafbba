"""Incremental refresh of a stored journey, recomputing only the patients affected by an update batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, min_by, struct

from claimtrail.functions.claims import has_required_keys
from claimtrail.functions.dates import service_period
from claimtrail.operators import updates as delivery
from claimtrail.operators.basket import select_class_candidates
from claimtrail.operators.bloom import selective_join
from claimtrail.operators.journey import flatten_milestone_claims, with_fact_dates
from claimtrail.operators.layout import get_journey_columns
from claimtrail.operators.updates import CLAIM_ID
from claimtrail.operators.winners import select_milestone_claims
from claimtrail.session import cached, run_concurrently
from claimtrail.sources import schemas
from claimtrail.sources.files import pin_settings
from claimtrail.sources.inputs import Inputs
from claimtrail.sources.versioned import VersionedTable
from claimtrail.study import PATIENT, Study


def _get_boundary_claims(claims: DataFrame) -> DataFrame:
    """Return the ID and date of one claim from the earliest service date and one from the latest."""
    boundaries = [
        struct(
            id_agg(CLAIM_ID, "svc_dt").alias(CLAIM_ID),
            date_agg("svc_dt").alias("svc_dt"),
        )
        for id_agg, date_agg in ((min_by, F.min), (max_by, F.max))
    ]
    return claims.agg(array(*boundaries).alias("ends")).select(inline("ends"))


class IncrementalJourney:
    """An 88-column journey table refreshed from update batches, normally without rescanning the fact table.

    Rows are recomputed per patient, since one claim can change the class flags of all that patient's products.
    Four tables share version numbers, and `table` is committed last:

    - `applied`: the latest update per claim ID, so that stale updates in later batches are ignored.
    - `claims`: the claims relevant to the study. Each batch scans them twice, first for IDs only, and selects
      only the histories of the affected patients.
    - `bounds`: one claim each from the fact table's earliest and latest service dates. The date range is added on
      read, and the fact table's dates are rescanned only if one of these two claims is superseded.
    - `table`: the other 86 journey columns.
    """

    def __init__(self, spark: SparkSession, base_path: str, study: Study) -> None:
        self.spark = spark
        self.study = study
        self.table = VersionedTable(spark, f"{base_path}/patient_journey", [PATIENT])
        self.applied = VersionedTable(spark, f"{base_path}/journey_updates", [CLAIM_ID])
        self.claims = VersionedTable(
            spark, f"{base_path}/journey_claims", [PATIENT, CLAIM_ID]
        )
        self.bounds = VersionedTable(spark, f"{base_path}/journey_bounds", [CLAIM_ID])
        pin_settings(spark, self.table.path, study.to_json())

    def read(self, version: int | None = None) -> DataFrame:
        """Read all 88 columns as of `version` (default: latest). The initial build is version 0."""
        version = self.table.version() if version is None else version
        journey = with_fact_dates(
            self.table.read(version), service_period(self.bounds.read(version))
        )
        return journey.select(*get_journey_columns(self.study.group_col))

    def build(self, inputs: Inputs) -> None:
        """Run the initial full build, or resume an interrupted one. Raise ValueError if already built."""
        if self.table.version() is not None:
            raise ValueError(f"{self.table.path} has been built already")

        def write_claims() -> None:
            self.claims.replace(self._candidates(inputs.claims, inputs), version=0)

        self._together(
            write_claims,
            lambda: self.bounds.replace(_get_boundary_claims(inputs.claims), version=0),
        )
        self.table.replace(self._journeys(self.claims.read(), inputs), version=0)

    def refresh(self, inputs: Inputs, updates: DataFrame) -> None:
        """Apply `updates` to the journey, writing only the affected patients' rows.

        Batches may arrive out of order or be replayed, and may already be merged into the fact table in `inputs`.
        """
        self._catch_up(inputs)
        version = self.table.version() + 1
        latest_updates = delivery.latest_updates(
            updates.select("update_id", "change_cd", *schemas.CLAIMS.names)
        )
        if self.applied.version() is not None:
            latest_updates = delivery.get_newer_updates(
                latest_updates, self.applied.read()
            )
        self.applied.upsert(latest_updates.withColumn("version", lit(version)), version)
        self._catch_up(inputs)

    def _catch_up(self, inputs: Inputs) -> None:
        """Process updates that are recorded in `applied` but not yet reflected in the journey."""
        version = self.applied.version()
        if version is None or self.table.has_version(version):
            return
        pending_updates = (
            self.applied.read().filter(col("version") == version).drop("version")
        )
        upserts = self._candidates(
            delivery.get_upserted_claims(pending_updates), inputs
        )
        superseded = delivery.get_superseded_claims(
            self.claims.read(version - 1), pending_updates
        )
        with cached(
            superseded.select(PATIENT, CLAIM_ID)
            .union(upserts.select(PATIENT, CLAIM_ID))
            .distinct()
        ) as keys:
            self._together(
                lambda: self.claims.replace_keys(keys, upserts, version),
                lambda: self._move_bounds(inputs, pending_updates, version),
            )
            affected_patients = keys.select(PATIENT)
            histories = selective_join(
                self.claims.read(version), affected_patients, [PATIENT], "left_semi"
            )
            self.table.replace_keys(
                affected_patients.distinct(), self._journeys(histories, inputs), version
            )

    def _move_bounds(self, inputs: Inputs, updates: DataFrame, version: int) -> None:
        claims = self.bounds.read(version - 1)
        if not delivery.get_superseded_claims(claims, updates).isEmpty():
            claims = inputs.claims.select(*claims.columns)
            updates = self.applied.read()
        self.bounds.replace(
            _get_boundary_claims(delivery.apply_updates(claims, updates)), version
        )

    def _together(self, *write_fns) -> None:
        run_concurrently(self.spark, lambda write_fn: write_fn(), write_fns)

    def _journeys(self, candidates: DataFrame, inputs: Inputs) -> DataFrame:
        return flatten_milestone_claims(
            select_milestone_claims(candidates, inputs, self.study), self.study
        )

    def _candidates(self, claims: DataFrame, inputs: Inputs) -> DataFrame:
        return select_class_candidates(
            claims.filter(has_required_keys()), inputs.products, self.study
        )
