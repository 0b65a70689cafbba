"""Build and track ten tables from one pass over the claims, with reruns, restarts, quality checks and cleanup."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame

from claimtrail.operators.basket import select_class_candidates
from claimtrail.operators.steps import INTERMEDIATE_STEPS, JOURNEY_STEP, STEPS, Step
from claimtrail.operators.winners import (
    compact_milestone_claims,
    expand_milestone_claims,
    select_milestone_claims,
)
from claimtrail.plans.tracker import TRACKER_TABLE, Tracker
from claimtrail.quality import checks
from claimtrail.session import cached, default_settings, run_concurrently
from claimtrail.sources.inputs import Inputs
from claimtrail.sources.warehouse import Warehouse
from claimtrail.study import Study

logger = logging.getLogger(__name__)

CHECK_TABLES = ("qc_step_counts", "qc_unique_grain", "qc_distribution")

# Whole-stage codegen fuses a projection of up to 100 columns into one method, which the JVM compiles poorly.
# Above `maxFields` columns, Spark generates several small methods instead.
_WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "30"}


class JourneyBuild:
    """Builds the tables of one study in a warehouse.

    The constructor validates the grouping column and the four input schemas, so an invalid request fails before
    anything is written. With `intermediates=False` only the journey table is written.
    """

    def __init__(
        self,
        inputs: Inputs,
        study: Study,
        warehouse: Warehouse,
        intermediates: bool = True,
    ) -> None:
        self.study = study
        self.warehouse = warehouse
        self.tracker = Tracker(warehouse)
        self.steps = STEPS if intermediates else (JOURNEY_STEP,)
        self._inputs = inputs
        self._winners = select_milestone_claims(
            select_class_candidates(inputs.claims, inputs.products, study),
            inputs,
            study,
        )

    def run(self, overwrite: bool = False) -> Sequence[Step]:
        """Write and track every step. Unless `overwrite` is set, any existing output fails the whole build.

        Quality reports published by an earlier build are regenerated so that they do not go stale.
        """
        self.warehouse.check_writable([*self._tables(), *CHECK_TABLES], overwrite)
        self.tracker.start_build(self._settings())
        return self._write(self.steps, overwrite)

    def resume(self) -> Sequence[Step]:
        """Resume the most recent build, or start one if there is none, and return the steps that were run.

        Finished steps and their tracker rows are unchanged. A table that was written but not tracked, or that
        the interrupted build was allowed to overwrite, is replaced. The inputs must not have changed in the meantime.
        """
        settings = self.tracker.latest_settings()
        if settings is None:
            return self.run()
        if settings != self._settings():
            raise ValueError(f"the stopped build had other settings: {settings}")
        return self._write(self._unfinished_steps(), overwrite=True)

    def publish_checks(self) -> None:
        """Write the step-count, grain and distribution reports of the finished build alongside its tables."""
        if (
            self.tracker.latest_settings() != self._settings()
            or self._unfinished_steps()
        ):
            raise ValueError(
                f"{self.warehouse.location} holds no finished build with these settings"
            )
        journey = self.warehouse.read(JOURNEY_STEP.table)
        reports = (
            checks.get_tracked_step_counts(self.tracker.finished(self._tables())),
            checks.check_journey_grain(journey, self.study),
            checks.build_distribution_report(journey),
        )

        def publish_report(report: tuple[str, DataFrame]) -> None:
            self.warehouse.write(*report, overwrite=True)
            self.tracker.receipt(report[0]).create()

        run_concurrently(
            self.warehouse.spark, publish_report, zip(CHECK_TABLES, reports)
        )

    def _has_stale_checks(self) -> bool:
        return any(
            self.warehouse.exists(table) and not self.tracker.receipt(table).exists()
            for table in CHECK_TABLES
        )

    def _tables(self) -> list[str]:
        return [step.table for step in self.steps]

    def _settings(self) -> str:
        return self.study.to_json(tables=self._tables())

    def _unfinished_steps(self) -> list[Step]:
        finished_labels = {
            row.step
            for row in self.tracker.finished(self._tables())
            .distinct()
            .take(len(self.steps))
        }
        return [step for step in self.steps if step.label not in finished_labels]

    def _write(self, steps: Sequence[Step], overwrite: bool) -> Sequence[Step]:
        compacted_claims = compact_milestone_claims(self._winners)

        def write_step(step: Step) -> None:
            step_df = step.rows(
                expand_milestone_claims(compacted_claims), self._inputs, self.study
            )
            row_count = self.tracker.store(
                step, step_df, step.clustering(self.study), overwrite
            )
            logger.info(
                "step %s stored %d rows in %s", step.label, row_count, step.table
            )

        with cached(compacted_claims) if len(steps) > 1 else nullcontext():
            # Run the first step alone to materialize the cache before the remaining steps read it.
            run_concurrently(self.warehouse.spark, write_step, steps[:1])
            with default_settings(self._inputs.spark, _WIDE_ROW_SETTINGS):
                run_concurrently(
                    self.warehouse.spark, write_step, steps[1:], at_once=len(STEPS)
                )
        if self._has_stale_checks():
            self.publish_checks()
        return steps


def clean_up(
    warehouse: Warehouse, journey: bool = False, tracker: bool = False
) -> list[str]:
    """Drop the nine intermediate tables, and optionally the journey and tracker tables.

    Returns the paths that were skipped because no build wrote them or the catalog does not own them.
    """
    tables = [step.table for step in (STEPS if journey else INTERMEDIATE_STEPS)]
    if tracker:
        tables.append(TRACKER_TABLE)
    return [warehouse.path(table) for table in tables if not warehouse.drop(table)]
