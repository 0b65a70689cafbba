"""The tracker: an append-only log of the row count written by each step, retained across builds.

The tracker has no run ID, so two kinds of marker file link a stored table to its build. Each build registers
itself in `_builds/` before writing, and each finished table gets a completion marker in its own directory,
which is deleted when the table is overwritten. A step is complete when its marker refers to the latest build
and a tracker row matches the marker's timestamp.

The write tasks collect the row count along with the rest of the table's profile, which is saved in its directory.
"""

from __future__ import annotations

import json
import operator
import threading
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, inline, lit

from claimtrail.functions.dates import current_local_timestamp
from claimtrail.operators.steps import STEPS, Step
from claimtrail.quality.profiles import PROFILE_SCHEMA, build_profile_aggregates
from claimtrail.sources import schemas
from claimtrail.sources.files import HadoopPath
from claimtrail.sources.warehouse import Warehouse

TRACKER_TABLE = "qc_tracker"


class Tracker:
    """The tracker for one warehouse. Steps may be recorded from multiple threads, but only by one job at a time."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._appending = threading.Lock()

    def start_build(self, settings: str) -> None:
        """Register a new build, creating the tracker table if it is missing. Existing history is preserved."""
        if not self.warehouse.exists(TRACKER_TABLE):
            self.warehouse.write(
                TRACKER_TABLE, schemas.create_empty_table(self.spark, schemas.TRACKER)
            )
        self._build_file(self._latest_build() + 1).create(settings)

    def latest_settings(self) -> str | None:
        """Return the latest build's settings, or None if no build has been started."""
        build_number = self._latest_build()
        return self._build_file(build_number).read() if build_number else None

    def read(self) -> DataFrame:
        """Read all tracker rows."""
        return self.spark.read.schema(schemas.TRACKER).parquet(
            self.warehouse.path(TRACKER_TABLE)
        )

    def store(
        self,
        step: Step,
        df: DataFrame,
        cluster_by: Sequence[str] = (),
        overwrite: bool = False,
    ) -> int:
        """Write and log a step's table for the latest build, and return its row count without rereading it."""
        metrics = build_profile_aggregates(step, df)
        profile = self.warehouse.write_measured(
            step.table, df, metrics, cluster_by=cluster_by, overwrite=overwrite
        )
        self.record(step, profile)
        return profile["row_count"]

    def record(self, step: Step, profile: Mapping[str, object]) -> None:
        """Log `step` as completed by the latest build and save its table's `profile`."""
        now = (
            self.spark.sql("VALUES (0)")
            .select(current_local_timestamp().cast("string"))
            .first()[0]
        )
        self._profile_file(step).create(
            json.dumps({"step": step.label, "table_name": step.table, **profile})
        )
        self.receipt(step.table).create(now)
        field_values = zip(
            schemas.TRACKER, (step.label, step.table, now, profile["row_count"])
        )
        entry_cols = [
            lit(value).cast(field.dataType).alias(field.name)
            for field, value in field_values
        ]
        with self._appending:
            self.warehouse.append(
                TRACKER_TABLE, self.spark.range(1, numPartitions=1).select(*entry_cols)
            )

    def profiles(self) -> DataFrame:
        """Return the `step`, `table_name` and profile of each table from the latest build that still exists."""
        files = [
            self._profile_file(step)
            for step in STEPS
            if self.receipt(step.table).exists()
        ]
        profiles_json = lit(
            f"[{','.join(file.read() for file in files if file.exists())}]"
        )
        schema = f"array<struct<step string, table_name string, {PROFILE_SCHEMA}>>"
        return self.spark.range(1, numPartitions=1).select(
            inline(from_json(profiles_json, schema))
        )

    def finished(self, tables: Sequence[str]) -> DataFrame:
        """Return the tracker rows for those `tables` that the latest build completed and that still exist."""
        conditions = [
            (col("table_name") == table)
            & (col("completed_time") == lit(marker.read()).try_cast("timestamp_ntz"))
            for table in tables
            if (marker := self.receipt(table)).exists()
        ]
        return self.read().filter(reduce(operator.or_, conditions, lit(False)))

    def receipt(self, table: str) -> HadoopPath:
        """Return the path of the table's completion marker for the latest build."""
        return HadoopPath(
            self.spark,
            f"{self.warehouse.path(table)}/_finished_by_build_{self._latest_build()}",
        )

    def _profile_file(self, step: Step) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.warehouse.path(step.table)}/_profile.json"
        )

    def _latest_build(self) -> int:
        return max(
            map(
                int,
                HadoopPath(self.spark, f"{self.warehouse.location}/_builds").children(),
            ),
            default=0,
        )

    def _build_file(self, build_number: int) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.warehouse.location}/_builds/{build_number}"
        )
