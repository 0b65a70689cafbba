"""Exactly-once ingestion of claims into the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, lit, struct, year
from pyspark.sql.types import StringType, StructField, StructType

from claimtrail.functions.claims import (
    CLAIM_KEY,
    missing_key_reason,
    unknown_status_reason,
)
from claimtrail.operators.sizing import deduplicate_wide_rows, estimate_task_count
from claimtrail.session import cached, run_concurrently
from claimtrail.sources import schemas
from claimtrail.sources.files import COMMITTER_V2_OPTIONS, HadoopPath
from claimtrail.streaming.job import StreamJob

_LANDED, _QUARANTINE = "rx_claims", "quarantine"
_SCHEMAS = {
    _LANDED: schemas.LOADED_CLAIMS,
    _QUARANTINE: StructType(
        [*schemas.LOADED_CLAIMS, StructField("reason", StringType())]
    ),
}
_MONTH = "load_month"


def _claim_key(claims: DataFrame) -> Column:
    """Return the claim key as a struct for null-safe joins. Null struct fields compare equal, unlike null columns."""
    return struct(*[claims[column] for column in CLAIM_KEY])


class ClaimsLanding(StreamJob):
    """Append new claims to `<folder>/rx_claims` and route those that cannot be sequenced to `<folder>/quarantine`.

    Both are plain Parquet tables, and a row is inserted only if it does not already exist. This deduplicates
    redeliveries and makes batch replays idempotent without keeping every claim in streaming state. Duplicates
    retain the original `loaded_ts` and the tables are partitioned by load month, so a batch reads only the
    partitions for its own months. Larger batches or partitions increase the task count rather than the task size.
    """

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = coalesce(unknown_status_reason(), missing_key_reason())
        month = coalesce(year("loaded_ts") * 100 + F.month("loaded_ts"), lit(0))
        with cached(
            deduplicate_wide_rows(batch_df, CLAIM_KEY).withColumns(
                {"reason": reason, _MONTH: month}
            )
        ) as df:
            # Safe to collect to the driver: there is at most one value per calendar month.
            if months := df.agg(collect_set(_MONTH)).first()[0]:
                dfs = {
                    _LANDED: df.filter("reason IS NULL"),
                    _QUARANTINE: df.filter("reason IS NOT NULL"),
                }
                run_concurrently(
                    self.spark,
                    lambda table: self._add_absent(table, dfs[table], months, batch_df),
                    dfs,
                )

    def read(self) -> DataFrame:
        return self._open(_LANDED)

    def quarantine(self) -> DataFrame:
        """Return the distinct quarantined rows with their `reason`."""
        return self._open(_QUARANTINE)

    def _add_absent(
        self, table: str, incoming: DataFrame, months: list[int], batch_df: DataFrame
    ) -> None:
        existing = self._open(table, months)
        num_partitions = estimate_task_count(batch_df, existing)
        incoming, existing = (
            df.repartition(num_partitions, _claim_key(df))
            for df in (incoming, existing)
        )
        new_claims = incoming.join(
            existing, _claim_key(incoming) == _claim_key(existing), "left_anti"
        )
        writer = (
            new_claims.select(*_SCHEMAS[table].names, _MONTH)
            .hint("rebalance", _MONTH)
            .write
        )
        writer.options(**COMMITTER_V2_OPTIONS).parquet(
            f"{self.folder}/{table}", mode="append", partitionBy=_MONTH
        )

    def _open(self, table: str, months: list[int] | None = None) -> DataFrame:
        partitions = [
            name
            for name in HadoopPath(self.spark, f"{self.folder}/{table}").children()
            if "=" in name
        ]
        if months is not None:
            partitions = sorted(
                {f"{_MONTH}={month}" for month in months}.intersection(partitions)
            )
        if not partitions:
            return schemas.create_empty_table(self.spark, _SCHEMAS[table])
        partition_paths = [
            f"{self.folder}/{table}/{partition}" for partition in partitions
        ]
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*partition_paths)
