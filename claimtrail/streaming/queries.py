"""Entry points that backfill the streaming jobs from a directory of input tables.

Each job streams a source table in place, writes its output tables and checkpoint under `target` (by default a new
directory in the shared scratch space), and returns its output table once all available data is processed.
Rerunning with the same target processes only newly added files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimtrail.session import new_scratch_path
from claimtrail.sources import schemas
from claimtrail.sources.inputs import Data, Inputs
from claimtrail.streaming.corrections import FirstFillCorrections
from claimtrail.streaming.feeds import read_source_stream
from claimtrail.streaming.landing import ClaimsLanding
from claimtrail.streaming.monitors import (
    BasketMonitor,
    LiveJourneys,
    OpenRejections,
    WeeklyClaimStatus,
)
from claimtrail.study import DEFAULT_STUDY, Study


def _backfill(
    monitor_cls: type[BasketMonitor],
    spark: SparkSession,
    data_dir: Data,
    study: Study,
    target: str | None,
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    job = monitor_cls(
        spark, target or new_scratch_path(spark, "stream"), inputs.products, study
    )
    return job.catch_up(
        read_source_stream(spark, inputs.source("rx_claims"), schemas.LOADED_CLAIMS)
    )


def stream_claims_landing(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Ingest each incoming claim exactly once and quarantine claims that cannot be sequenced."""
    job = ClaimsLanding(spark, target or new_scratch_path(spark, "stream"))
    source = Inputs(spark, data_dir).source("rx_claims")
    return job.catch_up(read_source_stream(spark, source, schemas.LOADED_CLAIMS))


def stream_journey_upsert(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Upsert milestones, day gaps and class flags as claims arrive, with no cutoff for late data."""
    return _backfill(LiveJourneys, spark, data_dir, study, target)


def stream_weekly_claim_status(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Update each product's weekly counts of rejected, reversed and paid claims as claims arrive."""
    return _backfill(WeeklyClaimStatus, spark, data_dir, study, target)


def stream_open_rejections(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Maintain a worklist of patients with a rejected claim for a product and no approval yet."""
    return _backfill(OpenRejections, spark, data_dir, study, target)


def stream_first_fill_corrections(
    spark: SparkSession,
    data_dir: Data,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Apply claim restatements and withdrawals to first fills, falling back to the next paid claim."""
    inputs = Inputs(spark, data_dir)
    job = FirstFillCorrections(
        spark, target or new_scratch_path(spark, "stream"), inputs.products, study
    )
    job.seed(inputs.claims)
    return job.catch_up(
        read_source_stream(spark, inputs.source("claim_updates"), schemas.CLAIM_UPDATES)
    )
