"""Streaming tables derived from incoming claims: journeys, weekly claim counts and open rejections.

Each is a stateful aggregation whose updated groups are upserted, so batches read no stored table between
compactions. The aggregations are order-independent, so batch boundaries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    date_sub,
    explode,
    struct,
    unix_date,
    weekday,
    when,
)

from claimtrail.functions.claims import (
    FINAL_FLAG,
    has_status,
    has_required_keys,
    parse_sequence_key,
)
from claimtrail.functions.matching import collate_binary
from claimtrail.operators.basket import basket_claims, select_class_candidates
from claimtrail.operators.milestones import in_basket
from claimtrail.operators.timeline import to_timeline
from claimtrail.sources.files import pin_settings
from claimtrail.sources.versioned import DELETED, VersionedTable
from claimtrail.streaming.job import StreamJob
from claimtrail.study import (
    JOURNEY_KEY,
    MILESTONES,
    PAID,
    PATIENT,
    PRODUCT,
    REJECTED,
    REVERSED,
    Milestone,
    Study,
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Remove duplicate rows across all micro-batches.

    Streaming deduplication has no partial aggregation, so all duplicates of a claim would be shuffled to one task.
    To limit this skew, each task deduplicates its own Arrow batches before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


class BasketMonitor(StreamJob):
    """A streaming job that maintains one table for a study's basket at `<folder>/table`.

    The table is compacted every `compact_after` batches. Increase this for large tables that are rarely read.
    """

    key: Sequence[str] = JOURNEY_KEY
    first_version = 0

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        study: Study,
        compact_after: int = 24,
    ) -> None:
        super().__init__(spark, folder)
        pin_settings(spark, folder, study.to_json(job=type(self).__name__))
        self.products = products
        self.study = study
        self.table = VersionedTable(spark, f"{folder}/table", self.key, compact_after)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.first_version + batch_id
        if self.table.has_version(version):
            # A replayed batch is already written, but evaluate it in case its state was not committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, version)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveJourneys(BasketMonitor):
    """Maintain each patient's milestones, day gaps and class flags using two stateful aggregations.

    The first tracks each milestone's minimum sequence key per patient and product, and emits only when a batch lowers
    a minimum. The second collects these keys by patient, so its state scales with products rather than claims. A new
    key rewrites all of the patient's journeys from that state, since it may invalidate a flag on any of them.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        claims = select_class_candidates(
            stream.filter(has_required_keys()), self.products, self.study
        )
        # In a streaming query, current_timestamp() is the batch timestamp and is unchanged on replay.
        claims = claims.withColumn("since", current_timestamp())
        min_exprs = [
            F.min(when(col(m.qualifier), struct("seq", "since"))).alias(m.tag)
            for m in MILESTONES
        ]
        has_new_min = current_timestamp().isin(
            *[col(f"{m.tag}.since") for m in MILESTONES]
        )
        milestone_keys = struct(
            PRODUCT, *[col(f"{m.tag}.seq").alias(m.tag) for m in MILESTONES]
        )
        updated_milestones = (
            claims.groupBy(*JOURNEY_KEY).agg(*min_exprs).filter(has_new_min)
        )
        patients = updated_milestones.groupBy(PATIENT).agg(
            collect_set(milestone_keys).alias("keys")
        )

        def get_min_seq(
            milestone: Milestone, products: Sequence[Column | str]
        ) -> Column:
            return array_min(
                F.filter("keys", lambda entry: entry[PRODUCT].isin(list(products)))[
                    milestone.tag
                ]
            )

        journeys = patients.withColumn(
            PRODUCT, explode(array_distinct(f"keys.{PRODUCT}"))
        )
        journeys = journeys.withColumns(
            {m.column("seq"): get_min_seq(m, [col(PRODUCT)]) for m in MILESTONES}
        )
        return to_timeline(
            journeys.filter(in_basket(self.study)),
            lambda m: get_min_seq(m, self.study.class_of(m)),
        )


class WeeklyClaimStatus(BasketMonitor):
    """Count distinct rejected, reversed and paid claims by product and service week (starting Monday)."""

    key = (PRODUCT, "week_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Store only the key in state. A claim's date, status and flag are parsed from its sequence key.
        deduped = deduplicate_stream(
            basket_claims(stream, self.products, self.study).select(*JOURNEY_KEY, "seq")
        )
        week_start = date_sub("svc_dt", weekday("svc_dt"))
        claims = deduped.withColumns(parse_sequence_key()).withColumn(
            "week_start", week_start
        )
        return claims.groupBy(*self.key).agg(
            count_if(has_status(REJECTED)).alias("rejected"),
            count_if(has_status(REVERSED)).alias("reversed"),
            count_if(has_status(PAID)).alias("paid"),
            count_if(has_status(REJECTED) & (col(FINAL_FLAG) == "N")).alias(
                "hidden_rejected"
            ),
            (count_if(has_status(REJECTED)) / count("*")).alias("reject_rate"),
        )


class OpenRejections(BasketMonitor):
    """Maintain a worklist of patients with a rejected claim for a product and no approval for it on any date."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Only the existence of an approval matters, so approvals deduplicate to one state row per journey.
        detail_cols = ("reject_cd", "prim_plan_key", "provider_id")
        rejection_cols = [
            when(has_status(REJECTED), col(name)).alias(name)
            for name in ("seq", *detail_cols)
        ]
        # State store keys do not support non-binary collations.
        claims = basket_claims(stream, self.products, self.study).withColumn(
            "reject_cd", collate_binary("reject_cd")
        )
        events = deduplicate_stream(claims.select(*JOURNEY_KEY, *rejection_cols))
        events = events.withColumns(parse_sequence_key())
        # The minimum struct is the first rejection on the latest service date.
        latest = F.min(
            when(
                col("seq").isNotNull(),
                struct(-unix_date("svc_dt"), "seq", *detail_cols),
            )
        )
        rejection_summary = events.groupBy(*JOURNEY_KEY).agg(
            count("seq").alias("rejections"),
            F.min("svc_dt").alias("first_rx_date"),
            F.max("svc_dt").alias("last_reject_date"),
            *[latest[column].alias(column) for column in detail_cols],
            bool_or(col("seq").isNull()).alias(DELETED),
        )
        return rejection_summary.filter(col("rejections") > 0)
