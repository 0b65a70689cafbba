"""SCD Type 2 claim history: every version with its validity period, so that an earlier journey can be reproduced."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    isnull,
    least,
    lit,
    shiftright,
    struct,
)

from claimtrail.functions.claims import CLAIM_KEY
from claimtrail.operators.bloom import selective_join
from claimtrail.operators.joins import lookup_join
from claimtrail.operators.sizing import deduplicate_wide_rows, with_sized_shuffles
from claimtrail.operators.updates import CLAIM_ID, UPSERT, get_valid_updates
from claimtrail.session import checkpointed
from claimtrail.sources import schemas
from claimtrail.sources.versioned import VersionedTable

# Updates are sorted in sections of 2**_SECTION_BITS update ids, so that no task has to sort all of one claim's updates.
_SECTION_BITS = 16


def _close_superseded_versions(changes: DataFrame) -> DataFrame:
    """Set each version's `valid_to` and `closed_by` from its successor, and drop updates that were stale on arrival.

    The successor is the same claim's earliest-loaded update with a higher id, with ties broken by the highest id.
    An initial version has no update id and precedes all updates.
    """
    updates = changes.filter("update_id IS NOT NULL").withColumn(
        "section", shiftright("update_id", _SECTION_BITS)
    )
    arrival_key = struct(
        "loaded_ts", bitwise_not("update_id").alias("tie"), "change_cd"
    )
    section_minimums = updates.groupBy(CLAIM_ID, "section").agg(
        F.min(arrival_key).alias("first")
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    next_in_later_sections = (
        F.min("first")
        .over(preceding_window.partitionBy(CLAIM_ID).orderBy(desc("section")))
        .alias("beyond")
    )
    next_in_section = F.min(arrival_key).over(
        preceding_window.partitionBy(CLAIM_ID, "section").orderBy(desc("update_id"))
    )
    updates = updates.join(
        section_minimums.select(CLAIM_ID, "section", next_in_later_sections),
        [CLAIM_ID, "section"],
    )
    effective_updates = updates.withColumn(
        "next", least(next_in_section, "beyond")
    ).filter("next IS NULL OR next.loaded_ts > loaded_ts")

    first_updates = section_minimums.groupBy(CLAIM_ID).agg(F.min("first").alias("next"))
    initial_versions = lookup_join(
        changes.filter("update_id IS NULL"), first_updates, [CLAIM_ID], "left"
    )
    versions = initial_versions.unionByName(effective_updates.drop("section", "beyond"))
    return versions.selectExpr(
        *changes.columns, "next.loaded_ts AS valid_to", "next.change_cd AS closed_by"
    )


class ClaimHistory:
    """Tracks the versions of a fact table's claims across update batches.

    Withdrawals are stored as tombstones, hidden from readers, so that a stale update cannot restore a withdrawn claim.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.table = VersionedTable(spark, f"{base_path}/claim_history", [CLAIM_ID])

    def start(self, claims: DataFrame) -> None:
        """Initialize the history with each distinct row of `claims` as an open version with a null update id."""
        change_exprs = ["bigint(NULL) AS update_id", f"'{UPSERT}' AS change_cd"]
        expiry_exprs = [
            "CAST(NULL AS timestamp_ntz) AS valid_to",
            "string(NULL) AS closed_by",
        ]
        self.table.replace(
            deduplicate_wide_rows(claims, CLAIM_KEY).selectExpr(
                "*", *change_exprs, *expiry_exprs
            )
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply an update batch, writing only the affected claims. Idempotent and independent of batch order.

        An update closes its claim's open versions and, unless it is a withdrawal, opens a new one. It is ignored as
        stale if an update of the same claim with a higher id arrived no later. The stored history is scanned once.
        """
        valid_updates = get_valid_updates(updates)
        existing_versions = selective_join(
            self.table.read(), valid_updates.select(CLAIM_ID), [CLAIM_ID], "left_semi"
        )
        changes = (
            existing_versions.drop("valid_to", "closed_by")
            .unionByName(deduplicate_wide_rows(valid_updates, ["update_id"]))
            .distinct()
        )
        changes = checkpointed(with_sized_shuffles(changes), "claim-changes")
        self.table.upsert(with_sized_shuffles(_close_superseded_versions(changes)))

    def versions(self) -> DataFrame:
        """Return all claim versions with `update_id`, `valid_from` and, once closed, `valid_to` and `closed_by`."""
        upserts = self.table.read().filter(col("change_cd") == UPSERT)
        validity_exprs = ["loaded_ts AS valid_from", "valid_to", "closed_by"]
        return upserts.selectExpr(
            *schemas.LOADED_CLAIMS.names, "update_id", *validity_exprs
        )

    def as_of(self, timestamp: datetime | str) -> DataFrame:
        """Return a snapshot of the fact table at `timestamp`, which can be passed to `Inputs` as `rx_claims`."""
        as_of_ts = lit(str(timestamp)).cast("timestamp_ntz")
        is_effective = (col("valid_from") <= as_of_ts) & (
            isnull("valid_to") | (as_of_ts < col("valid_to"))
        )
        return self.versions().filter(is_effective).select(*schemas.LOADED_CLAIMS.names)
