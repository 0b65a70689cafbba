"""Apply a batch of new, restated and withdrawn claims to the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from claimtrail.operators.bloom import selective_join
from claimtrail.operators.joins import lookup_join

CLAIM_ID = "prim_claim_id"

# Change codes: upsert or withdraw (delete) the claim with the given id.
UPSERT, WITHDRAW = "U", "D"


def _invalid_update_reason() -> Column:
    return (
        when(col(CLAIM_ID).isNull(), "null_claim_id")
        .when(col("change_cd").isin(UPSERT, WITHDRAW), None)
        .otherwise("unknown_change_code")
    )


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a null claim id or an unknown change code, adding a `reason` column."""
    return updates.withColumn("reason", _invalid_update_reason()).dropna(
        subset=["reason"]
    )


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a non-null claim id and a known change code."""
    return updates.filter(_invalid_update_reason().isNull())


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the valid update with the highest `update_id` for each claim id, regardless of arrival time."""
    update_struct = struct(
        *[column for column in updates.columns if column != CLAIM_ID]
    )
    latest_df = (
        get_valid_updates(updates)
        .groupBy(CLAIM_ID)
        .agg(max_by(update_struct, "update_id").alias("last"))
    )
    return latest_df.select(CLAIM_ID, "last.*")


def get_newer_updates(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return the updates in `latest_df` whose `update_id` is higher than any for the same claim in `applied_df`."""
    applied_ids = get_superseded_claims(
        applied_df.select(CLAIM_ID, "update_id").dropna(), latest_df
    )
    applied_ids = applied_ids.groupBy(CLAIM_ID).agg(
        F.max("update_id").alias("_applied")
    )
    return (
        applied_ids.join(latest_df, CLAIM_ID, "right")
        .filter("_applied IS NULL OR update_id > _applied")
        .drop("_applied")
    )


def get_upserted_claims(latest_df: DataFrame) -> DataFrame:
    """Return the claim rows that the updates in `latest_df` upsert into the fact table."""
    return latest_df.filter(col("change_cd") == UPSERT).drop("update_id", "change_cd")


def get_superseded_claims(claims: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the rows of `claims` that the updates in `latest_df` replace or withdraw."""
    return selective_join(claims, latest_df.select(CLAIM_ID), [CLAIM_ID], "left_semi")


def get_unchanged_claims(claims: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the rows of `claims` with no matching update in `latest_df`."""
    return lookup_join(claims, latest_df.select(CLAIM_ID), [CLAIM_ID], "left_anti")


def apply_updates(claims: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return `claims` with the updates in `latest_df` applied."""
    return get_unchanged_claims(claims, latest_df).unionByName(
        get_upserted_claims(latest_df).select(*claims.columns)
    )
