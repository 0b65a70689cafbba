"""Queries that apply each claim-level expression to a whole fact table, to inspect the rules on a new source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtrail.functions import claims as rules
from claimtrail.sources.inputs import Data, Inputs
from claimtrail.study import APPROVAL


def _select_claim_columns(
    spark: SparkSession, data_dir: Data, *columns: Column | str
) -> DataFrame:
    return Inputs(spark, data_dir).claims.select(*rules.CLAIM_KEY, *columns)


def status_rank(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return every claim row with the status rank used to order claims within a day."""
    return _select_claim_columns(
        spark, data_dir, rules.status_rank(col("claim_typ")).alias("status_rank")
    )


def finality_rank(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return every claim row with the finality rank used to order claims within a day."""
    rank = rules.finality_rank(col(rules.FINAL_FLAG)).alias("finality_rank")
    return _select_claim_columns(spark, data_dir, rules.FINAL_FLAG, rank)


def claim_sequence_key(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return every claim row with its sequence key."""
    return _select_claim_columns(spark, data_dir, rules.sequence_key().alias("seq"))


def resolve_reject_code(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return every claim row with its primary reject code and the resolved code that a journey would report."""
    return _select_claim_columns(
        spark, data_dir, "reject_cd", rules.resolved_reject_code().alias("rej_code")
    )


def filter_claim_status(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the claim rows whose status counts as an approval."""
    return _select_claim_columns(spark, data_dir).filter(
        rules.has_status(*APPROVAL.statuses)
    )


def filter_encounter(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the claim rows that belong to a pharmacy encounter."""
    return _select_claim_columns(spark, data_dir, rules.FINAL_FLAG).filter(
        rules.in_encounter()
    )
