"""Queries that scan the conformed job inputs and write plain or clustered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimtrail.functions.claims import CLAIM_KEY
from claimtrail.operators.dimensions import get_product_codes
from claimtrail.operators.joins import lookup_join
from claimtrail.operators.milestones import enrich_claims, milestone_keys
from claimtrail.sources import schemas
from claimtrail.sources.inputs import Data, Inputs
from claimtrail.sources.warehouse import Warehouse
from claimtrail.study import ATTEMPT, DEFAULT_STUDY, FILL, PRODUCT


def scan_claims(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Read the claims fact table with its 27 declared columns and types."""
    return Inputs(spark, data_dir).claims


def scan_dimensions(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Join every claim row to the three dimensions, returning one row per product mapped to its drug code."""
    inputs = Inputs(spark, data_dir)
    enriched = enrich_claims(
        lookup_join(
            inputs.claims, get_product_codes(inputs.products), ["ndc_cd"], "left"
        ),
        inputs,
    )
    return enriched.select(
        *CLAIM_KEY,
        "ndc_cd",
        PRODUCT,
        *schemas.DATA_GRADES.names,
        *schemas.PHARMACIES.names,
    )


def materialize_table(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Write the first-attempt keys to a new table, failing if it exists, and read them back."""
    keys = milestone_keys(Inputs(spark, data_dir), DEFAULT_STUDY, ATTEMPT)
    return Warehouse.at(spark, target).write("first_attempt", keys)


def clustered_write(
    spark: SparkSession, data_dir: Data, target: str | None = None
) -> DataFrame:
    """Write the first-fill keys bucketed by patient and sorted by all columns, and read them back."""
    keys = milestone_keys(Inputs(spark, data_dir), DEFAULT_STUDY, FILL)
    return Warehouse.at(spark, target).write(
        "first_fill", keys, cluster_by=keys.columns
    )
