"""Jobs that each write a single table for downstream analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_replace,
    substring,
    xxhash64,
)

from claimtrail.operators.basket import basket_claims, deduplicate_claims
from claimtrail.operators.journey import patient_journey
from claimtrail.operators.milestones import enrich_claims
from claimtrail.operators.sequencing import with_row_number
from claimtrail.operators.steps import JOURNEY_STEP
from claimtrail.operators.timeline import build_basket_timelines
from claimtrail.sources.inputs import Inputs
from claimtrail.sources.warehouse import Warehouse
from claimtrail.study import JOURNEY_KEY, PATIENT, Study

BASKET_JOURNEYS_TABLE = "basket_journeys"
BASKET_CLAIMS_TABLE = "basket_claims"
PANEL_TABLE = "panel_claims"

_BASKET_CLAIM_COLUMNS = (
    "prim_claim_id",
    "ndc_cd",
    "svc_dt",
    "claim_typ",
    "encounter_final_claim_yn",
    "rej_code",
    "pharmacy_id",
    "provider_id",
    "prim_plan_key",
    "days_supply_cnt",
    "final_opc",
)


def write_journey(
    inputs: Inputs, study: Study, warehouse: Warehouse, overwrite: bool = False
) -> DataFrame:
    """Write only the 88-column journey, untracked and clustered by patient and product; return the stored table."""
    journey = patient_journey(inputs, study)
    return warehouse.write(
        JOURNEY_STEP.table,
        journey,
        cluster_by=JOURNEY_STEP.clustering(study),
        overwrite=overwrite,
    )


def _basket_folder(basket_name: Column) -> Column:
    """Build a path-safe partition value, even for basket names that are empty, very long or differ only by case."""
    slug = substring(regexp_replace(basket_name, "[^A-Za-z0-9]+", "_"), 1, 40)
    return concat_ws("_", slug, F.hex(xxhash64(basket_name)))


def write_basket_journeys(
    inputs: Inputs, study: Study, warehouse: Warehouse, overwrite: bool = False
) -> DataFrame:
    """Write the timelines of all market baskets, partitioned by basket, and return the stored table."""
    timelines = build_basket_timelines(inputs, study).withColumn(
        "basket", _basket_folder(col("basket_nm"))
    )
    stored_df = warehouse.write(
        BASKET_JOURNEYS_TABLE, timelines, partition_by=["basket"], overwrite=overwrite
    )
    return stored_df.drop("basket")


def read_basket_journeys(warehouse: Warehouse, basket_name: str) -> DataFrame:
    """Read the stored timelines for one basket. Partition pruning skips the other baskets' files."""
    partition_filter = col("basket") == _basket_folder(lit(basket_name))
    stored_df = warehouse.read(BASKET_JOURNEYS_TABLE)
    return stored_df.filter(partition_filter & (col("basket_nm") == basket_name)).drop(
        "basket"
    )


def write_basket_claims(
    inputs: Inputs, study: Study, warehouse: Warehouse, overwrite: bool = False
) -> DataFrame:
    """Write deduplicated, enriched basket claims, numbered within each journey, and return the stored table.

    Files are range-partitioned and sorted by patient, product and sequence key, so patient lookups can skip files.
    Unlike bucketing, range partitioning avoids skew even when one patient has a third of the claims.
    """
    warehouse.check_writable([BASKET_CLAIMS_TABLE], overwrite)
    claims = basket_claims(inputs.claims, inputs.products, study)
    claims = claims.withColumnRenamed("resolved_reject_cd", "rej_code")
    deduplicated = deduplicate_claims(
        claims, *JOURNEY_KEY, "seq", "data_grade", *_BASKET_CLAIM_COLUMNS
    )
    detail_cols = [*_BASKET_CLAIM_COLUMNS, "lifecycle_status", "chnl_cd"]
    enriched = enrich_claims(deduplicated, inputs).select(
        *JOURNEY_KEY, "seq", *detail_cols
    )
    numbered = with_row_number(enriched, JOURNEY_KEY, ["seq"], "claim_no")
    output_df = numbered.select(*JOURNEY_KEY, "seq", "claim_no", *detail_cols)
    return warehouse.write(BASKET_CLAIMS_TABLE, output_df, overwrite=overwrite)


def in_panel(fraction: float, seed: str = "panel") -> Column:
    """Return a predicate that samples a random panel of about `fraction` of all patients.

    Membership depends only on a hash of the patient ID and seed, so it is stable as the data changes, and a
    smaller panel is a subset of any larger panel with the same seed.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    normalized_hash = xxhash64(lit(seed), PATIENT) / 2.0**64 + 0.5
    return col(PATIENT).isNotNull() & (normalized_hash <= fraction)


def write_panel(
    claims: DataFrame,
    warehouse: Warehouse,
    fraction: float = 0.1,
    seed: str = "panel",
    overwrite: bool = False,
) -> DataFrame:
    """Write all claims for a patient panel. Histories are complete, so journeys match those from the full data."""
    return warehouse.write(
        PANEL_TABLE, claims.filter(in_panel(fraction, seed)), overwrite=overwrite
    )
