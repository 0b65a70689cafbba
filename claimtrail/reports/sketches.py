"""Market-wide estimates from mergeable sketches, whose size does not grow with claim volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    year,
)

from claimtrail.functions.claims import has_status
from claimtrail.operators.basket import deduplicate_claims
from claimtrail.operators.dimensions import with_channel, with_product
from claimtrail.study import PAID, PATIENT, PRODUCT

KEY_COLUMNS = (PATIENT, "pharmacy_id", "provider_id", "prim_plan_key")

# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.05% at 99% confidence.
_SKETCH_SIZE = 8000
# Pre-aggregate the fact table's partitions into this many shards so no single task has to merge them all.
_NUM_SHARDS = 256


def estimate_patient_reach(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Estimate distinct patients and prescribers on paid claims using HyperLogLog.

    Level 0 is by product and year, 1 by product, 2 by year and 3 overall. Totals are unions of the level 0
    sketches, so claims are scanned once and IDs are not double-counted.
    """
    id_cols = {"patients": PATIENT, "providers": "provider_id"}
    paid_claims = with_product(
        claims.filter(has_status(PAID) & col("svc_dt").isNotNull()), codes
    )
    sketches = paid_claims.groupBy(PRODUCT, year("svc_dt").alias("svc_year")).agg(
        *[
            hll_sketch_agg(column, _REGISTER_BITS).alias(name)
            for name, column in id_cols.items()
        ]
    )
    estimates = sketches.cube(PRODUCT, "svc_year").agg(
        grouping_id().cast("int").alias("total_level"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols],
    )
    return estimates.select("total_level", PRODUCT, "svc_year", *id_cols)


def estimate_cost_quantiles(
    claims: DataFrame,
    codes: DataFrame,
    pharmacies: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95),
) -> DataFrame:
    """Estimate 30-day cost percentiles by product and channel, with an exact count of paid claims that have a cost."""
    cost = col("final_opc_30")
    priced_claims = claims.filter(has_status(PAID) & cost.isNotNull())
    priced_claims = deduplicate_claims(
        priced_claims, "ndc_cd", "pharmacy_id", "final_opc_30"
    )
    # Integer cents represent every amount exactly, and the sketch returns input values without interpolating.
    sketch = kll_sketch_agg_bigint((cost * 100).cast("long"), _SKETCH_SIZE)
    quantile_cents = kll_sketch_get_quantile_bigint(
        sketch, lit([percentile / 100 for percentile in percentiles])
    )
    grouped = with_channel(with_product(priced_claims, codes), pharmacies).groupBy(
        PRODUCT, "chnl_cd"
    )
    percentile_cols = {
        f"p{percentile}": (col("cents")[index].cast("decimal(19,0)") / 100).cast(
            "decimal(18,2)"
        )
        for index, percentile in enumerate(percentiles)
    }
    return (
        grouped.agg(count("*").alias("claims"), quantile_cents.alias("cents"))
        .withColumns(percentile_cols)
        .drop("cents")
    )


def find_heavy_hitters(
    claims: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Find IDs that appear in at least `min_share` of all rows, with estimated counts, in one pass over the claims.

    Approximate top-k counts are computed per shard and then summed. k is large enough to include every ID with a
    tenth of `min_share` in its shard, and the sketch error is smaller than that. Filtering at 75% of `min_share`
    therefore retains every heavy hitter and excludes any ID below half of `min_share`.
    """
    k = int(10 / min_share)
    max_tracked = int(30 / min_share)
    top_k_exprs = [
        struct(
            lit(column).alias("column_nm"),
            expr(f"approx_top_k({column}, {k}, {max_tracked})").alias("top"),
        )
        for column in columns
    ]
    shards = claims.groupBy(spark_partition_id() % _NUM_SHARDS).agg(
        count("*").alias("shard_rows"), array(*top_k_exprs).alias("tops")
    )
    return (
        shards.withColumn("all_rows", F.sum("shard_rows").over(Window.partitionBy()))
        .select("all_rows", inline("tops"))
        .select("all_rows", "column_nm", inline("top"))
        .groupBy("all_rows", "column_nm", col("item").alias("key_id"))
        .agg(F.sum("count").alias("claim_rows"))
        .filter(
            col("key_id").isNotNull()
            & (col("claim_rows") >= col("all_rows") * 0.75 * min_share)
        )
        .drop("all_rows")
    )
