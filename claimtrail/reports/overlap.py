"""Patient overlap between products, estimated from stored per-product theta sketches.

Each sketch retains roughly the 16,384 smallest hashes of a product's patient IDs. All products use the same hash
function, so their sketches sample consistently and support intersection and difference as well as union. An estimate
of T patients, out of U on either product, has a standard error of about sqrt(T * U) / 128. Results are exact up to
16,384 total patients. Claims are scanned once for the whole market, and the sketches are reused for every basket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    first,
    lit,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from claimtrail.functions.claims import has_status
from claimtrail.operators.dimensions import with_product
from claimtrail.operators.joins import unsalted_lookup_join
from claimtrail.session import get_shuffle_partitions
from claimtrail.study import PAID, PATIENT, PRODUCT

SUMMARIES_TABLE = "patient_summaries"

_LG_NOMINAL_ENTRIES = 14
# Pre-aggregate per-partition sketches into this many shards so no single task merges all of them for a product.
_NUM_SHARDS = 64


def build_patient_sketches(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Build a `sketch` (at most 128 KiB) for each product in `codes` that has paid claims with a non-null patient."""
    paid_claims = with_product(
        claims.filter(has_status(PAID) & col(PATIENT).isNotNull()), codes
    )
    shards = paid_claims.groupBy(PRODUCT, spark_partition_id() % _NUM_SHARDS)
    return merge_patient_sketches(
        shards.agg(theta_sketch_agg(PATIENT, _LG_NOMINAL_ENTRIES).alias("sketch"))
    )


def merge_patient_sketches(*summaries: DataFrame) -> DataFrame:
    """Merge partial sketches, such as stored sketches and those of a new batch, into one sketch per product.

    Inputs may overlap, so merging a batch is idempotent. A withdrawn claim cannot be removed from a sketch.
    """
    partial_sketches = reduce(
        DataFrame.union, [df.select(PRODUCT, "sketch") for df in summaries]
    )
    return partial_sketches.groupBy(PRODUCT).agg(
        theta_union_agg("sketch", _LG_NOMINAL_ENTRIES).alias("sketch")
    )


def _build_product_pairs(
    summaries: DataFrame, baskets: DataFrame, condition: Column
) -> DataFrame:
    """Build each basket's product pairs matching `condition`, repartitioning them before joining their sketches."""
    members = baskets.select("basket_nm", PRODUCT).dropna().distinct()
    pairs = (
        members.toDF("basket_nm", "group_a")
        .join(members.toDF("basket_nm", "group_b"), "basket_nm")
        .filter(condition)
    )
    pairs = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "basket_nm", "group_a"
    )
    for side in "ab":
        sketches = summaries.select(
            col(PRODUCT).alias(f"group_{side}"), col("sketch").alias(side)
        )
        pairs = unsalted_lookup_join(pairs, sketches, [f"group_{side}"])
    return pairs


def _estimate_cardinalities(**sketches: Column | str) -> list[Column]:
    return [
        theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]


def product_overlap(summaries: DataFrame, baskets: DataFrame) -> DataFrame:
    """Estimate patients on both, only one, or either product, for each pair of basket products that have patients."""
    estimates = _estimate_cardinalities(
        both_patients=theta_intersection("a", "b"),
        only_a=theta_difference("a", "b"),
        only_b=theta_difference("b", "a"),
        either_patients=theta_union("a", "b", _LG_NOMINAL_ENTRIES),
    )
    pairs = _build_product_pairs(summaries, baskets, col("group_a") < col("group_b"))
    return pairs.select("basket_nm", "group_a", "group_b", *estimates)


def exclusive_reach(summaries: DataFrame, baskets: DataFrame) -> DataFrame:
    """Estimate total and exclusive patient counts for each product in a basket, along with the basket total.

    Exclusive patients have no other product in the basket, so a study would lose them if it excluded the product.
    """
    others_sketch = theta_union_agg(
        when(col("group_a") != col("group_b"), col("b")), _LG_NOMINAL_ENTRIES
    )
    grouped = _build_product_pairs(summaries, baskets, lit(True)).groupBy(
        "basket_nm", col("group_a").alias(PRODUCT)
    )
    estimates = _estimate_cardinalities(
        patients="own",
        exclusive_patients=theta_difference("own", "others"),
        basket_patients=theta_union("own", "others", _LG_NOMINAL_ENTRIES),
    )
    return grouped.agg(first("a").alias("own"), others_sketch.alias("others")).select(
        "basket_nm", PRODUCT, *estimates
    )
