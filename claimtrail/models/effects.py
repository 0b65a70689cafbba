"""Estimate the number of first fills lost to rejections using exact matching.

Plans that reject often also tend to charge more, so their patients would fill less even without a rejection.
A rejected patient is therefore compared with patients of the same product, plan, channel and year whose attempt
was approved. This adjusts only for confounders recorded in the claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from claimtrail.quality.audits import FULL_LIFECYCLE
from claimtrail.reports.access import rejected_first
from claimtrail.study import PRODUCT

# Attempt fields that the estimate requires in the journey.
EFFECT_FIELDS = ("status", "prim_plan_key", "chnl_cd", "lifecycle_status")

# Covariates to match on. If a stratum has too few controls, they are dropped one at a time, starting from the last.
_MATCHING_COVARIATES = (
    PRODUCT,
    "first_rx_prim_plan_key",
    "first_rx_chnl_cd",
    "attempt_year",
)
# Z-score for a 95% confidence interval.
_Z_95 = 1.96


def _matched_cells(cells: DataFrame, min_controls: int) -> DataFrame:
    """Add the `expected` fill rate of each cell's rejected patients and the total matching `weight` of each control."""
    strata = {
        depth: Window.partitionBy(*_MATCHING_COVARIATES[:depth])
        for depth in range(len(_MATCHING_COVARIATES), 0, -1)
    }
    matches = [
        when(
            F.sum("controls").over(stratum) >= (min_controls if depth > 1 else 1),
            struct(
                lit(depth).alias("depth"),
                (
                    F.sum("control_fills").over(stratum)
                    / F.sum("controls").over(stratum)
                ).alias("expected"),
            ),
        )
        for depth, stratum in strata.items()
    ]
    matched = (
        cells.repartition(PRODUCT)
        .withColumn("match", coalesce(*matches))
        .select("*", "match.*")
    )
    weights = [
        try_divide(
            F.sum(when(col("depth") == depth, col("rejected")).otherwise(0)).over(
                stratum
            ),
            F.sum("controls").over(stratum),
        )
        for depth, stratum in strata.items()
    ]
    return matched.withColumn("weight", sum(weights))


def estimate_fills_lost_to_rejections(
    journey: DataFrame, data_end: Column, horizon_days: int = 90, min_controls: int = 5
) -> DataFrame:
    """Estimate each product's lost fills within `horizon_days` by comparing rejected patients with matched controls.

    The effect is `measured` on attempts observed for the whole horizon, in sources that report every rejection and
    reversal, because other sources only show patients who filled. It is then applied to all of the product's
    `rejected` journeys; unmeasured ones count as `extrapolated`. A product with no measured attempts uses the pooled
    effect across products. `lost_fills_low` and `lost_fills_high` bound a 95% confidence interval, `matched_on_plan`
    counts rejected patients matched within their own plan, and `unadjusted_lost_fills` is the estimate without matching.
    """
    rejected = rejected_first()
    filled = col("days_rx_to_fill") <= horizon_days
    fully_observed = (col("first_rx_lifecycle_status") == FULL_LIFECYCLE) & (
        col("days_observed") >= horizon_days
    )
    cells = (
        journey.withColumn("attempt_year", year("first_rx_date"))
        .withColumn("days_observed", datediff(data_end, "first_rx_date"))
        .groupBy(*_MATCHING_COVARIATES)
        .agg(
            count_if(rejected).alias("all_rejected"),
            count_if(fully_observed & rejected).alias("rejected"),
            count_if(fully_observed & rejected & filled).alias("rejected_fills"),
            count_if(fully_observed & ~rejected).alias("controls"),
            count_if(fully_observed & ~rejected & filled).alias("control_fills"),
        )
    )

    def sum_matched(column: Column, min_depth: int = 1) -> Column:
        return F.sum(when(col("depth") >= min_depth, column).otherwise(0))

    products = _matched_cells(cells, min_controls).groupBy(PRODUCT)
    products = products.agg(
        F.sum("all_rejected").alias("rejected"),
        sum_matched(col("rejected")).alias("measured"),
        sum_matched(col("rejected"), min_depth=2).alias("matched_on_plan"),
        sum_matched(col("rejected_fills")).alias("fills"),
        sum_matched(col("rejected") * col("expected")).alias("expected_fills"),
        F.sum("controls").alias("controls"),
        F.sum("control_fills").alias("control_fills"),
        F.sum(col("controls") * col("weight") ** 2).alias("control_leverage"),
    )

    def total_or_pooled(name: str) -> Column:
        # The unpartitioned window is safe: there is only one row per product in the basket.
        return when(col("measured") > 0, col(name)).otherwise(
            F.sum(name).over(Window.partitionBy())
        )

    num_measured = total_or_pooled("measured")
    num_rejected = col("rejected")
    fill_rate, expected_rate = (
        try_divide(total_or_pooled(name), num_measured)
        for name in ("fills", "expected_fills")
    )
    control_rate = try_divide(
        total_or_pooled("control_fills"), total_or_pooled("controls")
    )
    variance = num_measured * fill_rate * (1 - fill_rate) + total_or_pooled(
        "control_leverage"
    ) * control_rate * (1 - control_rate)
    lost_fills = num_rejected * (expected_rate - fill_rate)
    margin = num_rejected * _Z_95 * try_divide(sqrt(variance), num_measured)
    return products.select(
        PRODUCT,
        "rejected",
        "measured",
        (num_rejected - col("measured")).alias("extrapolated"),
        "controls",
        "matched_on_plan",
        fill_rate.alias("rejected_fill_rate"),
        expected_rate.alias("expected_fill_rate"),
        lost_fills.alias("lost_fills"),
        (lost_fills - margin).alias("lost_fills_low"),
        (lost_fills + margin).alias("lost_fills_high"),
        (num_rejected * (control_rate - fill_rate)).alias("unadjusted_lost_fills"),
    )
