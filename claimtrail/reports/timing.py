"""Reports on the elapsed time between patient milestones.

Gaps are whole days, so every report first counts journeys per day value. Exact percentiles and survival curves
then use cumulative sums over a histogram bounded by the date range, which avoids sorting the journeys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from claimtrail.functions.dates import GAPS, milestone_month
from claimtrail.study import ATTEMPT, PRODUCT


def compute_gap_percentiles(
    journey: DataFrame, percents: Sequence[int] = (50, 75, 90)
) -> DataFrame:
    """Compute the exact percentiles, maximum and mean of each gap in days, by product and attempt status."""
    gap_structs = [
        struct(lit(name).alias("gap_nm"), col(f"days_{name}").alias("days"))
        for name in GAPS
    ]
    group_cols = [PRODUCT, "rx_status", "gap_nm"]
    gaps = journey.select(
        PRODUCT, col("first_rx_status").alias("rx_status"), inline(array(*gap_structs))
    )
    histogram = gaps.dropna(subset=["days"]).groupBy(*group_cols, "days").count()
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(group_window.orderBy("days")),
            "total": F.sum("count").over(group_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = col("so_far") * 100 >= col("total") * percent
        return F.min(when(reaches_percentile, col("days"))).alias(f"p{percent}")

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("journeys"),
        *map(compute_percentile, percents),
        F.max("days").alias("max_days"),
        (F.sum(col("days") * col("count")) / F.sum("count")).alias("mean_days"),
    )


def compute_time_to_fill_curve(journey: DataFrame, data_end: Column) -> DataFrame:
    """Compute the Kaplan-Meier share of journeys unfilled by day, censoring unfilled journeys at `data_end`."""
    duration = datediff(coalesce("first_fill_date", data_end), "first_rx_date")
    daily_counts = (
        journey.withColumn("day_no", duration)
        .groupBy(PRODUCT, "day_no")
        .agg(count("*").alias("ending"), count("first_fill_date").alias("filled"))
    )
    product_window = Window.partitionBy(PRODUCT)
    daily_counts = daily_counts.withColumn(
        "at_risk", F.sum("ending").over(product_window.orderBy(desc("day_no")))
    )
    conditional_survival = 1 - col("filled") / col("at_risk")
    return daily_counts.select(
        PRODUCT,
        "day_no",
        "at_risk",
        "filled",
        (col("ending") - col("filled")).alias("censored"),
        product(conditional_survival)
        .over(product_window.orderBy("day_no"))
        .alias("unfilled_share"),
    )


def compute_cohort_conversion(
    journey: DataFrame, data_end: Column, horizons: Sequence[int] = (0, 7, 30, 90)
) -> DataFrame:
    """Compute fill rates by monthly attempt cohort and horizon, for journeys that reach the horizon by `data_end`."""
    journey_horizons = journey.select(
        PRODUCT,
        milestone_month(ATTEMPT).alias("cohort_month"),
        datediff(data_end, "first_rx_date").alias("observed_days"),
        "days_rx_to_fill",
        explode(lit(list(horizons))).alias("horizon_days"),
    )
    is_mature = col("observed_days") >= col("horizon_days")
    cohorts = journey_horizons.groupBy(PRODUCT, "cohort_month", "horizon_days").agg(
        count("*").alias("attempts"),
        count_if(is_mature).alias("matured"),
        count_if(is_mature & (col("days_rx_to_fill") <= col("horizon_days"))).alias(
            "filled"
        ),
    )
    return cohorts.withColumn("fill_rate", try_divide("filled", "matured"))
