"""Forecast first fills by product and plan.

Recent months are undercounted because of late-arriving claims. The chain-ladder method from claims reserving
estimates each month's completeness from the load lags of older months. A linear trend fitted to each product's
completeness-adjusted counts gives its forecast, which is allocated to plans by their recent shares because
most plans have too few fills to fit their own trend.

All months are used. Older months are down-weighted, as are the first months of the data, in which patients
already on therapy all appear to be new starts. Each slope is shrunk towards zero according to its uncertainty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    product,
    sequence,
    sqrt,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from claimtrail.functions.dates import month_number
from claimtrail.functions.measures import share
from claimtrail.session import checkpointed
from claimtrail.study import PRODUCT

# Midpoint of the logistic warm-up: weights reach half this many months into the data, and log odds rise by 1 a month.
_OPENING_MONTHS = 6
_TREND_HALF_LIFE_MONTHS = 24
# A date is an outlier if the claim count within a month of it is below this fraction of the typical count.
_STRAY_SHARE = 0.05
_SHARE_HALF_LIFE_MONTHS = 12
# Z-score for an 80% interval.
_Z_80 = 1.2816


@dataclass(frozen=True)
class DataCalendar:
    """Date coverage of a fact table: `months` of service ending at `month_end`, as loaded by `loaded_until`."""

    months: int
    month_end: date
    loaded_until: date

    @classmethod
    def of(
        cls, loaded_claims: DataFrame, loaded_until: date | None = None
    ) -> DataCalendar:
        """Infer a fact table's calendar, ending at the last full month covered by both service and load dates.

        Sparse outlier dates are ignored. Pass `loaded_until` if the last load date is known.
        """
        dates = loaded_claims.select(
            posexplode(array("svc_dt", to_date("loaded_ts"))).alias("kind", "day")
        )
        kind_window = Window.partitionBy("kind")
        # These windows stay small because each partition has one row per day.
        rolling_count = F.sum("count").over(
            kind_window.orderBy(unix_date("day")).rangeBetween(-31, 31)
        )
        days = (
            dates.dropna()
            .groupBy("kind", "day")
            .count()
            .withColumn("around", rolling_count.cast("double"))
        )
        typical_count = F.sum(col("around") * col("count")).over(kind_window) / F.sum(
            "count"
        ).over(kind_window)
        days = days.withColumn("usual", typical_count).filter(
            col("around") >= _STRAY_SHARE * col("usual")
        )
        service_date, load_date = (
            when(col("kind") == kind, col("day")) for kind in (0, 1)
        )
        start, end, last_load = days.agg(
            F.min(service_date), F.max(service_date), F.max(load_date)
        ).first()
        last_load = loaded_until or last_load
        if start is None:
            return cls(1, date.today(), date.today())
        one_day = timedelta(days=1)
        month_end = (min(end, last_load) + one_day).replace(day=1) - one_day
        return cls(
            max((month_end.year - start.year) * 12 + month_end.month - start.month, 0)
            + 1,
            month_end,
            last_load,
        )


def build_lag_triangle(fills: DataFrame, calendar: DataCalendar) -> DataFrame:
    """Count first fills by product, plan, service month `age` (0 is the latest) and load `lag` in months.

    Load dates are shifted so that the latest load falls on a month end; otherwise the latest lag would be partial.
    Fills dated before the calendar are clamped to its first month, and fills loaded after it to the latest lag.
    """
    shift_days = (calendar.loaded_until - calendar.month_end).days
    fill_month = month_number("first_fill_date")
    age = month_number(lit(calendar.month_end)) - fill_month
    lag = greatest(
        month_number(date_sub(to_date("first_fill_loaded_ts"), shift_days))
        - fill_month,
        lit(0),
    )
    plan = col("first_fill_prim_plan_key").alias("prim_plan_key")
    clamped_age = least(age, lit(calendar.months - 1))
    lag = least(lag, clamped_age)
    cells = fills.filter(age >= 0).groupBy(
        PRODUCT, plan, clamped_age.alias("age"), lag.alias("lag")
    )
    return cells.agg(count("*").alias("fills"))


def estimate_completeness(triangle: DataFrame) -> DataFrame:
    """Estimate the fraction of a month's fills `loaded` by each `age`, pooled across products and plans."""
    cells = triangle.groupBy("age", "lag").agg(F.sum("fills").alias("fills"))
    # A cell contributes to its month's cumulative total at every age from its lag up to the month's current age.
    totals = cells.select("lag", "fills", explode(sequence("lag", "age")).alias("age"))
    prior_load_share = F.sum(when(col("lag") < col("age"), col("fills"))) / F.sum(
        "fills"
    )
    development = totals.groupBy("age").agg(prior_load_share.alias("already_in"))
    later_ages = Window.orderBy(desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    return development.select(
        "age",
        coalesce(product("already_in").over(later_ages), lit(1.0)).alias("loaded"),
    )


def _fit_trends(cells: DataFrame, months: int) -> DataFrame:
    """Fit a weighted linear trend to each product's `completed` fills, returning its last-month `level` and `slope`."""
    weights = [
        0.5 ** (age / _TREND_HALF_LIFE_MONTHS)
        / (1 + math.exp(_OPENING_MONTHS - (months - 1 - age)))
        for age in range(months)
    ]
    weights = [weight / math.fsum(weights) for weight in weights]
    mean_age = sum(weight * age for age, weight in enumerate(weights))
    age_variance = sum(
        weight * (mean_age - age) ** 2 for age, weight in enumerate(weights)
    )
    slope_weights = [
        weight * (mean_age - age) / (age_variance or 1)
        for age, weight in enumerate(weights)
    ]

    # Months without fills have no row, so they correctly contribute zero to these sums.
    fills = col("completed")
    weight = lit(weights)[col("age")]
    slope_weight = lit(slope_weights)[col("age")]
    mean = F.sum(weight * fills)
    slope = F.sum(slope_weight * fills)
    # A fit on very few months has near-zero residuals, so add a Poisson variance term that decays as history grows.
    residual_variance = greatest(
        F.sum(weight * fills**2) - mean**2 - slope**2 * age_variance, lit(0.0)
    )
    slope_variance = (residual_variance + mean * math.exp(2 - months)) * sum(
        value**2 for value in slope_weights
    )
    shrunk_slope = zeroifnull(try_divide(slope**3, slope**2 + slope_variance))
    monthly = cells.groupBy(PRODUCT, "age").agg(F.sum(fills).alias("completed"))
    return monthly.groupBy(PRODUCT).agg(
        (mean + shrunk_slope * mean_age).alias("level"), shrunk_slope.alias("slope")
    )


def forecast_first_fills(
    fills: DataFrame, calendar: DataCalendar, horizon: int = 6
) -> DataFrame:
    """Forecast first fills by product and plan for each of the `horizon` months after the calendar ends.

    `fills` is a journey outline with the fill's `prim_plan_key` and `loaded_ts`. `low_fills` and `high_fills` bound
    an 80% Poisson interval around the forecast. `unloaded_fills` estimates the historical fills not yet loaded for
    the product and plan, and is repeated on every forecast month.
    """
    triangle = checkpointed(build_lag_triangle(fills, calendar), "triangle")
    # Safe to broadcast: there is only one row per month of history.
    cells = triangle.join(broadcast(estimate_completeness(triangle)), "age")
    cells = cells.withColumn(
        "completed", coalesce(try_divide("fills", "loaded"), "fills")
    )
    plans = cells.groupBy(PRODUCT, "prim_plan_key").agg(
        F.sum(col("completed") * 0.5 ** (col("age") / _SHARE_HALF_LIFE_MONTHS)).alias(
            "recent"
        ),
        F.sum(col("completed") - col("fills")).alias("unloaded_fills"),
    )
    plans = plans.withColumn("plan_share", share("recent", PRODUCT)).join(
        _fit_trends(cells, calendar.months), PRODUCT
    )
    plans = plans.withColumn("months_ahead", explode(sequence(lit(1), lit(horizon))))

    trend = col("level") + col("slope") * col("months_ahead")
    expected = greatest(trend, lit(0.0)) * col("plan_share")
    # The square root of a Poisson count has a standard deviation of about 0.5, even when the count is small.
    sqrt_expected = sqrt(expected)
    margin = _Z_80 / 2
    return plans.select(
        PRODUCT,
        "prim_plan_key",
        add_months(lit(calendar.month_end.replace(day=1)), "months_ahead").alias(
            "month_start"
        ),
        "months_ahead",
        expected.alias("forecast_fills"),
        (greatest(sqrt_expected - margin, lit(0.0)) ** 2).alias("low_fills"),
        ((sqrt_expected + margin) ** 2).alias("high_fills"),
        "unloaded_fills",
    )
