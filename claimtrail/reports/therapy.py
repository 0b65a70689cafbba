"""Patient history reports around the first claim: eligibility, restarts, attempt episodes and persistence.

These reports process each history in date order. Claims are first aggregated to one row per day, so the
largest history in any task is bounded by the date range, even for a heavily skewed placeholder patient ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from claimtrail.functions.claims import status_rank
from claimtrail.functions.dates import overlap_days
from claimtrail.functions.measures import holds, yes_no_flag
from claimtrail.operators.basket import deduplicate_claims
from claimtrail.study import ATTEMPT, FILL, JOURNEY_KEY, PATIENT, PRODUCT

YEAR_DAYS = 365

# Episode outcomes, ordered by the highest claim status reached: rejected, reversed or paid.
EPISODE_OUTCOMES = ("rejected", "abandoned", "filled")


def _resolve_overlaps(periods: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add `covered_until` (latest end of prior periods) and `first_new_day`. Requires distinct `first_day` values."""
    preceding = (
        Window.partitionBy(*partition_cols)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = periods.withColumn("covered_until", F.max("last_day").over(preceding))
    return periods.withColumn(
        "first_new_day", greatest("first_day", date_add("covered_until", 1))
    )


def _count_covered_days(anchor_col: str, start_offset: int, end_offset: int) -> Column:
    """Aggregate overlap-resolved periods into the number of covered days between two offsets from `anchor_col`."""
    date_range = date_add(anchor_col, start_offset), date_add(anchor_col, end_offset)
    covered_days = overlap_days(col("first_new_day"), col("last_day"), *date_range)
    return F.sum(when(col("last_day").isNotNull(), covered_days).otherwise(0)).cast(
        "int"
    )


def compute_eligibility_flags(
    journey: DataFrame,
    activity: DataFrame,
    data_end: Column,
    lookback_days: int = YEAR_DAYS,
    lookforward_days: int = 90,
) -> DataFrame:
    """Count the observed days in each attempt's lookback and lookforward periods, and flag full coverage.

    An attempt is only known to be the first if the patient was observed before it. Open-ended activity spans
    end at `data_end`. Spans with a null start, or that end before they start, are ignored.
    """
    if min(lookback_days, lookforward_days) < 0:
        raise ValueError("the periods cannot be negative")
    spans = (
        activity.withColumn("active_to", coalesce("active_to", data_end))
        .filter(col("active_from") <= col("active_to"))
        .groupBy(PATIENT, col("active_from").alias("first_day"))
        .agg(F.max("active_to").alias("last_day"))
    )
    attempts = journey.select(*JOURNEY_KEY, "first_rx_date")
    coverage = (
        attempts.join(_resolve_overlaps(spans, [PATIENT]), PATIENT, "left")
        .groupBy(*attempts.columns)
        .agg(
            _count_covered_days("first_rx_date", -lookback_days, -1).alias(
                "lookback_days"
            ),
            _count_covered_days("first_rx_date", 1, lookforward_days).alias(
                "lookforward_days"
            ),
        )
    )
    return coverage.withColumns(
        {
            "lookback_flag": yes_no_flag(col("lookback_days") == lookback_days),
            "lookforward_flag": yes_no_flag(
                col("lookforward_days") == lookforward_days
            ),
        }
    )


def find_new_starts(
    basket_claims: DataFrame, data_start: Column, lookback_days: int = YEAR_DAYS
) -> DataFrame:
    """Find starts and restarts: claim dates after a product washout of `lookback_days` fully within the data."""
    claim_dates = basket_claims.filter(ATTEMPT.qualifier).select(
        *JOURNEY_KEY, col("svc_dt").alias("start_date")
    )
    preceding = Window.orderBy(unix_date("start_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    previous_date_cols = {
        "previous_date": F.max("start_date").over(preceding.partitionBy(*JOURNEY_KEY)),
        "previous_in_class": F.max("start_date").over(preceding.partitionBy(PATIENT)),
    }

    def meets_washout(previous_date_col: str) -> Column:
        return ~holds(datediff("start_date", previous_date_col) <= lookback_days)

    new_to_class = yes_no_flag(meets_washout("previous_in_class")).alias(
        "new_to_class_flag"
    )
    return (
        claim_dates.distinct()
        .repartition(PATIENT)
        .withColumns(previous_date_cols)
        .filter(
            meets_washout("previous_date")
            & (datediff("start_date", data_start) >= lookback_days)
        )
        .select(*claim_dates.columns, "previous_date", new_to_class)
    )


def _last_covered_day() -> Column:
    return date_add(
        "svc_dt",
        least(greatest("days_supply_cnt", lit(1)), lit(YEAR_DAYS)).cast("int") - 1,
    )


def compute_persistence(
    basket_claims: DataFrame, data_end: Column, gap_days: int = 60
) -> DataFrame:
    """Compute the days covered in the year from the first fill, and summarize the first continuous therapy run.

    A fill covers its days of supply, clamped to 1-365; overlapping supply is not carried forward. The run ends
    before the first gap of `gap_days` uncovered days, and is discontinued if that gap has elapsed by `data_end`.
    """
    fills = deduplicate_claims(
        basket_claims.filter(FILL.qualifier), PRODUCT, "days_supply_cnt"
    )
    daily_fills = fills.groupBy(*JOURNEY_KEY, col("svc_dt").alias("first_day")).agg(
        F.max(_last_covered_day()).alias("last_day"), count("*").alias("fills")
    )
    window = Window.partitionBy(*JOURNEY_KEY).orderBy("first_day")
    is_after_gap = datediff("first_day", "covered_until") > gap_days
    daily_fills = _resolve_overlaps(daily_fills, JOURNEY_KEY).withColumns(
        {
            "first_fill_date": F.min("first_day").over(window),
            "gaps": count_if(is_after_gap).over(window),
        }
    )
    in_first_run = col("gaps") == 0
    therapies = daily_fills.groupBy(*JOURNEY_KEY, "first_fill_date").agg(
        _count_covered_days("first_fill_date", 0, YEAR_DAYS - 1).alias("covered_days"),
        F.max(when(in_first_run, col("last_day"))).alias("therapy_end_date"),
        F.sum(when(in_first_run, col("fills"))).alias("run_fills"),
    )
    return therapies.withColumn(
        "discontinued", datediff(data_end, "therapy_end_date") >= gap_days
    )


def build_therapy_lines(basket_claims: DataFrame, gap_days: int = 60) -> DataFrame:
    """Build each patient's lines of therapy: maximal periods on the same set of products, with their change type.

    A product is active on the days covered by its fills, as in `compute_persistence`, and across gaps shorter than
    `gap_days`. The change type is `first`, `restart` (after any day off therapy), `add_on`, `drop` or `switch`.
    """
    fills = basket_claims.filter(FILL.qualifier).groupBy(
        *JOURNEY_KEY, col("svc_dt").alias("first_day")
    )
    fills = _resolve_overlaps(
        fills.agg(F.max(_last_covered_day()).alias("last_day")).repartition(PATIENT),
        JOURNEY_KEY,
    )
    gap_count = count_if(datediff("first_day", "covered_until") > gap_days)
    fills = fills.withColumn(
        "run", gap_count.over(Window.partitionBy(*JOURNEY_KEY).orderBy("first_day"))
    )
    runs = fills.groupBy(*JOURNEY_KEY, "run").agg(
        F.min("first_day").alias("on"), date_add(F.max("last_day"), 1).alias("off")
    )
    histories = runs.groupBy(PATIENT).agg(
        collect_list(struct(PRODUCT, "on", "off")).alias("runs")
    )

    # The regimen changes exactly at run boundaries: a run's first day, or the day after its last.
    day = col("start_date")
    products = col("products")
    window = Window.partitionBy(PATIENT).orderBy("start_date")
    transitions = histories.withColumn(
        "start_date", explode(array_union("runs.on", "runs.off"))
    )
    active_runs = F.filter("runs", lambda run: (run["on"] <= day) & (day < run["off"]))
    transitions = transitions.select(
        PATIENT, day, sort_array(active_runs[PRODUCT]).alias("products")
    )
    previous_products = lag(products).over(window)
    change_type = (
        when(previous_products.isNull(), "first")
        .when(size(previous_products) == 0, "restart")
        .when(size(array_except(previous_products, products)) == 0, "add_on")
        .when(size(array_except(products, previous_products)) == 0, "drop")
        .otherwise("switch")
    )
    lines = transitions.withColumns(
        {"end_date": date_sub(lead(day).over(window), 1), "change_nm": change_type}
    )
    line_cols = [
        row_number().over(window).alias("line_no"),
        array_join(products, "+").alias("regimen"),
    ]
    return lines.filter(size(products) > 0).select(
        PATIENT, *line_cols, day, "end_date", "change_nm"
    )


def build_attempt_episodes(
    basket_claims: DataFrame, episode_days: int = 30
) -> DataFrame:
    """Sessionize claims through the first fill date into episodes lasting `episode_days` from their first claim.

    Each episode's start depends on the previous episode's start, which a window function cannot express. Instead,
    fold over the journey's sorted claim dates: each date either extends the latest episode or starts a new one.
    """
    paid_stage = len(EPISODE_OUTCOMES)
    daily_claims = (
        deduplicate_claims(basket_claims, PRODUCT)
        .groupBy(*JOURNEY_KEY, "svc_dt")
        .agg(
            count("*").alias("claims"),
            F.max(status_rank(col("claim_typ"))).alias("stage"),
        )
    )
    day_struct = struct(
        col("svc_dt").alias("start_date"),
        col("svc_dt").alias("last_date"),
        "claims",
        "stage",
    )
    histories = daily_claims.repartition(*JOURNEY_KEY).groupBy(*JOURNEY_KEY)
    histories = histories.agg(sort_array(collect_list(day_struct)).alias("days"))

    def merge_day(episodes: Column, day: Column) -> Column:
        latest = element_at(episodes, -1)
        extended_episode = struct(
            latest["start_date"].alias("start_date"),
            day["last_date"].alias("last_date"),
            (latest["claims"] + day["claims"]).alias("claims"),
            greatest(latest["stage"], day["stage"]).alias("stage"),
        )
        return (
            when(latest["stage"] == paid_stage, episodes)
            .when(
                datediff(day["start_date"], latest["start_date"]) > episode_days,
                array_append(episodes, day),
            )
            .otherwise(
                array_append(F.slice(episodes, 1, size(episodes) - 1), extended_episode)
            )
        )

    initial = F.slice("days", 1, 1).cast(
        "array<struct<start_date:date,last_date:date,claims:bigint,stage:int>>"
    )
    episode_array = aggregate(F.slice("days", 2, size("days")), initial, merge_day)
    return histories.select(
        *JOURNEY_KEY, posexplode(episode_array).alias("position", "episode")
    ).select(
        *JOURNEY_KEY,
        (col("position") + 1).alias("episode_no"),
        "episode.start_date",
        "episode.last_date",
        "episode.claims",
        element_at(lit(list(EPISODE_OUTCOMES)), col("episode.stage")).alias("outcome"),
    )
