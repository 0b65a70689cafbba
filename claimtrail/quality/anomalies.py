"""Detect outliers in the tracker's row count history and classify them as transient or persistent.

Each count is compared with the rolling median of the preceding counts, in units of their median absolute deviation
(MAD). Both statistics are robust to a few bad runs, so one anomaly does not mask the next. Steady growth increases
the MAD as fast as the deviation from the median, so it is never flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    forall,
    lag,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from claimtrail.sources import schemas

HIGH = "high"
LOW = "low"
OK = "ok"
UNJUDGED = "unjudged"

_SERIES_KEY = ("step", "table_name")
# Wide enough to hold the difference of any two counts, and its multiples, without overflow.
_EXACT_DECIMAL_TYPE = "decimal(20,0)"


@dataclass(frozen=True)
class Tolerance:
    """Thresholds for flagging a row count as an outlier.

    Attributes:
        history: Number of preceding counts in the baseline. Must be odd, so that medians need no interpolation.
        spreads: An outlier must deviate from the baseline by more than this many MADs.
        percent: It must also deviate by more than this percentage of the baseline, which matters when variance is low.
        confirmations: Number of subsequent counts that must be outliers in the same direction for a persistent change.
    """

    history: int = 9
    spreads: int = 6
    percent: int = 10
    confirmations: int = 2

    def __post_init__(self) -> None:
        if self.history < 3 or self.history % 2 == 0:
            raise ValueError(
                "the history must be an odd number of counts, and at least 3"
            )
        if min(self.spreads, self.percent) < 0 or self.confirmations < 1:
            raise ValueError(
                "the range cannot be negative, and a change needs a confirmation"
            )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*_SERIES_KEY).orderBy("completed_time", "row_count")


def detect_count_anomalies(
    tracker_df: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return each distinct tracker row with the `baseline` and `spread` (MAD) for its step and table, and a `verdict`.

    The verdict is `high`, `low` or `ok`, or `unjudged` if there is too little history. For an outlier, `is_lasting`
    indicates whether the following counts breach the same threshold; it is null until enough of them are available.
    """

    def median(values: Column | str) -> Column:
        return when(
            size(values) == tolerance.history,
            sort_array(values)[tolerance.history // 2],
        )

    def classify_count(count: Column) -> Column:
        baseline = col("baseline").cast(_EXACT_DECIMAL_TYPE)
        deviation = F.abs(count - baseline)
        exceeds_mad_threshold = (
            deviation > col("spread").cast(_EXACT_DECIMAL_TYPE) * tolerance.spreads
        )
        is_outlier = exceeds_mad_threshold & (
            deviation * 100 > baseline * tolerance.percent
        )
        return when(is_outlier, when(count > baseline, HIGH).otherwise(LOW)).when(
            ~is_outlier, OK
        )

    preceding = collect_list("row_count").over(
        _series_window().rowsBetween(-tolerance.history, -1)
    )
    following = collect_list("row_count").over(
        _series_window().rowsBetween(1, tolerance.confirmations)
    )
    df = (
        tracker_df.select(*schemas.TRACKER.names)
        .distinct()
        .withColumns({"earlier": preceding, "later": following})
    )
    deviations = transform(
        "earlier",
        lambda count: F.abs(count.cast(_EXACT_DECIMAL_TYPE) - col("baseline")),
    )
    df = df.withColumn("baseline", median("earlier")).withColumn(
        "spread", median(deviations).cast("long")
    )
    df = df.withColumn(
        "verdict", coalesce(classify_count(col("row_count")), lit(UNJUDGED))
    )

    can_confirm = col("verdict").isin(HIGH, LOW) & (
        size("later") == tolerance.confirmations
    )
    is_persistent = forall(
        "later", lambda count: classify_count(count) == col("verdict")
    )
    return df.withColumn("is_lasting", when(can_confirm, is_persistent)).drop(
        "earlier", "later"
    )


def group_anomalies_into_incidents(verdicts: DataFrame) -> DataFrame:
    """Return one row per run of consecutive high or consecutive low counts in a series from `detect_count_anomalies`.

    The first count determines the `kind`: `shift` for a change point (a persistent level shift), `fault` for a
    transient anomaly, or `open` if it is too recent to classify. `level` is the run's lower median count, and
    `level_ratio` is its ratio to the pre-incident baseline: about 2 if rows were doubled, and 0 if a table was empty.
    """
    is_outlier = col("verdict").isin(HIGH, LOW)
    is_start = is_outlier & (col("verdict") != lag("verdict").over(_series_window()))
    runs = verdicts.withColumn("opens", is_start).withColumn(
        "incident_no", count_if("opens").over(_series_window())
    )
    kind = (
        when(col("is_lasting"), "shift")
        .when(~col("is_lasting"), "fault")
        .otherwise("open")
    )
    incident_groups = runs.filter(is_outlier).groupBy(
        *_SERIES_KEY, "incident_no", "verdict"
    )
    return incident_groups.agg(
        F.max(when(col("opens"), kind)).alias("kind"),
        F.min("completed_time").alias("first_time"),
        F.max("completed_time").alias("last_time"),
        F.count("*").alias("flagged_counts"),
        F.max(when(col("opens"), col("baseline"))).alias("baseline"),
        sort_array(collect_list("row_count"))[
            ((F.count("*") - 1) / 2).cast("int")
        ].alias("level"),
    ).withColumn("level_ratio", try_divide("level", "baseline"))
