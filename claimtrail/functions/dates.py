"""Date expressions over claims and journeys."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    greatest,
    least,
    lit,
    localtimestamp,
    month,
    struct,
    trunc,
    year,
)

from claimtrail.study import MILESTONES, Milestone

# Maps each gap name to its start and end milestones.
GAPS = {
    f"{start.tag}_to_{end.tag}": (start, end)
    for start, end in combinations(MILESTONES, 2)
}


def day_gaps() -> dict[str, Column]:
    """Return the journey's three `days_*` columns. A gap is null unless both its milestones were reached."""
    return {
        f"days_{name}": datediff(end.column("date"), start.column("date"))
        for name, (start, end) in GAPS.items()
    }


def milestone_year(milestone: Milestone) -> Column:
    """Return the calendar year in which a journey reached `milestone`."""
    return year(milestone.column("date"))


def milestone_month(milestone: Milestone) -> Column:
    """Return the first day of the month in which a journey reached `milestone`."""
    return trunc(milestone.column("date"), "month")


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return year(date) * 12 + month(date)


def overlap_days(
    start: Column, end: Column, other_start: Column, other_end: Column
) -> Column:
    """Count the days on which two date ranges overlap. All bounds are inclusive and must be non-null."""
    return greatest(
        lit(0), datediff(least(end, other_end), greatest(start, other_start)) + 1
    )


def service_period(claims_df: DataFrame) -> Column:
    """Return the `first` and `last` service date in `claims_df`, as a struct for use in any other query.

    This is a scalar subquery: Spark scans the date column once and passes the value to every task.
    """
    period = struct(F.min("svc_dt").alias("first"), F.max("svc_dt").alias("last"))
    return claims_df.agg(period).scalar()


def current_local_timestamp() -> Column:
    """Return the current local timestamp without a time zone, as recorded by the tracker."""
    return localtimestamp()
