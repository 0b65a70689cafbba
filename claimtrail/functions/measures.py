"""Flag and ratio expressions shared by the tables and reports."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def yes_no_flag(condition: Column) -> Column:
    """Return `Y` where `condition` is true and `N` where it is false or null."""
    return when(condition, "Y").otherwise("N")


def holds(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def share(measure: str, *partition_cols: str) -> Column:
    """Return each row's fraction of the `measure` total within `partition_cols`; null if the total is zero."""
    return try_divide(measure, F.sum(measure).over(Window.partitionBy(*partition_cols)))
