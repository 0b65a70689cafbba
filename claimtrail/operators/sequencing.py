"""Skew-tolerant `row_number` and `lead` for groups of any size.

A window partitioned by patient would sort all claims of a placeholder patient id in one task. Instead, rows are
first range-partitioned evenly on the full sort key, so a large group spans many partitions. Windows run within each
partition, and the state carried across partition boundaries fits in a table with at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from claimtrail.session import checkpointed, get_shuffle_partitions

_SLICE = "_slice"


def _assign_range_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add range partition ids. Boundaries are sampled, so the result is checkpointed to keep them stable across reads."""
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_cols
    )
    return checkpointed(
        partitioned_df.withColumn(_SLICE, spark_partition_id()), "slices"
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1. `group_cols` and `order_cols` must be non-null and form a unique key.

    Each output partition is one sorted range, so the result can be written as an ordered table.
    """
    partitioned_df = _assign_range_partitions(df, [*group_cols, *order_cols])
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_counts = partitioned_df.groupBy(_SLICE, *group_cols).count()
    # Only a partition's first group can start in an earlier partition, which bounds the broadcast size.
    offsets = group_counts.select(
        _SLICE, *group_cols, F.sum("count").over(preceding_window).alias("_before")
    ).dropna()
    local_row_number = row_number().over(
        Window.partitionBy(_SLICE, *group_cols).orderBy(*order_cols)
    )
    return (
        partitioned_df.repartitionById(
            get_shuffle_partitions(df.sparkSession), col(_SLICE)
        )
        .join(broadcast(offsets), [_SLICE, *group_cols], "left")
        .withColumn(output_col, coalesce("_before", lit(0)) + local_row_number)
        .sortWithinPartitions(_SLICE, *group_cols, *order_cols)
        .select(*df.columns, output_col)
    )


def with_next_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the non-null `value_col` of the group's next row as `output_col`, or null for a group's last row."""
    partitioned_df = _assign_range_partitions(df, [*group_cols, *order_cols])
    first_rows = partitioned_df.groupBy(_SLICE).agg(
        F.min(struct(*dict.fromkeys([*group_cols, *order_cols, value_col]))).alias(
            "row"
        )
    )
    # There is one row per partition, which bounds the size of both this window and the broadcast.
    next_first_rows = first_rows.select(
        _SLICE, lead("row").over(Window.orderBy(_SLICE)).alias("row")
    )
    boundary_values = next_first_rows.select(
        _SLICE,
        *[f"row.{key}" for key in group_cols],
        col(f"row.{value_col}").alias("_next"),
    )
    local_lead = lead(value_col).over(
        Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)
    )
    joined_df = partitioned_df.join(
        broadcast(boundary_values), [_SLICE, *group_cols], "left"
    )
    return joined_df.select(
        *df.columns, coalesce(local_lead, "_next").alias(output_col)
    )
