"""Lookup joins that guard against oversized lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_entries,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from claimtrail.session import get_shuffle_partitions

MAX_BROADCAST_BYTES_KEY = "spark.claimtrail.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# Assumed ratio of a table's in-memory size to its compressed size on disk.
MEMORY_EXPANSION_FACTOR = 16
# Spark reports at least this size for a source whose size it does not know.
UNKNOWN_SIZE = 2**62
_BYTES_PER_VALUE = 16
_MIN_SALTS, _MAX_SALTS = 8, 1024


def get_scan_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each source that `df` reads, ignoring column pruning and filters."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())]


def _get_total_scan_bytes(df: DataFrame) -> int:
    return sum(get_scan_sizes(df))


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes, including any nested values."""
    size = lit(_BYTES_PER_VALUE).cast("long")
    if isinstance(dtype, (StringType, BinaryType)):
        return size + zeroifnull(octet_length(value))
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            size,
        )
    if isinstance(dtype, ArrayType):
        array_bytes = aggregate(
            value,
            size,
            lambda acc, item: acc + _estimate_value_bytes(item, dtype.elementType),
        )
        return coalesce(array_bytes, size)
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    return size


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df`. Scans the data unless plan statistics are well below the broadcast limit."""
    plan_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conservative_estimate = (
        max(plan_bytes, _get_total_scan_bytes(df)) * MEMORY_EXPANSION_FACTOR
    )
    if conservative_estimate <= _get_broadcast_limit(df):
        return conservative_estimate
    packed = df.select(struct("*").alias("row"))
    return (
        packed.agg(F.sum(_estimate_value_bytes(col("row"), df.schema))).first()[0] or 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit."""
    return estimate_memory_bytes(df) <= _get_broadcast_limit(df)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    num_salts: int = _MIN_SALTS,
) -> DataFrame:
    """Perform a shuffle join that replicates `lookup` for every salt and assigns one salt to each partition of `df`.

    This spreads a hot key in `df` across many tasks, even if its rows are identical. No other operator shares
    the salted partitioning, so adaptive query execution (AQE) can split it further. The salt does not depend on
    row order, so a retried task sends each row to the same shuffle partition.
    """
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    # Force a sort-merge join so that a low size estimate cannot trigger an unchecked broadcast.
    return salted_df.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup` with an `inner`, `left`, `left_semi` or `left_anti` join.

    A lookup within the broadcast limit is broadcast to avoid shuffling `df`. A larger one uses a salted join, with
    the salt count chosen to keep the replicated lookup smaller than `df` where possible. The size check may evaluate
    `lookup`, so pass a materialized table or something cheap to derive from one.
    """
    lookup_bytes = estimate_memory_bytes(lookup)
    if lookup_bytes <= _get_broadcast_limit(lookup):
        return df.join(broadcast(lookup), list(on), how)
    size_ratio = (
        0 if df.isStreaming else _get_total_scan_bytes(df) // max(lookup_bytes, 1)
    )
    num_salts = max(
        _MIN_SALTS,
        min(size_ratio, get_shuffle_partitions(lookup.sparkSession), _MAX_SALTS),
    )
    return salted_join(df, lookup, on, how, num_salts)


def unsalted_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, but without salting. Use when `df` has only a few rows per join key."""
    return df.join(
        broadcast(lookup) if fits_broadcast(lookup) else lookup.hint("merge"),
        list(on),
        how,
    )
