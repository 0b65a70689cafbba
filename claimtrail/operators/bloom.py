"""Selective joins between a large table and a set of keys that is too large to broadcast.

A shuffle join would move every row only to discard most of them. A Bloom filter takes ten bits per key, a hundredth
of the size of a broadcast, and drops nearly all non-matching rows during the scan. Spark builds and applies the
filter itself, but by default only for a small, filtered creation side and with a fixed number of bits. The join
therefore runs in a separate session whose settings are sized for these keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, struct

from claimtrail.operators.joins import (
    UNKNOWN_SIZE,
    fits_broadcast,
    lookup_join,
    get_scan_sizes,
)
from claimtrail.session import checkpointed, clone_session, bind_to_session

MAX_FILTER_BYTES_KEY = "spark.claimtrail.maxFilterBytes"
DEFAULT_FILTER_BYTES = 64 * 2**20

# Bits per key, giving false positive rates of about 1% and 15% respectively.
_AMPLE_BITS, _LEAST_BITS = 10, 4
_MIN_FILTER_BITS = 64
# Scanning a table more times than this costs more than shuffling it once.
_MAX_SLICES = 4
_KEY = "_key"


def _build_bloom_filter_settings(
    df: DataFrame, num_keys: int, num_bits: int
) -> dict[str, str]:
    # Only the largest source is worth filtering. To build a filter for any other, Spark might rescan the largest.
    max_scan_bytes = max(
        (size for size in get_scan_sizes(df) if size < UNKNOWN_SIZE), default=0
    )
    settings = {
        "enabled": "true",
        "applicationSideScanSizeThreshold": max_scan_bytes,
        "creationSideThreshold": UNKNOWN_SIZE,
        **dict.fromkeys(["expectedNumItems", "maxNumItems"], num_keys),
        **dict.fromkeys(["numBits", "maxNumBits"], num_bits),
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value)
        for name, value in settings.items()
    }


def bloom_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an `inner` or `left_semi` join, shuffling only the rows of `df` that pass a Bloom filter on `keys`.

    The filter covers the composite key `on`, and its size is capped by the `MAX_FILTER_BYTES_KEY` setting. Keys that
    exceed its capacity are hash-partitioned into up to four slices, each with its own filter and its own scan of `df`.
    Beyond that, this falls back to a salted join. The result always matches a plain join, and adaptive query execution
    (AQE) splits skewed keys.

    Spark builds a filter only from a scan, so `keys` must be materialized for an inner join. The result is bound to
    its own session. Put it on the left of a later join or union; on the right it is correct, but the filter is skipped.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError(f"a {how} join needs the rows that a filter would drop")
    if how == "left_semi":
        keys = checkpointed(keys.select(*on).distinct(), "keys")
    spark = df.sparkSession
    num_keys = max(keys.count(), 1)
    max_bits = max(
        8 * int(spark.conf.get(MAX_FILTER_BYTES_KEY, str(DEFAULT_FILTER_BYTES))),
        _MIN_FILTER_BITS,
    )
    num_slices = math.ceil(num_keys * _LEAST_BITS / max_bits)
    # Equal values have equal hashes only if their types match and, for strings, the collation is binary.
    df_types, key_types = (
        [dtype for _, dtype in table.select(*on).dtypes] for table in (df, keys)
    )
    if (
        num_slices > _MAX_SLICES
        or df_types != key_types
        or any("collate" in dtype for dtype in df_types)
    ):
        return lookup_join(df, keys, on, how)

    # Pack the key into a struct. Otherwise Spark builds one filter per column, which can be far less selective.
    packed = [
        table.dropna(subset=list(on)).withColumn(_KEY, struct(*on)).drop(*on)
        for table in (df, keys)
    ]

    def join_slice(slice_id: int) -> DataFrame:
        left, right = (
            table.filter(pmod(F.hash(lit(num_slices), _KEY), num_slices) == slice_id)
            for table in packed
        )
        return (
            left.join(right.hint("merge"), _KEY, how)
            .select(f"{_KEY}.*", "*")
            .drop(_KEY)
        )

    keys_per_slice = math.ceil(num_keys / num_slices)
    settings = _build_bloom_filter_settings(
        df, keys_per_slice, min(keys_per_slice * _AMPLE_BITS, max_bits)
    ) | {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    return bind_to_session(
        clone_session(spark, settings),
        reduce(DataFrame.union, map(join_slice, range(num_slices))),
    )


def selective_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `keys` when few rows match, using a broadcast if `keys` fits and `bloom_join` otherwise."""
    return (
        df.join(broadcast(keys), list(on), how)
        if fits_broadcast(keys)
        else bloom_join(df, keys, on, how)
    )
