"""Track duplicate input rows as counts and expand them only in the final output.

In a build that keeps duplicates, a claim that appears three times and is selected for every milestone produces
27 journey rows. Joining the duplicates would run that fan-out in one task; a count per claim is cheap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from claimtrail.session import get_shuffle_partitions
from claimtrail.study import PATIENT

_ROWS_PER_CHUNK = 10_000


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def detail_multiplicity(prefix: str = "") -> Column:
    """Return an enriched claim's detail row count: `copies` times its grade and pharmacy match counts."""
    match_counts = [
        coalesce(prefix + count_col, lit(1))
        for count_col in ("grade_rows", "pharmacy_rows")
    ]
    return math.prod(match_counts, start=col(prefix + "copies"))


def repeat_rows(
    df: DataFrame, repeat_count: Column, rows_per_piece: int = _ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each patient row `repeat_count` (at least 1) times, splitting large counts into chunks across tasks."""
    one = lit(1).cast("long")
    chunk_size = lit(rows_per_piece).cast("long")
    chunks = df.select(
        "*",
        posexplode(sequence(repeat_count.cast("long"), one, -chunk_size)).alias(
            "_piece", "_left"
        ),
    )
    repartitioned_df = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), PATIENT, "_piece"
    )
    return repartitioned_df.select(
        *df.columns, explode(sequence(one, least("_left", chunk_size))).alias("_copy")
    ).drop("_copy")
