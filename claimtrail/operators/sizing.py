"""Scale shuffle partition counts with input size to keep per-task memory bounded."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from claimtrail.operators.joins import (
    MEMORY_EXPANSION_FACTOR,
    UNKNOWN_SIZE,
    get_scan_sizes,
)
from claimtrail.session import clone_session, bind_to_session, get_shuffle_partitions

MAX_TASK_BYTES_KEY = "spark.claimtrail.maxTaskBytes"
DEFAULT_TASK_BYTES = 128 * 2**20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# A key with more rows than the threshold justifies an extra shuffle. Hot keys are detected by sampling.
_HOT_KEY_ROW_THRESHOLD = 1_000_000
_SAMPLE_FRACTION = 0.001


def _get_compressed_task_bytes(spark: SparkSession) -> int:
    return math.ceil(
        int(spark.conf.get(MAX_TASK_BYTES_KEY, str(DEFAULT_TASK_BYTES)))
        / MEMORY_EXPANSION_FACTOR
    )


def _get_min_task_count(spark: SparkSession) -> int:
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate the tasks needed to hold the largest of `dfs` at about `MAX_TASK_BYTES_KEY` each and keep cores busy.

    Uses input file sizes and triggers no Spark job. A source of unknown size counts as the full shuffle partition count.
    """
    spark = dfs[0].sparkSession
    task_bytes = _get_compressed_task_bytes(spark)

    def estimate_required_tasks(df: DataFrame) -> float:
        sizes = get_scan_sizes(df)
        return sum(
            size / task_bytes if size < UNKNOWN_SIZE else get_shuffle_partitions(spark)
            for size in sizes
        )

    return max(
        _get_min_task_count(spark), math.ceil(max(map(estimate_required_tasks, dfs)))
    )


def _has_hot_key(df: DataFrame, key_cols: Sequence[str]) -> bool:
    sample_counts = (
        df.select(*key_cols).sample(_SAMPLE_FRACTION, seed=0).groupBy(*key_cols).count()
    )
    return not sample_counts.filter(
        col("count") > _HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION
    ).isEmpty()


def deduplicate_wide_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute `df.distinct()` in `estimate_task_count` partitions, for wide rows that are nearly unique on `key_cols`.

    A plain `distinct` pre-aggregates a whole input split in a hash table and still shuffles nearly all of it, so this
    shuffles first. If a row has too many duplicates for one task, each split is deduplicated separately
    beforehand. That choice affects only performance, not the result.
    """
    num_partitions = estimate_task_count(df)
    if _has_hot_key(df, key_cols):
        salted_df = df.withColumn("_split", spark_partition_id()).repartition(
            num_partitions, *key_cols, "_split"
        )
        df = salted_df.distinct().drop("_split")
    return df.repartition(num_partitions, *key_cols).distinct()


def with_sized_shuffles(df: DataFrame) -> DataFrame:
    """Return `df` configured so that each shuffle starts with at least `estimate_task_count` partitions.

    AQE still splits skewed partitions and coalesces small ones, but only up to the `MAX_TASK_BYTES_KEY` limit.
    Unless the input is small, the result is bound to a cloned session, so put it on the left side of a join or union.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(df)
    if num_tasks == _get_min_task_count(spark):
        return df
    num_partitions = max(
        num_tasks,
        int(
            spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
            or get_shuffle_partitions(spark)
        ),
    )
    settings = {
        _INITIAL_PARTITIONS_KEY: str(num_partitions),
        _ADVISORY_PARTITION_BYTES_KEY: str(_get_compressed_task_bytes(spark)),
    }
    return bind_to_session(clone_session(spark, settings), df)
