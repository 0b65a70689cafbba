"""Utilities for Spark sessions and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session. On a cluster, pass the library the session configured by spark-submit."""
    defaults = {
        SHUFFLE_PARTITIONS_KEY: "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # On small data, capturing Python call sites and recompiling generated code dominate the run time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # For batch jobs, GC throughput matters more than pause times.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("claimtrail")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="claimtrail-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that the user has not already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with `settings` as overrides. They also apply to its lazy plans and do not affect other jobs."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - session.conf.getAll.items():
        # A builder can leave application-level configs in a running session. These cannot be set on the clone.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def bind_to_session(session: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind `rows` to `session` for planning and execution. A union uses the session of its left operand."""
    empty_df = session.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in rows.schema]
    )
    return empty_df.filter("false").union(rows)


def checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Materialize `rows` as Parquet at a new `path` and read the result back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics. The
    upstream shuffle files cannot be reused, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    with default_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint `rows` to a unique path under the checkpoint directory."""
    return checkpoint_to_parquet(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in memory or on disk within the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for buckets, ranges and state stores, which AQE cannot adjust later.

    Uses the session's shuffle partition setting. If it is unset, a local session uses its core count instead of 200.
    """
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, at_once: int = 5
) -> list:
    """Run `action(item)` for each item in a thread pool, so that straggler tasks do not leave executors idle.

    The Spark jobs inherit the caller's job group and tags. If one fails, items that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
