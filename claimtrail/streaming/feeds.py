"""Read append-only tables in place as streaming sources.

Spark's checkpoint tracks processed files, so a restarted job reads only new ones. Files must arrive atomically and
under new names. Each micro-batch reads at least one file, and as many as fit within the `MAX_BATCH_BYTES_KEY`
setting, so the same batch size limit applies to large backlogs and to small files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from claimtrail.session import get_shuffle_partitions
from claimtrail.sources.files import HadoopPath
from claimtrail.sources.inputs import Source, is_path, read_source
from claimtrail.sources.schemas import conform_to_schema

MAX_BATCH_BYTES_KEY = "spark.claimtrail.maxBatchBytes"
# Default input bytes per shuffle partition in each micro-batch.
_BYTES_PER_PARTITION = 32 * 2**20


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest, which could skip late copies from an archive.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    default_max_bytes = _BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    return reader.option(
        "maxBytesPerTrigger",
        spark.conf.get(MAX_BATCH_BYTES_KEY, str(default_max_bytes)),
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from the directory `path` using `schema`."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def _to_glob_pattern(file_path: str) -> str:
    """Return a glob matching only `file_path`. File streams accept a directory or a glob, but not a single file."""
    parent_dir, _, file_name = re.sub(r"[][{}*?,\\]", r"\\\g<0>", file_path).rpartition(
        "/"
    )
    return f"{parent_dir}/{{{file_name}}}"


def read_source_stream(
    spark: SparkSession, source: Source, schema: StructType
) -> DataFrame:
    """Stream a Parquet path, catalog table or streaming DataFrame, conformed to `schema`. No data is copied.

    Views and batch DataFrames raise `ValueError` because they cannot be read incrementally.
    """
    source_label = "the followed table"
    if isinstance(source, DataFrame) and source.isStreaming:
        return conform_to_schema(source, schema, source_label)
    is_view_or_batch = isinstance(source, DataFrame) or (
        not is_path(source)
        and spark.catalog.getTable(source).tableType in ("VIEW", "TEMPORARY")
    )
    if is_view_or_batch:
        raise ValueError(
            "a view or batch DataFrame cannot be followed; give a path, a stored table or a stream"
        )

    static_df = read_source(spark, source)
    reader = _create_stream_reader(spark)
    if not is_path(source):
        return conform_to_schema(reader.table(source), schema, source_label)
    location = HadoopPath(spark, source)
    path = _to_glob_pattern(location.uri()) if location.is_file() else source
    return conform_to_schema(
        reader.schema(static_df.schema).parquet(path), schema, source_label
    )
