"""Group the Parquet files in a directory by schema, using only their footers.

A default read infers its schema from one file. It returns nulls for columns that are renamed in other files, and fails
on columns stored in a wider type. Spark can merge all footers in a distributed job, but that only shows *whether* the
schemas match. Files are therefore sorted by modification time, and batches with mixed schemas are bisected until each
has a single schema. Schema changes are rare, and each costs O(log n) small jobs for n files. Alternating schemas are
also handled, at a cost of a few jobs per file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimtrail.session import run_concurrently

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
# Columns returned by Spark's binaryFile source. Any additional column is a partition column.
_LISTING_COLUMNS = ("path", "modificationTime", "length", "content")


def _try_merge_schemas(spark: SparkSession, files: Sequence[str]) -> StructType | None:
    """Return the merged schema of `files`, or None if a column has conflicting types."""
    try:
        return spark.read.parquet(*files, mergeSchema=True).schema
    except (PySparkException, Py4JJavaError) as exc:
        if "CANNOT_MERGE_SCHEMAS" in str(exc):
            return None
        raise


def _columns(schema: StructType) -> frozenset[tuple[str, str]]:
    """Return the schema's (name, type) pairs, ignoring order and case because columns are resolved by name."""
    return frozenset(
        (field.name.lower(), field.dataType.simpleString()) for field in schema
    )


def _group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[StructType, list[str]]]:
    """Return each distinct schema in `files`, paired with the files it can read without losing columns."""

    @cache
    def get_columns(file: str) -> frozenset[tuple[str, str]]:
        return _columns(_try_merge_schemas(spark, [file]))

    def find_common_schema(batch: Sequence[str]) -> StructType | None:
        merged = _try_merge_schemas(spark, batch)
        endpoints = (batch[0], batch[-1]) if len(batch) > 1 else ()
        return (
            merged
            if merged is not None
            and all(get_columns(f) == _columns(merged) for f in endpoints)
            else None
        )

    groups, batches = {}, [files] if files else []
    while batches:
        batch_schemas = zip(
            batches, run_concurrently(spark, find_common_schema, batches)
        )
        batches = []
        for batch, schema in batch_schemas:
            if schema is None:
                batches += batch[: len(batch) // 2], batch[len(batch) // 2 :]
            else:
                groups.setdefault(_columns(schema), (schema, []))[1].extend(batch)
    return list(groups.values())


def read_by_layout(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read the Parquet files at `path` into one DataFrame per schema, including partition columns.

    Each file belongs to exactly one DataFrame, and an empty directory returns an empty list. A file that only lacks
    columns found in the files written before and after it may be grouped with them, with nulls in those columns.
    """
    listing = spark.read.format("binaryFile").load(path)
    partition_schema = listing.drop(*_LISTING_COLUMNS).schema
    # Collects one row per file, which is no more than the driver holds to plan any read of the directory.
    sorted_files = sorted(listing.select("modificationTime", "path").collect())
    groups = _group_files_by_schema(
        spark, [_GLOB_CHARACTER.sub(r"\\\g<0>", file) for _, file in sorted_files]
    )
    if len(groups) == 1:
        return [spark.read.schema(groups[0][0]).parquet(path)]
    options = {"basePath": path} if partition_schema else {}

    def read_group(schema: StructType, files: Sequence[str]) -> DataFrame:
        data_fields = [
            field for field in schema if field.name not in partition_schema.names
        ]
        return (
            spark.read.schema(StructType([*data_fields, *partition_schema]))
            .options(**options)
            .parquet(*files)
        )

    return [read_group(*group) for group in groups]
