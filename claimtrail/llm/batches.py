"""Helpers for running NumPy kernels over Arrow batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimtrail.llm.ragged import group_starts

Batches = Iterable[pa.RecordBatch]
Kernel = Callable[[Batches], Iterable[Sequence]]

# Kernels use tens of bytes of memory per byte of text, and are fastest when that working set fits in the CPU cache.
SLICE_BYTES = 2**20
SLICE_ROWS = 2**12
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_workers(spark: SparkSession) -> None:
    """Set a small default Arrow batch size, and extend the workers' PYTHONPATH to support an uninstalled checkout."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    worker_env = spark.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[2])
    paths = [
        *filter(None, worker_env.get("PYTHONPATH", "").split(os.pathsep)),
        repo_root,
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def map_batches(rows: DataFrame, kernel: Kernel, schema: str | StructType) -> DataFrame:
    """Apply `kernel` to the Arrow batches of each partition. It must yield lists of columns in `schema` order."""
    _configure_workers(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(run_kernel, schema)


def map_frames(
    rows: DataFrame, kernel: Callable[[Iterator], Iterator], schema: StructType
) -> DataFrame:
    """Apply `kernel` to the pandas DataFrames of each partition."""
    _configure_workers(rows.sparkSession)
    return rows.mapInPandas(kernel, schema)


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `kernel` as an Arrow UDF. Only its input columns are sent to Python; the rest stay in the JVM."""
    _configure_workers(spark)
    return arrow_udf(kernel, return_type)


def slice_text_batches(
    batches: Batches, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most `SLICE_ROWS` rows and about `SLICE_BYTES` of text."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + SLICE_BYTES // SLICE_ROWS
        )
        slice_starts = group_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        for start, end in pairwise([*slice_starts, len(sizes)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the non-null `keys`, splitting at the first group boundary after `min_rows` rows."""
    buffer, buffered_rows, last_key = [], 0, None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        boundaries = group_starts(*key_columns)
        if last_key == [column[0] for column in key_columns]:
            boundaries = boundaries[1:]
        start = 0
        while (
            index := np.searchsorted(boundaries, start + min_rows - buffered_rows)
        ) < len(boundaries):
            end = int(boundaries[index])
            yield pa.concat_batches([*buffer, batch.slice(start, end - start)])
            buffer, buffered_rows, start = [], 0, end
        buffer.append(batch.slice(start))
        buffered_rows += batch.num_rows - start
        last_key = [column[-1] for column in key_columns]
    if buffered_rows:
        yield pa.concat_batches(buffer)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    min_rows: int = 1,
) -> DataFrame:
    """Apply `kernel` to each group, batching whole groups to reach `min_rows`. The caller must bound group size."""
    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        sorted_df,
        lambda batches: map(kernel, rebatch_by_group(batches, keys, min_rows)),
        schema,
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets delimiting each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
