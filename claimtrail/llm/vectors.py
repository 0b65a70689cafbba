"""Helpers for validating and deduplicating vector columns and converting them to matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, greatest, length, lit, size, struct, when

from claimtrail.llm.batches import Batches

_VALUES_PER_SLICE = 2**18


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def padded_width(vector: Column | str, min_width: int = 1) -> Column:
    """Round the vector's size up to a power of two of at least `min_width`. Work is sized separately per width."""
    return F.pow(
        lit(2), length(F.bin(2 * greatest(size(vector), lit(min_width)) - 1)) - 1
    ).cast("long")


def deduplicate_vectors(
    vectors: DataFrame, is_valid: Column, *columns: str
) -> DataFrame:
    """Return one row per non-null `vec_id`: the `columns` of the valid row that sorts first, or nulls if none is valid."""
    min_row = F.min(when(is_valid, struct(*columns))).alias("row")
    deduplicated = (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(min_row)
    )
    return deduplicated.select(
        "vec_id", *[col("row")[name].alias(name) for name in columns]
    )


def as_matrix(vectors: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width`."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def iter_normalized_slices(
    batches: Batches, width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded-size batch slices, each with its L2-normalized `embedding` matrix."""
    step = max(_VALUES_PER_SLICE // width, 1)
    for rows in (
        batch.slice(offset, step)
        for batch in batches
        for offset in range(0, batch.num_rows, step)
    ):
        yield rows, l2_normalize(as_matrix(rows["embedding"], width))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
