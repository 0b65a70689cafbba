"""Link dense clusters of near-duplicate vectors in linear time.

By the triangle inequality, vectors within half the threshold angle of a centre are all linked to each other. They
form a *core*, whose links are counted without pairwise comparisons. Centres are estimated from samples of the largest
buckets. A poor or missing estimate affects only run time: vectors outside every core are compared as usual.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    mode,
    pmod,
    when,
    xxhash64,
)

from claimtrail.llm.batches import Batches, map_batches, map_groups
from claimtrail.llm.vectors import as_matrix, l2_normalize, iter_normalized_slices
from claimtrail.operators.joins import lookup_join
from claimtrail.session import checkpointed

_MAX_CORES = 1024
_SAMPLED_VECTORS = 128


def _compute_dense_bucket_centres(
    hashed: DataFrame, width: int, crowd: int
) -> pa.Table:
    """Return `group` and median direction (`centre`) for buckets of the first hash table with over `crowd` vectors."""

    def compute_centre(sample: pa.RecordBatch) -> list:
        centre = np.median(l2_normalize(as_matrix(sample["embedding"], width)), axis=0)
        return [
            *sample.select(["count", "home", "group"]).slice(0, 1).columns,
            [centre],
        ]

    bucketed = hashed.withColumn("home", xxhash64("group", col("keys")[0]))
    dense_buckets = bucketed.groupBy("home").count().filter(col("count") > crowd)
    dense_buckets = dense_buckets.orderBy(desc("count"), "home").limit(_MAX_CORES)
    sample = bucketed.join(broadcast(dense_buckets), "home").filter(
        pmod(xxhash64("vec_id"), "count") < _SAMPLED_VECTORS
    )
    centres = map_groups(
        sample,
        ["home"],
        compute_centre,
        "count long, home long, group long, centre array<double>",
    )
    return centres.toArrow().sort_by([("count", "descending"), ("home", "ascending")])


def with_cores(
    hashed: DataFrame, width: int, cosine: float, crowd: int
) -> tuple[DataFrame, bool]:
    """Add the first matching `core` id to materialized, hashed vectors. Also return whether any cores were found."""
    centre_table = _compute_dense_bucket_centres(hashed, width, crowd)
    unassigned = hashed.withColumn("core", lit(None).cast("long"))
    if not centre_table.num_rows:
        return unassigned, False
    centres = l2_normalize(as_matrix(centre_table["centre"].combine_chunks(), width))
    groups = centre_table["group"].to_numpy()
    core_threshold = math.cos(math.acos(cosine) / 2) + 1e-9

    def assign_cores(batches: Batches) -> Iterator[list]:
        for rows, unit_vectors in iter_normalized_slices(batches, width):
            in_core = (unit_vectors @ centres.T >= core_threshold) & (
                rows["group"].to_numpy()[:, None] == groups
            )
            yield [
                *rows.columns,
                pa.array(in_core.argmax(axis=1), mask=~in_core.any(axis=1)),
            ]

    return (
        checkpointed(map_batches(hashed, assign_cores, unassigned.schema), "cores"),
        True,
    )


def core_links(vectors: DataFrame) -> DataFrame:
    """Return each core member's `vec_id`, its intra-core link count as `gained`, and the core's lowest id as `root`."""
    members = vectors.filter("core IS NOT NULL")
    # Safe to broadcast because the number of cores is capped at _MAX_CORES.
    core_stats = members.groupBy("core").agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("root")
    )
    return members.join(broadcast(core_stats), "core").selectExpr(
        "vec_id", "size - copies AS gained", "root"
    )


def exclude_intra_core_pairs(members: DataFrame) -> DataFrame:
    """Split each `bucket` that contains a core in two, to skip comparisons within its largest core.

    In one sub-bucket, vectors outside that core query all members. In the other, core members query only those outside.
    """
    largest_cores = (
        members.filter("core IS NOT NULL")
        .groupBy("bucket")
        .agg(mode("core", True).alias("largest"))
    )
    members = lookup_join(
        members, checkpointed(largest_cores, "bucket-cores"), ["bucket"], "left"
    )
    split_flags = when(isnull("largest"), lit([False])).otherwise(lit([False, True]))
    in_core = coalesce(col("core") == col("largest"), lit(False))
    core_is_query = col("core_asks")
    updates = {
        "bucket": xxhash64("bucket", core_is_query),
        "asks": col("asks") & (in_core == core_is_query),
        "answers": col("answers") & ~(in_core & core_is_query),
    }
    return (
        members.withColumn("core_asks", explode(split_flags))
        .withColumns(updates)
        .drop("largest", "core_asks")
    )
