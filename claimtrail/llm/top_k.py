"""Exact top-k inner-product search over vectors bucketed by L2 norm.

Vectors with norms within 10% of each other form a *band*, and each band is hash-partitioned by id into *parts* of
bounded size. The first pass searches the highest-norm parts for every query, which gives each query a lower bound
(`floor`): its k-th best score so far. The second pass searches only the parts whose norms are large enough to reach
that bound. A task processes one tile (one part and one block of queries) at a time, bucket by bucket (see
`length_bucket`), so neither the full set of vectors nor the full set of queries has to fit in memory.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    row_number,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from claimtrail.llm.batches import map_groups
from claimtrail.llm.frames import index_array
from claimtrail.llm.length_bucket import (
    SCORE_TOLERANCE,
    build_length_buckets,
    search_buckets,
)
from claimtrail.llm.vectors import (
    as_matrix,
    is_finite,
    deduplicate_vectors,
    padded_width,
)
from claimtrail.session import checkpointed, get_shuffle_partitions

# At this ratio the range of a double spans about 15,000 bands, which bounds the size of the band table.
_BAND_RATIO = 1.1
_TINY, _HUGE = 1e-300, 1e300


def _with_norms(vectors: DataFrame) -> DataFrame:
    valid_vectors = deduplicate_vectors(
        vectors, is_finite("embedding"), "embedding"
    ).filter("embedding IS NOT NULL")
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    band = ceil(log(_BAND_RATIO, least(greatest("length", lit(_TINY)), lit(_HUGE))))
    with_norms = valid_vectors.withColumns(
        {"length": norm, "width": padded_width("embedding")}
    )
    return checkpointed(with_norms.withColumn("band", band), "lengths")


def _tile_shape(
    queries: DataFrame, vectors: DataFrame, bucket_vectors: int, tile_values: int
) -> tuple[dict, Column]:
    """Return the number of query blocks per `width`, and the vectors per part as an expression over `width`.

    Each query is shuffled once per part, and each vector once per block. Parts and blocks are therefore as large as
    `tile_values` allows, unless that would leave tasks idle.
    """
    sizes = (
        queries.selectExpr("true AS asks", "width")
        .union(vectors.selectExpr("false", "width"))
        .groupBy("width")
    )
    max_rows = greatest(floor(tile_values / col("width")), lit(1))
    # Widths are powers of two, so there are fewer than 32 distinct values.
    sizes = sizes.agg(ceil(count_if("asks") / max_rows), count_if(~col("asks"))).take(
        32
    )
    blocks = {width: count for width, count, _ in sizes if count} or {1: 1}
    rows_per_task = (
        sum(num_vectors for *_, num_vectors in sizes)
        * max(blocks.values())
        // get_shuffle_partitions(vectors.sparkSession)
    )
    return blocks, least(max_rows, lit(max(rows_per_task, bucket_vectors)))


def _search_tile(
    tile: pa.RecordBatch,
    k: int,
    bucket_vectors: int,
    coordinates_from: float,
    integral: bool,
) -> list:
    width = max(pc.max(pc.list_value_length(tile["embedding"])).as_py(), 1)
    ids, norms, lower_bounds = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("vec_id", "length", "floor")
    )
    is_query = ~np.isnan(lower_bounds)
    # Doubles represent integer products exactly up to 2**53; beyond that, fall back to the slower long double.
    use_longdouble = (
        integral
        and norms[is_query].max(initial=0) * norms[~is_query].max(initial=0) >= 2**52
    )
    matrix = as_matrix(
        tile["embedding"], width, np.longdouble if use_longdouble else np.float64
    )
    if is_query.all():
        return [ids[:0]]
    buckets = build_length_buckets(ids[~is_query], matrix[~is_query], bucket_vectors)
    *pairs, scores = search_buckets(
        buckets,
        ids[is_query],
        matrix[is_query],
        lower_bounds[is_query],
        k,
        coordinates_from,
    )
    return [
        *pairs,
        scores.clip(-(2**63), 2**63 - 1).astype(np.int64) if integral else scores,
    ]


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    bucket_vectors: int = 4096,
    tile_values: int = 2**22,
    coordinates_from: float = 0.9,
) -> DataFrame:
    """Return the `k` vectors with the highest inner product for each query. Both inputs need `vec_id` and `embedding`.

    The output has `query_id`, a 1-based `rank`, `vec_id` and `score`. If both inputs have integer components, the score
    is an exact long, clamped on overflow; otherwise it is a double. The last three arguments only affect performance:
    a task holds at most about `tile_values` components from each input, and coordinate pruning is used once the local
    threshold reaches `coordinates_from`.

    - Self-matches by id are excluded. Ties go to the smaller id. With fewer than `k` candidates, all are returned.
    - Null vectors and vectors with a null or non-finite component are dropped. Zero and empty vectors score 0,
      and shorter vectors are zero-padded. Very high-dimensional vectors are processed in separate tiles.
    - Rows with a null `vec_id` are dropped. Ids are deduplicated by keeping the valid vector that sorts first.
    - Other columns are ignored regardless of their names. If either input is empty, the result is empty.
    """
    if min(k, bucket_vectors, tile_values) < 1 or coordinates_from <= 0:
        raise ValueError(
            "k, the sizes and the threshold for coordinate pruning must be positive"
        )
    vectors, queries = _with_norms(vectors), _with_norms(queries).drop("band")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    blocks, part_size = _tile_shape(queries, vectors, bucket_vectors, tile_values)
    kernel = partial(
        _search_tile,
        k=k,
        bucket_vectors=bucket_vectors,
        coordinates_from=coordinates_from,
        integral=integral,
    )

    offset = F.sum("count").over(Window.orderBy(desc("band"), "width")) - col("count")
    bands = vectors.groupBy("band", "width").count()
    bands = bands.select(
        "band",
        "width",
        ceil(col("count") / part_size).alias("parts"),
        offset.alias("longer"),
    )
    bands = checkpointed(bands, "bands")
    blocks = create_map(
        *[lit(number).cast("long") for entry in blocks.items() for number in entry]
    )
    tile_columns = pmod(xxhash64("vec_id"), "parts").alias("part"), explode(
        blocks
    ).alias("query_width", "blocks")
    buckets = vectors.join(broadcast(bands), ["band", "width"]).select(
        "*", *tile_columns
    )
    buckets = buckets.withColumns(
        {
            "block": explode(index_array(col("blocks"))),
            "floor": lit(None).cast("double"),
        }
    )
    queries = queries.withColumnRenamed("width", "query_width").withColumn(
        "blocks", blocks[col("query_width")]
    )
    all_bands = bands.agg(collect_list(struct(*bands.columns))).scalar()

    def search(query_df: DataFrame, part_filter: Column) -> DataFrame:
        def is_candidate(band: Column) -> Column:
            return F.pow(lit(_BAND_RATIO), band["band"]) * col("length") * (
                1 + SCORE_TOLERANCE
            ) >= col("floor")

        probes = query_df.withColumn("bands", all_bands).select(
            *query_df.columns, inline(F.filter("bands", is_candidate))
        )
        probes = probes.withColumn("part", explode(index_array(col("parts"))))
        probes = probes.withColumn("block", pmod(xxhash64("vec_id"), "blocks"))
        # Components beyond the other side's width would be multiplied by zero, so drop them before the shuffle.
        truncated = F.slice(
            "embedding", 1, least("width", "query_width").cast("int")
        ).alias("embedding")
        tile_key = ["band", "width", "part", "query_width", "block"]
        tiles = (
            buckets.unionByName(probes)
            .filter(part_filter)
            .select(*tile_key, "vec_id", truncated, "length", "floor")
        )
        return map_groups(
            tiles,
            tile_key,
            kernel,
            f"query_id long, vec_id long, score {'long' if integral else 'double'}",
        )

    in_first_pass = (col("longer") < bucket_vectors) & (col("part") == 0)
    initial_hits = checkpointed(
        _select_top_k(
            search(queries.withColumn("floor", lit(-math.inf)), in_first_pass), k
        ),
        "first-hits",
    )
    lower_bounds = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "double(score) AS floor"
    )
    remaining_hits = search(
        queries.join(lower_bounds, "vec_id", "left").fillna(-math.inf, ["floor"]),
        ~in_first_pass,
    )
    return _select_top_k(initial_hits.drop("rank").union(remaining_hits), k)
