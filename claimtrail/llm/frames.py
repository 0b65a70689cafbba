"""DataFrame helpers shared by several operators. All use only built-in Spark operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from claimtrail.operators.joins import lookup_join
from claimtrail.session import checkpointed

# Whitespace that separates words, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def pack_row(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack all columns except `exclude_cols` into a `row` struct to avoid name collisions with temporary columns."""
    included_cols = [name for name in df.columns if name.lower() not in exclude_cols]
    return struct(
        *[col(f"`{name.replace('`', '``')}`") for name in included_cols]
    ).alias("row")


def unpack_row(docs: DataFrame, text: Column) -> list[Column]:
    """Rebuild the columns of `docs` from a new `text` column and the struct created by `pack_row`."""
    return [
        (text if name.lower() == "text" else col("row")[name]).alias(name)
        for name in docs.columns
    ]


def text_variant() -> Column:
    """Return a hash of the text to distinguish rows that share an id but differ in content."""
    return F.hash(coalesce("text", lit(""))).alias("variant")


def div(dividend: Column | str, divisor: Column | int) -> Column:
    """Exact integer division, rounding towards zero."""
    return call_function("div", dividend, lit(divisor))


def index_array(count: Column) -> Column:
    """Return an array of the integers in `[0, count)`. `count` must be positive."""
    return sequence(lit(0), count - 1)


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_col: str,
    chunk_col: str,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry of `values` with its sum over the group's preceding rows. `df` is read twice.

    Each group is ordered by `chunk_col`, which must be non-null, and then by `order_cols`. Running sums are computed
    per chunk, and the group-level window sees only one row of totals per chunk, so groups can be arbitrarily large.
    """
    chunk_totals = df.groupBy(group_col, chunk_col).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    group_window = (
        Window.partitionBy(group_col)
        .orderBy(chunk_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = chunk_totals.select(
        group_col,
        chunk_col,
        *[zeroifnull(F.sum(name).over(group_window)).alias(name) for name in values],
    )
    chunk_window = (
        Window.partitionBy(group_col, chunk_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: col(name) + zeroifnull(F.sum(value).over(chunk_window))
        for name, value in values.items()
    }
    return df.join(chunk_offsets.hint("merge"), [group_col, chunk_col]).withColumns(
        prefix_sums
    )


def in_tiles(members: DataFrame, member_id: str, side: int) -> DataFrame:
    """Partition each `bucket`'s pairwise comparisons into tiles of about `side` by `side` rows to limit skew.

    Within a bucket, every query row (`asks`) must be compared with every candidate row (`answers`). Each such pair
    occurs in exactly one `tile` of the result, where the two flags give the row's roles in that tile. Most buckets
    fit in a single tile. `members` is read twice.
    """
    is_query, is_candidate, grid_rows, grid_cols, tile = map(
        col, ("asks", "answers", "down", "across", "tile")
    )
    grid_shapes = members.groupBy("bucket").agg(
        ceil(count_if(is_query) / side).alias("down"),
        ceil(count_if(is_candidate) / side).alias("across"),
    )
    large_buckets = checkpointed(
        grid_shapes.filter(greatest(grid_rows, grid_cols) > 1), "large-buckets"
    )
    members = (
        lookup_join(members, large_buckets, ["bucket"], "left")
        .fillna(1, ["down", "across"])
        .filter(grid_rows * grid_cols > 0)
    )
    row_idx, col_idx = (
        pmod(xxhash64(member_id), count) for count in (grid_rows, grid_cols)
    )
    row_tiles = transform(index_array(grid_cols), lambda i: row_idx * grid_cols + i)
    col_tiles = transform(index_array(grid_rows), lambda i: i * grid_cols + col_idx)
    tiles = (
        when(is_query & is_candidate, array_union(row_tiles, col_tiles))
        .when(is_query, row_tiles)
        .when(is_candidate, col_tiles)
    )
    roles = {
        "asks": is_query & (div(tile, grid_cols) == row_idx),
        "answers": is_candidate & (tile % grid_cols == col_idx),
    }
    return (
        members.withColumn("tile", explode(tiles))
        .withColumns(roles)
        .drop("down", "across")
    )
