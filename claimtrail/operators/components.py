"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-ranked of itself and its neighbours, until no edges remain.
Nodes are ranked first by id and later by a reseeded hash, so the graph shrinks by a constant factor on average
regardless of its shape, and even a long chain needs only O(log n) iterations. Each ranking is used twice, which
collapses any star. An iteration is one aggregation and two joins; a high-degree node's neighbours are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from claimtrail.operators.joins import lookup_join
from claimtrail.session import checkpointed


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` that has an edge to its merge target, `into`, for the given iteration."""

    def get_rank(node_col: str) -> Column:
        return (
            xxhash64(node_col, lit(iteration // 2)) if iteration >= 2 else col(node_col)
        )

    both_directions = array(
        struct(col("a").alias("node"), col("b").alias("other")),
        struct(col("b").alias("node"), col("a").alias("other")),
    )
    candidate = when(get_rank("node") <= get_rank("other"), col("node")).otherwise(
        col("other")
    )
    target = min_by(candidate, least(get_rank("node"), get_rank("other")))
    return checkpointed(
        edges.select(inline(both_directions)).groupBy("node").agg(target.alias("into")),
        "merges",
    )


def relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, if any. `merges` holds (node, target) pairs."""
    joined = lookup_join(df, merges.toDF(column, "_to"), [column], "left")
    return joined.withColumn(column, coalesce("_to", column)).select(*df.columns)


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges between the merged nodes, excluding self-loops."""
    mapped = relabel_nodes(relabel_nodes(edges, "a", merges), "b", merges).filter(
        "a != b"
    )
    return checkpointed(
        mapped.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct(),
        "edges",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list. `edges` is read twice.

    Returns `node` and `component`, the minimum id in its component, for every node connected to another.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    node_labels = _find_merge_targets(edges, 0)
    edges = _contract_edges(edges, node_labels)
    merge_stack = []
    while not edges.isEmpty():
        merge_stack.append(_find_merge_targets(edges, len(merge_stack) + 1))
        edges = _contract_edges(edges, merge_stack[-1])

    if merge_stack:
        # Compose the mappings in reverse, smallest first, so the full node list is processed only once.
        labels = merge_stack.pop()
        while merge_stack:
            labels = checkpointed(
                relabel_nodes(merge_stack.pop(), "into", labels), "labels"
            )
        # A component's minimum node id survives the first iteration, so it is present in `labels`.
        min_ids = labels.groupBy("into").agg(F.min("node"))
        node_labels = relabel_nodes(
            node_labels,
            "into",
            checkpointed(relabel_nodes(labels, "into", min_ids), "labels"),
        )
    return node_labels.withColumnRenamed("into", "component")
