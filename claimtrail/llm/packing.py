"""Training sequence packing that splits only documents longer than a sequence (Ding et al., 2024).

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. A lower bound from dual-feasible
functions then either certifies the partition's sequence count as optimal or leaves an optimality gap. Underfilled
sequences from partitions with a gap are repartitioned and repacked, so their pieces can combine with those from other
partitions. A new packing is accepted only if it uses no more sequences than the previous one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from claimtrail.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    map_groups,
    slice_text_batches,
)
from claimtrail.llm.bins import best_fit_decreasing, bin_count_lower_bound
from claimtrail.llm.frames import pack_row
from claimtrail.llm.ragged import (
    lengths_to_bounds,
    group_starts,
    parent_indices,
    concat_ranges,
)
from claimtrail.llm.tokens import ID_TYPE, default_tokenizer_file, shared_encoder
from claimtrail.session import checkpointed

_PLACEMENT_SCHEMA = (
    "item long, length long, kind long, sequence_id long, offset long, unfilled boolean, "
    "partition long, sequences long, lower_bound long"
)


class PackingResult(NamedTuple):
    """Pieces with their placements, plus the `sequences` count and its `lower_bound` per `attempt` and `partition`."""

    pieces: DataFrame
    certificates: DataFrame


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each text, append the EOS token `end_id`, and split texts longer than `capacity`, remainder first.

    Returns `doc_id`, the zero-based `piece` index, its `start` offset in the document's tokens, its `length`, and the
    token `ids` as little-endian uint32. `row_id` distinguishes rows that share a `doc_id`. `tokenizer_file` only needs
    to exist on the driver.

    - A null or empty text yields one piece containing only `end_id`. Texts are tokenized without truncation.
    - Every row is a separate document, even if it is a duplicate or has a null `doc_id`. Other columns are ignored.
    - Empty input produces no pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_definition)

    def tokenize_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            token_ids, bounds = shared_encoder(tokenizer_broadcast.value).encode(
                batch["text"]
            )
            token_ids = np.insert(token_ids, bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            piece_counts = -(-token_counts // capacity)
            doc_idx, piece_idx = parent_indices(piece_counts), concat_ranges(
                0, piece_counts
            )
            ends = (
                token_counts[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            serialized_ids = to_binary_array(
                token_ids.view(np.uint8), lengths_to_bounds(lengths) * ID_TYPE.itemsize
            )
            doc_id, row_id = (
                batch[name].take(doc_idx) for name in ("doc_id", "row_id")
            )
            yield [
                doc_id,
                piece_idx.astype(np.int32),
                ends - lengths,
                lengths,
                serialized_ids,
                row_id,
            ]

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    texts = texts.withColumn("row_id", monotonically_increasing_id())
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary, row_id long",
    )


def _pack_partition(rows: pa.RecordBatch, capacity: int) -> list:
    """Pack one partition and compute its lower bound, keeping the previous packing if it uses fewer sequences."""
    rows = rows.sort_by([("length", "descending"), ("item", "ascending")])
    items, lengths, conflict_keys, prev_sequence_ids = (
        rows[name].to_numpy() for name in ("item", "length", "kind", "sequence_id")
    )
    bins = min(
        best_fit_decreasing(lengths, capacity, conflict_keys),
        np.unique(prev_sequence_ids, return_inverse=True)[1],
        key=np.max,
    )

    order = np.argsort(bins, kind="stable")
    items, lengths, bins = items[order], lengths[order], bins[order]
    bin_starts = group_starts(bins)
    offsets = lengths_to_bounds(lengths)
    is_underfilled = np.add.reduceat(lengths, bin_starts) < capacity
    certificate = [
        np.full(len(items), count)
        for count in (len(bin_starts), bin_count_lower_bound(lengths, capacity))
    ]
    # Use the first item's id as the sequence id, which makes it globally unique.
    placements = [
        items[bin_starts][bins],
        offsets[:-1] - offsets[bin_starts][bins],
        is_underfilled[bins],
    ]
    return [
        items,
        lengths,
        conflict_keys[order],
        *placements,
        rows["partition"],
        *certificate,
    ]


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    partition_pieces: int = 2**14,
    exchanges: int | None = None,
    apart: str | None = None,
) -> PackingResult:
    """Bin-pack `pieces` by `length` into sequences of at most `capacity` tokens, aiming for the fewest sequences.

    Adds `sequence_id` and `offset` to each piece; pieces in a sequence are contiguous from offset 0. Each task packs
    about `partition_pieces` pieces at a time. Repacking stops when every partition is certified optimal, when a round
    saves no sequences, or after `exchanges` rounds, if set. Pieces with the same non-null value in the `apart` column
    never share a sequence, so a model cannot attend to another copy of a repeated document.

    - Pieces are partitioned by row, so no id or source can cause skew, and duplicate rows are placed separately.
      Ties in length are broken by input order.
    - Rows whose length is null, below 1 or above `capacity` get a null `sequence_id` and `offset`.
    - Empty input produces no sequences.
    - Other columns pass through, but are overwritten by output columns of the same name.
    """
    # Checkpoint the row ids before use so they are stable across downstream reads and task retries.
    item_cols = [
        monotonically_increasing_id().alias("item"),
        col("length").cast("long").alias("length"),
    ]
    conflict_key = (
        when(isnotnull(apart), xxhash64(apart)) if apart else lit(None).cast("long")
    )
    others = pack_row(pieces, "sequence_id", "offset")
    items = checkpointed(
        pieces.select(*item_cols, conflict_key.alias("kind"), others), "pieces"
    )

    # Full-length pieces already fill a sequence, so they skip packing.
    pending = items.filter(col("length").between(1, capacity - 1))
    pending = pending.selectExpr(
        "item", "length", "coalesce(kind, item) AS kind", "item AS sequence_id"
    )
    num_pending = prev_num_sequences = pending.count()
    finalized, certificates = [], []
    for attempt in itertools.count():
        num_partitions = max(math.ceil(num_pending / partition_pieces), 1)
        partitioned = pending.withColumn(
            "partition", pmod(xxhash64("sequence_id", lit(attempt)), num_partitions)
        )
        packed = map_groups(
            partitioned,
            ["partition"],
            partial(_pack_partition, capacity=capacity),
            _PLACEMENT_SCHEMA,
        )
        packed = checkpointed(packed, "places")
        certificates.append(
            packed.select(
                lit(attempt).alias("attempt"), "partition", "sequences", "lower_bound"
            )
        )

        needs_repack = expr("unfilled AND sequences > lower_bound")
        is_first_piece = col("offset") == 0
        num_pending, num_sequences, num_repack_sequences = packed.agg(
            *map(
                count_if, (needs_repack, is_first_piece, needs_repack & is_first_piece)
            )
        ).first()
        if (
            not num_pending
            or num_sequences == prev_num_sequences
            or num_partitions == 1
            or attempt == exchanges
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter(~needs_repack))
        pending = packed.filter(needs_repack).select(*pending.columns)
        prev_num_sequences = num_repack_sequences

    placements = reduce(DataFrame.union, finalized).select(
        "item", "sequence_id", "offset"
    )
    is_full = col("length").eqNullSafe(capacity)
    full_pieces = items.filter(is_full).selectExpr(
        "row", "item AS sequence_id", "0L AS offset"
    )
    others = (
        items.filter(~is_full)
        .join(placements.hint("merge"), "item", "left")
        .select(*full_pieces.columns)
    )
    placed_pieces = full_pieces.union(others).select("row.*", "sequence_id", "offset")
    return PackingResult(
        placed_pieces, reduce(DataFrame.union, certificates).distinct()
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with its `length`, token `ids` and piece `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )
