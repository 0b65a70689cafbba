"""Find and remove duplicate windows in a corpus, using one small text index per shard.

Sharding by document would require searching every shard for every document, so text is sharded by content instead:

1. Split texts into passages (see `anchors`) and count the anchors. A passage with a unique anchor cannot contain
   a duplicate and is pruned, which eliminates most of the corpus.
2. Shuffle the remaining passages into shards by anchor to co-locate identical windows, then index each shard to
   find them. Hashes are used only for partitioning, never to decide a match.
3. Salt hot anchors across multiple shards. Each of those shards emits one occurrence of each distinct window for
   another iteration, which uses the whole window as the anchor. Each iteration divides a window's occurrence count
   by the skew threshold (`crowd`), so even a passage that appears in every document needs only a few iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimtrail.llm.anchors import Passages, split_passages
from claimtrail.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    map_groups,
    slice_text_batches,
)
from claimtrail.llm.frames import text_variant, pack_row
from claimtrail.llm.ragged import (
    lengths_to_bounds,
    merge_intervals,
    group_start_mask,
    parent_indices,
    concat_ranges,
    true_runs,
)
from claimtrail.llm.symbols import ByteSymbols
from claimtrail.operators.joins import lookup_join
from claimtrail.session import checkpointed

# A text segment is identified by its document and its symbol offset within that document.
_POSITION_COLUMNS = ("doc_id", "variant", "start")
_POSITION_SCHEMA = "doc_id long, variant int, start long"
_ROWS_PER_BATCH = 2**14


def _concat_with_separators(texts: ByteSymbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts and their start offsets. A 0 after each text stops matches from spanning texts."""
    return (
        np.insert(texts.codes() + 1, texts.bounds[1:], 0),
        lengths_to_bounds(texts.lengths + 1)[:-1],
    )


def _drop_partial_characters(
    texts: ByteSymbols,
    is_kept: np.ndarray,
    kept_bounds: np.ndarray,
    cut_offsets: np.ndarray,
) -> pa.Array:
    """Return each text's kept bytes minus any characters split at `cut_offsets`, or null if none were split."""
    partial_idx = texts.characters_across(cut_offsets)
    partial_idx = partial_idx[is_kept[partial_idx]]
    if not len(partial_idx):
        return pa.nulls(len(kept_bounds) - 1, pa.binary())
    is_intact = is_kept.copy()
    dropped_bounds = np.searchsorted(partial_idx, texts.byte_bounds)
    is_intact[partial_idx] = False
    return pc.if_else(
        np.diff(dropped_bounds) > 0,
        to_binary_array(texts.data[is_intact], kept_bounds - dropped_bounds),
        None,
    )


@dataclass(frozen=True)
class RepeatSearch:
    """A sharded search for duplicate windows, with its matching rules and tuning parameters.

    `index(text, starts, window)` returns the offset in `text` of the first occurrence of the window at each of
    `starts`. With `keep_first`, only later occurrences of a repeated window count as duplicates; otherwise all do.
    `anchor`, `crowd` and `shard_passages` affect performance only: a shard holds about `shard_passages` passages,
    with at most about `crowd` per anchor.
    """

    symbols: type[ByteSymbols]
    index: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    window: int
    anchor: int
    keep_first: bool
    crowd: int = 2048
    shard_passages: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window or self.crowd < 4:
            raise ValueError(
                "an anchor must be from 1 symbol to a window long, and a crowd at least 4"
            )

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return the duplicate spans (`start`, `end`) in `texts` (`doc_id`, `variant`, `text`). Spans may overlap."""
        search, span_dfs = self, []
        segments = texts.select(
            "doc_id", "variant", lit(0).cast("long").alias("start"), "text"
        )
        while not span_dfs or not segments.isEmpty():
            schema = f"{_POSITION_SCHEMA}, end long, text binary"
            shards = search._sharded(search._shared_passages(segments))
            result = map_groups(
                shards, ["shard"], search._search_shard, schema, self.shard_passages
            )
            result = checkpointed(result, "repeats")
            span_dfs.append(result.filter("end IS NOT NULL").drop("text"))
            search = replace(self, anchor=self.window)
            segments = result.filter("end IS NULL").drop("end")
        return reduce(DataFrame.union, span_dfs)

    def remove(self, docs: DataFrame, size_col: str) -> DataFrame:
        """Remove duplicate spans, adding the text size, `n_removed`, the merged `removed` spans and the `kept` bytes.

        The output `text` contains only characters whose bytes were all kept.
        """
        added_schema = StructType.fromDDL(
            f"{size_col} long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
        )
        texts = docs.filter("doc_id IS NOT NULL").select(
            col("doc_id").cast("long").alias("doc_id"),
            text_variant(),
            col("text").alias("text"),
            pack_row(docs, "text", *added_schema.names),
        )
        spans = self.spans(texts).repartition("doc_id", "variant")
        spans = spans.groupBy("doc_id", "variant").agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        joined = texts.join(spans.hint("merge"), ["doc_id", "variant"], "left").select(
            "row", "text", "spans"
        )
        deduped = map_batches(
            joined,
            self._cut,
            StructType([joined.schema["row"], *added_schema]).add("mended", "binary"),
        )
        return deduped.select(
            "row.*",
            *added_schema.names,
            coalesce("mended", "kept").cast("string").alias("text"),
        )

    def _passages(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, ByteSymbols, Passages]]:
        for batch in slice_text_batches(batches):
            texts = self.symbols(batch["text"])
            yield batch, texts, split_passages(texts, self.window, self.anchor)

    def _shared_passages(self, segments: DataFrame) -> DataFrame:
        """Return the passages whose anchor occurs more than once, checkpointed with a `serial` id for salting."""

        def extract_anchors(batches: Batches) -> Iterator[list]:
            for batch, _, passages in self._passages(batches):
                yield [
                    passages.anchors,
                    batch["owner"].take(passages.text),
                    passages.periodic,
                ]

        def extract_shared_passages(batches: Batches) -> Iterator[list]:
            for batch, texts, passages in self._passages(batches):
                is_unique = pc.is_in(
                    passages.anchors, batch["lone"].flatten()
                ).to_numpy(zero_copy_only=False)
                shared_idx = np.flatnonzero(~is_unique)
                for indices in np.array_split(
                    shared_idx, len(shared_idx) // _ROWS_PER_BATCH + 1
                ):
                    text_idx, starts, ends, anchors, _ = (
                        column[indices] for column in passages
                    )
                    doc_id, variant, doc_offset = (
                        batch[name].to_numpy()[text_idx] for name in _POSITION_COLUMNS
                    )
                    yield [
                        doc_id,
                        variant,
                        doc_offset + starts - texts.bounds[text_idx],
                        anchors,
                        texts.excerpts(starts, ends),
                    ]

        # Join segments to their unique anchors rather than their shared ones: a unique anchor's single `owner` key
        # survives the aggregation, which avoids join fan-out on frequent anchors. `owner` need not be unique.
        segments = segments.withColumn(
            "owner", col("doc_id").bitwiseXOR(shiftleft("start", 40))
        )
        anchors = map_batches(
            segments.select("owner", "text"),
            extract_anchors,
            "anchor long, owner long, periodic boolean",
        )
        occurrences = F.sum(when(col("periodic"), 2).otherwise(1))
        unique_anchors = (
            anchors.groupBy("anchor")
            .agg(F.min("owner").alias("owner"), occurrences.alias("uses"))
            .filter("uses = 1")
        )
        unique_anchors = unique_anchors.select("owner", "anchor").repartition("owner")
        unique_anchors = unique_anchors.groupBy("owner").agg(
            collect_list("anchor").alias("lone")
        )
        joined = segments.join(unique_anchors.hint("merge"), "owner", "left")
        shared = map_batches(
            joined,
            extract_shared_passages,
            f"{_POSITION_SCHEMA}, anchor long, text binary",
        )
        return checkpointed(
            shared.withColumn("serial", monotonically_increasing_id()), "passages"
        )

    def _sharded(self, passages: DataFrame) -> DataFrame:
        """Assign each passage a `shard` key, and flag passages with a hot anchor as `salted`."""
        salt_counts = passages.groupBy("anchor").agg(
            ceil(count("*") / self.crowd).alias("salts")
        )
        passages = lookup_join(
            passages,
            checkpointed(salt_counts.filter("salts > 1"), "crowds"),
            ["anchor"],
            "left",
        )
        shard = xxhash64("anchor", pmod(xxhash64("serial"), "salts"))
        return passages.select(
            shard.alias("shard"),
            col("salts").isNotNull().alias("salted"),
            *_POSITION_COLUMNS,
            "text",
        )

    def _search_shard(self, shard: pa.RecordBatch) -> list:
        """Return a shard's duplicate spans (`end` is set) and the segments for the next iteration (`text` is set)."""
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        shard = shard.filter(
            group_start_mask(*[shard[name].to_numpy() for name in _POSITION_COLUMNS])
        )
        # Dictionary-encode so each distinct passage is indexed once. Ids are assigned in order of first occurrence.
        encoded = shard["text"].dictionary_encode()
        passage_ids = encoded.indices.to_numpy()
        passages = self.symbols(encoded.dictionary)
        is_first = group_start_mask(np.maximum.accumulate(passage_ids))
        first_rows = np.flatnonzero(is_first)
        duplicate_rows = np.flatnonzero(~is_first)

        text, passage_starts = _concat_with_separators(passages)
        window_counts = passages.lengths - self.window + 1
        window_starts = concat_ranges(passage_starts, window_counts)
        bounds = lengths_to_bounds(window_counts)
        first_starts = self.index(text, window_starts, self.window)
        if self.keep_first:
            is_duplicate = first_starts < window_starts
        else:
            is_duplicate = (
                np.bincount(
                    first_starts,
                    np.bincount(passage_ids)[parent_indices(window_counts)],
                )[first_starts]
                > 1
            )

        span_passage_ids, starts, stops = true_runs(is_duplicate, bounds)
        is_salted = shard["salted"].to_numpy(zero_copy_only=False)[first_rows]
        pending_ids, pending_starts, pending_stops = true_runs(
            (first_starts == window_starts) & np.repeat(is_salted, window_counts),
            bounds,
        )
        offsets = passages.bounds[pending_ids]
        pending_texts = passages.excerpts(
            offsets + pending_starts, offsets + pending_stops + self.window - 1
        )

        rows = np.concatenate(
            [first_rows[span_passage_ids], duplicate_rows, first_rows[pending_ids]]
        )
        doc_id, variant, doc_offset = (
            shard[name].to_numpy()[rows] for name in _POSITION_COLUMNS
        )
        stops = np.concatenate([stops, window_counts[passage_ids[duplicate_rows]]])
        ends = pa.array(doc_offset[: len(stops)] + stops + self.window - 1)
        return [
            doc_id,
            variant,
            doc_offset
            + np.concatenate([starts, np.zeros_like(duplicate_rows), pending_starts]),
            pa.concat_arrays([ends, pa.nulls(len(pending_texts), ends.type)]),
            pa.concat_arrays([pa.nulls(len(ends), pending_texts.type), pending_texts]),
        ]

    def _cut(self, batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            texts, spans = self.symbols(batch["text"]), batch["spans"]
            text_idx = parent_indices(
                pc.list_value_length(spans).fill_null(0).to_numpy()
            )
            starts, ends = (
                field.to_numpy() + texts.bounds[text_idx]
                for field in spans.flatten().flatten()
            )
            text_idx, starts, ends = merge_intervals(text_idx, starts, ends)
            span_bounds = np.searchsorted(text_idx, np.arange(batch.num_rows + 1))
            text_starts = texts.bounds[text_idx]
            removed = pa.StructArray.from_arrays(
                [starts - text_starts, ends - text_starts], ["start", "end"]
            )

            byte_starts, byte_ends = texts.byte_spans(starts, ends)
            run_lengths = np.diff(
                np.column_stack([byte_starts, byte_ends]).ravel(),
                prepend=0,
                append=len(texts.data),
            )
            is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            kept_bounds = (
                texts.byte_bounds
                - lengths_to_bounds(byte_ends - byte_starts)[span_bounds]
            )
            yield [
                batch["row"],
                texts.lengths,
                np.diff(lengths_to_bounds(ends - starts)[span_bounds]),
                pa.ListArray.from_arrays(span_bounds.astype(np.int32), removed),
                to_binary_array(texts.data[is_kept], kept_bounds),
                _drop_partial_characters(
                    texts,
                    is_kept,
                    kept_bounds,
                    np.concatenate([byte_starts, byte_ends]),
                ),
            ]
