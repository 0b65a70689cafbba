"""Block-level mixing of sources to target weights, using only built-in Spark operations.

1. Each source's documents are shuffled, concatenated and split into blocks with a fixed number of words.
2. A source's target determines its number of draws, and each draw is assigned to a random output shard. Per-shard
   source counts are therefore multinomial in the weights, while the overall word counts match the targets exactly.
3. Shards take consecutive ranges of each source's *slots*. A slot is a position in an epoch, mapped to a block index
   by a pseudorandom permutation per source and epoch, so each epoch samples blocks without replacement.
4. Slots are joined to blocks on that index. Blocks only reference document spans, so no text is shuffled until needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    first,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from claimtrail.llm.frames import (
    WHITESPACE_CHARS,
    unpack_row,
    index_array,
    div,
    pack_row,
    with_exclusive_prefix_sums,
)
from claimtrail.operators.joins import lookup_join
from claimtrail.operators.sequencing import with_row_number
from claimtrail.session import checkpointed, get_shuffle_partitions

_DOCUMENT_KEY = ["doc_id", "variant"]
_NAME_ORDER = ["is_last", "stream"]
_SHUFFLE_ROUNDS = 32
_DRAWS_PER_ROW = 2**14

# Adds a `weight` column to a DataFrame with one row per source.
WeightFunction = Callable[[DataFrame], DataFrame]


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns `weights` round-robin to sources sorted by name (code point order, null last)."""
    weight = lit([float(weight) for weight in weights])[
        (col("position") - 1) % len(weights)
    ]

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources.withColumn("is_last", isnull("source")), [], _NAME_ORDER, "position"
        )
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Column | WeightFunction
) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            lit(arg)
            for name, weight in weights.items()
            if name is not None
            for arg in (name, float(weight))
        ]
        mapped_weight = (
            try_element_at(create_map(*map_args), col("source"))
            if map_args
            else lit(0.0)
        )
        weights = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
    sources = (
        sources.withColumn("weight", weights)
        if isinstance(weights, Column)
        else weights(sources)
    )
    weight = col("weight").cast("double")
    return sources.withColumn(
        "weight", when((weight > 0) & (weight < math.inf), weight).otherwise(0.0)
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of `range(size)` seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and works for any size.
    """

    def swap_or_not(position: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), size) - position, size)
        return when(
            xxhash64(key, round_index, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(index_array(lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not)


def _select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    variant = xxhash64("source", isnull("source"), coalesce("text", lit(""))).alias(
        "variant"
    )
    return docs.filter("doc_id IS NOT NULL").select("doc_id", variant, *columns)


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add a `target` word count to the checkpointed `sources`, proportional to weight and capped at `max_epochs`.

    Each iteration redistributes the excess of capped sources to the rest, which can only increase the words per unit
    of weight. This is Newton's method, so it needs only a few aggregations and never collects all sources in one task,
    even if every host in a crawl is its own source.
    """
    total_words, max_weight = sources.agg(F.sum("source_size"), F.max("weight")).first()
    cap = col("source_size") * max_epochs
    weight = col("weight")
    # Summing doubles depends on row order, so scale the weights to about 1 and sum them as decimals.
    scale = math.ldexp(0.5, math.frexp(max_weight or 1)[1])
    scaled_weight = (weight / scale).cast("decimal(38, 25)")

    def compute_next_rate(rate: float) -> float:
        is_capped = rate * weight > cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, scaled_weight))
        ).first()
        return (
            (total_words * share - (capped_words or 0))
            / (float(uncapped_weight) * scale)
            if uncapped_weight
            else rate
        )

    rate = 0.0
    while (next_rate := compute_next_rate(rate)) > rate:
        rate = next_rate
    return sources.withColumn("target", least(cap.cast("double"), rate * weight))


def _block_spans(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans in each `block` of each `stream`, with their `offset` within the block."""
    section_bits = get_shuffle_partitions(sizes.sparkSession).bit_length()
    shuffled = sizes.filter("size > 0").withColumn(
        "lot", xxhash64(*_DOCUMENT_KEY, lit(seed))
    )
    shuffled = shuffled.withColumn("section", shiftright("lot", 64 - section_bits))
    doc_offsets = with_exclusive_prefix_sums(
        shuffled, "stream", "section", ["lot", *_DOCUMENT_KEY], {"before": col("size")}
    )

    doc_start = col("before")
    doc_end = col("before") + col("size")
    blocks = doc_offsets.withColumn(
        "block",
        explode(sequence(div(doc_start, block_words), div(doc_end - 1, block_words))),
    )
    block_start = col("block") * block_words
    start = greatest(doc_start, block_start)
    end = least(doc_end, block_start + block_words)
    span_cols = [
        (start - block_start).alias("offset"),
        (start - doc_start).alias("start"),
        (end - start).alias("length"),
    ]
    return blocks.select("stream", "block", "source", *_DOCUMENT_KEY, *span_cols)


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each `slot` of each `shard` a `stream`, `epoch` and `block`, and the number of `words` to take."""
    size = col("source_size")
    target_words = F.round("target").cast("long")
    blocks_per_epoch = div(size + block_words - 1, block_words)
    num_draws = div(target_words, size) * blocks_per_epoch + div(
        target_words % size + block_words - 1, block_words
    )
    sources = sources.filter(target_words > 0).select(
        "stream", "source_size", "target", num_draws.alias("draws")
    )
    num_shards = -(-(sources.agg(F.sum("draws")).first()[0] or 1) // shard_blocks)

    # Explode in two stages to spread a large source's draws across many tasks.
    chunks = sources.withColumn(
        "first", explode(sequence(lit(0), col("draws") - 1, lit(_DRAWS_PER_ROW)))
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(sources.sparkSession), "stream", "first"
    )
    last_draw = least(col("first") + _DRAWS_PER_ROW, "draws") - 1
    draws = chunks.withColumn("draw", explode(sequence("first", last_draw)))
    shard = pmod(xxhash64("stream", "draw", lit(seed)), num_shards).alias("shard")
    counts = draws.groupBy("stream", "source_size", "target", shard).count()
    counts = checkpointed(
        counts.withColumn("section", div("shard", math.isqrt(num_shards))),
        "shard-counts",
    )

    counts = with_exclusive_prefix_sums(
        counts, "stream", "section", ["shard"], {"used": col("count")}
    )
    counts = counts.repartition(get_shuffle_partitions(sources.sparkSession), "shard")
    slots = counts.withColumn(
        "number", explode(sequence("used", col("used") + col("count") - 1))
    )
    epoch = div("number", blocks_per_epoch)
    position = col("number") % blocks_per_epoch
    full_blocks = div(size, block_words)
    # A source's trailing partial block stays last in every epoch, and its final slot is truncated to meet the target.
    block = when(
        position < full_blocks,
        permute_index(position, full_blocks, xxhash64("stream", epoch, lit(seed))),
    )
    num_words = least(
        lit(block_words),
        least(size, target_words - epoch * size) - position * block_words,
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("number", "stream", lit(seed)), "stream", "number"
    )
    return slots.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        epoch.alias("epoch"),
        block.otherwise(position).alias("block"),
        num_words.alias("words"),
    )


def _words_with_whitespace() -> Column:
    """Split `text` into words, keeping each word's trailing whitespace."""
    return regexp_extract_all(
        "text", lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
    )


def _extract_span_text(words: Column | str, span: Column) -> Column:
    return array_join(
        F.slice(words, span["start"].cast("int") + 1, span["length"].cast("int")), ""
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    `sources` lists each `source` with its `source_size`, `weight` and `target`. `spans` defines the mix: each `slot`
    of each `shard` holds one `block` of a `source` in a given `epoch`. Each row places `length` words of document
    `doc_id`, beginning at word index `start`, at `offset` within that block.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, sampled word count (`taken`), and `source` with `source_size` and `target`."""
        sampled_counts = self.spans.groupBy(*_DOCUMENT_KEY).agg(
            F.sum("length").alias("taken")
        )
        documents = lookup_join(
            self.sizes.join(sampled_counts, _DOCUMENT_KEY, "left"),
            self.sources.drop("source"),
            ["stream"],
        )
        return documents.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        ).fillna(0, ["taken"])

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per contiguous document range sampled in an epoch."""
        spans_agg = sort_array(collect_list(struct("start", "length", "epoch"))).alias(
            "parts"
        )
        sampled_docs = self._with_texts(spans_agg).withColumn(
            "epochs", array_distinct("parts.epoch")
        )
        # Only partially sampled documents need to be split into words.
        is_partial = col("taken") != col("size") * F.size("epochs")

        def build_row(start: Column, end: Column) -> Column:
            excerpt = _extract_span_text(
                "words", struct(start.alias("start"), (end - start).alias("length"))
            )
            return struct(
                *unpack_row(self.docs, when(is_partial, excerpt).otherwise(col("text")))
            )

        def build_epoch_rows(epoch: Column) -> Column:
            epoch_spans = F.filter("parts", lambda span: span["epoch"] == epoch)
            starts = epoch_spans["start"]
            ends = transform(epoch_spans, lambda span: span["start"] + span["length"])
            return zip_with(
                array_except(starts, ends), array_except(ends, starts), build_row
            )

        sampled_docs = sampled_docs.withColumn(
            "words", when(is_partial, _words_with_whitespace())
        )
        return sampled_docs.select(
            inline(flatten(transform("epochs", build_epoch_rows)))
        )

    def blocks(self) -> DataFrame:
        """Return the `text` and `source` for each `shard` and `slot`. Documents in a block are newline-separated."""
        spans_agg = collect_list(
            struct("shard", "slot", "source", "offset", "start", "length")
        ).alias("parts")
        sampled_docs = self._with_texts(spans_agg).select(
            "parts", _words_with_whitespace().alias("words")
        )
        spans_with_text = transform(
            "parts",
            lambda span: span.withField("text", _extract_span_text("words", span)),
        )
        spans = sampled_docs.select(inline(spans_with_text))
        sorted_spans = sort_array(collect_list(struct("offset", "text")))
        return spans.groupBy("shard", "slot", "source").agg(
            array_join(sorted_spans["text"], "\n").alias("text")
        )

    def _with_texts(self, spans_agg: Column) -> DataFrame:
        """Aggregate spans by document and join the text, so a long text is split once rather than once per span."""
        doc_spans = self.spans.groupBy(*_DOCUMENT_KEY).agg(
            spans_agg, F.sum("length").alias("taken")
        )
        doc_spans = doc_spans.join(
            self.sizes.select(*_DOCUMENT_KEY, "size").hint("merge"), _DOCUMENT_KEY
        )
        texts = _select_with_document_key(
            self.docs, "text", pack_row(self.docs, "text")
        )
        if not self.sizes.filter("copies > 1").isEmpty():
            texts = texts.groupBy(*_DOCUMENT_KEY).agg(
                first("text").alias("text"), first("row").alias("row")
            )
        return texts.join(doc_spans.hint("merge"), _DOCUMENT_KEY)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column | WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with `share` times the word count of `docs`, sampling each `source` in proportion to its weight.

    `weights` is a mapping from source to weight, a column expression over `source` and `source_size`, or a
    `WeightFunction`. Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others by
    weight. Each source contributes its target, rounded to the nearest word. The result is deterministic for a given
    `seed`, regardless of how `docs` is partitioned.

    - Null or blank texts have no words and are never sampled. Long texts span as many blocks as needed.
    - Null is treated as a regular source. Sources with no words, or without a finite positive weight, get target 0.
    - Empty input produces an empty mix.
    - Rows with a null `doc_id` are dropped. The rest are deduplicated on `doc_id`, `source` and `text`.
    - Other columns never affect the mix, regardless of name, and pass through to `MixPlan.documents`.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "epochs, block and shard sizes must be at least 1, and the share cannot be negative"
        )

    word_count = zeroifnull(regexp_count("text", lit(f"[^{WHITESPACE_CHARS}]+"))).cast(
        "long"
    )
    # `stream` is a non-null join key for the source.
    stream = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    sizes = _select_with_document_key(
        docs, "source", stream.alias("stream"), word_count.alias("size")
    )
    sizes = checkpointed(
        sizes.groupBy(*sizes.columns).agg(count("*").alias("copies")), "sizes"
    )
    sources = sizes.groupBy("stream", "source").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        checkpointed(_with_weights(sources, weights), "sources"), share, max_epochs
    )

    slots = _assign_slots(sources, block_words, shard_blocks, seed)
    spans = slots.join(
        _block_spans(sizes, block_words, seed).hint("merge"), ["stream", "block"]
    )
    length = least("length", col("words") - col("offset")).alias("length")
    spans = spans.select(
        "shard",
        "slot",
        "source",
        "epoch",
        "block",
        "offset",
        *_DOCUMENT_KEY,
        "start",
        length,
    )
    return MixPlan(docs, sizes, sources, spans.filter("length > 0"))
