"""Render chat logs as training text, dropping earlier conversation snapshots. Uses only built-in Spark operations.

A service that logs the full history with every request writes an n-turn conversation to the log up to n times.
A cumulative hash over each conversation's turns identifies all its prefixes. A conversation whose hash matches a
proper prefix of another is a snapshot and is removed with an anti-join. Deduplication uses only turn digests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    md5,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from claimtrail.llm.frames import div, with_exclusive_prefix_sums
from claimtrail.operators.bloom import selective_join
from claimtrail.operators.joins import lookup_join
from claimtrail.session import checkpointed

# A prefix is keyed by its turn count and two sums of 64-bit hashes.
_HASH_COLUMNS = ("hash_a", "hash_b")
_PREFIX_KEY = ["n_turns", *_HASH_COLUMNS]
# Tie-break order for turns with the same turn number. Unlisted roles sort first.
_ROLES = ("system", "user", "assistant")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, ChatML by default. The loss mask covers the text and closing token of `learned_role` turns."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    learned_role: str = "assistant"


CHAT_ML = ChatTemplate()


def _get_valid_turns(log_df: DataFrame) -> DataFrame:
    """Return rows with a non-null `conv_id`, adding `place` as the sort key within each conversation."""
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    turn = col("turn").cast("long")
    return log_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        struct(
            turn.isNull().alias("unnumbered"),
            turn.alias("turn"),
            array_position(lit(list(_ROLES)), role).alias("role_rank"),
            unhex(md5(concat(length(role).cast("string"), lit(":"), role, text))).alias(
                "digest"
            ),
        ).alias("place"),
        role.alias("role"),
        text.alias("text"),
    )


def _rank_turns(turns: DataFrame) -> DataFrame:
    """Return the zero-based `rank` of each distinct `place` per `conv_id`, with its range partition id as `section`."""
    # Range partitioning can split a conversation of any size, even if all its turns have the same number.
    partitioned = (
        turns.select("conv_id", "place")
        .distinct()
        .repartitionByRange("conv_id", "place")
    )
    with_partition_id = checkpointed(
        partitioned.withColumn("section", spark_partition_id()), "turns"
    )
    return checkpointed(
        with_exclusive_prefix_sums(
            with_partition_id, "conv_id", "section", ["place"], {"rank": lit(1)}
        ),
        "ranks",
    )


def _find_maximal_conversations(ranked: DataFrame) -> DataFrame:
    """Return `conv_id`, exact `copies` and `n_turns` for each conversation that is not a proper prefix of another."""
    # Decimal sums cannot overflow and, unlike a chained hash, can be computed per partition.
    hashes = [
        xxhash64(lit(name), "rank", "place.digest").alias(f"{name}_term")
        for name in _HASH_COLUMNS
    ]
    ranked = ranked.select("conv_id", "section", "rank", *hashes)
    terms = {name: col(f"{name}_term").cast("decimal(20,0)") for name in _HASH_COLUMNS}
    prefix_sums = with_exclusive_prefix_sums(
        ranked, "conv_id", "section", ["rank"], terms
    )
    prefixes = (
        prefix_sums.filter("rank > 0")
        .select(col("rank").alias("n_turns"), *_HASH_COLUMNS)
        .distinct()
    )
    totals = [F.sum(term).alias(name) for name, term in terms.items()]
    conv_hashes = ranked.groupBy("conv_id").agg(count("*").alias("n_turns"), *totals)
    deduped = conv_hashes.groupBy(*_PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    return deduped.join(prefixes.hint("merge"), _PREFIX_KEY, "left_anti").select(
        "conv_id", "copies", "n_turns"
    )


def _collect_maximal_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Aggregate each `part` of each maximal conversation into a sorted `turns` array."""
    ranked = _rank_turns(turns).withColumn("part", div("rank", part_turns))
    part_keys = ranked.filter(col("rank") % part_turns == 0).select("conv_id", "part")
    maximal = checkpointed(_find_maximal_conversations(ranked), "maximal")
    maximal_parts = part_keys.join(maximal.drop("n_turns").hint("merge"), "conv_id")
    # Snapshots repeat each turn many times. Filtering them out first may need a shuffle, but only of the remaining rows.
    if 2 * (maximal.agg(F.sum("n_turns")).first()[0] or 0) < ranked.count():
        turns = selective_join(
            turns, maximal.select("conv_id"), ["conv_id"], "left_semi"
        )

    # Only turns beyond the first part need a lookup, and typical conversations have none.
    part_lookup = ranked.filter(col("rank") >= part_turns).select(
        "conv_id", "place", "part"
    )
    turns = lookup_join(turns, part_lookup, ["conv_id", "place"], "left").fillna(
        0, ["part"]
    )
    # collect_set deduplicates rows before the shuffle.
    sorted_turns = sort_array(collect_set(struct("place", "role", "text"))).alias(
        "turns"
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(sorted_turns)
        .join(maximal_parts.hint("merge"), ["conv_id", "part"])
    )


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    """Return the `start` and `end` character offsets of each `learned_role` message in the rendered text."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["length"]
            + len(template.before_role)
            + length(turn["role"])
            + len(template.after_role)
        )
        end = start + length(turn["text"]) + len(template.closing)
        extended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.learned_role, extended).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.between)).alias("length"), spans.alias("spans")
        )

    initial = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]


def format_chats(
    log_df: DataFrame, template: ChatTemplate = CHAT_ML, part_turns: int = 4096
) -> DataFrame:
    """Render the maximal conversations in `log_df`, which has columns `conv_id`, `turn`, `role` and `text`.

    Turns are compared by role, text and rank, not by turn number. Among duplicate conversations, the lowest id is kept.

    Returns `conv_id`, `part`, the part's `n_turns`, the conversation's number of exact `copies`, the rendered `text`
    and its `learned_spans`. Each part has up to `part_turns` turns, regardless of numbering. A typical conversation is
    one row (part 0), while a very long one is split across rows so that each fits in task memory. Nothing is truncated.

    - Null text becomes an empty string, and a null role becomes `unknown`. Text is not escaped.
    - Null turn numbers sort last. Ties are broken by role (system, user, assistant), then by hash.
    - Duplicate rows count once. Rows with a null `conv_id` are dropped. Other columns are ignored.
    - Empty input returns an empty DataFrame.
    """
    if part_turns < 1:
        raise ValueError("a part must cover at least one turn")

    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(template.before_role), turn["role"], lit(template.after_role)
        )
        return concat(header, turn["text"], lit(template.closing + template.between))

    return _collect_maximal_parts(_get_valid_turns(log_df), part_turns).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        "copies",
        array_join(transform("turns", render_turn), "").alias("text"),
        _loss_mask_spans(col("turns"), template).alias("learned_spans"),
    )
