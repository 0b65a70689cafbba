"""Repair the structure of logged conversations with minimum-cost edits (see `turn_edits`).

The log is shuffled once, by conversation. Every later step is a sort or a streaming pass within the partition:

1. A window partitioned by role and text flags duplicates, which avoids keeping a set of seen turns.
2. Rows stream through the dynamic programming pass in descending turn order. It carries four costs between Arrow
   batches and emits each turn with one byte of backpointers.
3. Spark sorts those rows back into ascending order, spilling to disk for very large conversations.
   The traceback then carries a single state between batches.

Python therefore holds one batch at a time regardless of conversation length, and a retried task only rereads its
shuffle input.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    right,
    row_number,
    rtrim,
    when,
)
from pyspark.sql.types import StructType

from claimtrail.llm import turn_edits
from claimtrail.llm.batches import SLICE_BYTES, SLICE_ROWS, map_frames
from claimtrail.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    TRUNCATED,
    EditCosts,
)

REPORT_COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"
_MAX_COUNT = 2**63 - 1
# Turn numbers are passed as strings because pandas loses precision in integer columns that contain nulls.
_TURN_SCHEMA = "turn string, role string, text string, fault string"
_SCRIPT_SCHEMA = (
    "step long, edit string, cost long, position string, role string, text string, "
    "turn string, logged_role string, fault string"
)
_REPORT_SCHEMA = ", ".join(
    [
        *[f"{name} long" for name in REPORT_COUNTS],
        "audit string",
        "repaired_sha256 string",
    ]
)


def _map_conversations(
    df: DataFrame, func: Callable[[Iterable[tuple]], Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Apply `func` to each conversation's contiguous rows, across batches. It must yield rows matching `output_ddl`."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(output_ddl)])

    def process_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row for frame in frames for row in frame.itertuples(index=False, name=None)
        )
        buffer, buffered_chars = [], 0
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            for result in func(row[1:] for row in conv_rows):
                buffer.append((conv_id, *result))
                buffered_chars += sum(
                    len(value) for value in result if isinstance(value, str)
                )
                if len(buffer) >= SLICE_ROWS or buffered_chars >= SLICE_BYTES:
                    yield pd.DataFrame(buffer, columns=schema.names)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield pd.DataFrame(buffer, columns=schema.names)

    return map_frames(df, process_partition, schema)


def _detect_first_fault() -> Column:
    last_character = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (
        when(last_character == "", BLANK)
        .when(row_number().over(duplicate_window) > 1, DUPLICATE)
        .when(~last_character.isin(*_SENTENCE_ENDS), TRUNCATED)
    )


def _compute_backpointers(
    turns_from_last: Iterable[tuple], costs: EditCosts
) -> Iterator[tuple]:
    suffix_costs = turn_edits.closing_costs(costs)
    for later_turns, (turn, role, text, fault) in enumerate(turns_from_last):
        suffix_costs, backpointers = turn_edits.step_back(
            suffix_costs, role[:1], fault, costs
        )
        yield turn, role, text, fault, backpointers, later_turns


def _trace_edits(turns: Iterable[tuple], costs: EditCosts) -> Iterator[tuple]:
    """Yield each edit with its resulting role and text, followed by the original turn number, role and fault."""
    state, null_source_fields = turn_edits.START, (None, None, None)
    for turn, role, text, fault, backpointers in turns:
        *insertions, edit = turn_edits.follow(
            state, backpointers, role[:1], fault, costs
        )
        yield from (
            (insertion, insertion.role, "", *null_source_fields)
            for insertion in insertions
        )
        yield edit, role if edit.letter == KEEP else edit.role, text, turn, role, fault
        state = edit.state
    yield from (
        (insertion, insertion.role, "", *null_source_fields)
        for insertion in turn_edits.closing_edits(state, costs)
    )


def _build_edit_script(turns: Iterable[tuple], costs: EditCosts) -> Iterator[tuple]:
    position = 0
    for step, (edit, *turn_fields) in enumerate(_trace_edits(turns, costs)):
        yield step, edit.letter, edit.cost, (
            None if edit.letter == DELETE else str(position)
        ), *turn_fields
        position += edit.letter != DELETE


def _summarize_script(script: Iterable[tuple]) -> Iterator[tuple]:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_role_initial = None
    separator = ""
    for edit_code, cost, role, text, turn, logged_role, fault in script:
        audit += edit_code.encode()
        counts["cost"] += cost
        counts[fault] += 1
        if edit_code != DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if edit_code != INSERT:
            if prev_role_initial is not None:
                counts["illegal"] += (
                    prev_role_initial + logged_role[:1] not in turn_edits.LEGAL_PAIRS
                )
            if prev_turn not in (None, turn):
                counts["gaps"] += int(turn) - int(prev_turn) - 1
            prev_turn = turn
            prev_role_initial = logged_role[:1]
    yield *(
        min(counts[name], _MAX_COUNT) for name in REPORT_COUNTS
    ), audit.decode(), digest.hexdigest()


@dataclass(frozen=True)
class RepairResult:
    """The result of repairing a log. `script` has one row per `conv_id` and `step`, contiguous and in step order:

    - `edit` is K (keep), R (relabel the role), D (delete) or I (insert an empty turn), and `cost` is its cost.
    - `position`, `role` and `text` describe the repaired turn. Deleted turns have no position or role.
    - `turn`, `logged_role` and `fault` describe the original turn. They are null for inserted turns.
    """

    script: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired log: `conv_id`, `turn` (consecutive from 0), `role` and `text`."""
        repaired = self.script.where(col("edit") != DELETE)
        return repaired.select("conv_id", col("position").alias("turn"), "role", "text")

    def report(self) -> DataFrame:
        """Return one summary row per conversation, using one more streaming pass over the script.

        Includes counts of `gaps` in the turn numbers, turns with each fault and `illegal` pairs of adjacent roles, the
        total `cost`, the edit codes as `audit`, and `repaired_sha256`, the digest of the repaired `role:text` lines.
        """
        source_cols = col("turn").cast("string"), "logged_role", "fault"
        return _map_conversations(
            self.script.select("conv_id", "edit", "cost", "role", "text", *source_cols),
            _summarize_script,
            _REPORT_SCHEMA,
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Find minimum-cost edits that leave each conversation as an optional system turn plus full exchanges, or empty.

    Roles are compared by first letter. A turn's fault is the first that applies: *blank*, *duplicate* (same role and
    text as an earlier turn) or *truncated* (not ending in `.`, `!` or `?`). Blank and duplicate turns are always
    deleted. Ties between equal-cost scripts are broken by the lexicographic order of their edit codes.

    - Rows with a null `conv_id` are dropped. A null role or text becomes empty, and invalid UTF-8 becomes U+FFFD.
    - Null turn numbers sort first, and ties are broken by role and text. Repeated rows are flagged as duplicates.
    - Texts and conversations may be of any length. Empty input returns an empty script.
    - Columns other than `conv_id`, `turn`, `role` and `text` are ignored, regardless of name.
    """
    string_cols = [
        make_valid_utf8(coalesce(col(name).cast("string"), lit("")))
        for name in ("role", "text")
    ]
    log_df = turns.select("conv_id", col("turn").cast("long"), *string_cols).toDF(
        "conv_id", "turn", "role", "text"
    )
    flagged = (
        log_df.where("conv_id IS NOT NULL")
        .repartition("conv_id")
        .withColumn("fault", _detect_first_fault())
    )

    sort_keys = (
        col("turn"),
        col("role"),
        col("text"),
        col("fault").eqNullSafe(DUPLICATE),
    )
    turns_desc = flagged.sortWithinPartitions(
        "conv_id", *[column.desc() for column in sort_keys]
    )
    turns_desc = turns_desc.withColumn("turn", col("turn").cast("string"))
    with_backpointers = _map_conversations(
        turns_desc,
        partial(_compute_backpointers, costs=costs),
        f"{_TURN_SCHEMA}, pointers short, later_turns long",
    )

    turns_asc = with_backpointers.sortWithinPartitions(
        "conv_id", desc("later_turns")
    ).drop("later_turns")
    script = _map_conversations(
        turns_asc, partial(_build_edit_script, costs=costs), _SCRIPT_SCHEMA
    )
    return RepairResult(
        script.withColumns(
            {name: col(name).cast("long") for name in ("position", "turn")}
        )
    )
