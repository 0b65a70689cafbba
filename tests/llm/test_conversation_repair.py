"""Test conversation repair against an exhaustive search over edit scripts. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
import tracemalloc
from collections import defaultdict, deque
from itertools import pairwise

import pytest

from claimtrail.llm import conversation_repair, queries
from claimtrail.llm.conversation_repair import repair_conversations
from claimtrail.llm.turn_edits import EditCosts
from tests.llm.corpus import (
    create_df,
    physical_plan,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def find_turn_errors(turns: list[tuple[str, str]]) -> list[str | None]:
    def detect_error(index: int, text: str) -> str | None:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated"

    return [detect_error(index, text) for index, (_, text) in enumerate(turns)]


def find_min_cost_edit_script(
    turns: list[tuple[str, str]], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Find the minimum-cost edit script by uniform-cost search, breaking ties lexicographically."""
    errors = find_turn_errors(turns)
    heap = [(0, "", (), 0)]
    while True:
        cost, audit, repaired, index = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((costs.delete, "D", []))
            if errors[index] in (None, "truncated"):
                penalty = costs.truncated if errors[index] else 0
                edits.append((penalty, "K", [turns[index]]))
                edits += [
                    (costs.rerole + penalty, "R", [(role, turns[index][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op,
                    (*repaired, *new_turns),
                    index + (op != "I"),
                ),
            )


def expected_repairs(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected report rows and repaired turns."""
    logs = defaultdict(list)
    report = []
    repaired_turns = []
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            logs[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, log in logs.items():
        turns, turn_numbers = [row[2:] for row in sorted(log)], {
            turn for has_number, turn, *_ in log if has_number
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        error_counts = map(
            find_turn_errors(turns).count, ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_edit_script(turns, costs)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report.append(
            (conv_id, gaps, *error_counts, invalid_transitions, cost, audit, digest)
        )
        repaired_turns += [
            (conv_id, position, *turn) for position, turn in enumerate(repaired)
        ]
    return report, repaired_turns


def generate_malformed_log(seed: int, num_conversations: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \n\v",
        "\xa0",
        "Cut of",
        "Why?",
        "Why? \f",
        "Très bien!",
        *[f"Line {n}." for n in range(12)],
    ]
    turn_numbers = [None, -3, *range(9), 2**60 + 1, 2**60 + 3]
    keys = [None, *range(2**60, 2**60 + num_conversations)]
    return [
        (key, *map(rng.choice, (turn_numbers, roles, texts)))
        for key in keys
        for _ in range(rng.randint(1, 6))
    ]


@pytest.fixture
def tiny_batches(spark):
    """Return a session with Arrow batches small enough that conversations cross batch boundaries."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    return session


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=3, insert=2, truncated=1)]
)
def test_selects_min_cost_script_with_lexicographic_tie_break(tiny_batches, costs):
    rows = generate_malformed_log(0, 300)
    rows += rows[::17]
    log_df = with_conflicting_columns(
        create_df(tiny_batches, rows, CHAT_LOG_SCHEMA)
    ).selectExpr("*", "1 AS fault", "1 AS pointers")
    repair = repair_conversations(log_df, costs)
    expected_report, expected_turns = expected_repairs(rows, costs)
    assert_same_rows(repair.report().collect(), expected_report)
    assert_same_rows(repair.turns().collect(), expected_turns)


def test_script_records_edit_for_each_turn(spark):
    roles = (
        ["user", "assistant"] * 5
        + ["user", "user"]
        + ["assistant", "user"] * 5
        + ["assistant"]
    )
    rows = [
        ("chat", turn, role, f"Line {turn}.") for turn, role in enumerate(roles)
    ] + [("chat", 0, "user", "")]
    log_df = create_df(
        spark, rows, CHAT_LOG_SCHEMA.replace("conv_id long", "conv_id string")
    )
    edits_df = repair_conversations(log_df, EditCosts(delete=9)).script.filter(
        "edit <> 'K'"
    )
    assert collect_sorted_rows(
        edits_df,
        "step",
        "edit",
        "cost",
        "position",
        "role",
        "text",
        "turn",
        "logged_role",
        "fault",
    ) == [
        (0, "D", 9, None, None, "", 0, "user", "blank"),
        (12, "I", 5, 11, "assistant", "", None, None, None),
    ]


def test_first_edit_depends_on_last_turn_of_long_conversation(spark):
    session, size = spark.newSession(), 60_001
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    columns = (
        "id AS turn",
        "'user' AS role",
        "concat(repeat('la ', if(id = 5, 1000000, 1)), id, '.') AS text",
    )
    log_df = session.range(size).selectExpr(
        "explode(if(id = 0, array(1L), array(1L, 2L))) AS conv_id", *columns
    )
    edit_pairs = "KR" * (size // 2)
    report_df = repair_conversations(log_df).report()
    assert collect_sorted_rows(report_df, "conv_id", "cost", "audit") == [
        (1, size // 2 + 2, "D" + edit_pairs),
        (2, size // 2, edit_pairs),
    ]


def test_streaming_repair_uses_constant_memory():
    turns = ((str(turn), "user", f"Line {turn}.", None) for turn in range(20_000))
    backpointer_rows = (
        row[:-1]
        for row in conversation_repair._compute_backpointers(turns, EditCosts())
    )
    tracemalloc.start()
    deque(
        conversation_repair._build_edit_script(backpointer_rows, EditCosts()), maxlen=0
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100_000


def test_handles_empty_input_and_validates_costs(spark):
    repair = repair_conversations(create_df(spark, [], CHAT_LOG_SCHEMA))
    assert repair.report().collect() == repair.turns().collect() == []
    with pytest.raises(ValueError, match="cannot be free"):
        EditCosts(insert=0)


def test_query_repairs_all_conversations_with_one_shuffle(spark, sample_data):
    script_df = queries.conversation_repair(spark, sample_data)
    assert physical_plan(script_df).count("Exchange") == 1
    _, expected_turns = expected_repairs(
        read_rows(sample_data, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_same_rows(
        collect_sorted_rows(
            script_df.filter("edit <> 'D'"), "conv_id", "position", "role", "text"
        ),
        expected_turns,
    )
