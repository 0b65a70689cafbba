"""Test chat formatting against a reference implementation that compares whole conversations. All data is synthetic."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest

from claimtrail.llm import queries
from claimtrail.llm.__main__ import main
from claimtrail.llm.chat import ChatTemplate, format_chats
from claimtrail.session import checkpointed, clone_session, checkpoint_to_parquet
from tests.llm.corpus import (
    create_df,
    physical_plan,
    read_rows,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, collect_sorted_rows

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_chats(rows):
    chats = {}
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id] = (*chats.get(conv_id, ()), (role, text))
    prefixes = {chat[:size] for chat in chats.values() for size in range(len(chat))}
    counts = Counter(chats.values())
    first_ids = {
        chat: conv_id
        for conv_id, chat in reversed(chats.items())
        if chat not in prefixes
    }
    return {
        (conv_id, counts[chat]): "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
        )
        for chat, conv_id in first_ids.items()
    }


def collect_full_texts(chats):
    texts = {}
    for conv_id, copies, _, text in collect_sorted_rows(
        chats, "conv_id", "copies", "part", "text"
    ):
        texts[conv_id, copies] = texts.get((conv_id, copies), "") + text
    return texts


def test_query_formats_all_conversations_without_python_udfs(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(
        "claimtrail.llm.chat.checkpointed", checkpoint_spy := Mock(wraps=checkpointed)
    )
    chats = queries.chat_formatting(spark, sample_data)
    turns = read_rows(sample_data, "conversations", "conv_id", "turn", "role", "text")
    assert collect_full_texts(chats) == expected_chats(turns)
    plans = "".join(
        map(
            physical_plan,
            [chats, *(call.args[0] for call in checkpoint_spy.call_args_list)],
        )
    )
    assert "LeftAnti" in plans and not re.search("Python|Arrow|Pandas", plans)


@pytest.mark.parametrize(
    ("settings", "sieve"),
    [({}, "BroadcastHashJoin.*LeftSemi"), (NO_BROADCASTS, "might_contain")],
)
def test_filters_snapshot_texts_before_shuffle(spark, tmp_path, settings, sieve):
    session = clone_session(spark, settings)
    rows = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id in range(30)
        for turn in range(conv_id + 1)
    ]
    chats = format_chats(
        checkpoint_to_parquet(
            create_df(session, rows, CHAT_LOG_SCHEMA), str(tmp_path / "log")
        )
    )
    assert re.search(sieve, physical_plan(chats)) and collect_full_texts(
        chats
    ) == expected_chats(rows)


def test_removes_snapshots_and_duplicates_but_keeps_branches(spark):
    rng, rows = random.Random(0), []
    for conv_id in range(150):
        start, step = rng.randrange(-3, 9), rng.randint(1, 3)
        turns = range(900 if conv_id == 7 else rng.randint(1, 7))
        rows += [
            (
                conv_id,
                start + step * i,
                ("user", "assistant")[i % 2],
                rng.choice(["yes", "no"]),
            )
            for i in turns
        ]
    chats = format_chats(
        create_df(spark, rows + rows[:40], CHAT_LOG_SCHEMA), part_turns=4
    )
    assert collect_full_texts(chats) == expected_chats(rows)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_part_size_is_bounded_regardless_of_turn_numbering(spark, broadcasts):
    session = spark.newSession()
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"} | (
        {} if broadcasts else NO_BROADCASTS
    )
    for name, value in settings.items():
        session.conf.set(name, value)
    messages = [f"turn {i}" for i in range(250)]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turn in [(1, 0), (2, None)]
        for text in messages
    ]
    rows += [(3, 0, "user", "again")] * 300 + [
        (4, 10**12 * i, "user", "sparse") for i in range(3)
    ]
    chats = format_chats(
        create_df(session, rows, CHAT_LOG_SCHEMA),
        ChatTemplate("", ":", "", ";"),
        part_turns=100,
    )
    actual = collect_sorted_rows(chats, "conv_id", "part", "n_turns", "copies", "text")
    assert [row[:4] for row in actual] == [
        (1, 0, 100, 2),
        (1, 1, 100, 2),
        (1, 2, 50, 2),
        (3, 0, 1, 1),
        (4, 0, 3, 1),
    ]
    assert sorted(
        text for row in actual[:3] for text in re.findall(":(.*?);", row[4])
    ) == sorted(messages)


def test_learned_spans_cover_assistant_responses(spark):
    rows = [(1, 0, "user", "héllo 😀"), (1, 1, "assistant", "hi"), (1, 2, "user", "")]
    rows.append((1, 3, "assistant", "x" * 10**6))
    chat = format_chats(create_df(spark, rows, CHAT_LOG_SCHEMA)).first()
    assert [chat.text[start:end] for start, end in chat.learned_spans] == [
        "hi<|im_end|>",
        "x" * 10**6 + "<|im_end|>",
    ]


def test_handles_nulls_ties_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "assistant", None),
        (1, 0, "user", "q"),
        (1, 1, None, "who"),
    ]
    rows.append((None, 0, "user", "no conversation"))
    chats = format_chats(
        with_conflicting_columns(create_df(spark, rows, CHAT_LOG_SCHEMA)),
        ChatTemplate("[", "]", "", ";"),
    )
    assert collect_sorted_rows(chats, "conv_id", "n_turns", "text") == [
        (1, 4, "[user]q;[assistant];[unknown]who;[user]last;")
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_df(spark, [], CHAT_LOG_SCHEMA)).isEmpty()


def test_cli_writes_query_output(spark, sample_data, tmp_path):
    main(
        ["chat_formatting", "--data", sample_data, "--output", str(tmp_path / "chats")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "chats"))
        .first()
        .text.startswith("<|im_start|>")
    )
