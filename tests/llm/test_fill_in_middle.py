"""Test fill-in-the-middle (FIM) against a reference implementation and check its round trip. All text is synthetic."""

import hashlib
import random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit

from claimtrail.llm import queries
from claimtrail.llm.fill_in_middle import (
    CODE_POINT,
    GRAPHEME,
    LINE,
    WORD,
    SentinelTokens,
    UnitSplitter,
    apply_fill_in_middle,
    restore_original_text,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_df,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

UNITS = [CODE_POINT, GRAPHEME, WORD, LINE]
TEXT_FRAGMENTS = [*"ab \n\r\t<>PSMé😀\u0301\u200d\x00", "<P", "M>", "🇫🇷"]
RESULT_COLUMNS = ("doc_id", "text", "n", "form", "prefix_chars", "middle_chars")


def expected_fim_row(doc_id, text, unit=CODE_POINT) -> tuple:
    text = text or ""
    units = regex.findall(unit, text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    split_hash_a, split_hash_b, rate_hash, form_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or regex.search("<[PSM]>", text)
        or rate_hash % 100 >= 90
    ):
        return doc_id, text, len(units), "plain", None, None
    low, high = sorted(
        [split_hash_a % (len(units) + 1), split_hash_b % (len(units) + 1)]
    )
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if form_hash % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, f"{context}<M>{middle}", len(units), form, len(prefix), len(middle)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    st.sampled_from(UNITS),
    st.sampled_from([1, 2, 7, 1000]),
    st.lists(st.integers(0, 2**32), min_size=2, max_size=2),
)
def test_splits_on_unit_boundaries_for_any_chunk_size(
    text, unit, chunk_size, random_values
):
    units = regex.findall(unit, text)
    offsets = sorted(
        len("".join(units[: value % (len(units) + 1)])) for value in random_values
    )
    assert UnitSplitter(unit, chunk_size).cut(text, random_values) == (
        len(units),
        *offsets,
    )


@pytest.mark.parametrize("unit", UNITS)
def test_matches_reference_and_round_trips(spark, unit):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))))
        for doc_id in range(-50, 400)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a <S> b"),
        (4, "twice"),
        (4, "twice"),
        (2**63 - 1, "last"),
    ]
    fim_df = apply_fill_in_middle(
        create_df(spark, rows).withColumn("original", coalesce("text", lit(""))), unit
    )
    assert_same_rows(
        collect_sorted_rows(fim_df, *RESULT_COLUMNS),
        [expected_fim_row(*row, unit) for row in rows],
    )
    assert fim_df.filter(
        restore_original_text(col("text"), col("form")) == col("original")
    ).count() == len(rows)


def test_splits_long_text_without_truncation(spark):
    text = generate_text(random.Random(1), 1000) * 400
    assert collect_sorted_rows(
        apply_fill_in_middle(create_df(spark, [(1, text)])), *RESULT_COLUMNS
    ) == [expected_fim_row(1, text)]


def test_handles_passthrough_columns_empty_input_and_invalid_utf8(spark):
    docs = with_conflicting_columns(create_df(spark, [(1, "some text")]))
    docs = docs.selectExpr("*", "0 AS form", "0 AS draws", "0 AS cuts")
    quoted_cols = [f"`{name}`" for name in CONFLICTING_COLUMN_NAMES]
    expected = (*expected_fim_row(1, "some text"), 0, 0, *CONFLICTING_COLUMN_NAMES)
    assert collect_sorted_rows(
        apply_fill_in_middle(docs), *RESULT_COLUMNS, "draws", "cuts", *quoted_cols
    ) == [expected]
    assert apply_fill_in_middle(docs.limit(0)).collect() == []
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted_rows(
        apply_fill_in_middle(invalid_utf8_df), *RESULT_COLUMNS
    ) == [expected_fim_row(1, "a\ufffdb")]


def test_rates_seed_and_sentinels_are_configurable(spark):
    docs = create_df(spark, [(doc_id, "def f(<P>): pass") for doc_id in range(200)])
    sentinels = SentinelTokens("[pre]", "[suf]", "[mid]")
    fim_df = apply_fill_in_middle(
        docs, percent=100, suffix_first_percent=100, sentinels=sentinels, seed=2
    )
    restored_df = fim_df.select(
        "form",
        fim_df.text.startswith("[suf]"),
        restore_original_text(fim_df.text, fim_df.form, sentinels),
    )
    assert set(collect_sorted_rows(restored_df)) == {("spm", True, "def f(<P>): pass")}
    assert set(
        collect_sorted_rows(
            apply_fill_in_middle(docs, percent=0, sentinels=sentinels), "form"
        )
    ) == {("plain",)}


def test_rejects_invalid_settings(spark):
    for sentinels in (
        ("<a>", "<a>", "<b>"),
        ("ab", "bc", "d"),
        ("aa", "b", "c"),
        ("", "b", "c"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            SentinelTokens(*sentinels)
    with pytest.raises(ValueError, match="may be empty"):
        apply_fill_in_middle(create_df(spark, []), unit="a*")
    with pytest.raises(ValueError, match="not a sequence of units"):
        UnitSplitter("a").cut("aab", [0, 1])


def test_query_evaluates_udf_once_without_shuffle(spark, sample_data):
    plan = physical_plan(queries.fill_in_middle(spark, sample_data))
    assert "Exchange" not in plan and plan.count("locate_cuts(") == 1
