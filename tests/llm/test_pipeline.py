"""Test each stage of the corpus pipeline on synthetic documents with known outcomes."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, raise_error

import corpus_pipeline
from claimtrail.session import checkpointed
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_packing import count_gapless_sequences, expected_chunks
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(random.Random(1), 60)


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(0)
    clean = {
        doc_id: generate_text(rng, rng.randint(100, 400)) for doc_id in range(100)
    } | {100: generate_text(rng, 30_000)}
    # Synthetic, deliberately corrupted text.
    low_quality = {
        200 + i: generate_text(rng, 80).upper().replace(" ", "!! " if i % 2 else "$$$ ")
        for i in range(12)
    }
    duplicates = {300: clean[0], 301: clean[1] + " One more."}
    with_shared_passage = {
        400 + i: f"{generate_text(rng, 150)} {PASSAGE} {generate_text(rng, 150)}"
        for i in range(3)
    }
    return clean | low_quality | duplicates | with_shared_passage | {500: None, 501: ""}


@pytest.fixture(scope="module")
def results(spark, texts) -> dict:
    rows = [
        (doc_id, text, None, [None, "a", "b", "b"][doc_id % 4], None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark, [*rows, rows[5], (None, texts[6], "en", "a", 1)], DOCUMENTS_SCHEMA
        )
    )
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = checkpointed(stage(spark, docs_df, ""), name)
    return stage_outputs


def test_all_stages_except_last_preserve_input_schema(results):
    assert all(
        df.dtypes == results["input"].dtypes for df in list(results.values())[:-1]
    )
    passthrough_df = (
        results["source_mixing"].select("score", "kept", "`odd.name`").distinct()
    )
    assert collect_sorted_rows(passthrough_df) == [("score", "kept", "odd.name")]


def test_removes_low_quality_documents_then_duplicates(results):
    high_quality_ids = {*range(101), 300, 301, 400, 401, 402}
    assert {
        doc_id
        for (doc_id,) in collect_sorted_rows(results["quality_classifier"], "doc_id")
    } == high_quality_ids | {None}
    assert collect_sorted_rows(results["minhash_dedup"], "doc_id") == [
        (doc_id,) for doc_id in sorted(high_quality_ids - {300, 301})
    ]


def test_removes_duplicate_passages_and_preserves_other_texts(results, texts):
    for doc_id, text, n_chars in collect_sorted_rows(
        results["suffix_array_dedup"], "doc_id", "text", "n_chars"
    ):
        assert n_chars == len(text)
        assert (
            text == texts[doc_id]
            if doc_id < 400
            else 0 <= len(texts[doc_id]) - len(PASSAGE) - len(text) < 20
        )


def test_mixed_word_counts_match_source_weights(results):
    before, after = Counter(), Counter()
    for word_counts, stage in (
        (before, "suffix_array_dedup"),
        (after, "source_mixing"),
    ):
        for source, text in collect_sorted_rows(results[stage], "source", "text"):
            word_counts[source] += len(split_words(text))
    for weight, source in enumerate(["a", "b", None], 1):
        assert after[source] == pytest.approx(before.total() * weight / 6, abs=1)


def test_every_mixed_row_is_packed(results):
    packed_df = results["best_fit_packing"]
    mixed_rows = collect_sorted_rows(results["source_mixing"], "doc_id", "text")
    chunks = collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
    assert Counter(chunks) == Counter(expected_chunks(mixed_rows, 1024))
    count_gapless_sequences(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 1024
    )


def test_sequences_have_contiguous_text_distinct_documents_and_one_shard(results):
    deduplicated_texts = dict(
        collect_sorted_rows(results["suffix_array_dedup"], "doc_id", "text")
    )
    mixed_rows = collect_sorted_rows(results["source_mixing"], "doc_id", "text")
    assert all(
        text in deduplicated_texts[doc_id] for doc_id, text in mixed_rows
    ) and len(mixed_rows) > len(set(mixed_rows))
    chunks = collect_sorted_rows(
        results["best_fit_packing"], "row_id", "piece", "doc_id", "sequence_id", "shard"
    )
    assert (
        len({row[:2] for row in chunks})
        == len({row[2:4] for row in chunks})
        == len(chunks)
    )
    assert len({row[3:] for row in chunks}) == len({row[3] for row in chunks})


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    stage_calls = []

    def filter_even_ids(spark, docs, data_dir):
        stage_calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_once_then_halve_ids(spark, docs, data_dir):
        stage_calls.append("halved")
        halved_id = (
            raise_error("stopped").cast("long")
            if stage_calls.count("halved") == 1
            else expr("doc_id div 2")
        )
        return docs.withColumn("doc_id", halved_id)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("halved", fail_once_then_halve_ids)],
    )
    input_dir, other_input_dir, target_dir = (
        str(tmp_path / name) for name in ("data", "other", "target")
    )
    for directory in (input_dir, other_input_dir):
        create_df(spark, enumerate("abcde")).write.parquet(
            f"{directory}/documents.parquet"
        )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, input_dir, target_dir)

    corpus_pipeline.main(["--data", input_dir, "--target", target_dir])
    assert capsys.readouterr().out.splitlines() == [
        f"3 {target_dir}/even/attempt-1",
        f"3 {target_dir}/halved/attempt-2",
    ]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, f"{input_dir}/", target_dir)
    ) == [(0, "a"), (1, "c"), (2, "e")]
    assert stage_calls == ["even", "halved", "halved"]
    with pytest.raises(ValueError, match="other settings"):
        corpus_pipeline.run(spark, other_input_dir, target_dir)
