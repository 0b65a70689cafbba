"""Tests for token counts against the `tokenizers` and `tiktoken` libraries. All texts are synthetic."""

import base64
import json
import random
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from claimtrail.llm import queries, token_counts
from claimtrail.llm.batches import flatten_to_bytes
from claimtrail.llm.merges import MergeTable
from claimtrail.llm.pretokens import PreTokenizer
from claimtrail.llm.token_counts import TokenCounter, count_tokens
from claimtrail.llm.tokens import default_tokenizer_file
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_df,
    physical_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.!<|>7½²éİ中😀\u0301\x00",
    "  ",
    "<|endoftext|>",
    "<|end",
    "the",
    "ing",
]
TEXT_FRAGMENTS += ["s", "t", "re", "ve", "m", "ll", "d", "S", "l", "r", "'", "'"]
TEXTS = st.lists(
    st.one_of(st.sampled_from(TEXT_FRAGMENTS), st.characters(codec="utf-8")),
    max_size=25,
).map("".join)
# Pre-tokenization regex for byte-level BPE.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(Path(default_tokenizer_file()).read_text(encoding="utf-8"))


def reference_token_counts(tokenizer: Tokenizer, texts) -> list[int]:
    return [
        len(enc)
        for enc in tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_pre_tokens_and_counts_match_reference(library, counter, texts):
    data, offsets = flatten_to_bytes(pa.array(texts, pa.string()))
    actual = [
        bytes(data[start:end]).decode()
        for start, end in pairwise(PreTokenizer().cut(data, offsets))
    ]
    assert actual == [
        text[a:b]
        for text in texts
        for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert counter.count(
        pa.array(texts, pa.string())
    ).tolist() == reference_token_counts(library, texts)


def test_counts_match_reference_across_unicode_ranges(library, counter):
    characters = [
        chr(codepoint)
        for codepoint in range(0, 0x32000, 7)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [f"a{c}'s 1{c}2 {c}{c} .{c}\n\n{c}" for c in characters]
    assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
        library, texts
    )


def test_counts_match_reference_for_long_words(library, counter):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 20_000).replace(" ", "").replace(".", ""),
        "".join(rng.choices("ACGT", k=100_000)),
    ]
    texts += [
        prefix + c * size
        for prefix in ("", "b", "x ")
        for c in "a-=0 \n"
        for size in (127, 128, 129, 5001)
    ]
    texts += ["".join(rng.choice("-=*._") * rng.randint(1, 300) for _ in range(300))]
    texts += ["".join(rng.choices(string.ascii_letters, k=50_000))]
    assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
        library, texts
    )


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_reference_bpe_for_random_merge_tables(library, seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 5:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {
        token: i
        for i, token in enumerate(
            dict.fromkeys([*tokens, *library.pre_tokenizer.alphabet()])
        )
    }
    words = [
        "".join(rng.choice("abc") * rng.choice([1, 1, 1, 2, 17]) for _ in range(size))
        for size in range(120)
    ]
    data, offsets = flatten_to_bytes(pa.array(words))
    model = models.BPE(vocabulary, merges)
    counts = MergeTable(vocabulary, merges).count_symbols(data, np.diff(offsets))
    assert counts.tolist() == [len(model.tokenize(word)) for word in words]


def test_slicing_long_texts_preserves_counts(library, counter, monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 50)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=size))
        for size in (0, 3, 2000, 10, 0, 500)
    ]
    assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
        library, texts
    )


def test_counts_edge_case_rows_and_preserves_other_columns(spark, library):
    texts = [None, "", " ", "twice", "twice", "a<|endoftext|>b", " a" * 512, " a" * 513]
    texts.append(generate_text(random.Random(3), 300_000))
    rows = list(zip([1, 2, None, 4, 4, 4, 5, 6, 7], texts))
    docs_df = with_conflicting_columns(create_df(spark, rows)).selectExpr(
        "*", "'old' AS n_tokens", "'old' AS N_BYTES"
    )
    counts_df = count_tokens(docs_df)
    expected_counts = reference_token_counts(library, texts)
    expected = [
        (doc_id, len((text or "").encode()), n, n > 512)
        for (doc_id, text), n in zip(rows, expected_counts)
    ]
    assert_same_rows(
        collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"),
        expected,
    )
    assert set(
        collect_sorted_rows(
            counts_df, *[f"`{name}`" for name in CONFLICTING_COLUMN_NAMES]
        )
    ) == {tuple(CONFLICTING_COLUMN_NAMES)}
    assert count_tokens(docs_df.limit(0)).collect() == []


def test_invalid_utf8_counts_as_replacement_character(spark, library):
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_sorted_rows(count_tokens(docs_df), "n_bytes", "n_tokens") == [
        (3, *reference_token_counts(library, ["a\ufffdb"]))
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_counts_match_tiktoken(spark, sample_data, name):
    path = Path(default_tokenizer_file()).with_name(name)
    rng = random.Random(4)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    words = [token.decode(errors="ignore") for token in ranks]
    characters = [
        chr(codepoint)
        for codepoint in range(0, 0x32000, 23)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        None,
        "",
        *(text for (text,) in read_rows(sample_data, "documents", "text")),
    ]
    texts += [
        "".join(rng.choices(fragments, k=12))
        for fragments in (TEXT_FRAGMENTS, words)
        for _ in range(3000)
    ]
    texts += [f"a{c}'s 1{c}2 {c}{c} .{c}\n\n{c}" for c in characters] + [
        c * 3001 for c in "a-0 я中"
    ]
    counts_df = count_tokens(
        create_df(spark, list(enumerate(texts))).coalesce(1), tokenizer_file=str(path)
    )
    expected = [len(encoding.encode_ordinary(text or "")) for text in texts]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(expected)
    )


def test_rejects_rank_file_with_unreachable_token():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    with pytest.raises(ValueError, match="two earlier ones"):
        TokenCounter(
            "\n".join(
                f"{base64.b64encode(token).decode()} {rank}"
                for rank, token in enumerate(tokens)
            )
        )


def test_rejects_unsupported_tokenizers(spark, library):
    with pytest.raises(ValueError, match="plain byte-level"):
        count_tokens(
            create_df(spark, []),
            tokenizer_file=Path(default_tokenizer_file()).with_name(
                "word_bpe_49k.json"
            ),
        )
    tokenizer_config = json.loads(library.to_str())
    tokenizer_config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="after all merges"):
        TokenCounter(json.dumps(tokenizer_config))


def test_query_counts_every_document_without_shuffle(spark, library, sample_data):
    doc_ids, texts = zip(*read_rows(sample_data, "documents", "doc_id", "text"))
    counts_df = queries.token_counts(spark, sample_data)
    assert (
        counts_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert dict(collect_sorted_rows(counts_df, "doc_id", "n_tokens")) == dict(
        zip(doc_ids, reference_token_counts(library, texts))
    )
    assert (
        "Exchange" not in physical_plan(counts_df)
        and physical_plan(counts_df).count("tokens_in(") == 1
    )
