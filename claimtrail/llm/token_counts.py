"""Count byte-level BPE tokens per text using rank-synchronous array merging.

Each task splits about a megabyte of text at a time into pre-tokens (see `pretokens`), applies vectorized merges to the
distinct ones (see `merges`), and counts the remaining symbols. Token ids are not materialized, and there is no shuffle.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length

from claimtrail.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    make_arrow_udf,
    flatten_to_bytes,
)
from claimtrail.llm.merges import MergeTable
from claimtrail.llm.pretokens import PreTokenizer, RankFilePreTokenizer
from claimtrail.llm.ragged import lengths_to_bounds, group_starts
from claimtrail.llm.rank_files import parse_rank_file
from claimtrail.llm.tokens import default_tokenizer_file

# Whitespace after a visible ASCII character always starts a pre-token, regardless of the surrounding context.
_SAFE_SPLIT_PATTERN = re.compile(rb"(?<=[!-~])[ \t\n\r]")
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _require_plain_byte_level(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    unsupported = [
        settings.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS]
    unsupported += [
        token[name]
        for token in settings.get("added_tokens", ())
        for name in _UNSUPPORTED_TOKEN_OPTIONS
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only plain byte-level BPE can be counted: no normalizer, prefix space, affixes or dropout"
        )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_bounds(values)[offsets])


class TokenCounter:
    """Token counter for the tokenizer file contents given in `definition`.

    For JSON, counts match `tokenizers` without its post-processing template. For a rank file, they match `tiktoken`
    with the standard byte-level pattern and no special tokens.
    """

    def __init__(self, definition: str) -> None:
        if definition.lstrip().startswith("{"):
            self._read_json(definition)
        else:
            self._merges = parse_rank_file(definition)
            self._pre_tokenizer = RankFilePreTokenizer()
            self._added_pattern = ""

    def _read_json(self, definition: str) -> None:
        settings = json.loads(definition)
        _require_plain_byte_level(settings)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in settings["model"]["merges"]
        ]
        self._merges = MergeTable(settings["model"]["vocab"], merges)
        self._pre_tokenizer = PreTokenizer()
        added_tokens = sorted(
            (token["content"] for token in settings.get("added_tokens", ())),
            key=len,
            reverse=True,
        )
        self._added_pattern = "|".join(map(re.escape, added_tokens))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. An added token counts as one, and null text has zero tokens."""
        if not self._added_pattern:
            return self._count_plain(texts)
        parts = pc.split_pattern_regex(texts.fill_null(""), self._added_pattern)
        part_counts = parts.value_lengths().to_numpy()
        return (
            _segment_sums(
                self._count_plain(parts.flatten()), lengths_to_bounds(part_counts)
            )
            + part_counts
            - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        """Count tokens one slice at a time, splitting long texts at pre-token boundaries to limit memory use."""
        data, offsets = flatten_to_bytes(texts)
        matches = (
            _SAFE_SPLIT_PATTERN.search(data.data, start, start + SLICE_BYTES)
            for start in range(0, len(data), SLICE_BYTES)
        )
        splits = np.union1d(
            offsets, np.array([match.start() for match in matches if match], np.int64)
        )
        counts = np.zeros(len(splits) - 1, np.int64)
        for start, end in pairwise(
            [*group_starts(splits[:-1] // SLICE_BYTES), len(counts)]
        ):
            counts[start:end] = self._count_slice(
                data[splits[start] : splits[end]],
                splits[start : end + 1] - splits[start],
            )
        return _segment_sums(counts, np.searchsorted(splits, offsets))

    def _count_slice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        splits = self._pre_tokenizer.cut(data, offsets)
        pre_tokens = to_binary_array(data, splits).dictionary_encode()
        distinct_data, distinct_offsets = flatten_to_bytes(pre_tokens.dictionary)
        counts = self._merges.count_symbols(distinct_data, np.diff(distinct_offsets))
        return _segment_sums(
            counts[pre_tokens.indices.to_numpy()], np.searchsorted(splits, offsets)
        )


@lru_cache(maxsize=1)
def _get_cached_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(
    docs: DataFrame, limit: int = 512, tokenizer_file: str | None = None
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` columns to `docs`, computed from `text`.

    Counts match the `tokenizers` library on the full text, with no template, truncation or padding. A special token
    appearing in the text counts as one token. `tokenizer_file` only needs to exist on the driver, which rejects
    anything other than plain byte-level BPE. It may also be a `tiktoken` rank file. Rank files do not specify
    pre-tokenization, so the rule in `pretokens` is assumed.

    - Null or empty text has zero bytes and zero tokens. Invalid UTF-8 bytes are tokenized as U+FFFD.
    - Texts and words of any length are counted in full. `over_limit` is false for exactly `limit` tokens.
    - Each input row yields one output row, including duplicates and rows without an id. Empty input gives empty output.
    - Other columns pass through, unless overwritten by an output column of the same name.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    _get_cached_counter(definition)
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            _get_cached_counter(broadcast_definition.value).count(texts), pa.int64()
        )

    text = coalesce(col("text").cast("string"), lit(""))
    n_tokens = make_arrow_udf(spark, count_batch_tokens, "long")(make_valid_utf8(text))
    with_counts = docs.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": n_tokens}
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)
