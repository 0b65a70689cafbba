"""Encode batches of texts as token ids using a `tokenizers` definition file."""

from __future__ import annotations

import codecs
import json
import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimtrail.llm.batches import to_binary_array, flatten_to_bytes
from claimtrail.llm.ragged import lengths_to_bounds, concat_ranges

ID_TYPE = np.dtype("<u4")

_CHUNK_CACHE_SIZE = 2**19
_MAX_CACHED_CHUNK_BYTES = 48

_PUNCTUATION = b".,;:!?"
# Byte-level BPE maps visible bytes to their Latin-1 characters, and all other bytes to code points from U+0100 up.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte)
    for byte in range(256)
)


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE vocabulary under `TOKENIZER_DIR`."""
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _is_plain_byte_level(settings: dict) -> bool:
    """Return whether the tokenizer splits text as `_token_starts` assumes and chunking cannot break an added token."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    unsafe_to_split = [
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].isalpha()
        or set(token["content"].encode()) & set(b" \n" + _PUNCTUATION)
        for token in settings.get("added_tokens") or []
    ]
    return (
        settings.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(unsafe_to_split)
    )


def _token_starts(data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask over `data[1:-1]` marking bytes that are guaranteed to start a byte-level BPE token."""
    # Only characters up to U+00FF are classified. U+00C0 to U+00FF are all letters, except U+00D7 and U+00F7.
    is_accented_lead = data == 0xC3
    is_accented_trail = (
        np.roll(is_accented_lead, 1)
        & (data != "×".encode()[1])
        & (data != "÷".encode()[1])
    )
    is_letter = ((data | 0x20) >= ord("a")) & (
        (data | 0x20) <= ord("z")
    ) | is_accented_trail
    current = data[1:-1]
    is_visible = (data > 0x20) & (data < 0x7F) | is_accented_lead | is_accented_trail
    is_start = (current == 0x20) & (
        is_visible[:-2] | is_visible[2:] & ~is_text_start[2:-1]
    )
    is_start |= is_letter[:-2] & np.logical_or.reduce(
        [current == mark for mark in _PUNCTUATION]
    )
    is_line_end = is_visible[:-2] & (current == 0x0A)
    is_start[1:] |= is_line_end[:-1] & is_visible[2:-1]
    return is_start | is_line_end


class Encoder:
    """Caching encoder that returns the same ids as the tokenizer without its post-processing template.

    Texts are split at guaranteed token boundaries into roughly word-sized chunks. Most chunks repeat, so caching their
    ids makes encoding several times faster on prose. If no split is known to be safe, texts are tokenized whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._is_plain = _is_plain_byte_level(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null text is treated as empty."""
        data, offsets = flatten_to_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        if self._is_plain:
            is_split[1:-2] |= _token_starts(data, is_split)
        splits = np.flatnonzero(is_split)

        chunks = to_binary_array(data, splits).dictionary_encode()
        get_cached = self._known.get
        encoded = [
            get_cached(chunk) or self._learn(chunk)
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_table = np.frombuffer(b"".join(encoded), np.uintc).astype(
            ID_TYPE, copy=False
        )
        token_counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // id_table.itemsize
        )
        chunk_indices = chunks.indices.to_numpy()
        ids = id_table[
            concat_ranges(
                lengths_to_bounds(token_counts)[chunk_indices],
                token_counts[chunk_indices],
            )
        ]
        return (
            ids,
            lengths_to_bounds(token_counts[chunk_indices])[
                np.searchsorted(splits, offsets)
            ],
        )

    def _learn(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        # A single Latin, Greek or Cyrillic word can skip pre-tokenization, which costs more than the BPE merges.
        if (
            self._is_plain
            and text.removeprefix(" ").isalpha()
            and (text.isascii() or max(text) < "\u0500")
        ):
            ids = [
                token.id
                for token in self._model.tokenize(
                    codecs.charmap_decode(chunk, "strict", _BYTE_LEVEL_ALPHABET)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            if len(self._known) >= _CHUNK_CACHE_SIZE:
                self._known.clear()
            self._known[chunk] = packed
        return packed


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the per-worker encoder, whose chunk cache is reused across tasks."""
    return Encoder(definition)
