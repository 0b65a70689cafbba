"""Vectorized byte-level BPE pre-tokenization for batches of UTF-8 text.

The tokenizer splits on a regular expression over four character classes. Each split point depends only on a character
and its near neighbours, so all of them can be found by comparing shifted arrays:

- A pre-token is a run of letters, numbers, whitespace or other symbols.
- The last whitespace character before non-whitespace is split from its run. A plain space prefixes the next pre-token.
- An apostrophe at the start of a pre-token forms a complete pre-token with a following English contraction suffix.
"""

from __future__ import annotations

import sys

import numpy as np
import tiktoken
from tokenizers.pre_tokenizers import ByteLevel

from claimtrail.llm.ragged import group_start_mask

_UNSEEN, _LETTER, _NUMBER, _SIGN, _WHITE_SPACE = range(5)
_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE_SPACE: r"\s"}
# Contraction suffixes that byte-level BPE keeps attached to an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    """Finds pre-tokens exactly as the `tokenizers` library does.

    Unicode tables vary between versions, so each new character is classified by probing the library, then cached.
    """

    def __init__(self) -> None:
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def cut(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets of pre-token boundaries in `data`. `bounds` must delimit valid UTF-8 texts."""
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        char_classes = self._kinds_of(code_points)
        is_text_boundary = np.zeros(len(offsets), bool)
        is_text_boundary[np.searchsorted(offsets, bounds)] = True
        is_split = is_text_boundary | np.append(group_start_mask(char_classes), True)

        is_whitespace = char_classes == _WHITE_SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_split[last_whitespace] = True
        is_split[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        return offsets[is_split]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[code_points]
        cache_misses = np.flatnonzero(char_classes == _UNSEEN)
        for code_point in np.unique(code_points[cache_misses]):
            self._kinds[code_point] = self._kind_of(chr(code_point))
        char_classes[cache_misses] = self._kinds[code_points[cache_misses]]
        return char_classes

    def _kind_of(self, character: str) -> int:
        matches = (
            char_class
            for char_class, example in _EXAMPLES.items()
            if len(self._split(example + character)) == 1
        )
        return next(matches, _WHITE_SPACE)


class RankFilePreTokenizer(PreTokenizer):
    """Pre-tokenizer using the Unicode tables of `tiktoken`. Relies on `tiktoken` encoding only pattern matches."""

    def __init__(self) -> None:
        super().__init__()
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        self._probes = {
            char_class: tiktoken.Encoding(
                "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
            )
            for char_class, pattern in _PATTERNS.items()
        }

    def _kind_of(self, character: str) -> int:
        return next(
            (
                char_class
                for char_class, probe in self._probes.items()
                if probe.encode_ordinary(character)
            ),
            _SIGN,
        )
