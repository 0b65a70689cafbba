"""Byte bigram model for detecting words with unlikely spellings.

No dictionary covers every language in a corpus, but each language uses relatively few letter sequences. A word is
*unlikely* if the mean surprisal of its bytes, each conditioned on the previous byte, is well above the corpus mean.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from claimtrail.llm.symbols import WordSymbols

NUM_BYTE_PAIRS = 2**16

# A word is unlikely if its mean surprisal per byte exceeds this multiple of the corpus mean.
_SURPRISAL_THRESHOLD = 2.0
# Pseudocount added to every byte pair for additive smoothing.
_PRIOR_COUNT = 0.01
# Lowercase ASCII letters, map digits to "0" and map whitespace to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(b"123456789\t\n\v\f\r", b"0" * 9 + b" " * 5).lower(), np.uint8
)


def byte_pairs(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Encode each byte and its predecessor as a bigram id. Each text in `bounds` has an implicit leading space."""
    normalized = _BYTE_NORMALIZATION_TABLE[data].astype(np.uint16)
    previous = np.append(normalized[-1:], normalized)
    previous[bounds[bounds < len(previous)]] = ord(" ")
    return previous[: len(normalized)] << 8 | normalized


class SpellingModel(NamedTuple):
    """Byte bigram model. `excess` holds each pair's surprisal minus the per-byte threshold for an unlikely word."""

    excess: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> SpellingModel:
        """Build a model from corpus counts of `byte_pairs`. If all counts are zero, no word is unlikely."""
        smoothed = counts.reshape(256, 256) + _PRIOR_COUNT
        surprisal = np.log(smoothed.sum(axis=1, keepdims=True) / smoothed)
        return cls(
            (surprisal - _SURPRISAL_THRESHOLD * np.average(surprisal, weights=smoothed))
            .astype(np.float32)
            .ravel()
        )

    def unlikely(self, words: WordSymbols) -> np.ndarray:
        """Return a mask of the `words` whose mean surprisal exceeds the threshold."""
        excess = self.excess[byte_pairs(words.data, words.byte_bounds)] * words.in_word
        return np.add.reduceat(excess, words.starts) > 0
