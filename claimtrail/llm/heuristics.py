"""Inputs to the text quality classifier: votes from heuristic labelling functions, and hashed features.

The heuristics overlap and are individually noisy. They use no word lists and treat non-ASCII letters as lowercase.
Word likelihood is estimated from the corpus (see `spelling`).
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimtrail.llm.hashing import GOLDEN_RATIO_64, mix64
from claimtrail.llm.ragged import group_starts, group_start_mask, parent_indices
from claimtrail.llm.spelling import SpellingModel
from claimtrail.llm.symbols import WordSymbols

GOOD, ABSTAIN, BAD = 1, 0, -1
_ROWS_PER_BLOCK = 256

# Character class bit flags and their members. Any other non-whitespace character is a symbol.
LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL = (1 << bit for bit in range(6))
_CHARACTERS = {
    0: string.whitespace.encode(),
    LOWER: string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    UPPER: string.ascii_uppercase.encode(),
    DIGIT: string.digits.encode(),
    STOP: b".!?",
    PAUSE: b",;:'\"()-",
}
_KIND_OF = {
    byte: char_class
    for char_class, characters in _CHARACTERS.items()
    for byte in characters
}
_KINDS = np.array([_KIND_OF.get(byte, SYMBOL) for byte in range(256)], np.uint8)


class Features(NamedTuple):
    """A sparse CSR matrix with one row per text. The entries of row i are at `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def _blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, column indices and values in blocks of rows to keep temporaries small."""
        for start_row in range(0, len(self.bounds) - 1, _ROWS_PER_BLOCK):
            bounds = self.bounds[start_row : start_row + _ROWS_PER_BLOCK + 1]
            entries = slice(bounds[0], bounds[-1])
            yield start_row + parent_indices(np.diff(bounds)), self.columns[
                entries
            ], self.values[entries]

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        """Return the product `matrix @ column_weights`."""
        sums = np.zeros(len(self.bounds) - 1)
        for rows, columns, values in self._blocks():
            sums += np.bincount(rows, values * column_weights[columns], len(sums))
        return sums

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the product `row_weights @ matrix`."""
        sums = np.zeros(num_columns)
        for rows, columns, values in self._blocks():
            sums += np.bincount(columns, values * row_weights[rows], num_columns)
        return sums


class WordProfile:
    """Per-word attributes for a batch of texts. A word is `garbled` if it is `unlikely` or contains a symbol."""

    def __init__(self, texts: pa.Array, spelling_model: SpellingModel) -> None:
        words = WordSymbols(texts)
        char_classes = _KINDS[words.data]
        self.counts = words.lengths
        self.text = parent_indices(words.lengths)
        self.hashes = words.values
        self.sizes = words.ends - words.starts
        self.kinds = np.bitwise_or.reduceat(char_classes, words.starts)
        self.last_kind = char_classes[words.ends - 1]
        self._position = np.arange(len(self.text)) - words.bounds[self.text]
        self.unlikely = spelling_model.unlikely(words)
        self.garbled = self.unlikely | self.has(SYMBOL)

    def has(self, char_classes: int) -> np.ndarray:
        """Return whether each word contains a character from any of the given classes."""
        return self.kinds & char_classes > 0

    def _earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        return np.where(self._position >= lag, np.roll(values, lag), 0)

    def _seen_before(self, hashes: np.ndarray) -> np.ndarray:
        codes = (
            pa.array(hashes + GOLDEN_RATIO_64 * self.text.view(np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        return ~group_start_mask(np.maximum.accumulate(codes))

    @cached_property
    def stutters(self) -> np.ndarray:
        """Whether each word repeats the previous word."""
        return self.hashes == self._earlier(self.hashes, 1)

    @cached_property
    def old_word(self) -> np.ndarray:
        """Whether each word occurs earlier in the same text."""
        return self._seen_before(self.hashes)

    @cached_property
    def old_phrase(self) -> np.ndarray:
        """Whether the trigram ending at each word occurs earlier in the same text."""
        return self._seen_before(
            self.hashes
            + 3 * self._earlier(self.hashes, 1)
            + 9 * self._earlier(self.hashes, 2)
        )

    def share(self, flags: np.ndarray) -> np.ndarray:
        """Return the fraction of flagged words in each text."""
        return np.bincount(self.text, flags, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def features(self, bits: int) -> Features:
        """Hash words, word shapes and repetition types into `2 ** bits` columns of sqrt-scaled relative frequencies."""
        shapes = (
            self.kinds.astype(np.uint64) << 16 | self.last_kind.astype(np.uint64) << 8
        )
        shapes |= np.minimum(self.sizes // 2, 8).astype(np.uint64)
        # Give all garbled words the same shape so that the classifier generalizes to unseen types of noise.
        shapes[self.garbled] = SYMBOL << 16
        repeat_flags = (self.stutters + 2 * self.old_word + 4 * self.old_phrase).astype(
            np.uint64
        )
        columns = mix64(
            np.stack([self.hashes, shapes, repeat_flags]) + GOLDEN_RATIO_64
        ) >> (64 - bits)
        keys = np.sort(self.text << bits | columns.view(np.int64), axis=None)
        key_starts = group_starts(keys)
        rows = keys[key_starts] >> bits
        counts = np.diff(key_starts, append=len(keys))
        bounds = np.searchsorted(rows, np.arange(len(self.counts) + 1))
        freqs = counts / self.counts[rows]
        return Features(
            bounds,
            (keys[key_starts] & (2**bits - 1)).astype(np.int32),
            np.sqrt(freqs, dtype=np.float32),
        )


class Labeller(NamedTuple):
    """A labelling function that votes on the fraction of a text's words selected by `flags`.

    It abstains on short texts and when the fraction is outside both the `good` and `bad` ranges.
    """

    name: str
    flags: Callable[[WordProfile], np.ndarray]
    good: tuple[float, float]
    bad: tuple[float, float]
    min_words: int = 1

    def vote(self, profile: WordProfile) -> np.ndarray:
        """Return `GOOD`, `BAD` or `ABSTAIN` for each text."""
        fraction = profile.share(self.flags(profile))
        in_range = [
            (low <= fraction) & (fraction <= high)
            for low, high in (self.good, self.bad)
        ]
        return np.select(
            [profile.counts < self.min_words, *in_range], [ABSTAIN, GOOD, BAD], ABSTAIN
        )


LABELLERS = (
    Labeller(
        "plain words",
        lambda w: w.has(LOWER) & ~w.has(DIGIT) & ~w.garbled,
        good=(0.75, 1),
        bad=(0, 0.55),
    ),
    Labeller(
        "unlikely words",
        lambda w: w.unlikely,
        good=(0, 0.15),
        bad=(0.6, 1),
        min_words=4,
    ),
    Labeller(
        "words with letters",
        lambda w: w.has(LOWER | UPPER),
        good=(0.9, 1),
        bad=(0, 0.65),
        min_words=4,
    ),
    Labeller(
        "garbled words", lambda w: w.garbled, good=(0, 0.05), bad=(0.3, 1), min_words=4
    ),
    Labeller(
        "shouting",
        lambda w: w.has(UPPER) & ~w.has(LOWER),
        good=(0, 0.15),
        bad=(0.5, 1),
        min_words=4,
    ),
    Labeller(
        "bare word ends",
        lambda w: w.last_kind == LOWER,
        good=(0.6, 1),
        bad=(0, 0.45),
        min_words=20,
    ),
    Labeller(
        "sentence ends",
        lambda w: w.last_kind == STOP,
        good=(0.03, 0.3),
        bad=(0.6, 1),
        min_words=20,
    ),
    Labeller(
        "function words",
        lambda w: (w.kinds == LOWER) & (w.sizes <= 3),
        (0.15, 0.7),
        (0, 0.05),
        min_words=40,
    ),
    Labeller(
        "stuttering", lambda w: w.stutters, good=(0, 0.1), bad=(0.4, 1), min_words=8
    ),
    Labeller(
        "repeated phrases",
        lambda w: w.old_phrase,
        good=(0, 0.25),
        bad=(0.6, 1),
        min_words=20,
    ),
    Labeller(
        "fresh prose",
        lambda w: w.has(LOWER) & ~w.garbled & ~w.old_phrase,
        (0.7, 1),
        (0, 0.35),
        min_words=8,
    ),
)
