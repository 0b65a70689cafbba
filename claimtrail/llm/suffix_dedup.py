"""Byte-level substring deduplication using a suffix array per shard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimtrail.llm import suffix_array
from claimtrail.llm.repeats import RepeatSearch
from claimtrail.llm.symbols import ByteSymbols


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 200,
    keep_first: bool = False,
    crowd: int = RepeatSearch.crowd,
) -> DataFrame:
    """Remove every byte covered by a substring of `window` UTF-8 bytes that also occurs at another position.

    Occurrences may be in the same text and may overlap. All are removed, unless `keep_first` retains the one with the
    lowest `doc_id` and position. Duplicates are detected on the original input and never span documents. In each shard
    (see `repeats`), they are found as runs of sorted suffixes with a common prefix of at least `window` bytes.

    Returns `docs` with `n_bytes`, `n_removed`, the maximal `removed` spans as byte offsets, the exact bytes `kept`,
    and those bytes decoded as `text`. If a span boundary splits a character, `text` omits the whole character.

    - Null text is treated as empty. Texts shorter than the window are unchanged, and there is no length limit.
    - Rows with a null `doc_id` are dropped. Empty input gives empty output.
    - Rows with the same `doc_id` and `text` count as one document and get the same result. Different texts with the
      same id are separate documents.
    - Other columns pass through, unless overwritten by an output column of the same name.
    """
    search = RepeatSearch(
        ByteSymbols,
        suffix_array.first_occurrences,
        window,
        max(window // 5, 1),
        keep_first,
        crowd,
    )
    return search.remove(docs, "n_bytes")
