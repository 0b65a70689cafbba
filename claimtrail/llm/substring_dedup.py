"""Word-level substring deduplication using a compressed FM-index per shard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimtrail.llm import fm_index
from claimtrail.llm.repeats import RepeatSearch
from claimtrail.llm.symbols import WordSymbols


def remove_repeated_words(
    docs: DataFrame, window: int = 20, crowd: int = RepeatSearch.crowd
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then position, and the first is kept. Words are compared exactly, ignoring the
    whitespace between them, and duplicates are detected on the original input. Each shard's passages (see `repeats`)
    are streamed through its FM-index, and matches are located wherever a matching statistic reaches `window`.

    Returns `docs` with the deduplicated `text`, `n_words`, `n_removed`, and the maximal `removed` spans as word
    offsets. Whitespace adjacent to a removed span is preserved.

    - Null text is treated as empty. Texts shorter than the window are unchanged, and there is no length limit.
    - Rows with a null `doc_id` are dropped. Empty input gives empty output.
    - Rows with the same `doc_id` and `text` count as one document and get the same result. Different texts with the
      same id are separate documents, ordered by text hash.
    - Other columns pass through, unless overwritten by an output column of the same name.
    """
    search = RepeatSearch(
        WordSymbols,
        fm_index.first_occurrences,
        window,
        max(window // 3, 1),
        True,
        crowd,
    )
    return search.remove(docs, "n_words").drop("kept")
