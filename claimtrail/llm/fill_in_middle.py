"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), which moves a span of each text to the end.

A text is a sequence of *units*, such as code points or lines. The `regex` library captures every repetition of a
group, so one full match of `(unit)*` gives both the unit count and the offset of any split point. The Python UDF
returns only the count and two offsets. Sampling, splitting, concatenation and restoration are Spark expressions.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    left,
    lit,
    make_valid_utf8,
    sha2,
    substr,
    substring_index,
    when,
)

from claimtrail.llm.batches import make_arrow_udf
from claimtrail.llm.frames import pack_row

# Patterns for common units. A word includes its trailing whitespace, and a line includes its newline.
CODE_POINT = r"(?s:.)"
GRAPHEME = r"\X"
WORD = r"\S++\s*+|\s++"
LINE = r"[^\n]*+\n|[^\n]++"

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
_RESULT_COLUMNS = ("text", "n", "form", "prefix_chars", "middle_chars")
_CUTS = pa.struct([(name, pa.int64()) for name in ("n", "low", "high")])


@dataclass(frozen=True)
class SentinelTokens:
    """Tokens that mark the start of each segment. To keep FIM reversible, none may overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        nested = any(a in b for a, b in permutations(tokens, 2))
        if nested or any(
            b.startswith(a[i:])
            for a, b in product(tokens, tokens)
            for i in range(1, len(a))
        ):
            raise ValueError(
                f"sentinels must not contain or overlap each other: {tokens}"
            )


class UnitSplitter:
    """Counts the units in a text and finds split offsets between them. `unit` must match at every position.

    A regex match uses over 100 bytes per repetition. To bound memory, units are counted in chunks of `chunk_size`
    while more than `chunk_size` code points remain, and the full match covers only the remainder.
    """

    def __init__(self, unit: str, chunk_size: int = 2**19) -> None:
        if regex.fullmatch(unit, ""):
            raise ValueError(f"the unit {unit!r} may be empty")
        self._stretch = chunk_size
        self._all_units = regex.compile(f"({unit})*+")
        self._some_units = regex.compile(f"({unit}){{1,{chunk_size}}}+")

    def cut(self, text: str, random_values: Sequence[int]) -> tuple[int, ...]:
        """Return the unit count n, then the sorted code point offsets of unit `value % (n + 1)` for each value."""
        chunk_starts, n = [0], 0
        while len(text) - chunk_starts[-1] > self._stretch and (
            match := self._some_units.match(text, chunk_starts[-1])
        ):
            chunk_starts.append(match.end())
            n += len(match.ends(1))
        if not (match := self._all_units.fullmatch(text, chunk_starts[-1])):
            raise ValueError(
                f"a text is not a sequence of units: {self._all_units.pattern}"
            )
        units_before_tail, tail_ends = n, match.ends(1)
        n += len(tail_ends)

        def get_offset(num_units: int) -> int:
            if num_units > units_before_tail:
                return tail_ends[num_units - units_before_tail - 1]
            chunk_idx, unit_idx = divmod(num_units - 1, self._stretch)
            return (
                self._some_units.match(text, chunk_starts[chunk_idx]).ends(1)[unit_idx]
                if num_units
                else 0
            )

        return n, *sorted(get_offset(value % (n + 1)) for value in random_values)


def _seeded_random_values(seed: int) -> Column:
    """Return four pseudorandom unsigned 32-bit integers derived only from `seed` and `doc_id`."""
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return array(
        *[conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    )


def apply_fill_in_middle(
    docs: DataFrame,
    unit: str = CODE_POINT,
    percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: SentinelTokens = SentinelTokens(),
    seed: int = 1,
) -> DataFrame:
    """Split about `percent` percent of the texts at two random unit boundaries and move the middle to the end.

    Returns the rows of `docs` with the new `text`, the unit count `n`, the `form`, and the code point lengths
    `prefix_chars` and `middle_chars`. The `psm` form is prefix, suffix, middle, each preceded by its sentinel. About
    `suffix_first_percent` percent of the transformed texts use `spm` instead. A `plain` text is unchanged and has null
    lengths. Sampling depends only on `seed` and `doc_id`, so splits are deterministic across task retries and reruns.

    - Null text is treated as empty. It stays plain, as do texts containing a sentinel and rows with a null `doc_id`.
    - Long texts are not truncated. Invalid UTF-8 becomes U+FFFD. Equal split points give an empty middle.
    - Each input row produces one output row. Duplicate rows give identical results, and empty input gives empty output.
    - Other columns pass through, but result columns overwrite input columns of the same name.
    """
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("a percentage must lie between 0 and 100")
    splitter = UnitSplitter(unit)

    def find_splits(
        texts: pa.Array, first_random: pa.Array, second_random: pa.Array
    ) -> pa.Array:
        random_pairs = zip(
            first_random.fill_null(0).to_pylist(),
            second_random.fill_null(0).to_pylist(),
        )
        return pa.array(
            [
                splitter.cut(text.as_py(), pair)
                for text, pair in zip(texts, random_pairs)
            ],
            _CUTS,
        )

    text, random_values, form, low, high = map(
        col, ("text", "draws", "form", "cuts.low", "cuts.high")
    )
    valid_text = make_valid_utf8(coalesce(text.cast("string"), lit("")))
    df = docs.select(
        pack_row(docs, *_RESULT_COLUMNS),
        valid_text.alias("text"),
        _seeded_random_values(seed).alias("draws"),
    )
    has_sentinel = reduce(operator.or_, map(text.contains, astuple(sentinels)))
    should_split = (text != "") & (random_values[2] % 100 < percent) & ~has_sentinel
    fim_form = when(
        random_values[3] % 100 < suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    splits = make_arrow_udf(
        docs.sparkSession, find_splits, "n long, low long, high long"
    )(text, random_values[0], random_values[1])
    df = df.withColumns(
        {"cuts": splits, "form": when(should_split, fim_form).otherwise(PLAIN)}
    )

    prefix = [lit(sentinels.prefix), left(text, low)]
    suffix = [lit(sentinels.suffix), substr(text, high + 1)]
    middle = [lit(sentinels.middle), substr(text, low + 1, high - low)]
    fim_text = (
        when(form == PREFIX_FIRST, concat(*prefix, *suffix, *middle))
        .when(form == SUFFIX_FIRST, concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    result_cols = (
        fim_text,
        col("cuts.n"),
        form,
        when(form != PLAIN, low),
        when(form != PLAIN, high - low),
    )
    return df.select(
        "row.*",
        *[column.alias(name) for name, column in zip(_RESULT_COLUMNS, result_cols)],
    )


def restore_original_text(
    text: Column, form: Column, sentinels: SentinelTokens = SentinelTokens()
) -> Column:
    """Invert `apply_fill_in_middle` for a `text` in the given `form`, using only its sentinel tokens."""

    def substring_after(token: str) -> Column:
        return substring_index(text, token, -1)

    def reassemble(prefix_end: str, suffix_end: str) -> Column:
        prefix = substring_index(substring_after(sentinels.prefix), prefix_end, 1)
        return concat(
            prefix,
            substring_after(sentinels.middle),
            substring_index(substring_after(sentinels.suffix), suffix_end, 1),
        )

    return (
        when(form == PREFIX_FIRST, reassemble(sentinels.suffix, sentinels.middle))
        .when(form == SUFFIX_FIRST, reassemble(sentinels.middle, sentinels.prefix))
        .otherwise(text)
    )
