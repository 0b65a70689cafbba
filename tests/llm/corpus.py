"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi ren tu sa vor el nï dru pa ché wo lin".split()
_STOP_WORDS = "a of to in the and is it".split()

# Intermediate and output column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row start end variant owner anchor spans kept score digest bucket class_id size stream length item offset "
    "sequence_id rank part place host noise band floor group copies rows words taken n_removed odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences with `num_words` synthetic words in total."""
    words, starts_sentence = [], True
    for position in range(num_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        ends_sentence = rng.random() < 0.1 or position == num_words - 1
        words.append(
            (word.capitalize() if starts_sentence else word) + "." * ends_sentence
        )
        starts_sentence = ends_sentence
    return " ".join(words)


def compute_shingle_weights(shingles: Iterable) -> Counter:
    """Weight each shingle by its sublinear term frequency, 1 + log(count)."""
    return Counter(
        {shingle: 1 + math.log(count) for shingle, count in Counter(shingles).items()}
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from `rows`."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMN_NAMES`, with the name as its value."""
    return rows.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
