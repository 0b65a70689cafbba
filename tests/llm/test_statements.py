"""Tests that the corpus queries expressible in SQL match their reference SQL statements."""

import math
import random

import duckdb
import pytest

from claimtrail.llm import queries, statements
from tests.llm.corpus import create_df, generate_text
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.embedding_dedup: statements.EMBEDDING_DEDUP_SQL,
    queries.fill_in_middle: statements.FILL_IN_MIDDLE_SQL,
    queries.substring_dedup: statements.SUBSTRING_DEDUP_SQL,
    queries.suffix_array_dedup: statements.SUFFIX_ARRAY_DEDUP_SQL,
    queries.top_k_search: statements.TOP_K_SEARCH_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)
    passage = generate_text(rng, 25)
    texts = [
        None,
        "",
        " \t",
        "la " * 45,
        passage,
        passage.replace(" ", "\n"),
        f"{generate_text(rng, 9)} {passage} end",
    ]
    shared = generate_text(rng, 60)
    texts += ["é" * 100, "ü" * 101, f"è{shared}é", f"ĩ{shared}è and {shared}"]
    create_df(spark, enumerate(texts)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
        [1.0, 1.0],
        [1.0, 1.0],
    ] * 2
    vectors += [[math.cos(step / 3), math.sin(step / 3)] for step in range(12)]
    rows = [(25 * i, vector, 0 if i % 7 else None) for i, vector in enumerate(vectors)]
    create_df(
        spark, rows, "vec_id long, embedding array<float>, label int"
    ).write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_data", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    result_df = query(spark, data_dir)
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            arrow_table = spark.read.parquet(
                f"{data_dir}/{table_name}.parquet"
            ).toArrow()
            connection.from_arrow(arrow_table).create(table_name)
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
