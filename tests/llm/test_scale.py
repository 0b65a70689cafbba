"""Tests that results are unchanged under large-corpus conditions: no broadcast joins and multi-partition shuffles."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimtrail.llm import queries
from tests.support import NO_BROADCASTS, assert_same_rows

QUERIES = (
    queries.minhash_dedup,
    queries.embedding_dedup,
    queries.source_mixing,
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.chat_formatting,
    queries.html_extraction,
    queries.top_k_search,
    queries.best_fit_packing,
    queries.quality_classifier,
    queries.token_counts,
    queries.fill_in_middle,
    queries.conversation_repair,
)
FORCE_SHUFFLE_CONF = NO_BROADCASTS | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


@pytest.fixture(scope="module")
def results(spark, sample_data):
    """Yield futures for each query's rows under both configurations, run concurrently in separate sessions."""

    def collect_with_conf(conf: dict, query) -> list:
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return query(session, sample_data).collect()

    pool = ThreadPoolExecutor(6)
    yield {
        query: [
            pool.submit(collect_with_conf, conf, query)
            for conf in (FORCE_SHUFFLE_CONF, {})
        ]
        for query in QUERIES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES)
def test_result_is_independent_of_broadcasts_partitioning_and_batch_size(
    results, query
):
    assert_same_rows(*[future.result() for future in results[query]])
