"""Check that each query with a reference SQL statement returns the same columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimtrail.catalogue import get_all_queries, load_sql_statement
from tests.support import NO_BROADCASTS, assert_matches_statement

QUERIES = {
    name: query for name, query in get_all_queries().items() if load_sql_statement(name)
}

# Together, these queries cover every type of lookup.
LOOKUP_QUERIES = (
    "patient_journey_all_ties",
    "journey_all_baskets",
    "journey_incremental_refresh",
    "claims_merge_updates",
    "claim_version_history",
    "claims_exclusion_audit",
    "basket_claims_table",
    "brand_generic_conversion",
    "prescriber_handoff_networks",
    "stream_journey_upsert",
    "stream_first_fill_corrections",
)
SETTINGS = {"default": {}, "no_broadcasts": NO_BROADCASTS}
CASES = [
    (name, dataset, "default")
    for dataset in ("awkward_data", "sample_data", "empty_data")
    for name in QUERIES
]
CASES += [(name, "awkward_data", "no_broadcasts") for name in LOOKUP_QUERIES]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently in separate Spark sessions, since a single case leaves most cores idle."""

    def run_comparison(name: str, data_dir: str, config_name: str) -> None:
        session = spark.newSession()
        for key, value in SETTINGS[config_name].items():
            session.conf.set(key, value)
        assert_matches_statement(QUERIES[name](session, data_dir), name, data_dir)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset, config_name): pool.submit(
            run_comparison, name, request.getfixturevalue(dataset), config_name
        )
        for name, dataset, config_name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
