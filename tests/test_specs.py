"""Tests that compare each named query with its SQL specification.

Queries on small tables spend most of their time waiting, so each dataset's queries run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.sources import scratch
from tallyhouse.specs import load_spec_sql
from tests.support import CLUSTER_LIKE_SETTINGS, assert_same_rows, run_sql, settings

QUERIES = discover_queries()
QUERIES_WITH_SPECS = [name for name, query in QUERIES.items() if load_spec_sql(query)]


def run_selected_queries(request, spark, data_dir):
    """Run the query of each selected test that uses the requesting fixture and return completed futures by name."""

    @scratch.scope()
    def run_query(name):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_data):
    return run_selected_queries(request, spark, sample_data / "sf0.01")


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


def assert_meets_spec(results, name, data_dir):
    actual = results[name].result()
    expected = run_sql(data_dir, load_spec_sql(QUERIES[name]))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_sample_data(sample_results, sample_data, name):
    assert sample_results[name].result().num_rows > 0
    assert_meets_spec(sample_results, name, sample_data / "sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_edge_cases_without_broadcasts(
    odd_results, odd_dir, name
):
    assert_meets_spec(odd_results, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_results, empty_dir, name):
    if name in QUERIES_WITH_SPECS:
        assert_meets_spec(empty_results, name, empty_dir)
    else:
        assert empty_results[name].result().num_rows == 0
