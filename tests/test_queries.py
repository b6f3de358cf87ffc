"""Test each exact query against its SQL or brute-force reference on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.brute_force import ReferenceQueries, brute_force
from tests.support.catalogue import QUERIES, SQL_STATEMENTS
from tests.support.tables import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since small queries leave most cores idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda n: collect_rows(QUERIES[n](spark, data_dir)), name)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert expected, "these tables don't exercise the query"
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(ReferenceQueries, name)]
)
def test_query_matches_brute_force(results, data_dir, name):
    expected = getattr(brute_force(data_dir), name)()
    assert expected, "these tables don't exercise the query"
    assert_same_rows(results[name].result(), expected)
