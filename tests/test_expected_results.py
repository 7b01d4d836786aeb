"""Test that every query with reference SQL exactly matches DuckDB on both typical and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_tables_equal, connect
from tillhouse.queries.catalogue import discover_queries
from tillhouse.queries.expected import load_expected_sql, has_expected_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since single-threaded query planning dominates runtime on small data."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_expected_sql(name)])
def test_query_matches_reference_sql(request, results, name, folder):
    with connect(request.getfixturevalue(folder)) as connection:
        expected = connection.sql(load_expected_sql(name)).to_arrow_table()
    assert_tables_equal(results[name, folder].result(), expected)
