"""Check that queries match their reference SQL, where available, and handle empty input tables."""

from __future__ import annotations

from concurrent.futures import Future
from functools import cache

import pytest

from tagrhythm.queries import all_queries, sql
from tests.compare import SqlResults, run_queries, disable_broadcast_joins
from tests.fleet import Fleet, make_edge_case_fleet

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]
get_expected_results = cache(SqlResults)


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run only the queries needed by the collected tests that use the requesting fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return run_queries(
        spark, data_dir, [test.callspec.params["name"] for test in tests]
    )


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return make_edge_case_fleet().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def typical_results(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with disable_broadcast_joins(spark):
        return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, Fleet().write(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(empty_results, name):
    assert empty_results[name].result().num_rows == 0
