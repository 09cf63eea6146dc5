"""Tests comparing each query with the reference SQL defined in its module."""

import sys

import pytest

from tests.compare import assert_same_rows, run_duckdb_query
from tillwise.queries import all_queries
from tillwise.session import run_concurrently

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir) -> dict:
    """Return each selected query's result or exception. Queries run concurrently to save time."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }

    def try_run_query(name):
        try:
            return QUERIES[name](spark, data_dir).toArrow()
        except Exception as error:
            return error

    return dict(
        zip(selected_names, run_concurrently(spark, try_run_query, selected_names))
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(data_dir, outcomes, name):
    if isinstance(outcomes[name], Exception):
        raise outcomes[name]
    assert_same_rows(outcomes[name], run_duckdb_query(data_dir, STATEMENTS[name]))
