"""Verify that every deterministic query matches its reference SQL.

A single query leaves most cores idle on small inputs, so each fixture checks all selected queries
concurrently, each in its own session. Each test then reports the result for one query.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import (
    LARGE_DATA_CONF,
    QUERIES,
    SQL_STATEMENTS,
    assert_matches_sql,
    get_sample_dir,
    settings,
    write_inputs,
)

MAX_CONCURRENT_CHECKS = 4


def run_selected_checks(request, check, data_dir, overrides=None):
    """Run ``check`` for each test using the fixture and return completed futures by query name."""
    spark = request.getfixturevalue("spark")
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_check(name):
        session = spark.newSession()
        with settings(session, overrides or {}):
            return check(session, name, data_dir)

    with ThreadPoolExecutor(MAX_CONCURRENT_CHECKS) as pool:
        names = (test.callspec.params["name"] for test in tests)
        return {name: pool.submit(run_check, name) for name in names}


@pytest.fixture(scope="module")
def on_sample_data(request):
    return run_selected_checks(request, assert_matches_sql, get_sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_odd_data(request, odd_dir):
    overrides = LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/New_York"}
    return run_selected_checks(request, assert_matches_sql, odd_dir, overrides)


@pytest.fixture(scope="module")
def on_empty_tables(request, tmp_path_factory):
    def check(spark, name, data_dir):
        if name in SQL_STATEMENTS:
            assert_matches_sql(spark, name, data_dir)
        else:
            assert QUERIES[name](spark, data_dir).collect() == []

    return run_selected_checks(
        request, check, write_inputs(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_data(on_sample_data, name):
    assert on_sample_data[name].result() > 0


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_without_broadcast_in_dst_time_zone(
    on_odd_data, name
):
    on_odd_data[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
