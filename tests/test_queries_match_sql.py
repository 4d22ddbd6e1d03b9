"""Check that every query with a reference SQL implementation returns the same rows as that SQL."""

import pytest

from stackwatch.queries.catalog import all_queries, has_sql
from tests.building import as_if_large, setting
from tests.comparing import assert_same_rows, expected_result
from tests.overlapping import run_cases_concurrently

QUERIES = {name: query for name, query in all_queries().items() if has_sql(name)}


@pytest.fixture(scope="module")
def plant_results(request, spark, data):
    yield from run_cases_concurrently(
        request, lambda name: QUERIES[name](spark, data).toArrow()
    )


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_data):
    session = spark.newSession()
    with as_if_large(session, longest_series=100), setting(
        session, "spark.sql.session.timeZone", "Asia/Kolkata"
    ):
        yield from run_cases_concurrently(
            request, lambda name: QUERIES[name](session, odd_data).toArrow()
        )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_plant_data(plant_results, data, name):
    assert_same_rows(plant_results[name].result(), expected_result(name, data))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases_with_large_data_settings_and_non_utc_time_zone(
    odd_results, odd_data, name
):
    assert_same_rows(odd_results[name].result(), expected_result(name, odd_data))
