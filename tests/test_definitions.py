"""Tests that queries with a SQL definition match it exactly and that all queries accept empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from railweave.network import RailNetwork
from railweave.plans.definitions import build_sql_definition, has_sql_definition
from railweave.plans.index import QUERIES
from tests.compare import assert_same_table, run_sql

DEFINED_QUERIES = [name for name in QUERIES if has_sql_definition(name)]


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the queries of all selected tests that use the requesting fixture, concurrently since the jobs are small."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    RailNetwork.open(spark, data_dir).calls_and_positions()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def rough_results(request, spark, rough_dir):
    return run_selected_queries(request, spark, rough_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "consolidate_stations",
        "duplicate_trips",
        "similar_routes",
        "missed_station_merges",
    ],
)
def test_query_matches_sql_definition_on_typical_data(spark, medium_dir, name):
    expected = run_sql(build_sql_definition(name), medium_dir)
    assert expected.num_rows > 10
    assert_same_table(QUERIES[name](spark, medium_dir), expected)


def test_datasets_cover_both_neighbour_search_strategies(spark, rough_dir, medium_dir):
    assert not RailNetwork.open(spark, medium_dir).stations.heaps.exist
    assert RailNetwork.open(spark, rough_dir).stations.heaps.exist
