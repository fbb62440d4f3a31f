"""Compare query results with their reference SQL, for every query that has a SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.queries.catalog import all_queries, expected_sql
from tests.comparing import assert_matches_sql, physical_plan

QUERIES, SQL = all_queries(), expected_sql()

QUERIES_BY_NETWORK = {
    "odd": list(SQL),
    "small": [
        "csv_scan",
        "clean_weather",
        "daily_weather",
        "monthly_weather",
        "monthly_weather_year_month",
        "station_weather_etl",
    ],
    "empty": [
        "csv_scan",
        "fill_statistics",
        "daily_weather_dense",
        "sort_by_time",
        "area_rollup",
        "station_groups",
        "monthly_backfill",
        "stream_monthly_upsert",
        "stream_gale_episodes",
        "storm_systems",
    ],
}
CASES = [
    (network, name) for network, names in QUERIES_BY_NETWORK.items() for name in names
]

# Operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs outside the JVM.
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(spark, data_dir: str, name: str) -> int:
    result_df = QUERIES[name](spark, data_dir)
    plan = physical_plan(result_df)
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]
    return assert_matches_sql(result_df, SQL[name], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["network"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    data_dirs = {
        network: request.getfixturevalue(f"{network}_dir")
        for network in QUERIES_BY_NETWORK
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (network, name): pool.submit(compare, spark, data_dirs[network], name)
        for network, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, exchanges",
    [
        ("join_daily", 1),
        ("drop_duplicates", 1),
        ("temperature_spikes", 2),
        ("pressure_tendency", 2),
        ("hourly_interpolation", 2),
        ("precip_forward_fill", 2),
    ],
)
def test_plan_has_expected_exchange_count(spark, odd_dir, name, exchanges):
    assert physical_plan(QUERIES[name](spark, odd_dir)).count("Exchange ") == exchanges


def test_every_sql_statement_has_a_documented_query():
    assert set(SQL) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())
