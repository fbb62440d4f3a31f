"""Test cleaning and the daily and monthly rollups on inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from skyledger.functions.time import add_zone, parse_instant_as
from skyledger.operators.cleaning import clean_readings
from skyledger.operators.readings import (
    nullify_missing,
    temperature_readings,
    with_instant,
)
from skyledger.operators.rollups import (
    MonthlyLayout,
    build_daily_table,
    build_monthly_table,
    rollup_subtotals_to_monthly,
)
from skyledger.operators.statistics import exact_fill_values
from skyledger.operators.subtotals import (
    compute_daily_subtotals,
    rollup_subtotals_to_daily,
    impute_daily_subtotals,
)
from skyledger.operators.validation import validate
from skyledger.schema import CONDITIONS, SOURCE_HEADERS
from skyledger.sources.datasets import read_readings
from tests.building import make_dataframe, make_reading
from tests.comparing import assert_same_rows, physical_plan

EXAMPLE_READINGS = [
    make_reading(obs_id, timestamp, **dict(zip(CONDITIONS, values)))
    for obs_id, timestamp, *values in [
        (1, "2020-02-01 00:00:00.000 +0100", "snow", -2, -4, 0.75, 5.4, 8, 1000),
        (2, "2020-02-01 01:00:00.000 +0100", "null", None, 1, 0.5, 6, 10, 1010),
        (3, "2020-02-01 02:00:00.000 +0100", "rain", 4, 3, 1, 20, 12, 0),
        (
            4,
            "2020-02-03 13:00:00.000 +0100",
            "snow",
            6,
            5,
            0.25,
            float("nan"),
            14,
            1020,
        ),
        (5, "not-a-date", "rain", 20, 19, 0.5, 30, 16, 1030),
    ]
]
EXPECTED_DAILY_ROWS = [
    (date(2020, 1, 31), "snow", -2, -4, 0.75, 5.4, 8, 1000, "Calm", -2, 0.75, 5.4),
    (date(2020, 2, 1), "rain", 5, 1, 0.5, 6, 10, 1010, "Light Air", 4.5, 0.75, 13),
    (date(2020, 2, 3), "snow", 6, 5, 0.25, 13, 14, 1020, "Light Breeze", 6, 0.25, 13),
]
EXPECTED_MONTHLY_ROWS = [
    (-2, -4, 0.75, 8, 1000, "snow"),
    (5, 3, 1.75 / 3, 12, 2030 / 3, "rain"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return clean_readings(
        make_dataframe(spark, reversed(EXAMPLE_READINGS)).repartition(3)
    )


def test_daily_table_groups_by_utc_date_regardless_of_input_order(cleaned):
    assert_same_rows(build_daily_table(cleaned), EXPECTED_DAILY_ROWS)


def test_dense_calendar_adds_null_row_for_missing_day(cleaned):
    empty_day = (date(2020, 2, 2), *[None] * 11)
    assert_same_rows(
        build_daily_table(cleaned, dense=True), [*EXPECTED_DAILY_ROWS, empty_day]
    )
    per_station = build_daily_table(cleaned, by=["station_id"], dense=True).drop(
        "station_id"
    )
    assert_same_rows(per_station, [*EXPECTED_DAILY_ROWS, empty_day])


@pytest.mark.parametrize(
    "layout, leading_columns, periods",
    [
        (
            MonthlyLayout.LABEL,
            ["month", "avg_temperature_c"],
            [("2020-01",), ("2020-02",)],
        ),
        (
            MonthlyLayout.YEAR_MONTH,
            ["year", "month", "avg_temperature_c"],
            [(2020, 1), (2020, 2)],
        ),
        (
            MonthlyLayout.PLAIN,
            ["year", "month", "temperature_c"],
            [(2020, 1), (2020, 2)],
        ),
    ],
)
def test_monthly_layouts(cleaned, layout, leading_columns, periods):
    monthly = build_monthly_table(cleaned, layout=layout)
    assert monthly.columns[: len(leading_columns)] == leading_columns
    assert_same_rows(
        monthly,
        [period + values for period, values in zip(periods, EXPECTED_MONTHLY_ROWS)],
    )


def test_cleans_single_series_with_source_headers(spark):
    source_columns = [
        F.col(name).alias(header) for header, name in SOURCE_HEADERS.items()
    ]
    raw = make_dataframe(spark, EXAMPLE_READINGS + EXAMPLE_READINGS[:2]).select(
        source_columns
    )
    cleaned = clean_readings(
        raw.withColumn("Sky (approx.)", F.lit("Foggy")), deduplicate=True
    )
    assert cleaned.columns == [
        *SOURCE_HEADERS.values(),
        "Sky (approx.)",
        "wind_strength",
    ]
    assert_same_rows(build_daily_table(cleaned), EXPECTED_DAILY_ROWS)


@pytest.mark.parametrize(
    "text, pattern",
    [
        ("12/03/2023 at 02:30", "dd/MM/yyyy 'at' HH:mm"),
        ("20230312 0430+02", "yyyyMMdd HHmmX"),
    ],
)
def test_custom_timestamp_formats_can_be_parsed_before_cleaning(spark, text, pattern):
    instant = parse_instant_as(F.col("formatted_date"), pattern)
    for timestamp_col in (instant, add_zone(instant)):
        raw = make_dataframe(spark, [make_reading(1, text)]).withColumn(
            "formatted_date", timestamp_col
        )
        cleaned = clean_readings(raw, fill_values={})
        assert cleaned.first().formatted_date == datetime(2023, 3, 12, 2, 30)


def test_timestamp_ties_are_broken_by_lowest_id_with_nulls_last(spark):
    rows = [
        make_reading(None, "2023-01-01 00:00:00", temperature_c=1),
        make_reading(9, "2023-01-01 00:00:00Z", temperature_c=2),
        make_reading(8, "2023-01-01 01:00:00 +0100", temperature_c=3),
    ]
    assert (
        build_daily_table(clean_readings(make_dataframe(spark, rows)))
        .first()
        .temperature_c
        == 3
    )


def test_deduplicates_before_median_imputation(spark):
    rows = [
        make_reading(1, "2023-01-01 02:00:00 +0200", temperature_c=1, precip_type="NA"),
        make_reading(2, "2023-01-01 01:00:00 +0100", temperature_c=1, precip_type=None),
        make_reading(3, "2023-01-01 05:00:00", temperature_c=9),
        make_reading(4, "2023-01-01 06:00:00", temperature_c=None),
        make_reading(
            5, "2023-01-01 06:00:00", temperature_c=None, remarks="sent again"
        ),
    ]
    cleaned = clean_readings(make_dataframe(spark, rows), deduplicate=True)
    assert_same_rows(
        cleaned.select("obs_id", "temperature_c"), [(1, 1), (3, 9), (4, 5), (5, 5)]
    )


def test_all_null_column_stays_null_and_fails_validation(spark):
    rows = [
        make_reading(1, "2023-01-01 00:00:00", wind_speed_kmh=None, precip_type="null")
    ]
    daily = build_daily_table(clean_readings(make_dataframe(spark, rows)))
    assert (
        daily.select("wind_speed_kmh", "wind_strength", "precip_type").first()
        == (None,) * 3
    )
    assert validate(daily).first_failure == "missing"


def test_rows_without_valid_timestamp_are_cleaned_but_excluded_from_rollups(spark):
    cleaned = clean_readings(
        make_dataframe(spark, [make_reading(1, "junk"), make_reading(2, None)])
    )
    assert cleaned.count() == 2
    assert (
        build_daily_table(cleaned, dense=True).isEmpty()
        and build_monthly_table(cleaned).isEmpty()
    )


def test_imputing_subtotals_matches_imputing_readings(spark, odd_dir):
    readings = read_readings(spark, odd_dir)
    group_cols = ["station_id"]
    fill_values = exact_fill_values(readings, CONDITIONS)
    cleaned = clean_readings(readings, fill_values=fill_values)
    raw_subtotals = compute_daily_subtotals(
        nullify_missing(with_instant(readings, "formatted_date")), group_cols
    )
    subtotals = impute_daily_subtotals(raw_subtotals, fill_values)
    assert_same_rows(
        rollup_subtotals_to_daily(subtotals, group_cols),
        build_daily_table(cleaned, by=group_cols),
    )
    assert_same_rows(
        rollup_subtotals_to_monthly(subtotals, by=group_cols),
        build_monthly_table(cleaned, by=group_cols),
    )


def test_imputes_missing_values_per_group(spark):
    temperatures = {1: [1, 4, None], 2: [None], None: [9, None]}
    rows = [
        make_reading(1, None, station_id, temperature_c=t)
        for station_id, ts in temperatures.items()
        for t in ts
    ]
    cleaned = clean_readings(make_dataframe(spark, rows), by=["station_id"])
    assert_same_rows(
        cleaned.select("station_id", "temperature_c"),
        [(1, 1), (1, 4), (1, 2.5), (2, None), (None, 9), (None, 9)],
    )


def test_daily_table_plan_has_one_scan_one_parse_and_one_shuffle(spark, small_dir):
    plan = physical_plan(
        build_daily_table(clean_readings(read_readings(spark, small_dir)))
    )
    assert [
        plan.count(operator) for operator in ("FileScan", "RLIKE", "Exchange", "Join")
    ] == [1, 1, 1, 0]
    assert "remarks" not in plan


def test_unused_measure_columns_are_pruned(spark, small_dir):
    plan = physical_plan(temperature_readings(read_readings(spark, small_dir)))
    assert "humidity" not in plan and "SortAggregate" not in plan
    assert "PushedFilters: [IsNotNull(station_id)]" in plan
