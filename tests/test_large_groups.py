"""Tests that force the large-group code paths on small data and compare with reference results."""

import random
import statistics as plain
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.monitoring import sensors
from skyledger.operators import lookup, statistics
from skyledger.operators.numbering import with_row_number
from skyledger.queries.catalog import all_queries, expected_sql
from skyledger.sources.datasets import read_readings
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    "numbers",
    [
        [random.Random(n).lognormvariate(0, 9) for n in range(6001)],
        [*range(1000), *range(10**9, 10**9 + 1000)],
        [*range(-500, 0), *[0.5] * 3000, *range(1, 2000)],
    ],
    ids=[
        "odd count of distinct values",
        "middle two far apart",
        "one value in the majority",
    ],
)
def test_median_is_exact_when_tails_are_collapsed(spark, monkeypatch, numbers):
    monkeypatch.setattr(statistics, "MAX_VALUES_PER_TASK", 80)
    column = pa.array([*numbers, None, float("nan")], pa.float64())
    df = spark.createDataFrame(pa.table({"x": column})).repartition(5)
    summary = statistics.column_statistics(df, ["x"])
    assert collect_rows(summary) == [
        ("x", len(numbers), 2, plain.median(numbers), None)
    ]


def test_computes_fill_values_for_large_and_small_groups(spark, monkeypatch):
    monkeypatch.setattr(statistics, "MAX_VALUES_PER_TASK", 50)
    rng = random.Random(2)
    group_sizes = {"hot": 900, None: 200, "small": 7}
    values = {
        key: [rng.gauss(0, 5) for _ in range(size)] for key, size in group_sizes.items()
    }
    rows = [
        {"key": key, "x": value, "kind": ["snow", "rain", "NA", "NA"][index % 4]}
        for key in group_sizes
        for index, value in enumerate(values[key])
    ]
    rows += [{"key": "blank", "x": None, "kind": None}] * 60
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    assert_same_rows(
        statistics.compute_group_fill_values(df, ["x", "kind"], by=["key"]),
        [
            *[(key, plain.median(values[key]), "rain") for key in group_sizes],
            ("blank", None, None),
        ],
    )


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_small_tables(spark, monkeypatch, limit, join):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    names = {1: "x" * 9000, None: "nobody", 5: "unused"}
    keys = [1] * 500 + [None, 2]
    df = spark.createDataFrame(pa.table({"key": keys, "n": range(len(keys))}))
    lookup_df = spark.createDataFrame(
        pa.table({"key": list(names), "name": list(names.values())})
    )
    joined = lookup.lookup_join(df, lookup_df, ["key"], spread_by="n")
    assert join in physical_plan(joined)
    assert_same_rows(joined, [(key, n, names.get(key)) for n, key in enumerate(keys)])


def test_salting_spreads_hot_key_across_partitions(uncoalesced, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    skewed_df = uncoalesced.range(20_000).withColumn(
        "key", F.greatest("id", F.lit(10_000))
    )
    lookup_df = uncoalesced.range(20_000).toDF("key")
    joined = lookup.lookup_join(
        skewed_df, lookup_df, ["key"], spread_by="id", how="inner"
    )
    partition_sizes = [
        size for _, size in collect_rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000


def test_row_numbers_are_consecutive_across_partitions(uncoalesced):
    df = uncoalesced.range(5000, numPartitions=7).select(F.xxhash64("id").alias("key"))
    numbered = with_row_number(df, [F.desc("key")], "n", start=11)
    assert numbered.rdd.getNumPartitions() > 1
    keys = sorted((key for (key,) in collect_rows(df)), reverse=True)
    assert_same_rows(numbered, enumerate(keys, start=11))


@pytest.mark.parametrize(
    "name",
    [
        "sigma_clipped_means",
        "station_weather_etl",
        "station_completeness",
        "reading_quarantine",
        "neighbour_temperature_check",
        "stream_quality_windows",
    ],
)
def test_queries_match_reference_sql_without_fast_paths(
    spark, monkeypatch, odd_dir, name
):
    monkeypatch.setattr(statistics, "MAX_VALUES_PER_TASK", 100)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 400)
    assert_matches_sql(
        all_queries()[name](spark, odd_dir), expected_sql()[name], odd_dir
    )


@pytest.mark.parametrize(
    "report, name",
    [
        (sensors.spikes, "temperature_spikes"),
        (sensors.stuck_sensors, "stuck_sensor_runs"),
    ],
)
def test_small_time_buckets_do_not_change_results(spark, odd_dir, report, name):
    result = report(read_readings(spark, odd_dir), block=timedelta(minutes=50))
    assert_matches_sql(result, expected_sql()[name], odd_dir)
