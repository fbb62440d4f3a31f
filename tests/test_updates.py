"""Test that incremental table updates are idempotent and independent of input order."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger.operators import lookup
from skyledger.plans.etl import DAILY_TABLE, MONTHLY_TABLE, Target
from skyledger.plans.incremental import IncrementalDailyAggregator
from skyledger.plans.quarantine import split_readings
from skyledger.plans.revisions import RevisedMonthlyMeans, RevisedReadings, _apply
from skyledger.plans.station_etl import QUARANTINE_TABLE, run_per_station
from skyledger.sources.datasets import read_readings, read_revisions, read_stations
from tests.building import DEFAULT_CONDITIONS, files_in, make_dataframe, make_reading
from tests.comparing import assert_same_rows, physical_plan


def test_correction_updates_daily_aggregate_and_replay_is_noop(
    spark, tmp_path, monkeypatch
):
    initial_rows = [
        make_reading(1, "2023-01-01 00:00:00", temperature_c=1),
        make_reading(2, "2023-01-01 01:00:00", temperature_c=3),
        make_reading(3, "2023-02-01 00:00:00", temperature_c=7),
    ]
    correction_df = make_dataframe(
        spark, [make_reading(4, "2023-01-01 02:00:00 +0100", temperature_c=9)]
    )
    aggregator = IncrementalDailyAggregator(spark, str(tmp_path))
    aggregator.merge(make_dataframe(spark, initial_rows))
    february_files = {
        path: mtime for path, mtime in files_in(tmp_path).items() if "2023-02" in path
    }

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(aggregator.log, "append", raise_interrupt)
        aggregator.merge(correction_df)
    aggregator.merge(correction_df)
    data_files = set(tmp_path.rglob("*.parquet"))
    aggregator.merge(make_dataframe(spark, initial_rows))

    stored_df = aggregator.days.read().select(
        "readings", "last_obs_id", "avg_temperature_c"
    )
    assert_same_rows(stored_df, [(2, 4, 5), (1, 3, 7)])
    assert set(tmp_path.rglob("*.parquet")) == data_files
    assert february_files and february_files.items() <= files_in(tmp_path).items()


def test_backfill_rewrites_only_affected_months(spark, tmp_path):
    timestamps = [f"2023-0{month}-01 00:00:00" for month in (1, 2, 3)]
    revised_readings = RevisedReadings(spark, str(tmp_path))
    revised_readings.start_from(
        make_dataframe(
            spark,
            [make_reading(n, timestamp) for n, timestamp in enumerate(timestamps)],
        )
    )
    monthly_means = RevisedMonthlyMeans(revised_readings, str(tmp_path / "months"))
    monthly_means.build()
    january_files = {
        path: mtime for path, mtime in files_in(tmp_path).items() if "2023-01" in path
    }

    common_fields = {
        **DEFAULT_CONDITIONS,
        "station_id": 1,
        "temperature_c": -4,
        "issued_at": datetime(2024, 1, 1),
    }
    revisions = [
        {
            **common_fields,
            "revision_id": 1,
            "formatted_date": timestamps[1],
            "change_kind": "replace",
        },
        {
            **common_fields,
            "revision_id": 2,
            "formatted_date": timestamps[2],
            "change_kind": "withdraw",
        },
    ]
    assert sorted(
        monthly_means.backfill(make_dataframe(spark, revisions, "revisions"))
    ) == ["2023-02", "2023-03"]
    assert_same_rows(
        monthly_means.table.read().select("month", "avg_temperature_c", "rewritten"),
        [("2023-01", 10, False), ("2023-02", -4, True)],
    )
    assert january_files and january_files.items() <= files_in(tmp_path).items()


def test_only_stations_failing_validation_are_quarantined(spark, tmp_path):
    timestamp = "2023-01-01 00:00:00"
    rows = [
        make_reading(1, timestamp, 1, temperature_c=None),
        make_reading(2, None, 1, temperature_c=-7),
        make_reading(3, timestamp, 2, humidity=55, temperature_c=85),
        make_reading(4, timestamp, 3, visibility_km=None),
    ]
    target = Target(spark, str(tmp_path))
    run_per_station(make_dataframe(spark, rows), target)
    assert_same_rows(
        target.table(DAILY_TABLE).read().select("station_id", "temperature_c"),
        [(1, -7)],
    )
    assert_same_rows(
        target.table(MONTHLY_TABLE).read().select("station_id", "month"),
        [(1, "2023-01")],
    )
    quarantined_df = (
        target.table(QUARANTINE_TABLE).read().select("station_id", "first_failure")
    )
    assert_same_rows(quarantined_df, [(2, "temperature"), (3, "missing")])


def test_accepted_and_quarantined_counts_sum_to_input_count(spark, odd_dir, tmp_path):
    readings_df = read_readings(spark, odd_dir)
    target = Target(spark, str(tmp_path))
    accepted_table = target.table("accepted")
    quarantine_table = target.table("quarantine")
    split_readings(
        readings_df, read_stations(spark, odd_dir), accepted_table, quarantine_table
    )
    rejected_count = quarantine_table.read().agg(F.sum("copies")).first()[0]
    assert 0 < rejected_count == readings_df.count() - accepted_table.read().count()


def test_merge_shuffles_readings_only_twice(spark, tmp_path, monkeypatch):
    plans = []
    original_write_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        if "instant" in writer._df.columns:
            plans.append(physical_plan(writer._df))
        original_write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    aggregator = IncrementalDailyAggregator(spark, str(tmp_path))
    aggregator.merge(
        make_dataframe(
            spark, [make_reading(n, datetime(2023, 1, 1, n)) for n in range(24)]
        )
    )
    assert (
        len(re.findall(r"hashpartitioning\((station_id|week|part)#", "".join(plans)))
        == 2
    )
    assert_same_rows(
        aggregator.days.read().select("readings", "last_obs_id"), [(24, 23)]
    )


@pytest.mark.parametrize("words, most", [(1, 1000), (1024, 60)])
def test_bloom_filter_split_preserves_all_rows_regardless_of_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(lookup, "SIEVE_WORDS", words)
    keys_df = spark.range(50).select(F.col("id").cast("int"))
    split_dfs = lookup.split_by_bloom_filter(spark.range(1000), keys_df, ["id"])
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert set(range(50)) <= set(candidate_ids) and len(candidate_ids) <= most


def test_readings_without_revisions_are_excluded_from_join(
    spark, tmp_path, monkeypatch
):
    join_input_counts = []

    def count_and_apply(stored_df, decisions_df):
        join_input_counts.append(stored_df.count())
        return _apply(stored_df, decisions_df)

    monkeypatch.setattr("skyledger.plans.revisions._apply", count_and_apply)
    timestamp = "2023-01-01 00:00:00"
    revised_readings = RevisedReadings(spark, str(tmp_path))
    revised_readings.start_from(
        make_dataframe(spark, [make_reading(n, timestamp, n) for n in range(100)])
    )
    revision = {
        "revision_id": 1,
        "change_kind": "withdraw",
        "issued_at": datetime(2024, 1, 1),
    }
    revised_readings.merge(
        make_dataframe(
            spark,
            [{**revision, "station_id": 0, "formatted_date": timestamp}],
            "revisions",
        )
    )
    assert join_input_counts == [1]
    assert_same_rows(
        revised_readings.read().select("station_id"), [(n,) for n in range(1, 100)]
    )
