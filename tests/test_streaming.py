"""Test streaming jobs with out-of-order and retried micro-batches."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger import cli
from skyledger.queries import streams
from skyledger.queries.catalog import with_shared_tables
from skyledger.sources.tables import FolderTable
from skyledger.streaming import ingest, rollups, running, watch
from skyledger.streaming.tally import LeveledSumStore
from tests.building import (
    DEFAULT_CONDITIONS,
    parse_zip_members,
    files_in,
    make_dataframe,
    make_reading,
    read_parquet_rows,
    write_network,
)
from tests.comparing import assert_matches_sql, assert_same_rows

EXPECTED_INGESTION_SQL = with_shared_tables("""
    SELECT
        station_id AS delivery_id,
        count(*) AS records,
        count(instant) AS timed_records,
        min(instant) AS first_instant,
        max(instant) AS last_instant
    FROM parsed_readings
    GROUP BY ALL
""")


@pytest.fixture
def rough_feed(monkeypatch):
    """Assign rows to batches by hash, fail once after writing the second batch, and retry."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_catch_up = running.catch_up
    failed_batch_ids = []

    def split_by_hash(df, num_batches):
        bucket = F.pmod(F.hash("received_at"), F.lit(num_batches))
        return [df.filter(bucket == index) for index in range(num_batches)]

    def foreach_batch_with_failure(writer, write_batch):
        def write_then_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("power cut")

        return original_foreach_batch(writer, write_then_fail_once)

    def catch_up_with_retry(*args):
        try:
            original_catch_up(*args)
        except StreamingQueryException as exc:
            assert "power cut" in str(exc)
            original_catch_up(*args)

    monkeypatch.setattr(streams, "arrival_batches", split_by_hash)
    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    monkeypatch.setattr(running, "catch_up", catch_up_with_retry)
    monkeypatch.setattr(streams, "catch_up", catch_up_with_retry)
    yield
    assert failed_batch_ids


def test_archives_are_ingested_exactly_once(spark, odd_dir, tmp_path, rough_feed):
    records = [
        {**record, "station_id": archive["delivery_id"]}
        for archive in read_parquet_rows(odd_dir, "archives")
        for _, member_records in parse_zip_members(archive["zip_bytes"]) or []
        for record in member_records
    ]
    reference_dir = write_network(tmp_path, readings=records)
    assert_matches_sql(
        streams.stream_archive_ingest(spark, odd_dir),
        EXPECTED_INGESTION_SQL,
        reference_dir,
    )


def test_rows_with_invalid_timestamps_are_quarantined_unchanged(spark, tmp_path):
    cleaned_table, quarantine_table = (
        FolderTable(spark, str(tmp_path / name)) for name in ("good", "bad")
    )
    rows = [
        make_reading(1, "2023-01-01 00:00:00", humidity=None),
        make_reading(2, "soon", humidity=None),
    ]
    running.replay(
        [make_dataframe(spark, rows)],
        str(tmp_path),
        lambda feed: ingest.clean_feed(
            feed, DEFAULT_CONDITIONS, cleaned_table, quarantine_table
        ),
    )
    assert_same_rows(cleaned_table.read().select("obs_id", "humidity"), [(1, 0.5)])
    assert_same_rows(
        quarantine_table.read().select("formatted_date", "humidity"), [("soon", None)]
    )


def test_deduplication_matches_equivalent_value_representations(spark, tmp_path):
    original = make_reading(
        1, "2023-01-01 00:00:00", temperature_c=0.0, humidity=None, precip_type="NA"
    )
    variant = make_reading(
        2, "2023-01-01T01:00:00+01:00", temperature_c=-0.0, precip_type=None
    )
    batches = [[original], [{**variant, "humidity": float("nan")}, variant]]
    deduplicated_table = FolderTable(spark, str(tmp_path / "distinct"))
    running.replay(
        [make_dataframe(spark, rows) for rows in batches],
        str(tmp_path),
        lambda feed: ingest.deduplicate_feed(feed, deduplicated_table),
    )
    assert_same_rows(deduplicated_table.read().select("humidity"), [(None,), (0.5,)])


def test_later_batch_updates_imputed_values_of_earlier_month(spark, tmp_path):
    precip_types = ["rain"] * 3 + ["snow"] * 2 + [None] * 2
    january_rows = [
        make_reading(1, "2023-01-01 00:00:00", precip_type=p, humidity=None)
        for p in precip_types
    ]
    null_timestamp_rows = [make_reading(2, None, precip_type="snow", humidity=0.25)] * 2
    monthly_table = FolderTable(spark, str(tmp_path / "monthly"))
    for rows, expected in [
        (january_rows, ("rain", None, 7)),
        (null_timestamp_rows, ("snow", 0.25, 7)),
    ]:
        running.replay(
            [make_dataframe(spark, rows)],
            str(tmp_path),
            partial(rollups.maintain_monthly, monthly=monthly_table),
        )
        stored_df = monthly_table.read().select(
            "mode_precip_type", "avg_humidity", "readings"
        )
        assert_same_rows(stored_df, [expected])


def test_cli_routes_late_rows_to_separate_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rows = [
        make_reading(1, "2023-01-01 00:00:00", received_at=datetime(2023, 1, 3)),
        make_reading(
            2, "2023-01-01 00:00:00", received_at=datetime(2023, 1, 3, 0, 0, 0, 1)
        ),
    ]
    make_dataframe(spark, rows).write.parquet(str(tmp_path / "feed"))
    original_conf = spark.conf.getAll
    path_args = ["--source", f"{tmp_path}/feed", "--target", str(tmp_path)]
    assert cli.main(["stream", "daily", *path_args]) == 0

    daily_table, late_table = (
        FolderTable(spark, f"{tmp_path}/tables/{name}") for name in ("daily", "late")
    )
    assert [row.readings for row in daily_table.read().collect()] == [1]
    assert [row.obs_id for row in late_table.read().collect()] == [2]
    assert spark.conf.getAll == original_conf


def test_late_gust_merges_episodes_without_rewriting_other_partitions(spark, tmp_path):
    def make_gusts_df(*date_hours: str):
        return make_dataframe(
            spark,
            [
                make_reading(1, f"2023-{date_hour}:00:00", wind_speed_kmh=70.0)
                for date_hour in date_hours
            ],
        )

    episodes_table = watch.episode_table(spark, str(tmp_path / "episodes"))
    job = partial(watch.track_gales, episodes=episodes_table)
    running.replay(
        [make_gusts_df("01-05 00", "02-28 22", "03-01 04", "04-09 00")],
        str(tmp_path),
        job,
    )
    files_before = files_in(episodes_table.folder).items()
    unaffected_files = {
        (path, mtime)
        for path, mtime in files_before
        if "-01/" in path or "-04/" in path
    }

    running.replay([make_gusts_df("03-01 01")], str(tmp_path), job)
    stored_df = episodes_table.read().select(
        F.month("episode_start"), F.month("episode_end"), "readings"
    )
    assert_same_rows(stored_df, [(1, 1, 1), (2, 3, 3), (4, 4, 1)])
    assert (
        unaffected_files and unaffected_files <= files_in(episodes_table.folder).items()
    )


def test_sum_store_counts_retried_batch_once_and_preserves_compacted_files(
    spark, tmp_path
):
    sum_store = LeveledSumStore(spark, str(tmp_path), ["key"])
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        compacted_files = files_in(tmp_path / "level-2")
        batch_df = spark.range(1, numPartitions=1).select(
            F.lit("a"), F.lit(10**batch_id)
        )
        sums_df = sum_store.add(batch_id, batch_df.toDF("key", "n"))
    assert_same_rows(sums_df, [("a", 1111), ("a", 110_000)])
    assert compacted_files and compacted_files == files_in(tmp_path / "level-2")


def test_stored_fill_values_are_reused_when_history_changes(spark, tmp_path):
    for humidity in (0.25, 0.75):
        history_df = make_dataframe(spark, [make_reading(1, None, humidity=humidity)])
        assert ingest.get_or_create_fill_values(history_df, str(tmp_path)) == {
            **DEFAULT_CONDITIONS,
            "humidity": 0.25,
        }
