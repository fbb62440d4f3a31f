"""Queries that replay history through each streaming job in two batches, restarting in between."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.time import month_label
from skyledger.operators.arrivals import arrival_batches, received_before
from skyledger.operators.readings import with_instant
from skyledger.queries import CUTOFF
from skyledger.sources.datasets import (
    read_readings,
    read_stations,
    read_stored_archives,
)
from skyledger.sources.deliveries import land_files
from skyledger.sources.tables import FolderTable
from skyledger.storage import scratch_folder
from skyledger.streaming import ingest, rollups, watch
from skyledger.streaming.running import catch_up, replay

NUM_BATCHES = 2


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as they land and summarize the stored records per delivery."""
    folder = scratch_folder(spark, "stream")
    records_table = _create_scratch_table(spark)
    unreadable_table = _create_scratch_table(spark)
    for batch in arrival_batches(read_stored_archives(spark, data_dir), NUM_BATCHES):
        land_files(batch, f"{folder}/landing", "zip")
        job = ingest.ingest_archives(
            f"{folder}/landing", records_table, unreadable_table
        )
        catch_up(spark, job, f"{folder}/progress")
    return (
        with_instant(records_table.read())
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("records"),
            F.count("instant").alias("timed_records"),
            F.min("instant").alias("first_instant"),
            F.max("instant").alias("last_instant"),
        )
    )


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed using fill values computed from readings received before the cutoff."""
    readings = read_readings(spark, data_dir)
    folder = scratch_folder(spark, "stream")
    history = readings.filter(received_before(CUTOFF))
    cleaned_table = _create_scratch_table(spark)
    quarantine_table = _create_scratch_table(spark)

    def build_writer(feed: DataFrame) -> DataStreamWriter:
        fill_values = ingest.get_or_create_fill_values(history, f"{folder}/progress")
        return ingest.clean_feed(feed, fill_values, cleaned_table, quarantine_table)

    replay(arrival_batches(readings, NUM_BATCHES), folder, build_writer)
    return cleaned_table.read()


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings in the feed."""
    deduplicated_table = _create_scratch_table(spark)
    _replay(
        spark, data_dir, lambda feed: ingest.deduplicate_feed(feed, deduplicated_table)
    )
    return deduplicated_table.read()


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by station and day, excluding those more than two days late."""
    daily_table = FolderTable(
        spark, scratch_folder(spark, "table"), month_label(F.col("day"))
    )
    late_table = _create_scratch_table(spark)
    _replay(
        spark,
        data_dir,
        lambda feed: rollups.maintain_daily(feed, daily_table, late_table),
    )
    return daily_table.read().select(*rollups.DAILY_COLUMNS)


def stream_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly aggregates and reading counts from the feed and return the table."""
    monthly_table = _create_scratch_table(spark)
    _replay(spark, data_dir, lambda feed: rollups.maintain_monthly(feed, monthly_table))
    return monthly_table.read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour arrival-time windows in which an area sent invalid readings."""
    stations = read_stations(spark, data_dir)
    alerts_table = _create_scratch_table(spark)
    _replay(
        spark,
        data_dir,
        lambda feed: watch.monitor_quality(feed, stations, alerts_table),
    )
    return alerts_table.read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest conditions at each station."""
    conditions_table = _create_scratch_table(spark)
    _replay(
        spark, data_dir, lambda feed: watch.track_conditions(feed, conditions_table)
    )
    return conditions_table.read()


def stream_gale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's episodes of Near Gale or stronger wind."""
    episodes_table = watch.episode_table(spark, scratch_folder(spark, "table"))
    _replay(spark, data_dir, lambda feed: watch.track_gales(feed, episodes_table))
    return episodes_table.read()


def _create_scratch_table(spark: SparkSession) -> FolderTable:
    return FolderTable(spark, scratch_folder(spark, "table"))


def _replay(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    batches = arrival_batches(read_readings(spark, data_dir), NUM_BATCHES)
    replay(batches, scratch_folder(spark, "stream"), job)
