"""Queries that run each batch job end to end against a fresh target."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.time import instant_literal, month_label
from skyledger.monitoring.tables import COLUMN_SUMMARY_SCHEMA, summarize_columns
from skyledger.operators.arrivals import arrival_batches, received_before
from skyledger.operators.cleaning import clean_readings
from skyledger.operators.readings import group_by_station_day, timed_readings
from skyledger.operators.rollups import (
    MonthlyLayout,
    build_daily_table,
    build_monthly_table,
)
from skyledger.operators.validation import ValidationError
from skyledger.plans.etl import (
    DAILY_TABLE,
    MONTHLY_TABLE,
    NoDeliveriesError,
    Target,
    run_append,
    run_export,
    run_replace,
)
from skyledger.plans.incremental import IncrementalDailyAggregator
from skyledger.plans.loading import append_with_ids, with_id
from skyledger.plans.reconciliation import HISTORY_TABLE, reconcile_sources
from skyledger.plans.reruns import detect_rerun_changes
from skyledger.plans.revisions import RevisedMonthlyMeans, RevisedReadings
from skyledger.plans.station_etl import run_per_station
from skyledger.queries import CUTOFF
from skyledger.schema import RECORD_SCHEMA
from skyledger.sources import datasets
from skyledger.sources.csv_export import read_export
from skyledger.sources.deliveries import land_files
from skyledger.sources.tables import empty_dataframe, to_sql_literal
from skyledger.storage import scratch_folder

log = logging.getLogger(__name__)

# The backfill applies revisions issued on or after this date.
BACKFILL_FROM = date(2024, 7, 1)


def weather_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict ETL job once on the archives and return the monthly table."""
    source = _land_archives(spark, data_dir)
    target = _create_scratch_target(spark)
    _attempt_append(source, target)
    return _read_table_or_empty(
        target,
        MONTHLY_TABLE,
        with_id(build_monthly_table(_empty_cleaned_readings(spark)).schema),
    )


def weather_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after two strict runs; each day appears twice and IDs continue."""
    source = _land_archives(spark, data_dir)
    target = _create_scratch_target(spark)
    for run_name in ("first", "second"):
        _attempt_append(source, target, run_name=run_name)
    return _read_table_or_empty(
        target,
        DAILY_TABLE,
        with_id(build_daily_table(_empty_cleaned_readings(spark)).schema),
    )


def weather_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a run interrupted between loads and return the monthly table with daily row counts."""
    source = _land_archives(spark, data_dir)
    target = _create_scratch_target(spark)
    for last_stage in ("load_daily", "load_monthly", "load_monthly"):
        _attempt_append(source, target, run_name="interrupted", stop_after=last_stage)

    empty_df = _empty_cleaned_readings(spark)
    monthly_df = _read_table_or_empty(
        target, MONTHLY_TABLE, with_id(build_monthly_table(empty_df).schema)
    )
    daily_stats_df = (
        _read_table_or_empty(
            target, DAILY_TABLE, with_id(build_daily_table(empty_df).schema)
        )
        .groupBy(month_label(F.col("formatted_date")).alias("month"))
        .agg(F.count("*").alias("daily_rows"), F.min("id").alias("first_daily_id"))
    )
    return monthly_df.join(daily_stats_df, "month", "left").select(
        *monthly_df.columns, *daily_stats_df.columns[1:]
    )


def weather_etl_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly table after a lenient run on the archives and their fallback CSVs."""
    source = _land_deliveries(spark, data_dir)
    target = _create_scratch_target(spark)
    with _log_and_suppress_rejection():
        run_replace(source, target)
    empty_monthly_df = build_monthly_table(
        _empty_cleaned_readings(spark), layout=MonthlyLayout.PLAIN
    )
    return _read_table_or_empty(target, MONTHLY_TABLE, empty_monthly_df.schema)


def weather_etl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a dense daily table of deduplicated archive records to CSV and read it back."""
    source = _land_archives(spark, data_dir)
    target = _create_scratch_target(spark)
    daily_df = build_daily_table(_empty_cleaned_readings(spark))
    with _log_and_suppress_rejection():
        run_export(source, target)
        daily_df = read_export(
            spark, target.export_folder(DAILY_TABLE), daily_df.schema
        )
    return daily_df


def weather_etl_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the catalog tables via SQL after running the append and replace jobs twice each.

    The second append run is interrupted between the daily and monthly loads, then resumed.
    """
    source = _land_deliveries(spark, data_dir)
    targets = {mode: _create_catalog_target(spark) for mode in ("append", "replace")}
    _attempt_append(source, targets["append"], run_name="first")
    for last_stage in ("load_daily", "load_monthly"):
        _attempt_append(
            source, targets["append"], run_name="second", stop_after=last_stage
        )
        with _log_and_suppress_rejection():
            run_replace(source, targets["replace"])

    schema = StructType.fromDDL(
        f"mode string, table_name string, {COLUMN_SUMMARY_SCHEMA}"
    )
    result_df = empty_dataframe(spark, schema)
    for mode, target in targets.items():
        for name in (DAILY_TABLE, MONTHLY_TABLE):
            if target.table(name).exists():
                summary = summarize_columns(
                    spark.sql(f"SELECT * FROM {target.database}.{name}")
                )
                result_df = result_df.union(
                    summary.select(F.lit(mode), F.lit(name), "*")
                )
    return result_df


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed, archives and CSV files into one history table, flagging conflicts."""
    feed = datasets.read_readings(spark, data_dir)
    target = _create_scratch_target(spark)
    reconcile_sources(feed, _land_deliveries(spark, data_dir), target)
    return target.table(HISTORY_TABLE).read()


def station_weather_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table for stations that individually pass strict validation."""
    target = _create_scratch_target(spark)
    run_per_station(datasets.read_readings(spark, data_dir), target)
    return target.table(DAILY_TABLE).read()


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed daily table with an initial load and return its contents."""
    table = _create_scratch_target(spark).table(DAILY_TABLE)
    daily_df = build_daily_table(
        clean_readings(datasets.read_readings(spark, data_dir))
    )
    append_with_ids(table, daily_df, order_by=["formatted_date"])
    return table.read()


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw readings to a table in two batches and return its contents."""
    table = _create_scratch_target(spark).table("readings")
    for batch in arrival_batches(datasets.read_readings(spark, data_dir), 2):
        table.append(batch)
    return table.read()


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load station-day reading counts with surrogate keys for pre-cutoff, then later, arrivals."""
    table = _create_scratch_target(spark).table("station_days")
    readings = datasets.read_readings(spark, data_dir)
    is_before_cutoff = received_before(CUTOFF)
    for load_no, load_filter in enumerate(
        (is_before_cutoff, ~is_before_cutoff), start=1
    ):
        daily_counts_df = group_by_station_day(
            timed_readings(readings.filter(load_filter))
        ).count()
        load_df = daily_counts_df.select(
            F.lit(load_no).alias("load_no"),
            "day",
            "station_id",
            F.col("count").alias("readings"),
        )
        append_with_ids(table, load_df, order_by=["day", "station_id"])
    return table.read()


def daily_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily station means after merging three arrival batches and replaying the first."""
    aggregator = IncrementalDailyAggregator(spark, scratch_folder(spark, "incremental"))
    batches = arrival_batches(datasets.read_readings(spark, data_dir), 3)
    for batch in (*batches, batches[0]):
        aggregator.merge(batch)
    return aggregator.days.read()


def revisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings after merging all updates, inserts and deletes."""
    revised_readings = RevisedReadings(spark, scratch_folder(spark, "revised"))
    revised_readings.start_from(datasets.read_readings(spark, data_dir))
    revised_readings.merge(datasets.read_revisions(spark, data_dir))
    return revised_readings.read()


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly station means after backfilling the months affected by recent revisions."""
    folder = scratch_folder(spark, "backfill")
    revisions = datasets.read_revisions(spark, data_dir)
    is_recent = F.col("issued_at") >= instant_literal(BACKFILL_FROM)

    revised_readings = RevisedReadings(spark, folder)
    revised_readings.start_from(datasets.read_readings(spark, data_dir))
    revised_readings.merge(revisions.filter(~is_recent))
    monthly_means = RevisedMonthlyMeans(revised_readings, f"{folder}/months")
    monthly_means.build()
    monthly_means.backfill(revisions.filter(is_recent))
    return monthly_means.table.read()


def daily_rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a rerun inserts or updates in the daily table published at the cutoff."""
    return detect_rerun_changes(
        datasets.read_readings(spark, data_dir), last_run=CUTOFF
    )


def _create_scratch_target(spark: SparkSession) -> Target:
    return Target(spark, scratch_folder(spark, "target"))


def _create_catalog_target(spark: SparkSession) -> Target:
    target = Target(
        spark, scratch_folder(spark, "target"), f"weather_{uuid.uuid4().hex}"
    )
    spark.sql(
        f"CREATE NAMESPACE {target.database} LOCATION {to_sql_literal(f'{target.folder}/tables')}"
    )
    return target


def _land_deliveries(spark: SparkSession, data_dir: str) -> str:
    folder = _land_archives(spark, data_dir)
    land_files(datasets.read_stored_csv_files(spark, data_dir), folder, "csv")
    return folder


def _land_archives(spark: SparkSession, data_dir: str) -> str:
    folder = scratch_folder(spark, "landing")
    land_files(datasets.read_stored_archives(spark, data_dir), folder, "zip")
    return folder


@contextmanager
def _log_and_suppress_rejection() -> Iterator[None]:
    """Log and suppress input rejections so the query can report that nothing was loaded."""
    try:
        yield
    except (NoDeliveriesError, ValidationError) as exc:
        log.warning("Nothing was loaded: %s", exc)


def _attempt_append(source: str, target: Target, **options: str) -> None:
    with _log_and_suppress_rejection():
        run_append(source, target, **options)


def _empty_cleaned_readings(spark: SparkSession) -> DataFrame:
    return clean_readings(empty_dataframe(spark, RECORD_SCHEMA), fill_values={})


def _read_table_or_empty(target: Target, name: str, schema: StructType) -> DataFrame:
    table = target.table(name)
    return table.read() if table.exists() else empty_dataframe(target.spark, schema)
