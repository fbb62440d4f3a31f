"""Station reporting metrics: malformed uploads, completeness, latency and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import (
    day_of,
    is_malformed,
    month_label,
    month_of,
    seconds_between,
)
from skyledger.operators.lookup import lookup_join
from skyledger.operators.readings import READING_KEY, timed_readings, with_instant
from skyledger.operators.series import BLOCK_DURATION, find_time_gaps
from skyledger.operators.statistics import compute_group_fill_values
from skyledger.storage import stage

DEFAULT_INTERVAL_MINUTES = 60


def validate_uploads(readings: DataFrame) -> DataFrame:
    """Validate each station's daily upload, rejecting it if any timestamp is malformed.

    Missing timestamps are allowed. Accepted uploads include their first and last timestamps.
    """
    raw_timestamp = F.col("formatted_date")
    instant = F.col("instant")
    malformed_count = F.count_if(is_malformed(raw_timestamp, instant))
    is_accepted = malformed_count == 0
    return (
        with_instant(readings.filter(F.col("station_id").isNotNull()))
        .groupBy("station_id", day_of(F.col("received_at")).alias("received_day"))
        .agg(
            F.count("*").alias("row_count"),
            (F.count_if(instant.isNull()) - malformed_count).alias("null_times"),
            malformed_count.alias("bad_times"),
            is_accepted.alias("accepted"),
            F.when(is_accepted, F.min(instant)).alias("first_instant"),
            F.when(is_accepted, F.max(instant)).alias("last_instant"),
        )
    )


def compute_completeness(
    readings: DataFrame, stations: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute actual versus expected reports and arrival delay per registered station and month.

    Duplicates of a reading count as one report, using the earliest arrival time.
    """
    keys = ["station_id", "month"]
    instant = F.col("instant")
    reports_df = stage(
        timed_readings(readings)
        .groupBy(READING_KEY)
        .agg(seconds_between(instant, F.min("received_at")).alias("delay"))
        .select("station_id", month_of(instant).alias("month"), "delay")
    )
    counts_df = reports_df.groupBy(keys).agg(
        F.count("*").alias("reports"),
        F.count_if(F.col("delay") > late_after.total_seconds()).alias("late_reports"),
    )
    minutes_in_month = F.dayofmonth(F.last_day("month")) * 24 * 60
    expected_reports = minutes_in_month / F.col("interval_minutes")
    return (
        counts_df.join(compute_group_fill_values(reports_df, ["delay"], keys), keys)
        .join(_planned_intervals(stations), "station_id")
        .select(
            "station_id",
            month_label(F.col("month")).alias("month"),
            "reports",
            expected_reports.alias("expected"),
            (F.col("reports") / expected_reports).alias("completeness"),
            "late_reports",
            F.col("delay").alias("median_delay_seconds"),
        )
    )


def detect_outages(
    readings: DataFrame,
    stations: DataFrame,
    max_gap_intervals: float = 3.0,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Find gaps between readings that exceed ``max_gap_intervals`` station reporting intervals.

    Stations with an unknown interval are assumed to report hourly.
    """
    instants_df = timed_readings(readings).select(READING_KEY).distinct()
    with_interval_df = lookup_join(
        instants_df,
        _planned_intervals(stations),
        ["station_id"],
        "instant",
        count_in=readings,
    )
    interval_minutes = F.coalesce("interval_minutes", F.lit(DEFAULT_INTERVAL_MINUTES))
    gaps_df = find_time_gaps(
        with_interval_df,
        longer_than_seconds=interval_minutes * (60.0 * max_gap_intervals),
        block=block,
    )
    return gaps_df.withColumn(
        "gap_hours", seconds_between(F.col("gap_start"), F.col("gap_end")) / 3600
    )


def _planned_intervals(stations: DataFrame) -> DataFrame:
    minutes = F.col("interval_minutes")
    return stations.select(
        "station_id", F.when(minutes > 0, minutes).alias("interval_minutes")
    )
