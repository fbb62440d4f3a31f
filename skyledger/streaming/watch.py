"""Streaming jobs for operational monitoring: current conditions, gales and data quality alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.time import add_zone, drop_zone, epoch_micros, month_label
from skyledger.functions.wind import wind_strength
from skyledger.operators.lookup import with_area
from skyledger.operators.readings import nullify_missing, timed_readings, with_instant
from skyledger.operators.validation import HUMIDITY_IN_RANGE, TEMPERATURE_IN_RANGE
from skyledger.schema import CONDITIONS, WIND_CLASSES
from skyledger.sources.tables import FolderTable
from skyledger.storage import checkpoint
from skyledger.streaming.running import batch_load_name, for_each_batch


def track_conditions(feed: DataFrame, conditions: FolderTable) -> DataStreamWriter:
    """Upsert each station's latest reading by event time, so late data never overwrites newer data."""
    latest = (
        nullify_missing(timed_readings(feed))
        .groupBy("station_id")
        .agg(F.max(F.struct("instant", "obs_id", *CONDITIONS)).alias("latest"))
        .select("station_id", "latest.*")
        .withColumn("wind_strength", wind_strength(F.col("wind_speed_kmh")))
    )
    return _upsert_writer(latest, conditions, ["station_id"])


def episode_table(spark: SparkSession, folder: str) -> FolderTable:
    """Return the output table for ``track_gales``, partitioned by the month an episode ends in."""
    return FolderTable(spark, folder, partition_by=month_label(F.col("episode_end")))


def track_gales(
    feed: DataFrame,
    episodes: FolderTable,
    above_kmh: float = WIND_CLASSES["Strong Breeze"],
    max_lull: timedelta = timedelta(hours=3),
) -> DataStreamWriter:
    """Sessionize high-wind readings into one row per station and episode, including open episodes.

    A reading that arrives months late can still merge two episodes, so no episode is ever final.
    The stream is stateless: each batch merges its episodes with the stored ones they could extend,
    and rewrites only the affected month partitions. ``episodes`` must be an ``episode_table``.
    """
    start = F.col("episode_start")
    end = F.col("episode_end")
    speed = F.col("wind_speed_kmh")
    # Readings in one time bucket share an episode, so a hot station is pre-aggregated before the shuffle.
    time_bucket = F.floor(
        epoch_micros(F.col("instant")) / max(max_lull // timedelta(microseconds=1), 1)
    )

    def build_updated_partitions(batch_df: DataFrame) -> tuple[DataFrame, list[str]]:
        high_wind_readings = timed_readings(
            nullify_missing(batch_df).filter(speed > above_kmh)
        )
        new_intervals = checkpoint(
            high_wind_readings.groupBy("station_id", time_bucket.alias("slot")).agg(
                F.min("instant").alias("episode_start"),
                F.max("instant").alias("episode_end"),
                F.count("*").alias("readings"),
                F.max(speed).alias("peak_wind_kmh"),
                wind_strength(F.max(speed)).alias("peak_strength"),
            )
        ).drop("slot")
        episodes.create(new_intervals.schema)
        (min_month,) = new_intervals.agg(month_label(F.min(start) - max_lull)).first()
        candidate_months = [
            month for month in episodes.partitions() if min_month and month >= min_month
        ]
        existing = episodes.read(candidate_months).join(
            new_intervals, "station_id", "left_semi"
        )

        intervals = new_intervals.withColumn(
            "stored_in", F.lit(None).cast("string")
        ).unionByName(existing.withColumn("stored_in", month_label(end)))
        changed = checkpoint(_merge_episodes(intervals, max_lull).filter("is_changed"))
        affected_month = F.explode(F.array_append("stored_in", month_label(end)))
        months = [
            month for (month,) in changed.select(affected_month).distinct().collect()
        ]
        replaced_keys = changed.select(
            "station_id", F.explode("stored_starts").alias("episode_start")
        )
        unchanged = episodes.read(months).join(
            replaced_keys, replaced_keys.columns, "left_anti"
        )
        return unchanged.unionByName(changed.select(new_intervals.columns)), months

    return for_each_batch(
        feed,
        lambda df, batch_id: episodes.revise_once(
            batch_load_name(batch_id), lambda: build_updated_partitions(df)
        ),
    )


def _merge_episodes(intervals: DataFrame, max_lull: timedelta) -> DataFrame:
    """Merge each station's intervals that are at most ``max_lull`` apart into episodes.

    A station can have only a few intervals per day, which bounds the window partition size.
    """
    start = F.col("episode_start")
    is_stored = F.col("stored_in").isNotNull()
    station_window = Window.partitionBy("station_id").orderBy(start)
    previous_end = F.max("episode_end").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_lull", start - previous_end > max_lull)
        .withColumn("episode", F.count_if("after_lull").over(station_window))
        .groupBy("station_id", "episode")
        .agg(
            F.min(start).alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("readings").alias("readings"),
            F.max("peak_wind_kmh").alias("peak_wind_kmh"),
            wind_strength(F.max("peak_wind_kmh")).alias("peak_strength"),
            F.bool_or(~is_stored).alias("is_changed"),
            F.collect_set("stored_in").alias("stored_in"),
            F.collect_list(F.when(is_stored, start)).alias("stored_starts"),
        )
    )


def monitor_quality(
    feed: DataFrame,
    stations: DataFrame,
    alerts: FolderTable,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataStreamWriter:
    """Upsert one alert per area and sliding arrival-time window in which a quality check failed.

    State is only a few counters per area and window, so windows are never evicted and every row is
    counted regardless of file arrival order. The stations table is read once, at stream startup.
    """
    readings = with_area(with_instant(feed), stations, spread_by="obs_id")
    readings = readings.withColumn("arrival", add_zone(F.col("received_at")))
    violations = {
        "bad_times": F.col("instant").isNull(),
        "bad_temperatures": TEMPERATURE_IN_RANGE.is_broken(readings),
        "bad_humidities": HUMIDITY_IN_RANGE.is_broken(readings),
    }
    windows = (
        readings.groupBy("area", F.window("arrival", window_duration, slide_duration))
        .agg(
            F.count("*").alias("readings"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
        )
        .filter(F.greatest(*violations) > 0)
        .select(
            "area",
            drop_zone(F.col("window.start")).alias("window_start"),
            "readings",
            *violations,
        )
    )
    return _upsert_writer(windows, alerts, ["area", "window_start"])


def _upsert_writer(
    aggregates: DataFrame, table: FolderTable, keys: list[str]
) -> DataStreamWriter:
    writer = for_each_batch(
        aggregates, lambda batch_df, _: table.upsert(batch_df, keys)
    )
    return writer.outputMode("update")
