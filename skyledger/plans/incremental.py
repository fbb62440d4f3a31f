"""Incremental updates to the per-station daily table, avoiding a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.time import day_of, month_label
from skyledger.operators.lookup import split_by_bloom_filter
from skyledger.operators.readings import (
    READING_KEY,
    group_by_station_day,
    latest_versions,
    nullify_invalid,
    timed_readings,
)
from skyledger.operators.rollups import mean_aggregates
from skyledger.schema import DAILY_MEAN_COLUMNS
from skyledger.sources.tables import FolderTable
from skyledger.storage import stage, staging

_DAY_KEY = ["station_id", "day"]


class IncrementalDailyAggregator:
    """Maintains daily means of the latest reading versions. Batches may arrive in any order.

    A correction must remove the earlier value from its day's mean, so the underlying readings
    are also kept in an append-only log. Each batch reads only the month partitions it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        month = month_label(F.col("day"))
        self.days = FolderTable(spark, f"{folder}/days", partition_by=month)
        self.log = FolderTable(spark, f"{folder}/readings", month, grouped_appends=True)

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of raw readings, ignoring replayed and superseded ones."""
        with staging(batch.sparkSession):
            self._merge(batch)

    def _merge(self, batch: DataFrame) -> None:
        day = day_of(F.col("instant"))
        cleaned = nullify_invalid(timed_readings(batch))
        incoming = stage(
            cleaned.select(
                *READING_KEY, day.alias("day"), "obs_id", *DAILY_MEAN_COLUMNS
            )
        )
        self.log.create(incoming.schema)
        # Bloom filter false positives are harmless: the whole day matches and is found unchanged.
        existing, _ = split_by_bloom_filter(
            self.log.read(self.log.partitions_of(incoming)), incoming, _DAY_KEY
        )

        # The logged version takes precedence on a tie, so a replayed reading is not marked as new.
        combined = existing.withColumn("known_id", F.col("obs_id")).unionByName(
            incoming, True
        )
        # Rebalance by week so the daily aggregation and log append need not reshuffle the readings.
        latest = stage(
            latest_versions(combined.drop("day"), known_id=F.max("known_id"))
            .withColumn("is_new", ~F.col("obs_id").eqNullSafe(F.col("known_id")))
            .withColumn("week", F.trunc(day, "week"))
            .drop("known_id")
            .hint("rebalance", "week")
            .drop("week")
        ).withColumn("day", day)
        daily = group_by_station_day(latest).agg(
            F.count("*").alias("readings"),
            F.max("obs_id").alias("last_obs_id"),
            *mean_aggregates(DAILY_MEAN_COLUMNS),
            F.bool_or("is_new").alias("changed"),
        )
        # Append to the log last: if the job fails before then, a retry still treats the batch as new.
        self.days.upsert(daily.filter("changed").drop("changed"), _DAY_KEY)
        self.log.append(latest.filter("is_new").select(incoming.columns))
