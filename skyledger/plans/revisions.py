"""Merging of reading revisions (replacements and withdrawals) and backfills of affected months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.time import month_label, month_of
from skyledger.operators.lookup import split_by_bloom_filter
from skyledger.operators.readings import (
    READING_KEY,
    current_readings,
    nullify_invalid,
    nullify_missing,
    with_instant,
)
from skyledger.operators.rollups import mean_aggregates
from skyledger.schema import CONDITIONS
from skyledger.sources.tables import FolderTable
from skyledger.storage import stage, staging

CHANGE_KINDS = ("replace", "withdraw")

_REVISION_FIELDS = ("issued_at", "revision_id", "withdrawn", *CONDITIONS)


class RevisedReadings:
    """The current readings, partitioned by month, with all merged revisions applied.

    Each row records when its revision was issued, and withdrawn rows are kept as tombstones.
    This makes merges idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        month = month_label(F.col("instant"))
        self.table = FolderTable(spark, f"{folder}/readings", partition_by=month)
        self.quarantine = FolderTable(spark, f"{folder}/unusable_revisions")

    def start_from(self, readings: DataFrame) -> None:
        """Initialize the table with the latest version of each raw reading and no revisions."""
        unrevised = current_readings(readings).withColumns(
            {
                "issued_at": F.lit(None).cast("timestamp_ntz"),
                "revision_id": F.lit(None).cast("bigint"),
                "withdrawn": F.lit(False),
            }
        )
        self.table.replace(unrevised.select(*READING_KEY, "obs_id", *_REVISION_FIELDS))

    def merge(self, revisions: DataFrame) -> list[str]:
        """Apply valid revisions, quarantine the rest, and return the affected months."""
        validated = with_instant(revisions).withColumn("reason", _rejection_reason())
        self._set_aside(validated.filter(F.col("reason").isNotNull()).drop("instant"))

        with staging(revisions.sparkSession):
            latest_revisions = stage(
                _get_latest_revisions(validated.filter(F.col("reason").isNull()))
            )
            if months := self.table.partitions_of(latest_revisions):
                candidates, unaffected = split_by_bloom_filter(
                    self.table.read(months), latest_revisions, READING_KEY
                )
                self.table.amend_partitions(
                    unaffected, _apply(candidates, latest_revisions)
                )
        return months

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        active = self.table.read(months).filter(~F.col("withdrawn"))
        return active.select(*READING_KEY, "obs_id", "revision_id", *CONDITIONS)

    def _set_aside(self, rejected: DataFrame) -> None:
        newly_rejected = rejected.distinct()
        if self.quarantine.exists():
            newly_rejected = newly_rejected.join(
                self.quarantine.read(), "revision_id", "left_anti"
            )
        self.quarantine.append(newly_rejected)


class RevisedMonthlyMeans:
    """Monthly means per station over ``RevisedReadings``, recomputed by month partition."""

    def __init__(self, readings: RevisedReadings, folder: str):
        self.readings = readings
        self.table = FolderTable(
            readings.table.spark, folder, partition_by=F.col("month")
        )

    def build(self) -> None:
        self.table.replace(
            _aggregate_station_months(self.readings.read(), rewritten=False)
        )

    def backfill(self, revisions: DataFrame) -> list[str]:
        """Merge new revisions, overwrite only the affected partitions, and return their months."""
        months = self.readings.merge(revisions)
        if months:
            recomputed = _aggregate_station_months(
                self.readings.read(months), rewritten=True
            )
            with staging(revisions.sparkSession):
                self.table.replace_partitions(recomputed, also_empty=months)
        return months


def _rejection_reason() -> Column:
    return (
        F.when(F.col("station_id").isNull(), "no_station")
        .when(F.col("instant").isNull(), "bad_time")
        .when(F.col("change_kind").isin(*CHANGE_KINDS), None)
        .otherwise("unknown_change")
    )


def _get_latest_revisions(valid_revisions: DataFrame) -> DataFrame:
    """Return each reading's latest revision as ``decision``, by ``issued_at`` then ``revision_id``."""
    revisions = nullify_missing(valid_revisions).withColumn(
        "withdrawn", F.col("change_kind") == "withdraw"
    )
    return revisions.groupBy(READING_KEY).agg(
        F.max(F.struct(*_REVISION_FIELDS)).alias("decision")
    )


def _apply(existing: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    # Structs compare field by field with nulls lowest, so any revision supersedes an unrevised row.
    latest_version = F.greatest(F.struct(*_REVISION_FIELDS), F.col("decision")).alias(
        "winner"
    )
    merged = existing.join(latest_revisions, READING_KEY, "full").select(
        *READING_KEY, "obs_id", latest_version
    )
    return merged.select(*READING_KEY, "obs_id", "winner.*")


def _aggregate_station_months(
    revised_readings: DataFrame, rewritten: bool
) -> DataFrame:
    return (
        nullify_invalid(revised_readings)
        .groupBy("station_id", month_of(F.col("instant")).alias("month"))
        .agg(
            F.count("*").alias("readings"),
            *mean_aggregates(["temperature_c", "humidity"]),
        )
        .withColumns(
            {"month": month_label(F.col("month")), "rewritten": F.lit(rewritten)}
        )
    )
