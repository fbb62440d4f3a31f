"""Reconciliation of the live feed and logger dumps into one history, filling gaps in the feed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.readings import (
    READING_KEY,
    nullify_invalid,
    nullify_missing,
    with_instant,
)
from skyledger.plans.etl import UNREADABLE_ARCHIVES_TABLE, Target
from skyledger.schema import CONDITIONS, RECORD_SCHEMA
from skyledger.sources.deliveries import (
    UnpackedArchives,
    read_files,
    read_csv_records,
    unpack_archives,
)
from skyledger.storage import stage, staging

HISTORY_TABLE = "combined_history"
MISSING_KEY_TABLE = "unplaced_records"


def reconcile_sources(feed: DataFrame, source: str, target: Target) -> None:
    """Overwrite the combined history. The feed takes precedence, then archives, then plain CSV files.

    Records missing a station ID or timestamp are written to a separate table with their
    ``source``. Unreadable archives are listed in another table.
    """
    spark = target.spark
    with staging(spark):
        unpacked = UnpackedArchives(
            stage(unpack_archives(read_files(spark, source, "zip")).rows)
        )
        target.table(UNREADABLE_ARCHIVES_TABLE).replace(unpacked.unreadable)
        csv_records = stage(read_csv_records(read_files(spark, source, "csv")))
        sources = {"feed": feed, "archive": unpacked.records, "file": csv_records}
        tagged_sources = [
            with_instant(df.select(F.lit(name).alias("source"), *RECORD_SCHEMA.names))
            for name, df in sources.items()
        ]
        records = reduce(DataFrame.unionByName, tagged_sources)
        has_key = F.col("station_id").isNotNull() & F.col("instant").isNotNull()
        target.table(MISSING_KEY_TABLE).replace(
            records.filter(~has_key).drop("instant")
        )
        target.table(HISTORY_TABLE).replace(
            combine_sources(records.filter(has_key), list(sources))
        )


def combine_sources(
    records: DataFrame, precedence: list[str], tolerance_c: float = 1.0
) -> DataFrame:
    """Merge the sources into one row per station and timestamp in a single aggregation.

    The record with the highest ``obs_id`` is selected from each ``source``, and each column takes
    the first valid value among them in ``precedence`` order. ``sources`` lists the sources that
    have a record, and ``conflict`` flags temperatures that differ by more than ``tolerance_c``.
    """
    version = F.struct("obs_id", *CONDITIONS)
    latest_records = [
        F.max(F.when(F.col("source") == name, version)) for name in precedence
    ]
    temperatures = F.array(*[record["temperature_c"] for record in latest_records])
    temperature_range = F.array_max(temperatures) - F.array_min(temperatures)
    present_sources = [
        F.when(record.isNotNull(), name)
        for record, name in zip(latest_records, precedence)
    ]
    merged_columns = [
        F.coalesce(*[record[name] for record in latest_records]).alias(name)
        for name in CONDITIONS
    ]
    return (
        nullify_invalid(nullify_missing(records))
        .groupBy(READING_KEY)
        .agg(
            *merged_columns,
            F.concat_ws(",", *present_sources).alias("sources"),
            F.coalesce(temperature_range > tolerance_c, F.lit(False)).alias("conflict"),
        )
    )
