"""Normalization and deduplication of raw rows into one reading per station and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.functions.time import day_of, drop_zone, parse_instant
from skyledger.functions.values import (
    column_named,
    nan_to_null,
    token_to_null,
    valid_value,
)
from skyledger.schema import CONDITIONS, MEASURES, SOURCE_HEADERS

READING_KEY = ["station_id", "instant"]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename source file headers to standard column names, leaving other columns unchanged."""
    return df.withColumnsRenamed(SOURCE_HEADERS)


def missing_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN or missing-value tokens set to null, depending on its type."""
    column = column_named(name)
    type_name = df.schema[name].dataType.typeName()
    if type_name == "string":
        return token_to_null(column)
    return nan_to_null(column) if type_name in ("double", "float") else column


def nullify_missing(df: DataFrame, columns: Sequence[str] = CONDITIONS) -> DataFrame:
    """Normalize all missing values in ``columns`` to null."""
    return df.withColumns({name: missing_to_null(df, name) for name in columns})


def count_null_measures() -> Column:
    """Count the null measures in each row."""
    return sum(F.col(measure).isNull().cast("int") for measure in MEASURES)


def with_instant(df: DataFrame, output_col: str = "instant") -> DataFrame:
    """Add the timestamp parsed from ``formatted_date``, or null if it is missing or malformed.

    Timestamp columns are not reparsed, so callers can parse other formats beforehand.
    """
    raw_timestamp = F.col("formatted_date")
    match df.schema["formatted_date"].dataType.typeName():
        case "timestamp_ntz":
            return df.withColumn(output_col, raw_timestamp)
        case "timestamp":
            return df.withColumn(output_col, drop_zone(raw_timestamp))
    # Catalyst would inline a plain expression into every downstream filter and parse each
    # timestamp several times. It does not inline the output of a generator.
    return df.withColumn(output_col, F.explode(F.array(parse_instant(raw_timestamp))))


def timed_readings(readings: DataFrame) -> DataFrame:
    """Return the rows with a station ID and a valid timestamp, including duplicates."""
    station_readings_df = readings.filter(F.col("station_id").isNotNull())
    return with_instant(station_readings_df).filter(F.col("instant").isNotNull())


def latest_versions(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the row with the highest ``obs_id`` for each station and timestamp.

    Columns named in ``aggregates`` are computed over all versions of the reading instead.

    Uses an aggregate rather than a window: partial aggregation combines any number of
    duplicates before the shuffle, and columns unused downstream are pruned.
    """
    latest_aggs = {
        name: F.max_by(name, "obs_id") for name in df.columns if name not in READING_KEY
    }
    agg_exprs = {**latest_aggs, "obs_id": F.max("obs_id"), **aggregates}
    return df.groupBy(READING_KEY).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the latest version of each reading, with missing values normalized to null."""
    return nullify_missing(latest_versions(timed_readings(readings)))


def nullify_invalid(df: DataFrame) -> DataFrame:
    """Set missing or implausible measures to null, leaving the rest of the row unchanged."""
    return df.withColumns({measure: valid_value(measure) for measure in MEASURES})


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return the current readings with implausible values set to null."""
    return nullify_invalid(current_readings(readings))


def temperature_readings(readings: DataFrame) -> DataFrame:
    """Return the current readings that have a valid temperature."""
    valid_df = valid_readings(readings).filter(F.col("temperature_c").isNotNull())
    return valid_df.select(*READING_KEY, "obs_id", "temperature_c")


def group_by_station_day(df: DataFrame) -> GroupedData:
    """Group by ``station_id`` and UTC ``day``.

    Aggregating leaves one row per station and day regardless of reporting frequency, so a
    window partitioned by station is safe on daily rows, unlike on individual readings.
    """
    return df.groupBy("station_id", day_of(F.col("instant")).alias("day"))
