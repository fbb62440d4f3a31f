"""Row-level cleaning steps, exposed as queries so each can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import time, values, wind
from skyledger.operators.readings import with_instant
from skyledger.operators.validation import (
    HUMIDITY_IN_RANGE,
    TEMPERATURE_IN_RANGE,
    any_missing,
)
from skyledger.schema import CONDITIONS, SOURCE_HEADERS
from skyledger.sources.datasets import read_readings


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID and weather columns, pruning all others from the scan."""
    return read_readings(spark, data_dir).select("obs_id", *SOURCE_HEADERS.values())


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's timestamp in place and add its month and wind class."""
    df = read_readings(spark, data_dir).select(
        "obs_id", "formatted_date", "wind_speed_kmh"
    )
    return with_instant(df, "formatted_date").withColumns(
        {
            "month": time.month_label(F.col("formatted_date")),
            "wind_strength": wind.wind_strength(F.col("wind_speed_kmh")),
        }
    )


def null_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with a missing measure or precipitation type."""
    df = read_readings(spark, data_dir)
    return df.select("obs_id", any_missing(df, CONDITIONS).alias("has_gap"))


def range_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-range temperature and humidity values in each reading."""
    df = read_readings(spark, data_dir)
    rules = TEMPERATURE_IN_RANGE, HUMIDITY_IN_RANGE
    flags = [rule.is_broken(df).alias(f"bad_{rule.name}") for rule in rules]
    return df.select("obs_id", *flags)


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens in the precipitation type with null."""
    precip_type = values.token_to_null(F.col("precip_type")).alias("precip_type")
    return read_readings(spark, data_dir).select("obs_id", precip_type)


def parse_timestamp_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps to Unix epoch milliseconds, returning null for malformed values."""
    millis = F.unix_millis(time.parse_utc(F.col("formatted_date"))).alias("unix_millis")
    return read_readings(spark, data_dir).select("obs_id", "formatted_date", millis)


def drop_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's time as a timezone-naive UTC timestamp."""
    return with_instant(read_readings(spark, data_dir)).select("obs_id", "instant")


def floor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each reading's timestamp to its UTC day."""
    day = time.day_of(F.col("instant")).alias("day")
    return drop_timezone(spark, data_dir).select("obs_id", day)


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each reading's UTC year and month number."""
    year = F.year("instant").alias("year")
    month = F.month("instant").alias("month")
    return drop_timezone(spark, data_dir).select("obs_id", year, month)


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading's UTC month as ``yyyy-MM``."""
    month = time.month_label(F.col("instant")).alias("month")
    return drop_timezone(spark, data_dir).select("obs_id", month)


def wind_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading's measured wind speed."""
    strength = wind.wind_strength(F.col("wind_speed_kmh")).alias("wind_strength")
    return read_readings(spark, data_dir).select("obs_id", strength)
