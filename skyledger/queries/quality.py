"""Data quality checks for the daily table and reports on stations and sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.monitoring import neighbours, reporting, sensors
from skyledger.operators import validation
from skyledger.operators.cleaning import clean_readings
from skyledger.operators.rollups import build_daily_table
from skyledger.plans.quarantine import split_readings
from skyledger.schema import CONDITIONS
from skyledger.sources.datasets import read_readings, read_stations
from skyledger.sources.tables import FolderTable
from skyledger.storage import scratch_folder


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the daily table that have a missing value."""
    return _check_daily(spark, data_dir, validation.NOT_MISSING)


def check_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days in the daily table whose first temperature is out of range."""
    return _check_daily(spark, data_dir, validation.TEMPERATURE_IN_RANGE)


def check_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days in the daily table whose first humidity is out of range."""
    return _check_daily(spark, data_dir, validation.HUMIDITY_IN_RANGE)


def any_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any raw reading fails the missing-value, temperature or humidity check."""
    rules = validation.STRICT_RULES
    counts = validation.count_violations(
        read_readings(spark, data_dir).select(*CONDITIONS), rules
    )
    return counts.select(
        [(F.col(f"{rule.name}_rows") > 0).alias(rule.name) for rule in rules]
    )


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid readings and return them with every rule they violate."""
    folder = scratch_folder(spark, "quarantine")
    valid_table, quarantine_table = (
        FolderTable(spark, f"{folder}/{name}") for name in ("good", "bad")
    )
    readings = read_readings(spark, data_dir)
    stations = read_stations(spark, data_dir)
    split_readings(readings, stations, valid_table, quarantine_table)
    return quarantine_table.read().select(
        "obs_id", "station_id", "formatted_date", "reasons", "copies"
    )


def parse_timestamp_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each station's daily upload, rejecting it if any timestamp is malformed."""
    return reporting.validate_uploads(read_readings(spark, data_dir))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting completeness and timeliness per station and month."""
    return reporting.compute_completeness(
        read_readings(spark, data_dir), read_stations(spark, data_dir)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages longer than three times a station's reporting interval."""
    return reporting.detect_outages(
        read_readings(spark, data_dir), read_stations(spark, data_dir)
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's sensors for missing values, invalid values, zeros and value range."""
    return sensors.profile_sensors(read_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of six or more identical values from a temperature or pressure sensor."""
    return sensors.stuck_sensors(read_readings(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures at least 8 degrees above or below both adjacent readings."""
    return sensors.spikes(read_readings(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than 5 degrees from the median of stations within 50 km."""
    readings = read_readings(spark, data_dir)
    stations = read_stations(spark, data_dir)
    return neighbours.find_spatial_outliers(readings, stations)


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose values are individually plausible but jointly inconsistent."""
    return sensors.inconsistent_readings(read_readings(spark, data_dir))


def _check_daily(
    spark: SparkSession, data_dir: str, rule: validation.Rule
) -> DataFrame:
    daily_df = build_daily_table(clean_readings(read_readings(spark, data_dir)))
    return validation.count_violations(daily_df, [rule])
