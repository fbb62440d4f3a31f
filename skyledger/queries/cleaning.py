"""Queries that clean and sort historical readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import cleaning
from skyledger.operators.numbering import with_row_number
from skyledger.operators.readings import with_instant
from skyledger.operators.statistics import column_statistics, exact_fill_values
from skyledger.schema import CONDITIONS, MEASURES
from skyledger.sources.csv_export import write_export
from skyledger.sources.datasets import read_readings
from skyledger.storage import scratch_folder


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return all readings with UTC timestamps, imputed values and wind classes."""
    cleaned_df = cleaning.clean_readings(read_readings(spark, data_dir))
    write_export(cleaned_df, scratch_folder(spark, "cleaned"))
    return cleaned_df


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the lowest ID and the occurrence count of each."""
    df = with_instant(read_readings(spark, data_dir), "formatted_date")
    return cleaning.drop_duplicates(df.withColumnRenamed("formatted_date", "instant"))


def fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's imputation value (median or mode) and missing value count."""
    return column_statistics(read_readings(spark, data_dir), CONDITIONS)


def global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each measure."""
    statistics = column_statistics(read_readings(spark, data_dir), MEASURES)
    return statistics.select("column_name", "median_value")


def global_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent precipitation type, breaking ties by the smallest value."""
    statistics = column_statistics(read_readings(spark, data_dir), ["precip_type"])
    return statistics.select("column_name", "mode_value")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with their global medians."""
    df = read_readings(spark, data_dir).select("obs_id", *MEASURES)
    return cleaning.fill_missing(df, exact_fill_values(df, MEASURES))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing precipitation types with the global mode."""
    df = read_readings(spark, data_dir).select("obs_id", "precip_type")
    return cleaning.fill_missing(df, exact_fill_values(df, ["precip_type"]))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers in UTC timestamp order, with null timestamps last."""
    # File path and row index break ties between exact duplicates and are stable on task retries.
    tiebreaker = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    timestamped_df = with_instant(
        read_readings(spark, data_dir).select("*", tiebreaker)
    )
    df = timestamped_df.select("obs_id", "station_id", "instant", "place")
    sort_keys = [F.asc_nulls_last("instant"), "obs_id", "place"]
    return with_row_number(df, sort_keys, "position").drop("place")
