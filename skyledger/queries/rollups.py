"""Network-wide daily and monthly rollups and their component aggregations."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.time import day_of
from skyledger.operators.cleaning import clean_readings, drop_duplicates, fill_missing
from skyledger.operators.readings import nullify_missing, with_instant
from skyledger.operators.rollups import (
    MonthlyLayout,
    build_daily_table,
    fill_missing_days,
    first_non_null_aggs,
    mean_aggregates,
    build_monthly_table,
)
from skyledger.operators.statistics import exact_fill_values
from skyledger.plans.etl import export_periods
from skyledger.schema import CONDITIONS, DAILY_MEAN_COLUMNS, MONTHLY_MEAN_COLUMNS
from skyledger.sources.datasets import read_readings
from skyledger.storage import checkpoint, scratch_folder, stage


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each day's first cleaned reading and daily means."""
    return _export_and_return(
        build_daily_table(clean_readings(read_readings(spark, data_dir)))
    )


def daily_weather_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table with a row of nulls for each day without readings."""
    return build_daily_table(clean_readings(read_readings(spark, data_dir)), dense=True)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five earliest days of the daily table."""
    daily_df = build_daily_table(clean_readings(read_readings(spark, data_dir)))
    return daily_df.orderBy("formatted_date").limit(5)


def monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the monthly means and modal precipitation type of cleaned readings."""
    return _export_and_return(
        build_monthly_table(clean_readings(read_readings(spark, data_dir)))
    )


def monthly_weather_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly table from deduplicated readings, keyed by year and month number."""
    value_columns = ["precip_type", *MONTHLY_MEAN_COLUMNS]
    timestamped_df = with_instant(read_readings(spark, data_dir), "formatted_date")
    deduplicated_df = stage(
        drop_duplicates(timestamped_df).select("formatted_date", *value_columns)
    )
    imputed_df = fill_missing(
        deduplicated_df, exact_fill_values(deduplicated_df, value_columns)
    )
    return build_monthly_table(imputed_df, layout=MonthlyLayout.YEAR_MONTH)


def monthly_weather_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly table by year and month number, naming means after their source columns."""
    return build_monthly_table(
        clean_readings(read_readings(spark, data_dir)), layout=MonthlyLayout.PLAIN
    )


def daily_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of unimputed readings over a continuous date range."""
    return fill_missing_days(
        _group_by_day(spark, data_dir).agg(*mean_aggregates(DAILY_MEAN_COLUMNS)), "day"
    )


def daily_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null value of each weather column per day."""
    return _group_by_day(spark, data_dir).agg(
        *first_non_null_aggs(CONDITIONS, ["formatted_date", "obs_id"])
    )


def daily_first_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's first non-null values over a continuous date range."""
    return fill_missing_days(daily_first(spark, data_dir), "day")


def join_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's first non-null values and unimputed means in a single aggregation."""
    first_value_aggs = first_non_null_aggs(CONDITIONS, ["formatted_date", "obs_id"])
    return _group_by_day(spark, data_dir).agg(
        *first_value_aggs, *mean_aggregates(DAILY_MEAN_COLUMNS)
    )


def join_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's unimputed means and modal precipitation type in a single scan."""
    return build_monthly_table(
        _read_unimputed_readings(spark, data_dir), layout=MonthlyLayout.YEAR_MONTH
    )


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means of unimputed readings."""
    return join_monthly(spark, data_dir).drop("mode_precip_type")


def monthly_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most frequent precipitation type, or null if none was reported."""
    return join_monthly(spark, data_dir).select("year", "month", "mode_precip_type")


def _export_and_return(rollup_df: DataFrame) -> DataFrame:
    rollup_df = checkpoint(rollup_df)
    export_periods(rollup_df, scratch_folder(rollup_df.sparkSession, "export"))
    return rollup_df


def _read_unimputed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_missing(
        with_instant(read_readings(spark, data_dir), "formatted_date")
    )


def _group_by_day(spark: SparkSession, data_dir: str) -> GroupedData:
    readings = _read_unimputed_readings(spark, data_dir).withColumn(
        "day", day_of(F.col("formatted_date"))
    )
    return readings.filter(F.col("day").isNotNull()).groupBy("day")
