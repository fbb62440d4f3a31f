"""Temperature indices per station. Readings are aggregated by day or month before windowing."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.time import day_of
from skyledger.operators.readings import (
    group_by_station_day,
    temperature_readings,
    valid_readings,
)
from skyledger.operators.series import group_by_consecutive_days, trailing_days_window
from skyledger.operators.statistics import mode_from_counts

DAYS_PER_YEAR = 365.25


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum valid temperature per station and UTC day."""
    temperature = F.col("temperature_c")
    return group_by_station_day(temperature_readings(readings)).agg(
        F.avg(temperature).alias("avg_temperature_c"),
        F.min(temperature).alias("min_temperature_c"),
        F.max(temperature).alias("max_temperature_c"),
        F.min_by("instant", F.struct(-temperature, "instant")).alias("peak_instant"),
    )


def anomalies(readings: DataFrame) -> DataFrame:
    """Compare each monthly mean with the station's monthly normal and with the previous year."""
    monthly_mean = F.col("avg_temperature_c")
    month_window = Window.partitionBy("station_id", "month")
    previous_year_window = month_window.orderBy("year").rangeBetween(-1, -1)
    normal = F.avg(monthly_mean).over(month_window)
    return (
        temperature_readings(readings)
        .groupBy("station_id", *_year_and_month("instant"))
        .agg(F.avg("temperature_c").alias("avg_temperature_c"))
        .withColumns(
            {
                "normal_c": normal,
                "years": F.count("*").over(month_window),
                "anomaly_c": monthly_mean - normal,
                "year_change_c": monthly_mean
                - F.first(monthly_mean).over(previous_year_window),
            }
        )
    )


def monthly_degree_days(readings: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute monthly heating and cooling degree days from daily midranges and ``base_c``."""
    daily_min = F.col("min_temperature_c")
    degrees_above_base = (daily_min + F.col("max_temperature_c")) / 2 - base_c
    ytd_window = Window.partitionBy("station_id", "year").orderBy("month")
    return (
        daily_temperatures(readings)
        .groupBy("station_id", *_year_and_month("day"))
        .agg(
            F.count("*").alias("days"),
            F.sum(F.greatest(-degrees_above_base, F.lit(0.0))).alias(
                "heating_degree_days"
            ),
            F.sum(F.greatest(degrees_above_base, F.lit(0.0))).alias(
                "cooling_degree_days"
            ),
            F.count_if(daily_min < 0).alias("frost_days"),
        )
        .withColumn(
            "heating_year_to_date", F.sum("heating_degree_days").over(ytd_window)
        )
    )


def rolling_means(
    readings: DataFrame, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Return daily means with their rolling mean and day count for each trailing window."""
    rolling_cols = {}
    for size in window_sizes:
        rolling_cols[f"mean_{size}d"] = F.avg("avg_temperature_c").over(
            trailing_days_window(size)
        )
        rolling_cols[f"days_{size}d"] = F.count("*").over(trailing_days_window(size))
    daily_means = daily_temperatures(readings).select(
        "station_id", "day", "avg_temperature_c"
    )
    return daily_means.withColumns(rolling_cols)


def hottest_days_per_year(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hottest days per station and year; ties go to the earlier day."""
    rank_window = Window.partitionBy("station_id", "year").orderBy(
        F.desc("max_temperature_c"), "day"
    )
    return (
        daily_temperatures(readings)
        .withColumn("year", F.year("day"))
        .withColumn("day_rank", F.row_number().over(rank_window))
        .filter(F.col("day_rank") <= top_n)
        .select(
            "station_id", "year", "day_rank", "day", "max_temperature_c", "peak_instant"
        )
    )


def hot_spells(
    readings: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days whose maximum exceeds a percentile of the station's maxima."""
    daily_max = F.col("max_temperature_c")
    station_window = Window.partitionBy("station_id")
    rank = F.row_number().over(station_window.orderBy(daily_max))
    in_upper_tail = rank * 100 >= F.count("*").over(station_window) * percentile
    hot_days = (
        daily_temperatures(readings)
        .withColumn(
            "threshold_c", F.min(F.when(in_upper_tail, daily_max)).over(station_window)
        )
        .filter(daily_max > F.col("threshold_c"))
    )
    spells = _aggregate_spells(
        hot_days,
        F.max("threshold_c").alias("threshold_c"),
        F.max(daily_max).alias("peak_c"),
    )
    return spells.filter(F.col("days") >= min_days)


def precipitation_spells(readings: DataFrame, precip_type: str = "snow") -> DataFrame:
    """Find runs of consecutive days on which ``precip_type`` was the most reported type."""
    days = (
        valid_readings(readings)
        .groupBy("station_id", day_of(F.col("instant")).alias("day"), "precip_type")
        .agg(F.count("*").alias("readings"), F.min("temperature_c").alias("lowest"))
        .groupBy("station_id", "day")
        .agg(
            mode_from_counts(F.col("precip_type"), F.col("readings")).alias("usual"),
            F.min("lowest").alias("lowest"),
        )
    )
    return _aggregate_spells(
        days.filter(F.col("usual") == precip_type),
        F.min("lowest").alias("min_temperature_c"),
    )


def seasonal_curves(readings: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit ``level_c + cos_c * cos(w) + sin_c * sin(w)`` to each station's daily means.

    ``w`` is the day's phase angle in the annual cycle, measured from the Unix epoch. With two
    predictors, least squares has a closed form in covariances, so a single aggregation fits all
    stations. Stations with data in fewer than ``min_months`` months of the year are excluded.
    """
    angle = 2 * math.pi * F.unix_date("day") / DAYS_PER_YEAR
    cos = F.cos(angle)
    sin = F.sin(angle)
    y = F.col("avg_temperature_c")
    var_cos = F.var_pop(cos)
    var_sin = F.var_pop(sin)
    cov_cos_sin = F.covar_pop(cos, sin)
    cov_cos_y = F.covar_pop(cos, y)
    cov_sin_y = F.covar_pop(sin, y)

    determinant = var_cos * var_sin - cov_cos_sin * cov_cos_sin
    cos_c = F.try_divide(cov_cos_y * var_sin - cov_sin_y * cov_cos_sin, determinant)
    sin_c = F.try_divide(cov_sin_y * var_cos - cov_cos_y * cov_cos_sin, determinant)
    residual_variance = F.var_pop(y) - cos_c * cov_cos_y - sin_c * cov_sin_y
    return (
        daily_temperatures(readings)
        .groupBy("station_id")
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1, month(day))"))).alias("months"),
            F.count("*").alias("days"),
            (F.avg(y) - cos_c * F.avg(cos) - sin_c * F.avg(sin)).alias("level_c"),
            cos_c.alias("cos_c"),
            sin_c.alias("sin_c"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse_c"),
        )
        .filter(F.col("months") >= min_months)
        .drop("months")
    )


def _year_and_month(time_col: str) -> list[Column]:
    return [F.year(time_col).alias("year"), F.month(time_col).alias("month")]


def _aggregate_spells(days: DataFrame, *extra_aggs: Column) -> DataFrame:
    bounds = F.min("day").alias("start_day"), F.max("day").alias("end_day")
    return (
        group_by_consecutive_days(days)
        .agg(*bounds, F.count("*").alias("days"), *extra_aggs)
        .drop("spell")
    )
