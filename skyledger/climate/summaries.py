"""Descriptive statistics per station and area, using observed values only (no imputation)."""

from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.time import day_of, epoch_micros, local_clock
from skyledger.functions.wind import wind_sector, wind_strength
from skyledger.operators.lookup import with_area
from skyledger.operators.readings import (
    READING_KEY,
    group_by_station_day,
    nullify_missing,
    temperature_readings,
    timed_readings,
    valid_readings,
)
from skyledger.operators.rollups import (
    fill_missing_days,
    first_non_null_aggs,
    mean_aggregates,
    monthly_subtotals,
    rollup_subtotals_to_monthly,
)
from skyledger.operators.series import BLOCK_DURATION, block_window, assign_time_blocks
from skyledger.schema import CONDITIONS, DAILY_MEAN_COLUMNS, MEASURES

FOG_BELOW_KM = 1.0


def station_months(readings: DataFrame) -> DataFrame:
    """Compute each station's monthly means of valid values and most common precipitation type."""
    station_key = ["station_id"]
    subtotals_df = monthly_subtotals(
        valid_readings(readings), "instant", by=station_key
    )
    monthly_df = rollup_subtotals_to_monthly(subtotals_df, by=station_key, counted=True)
    leading_cols = [*station_key, "month", "readings"]
    return monthly_df.select(*leading_cols, *monthly_df.drop(*leading_cols).columns)


def station_calendar(readings: DataFrame) -> DataFrame:
    """Aggregate raw readings into daily first non-null values and means per station.

    Includes every date from a station's first reading to its last, even dates with no readings.
    """
    daily_df = group_by_station_day(nullify_missing(timed_readings(readings))).agg(
        F.count("*").alias("readings"),
        *first_non_null_aggs(CONDITIONS, order_by=["instant", "obs_id"]),
        *mean_aggregates(DAILY_MEAN_COLUMNS),
    )
    return fill_missing_days(daily_df, "day", by=["station_id"]).fillna({"readings": 0})


def local_daily_temperatures(readings: DataFrame) -> DataFrame:
    """Aggregate temperatures by station and local date; ``offsets`` is 2 on a UTC offset change."""
    local_time = F.col("clock")
    return (
        _with_local_clock(readings)
        .groupBy("station_id", day_of(local_time).alias("local_day"))
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct(local_time - F.col("instant")).alias("offsets"),
            F.min("temperature_c").alias("min_temperature_c"),
            F.max("temperature_c").alias("max_temperature_c"),
            *mean_aggregates(["temperature_c"]),
        )
    )


def diurnal_profile(readings: DataFrame) -> DataFrame:
    """Compute mean conditions and fog frequency by station, local month and local hour."""
    fog_indicator = (F.col("visibility_km") < FOG_BELOW_KM).cast("double")
    return (
        _with_local_clock(readings)
        .groupBy(
            "station_id",
            F.month("clock").alias("local_month"),
            F.hour("clock").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("readings"),
            *mean_aggregates(DAILY_MEAN_COLUMNS),
            F.avg(fog_indicator).alias("fog_share"),
        )
    )


def wind_frequencies(readings: DataFrame) -> DataFrame:
    """Compute each station's wind frequency distribution by compass sector and strength."""
    speed = F.col("wind_speed_kmh")
    counts_df = (
        valid_readings(readings)
        .filter(speed.isNotNull())
        .groupBy(
            "station_id",
            wind_sector(F.col("wind_bearing_deg")).alias("sector"),
            wind_strength(speed).alias("wind_strength"),
        )
        .agg(F.count("*").alias("readings"))
    )
    station_total = F.sum("readings").over(Window.partitionBy("station_id"))
    return counts_df.withColumn("share", F.col("readings") / station_total)


def pressure_changes(
    readings: DataFrame,
    min_lag: timedelta = timedelta(hours=3),
    max_lag: timedelta = timedelta(hours=4),
    block_duration: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Compute pressure change from the station's latest value ``min_lag`` to ``max_lag`` earlier."""
    instant = F.col("instant")
    pressure = F.col("pressure_millibars")
    # An expanding window frame costs O(1) per row, regardless of reporting frequency.
    baseline_window = block_window(epoch_micros(instant)).rangeBetween(
        Window.unboundedPreceding, -(min_lag // timedelta(microseconds=1))
    )
    baseline = F.last(F.struct(instant, pressure)).over(baseline_window)
    return (
        assign_time_blocks(
            valid_readings(readings).filter(pressure.isNotNull()),
            block_duration,
            look_back=max_lag,
        )
        .withColumn("base", F.when(instant - baseline["instant"] <= max_lag, baseline))
        .filter("at_home")
        .select(
            *READING_KEY,
            pressure,
            F.col("base.instant").alias("base_instant"),
            (pressure - F.col("base.pressure_millibars")).alias("change_millibars"),
        )
    )


def correlations(readings: DataFrame) -> DataFrame:
    """Compute Pearson correlation per station and measure pair, on readings where both are valid.

    The coefficient is null if either measure is constant over those readings.
    """
    measure_pairs = list(combinations(sorted(MEASURES), 2))

    def pair_non_null_values(first: str, second: str) -> Column:
        values = F.struct(F.col(first).alias("a"), F.col(second).alias("b"))
        return F.when(F.col(first).isNotNull() & F.col(second).isNotNull(), values)

    def get_measure_name(side: int) -> Column:
        return F.lit([pair[side] for pair in measure_pairs])[F.col("index")]

    a, b = F.col("values.a"), F.col("values.b")
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    exploded_pairs = F.posexplode(
        F.array(*[pair_non_null_values(*pair) for pair in measure_pairs])
    ).alias("index", "values")
    return (
        valid_readings(readings)
        .select("station_id", exploded_pairs)
        .groupBy("station_id", "index")
        .agg(
            F.count(a).alias("pairs"),
            F.when(has_variance, coefficient).alias("correlation"),
        )
        .select(
            "station_id",
            get_measure_name(0).alias("measure_a"),
            get_measure_name(1).alias("measure_b"),
            "pairs",
            "correlation",
        )
    )


def area_temperatures(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up temperatures by area, year and month, including subtotals and a grand total.

    The ``grain`` column identifies each row's aggregation level.
    """
    temperature = F.col("temperature_c")
    station_totals_df = (
        temperature_readings(readings)
        .groupBy(
            "station_id",
            F.year("instant").alias("year"),
            F.month("instant").alias("month"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum(temperature).alias("total"),
            F.min(temperature).alias("lowest"),
            F.max(temperature).alias("highest"),
        )
    )
    rollup_level = F.bit_count(F.grouping_id())
    rollup_df = (
        with_area(station_totals_df, stations, spread_by="month")
        .rollup("area", "year", "month")
        .agg(
            F.lit(["month", "year", "area", "all"])[rollup_level].alias("grain"),
            F.sum("readings").alias("readings"),
            F.count_distinct("station_id").alias("stations"),
            (F.sum("total") / F.sum("readings")).alias("avg_temperature_c"),
            F.min("lowest").alias("min_temperature_c"),
            F.max("highest").alias("max_temperature_c"),
        )
    )
    return rollup_df.select("grain", *rollup_df.drop("grain").columns)


def _with_local_clock(readings: DataFrame) -> DataFrame:
    return valid_readings(
        readings.withColumn("clock", local_clock(F.col("formatted_date")))
    )
