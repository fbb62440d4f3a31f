"""Time-series imputation per station: linear interpolation and forward fill."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import EPOCH, epoch_hour, instant_literal, seconds_between
from skyledger.operators.readings import (
    READING_KEY,
    current_readings,
    temperature_readings,
)
from skyledger.operators.series import BLOCK_DURATION, block_window, assign_time_blocks


def interpolate_hourly_temperatures(
    readings: DataFrame,
    max_gap: timedelta = timedelta(hours=6),
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Resample each station's temperature to whole UTC hours using linear interpolation.

    Hours within gaps longer than ``max_gap`` are omitted.
    """
    instant = F.col("instant")
    temperature = F.col("temperature_c")
    hour = F.col("hour_start")
    previous = F.lag(F.struct(instant, temperature)).over(block_window())
    segments = (
        assign_time_blocks(temperature_readings(readings), block, look_back=max_gap)
        .withColumn("start", F.when(instant - previous["instant"] <= max_gap, previous))
        .filter("at_home")
    )
    # Each reading generates the hours in the interval (previous instant, current instant].
    start = F.col("start.instant")
    start_c = F.col("start.temperature_c")
    hours = F.sequence(epoch_hour(F.coalesce(start, instant)), epoch_hour(instant))
    hourly_grid = (
        segments.withColumn("hour", F.explode(hours))
        .withColumn(
            "hour_start", instant_literal(EPOCH) + F.col("hour") * timedelta(hours=1)
        )
        .filter((hour == instant) | (hour > start))
    )
    fraction = seconds_between(start, hour) / seconds_between(start, instant)
    interpolated = start_c + (temperature - start_c) * fraction
    return hourly_grid.select(
        "station_id",
        hour,
        F.when(hour == instant, temperature)
        .otherwise(interpolated)
        .alias("temperature_c"),
        (hour != instant).alias("interpolated"),
    )


def forward_fill_precip(
    readings: DataFrame,
    max_age: timedelta = timedelta(hours=6),
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Return readings missing a precipitation type, forward-filled per station up to ``max_age``."""
    instant = F.col("instant")
    precip_type = F.col("precip_type")
    donor = F.when(
        precip_type.isNotNull(), F.struct(precip_type, instant.alias("donor_instant"))
    )
    latest = F.last(donor, ignorenulls=True).over(block_window())
    return (
        assign_time_blocks(current_readings(readings), block, look_back=max_age)
        .withColumn(
            "donor", F.when(instant - latest["donor_instant"] <= max_age, latest)
        )
        .filter(F.col("at_home") & precip_type.isNull())
        .select(*READING_KEY, "donor.*")
    )
