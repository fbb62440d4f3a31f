"""Detection of sensor faults that range checks miss."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import is_plausible
from skyledger.operators.readings import (
    READING_KEY,
    current_readings,
    temperature_readings,
    valid_readings,
)
from skyledger.operators.regression import moments, weighted_sum
from skyledger.operators.series import (
    BLOCK_DURATION,
    block_window,
    find_constant_runs,
    assign_time_blocks,
)
from skyledger.operators.statistics import value_counts
from skyledger.schema import MEASURES
from skyledger.storage import stage

# Apparent temperature is derived from the other three, so a fault in any breaks the correlation.
CORRELATED_MEASURES = (
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
)

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def profile_sensors(readings: DataFrame) -> DataFrame:
    """Profile raw rows per station and measure: missing, invalid and zero counts, and range."""
    station_readings_df = readings.filter(F.col("station_id").isNotNull())
    measure = F.col("column_name")
    value = F.col("number")
    is_valid = F.coalesce(
        *[F.when(measure == m, is_plausible(m, value)) for m in MEASURES]
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        value_counts(station_readings_df, MEASURES, by=["station_id"])
        .groupBy("station_id", measure.alias("measure"))
        .agg(
            F.sum("n").alias("row_count"),
            count_where(value.isNull()).alias("missing_count"),
            count_where(~is_valid).alias("invalid_count"),
            count_where(value == 0).alias("zero_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def stuck_sensors(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature_c", "pressure_millibars"),
    min_readings: int = 6,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Find runs of a repeated sensor value. A missing value ends a run; a time gap does not."""
    current_df = current_readings(readings)
    runs_df = find_constant_runs(
        current_df, measures, min_readings, block, count_in=readings
    )
    return runs_df.withColumnRenamed("value", "stuck_value")


def spikes(
    readings: DataFrame,
    jump_c: float = 8.0,
    within: timedelta = timedelta(hours=3),
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Find valid temperatures at least ``jump_c`` above, or below, both adjacent readings."""
    instant = F.col("instant")
    temperature = F.col("temperature_c")
    window = block_window()
    prev_in_range = instant - F.lag(instant).over(window) <= within
    next_in_range = F.lead(instant).over(window) - instant <= within
    with_neighbours_df = assign_time_blocks(
        temperature_readings(readings), block, within, within
    ).withColumns(
        {
            "previous_c": F.when(prev_in_range, F.lag(temperature).over(window)),
            "next_c": F.when(next_in_range, F.lead(temperature).over(window)),
        }
    )
    prev_diff = temperature - F.col("previous_c")
    next_diff = temperature - F.col("next_c")
    is_spike = ((prev_diff >= jump_c) & (next_diff >= jump_c)) | (
        (prev_diff <= -jump_c) & (next_diff <= -jump_c)
    )
    return with_neighbours_df.filter(F.col("at_home") & is_spike).drop(
        "block", "at_home"
    )


def inconsistent_readings(
    readings: DataFrame,
    measures: Sequence[str] = CORRELATED_MEASURES,
    limit: float = 25.0,
) -> DataFrame:
    """Find readings whose squared Mahalanobis distance from the network mean exceeds ``limit``.

    The result is empty if a measure is constant or the measures are perfectly collinear.
    """
    complete_df = valid_readings(readings).dropna(subset=list(measures))
    complete_df = stage(complete_df.select(*READING_KEY, "obs_id", *measures))
    has_variance = F.array(*[F.min(name) < F.max(name) for name in measures]).alias(
        "varying"
    )
    stats = complete_df.agg(*moments(measures), has_variance).first()

    score = F.lit(None).cast("double")
    whitening = (
        _compute_whitening_matrix(np.array(stats.covariance))
        if all(stats.varying)
        else None
    )
    if whitening is not None:
        centred = [F.col(name) - mean for name, mean in zip(measures, stats.mean)]
        score = sum(weighted_sum(centred, weights) ** 2 for weights in whitening)
    return complete_df.filter(score > limit).select(
        *READING_KEY, "obs_id", score.alias("score")
    )


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the whitening matrix, or None if ``covariance`` is singular or not finite."""
    if not np.isfinite(covariance).all():
        return None
    stddev = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    return (
        (eigenvectors / np.sqrt(eigenvalues)).T / stddev
        if eigenvalues.min() > _SINGULARITY_TOLERANCE
        else None
    )
