"""Approximate aggregates and samples for exploring large reading histories cheaply."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.time import epoch_hour, month_label, month_of
from skyledger.functions.wind import wind_strength
from skyledger.operators.readings import (
    READING_KEY,
    current_readings,
    nullify_invalid,
    timed_readings,
    with_instant,
)
from skyledger.schema import MEASURES
from skyledger.storage import stage

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def monthly_quantiles(
    readings: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly quantiles of each measure's valid values.

    The relative rank error is at most ``1 / accuracy``.
    """

    def build_quantile_agg(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )

    return (
        nullify_invalid(with_instant(readings))
        .filter(F.col("instant").isNotNull())
        .groupBy(month_of(F.col("instant")).alias("month"))
        .agg(F.array(*map(build_quantile_agg, MEASURES)).alias("spreads"))
        .select(month_label(F.col("month")).alias("month"), F.inline("spreads"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def build_coverage_sketches(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of distinct stations and station-hours, one row per month.

    At the default precision, each sketch uses at most 16 KB and its error is typically under 1%.
    """
    instant = F.col("instant")
    station_hour = F.xxhash64("station_id", epoch_hour(instant))
    return (
        timed_readings(readings)
        .groupBy(month_of(instant).alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("station_id", precision_bits).alias("stations"),
            F.hll_sketch_agg(station_hour, precision_bits).alias("station_hours"),
        )
    )


def coverage_by_period(sketches: DataFrame) -> DataFrame:
    """Merge ``build_coverage_sketches`` output into estimates per month, year and ``all``."""
    month = F.col("month")
    periods = F.array(month_label(month), F.date_format(month, "yyyy"), F.lit("all"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("stations", "station_hours")
    ]
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def sample_by_wind_class(
    readings: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``sample_size`` current readings per station and wind class.

    Rows are ranked by a hash of the reading key, so the sample is stable across retries and input
    order. Each task shuffles only its local top-k rows per stratum, regardless of stratum size.
    """
    stratum_cols = ["station_id", "wind_strength"]
    classified_df = stage(
        current_readings(readings)
        .withColumn("wind_strength", wind_strength(F.col("wind_speed_kmh")))
        .filter(F.col("wind_strength").isNotNull())
        .select(*stratum_cols, "obs_id", "instant")
    )
    stratum_sizes_df = classified_df.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    sample_window = Window.partitionBy(stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), *READING_KEY), "instant"
    )
    return (
        classified_df.withColumn("draw_no", F.row_number().over(sample_window))
        .filter(F.col("draw_no") <= sample_size)
        .join(stratum_sizes_df, stratum_cols)
        .select(*stratum_cols, "draw_no", "stratum_rows", "obs_id", "instant")
    )
