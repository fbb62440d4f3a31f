"""Seasonal and approximate median imputation, and imputation bias reporting."""

from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import month_label, month_of
from skyledger.operators.cleaning import fill_from_lookup, fill_missing
from skyledger.operators.lookup import lookup_join
from skyledger.operators.readings import (
    READING_KEY,
    count_null_measures,
    nullify_missing,
    missing_to_null,
    valid_readings,
    with_instant,
)
from skyledger.operators.rollups import imputed_sum, sum_count_aggs
from skyledger.operators.statistics import (
    approximate_medians,
    exact_fill_values,
    compute_group_fill_values,
)
from skyledger.schema import MEASURES
from skyledger.storage import checkpoint, stage


def fill_by_station_and_season(readings: DataFrame) -> DataFrame:
    """Impute missing or implausible values in the current readings with group medians.

    Uses the station's median for that month of the year, falling back to the station's overall
    median, then the global median. ``filled_values`` counts the imputed values in each row.
    """
    season_keys = ["station_id", "season"]
    df = stage(
        valid_readings(readings).select(
            *READING_KEY, F.month("instant").alias("season"), *MEASURES
        )
    )
    medians = checkpoint(compute_group_fill_values(df, MEASURES, season_keys))

    # Compute each fallback median only where the more specific one is null.
    fallback_stations = (
        medians.filter(count_null_measures() > 0).select("station_id").distinct()
    )
    fallback_readings = lookup_join(
        df, fallback_stations, ["station_id"], spread_by="instant", how="inner"
    )
    station_medians = compute_group_fill_values(
        fallback_readings, MEASURES, ["station_id"]
    )
    medians = checkpoint(
        fill_from_lookup(medians, station_medians, ["station_id"], spread_by="season")
    )
    null_counts = medians.agg(
        *[F.count_if(F.isnull(name)) for name in MEASURES]
    ).first()
    if missing_measures := list(compress(MEASURES, null_counts)):
        medians = fill_missing(medians, exact_fill_values(df, missing_measures))

    filled = fill_from_lookup(
        df.withColumn("gaps", count_null_measures()),
        medians,
        season_keys,
        spread_by="instant",
    )
    return filled.select(
        *READING_KEY,
        *MEASURES,
        (F.col("gaps") - count_null_measures()).alias("filled_values"),
    )


def fill_with_approximate_medians(
    readings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Impute all rows with approximate medians, listing imputed columns in ``filled_measures``."""
    missing = F.array(
        *[F.when(missing_to_null(readings, name).isNull(), name) for name in MEASURES]
    )
    flagged = readings.withColumn("filled_measures", F.array_compact(missing))
    return fill_missing(flagged, approximate_medians(readings, MEASURES, accuracy))


def filled_cells(filled: DataFrame) -> DataFrame:
    """Return one row per ``obs_id`` and ``measure`` filled by ``fill_with_approximate_medians``."""
    cells = filled.withColumn("measure", F.explode("filled_measures"))
    value = F.coalesce(
        *[F.when(F.col("measure") == name, F.col(name)) for name in MEASURES]
    )
    return cells.select("obs_id", "measure", value.alias("fill_value")).distinct()


def median_fill_bias(readings: DataFrame) -> DataFrame:
    """Compare each measure's monthly mean before and after global median imputation."""
    medians = exact_fill_values(readings, MEASURES)
    monthly_totals = (
        nullify_missing(with_instant(readings), MEASURES)
        .filter(F.col("instant").isNotNull())
        .groupBy(month_of(F.col("instant")).alias("month"))
        .agg(F.count("*").alias("readings"), *sum_count_aggs(MEASURES))
    )

    def compare_means(name: str) -> Column:
        observed_count = F.col(f"count_{name}")
        return F.struct(
            F.lit(name).alias("measure"),
            observed_count.alias("observed"),
            (F.col("readings") - observed_count).alias("missing_count"),
            F.try_divide(f"sum_{name}", observed_count).alias("observed_mean"),
            (imputed_sum(name, medians[name]) / F.col("readings")).alias("filled_mean"),
        )

    return monthly_totals.select(
        month_label(F.col("month")).alias("month"),
        F.inline(F.array(*map(compare_means, MEASURES))),
    )
