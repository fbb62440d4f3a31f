"""Subtotals by day and precipitation type, used to build the daily and monthly tables in one scan.

Imputing nulls with a constant commutes with taking sums and first values. A job can therefore
pre-aggregate the raw readings and impute only the subtotals, with one or more sets of fill values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import day_of, month_of
from skyledger.functions.wind import wind_strength
from skyledger.operators.rollups import (
    imputed_sum,
    first_reading,
    merged_mean,
    sum_count_aggs,
)
from skyledger.schema import CONDITIONS, DAILY_MEAN_COLUMNS, MEASURES

Fills = Mapping[str, Column | float | str | None]


def compute_daily_subtotals(
    df: DataFrame, by: Sequence[str] = (), untimed: bool = False
) -> DataFrame:
    """Compute ``readings``, ``first`` and ``sum_count_aggs`` per ``day`` and ``precip_type``.

    ``formatted_date`` must be a parsed timestamp, and missing values must be null. The result
    includes the ``month`` column required by ``rollups.rollup_subtotals_to_monthly``. If
    ``untimed`` is set, rows without a timestamp are kept and grouped under a null day.
    """
    timestamp = F.col("formatted_date")
    return (
        df.filter(timestamp.isNotNull() | F.lit(untimed))
        .groupBy(*by, day_of(timestamp).alias("day"), "precip_type")
        .agg(
            F.count("*").alias("readings"),
            first_reading(df, CONDITIONS),
            *sum_count_aggs(MEASURES),
        )
        .withColumn("month", month_of(F.col("day")))
    )


def impute_totals(subtotals: DataFrame, fill_values: Fills) -> DataFrame:
    """Update the sums, counts and ``precip_type`` as if the raw readings had been imputed."""
    imputed_columns = {
        "precip_type": F.coalesce("precip_type", F.lit(fill_values.get("precip_type")))
    }
    for name in MEASURES:
        if f"sum_{name}" in subtotals.columns:
            imputed_columns[f"sum_{name}"] = imputed_sum(name, fill_values.get(name))
            imputed_columns[f"count_{name}"] = F.col("readings")
    return subtotals.withColumns(imputed_columns)


def impute_daily_subtotals(subtotals: DataFrame, fill_values: Fills) -> DataFrame:
    """Apply ``impute_totals`` and also impute the null fields of the ``first`` reading."""
    first = F.col("first")
    for name, fill_value in fill_values.items():
        first = first.withField(name, F.coalesce(f"first.{name}", F.lit(fill_value)))
    return impute_totals(subtotals, fill_values).withColumn("first", first)


def rollup_subtotals_to_daily(
    subtotals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up subtotals by day, matching ``rollups.build_daily_table`` on the underlying readings."""
    first = F.min("first")
    return subtotals.groupBy(*by, F.col("day").alias("formatted_date")).agg(
        *[first[name].alias(name) for name in CONDITIONS],
        wind_strength(first["wind_speed_kmh"]).alias("wind_strength"),
        *[merged_mean(name).alias(f"avg_{name}") for name in DAILY_MEAN_COLUMNS],
    )
