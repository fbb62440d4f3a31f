"""Cleaning: UTC conversion, optional deduplication, imputation and wind classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import column_named
from skyledger.functions.wind import wind_strength
from skyledger.operators.lookup import lookup_join
from skyledger.operators.readings import (
    normalize_column_names,
    nullify_missing,
    missing_to_null,
    with_instant,
)
from skyledger.operators.statistics import (
    FillValues,
    exact_fill_values,
    compute_group_fill_values,
)
from skyledger.schema import CONDITIONS, MEASURES
from skyledger.storage import stage

# Ingestion metadata columns, as opposed to observed values.
DELIVERY_COLUMNS = ("obs_id", "received_at", "delivery_id", "member_name")


def clean_readings(
    raw_df: DataFrame,
    *,
    deduplicate: bool = False,
    by: Sequence[str] = (),
    fill_values: FillValues | None = None,
) -> DataFrame:
    """Parse ``formatted_date``, impute missing values and add ``wind_strength``.

    Measures are imputed with the column's exact median and ``precip_type`` with the mode.
    Rows without a timestamp and implausible values are kept and included in both statistics.
    Other columns pass through.

    Args:
        raw_df: Readings with either source headers or normalized column names.
        deduplicate: Drop duplicate readings first, so that they do not bias the fill values.
        by: Compute fill values grouped by these columns instead of over the whole table.
        fill_values: Precomputed fill values to use instead. Required for streaming input.
    """
    normalized_df = normalize_column_names(raw_df).withColumns(
        {m: F.col(m).cast("double") for m in MEASURES}
    )
    df = with_instant(normalized_df, "formatted_date")
    # The statistics do not use timestamps, so skip parsing unless deduplication requires it.
    stats_input_df = normalized_df
    if deduplicate:
        df = stats_input_df = stage(drop_duplicates(df).drop("copies"))

    if fill_values is not None:
        filled_df = fill_missing(df, fill_values)
    elif by:
        filled_df = fill_from_lookup(
            df,
            compute_group_fill_values(stats_input_df, CONDITIONS, by),
            by,
            "formatted_date",
        )
    else:
        filled_df = fill_missing(df, exact_fill_values(stats_input_df, CONDITIONS))
    return filled_df.withColumn("wind_strength", wind_strength(F.col("wind_speed_kmh")))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ingestion metadata, and count them in ``copies``.

    All representations of a missing value compare equal. The lowest ``obs_id`` is kept. Parse
    timestamps first, so that the same instant with different UTC offsets counts as a duplicate.
    """
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    dedup_keys = [
        column_named(name) for name in df.columns if name not in DELIVERY_COLUMNS
    ]
    id_aggs = [F.min("obs_id").alias("obs_id")] if "obs_id" in df.columns else []
    deduplicated_df = (
        nullify_missing(df, ["precip_type", *double_cols])
        .groupBy(dedup_keys)
        .agg(*id_aggs, F.count("*").alias("copies"))
    )
    output_cols = [
        column_named(name) for name in df.columns if name in deduplicated_df.columns
    ]
    return deduplicated_df.select(*output_cols, "copies")


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace missing values in each column of ``fill_values`` with its fill value."""
    return df.withColumns(
        {
            name: F.coalesce(missing_to_null(df, name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_from_lookup(
    df: DataFrame, fill_values_df: DataFrame, by: Sequence[str], spread_by: str
) -> DataFrame:
    """Replace missing values with the group's value for that column in ``fill_values_df``."""
    fill_cols = {
        name: f"_fill_{name}" for name in fill_values_df.columns if name not in by
    }
    joined_df = lookup_join(
        df, fill_values_df.withColumnsRenamed(fill_cols), by, spread_by
    )
    imputed_cols = {
        name: F.coalesce(missing_to_null(df, name), fill_col)
        for name, fill_col in fill_cols.items()
    }
    return joined_df.withColumns(imputed_cols).drop(*fill_cols.values())
