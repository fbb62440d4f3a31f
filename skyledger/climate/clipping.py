"""Monthly means that exclude error codes by iterative sigma clipping, without fixed thresholds."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import month_label, month_of
from skyledger.functions.values import nan_to_null
from skyledger.operators.lookup import lookup_join
from skyledger.operators.readings import current_readings
from skyledger.operators.statistics import split_large_groups
from skyledger.storage import checkpoint, stage

# Added to the clipping threshold so rounding error never removes values from a constant series.
_CLIP_TOLERANCE = 1e-6

_STATION_MONTH_KEY = ["station_id", "month"]
_SERIES_KEY = [*_STATION_MONTH_KEY, "measure"]


def clipped_monthly_means(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature_c", "pressure_millibars"),
    n_sigma: float = 3.0,
) -> DataFrame:
    """Compute the sigma-clipped mean per station, month and measure.

    Values more than ``n_sigma`` standard deviations from the mean of the remaining values are
    removed until no outliers are left. Normal-sized groups are collected into one row and clipped
    with NumPy. Oversized groups stay distributed and need one aggregation per iteration.
    """
    month = month_of(F.col("instant")).alias("month")
    measures_df = stage(
        current_readings(readings).select("station_id", month, *measures)
    )
    normal_df, oversized_df = split_large_groups(
        measures_df, _STATION_MONTH_KEY, spread_by=measures[0]
    )
    clipped_df = _clip_within_rows(normal_df, measures, n_sigma)
    if oversized_df is not None:
        clipped_df = clipped_df.unionByName(
            _clip_iteratively(oversized_df, measures, n_sigma)
        )
    return clipped_df.withColumn("month", month_label(F.col("month")))


def _clip_within_rows(
    df: DataFrame, measures: Sequence[str], n_sigma: float
) -> DataFrame:
    arrays_df = df.groupBy(_STATION_MONTH_KEY).agg(
        *[F.collect_list(name).alias(name) for name in measures]
    )
    series_df = arrays_df.unpivot(
        _STATION_MONTH_KEY, list(measures), "measure", "values"
    ).filter(F.size("values") > 0)

    def sigma_clip(values: np.ndarray) -> tuple[int, int, int, float]:
        inliers, iterations = values, 0
        while (
            is_outlier := abs(inliers - inliers.mean())
            > n_sigma * inliers.std() + _CLIP_TOLERANCE
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        return len(inliers), len(values) - len(inliers), iterations, inliers.mean()

    @F.pandas_udf("kept bigint, removed bigint, rounds int, clipped_mean double")
    def sigma_clip_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sigma_clip, batch))

    return series_df.withColumn("clipped", sigma_clip_udf("values")).select(
        *_SERIES_KEY, "clipped.*"
    )


def _clip_iteratively(
    df: DataFrame, measures: Sequence[str], n_sigma: float
) -> DataFrame:
    """Sigma-clip by narrowing each series' bounds, since inliers always form a contiguous range."""
    value = F.col("value")
    values_df = stage(
        df.unpivot(_STATION_MONTH_KEY, list(measures), "measure", "value").dropna(
            subset="value"
        )
    )
    mean = F.avg(value)
    min_value = F.min(value)
    max_value = F.max(value)
    threshold = nan_to_null(n_sigma * F.stddev_pop(value) + _CLIP_TOLERANCE)

    def build_state_aggs(iterations: Column, removed_count: Column) -> list[Column]:
        return [
            F.count("*").alias("kept"),
            removed_count.alias("removed"),
            iterations.alias("rounds"),
            mean.alias("clipped_mean"),
            F.greatest(min_value, mean - threshold).alias("low"),
            F.least(max_value, mean + threshold).alias("high"),
            ((min_value < mean - threshold) | (max_value > mean + threshold))
            .eqNullSafe(True)
            .alias("strays"),
        ]

    state_df = checkpoint(
        values_df.groupBy(_SERIES_KEY).agg(
            *build_state_aggs(F.lit(0), F.lit(0).cast("bigint"))
        )
    )
    while not (unconverged_df := state_df.filter("strays")).isEmpty():
        updated_df = (
            lookup_join(
                values_df, unconverged_df, _SERIES_KEY, spread_by="value", how="inner"
            )
            .filter(value.between(F.col("low"), F.col("high")))
            .groupBy(_SERIES_KEY)
            .agg(
                *build_state_aggs(
                    F.max("rounds") + 1, F.max("removed") + F.max("kept") - F.count("*")
                )
            )
        )
        state_df = checkpoint(state_df.filter(~F.col("strays")).unionByName(updated_df))
    return state_df.drop("low", "high", "strays")
