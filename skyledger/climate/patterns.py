"""Next-day temperature forecasting and weather regime clustering on daily station data."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import clamp, is_finite
from skyledger.operators import regression
from skyledger.operators.readings import group_by_station_day, valid_readings
from skyledger.operators.regression import assemble_features, fit_least_squares
from skyledger.operators.rollups import mean_aggregates
from skyledger.operators.series import trailing_days_window
from skyledger.schema import DAILY_MEAN_COLUMNS
from skyledger.storage import stage


def forecast_next_day(readings: DataFrame, first_target: date) -> DataFrame:
    """Forecast each station's daily mean temperature from ``first_target`` onwards.

    A single linear model for all stations predicts the day-over-day change. It is trained on days
    before ``first_target``, with no data leakage from the target day. Without training data,
    it falls back to a persistence forecast (no change).
    """
    daily_mean = F.col("previous_c")
    instant = F.col("instant")

    def compute_intraday_change(measure: str, limit: float) -> Column:
        """Return the day's last finite value minus its first, clamped to +/- ``limit``."""
        valid_instant = F.when(is_finite(F.col(measure)), instant)
        return clamp(
            F.max_by(measure, valid_instant) - F.min_by(measure, valid_instant),
            -limit,
            limit,
        )

    daily_df = group_by_station_day(valid_readings(readings)).agg(
        F.avg("temperature_c").alias("previous_c"),
        F.count("temperature_c").alias("readings"),
        compute_intraday_change("temperature_c", 8.0).alias("warming"),
        compute_intraday_change("pressure_millibars", 20.0).alias("pressure_rise"),
    )
    next_day_window = (
        Window.partitionBy("station_id").orderBy(F.unix_date("day")).rangeBetween(1, 1)
    )
    anomalies = {
        f"above_{n}d": daily_mean - F.avg(daily_mean).over(trailing_days_window(n))
        for n in (2, 4, 10, 30)
    }
    features_df = stage(
        daily_df.filter(daily_mean.isNotNull())
        .fillna({"pressure_rise": 0.0})
        .withColumns(
            {
                "target_day": F.date_add("day", 1),
                "actual_c": F.first(daily_mean).over(next_day_window),
            }
            | anomalies
        )
    )

    features = [F.col(name) for name in ("warming", "pressure_rise", *anomalies)]
    is_training = F.col("target_day") < first_target
    training_df = features_df.filter(is_training & F.col("actual_c").isNotNull())
    predicted_change = fit_least_squares(
        training_df, features, F.col("actual_c") - daily_mean, penalty=0.01
    )
    forecast = (daily_mean + F.coalesce(predicted_change, F.lit(0.0))).alias(
        "forecast_c"
    )
    return features_df.filter(~is_training).select(
        "station_id", "target_day", daily_mean, "actual_c", forecast
    )


def classify_days(readings: DataFrame, regimes: int = 6, seed: int = 0) -> DataFrame:
    """Cluster station-days by mean temperature, humidity and wind using k-means.

    Features are standardized first. Regimes are numbered from coldest to warmest.
    """
    feature_cols = [f"avg_{name}" for name in DAILY_MEAN_COLUMNS]
    daily_df = stage(
        group_by_station_day(valid_readings(readings))
        .agg(*mean_aggregates(DAILY_MEAN_COLUMNS))
        .dropna()
    )
    finite_df = daily_df.filter(is_finite(sum(map(F.col, feature_cols))))

    def build_scaling_agg(name: str) -> Column:
        factor = F.when(F.min(name) < F.max(name), 1 / F.stddev_pop(name)).otherwise(
            0.0
        )
        return F.struct(F.avg(name), factor).alias(name)

    scaling_stats = finite_df.agg(
        F.count("*").alias("days"), *map(build_scaling_agg, feature_cols)
    ).first()
    if scaling_stats.days == 0:
        return daily_df.withColumn("regime", F.lit(0))

    scaled_features = [
        (F.col(name) - scaling_stats[name][0]) * scaling_stats[name][1]
        for name in feature_cols
    ]
    kmeans = KMeans(
        k=regimes, seed=seed, maxIter=regression.SOLVER_ITERATIONS, tol=5e-3
    )
    model = kmeans.fit(assemble_features(finite_df, scaled_features))
    regression.require_converged(model.summary.numIter, "clustering of days")
    centroids = model.clusterCenters()
    centroid_distances = [
        F.struct(
            sum(
                (feature - float(coord)) ** 2
                for feature, coord in zip(scaled_features, centroid)
            ).alias("distance"),
            F.lit(regime).alias("regime"),
        )
        for regime, centroid in enumerate(sorted(centroids, key=tuple))
    ]
    return daily_df.withColumn(
        "regime", F.array_min(F.array(*centroid_distances))["regime"]
    )
