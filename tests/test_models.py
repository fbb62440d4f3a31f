"""Tests that check models against NumPy reference implementations or held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.climate import patterns, temperature
from skyledger.functions.time import instant_literal
from skyledger.imputation import chained, models
from skyledger.monitoring.sensors import CORRELATED_MEASURES, inconsistent_readings
from skyledger.operators import regression
from skyledger.operators.readings import READING_KEY, with_instant
from skyledger.queries import CUTOFF
from skyledger.schema import MEASURES
from skyledger.sources.datasets import read_readings
from tests.building import make_dataframe, make_reading
from tests.comparing import assert_same_rows, read_shared_table, to_pandas


@pytest.fixture(scope="module")
def readings(spark, medium_dir):
    return read_readings(spark, medium_dir)


@pytest.fixture(scope="module")
def valid(medium_dir) -> pd.DataFrame:
    return read_shared_table("valid_readings", medium_dir)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def overwrite_column_from(df, start_date: date, column: str, value):
    """Return the readings with ``column`` set to ``value`` on and after ``start_date``."""
    in_range = F.col("instant") >= instant_literal(start_date)
    updated_df = with_instant(df).withColumn(
        column, F.when(in_range, value).otherwise(F.col(column))
    )
    return updated_df.drop("instant")


def test_snow_model_beats_freezing_point_baseline_without_label_leakage(
    readings, valid
):
    result = models.predict_precip_type(readings, CUTOFF)
    pdf = to_pandas(result).merge(valid, on=READING_KEY, validate="1:1")
    assert len(pdf) == len(valid) and pdf.snow_probability.between(0, 1).all()

    holdout = pdf[(pdf.instant >= pd.Timestamp(CUTOFF)) & pdf.observed.notna()]
    baseline = np.where(holdout.temperature_c <= 0, "snow", "rain")
    assert (holdout.predicted == holdout.observed).mean() > (
        baseline == holdout.observed
    ).mean()

    relabelled = overwrite_column_from(readings, CUTOFF, "precip_type", "snow")
    comparison = pdf.merge(
        to_pandas(models.predict_precip_type(relabelled, CUTOFF)), on=READING_KEY
    )
    assert np.allclose(comparison.snow_probability_x, comparison.snow_probability_y)


def test_apparent_temperature_model_is_no_worse_than_linear_baseline(readings, valid):
    feature_cols = ["temperature_c", "humidity", "wind_speed_kmh"]
    masked_df = overwrite_column_from(readings, CUTOFF, "apparent_temperature_c", 500.0)
    result = models.predict_apparent_temperature(masked_df, CUTOFF)
    pdf = to_pandas(result).merge(valid, on=READING_KEY)
    assert (
        len(pdf) == len(valid.dropna(subset=feature_cols))
        and np.isfinite(pdf.predicted_c).all()
    )

    pdf = pdf.dropna(subset="apparent_temperature_c").assign(one=1.0)
    is_train = pdf.instant < pd.Timestamp(CUTOFF)
    actual = pdf.apparent_temperature_c
    features = pdf[[*feature_cols, "one"]]
    baseline = features @ np.linalg.lstsq(features[is_train], actual[is_train])[0]
    assert rmse((pdf.predicted_c - actual)[~is_train]) <= rmse(
        (baseline - actual)[~is_train]
    )


def test_forecast_beats_persistence_baseline_without_lookahead(readings):
    result = patterns.forecast_next_day(readings, CUTOFF)
    pdf = to_pandas(result).dropna()
    assert rmse(pdf.forecast_c - pdf.actual_c) < rmse(pdf.previous_c - pdf.actual_c)

    day = date(2024, 3, 1)
    perturbed = patterns.forecast_next_day(
        overwrite_column_from(readings, day, "temperature_c", 70.0), CUTOFF
    )
    on_or_before_day = F.col("target_day") <= day
    assert_same_rows(
        *[df.filter(on_or_before_day).drop("actual_c") for df in (result, perturbed)]
    )


def test_models_handle_empty_training_set(spark):
    df = make_dataframe(spark, [make_reading(1, "2024-05-01 00:00:00")])
    assert models.predict_precip_type(df, CUTOFF).first()[2:] == ("rain", None, None)
    assert models.predict_apparent_temperature(df, CUTOFF).first()[2:] == (9, None)
    assert patterns.forecast_next_day(df, CUTOFF).first()[1:] == (
        date(2024, 5, 2),
        10,
        None,
        10,
    )


def test_models_handle_zero_variance_input(spark):
    df = make_dataframe(
        spark,
        [make_reading(n, datetime(2023, 12, 29) + timedelta(days=n)) for n in range(3)],
    )
    assert {
        row.predicted for row in models.predict_precip_type(df, CUTOFF).collect()
    } == {"rain"}
    assert models.predict_apparent_temperature(
        df, CUTOFF
    ).first().predicted_c == pytest.approx(9)
    assert patterns.forecast_next_day(df, CUTOFF).first().forecast_c == pytest.approx(
        10
    )
    assert [row.regime for row in patterns.classify_days(df).collect()] == [0, 0, 0]
    assert inconsistent_readings(df, limit=-1).isEmpty()


@pytest.mark.parametrize(
    "model",
    [patterns.classify_days, inconsistent_readings, chained.fill_by_chained_regression],
)
def test_models_handle_empty_input(spark, model):
    assert model(make_dataframe(spark, [])).isEmpty()


def test_regime_clusters_are_compact_and_ordered_by_temperature(readings):
    days = to_pandas(patterns.classify_days(readings)).sort_values("avg_temperature_c")
    features = days.filter(like="avg_")
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(days.regime).mean()
    assert list(centroids.index) == list(range(6))
    assert centroids.avg_temperature_c.is_monotonic_increasing

    distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == days.regime).mean() >= 0.95

    def compute_inertia(labels) -> float:
        return (
            (features - features.groupby(labels).transform("mean")) ** 2
        ).values.sum()

    assert compute_inertia(days.regime) <= 0.75 * compute_inertia(
        np.arange(len(days)) * 6 // len(days)
    )


def test_seasonal_curves_match_least_squares_fit(spark, odd_dir):
    expected = []
    for station_id, days in read_shared_table("temperature_days", odd_dir).groupby(
        "station_id"
    ):
        if days.day.dt.month.nunique() >= 6:
            angle = 2 * np.pi * (days.day - pd.Timestamp(0)).dt.days / 365.25
            features = np.column_stack(
                [np.ones(len(days)), np.cos(angle), np.sin(angle)]
            )
            coefs = np.linalg.lstsq(features, days["mean"])[0]
            expected.append(
                (station_id, len(days), *coefs, rmse(features @ coefs - days["mean"]))
            )
    assert expected
    readings = read_readings(spark, odd_dir)
    assert_same_rows(temperature.seasonal_curves(readings), expected)
    assert temperature.seasonal_curves(readings, min_months=12).isEmpty()


def test_outlier_scores_match_squared_mahalanobis_distances(spark, odd_dir):
    pdf = read_shared_table("valid_readings", odd_dir).dropna(
        subset=list(CORRELATED_MEASURES)
    )
    centred = pdf[list(CORRELATED_MEASURES)] - pdf[list(CORRELATED_MEASURES)].mean()
    inverse_cov = np.linalg.inv(np.cov(centred.T, bias=True))
    pdf["score"] = np.einsum("ni,ij,nj->n", centred, inverse_cov, centred)
    expected = pdf.loc[pdf.score > 25, [*READING_KEY, "obs_id", "score"]]
    assert len(expected)

    readings = read_readings(spark, odd_dir)
    assert_same_rows(inconsistent_readings(readings), expected.itertuples(index=False))
    collinear_df = readings.withColumn(
        "apparent_temperature_c", F.col("temperature_c") * 1.8 + 32
    )
    assert inconsistent_readings(collinear_df).isEmpty()


def test_chained_regression_matches_numpy_reference(spark, odd_dir):
    pdf = read_shared_table("valid_readings", odd_dir).sort_values(READING_KEY)
    observed = pdf[list(MEASURES)].to_numpy()
    missing_mask = np.isnan(observed)
    values = np.where(missing_mask, np.nanmean(observed, axis=0), observed)
    for _ in range(300):
        for target, is_missing in enumerate(missing_mask.T):
            features = np.column_stack(
                [np.delete(values, target, axis=1), np.ones(len(values))]
            )
            coefs = np.linalg.lstsq(features[~is_missing], values[~is_missing, target])[
                0
            ]
            values[is_missing, target] = features[is_missing] @ coefs
    expected = values.clip(np.nanmin(observed, axis=0), np.nanmax(observed, axis=0))

    result = chained.fill_by_chained_regression(
        read_readings(spark, odd_dir), tolerance=1e-10
    )
    imputed = to_pandas(result).sort_values(READING_KEY)
    assert np.allclose(imputed[list(MEASURES)], expected, rtol=0, atol=1e-6)
    assert list(imputed.filled_values) == list(missing_mask.sum(axis=1))


def test_chained_regression_recovers_masked_values(readings, valid):
    is_masked = F.col("obs_id") % 10 == 0
    masked_df = readings.withColumns(
        {
            "temperature_c": F.when(~is_masked, F.col("temperature_c")),
            "visibility_km": F.lit(None).cast("double"),
        }
    )
    imputed = to_pandas(chained.fill_by_chained_regression(masked_df))
    assert imputed.visibility_km.isna().all()
    assert imputed.drop(columns="visibility_km").notna().all().all()

    holdout = imputed.merge(
        valid[valid.obs_id % 10 == 0], on=READING_KEY, suffixes=("", "_true")
    )
    holdout = holdout.dropna(subset="temperature_c_true")
    actual = holdout.temperature_c_true
    assert rmse(holdout.temperature_c - actual) < 0.3 * rmse(actual.median() - actual)


def test_models_raise_on_non_convergence(spark, odd_dir, monkeypatch):
    df = read_readings(spark, odd_dir)
    monkeypatch.setattr(regression, "SOLVER_ITERATIONS", 1)
    with pytest.raises(regression.ConvergenceError, match="snow model"):
        models.predict_precip_type(df, CUTOFF)
    with pytest.raises(regression.ConvergenceError, match="clustering"):
        patterns.classify_days(df)
    with pytest.raises(regression.ConvergenceError, match="still move"):
        chained.fill_by_chained_regression(df, tolerance=-1.0)
