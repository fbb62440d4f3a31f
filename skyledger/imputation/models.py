"""Models that predict one field of a reading from its other fields."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import instant_literal
from skyledger.functions.values import clamp, is_finite
from skyledger.operators import regression
from skyledger.operators.readings import READING_KEY, valid_readings
from skyledger.operators.regression import (
    assemble_features,
    fit_least_squares,
    weighted_sum,
)
from skyledger.storage import checkpoint, stage

# Temperatures further than this from freezing add no predictive signal for snow.
_TEMPERATURE_CLAMP_C = 10.0


def predict_precip_type(readings: DataFrame, train_before: date) -> DataFrame:
    """Classify every current reading as rain or snow using logistic regression.

    The model is trained only on readings before ``train_before``, so later ones can serve as a
    test set. Features are binned to a bounded grid and aggregated into weighted examples, so the
    solver iterates over those rather than over the full history.
    """
    precip_type = F.col("precip_type")
    df = stage(
        valid_readings(readings).select(
            *READING_KEY,
            F.when(precip_type.isin("rain", "snow"), precip_type).alias("observed"),
            "temperature_c",
            "apparent_temperature_c",
            "humidity",
        )
    )
    features = _snow_features()
    train_df = checkpoint(
        df.filter(_is_before(train_before) & F.col("observed").isNotNull())
        .groupBy(
            (F.col("observed") == "snow").cast("double").alias("label"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .count()
    )

    probability = F.lit(None).cast("double")
    if not train_df.isEmpty():
        classifier = LogisticRegression(
            weightCol="count",
            regParam=1e-5,
            maxIter=regression.SOLVER_ITERATIONS,
            tol=1e-4,
        )
        model = classifier.fit(assemble_features(train_df, list(map(F.col, features))))
        regression.require_converged(model.summary.totalIterations, "snow model")
        logit = weighted_sum(
            list(features.values()), model.coefficients.toArray(), model.intercept
        )
        probability = 1 / (1 + F.exp(-logit))
    scored = df.select(*READING_KEY, "observed", probability.alias("snow_probability"))
    is_snow = F.col("snow_probability") > 0.5
    return scored.withColumn(
        "predicted", F.when(is_snow, "snow").when(~is_snow, "rain")
    )


def predict_apparent_temperature(readings: DataFrame, train_before: date) -> DataFrame:
    """Predict apparent temperature from temperature, humidity and wind using least squares.

    Training uses only readings before ``train_before``, so later ones can serve as a test set.
    """
    input_cols = ["temperature_c", "humidity", "wind_speed_kmh"]
    df = stage(
        valid_readings(readings)
        .dropna(subset=input_cols)
        .select(
            *READING_KEY,
            F.col("apparent_temperature_c").alias("observed_c"),
            *input_cols,
        )
    )
    observed = F.col("observed_c")
    train_df = df.filter(_is_before(train_before) & is_finite(observed))
    prediction = fit_least_squares(train_df, _apparent_temperature_features(), observed)
    return df.select(*READING_KEY, observed, prediction.alias("predicted_c"))


def _is_before(cutoff: date) -> Column:
    return F.col("instant") < instant_literal(cutoff)


def _snow_features() -> dict[str, Column]:
    def quantize(name: str) -> Column:
        return (
            F.ceil(clamp(F.col(name), -_TEMPERATURE_CLAMP_C, _TEMPERATURE_CLAMP_C) * 8)
            / 8
        )

    air = quantize("temperature_c")
    apparent = quantize("apparent_temperature_c")
    zero = F.lit(0.0)
    return {
        "air": F.coalesce(air, zero),
        "freezing": F.when(air <= 0, 1.0).otherwise(zero),
        "no_air": air.isNull().cast("double"),
        "felt_instead": F.coalesce(F.when(air.isNull(), apparent), zero),
        "no_temperature": (air.isNull() & apparent.isNull()).cast("double"),
        "dryness": F.coalesce(F.round(1 - F.col("humidity"), 1), zero),
    }


def _apparent_temperature_features() -> list[Column]:
    """Build the features: the inputs, water vapour pressure (Magnus formula) and wind chill terms.

    Inputs are capped where a faulty value that passes validation would produce an extreme feature.
    """
    temperature = F.col("temperature_c")
    humidity = F.col("humidity")
    wind = F.least(F.col("wind_speed_kmh"), F.lit(500.0))
    capped_temperature = F.least(temperature, F.lit(40.0))
    vapour_hpa = (
        humidity
        * 6.105
        * F.exp(17.27 * capped_temperature / (237.7 + capped_temperature))
    )
    wind_chill_term = F.pow(wind, 0.16)
    return [
        temperature,
        humidity,
        wind,
        vapour_hpa,
        wind_chill_term,
        temperature * wind_chill_term,
    ]
