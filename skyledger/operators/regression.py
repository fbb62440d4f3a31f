"""Helpers for models that are fitted on the cluster and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# MLlib solvers require an iteration limit. A fit that reaches it has failed and is discarded.
SOLVER_ITERATIONS = 10_000


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge."""


def require_converged(iterations: int, model: str) -> None:
    if iterations >= SOLVER_ITERATIONS:
        raise ConvergenceError(
            f"The {model} has not converged in {iterations} iterations"
        )


def moments(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for the row count ``n``, ``mean`` vector and population ``covariance``."""
    covariance = [
        F.array(*[F.covar_pop(*sorted((a, b))) for b in columns]) for a in columns
    ]
    return [
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("mean"),
        F.array(*covariance).alias("covariance"),
    ]


def weighted_sum(
    terms: Sequence[Column], weights: Sequence[float], intercept: float = 0
) -> Column:
    products = (
        term * float(weight) for term, weight in zip(terms, weights, strict=True)
    )
    return sum(products, F.lit(float(intercept)))


def assemble_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the ``features`` vector that MLlib expects. Features must be non-null."""
    feature_cols = {
        f"_feature_{index}": feature for index, feature in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.withColumns(feature_cols)).drop(*feature_cols)


def fit_least_squares(
    training_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    penalty: float = 1e-6,
) -> Column:
    """Fit a linear model of ``target`` and return its prediction column, null for empty input.

    The small ridge ``penalty`` keeps the normal equations solvable when features are collinear.
    """
    if training_df.isEmpty():
        return F.lit(None).cast("double")
    assembled_df = assemble_features(training_df, features).select(
        "features", target.alias("label")
    )
    model = LinearRegression(solver="normal", regParam=penalty).fit(assembled_df)
    return weighted_sum(features, model.coefficients.toArray(), model.intercept)
