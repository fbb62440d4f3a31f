"""Chained-equation imputation: regress each of the six measures on the others until convergence.

A naive implementation would scan the table for every regression in every iteration. However, an
imputed value is linear in its row's observed values, with weights that depend only on which
measures are missing. One aggregation therefore computes a Gram matrix for each of the 64
missingness patterns, the iterations run on those matrices, and a final scan applies the fitted
weights. The result matches the naive implementation.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.values import array_literal, is_finite
from skyledger.operators.readings import (
    READING_KEY,
    count_null_measures,
    valid_readings,
)
from skyledger.operators.regression import ConvergenceError
from skyledger.schema import MEASURES
from skyledger.storage import stage

# Abort after this many iterations without a 1% drop in the imputed values' mean squared change.
_MAX_STALLED_ITERATIONS = 1000
_NUM_PATTERNS = 2 ** len(MEASURES)
# Regression terms: the six measures, then the intercept.
_NUM_TERMS = len(MEASURES) + 1
# Indexed by [pattern, measure]; true where the measure is missing.
_MISSING_MASK = (np.arange(_NUM_PATTERNS)[:, None] >> np.arange(len(MEASURES))) % 2 == 1


def fill_by_chained_regression(
    readings: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Impute each missing or implausible measure in the current readings from the other measures.

    Iteration stops when no measure's imputed values change by more than ``tolerance`` standard
    deviations (RMS). Imputed values are clamped to the observed range, and a measure with no
    observations stays null. ``filled_values`` counts the imputed values in each row.

    Raises:
        ConvergenceError: The iterations stall before reaching ``tolerance``.
    """
    finite_cols = [
        F.when(is_finite(F.col(name)), F.col(name)).alias(name) for name in MEASURES
    ]
    df = stage(valid_readings(readings).select(*READING_KEY, *finite_cols))
    stats = df.agg(*map(_summary_stats, MEASURES)).first()

    # After standardization, imputing zero imputes the mean, and all measures share one scale.
    terms = [*(_standardize(name, stats[name]) for name in MEASURES), F.lit(1.0)]
    pattern = sum(
        F.col(name).isNull().cast("int") * 2**bit for bit, name in enumerate(MEASURES)
    )
    df = df.withColumns(
        {"pattern": pattern, "gaps": count_null_measures(), "terms": F.array(*terms)}
    )
    weights = _settle(_compute_gram_matrices(df), tolerance)

    imputed_cols = {}
    for index, name in enumerate(MEASURES):
        mean, stddev, min_value, max_value = stats[name]
        if mean is not None:
            prediction = mean + stddev * _weighted_sum_by_pattern(weights[:, index])
            clamped = F.greatest(
                F.lit(min_value), F.least(prediction, F.lit(max_value))
            )
            imputed_cols[name] = F.coalesce(name, clamped)
    return df.withColumns(imputed_cols).select(
        *READING_KEY,
        *MEASURES,
        (F.col("gaps") - count_null_measures()).alias("filled_values"),
    )


def _summary_stats(name: str) -> Column:
    return F.struct(F.avg(name), F.stddev_pop(name), F.min(name), F.max(name)).alias(
        name
    )


def _standardize(name: str, stats: Row) -> Column:
    mean, stddev, min_value, max_value = stats
    zero = F.lit(0.0)
    return (
        zero
        if min_value == max_value
        else F.coalesce((F.col(name) - mean) / stddev, zero)
    )


def _compute_gram_matrices(df: DataFrame) -> np.ndarray:
    row_idx, col_idx = np.triu_indices(_NUM_TERMS)
    sums = [F.expr(f"sum(terms[{i}] * terms[{j}])") for i, j in zip(row_idx, col_idx)]
    gram = np.zeros((_NUM_PATTERNS, _NUM_TERMS, _NUM_TERMS))
    for pattern, *values in df.groupBy("pattern").agg(*sums).collect():
        gram[pattern, row_idx, col_idx] = gram[pattern, col_idx, row_idx] = values
    return gram


def _weighted_sum_by_pattern(weights: np.ndarray) -> Column:
    """Compute the dot product of a row's terms and the weights for its missingness pattern."""
    pattern_weights = array_literal(weights.tolist(), "array<double>")[F.col("pattern")]
    products = F.zip_with("terms", pattern_weights, lambda term, weight: term * weight)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _settle(gram: np.ndarray, tolerance: float) -> np.ndarray:
    """Iteratively fit one matrix per pattern that maps a row's terms to its imputed terms.

    ``gram`` holds each pattern's Gram matrix, with zeros for the missing terms.
    """
    weights = (
        np.eye(_NUM_TERMS)
        * np.column_stack([~_MISSING_MASK, np.ones(_NUM_PATTERNS)])[:, :, None]
    )
    best_sq_change, stalled_iterations = np.inf, 0
    while stalled_iterations < _MAX_STALLED_ITERATIONS:
        max_sq_change = 0.0
        for target, is_missing in enumerate(_MISSING_MASK.T):
            predictors = np.arange(_NUM_TERMS) != target
            train_gram = (weights @ gram @ weights.transpose(0, 2, 1))[~is_missing].sum(
                axis=0
            )
            coefficients, *_ = np.linalg.lstsq(
                train_gram[predictors][:, predictors],
                train_gram[predictors, target],
                rcond=1e-10,
            )
            new_weights = coefficients @ weights[is_missing][:, predictors]
            deltas = new_weights - weights[is_missing, target]
            sum_squares = np.einsum("pi,pij,pj->", deltas, gram[is_missing], deltas)
            max_sq_change = max(
                max_sq_change, sum_squares / max(gram[is_missing, -1, -1].sum(), 1)
            )
            weights[is_missing, target] = new_weights
        if np.sqrt(max_sq_change) <= tolerance:
            return weights
        stalled_iterations += 1
        if max_sq_change < 0.99 * best_sq_change:
            best_sq_change = max_sq_change
            stalled_iterations = 0
    raise ConvergenceError(
        f"Fills still move by {np.sqrt(best_sq_change):.2g} standard deviations"
    )
