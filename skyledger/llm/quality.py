"""A text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each text is represented by a few features, transformed to be approximately normally distributed.
The good and poor classes are each modelled as a Gaussian whose covariance is shrunk towards the
pooled covariance and towards a spherical one. The log-odds of a text are the difference between
the two log-densities.

Fitting sums the moments of all labelled texts in a single pass. Scoring is a narrow
transformation that reuses the Cholesky factors computed during fitting.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import (
    map_in_chunks,
    limit_arrow_batch_size,
    split_batches,
    utf8_text,
)
from skyledger.operators.lookup import lookup_join

QUALITY_THRESHOLD = 0.5
FEATURE_NAMES = (
    "words",
    "bytes per word",
    "words per line",
    "capitals",
    "digits",
    "symbols",
    "sentence marks",
    "short words",
    "commonest word",
    "words that repeat the one before",
    "repeated word triples",
)

_SENTENCE_PUNCTUATION = ".,"
_BYTE_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            set(string.punctuation) - set(_SENTENCE_PUNCTUATION),
            _SENTENCE_PUNCTUATION,
        )
    ],
    np.int64,
)
_SHORT_WORD_BYTES = 3
# Keeps the covariance matrix invertible when a feature is constant.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitener`` is its covariance's inverse Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    whitener: np.ndarray

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of features."""
        log_odds = self.good.log_weight(features) - self.poor.log_weight(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.7, shrinkage: float = 0.01
) -> QualityModel:
    """Fit the model on every document whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other labels and null ids are ignored, and duplicate labels count once. If a class has no
    examples, every text gets the same score: the smoothed proportion of good examples.

    Args:
        pooling: Weight of the pooled covariance in each class covariance, from 0 to 1.
        shrinkage: Further shrinkage towards a spherical covariance in standardised units, 0 to 1.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must be from 0 to 1")
    limit_arrow_batch_size(docs.sparkSession)
    distinct_labels = (
        labels.select("doc_id", F.col("quality").cast("int")).dropna().distinct()
    )
    texts = docs.select("doc_id", utf8_text().alias("text"))
    examples = lookup_join(
        texts,
        distinct_labels.filter(F.col("quality").isin(0, 1)),
        ["doc_id"],
        "text",
        "inner",
    )
    partial_sums = examples.select("text", "quality").mapInArrow(
        _accumulate_moments, "cell bigint, total double"
    )
    moments = _zero_moments()
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return _fit_discriminant(moments, pooling, shrinkage)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is good, and ``predicted`` (0 or 1).

    The score depends only on the text. Null and blank texts are scored as having no words.
    """
    scored = docs.withColumn("score", _score_column(docs, model))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``score_quality`` predicts to be good, unchanged."""
    return docs.filter(_score_column(docs, model) >= QUALITY_THRESHOLD)


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order.

    Size features are log-transformed; proportions use the arcsine square root transform.
    """
    raw = np.array([_compute_raw_features(text) for text in texts]).reshape(
        -1, len(FEATURE_NAMES)
    )
    return np.hstack([np.log1p(raw[:, :3]), np.arcsin(np.sqrt(raw[:, 3:]))])


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts.to_pylist())))

    limit_arrow_batch_size(docs.sparkSession)
    return map_in_chunks(utf8_text(), "double", lambda: score_batch)


def _compute_raw_features(text: bytes) -> list[float]:
    words = text.split()
    if not (word_count := len(words)):
        return [0.0] * len(FEATURE_NAMES)
    lengths = np.fromiter(map(len, words), np.int64, word_count)
    total_word_bytes = lengths.sum()
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    hashes = np.fromiter(map(hash, words), np.int64, word_count)
    trigrams = np.sort(
        (hashes[:-2] * 1_000_003 + hashes[1:-1]) * 1_000_003 + hashes[2:]
    )
    return [
        word_count,
        total_word_bytes / word_count,
        word_count / (text.count(b"\n") + 1),
        *(class_counts / total_word_bytes),
        np.count_nonzero(lengths <= _SHORT_WORD_BYTES) / word_count,
        (np.unique(hashes, return_counts=True)[1].max() - 1) / word_count,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / word_count,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / word_count,
    ]


def _zero_moments() -> np.ndarray:
    """Return a zeroed Gram matrix per class, for feature vectors with a constant 1 prepended."""
    return np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))


def _accumulate_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = _zero_moments()
    for batch in split_batches(batches):
        features = np.insert(
            extract_text_features(batch["text"].to_pylist()), 0, 1, axis=1
        )
        for label in (0, 1):
            class_features = features[batch["quality"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    identity = np.eye(len(FEATURE_NAMES))
    log_priors = [math.log((count + 1) / (counts.sum() + 2)) for count in counts]
    if not counts.all():
        zero_mean = np.zeros(len(FEATURE_NAMES))
        return QualityModel(
            *(Gaussian(log_prior, zero_mean, identity) for log_prior in log_priors)
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE
    gaussians = []
    for log_prior, mean, covariance in zip(log_priors, means, covariances):
        blended = (1 - pooling) * covariance + pooling * pooled
        spherical = np.mean(np.diag(blended) / variances) * np.diag(variances)
        shrunk = (
            (1 - shrinkage) * blended + shrinkage * spherical + _MIN_VARIANCE * identity
        )
        gaussians.append(
            Gaussian(log_prior, mean, np.linalg.inv(np.linalg.cholesky(shrunk)))
        )
    return QualityModel(*gaussians)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
