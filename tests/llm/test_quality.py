import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import quality, queries
from tests.comparing import assert_same_rows, to_pandas
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    read_parquet_columns,
)


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    return queries.train_quality_model(spark, docs, medium_dir)


def is_held_out(key: int) -> bool:
    return zlib.crc32(str(key).encode()) % 3 == 1


def test_predicts_held_out_labels(spark, medium_dir):
    rows = to_pandas(queries.quality_scores(spark, medium_dir))
    assert list(rows.held_out) == list(map(is_held_out, rows.doc_id))
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.5)).all()
    )
    rows["quality"] = rows.doc_id.map(
        dict(read_parquet_columns(medium_dir, "labels", "doc_id", "quality"))
    )
    positive_rates = rows[rows.held_out].groupby("quality").predicted.mean()
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.1


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, model, tmp_path):
    labels = read_parquet_columns(medium_dir, "labels", "doc_id", "quality")
    flipped = [
        {"doc_id": doc_id, "quality": label ^ is_held_out(doc_id)}
        for doc_id, label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    docs = queries.read_table(spark, medium_dir, "documents")
    retrained = queries.train_quality_model(spark, docs, str(tmp_path))
    assert np.allclose(retrained.poor.whitener, model.poor.whitener)


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(medium_dir, model):
    texts = dict(read_parquet_columns(medium_dir, "documents", "doc_id", "text"))
    labels = read_parquet_columns(medium_dir, "labels", "doc_id", "quality")
    doc_ids, classes = np.array([row for row in labels if not is_held_out(row[0])]).T
    features = quality.extract_text_features(
        [texts[doc_id].encode() for doc_id in doc_ids]
    )
    groups = [features[classes == label] for label in (0, 1)]
    pooled_cov = sum(len(group) * np.cov(group.T, bias=True) for group in groups) / len(
        features
    )
    variances = features.var(axis=0) + 1e-6
    log_joint = []
    for group in groups:
        blended_cov = 0.3 * np.cov(group.T, bias=True) + 0.7 * pooled_cov
        shrunk_cov = 0.99 * blended_cov + np.diag(
            0.01 * (blended_cov.diagonal() / variances).mean() * variances + 1e-6
        )
        centred = features - group.mean(axis=0)
        sq_distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(shrunk_cov), centred
        )
        log_joint.append(
            np.log(len(group) + 1)
            - (np.linalg.slogdet(shrunk_cov)[1] + sq_distances) / 2
        )
    assert np.allclose(
        model.probability(features), np.exp(log_joint[1] - np.logaddexp(*log_joint))
    )


def test_scores_and_filters_edge_case_documents(spark, model):
    docs = make_corpus(spark, make_edge_case_documents(), "score", "quality")
    scored = quality.score_quality(docs, model)
    rows = to_pandas(scored)
    assert (
        len(rows) == len(make_edge_case_documents()) and rows.score.between(0, 1).all()
    )
    assert rows[rows.text.fillna("").str.strip() == ""].score.nunique() == 1
    expected = [
        (*row[:2], "score", "quality")
        for row in scored.filter("predicted = 1").collect()
    ]
    assert_same_rows(quality.filter_by_quality(docs, model), expected)
    assert quality.score_quality(make_corpus(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, scores",
    [
        ([], [0.5, 0.5]),
        ([(1, 1), (1, 1), (2, None), (None, 0), (7, 0)], [2 / 3, 2 / 3]),
        ([(1, 1), (2, 0)], [1.0, 0.0]),
    ],
    ids=["no label", "one class", "one example of each"],
)
def test_fit_with_minimal_training_data(spark, labels, scores):
    docs = make_corpus(spark, [(1, "Fine prose."), (2, None), (None, None)], "quality")
    model = quality.fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    assert np.allclose(
        model.probability(quality.extract_text_features([b"Fine prose.", b""])), scores
    )
