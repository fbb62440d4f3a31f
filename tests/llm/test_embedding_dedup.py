import math

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import embedding_dedup, queries
from tests.building import from_arrow
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_parquet_columns

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "node": pa.string()}
)


def table(spark, vectors):
    rows = [
        {"vec_id": vec_id, "embedding": vector, "node": "extra"}
        for vec_id, vector in vectors
    ]
    return from_arrow(spark, pa.Table.from_pylist(rows, SCHEMA))


def brute_force_dedup(vectors, threshold: float = 0.95) -> list[tuple]:
    ids, points = map(np.array, zip(*vectors))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    labels = ids
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, ids.max()).min(axis=1), labels
    ):
        labels = new_labels
    return list(zip(ids, adjacency.sum(axis=1) - 1, labels, ids == labels))


@pytest.mark.parametrize(
    "dims, threshold, tile_rows", [(6, 0.95, 40), (3, 0.995, 10_000)]
)
def test_counts_each_similar_pair_once_across_cells_and_tiles(
    spark, monkeypatch, dims, threshold, tile_rows
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE_ROWS", tile_rows)
    rng = np.random.default_rng(9)
    samples = rng.normal(size=(700, dims))
    dense_cluster = samples[0] + rng.normal(size=(250, dims)) / 4
    points = np.vstack(
        [samples, dense_cluster, samples[:50], samples[:20] * 3, [samples[1]] * 100]
    )
    vectors = list(zip(rng.permutation(len(points)).tolist(), points.tolist()))
    result = embedding_dedup.cluster_embeddings(
        table(spark, vectors), threshold, pivots=40
    )
    assert_same_rows(result, brute_force_dedup(vectors, threshold))


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    near_threshold = [
        (1, [1.0, 0, 0, 0, 0]),
        (2, [19.0, 5, 3, 2, 1]),
        (3, [18.99, -5, 3, 2, 1]),
    ]
    extremes = [
        (4, [1e300, 0.0]),
        (5, [1e-300, 0.0]),
        (5, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = [
        *enumerate(invalid, start=100),
        *near_threshold,
        *extremes,
        (None, [0.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 3, None)]
    expected += [(1, 1, 1, True), (2, 1, 1, False)]
    expected += [(vec_id, 3, 4, vec_id == 4) for vec_id, _ in extremes]
    assert_same_rows(
        embedding_dedup.cluster_embeddings(table(spark, vectors), pivots=4), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.cluster_embeddings(table(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    vectors = read_parquet_columns(medium_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        queries.embedding_dedup(spark, medium_dir), brute_force_dedup(vectors)
    )
