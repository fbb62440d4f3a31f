"""Group near duplicates into connected components without enumerating all pairs."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.lookup import lookup_join

EDGE_SCHEMA = "node bigint, root bigint"
LINKS_PER_TASK = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def build_star_edges(one: np.ndarray, other: np.ndarray) -> Edges:
    """Return a minimal edge set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([one, other]), return_inverse=True)
    one, other = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(one):
        np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[one] != parent[other]
        one = parent[one[roots_differ]]
        other = parent[other[roots_differ]]
    is_child = nodes[parent] != nodes
    return nodes[is_child], nodes[parent[is_child]]


def contract_edges(
    edges: Iterable[Edges], limit: int = LINKS_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into star graphs, about ``limit`` edges at a time."""
    buffer, edge_count = [], 0
    for chunk in edges:
        buffer.append(chunk)
        edge_count += len(chunk[0])
        if edge_count >= limit:
            yield _to_edge_batch(buffer)
            buffer, edge_count = [], 0
    if edge_count:
        yield _to_edge_batch(buffer)


def with_component_id(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``root``, the smallest node reachable from a row's ``node``, and ``component_id``.

    ``component_id`` is the smallest id among the rows with that root. A row with a null node forms
    its own component. ``edges`` is read twice, so it should be materialized first.
    """
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    contracted = edges.coalesce(num_partitions).mapInArrow(
        partial(_contract_batches, LINKS_PER_TASK), EDGE_SCHEMA
    )
    with_roots = lookup_join(
        df, connected_components(contracted), ["node"], spread_by=id_column
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    component_ids = (
        with_roots.filter(F.col("root").isNotNull())
        .groupBy("root")
        .agg(F.min(id_column).alias("component_id"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    labelled = lookup_join(with_roots, component_ids, ["root"], spread_by=id_column)
    return labelled.withColumn("component_id", F.coalesce("component_id", id_column))


def _contract_batches(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        ((batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches), limit
    )


def _to_edge_batch(edges: list[Edges]) -> pa.RecordBatch:
    node, root = build_star_edges(*map(np.concatenate, zip(*edges)))
    return pa.record_batch({"node": node, "root": root})
