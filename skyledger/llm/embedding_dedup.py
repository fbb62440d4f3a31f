"""Find near-duplicate embeddings by an exact range join over pivot cells (Jacox and Samet, 2008).

On the unit sphere, a cosine threshold is equivalent to a Euclidean distance r. Each vector is
assigned to the cell of its nearest pivot, its home cell. If two similar vectors have different
home cells, then by the triangle inequality their extra distances to each other's pivots sum to at
most 2r, and their distances to the cell boundary to at most r. One of them is therefore within
half of each bound and is replicated to the other cell. Each cell is then joined independently.

Identical vectors are deduplicated before the join. Large cells are split into tiles of bounded
size, and each tile returns link counts and a spanning forest instead of all matching pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import is_finite
from skyledger.llm.linking import Edges, build_star_edges, with_component_id
from skyledger.llm.texts import split_batches, wide_hash
from skyledger.operators.lookup import lookup_join
from skyledger.storage import stage

# These limit the pivot broadcast size and per-task memory. They do not affect results.
MAX_PIVOTS = 2048
MAX_PIVOT_BYTES = 32 * 1024 * 1024
TILE_SIDE_BYTES = 16 * 1024 * 1024
TILE_SIDE_ROWS = 32_768
_MAX_COSINES_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-6

_TILE_RESULT_SCHEMA = pa.schema(
    [("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())]
)


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.95, pivots: int | None = None
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per ``vec_id, embedding`` row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that row.
    Vectors that are null, empty, zero or contain a null or non-finite element are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other. Other columns are
    ignored.

    Args:
        pivots: Target number of cells. The default scales with the square root of the row count.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    validated = F.when(_is_valid_vector(F.col("embedding")), F.col("embedding")).alias(
        "embedding"
    )
    rows = embeddings.select("vec_id", validated).select("*", *wide_hash("embedding"))
    vectors = stage(
        rows.filter(F.col("embedding").isNotNull())
        .groupBy("hash_1", "hash_2")
        .agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "dims": F.size("embedding")}
        )
    )
    tiles = _partition_into_tiles(
        _assign_cells(vectors, math.sqrt(2 - 2 * threshold), pivots)
    )
    tile_results = stage(
        tiles.groupBy("dims", "cell", "row_block", "column_block").applyInArrow(
            lambda tile: _join_tile(tile, threshold),
            "node bigint, root bigint, links bigint",
        )
    )

    duplicate_links = vectors.select("node", (F.col("copies") - 1).alias("links"))
    links_by_node = duplicate_links.union(tile_results.select("node", "links")).groupBy(
        "node"
    )
    link_counts = links_by_node.agg(F.sum("links").alias("n_links")).filter(
        F.col("n_links") > 0
    )
    nodes = vectors.select("hash_1", "hash_2", "node").join(link_counts, "node")
    members = lookup_join(rows.drop("embedding"), nodes, ["hash_1", "hash_2"], "vec_id")
    edges = tile_results.filter(F.col("node") != F.col("root")).select("node", "root")
    return with_component_id(stage(members), edges, "vec_id").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(is_finite(value), F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _assign_cells(vectors: DataFrame, radius: float, pivots: int | None) -> DataFrame:
    """Assign each vector its ``home`` cell and the cells it is replicated to (``visits``)."""
    count, dims = vectors.agg(F.count("*"), F.coalesce(F.max("dims"), F.lit(1))).first()
    n_pivots = pivots or math.ceil(math.sqrt(count) / 16)
    n_pivots = max(1, min(n_pivots, MAX_PIVOTS, MAX_PIVOT_BYTES // (8 * dims)))
    sample = vectors.filter(F.col("hash_2") % max(1, count // (64 * n_pivots)) == 0)
    candidates = (
        sample.orderBy("hash_1")
        .limit(n_pivots)
        .select("embedding")
        .toArrow()["embedding"]
    )
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(
        _select_pivots(candidates, dims, radius)
    )

    projected = vectors.select("node", "copies", "dims", "embedding")
    schema = f"{projected.schema.toDDL()}, home int, visits array<int>"
    return stage(projected.mapInArrow(partial(_find_cells, pivots_bc, radius), schema))


def _select_pivots(candidates: pa.ChunkedArray, dims: int, radius: float) -> np.ndarray:
    """Return zero-padded unit pivots, skipping any near an earlier one to avoid split clusters."""
    pivots = np.zeros((len(candidates), dims))
    count = 0
    for index in range(len(candidates)):
        (unit,) = _l2_normalize(_to_scaled_matrix(candidates.slice(index, 1)))
        unit = np.pad(unit, (0, dims - len(unit)))
        if np.all(_cosine_to_euclidean(pivots[:count] @ unit) > max(radius, 0.1)):
            pivots[count] = unit
            count += 1
    return pivots[:count]


def _find_cells(
    shipped: Broadcast, radius: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots = shipped.value
    pivot_dists = _cosine_to_euclidean(pivots @ pivots.T)
    for batch in split_batches(batches, 256 * 1024):
        for dims in pc.unique(batch["dims"]).to_pylist():
            group = batch.filter(pc.equal(batch["dims"], dims))
            cosines = (
                _l2_normalize(_to_scaled_matrix(group["embedding"]))
                @ pivots[:, :dims].T
            )
            home = cosines.argmax(axis=1)
            max_cos = cosines.max(axis=1, keepdims=True)
            near_pivot = (
                _cosine_to_euclidean(cosines) - _cosine_to_euclidean(max_cos)
                <= radius + _ROUNDING_TOLERANCE
            )
            near_boundary = (
                max_cos - cosines
                <= pivot_dists[home] * radius / 2 + _ROUNDING_TOLERANCE
            )
            replica_mask = (
                near_pivot & near_boundary & (np.arange(len(pivots)) != home[:, None])
            )
            replica_cells = pa.ListArray.from_arrays(
                pa.array(np.r_[0, replica_mask.sum(axis=1).cumsum()], pa.int32()),
                pa.array(replica_mask.nonzero()[1], pa.int32()),
            )
            assigned = group.append_column("home", pa.array(home, pa.int32()))
            yield assigned.append_column("visits", replica_cells)


def _partition_into_tiles(assigned: DataFrame) -> DataFrame:
    """Split each cell into tiles that pair a block of all members with a block of home vectors."""
    members = assigned.withColumn(
        "cell", F.explode(F.array_append("visits", F.col("home")))
    )
    is_home_cell = F.col("cell") == F.col("home")
    block_size = F.least(
        F.ceil(TILE_SIDE_BYTES / 8 / F.col("dims")), F.lit(TILE_SIDE_ROWS)
    )
    block_counts = members.groupBy("dims", "cell").agg(
        F.ceil(F.count("*") / block_size).alias("row_blocks"),
        F.ceil(F.count_if(is_home_cell) / block_size).alias("column_blocks"),
    )
    home_cells = block_counts.filter(F.col("column_blocks") > 0)
    members = lookup_join(
        members, home_cells, ["dims", "cell"], spread_by="node", how="inner"
    )

    def assign_blocks(vectors: DataFrame, axis: str, cross_axis: str) -> DataFrame:
        df = vectors.withColumn(axis, F.pmod(F.xxhash64("node"), F.col(f"{axis}s")))
        return df.withColumn(
            cross_axis, F.explode(F.sequence(F.lit(0), F.col(f"{cross_axis}s") - 1))
        )

    # Only the column side of a tile keeps ``visits``, which also distinguishes the two sides.
    rows = assign_blocks(members.drop("visits"), "row_block", "column_block")
    columns = assign_blocks(members.filter(is_home_cell), "column_block", "row_block")
    return rows.unionByName(columns, allowMissingColumns=True).drop(
        "row_blocks", "column_blocks"
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node in the tile with its smallest reachable node and linked row count."""
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for left, right in _find_tile_pairs(tile, threshold):
        np.add.at(n_links, node_indices[left], copies[right])
        np.add.at(n_links, node_indices[right], copies[left])
        left = root[node_indices[left]]
        right = root[node_indices[right]]
        old_roots, new_roots = build_star_edges(
            left[left != right], right[left != right]
        )
        root[old_roots] = new_roots
        root = root[root]
    return pa.table([nodes, nodes[root], n_links], schema=_TILE_RESULT_SCHEMA).filter(
        n_links > 0
    )


def _find_tile_pairs(tile: pa.Table, threshold: float) -> Iterator[Edges]:
    """Yield the row indices of similar pairs, excluding pairs emitted by another tile."""
    is_column = tile["visits"].is_valid().to_numpy()
    rows = np.flatnonzero(~is_column)
    columns = np.flatnonzero(is_column)
    if not len(rows) or not len(columns):
        return
    cell = tile["cell"][0].as_py()
    node = tile["node"].to_numpy()
    home = tile["home"].to_numpy()
    replicas = tile["visits"].combine_chunks()
    parents = pc.list_parent_indices(replicas).to_numpy()
    replica_keys = np.append(
        parents * MAX_PIVOTS + replicas.flatten().to_numpy(), len(tile) * MAX_PIVOTS
    )

    vectors = _to_scaled_matrix(tile["embedding"])
    for row, column in _find_similar_pairs(vectors[rows], vectors[columns], threshold):
        left, right = rows[row], columns[column]
        reverse_key = right * MAX_PIVOTS + home[left]
        mutual = replica_keys[np.searchsorted(replica_keys, reverse_key)] == reverse_key
        keep = np.where(
            home[left] == cell, node[left] < node[right], ~mutual | (cell < home[left])
        )
        yield left[keep], right[keep]


def _find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[Edges]:
    """Yield index pairs with cosine similarity >= ``threshold``, processing ``left`` in batches."""
    left_units = _l2_normalize(left)
    right_units = _l2_normalize(right)
    batch_size = max(1, _MAX_COSINES_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        cosines = (left_units[start : start + batch_size] @ right_units.T).ravel()
        candidates = np.flatnonzero(cosines >= threshold - 1e-12)
        row, column = np.divmod(candidates + start * len(right), len(right))
        is_match = cosines[candidates] >= threshold + 1e-12
        # Recompute borderline pairs so the result does not depend on BLAS summation order.
        for i in np.flatnonzero(~is_match):
            u, v = left[row[i]], right[column[i]]
            norm_product = math.sqrt(math.fsum(u * u) * math.fsum(v * v))
            is_match[i] = math.fsum(u * v) / norm_product >= threshold
        if is_match.any():
            yield row[is_match], column[is_match]


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
