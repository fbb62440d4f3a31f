"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Documents are sorted by text hash, then by id hash. This distributes sources evenly and keeps
identical texts adjacent. Each pass counts the exact bytes between candidate boundaries (probes)
and adds probes only where a boundary is still too far from its target. The passes scan a narrow
key table; the full documents are shuffled only once, at the end.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.values import array_literal
from skyledger.storage import stage

ROW_OVERHEAD_BYTES = 16
# Shards are sorted in ranges of about this size, so no task has to sort an entire large shard.
RANGE_BYTES = 256 * 1024 * 1024
# Histogram size limits. Reaching them means larger ranges and more passes, but never drops rows.
MAX_RANGES = 1 << 16
PROBES_PER_PASS = 1 << 14

SortKey = tuple[int, int]
_INT64_MIN = -(1 << 63)


@dataclass(frozen=True)
class Splitter:
    """The inclusive lower bound of a range and the exact number of rows below it."""

    key: SortKey
    rows_below: int


def shard_by_bytes(
    docs: DataFrame, num_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (contiguous zero-based index in the shard).

    ``size`` is the text's UTF-8 byte length (0 for null) plus 16. Each boundary deviates from its
    target by at most ``tolerance`` times the shard size or half the largest document, whichever
    is greater. Identical texts share a shard unless that guarantee requires splitting them. Rows
    with the same id and text always share a shard but get distinct slots. With few or very long
    documents, some shards stay empty. The result is independent of the input partitioning.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance must not be negative")
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )
    sort_key = [F.xxhash64("text").alias("major"), F.xxhash64("doc_id").alias("minor")]
    keys = stage(docs.select(*sort_key, size.alias("size")))
    total_bytes, max_doc_bytes = (
        value or 0 for value in keys.agg(F.sum("size"), F.max("size")).first()
    )

    ranges_per_shard = max(
        1,
        min(
            math.ceil(total_bytes / num_shards / RANGE_BYTES), MAX_RANGES // num_shards
        ),
    )
    num_ranges = num_shards * ranges_per_shard
    targets = (
        [total_bytes * i // num_ranges for i in range(1, num_ranges)]
        if total_bytes
        else []
    )
    splitters = find_splitters(
        keys, targets, tolerance * total_bytes / num_ranges, max_doc_bytes
    )

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    range_index = _range_index(
        docs.sparkSession, [splitter.key for splitter in splitters], *sort_key
    )
    # ``shard`` holds the range index until the last step, which avoids a temporary column.
    partitioned = docs.withColumns(
        {"size": size, "shard": range_index}
    ).repartitionById(num_ranges, "shard")
    window = Window.partitionBy("shard").orderBy(*sort_key, "doc_id")
    slot = (
        array_literal(slot_offsets, "bigint")[F.col("shard")]
        + F.row_number().over(window)
        - 1
    )
    return partitioned.withColumn("slot", slot).withColumn(
        "shard", F.floor(F.col("shard") / ranges_per_shard).cast("int")
    )


def write_shards(docs: DataFrame, folder: str, num_shards: int) -> None:
    """Write the corpus to a new directory as Parquet, partitioned by shard."""
    sharded = shard_by_bytes(docs, num_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(folder)


def find_splitters(
    keys: DataFrame,
    targets: list[int],
    tolerance_bytes: float,
    split_threshold_bytes: int,
) -> list[Splitter]:
    """Find a splitter within ``tolerance_bytes`` of each target byte offset.

    Falls back to the nearest key if none is within tolerance. Identical texts totalling at most
    ``split_threshold_bytes`` are treated as one document. Splitters past the last row are omitted.
    """
    probes: list[SortKey] = []
    while targets:
        bins = _compute_histogram(keys, probes)
        bin_starts = [
            probes[item.bin - 1] if item.bin else (_INT64_MIN, _INT64_MIN)
            for item in bins
        ]
        bytes_below = [0, *accumulate(item.bytes for item in bins)]
        nearest_edges, target_bins, bins_to_refine = [], set(), set()
        for target in targets:
            bin_index = bisect_right(bytes_below, target) - 1
            error, edge = min(
                (abs(bytes_below[i] - target), i) for i in (bin_index, bin_index + 1)
            )
            nearest_edges.append(edge)
            target_bins.add(bin_index)
            if error > tolerance_bytes and _is_splittable(
                bins[bin_index], split_threshold_bytes
            ):
                bins_to_refine.add(bin_index)
        if not bins_to_refine:
            rows_below = [0, *accumulate(item.rows for item in bins)]
            return [
                Splitter(bin_starts[i], rows_below[i])
                for i in nearest_edges
                if i < len(bins)
            ]
        num_parts = max(4, PROBES_PER_PASS // len(targets))
        retained_probes = {
            start for i in target_bins for start in bin_starts[i : i + 2]
        }
        probes = sorted(
            retained_probes.union(
                *(_generate_probes(bins[i], num_parts) for i in bins_to_refine)
            )
        )
    return []


def _compute_histogram(keys: DataFrame, probes: list[SortKey]) -> list[Row]:
    """Return the byte count, row count and key range of each non-empty bin between probes, in order."""
    bin_index = _range_index(keys.sparkSession, probes, F.col("major"), F.col("minor"))
    bins = keys.groupBy(bin_index.alias("bin")).agg(
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.array(F.min("major"), F.max("major")).alias("majors"),
        F.array(F.min("minor"), F.max("minor")).alias("minors"),
    )
    return sorted(bins.collect())


def _is_splittable(item: Row, split_threshold_bytes: int) -> bool:
    has_single_text, has_single_id = (
        low == high for low, high in (item.majors, item.minors)
    )
    return not has_single_text or (
        not has_single_id and item.bytes > split_threshold_bytes
    )


def _generate_probes(item: Row, num_parts: int) -> set[SortKey]:
    """Return evenly spaced keys across a bin's text hashes, or its id hashes if it has only one text."""
    has_single_text = item.majors[0] == item.majors[1]
    low, high = item.minors if has_single_text else item.majors
    split_points = (
        low + 1 + (high - low) * part // num_parts for part in range(1, num_parts)
    )
    return {
        (item.majors[0], point) if has_single_text else (point, _INT64_MIN)
        for point in split_points
    }


def _range_index(
    spark: SparkSession, bounds: list[SortKey], major: Column, minor: Column
) -> Column:
    """Return a row's range index: the number of sorted ``bounds`` at or below its key."""
    if not bounds:
        return F.lit(0)
    bounds_broadcast = spark.sparkContext.broadcast(
        _to_sortable_bytes(np.array(bounds, np.int64))
    )

    @F.arrow_udf("int")
    def find_range_index(majors: pa.Array, minors: pa.Array) -> pa.Array:
        keys = _to_sortable_bytes(
            np.column_stack([majors.to_numpy(), minors.to_numpy()])
        )
        return pa.array(
            np.searchsorted(bounds_broadcast.value, keys, side="right"), pa.int32()
        )

    return find_range_index(major, minor)


def _to_sortable_bytes(keys: np.ndarray) -> np.ndarray:
    """Encode pairs of signed integers as order-preserving 16-byte strings."""
    return (keys ^ np.int64(_INT64_MIN)).astype(">i8").view("S16").ravel()
