"""Near-duplicate detection using SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance 2h share a variant if each flips up to h of its bits.
Every distinct fingerprint therefore emits its variants within half the radius. Rows are shuffled
by variant, and colliding fingerprints are verified.

An odd radius leaves one extra bit. For radius 3, rounding the half radius up would require 2,081
variants. Instead, variants are emitted with each quarter of the bits masked out in turn: masking
the first quarter in which two fingerprints differ covers the extra bit, and the rest meet in the
middle. Earlier quarters are equal and need no flips, so 100 variants suffice to find every pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import array_literal
from skyledger.llm.linking import EDGE_SCHEMA, Edges, contract_edges, with_component_id
from skyledger.llm.texts import (
    DOCUMENT_KEY,
    join_to_documents,
    document_key,
    map_in_chunks,
    limit_arrow_batch_size,
    utf8_text,
)
from skyledger.operators.lookup import lookup_join
from skyledger.storage import stage

SEED = 42
_FINGERPRINT_BITS = 64
_QUARTER_BITS = _FINGERPRINT_BITS // 4
_SHINGLE_BATCH_SIZE = 65_535


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. A text
    shorter than ``shingle_words`` is a single shingle. Null and blank texts have fingerprint
    zero and are clustered like any other text.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def deduplicate_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row with the smallest id from each ``cluster_by_simhash`` cluster, unchanged.

    Null ids sort last. Ties on id are broken by text hash. Among rows that tie on both, an
    arbitrary one is kept.
    """
    members = stage(
        _assign_components(docs, shingle_words, max_distance).select(
            *DOCUMENT_KEY, "root"
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    clusters = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    duplicates = lookup_join(
        members, clusters.filter(F.col("rows") > 1), ["root"], "doc_id", "inner"
    )
    grouped_by_key = duplicates.groupBy(
        *DOCUMENT_KEY, sort_key.eqNullSafe(F.col("first")).alias("stays")
    )
    duplicate_keys = stage(
        grouped_by_key.count().filter(~F.col("stays") | (F.col("count") > 1))
    )

    deduplicated = join_to_documents(docs, duplicate_keys).filter(
        F.col("stays").isNull()
    )
    if not (repeated_canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        canonical_docs = join_to_documents(
            docs, repeated_canonical_keys, "inner"
        ).dropDuplicates(list(DOCUMENT_KEY))
        deduplicated = deduplicated.unionByName(canonical_docs)
    return deduplicated.select("doc.*")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed integer with the bits that are set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have a single column. It is deduplicated before variants are generated,
    so the number of fingerprints per variant is bounded by the bit width, whatever the corpus size.
    """
    keep_masks, flip_masks = (
        array_literal(masks, "bigint") for masks in _variant_masks(max_distance)
    )
    masks = F.inline(F.arrays_zip(keep_masks, flip_masks)).alias("kept", "flipped")
    variant = F.col("node").bitwiseAND(F.col("kept")).bitwiseXOR(F.col("flipped"))
    variants = fingerprints.toDF("node").distinct().select("node", masks)
    shuffled = variants.select(variant.alias("variant"), "node").repartition("variant")
    return shuffled.sortWithinPartitions("variant").mapInArrow(
        lambda batches: contract_edges(_find_close_pairs(batches, max_distance)),
        EDGE_SCHEMA,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = map_in_chunks(
        utf8_text(), "bigint", lambda: partial(_compute_fingerprints, shingle_words)
    )
    fingerprints = stage(docs.select(*document_key(), fingerprint.alias("node")))
    edges = stage(find_hamming_edges(fingerprints.select("node"), max_distance))
    return with_component_id(fingerprints, edges, "doc_id")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [compute_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _variant_masks(max_distance: int) -> list[list[int]]:
    """Return the AND masks (bits to keep) and XOR masks (bits to then flip) for all variants."""
    half_radius, is_odd = divmod(max_distance, 2)
    masked_ranges = (
        [
            (low, low + _QUARTER_BITS)
            for low in range(0, _FINGERPRINT_BITS, _QUARTER_BITS)
        ]
        if is_odd
        else [(0, 0)]
    )
    masks = [
        (
            (1 << _FINGERPRINT_BITS) - 1 - (1 << high) + (1 << low),
            sum(1 << bit for bit in bits),
        )
        for low, high in masked_ranges
        for num_flips in range(half_radius + 1)
        for bits in combinations(range(high, _FINGERPRINT_BITS), num_flips)
    ]
    return np.array(masks, np.uint64).view(np.int64).T.tolist()


def _find_close_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[Edges]:
    """Compare each fingerprint with earlier ones of the same variant and yield the close pairs."""
    variants = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        carryover_mask = variants == batch["variant"][0].as_py()
        variants = np.concatenate(
            [variants[carryover_mask], batch["variant"].to_numpy()]
        )
        fingerprints = np.concatenate(
            [fingerprints[carryover_mask], batch["node"].to_numpy()]
        )
        rows = np.arange(carryover_mask.sum(), len(fingerprints))
        lag = 0
        while len(rows):
            lag += 1
            rows = rows[rows >= lag]
            rows = rows[variants[rows] == variants[rows - lag]]
            distances = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows - lag]).view(np.uint64)
            )
            matched_rows = rows[distances <= max_distance]
            yield fingerprints[matched_rows], fingerprints[matched_rows - lag]
