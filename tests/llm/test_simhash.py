import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from skyledger.llm import linking, queries, simhash
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    read_parquet_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if bit_counts[bit] > len(hashes) / 2)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints: list[int], radius: int = 3) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def brute_force_dedup(documents) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    clusters = group_by_hamming_distance([fp for _, fp in fingerprints])
    candidates = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in candidates
                    if other_fp in clusters[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_fingerprints_within_hamming_distance_three_share_a_variant():
    keep_masks, flip_masks = np.array(simhash._variant_masks(3))
    assert len(keep_masks) == 100
    bit_combinations = (
        bits for count in range(4) for bits in combinations(range(64), count)
    )
    diff_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    fingerprint = np.int64(0x5A17_C3E9_0F6B_D284)
    neighbour_variants = (fingerprint ^ diff_masks.view(np.int64))[
        :, None
    ] & keep_masks ^ flip_masks
    assert (
        np.isin(neighbour_variants, fingerprint & keep_masks ^ flip_masks)
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("radius", range(5))
def test_hamming_edges_yield_same_components_as_brute_force(spark, radius):
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < 60:
        flipped_bits = rng.sample(
            range(rng.choice([8, 64])), rng.randint(0, radius + 1)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    edges = simhash.find_hamming_edges(
        session.createDataFrame(pa.table({"bits": signed})), radius
    )
    assert find_connected_components(
        signed, collect_rows(edges)
    ) == group_by_hamming_distance(signed, radius)


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        read_parquet_columns(small_dir, "documents", "doc_id", "text")
    )
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in expected)
    assert_same_rows(
        queries.simhash_dedup(spark, small_dir),
        [(doc_id, f"{fp:016x}", canonical_id) for doc_id, fp, canonical_id in expected],
    )


def test_clusters_edge_cases_and_chained_near_duplicates_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 10)
    words = generate_text(random.Random(6), 700).split()
    near_duplicates = [
        (100 - start, " ".join(words[start : start + 600])) for start in range(40)
    ]
    documents = make_edge_case_documents(long_words=70_000) + near_duplicates
    docs = make_corpus(spark, documents, "node", "root", "stays", "count", "doc")
    expected = brute_force_dedup(documents)
    actual = collect_rows(simhash.cluster_by_simhash(docs))
    assert_same_rows(
        [(doc_id, fp % 2**64, canonical_id) for doc_id, fp, canonical_id in actual],
        expected,
    )

    monkeypatch.undo()
    canonical_docs = {
        row
        for row, (doc_id, _, canonical_id) in zip(documents, expected)
        if doc_id == canonical_id
    }
    deduplicated = simhash.deduplicate_by_simhash(docs)
    assert_same_rows(
        deduplicated, [(*row, *docs.columns[2:]) for row in canonical_docs]
    )


def test_empty_corpus(spark):
    assert simhash.deduplicate_by_simhash(make_corpus(spark, [])).isEmpty()
