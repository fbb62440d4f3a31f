import random
import re
from fractions import Fraction

import pytest

from skyledger.llm import line_dedup
from skyledger.operators import lookup
from tests.comparing import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpora import (
    Document,
    make_corpus,
    make_edge_case_documents,
    generate_text,
)


def brute_force_line_dedup(documents: list[Document], threshold: str) -> list[tuple]:
    min_jaccard = Fraction(threshold)
    seen = []
    results = {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        retained_lines, n_lines, n_removed = [], 0, 0
        for line in (text or "").split("\n"):
            if words := set(re.findall(r"[^ \t-\r]+", line.lower())):
                overlaps = (
                    (len(words & other), len(words) + len(other)) for other in seen
                )
                is_duplicate = any(
                    Fraction(overlap, total - overlap) >= min_jaccard
                    for overlap, total in overlaps
                )
                seen.append(words)
                n_lines = n_lines + 1
                n_removed = n_removed + is_duplicate
            if not words or not is_duplicate:
                retained_lines.append(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            n_lines,
            n_removed,
        )
    return [results[document] for document in documents]


def generate_near_duplicate_lines(rng: random.Random) -> list[str]:
    """Generate clusters of lines of varied length, with similarities above and below the thresholds."""
    lines = []
    for length in [1, 2, 3, 4, 5, 8, 9, 10, 20, 47, 50, 75, 80, 100, 150, 400] * 2:
        original = [f"v{number}" for number in rng.sample(range(900), length)]
        for _ in range(12):
            words = rng.sample(original, length - rng.randint(0, length // 5))
            words += generate_text(rng, rng.randint(0, 1 + length // 6)).split()
            lines.append(
                rng.choice([" ", "\t", "  "]).join(words) + rng.choice(["", "\r"])
            )
    lines += [line.upper() for line in lines[::40]] + lines[::30] + ["", " "] * 5
    rng.shuffle(lines)
    return lines


@pytest.mark.parametrize(
    "threshold, crowded", [("0.8", False), ("0.8", True), ("0.55", True)]
)
def test_similarity_join_matches_brute_force(spark, monkeypatch, threshold, crowded):
    if crowded:
        monkeypatch.setattr(line_dedup, "RARITY_BUCKETS", 256)
        monkeypatch.setattr(line_dedup, "CROWD_LINES", 2)
    if threshold == "0.55":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    lines = generate_near_duplicate_lines(random.Random(2))
    documents = [
        (doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)
    ] + make_edge_case_documents()
    docs = make_corpus(
        spark, documents, "kept", "lines", "doc", "text_hash", "n_lines", "a.b"
    )
    result = line_dedup.remove_similar_lines(docs, float(threshold))
    expected = [
        (*row, "kept", "doc") for row in brute_force_line_dedup(documents, threshold)
    ]
    assert 100 < sum(row[3] for row in expected) < len(lines) - 32
    columns = ["doc_id", "text", "n_lines", "n_removed", "kept", "doc"]
    assert_same_rows(result.select(columns), expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_verify(pairs, **kwargs)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    monkeypatch.setattr(line_dedup, "RARITY_BUCKETS", 4096)
    prefix = " ".join(f"word{number}" for number in range(30))
    docs = make_corpus(
        spark, ((doc_id, f"{prefix} page{doc_id}") for doc_id in range(3000))
    )
    non_empty_docs = line_dedup.remove_similar_lines(docs).filter("text != ''")
    assert collect_rows(non_empty_docs.select("doc_id")) == [(0,)]
    assert sum(pair_counts) < 2 * 3000


def test_splits_words_on_ascii_whitespace_only(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "RARITY_BUCKETS", 256)
    variants = [f"{space}Été{space * 2}sec{space}" for space in " \t\v\f\r"]
    documents = [(1, "été sec"), (2, "\n".join([*variants, "\v\f"])), (3, "été\xa0sec")]
    result = line_dedup.remove_similar_lines(make_corpus(spark, documents))
    expected = [(1, "été sec", 0), (2, "\v\f", 5), (3, "été\xa0sec", 0)]
    assert_same_rows(result.select("doc_id", "text", "n_removed"), expected)


def test_empty_corpus(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "RARITY_BUCKETS", 256)
    assert line_dedup.remove_similar_lines(make_corpus(spark, [])).isEmpty()


def test_word_frequency_table_is_not_inlined_in_plan_or_copied_per_row(spark):
    lines = line_dedup._sketch_distinct_lines(
        make_corpus(spark, [(1, "a b")]), line_dedup._JaccardThreshold(4, 5)
    )
    plan = physical_plan(lines)
    assert "coalesce(Subquery" in plan and "Python" not in plan and len(plan) < 20_000
