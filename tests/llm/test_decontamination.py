"""Tests for decontamination by greedy string tiling. The benchmark items here are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import decontamination, queries
from skyledger.llm.tiling import Tokens, greedy_tiles
from skyledger.operators import lookup
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    read_parquet_columns,
)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").casefold())


def reference_greedy_tiling(item: list, doc: list, min_match: int) -> list[tuple]:
    """Tile by brute force: try every pair of offsets, mask the longest match, and repeat."""
    item = [*item, "end of item"]
    doc = [*doc, "end of document"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(doc)):
                length = 0
                while item[item_start + length] == doc[doc_start + length]:
                    length += 1
                best = (item_start, doc_start, length) if length > best[2] else best
        item_start, doc_start, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[item_start : item_start + length], doc[doc_start : doc_start + length] = [
            0
        ] * length, [1] * length


def make_benchmark(spark, items):
    return make_corpus(spark, items, "seeds").withColumnRenamed("doc_id", "item_id")


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abc", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    tiles = greedy_tiles(
        *(Tokens(" ".join(text).encode()) for text in (item, doc)), min_match
    )
    assert tiles == reference_greedy_tiling(item, doc, min_match)


def test_tiling_handles_long_run_of_repeated_word():
    assert greedy_tiles(Tokens(b"a " * 50), Tokens(b"a " * 300_000), 4) == [(0, 0, 50)]


@pytest.mark.parametrize("large", [False, True])
def test_benchmark_matches_equal_all_pairs_tiling(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 2)
        monkeypatch.setattr(decontamination, "BOILERPLATE_ITEMS", 3)
        monkeypatch.setattr(decontamination, "BUNDLE_BYTES", 300)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    rng = random.Random(10)
    boilerplate = "which of the following is the best answer "
    items = [
        (i, boilerplate * (i % 2) + generate_text(rng, 4 + 2 * i)) for i in range(12)
    ]
    documents = []
    for i in range(60):
        words = items[i % 12][1].split()
        passages = [
            " ".join(words[start : start + 5]) for start in range(0, len(words), 5)
        ]
        sampled = rng.sample(passages, rng.randint(0, len(passages)))
        documents.append(
            (
                i,
                f" {generate_text(rng, 3)}, ".join(
                    [boilerplate * (i % 3 == 0), *sampled]
                ).upper(),
            )
        )

    expected = []
    for doc_id, text in documents:
        for item_id, item in items:
            tiles = reference_greedy_tiling(
                tokenize_words(item), tokenize_words(text), 4
            )
            if (
                coverage := sum(tile[2] for tile in tiles) / len(tokenize_words(item))
            ) >= 0.5:
                expected.append(
                    (doc_id, item_id, coverage, [tile[1] for tile in tiles])
                )
    assert 20 < len({row[0] for row in expected}) < 55
    matches = decontamination.find_benchmark_matches(
        make_corpus(spark, documents), make_benchmark(spark, items)
    )
    assert_same_rows(
        matches.select("doc_id", "item_id", "coverage", "tiles.doc_start"), expected
    )


def test_flags_and_drops_contaminated_edge_case_rows(spark):
    item = "how warm is the sea in march"
    items = [
        (8, item),
        (7, item),
        (None, "天気予報"),
        (1, None),
        (2, ""),
        (3, "two words"),
    ]
    contaminated = [
        (None, item),
        (-5, f"{'filler ' * 50_000}{item}?"),
        *[(1, item.title())] * 2,
    ]
    clean = [
        row for row in make_edge_case_documents() if "天気予報" not in (row[1] or "")
    ]
    docs = make_corpus(
        spark, make_edge_case_documents() + contaminated, "items", "count", "coverage"
    )

    flagged = decontamination.flag_contaminated(docs, make_benchmark(spark, items))
    expected = [(doc_id, True, 1, 7, 1.0) for doc_id, _ in contaminated] + [
        (9007, True, 1, None, 1.0)
    ]
    expected += [(doc_id, False, 0, None, None) for doc_id, _ in clean]
    columns = ["doc_id", "contaminated", "n_items", "item_id", "coverage"]
    assert_same_rows(flagged.select(columns), expected)
    result = decontamination.drop_contaminated(docs, make_benchmark(spark, items))
    assert_same_rows(result, [(*row, *docs.columns[2:]) for row in clean])


@pytest.mark.parametrize(
    "documents, items", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_corpus_or_benchmark_drops_nothing(spark, documents, items):
    result = decontamination.drop_contaminated(
        make_corpus(spark, documents), make_benchmark(spark, items)
    )
    assert_same_rows(result, documents)


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        " ".join(tokenize_words(text))
        for (text,) in read_parquet_columns(medium_dir, "benchmark", "text")
    ]
    documents = read_parquet_columns(medium_dir, "documents", "doc_id", "text")
    normalized = [
        (doc_id, " ".join(tokenize_words(text))) for doc_id, text in documents
    ]
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in normalized
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result = queries.benchmark_contamination(spark, medium_dir)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)
