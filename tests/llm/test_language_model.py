import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import language_model, markov, queries
from tests.comparing import assert_same_rows, collect_rows, to_pandas
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    read_parquet_columns,
)


def reference_counts(documents, is_held_out) -> list[tuple]:
    """Compute the expected output columns up to and including ``base_score``."""
    tokenized = [
        [*(text or "").encode().lower().split(), None] for _, text in documents
    ]
    held_out_flags = [is_held_out(doc_id) for doc_id, _ in documents]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized, held_out_flags)
        if not held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (doc_id, held_out, len(tokens), sum(token in counts for token in tokens), total)
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for (doc_id, _), tokens, held_out in zip(documents, tokenized, held_out_flags)
    ]


def test_forward_backward_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(7)
    chain = markov.Chain(
        *(rng.dirichlet([1] * n, rows) for n, rows in [(3, None), (3, 3), (4, 3)])
    )
    sequences = [rng.integers(4, size=length) for length in (2, 5, 1, 5, 3)]
    counts = markov.Chain(*map(np.zeros_like, chain))
    likelihoods = []
    for symbols in sequences:
        path_probabilities = {
            path: chain.first[path[0]]
            * math.prod(chain.moves[transition] for transition in pairwise(path))
            * chain.emits[path, symbols].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            counts.first[path[0]] += (weight := probability / likelihoods[-1])
            np.add.at(counts.emits, (path, symbols), weight)
            for transition in pairwise(path):
                counts.moves[transition] += weight
    assert np.allclose(markov.log_likelihoods(chain, sequences), np.log10(likelihoods))
    assert np.allclose(
        markov.expected_counts(chain, sequences).as_matrix(), counts.as_matrix()
    )


def test_model_beats_unigram_baseline_on_held_out_texts(spark, medium_dir):
    rows = to_pandas(queries.language_model_scores(spark, medium_dir))
    documents = read_parquet_columns(medium_dir, "documents", "doc_id", "text")
    expected = reference_counts(
        documents, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert_same_rows(rows.drop(columns="score").itertuples(index=False), expected)
    held_out_totals = rows[rows.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.2


def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(
    spark, monkeypatch
):
    rng = random.Random(8)
    documents = make_edge_case_documents() + [
        (doc_id, generate_text(rng, 50, 9000)) for doc_id in range(40)
    ]
    docs = make_corpus(spark, documents, "held_out", "row_id", "symbols", "score")
    monkeypatch.setattr(language_model, "WORD_SYMBOLS", 20)
    monkeypatch.setattr(language_model, "WORDS_COUNTED_AT_ONCE", 100)
    results = []
    for head_words in (100_000, 30):
        monkeypatch.setattr(language_model, "HEAD_WORDS", head_words)
        scored = language_model.score_texts(
            docs, F.col("doc_id") % 4 == 0, states=2, passes=1
        )
        results.append(collect_rows(scored))
    assert_same_rows(*results)
    expected = reference_counts(
        documents, lambda doc_id: doc_id is not None and doc_id % 4 == 0
    )
    assert_same_rows([row[:-1] for row in results[0]], expected)
    assert all(-math.inf < row[-1] < 0 for row in results[0])


def test_single_state_model_equals_smoothed_unigram_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WORD_SYMBOLS", 1)
    monkeypatch.setattr(language_model, "_PRIOR_TOKENS", 1e12)
    docs = make_corpus(spark, [(1, "a a a b"), (2, "a b c")])
    scored = language_model.score_texts(docs, F.col("doc_id") == 2, states=1, passes=1)
    smoothed_total = 5 + 0.1 * (3 + language_model.SUFFIX_SYMBOLS)
    expected = math.log10(3.1 * 1.1 * 0.1 * 1.1 / smoothed_total**4)
    assert scored.filter("held_out").first().score == pytest.approx(expected)


@pytest.mark.parametrize("documents", [[], [(1, "never seen"), (2, None)]])
def test_scoring_with_empty_training_set(spark, documents):
    rows = collect_rows(
        language_model.score_texts(make_corpus(spark, documents), F.lit(True), passes=1)
    )
    assert_same_rows(
        [row[:-1] for row in rows], reference_counts(documents, lambda _: True)
    )
    assert all(math.isfinite(row[-1]) for row in rows)
