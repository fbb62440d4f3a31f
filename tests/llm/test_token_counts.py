"""Test token counts against the tokenizers library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries, token_counts
from skyledger.llm.texts import get_tokenizer_path
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_documents,
    read_parquet_columns,
)

TOKENIZER_PATH = get_tokenizer_path(queries.COUNTING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0aA1'!Σé\N{COMBINING ACUTE ACCENT}",
    "'s",
    "<|endoftext|>",
    "the",
]


def reference_token_count(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.CHAT_TOKENIZER]
)
def assert_counts_agree(request):
    path = get_tokenizer_path(request.param)
    counter = token_counts.TokenCounter(Path(path).read_bytes())
    tokenizer = Tokenizer.from_file(path)

    def compare(texts: list[str]) -> None:
        counts = counter.count(pa.array(texts, pa.binary())).to_pylist()
        assert counts == [reference_token_count(text, tokenizer) for text in texts]

    return compare


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_counts_match_reference_for_arbitrary_texts(assert_counts_agree, texts):
    assert_counts_agree(texts)


def test_counts_repeated_patterns_and_long_words_with_full_cache(
    assert_counts_agree, monkeypatch
):
    monkeypatch.setattr(token_counts, "MEMO_CHARACTERS", 10)
    assert_counts_agree(
        [unit * count for unit in ("a", "ha", "!", "é") for count in range(40)]
    )
    assert_counts_agree([*EDGE_CASE_TEXTS[1:], "weatherstation" * 5000])


def test_rejects_merges_that_depend_on_later_merges():
    with pytest.raises(ValueError, match="later one"):
        token_counts.MergeTable(np.array([[2, 0, 3], [0, 1, 2]]))


def test_counts_tokens_of_edge_case_documents_in_spark(spark):
    documents = make_edge_case_documents()
    result = token_counts.count_tokens(
        make_corpus(spark, documents, "n_tokens"), TOKENIZER_PATH
    )
    assert_same_rows(
        result,
        [(doc_id, text, reference_token_count(text)) for doc_id, text in documents],
    )
    assert token_counts.count_tokens(make_corpus(spark, []), TOKENIZER_PATH).isEmpty()


def test_query_tokenizes_each_text_once_without_shuffle(spark, small_dir):
    result = queries.token_counts(spark, small_dir)
    plan = physical_plan(result)
    assert plan.count("computed(") == 1 and "Exchange" not in plan
    documents = read_parquet_columns(small_dir, "documents", "doc_id", "text")
    sizes = [
        (doc_id, len(text.encode()), reference_token_count(text))
        for doc_id, text in documents
    ]
    assert_same_rows(result, [(*row, row[2] > 2048) for row in sizes])
