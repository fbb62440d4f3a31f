"""Test the backtracking encoder and the decoder against the sentencepiece library."""

import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skyledger.llm import pieces, queries
from skyledger.llm.piece_model import parse_piece_model
from skyledger.llm.texts import get_tokenizer_path
from tests.comparing import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    read_parquet_columns,
)

MODEL_PATH = get_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=MODEL_PATH, add_bos=True, add_eos=True, num_threads=1
)
CODEC = pieces.PieceCodec(Path(MODEL_PATH).read_bytes())
VOCABULARY = [
    REFERENCE_TOKENIZER.id_to_piece(piece_id)
    for piece_id in range(len(REFERENCE_TOKENIZER))
]


def encode_texts(texts: list[str | bytes]) -> list[list[int]]:
    return CODEC.encode(pa.array(texts, pa.binary())).to_pylist()


def test_encode_matches_reference_for_single_and_concatenated_pieces():
    rng = random.Random(3)
    texts = VOCABULARY + ["".join(rng.choices(VOCABULARY, k=4)) for _ in range(10_000)]
    texts += [
        f"a{unit * count}b"
        for unit in (" ", "=", "-", "ab", "\n ")
        for count in range(70)
    ]
    assert encode_texts(texts) == REFERENCE_TOKENIZER.encode(texts)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text(" ▁\nthe.é") | st.binary())
def test_encode_matches_reference_for_arbitrary_text_and_bytes(text):
    assert encode_texts([text]) == [REFERENCE_TOKENIZER.encode(text)]


def test_decode_matches_reference_for_random_ids():
    rng = random.Random(4)
    byte_ids = [
        REFERENCE_TOKENIZER.piece_to_id(f"<0x{byte:02X}>") for byte in "é▁ 🌧".encode()
    ]
    id_pool = [
        0,
        1,
        2,
        *byte_ids,
        *map(REFERENCE_TOKENIZER.piece_to_id, ["▁", "▁▁", "▁the", "in"]),
    ]
    sequences = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(20_000)]
    decoded = CODEC.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert list(zip(sequences, decoded.to_pylist())) == [
        (ids, REFERENCE_TOKENIZER.decode(ids)) for ids in sequences
    ]


def test_full_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_ENTRIES", 3)
    text = "forgetful encoders rediscover forgetful words" + "unspaced" * 20_000
    assert encode_texts([text]) == [REFERENCE_TOKENIZER.encode(text)]


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="other than BPE"):
        parse_piece_model(b"")


def test_round_trips_edge_case_documents_in_spark(spark):
    documents = make_edge_case_documents()
    docs = make_corpus(spark, documents, "ids", "decoded")
    encoded = [REFERENCE_TOKENIZER.encode(text or "") for _, text in documents]
    expected = [
        (*row, ids, REFERENCE_TOKENIZER.decode(ids))
        for row, ids in zip(documents, encoded)
    ]
    assert_same_rows(pieces.round_trip_pieces(docs, MODEL_PATH), expected)
    assert_same_rows(
        pieces.decode_pieces(pieces.encode_pieces(docs, MODEL_PATH), MODEL_PATH),
        expected,
    )
    assert pieces.round_trip_pieces(make_corpus(spark, []), MODEL_PATH).isEmpty()

    ids_with_nulls = spark.createDataFrame(
        pa.table({"ids": [None, [], [None, *REFERENCE_TOKENIZER.encode("rain")]]})
    )
    decoded = pieces.decode_pieces(ids_with_nulls, MODEL_PATH).select("decoded")
    assert collect_rows(decoded) == [("",), ("",), ("rain",)]


def test_query_digests_match_reference(spark, small_dir):
    expected = []
    for doc_id, text in read_parquet_columns(small_dir, "documents", "doc_id", "text"):
        ids = REFERENCE_TOKENIZER.encode(text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    result = queries.piece_round_trip(spark, small_dir)
    plan = physical_plan(result)
    assert plan.count("computed(") == 1 and "Exchange" not in plan
    assert_same_rows(result, expected)
