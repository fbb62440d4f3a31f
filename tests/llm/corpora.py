"""Builders for small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.building import from_arrow

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "It's 12,345 o'clock   \n\n  in ΟΔΥΣΣΕΥΣ, İstanbul and Straße ",
    "e\N{COMBINING ACUTE ACCENT}té\N{NO-BREAK SPACE}\x85 \x1c!\x00 天気予報 \U0001f327 \U000e0041",
    "<s>a</s> <unk> <0x41> ▁marked▁▁ <|endoftext|>b<|startoftext|> <|ENDOFTEXT|>",
    " " * 53 + "a" * 101 + "=" * 70,
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def make_edge_case_documents(long_words: int = 30_000) -> list[Document]:
    """Build documents with edge-case and very long texts, duplicate rows, and null, duplicate or extreme ids."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, long_words)]
    duplicate_doc = (-5, generate_text(rng, 30))
    edge_case_id_docs = [
        (doc_id, generate_text(rng, 30))
        for doc_id in (None, None, -5, -(2**63), 2**63 - 1)
    ]
    return [
        *enumerate(texts, start=9000),
        duplicate_doc,
        duplicate_doc,
        *edge_case_id_docs,
    ]


def make_corpus(
    spark: SparkSession, documents: Iterable[Document], *extra_cols: str
) -> DataFrame:
    """Build a document DataFrame coalesced to three partitions. Each extra column holds its own name."""
    rows = [
        {"doc_id": doc_id, "text": text, **dict(zip(extra_cols, extra_cols))}
        for doc_id, text in documents
    ]
    schema = [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", *extra_cols)),
    ]
    return from_arrow(spark, pa.Table.from_pylist(rows, pa.schema(schema))).coalesce(3)


def read_parquet_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
