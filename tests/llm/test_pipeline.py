import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from skyledger.llm import line_dedup, queries
from skyledger.llm.texts import get_tokenizer_path
from tests.llm.corpora import make_edge_case_documents, read_parquet_columns


@pytest.fixture
def with_documents(medium_dir, tmp_path, monkeypatch):
    """Return a factory that writes the given documents alongside the sample labels and benchmark."""
    monkeypatch.setattr(line_dedup, "RARITY_BUCKETS", 1 << 16)

    def write_dataset(documents) -> str:
        for name in ("labels.parquet", "benchmark.parquet"):
            pq.write_table(pq.read_table(f"{medium_dir}/{name}"), tmp_path / name)
        schema = pq.read_table(f"{medium_dir}/documents.parquet").schema
        schema = pa.schema(
            [*schema, *((name, pa.string()) for name in ("n_lines", "row", "a.b"))]
        )
        rows = [
            {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
            for doc_id, text in documents
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tmp_path / "documents.parquet"
        )
        return str(tmp_path)

    return write_dataset


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, with_documents, monkeypatch
):
    sample = dict(read_parquet_columns(medium_dir, "documents", "doc_id", "text"))
    labels = dict(read_parquet_columns(medium_dir, "labels", "doc_id", "quality"))
    high_quality_ids = sorted(
        (doc_id for doc_id in labels if labels[doc_id]),
        key=lambda doc_id: len(sample[doc_id]),
    )
    words = sample[high_quality_ids[-1]].split()
    random.Random(12).shuffle(words)
    benchmark_text = max(
        (text for (text,) in read_parquet_columns(medium_dir, "benchmark", "text")),
        key=len,
    )
    # Synthetic cases. 5002 is 5001 with different line breaks, which only SimHash detects.
    synthetic_docs = {
        5001: " ".join(words),
        5002: "\n".join(" ".join(words[i : i + 60]) for i in range(0, len(words), 60)),
        5003: " ".join([*words[::7], *benchmark_text.split()]),
        5004: f"{' '.join(words[::3])}\n{' '.join(words[1:])}",
        5005: "BUY!! NOW!! " * 80,
    }
    data_dir = with_documents(
        [
            *((doc_id, sample[doc_id]) for doc_id in labels),
            *synthetic_docs.items(),
            *make_edge_case_documents(),
        ]
    )
    inputs = []

    def capture_input(stage_fn):
        return lambda spark, docs, folder: inputs.append(docs) or stage_fn(
            spark, docs, folder
        )

    stages = [
        (name, capture_input(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokenized_rows = corpus_pipeline.run(spark, data_dir).collect()

    assert all(docs.dtypes == inputs[0].dtypes for docs in inputs)
    rows_by_stage = [{row.doc_id: row for row in docs.collect()} for docs in inputs]
    assert [
        sorted(synthetic_docs.keys() - rows.keys()) for rows in rows_by_stage[1:]
    ] == [
        [5005],
        [5005],
        [5002, 5005],
        [5002, 5003, 5005],
    ]
    assert rows_by_stage[2][5004].text == " ".join(words[::3])
    assert all(row.n_chars == len(row.text or "") for row in rows_by_stage[-1].values())
    assert len(rows_by_stage[-1].keys() & high_quality_ids) > 0.85 * len(
        high_quality_ids
    )
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    assert {
        row.doc_id: row.ids for row in tokenized_rows if (row.doc_id or -1) > 0
    } == {
        doc_id: tokenizer.encode(row.text or "", add_bos=True, add_eos=True)
        for doc_id, row in rows_by_stage[-1].items()
        if (doc_id or -1) > 0
    }


def test_empty_corpus(spark, with_documents):
    assert corpus_pipeline.run(spark, with_documents([])).isEmpty()
