import random
import zlib

import pytest

from skyledger.llm import queries, sharding
from tests.comparing import assert_same_rows, physical_plan, to_pandas
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    read_parquet_columns,
)


def assert_balanced(rows, n_shards: int, tolerance: float = 0.002):
    target_size = rows["size"].sum() / n_shards
    cumulative_sizes = (
        rows.groupby("shard")["size"]
        .sum()
        .reindex(range(n_shards), fill_value=0)
        .cumsum()
    )
    deviations = (cumulative_sizes - target_size * (cumulative_sizes.index + 1)).abs()
    assert deviations.max() <= max(tolerance * target_size, rows["size"].max() / 2) + 1
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_query_shards_all_documents_with_one_shuffle(spark, medium_dir):
    result = queries.byte_shards(spark, medium_dir)
    assert physical_plan(result).count("Exchange") == 1
    rows = to_pandas(result)
    assert_balanced(rows, 40)
    documents = read_parquet_columns(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    assert_same_rows(
        rows[["doc_id", "size", "text_crc32"]].itertuples(index=False), expected
    )


def test_only_heavily_duplicated_text_spans_shards_with_multiple_tasks_per_shard(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "RANGE_BYTES", 10_000)
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", 400)
    rng = random.Random(1)
    duplicate_pairs = [
        f"{number} {generate_text(rng, 8)}" for number in range(1000)
    ] * 2
    texts = [*duplicate_pairs, *["the same again " * 3] * 1500, generate_text(rng, 60)]
    rows = to_pandas(
        sharding.shard_by_bytes(make_corpus(spark, enumerate(texts)), 7, tolerance=0)
    )
    assert_balanced(rows, 7, tolerance=0)
    shards_per_text = rows.groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == ["the same again " * 3]


def test_edge_case_shard_assignment_is_independent_of_input_order(spark):
    documents = make_edge_case_documents()
    results = [
        sharding.shard_by_bytes(
            make_corpus(spark, rows, "size", "shard", "slot", "major", "a.b"), 3
        )
        for rows in (documents, documents[::-1])
    ]
    assert_same_rows(*results)
    assert_same_rows(results[0].select("doc_id", "text"), documents)
    rows = to_pandas(results[0])
    assert_balanced(rows, 3)
    assert set(rows.major) == {"major"} and set(rows[rows.text.isna()]["size"]) == {16}


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_documents_than_shards(spark, count):
    rows = sharding.shard_by_bytes(
        make_corpus(spark, [(1, None)] * count), 40
    ).collect()
    assert [(row.slot, 0 <= row.shard < 40) for row in rows] == [(0, True)] * count


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs = make_corpus(spark, ((doc_id, f"text {doc_id:03}") for doc_id in range(90)))
    sharding.write_shards(docs, str(tmp_path / "shards.parquet"), 3)
    expected = [(shard, slot) for shard in range(3) for slot in range(30)]
    assert read_parquet_columns(tmp_path, "shards", "shard", "slot") == expected
