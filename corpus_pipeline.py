"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``skyledger.llm.queries``. Each stage processes the full output of the previous one, and all but
the last preserve the input columns. Handling of null or empty text, duplicate rows and extra
columns is defined by the stage's operator. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.line_dedup import remove_similar_lines
from skyledger.llm.pieces import round_trip_pieces
from skyledger.llm.quality import filter_by_quality
from skyledger.llm.queries import PIECE_MODEL, train_quality_model, read_table
from skyledger.llm.simhash import deduplicate_by_simhash
from skyledger.llm.texts import get_tokenizer_path
from skyledger.storage import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on labelled documents and drop the documents it rejects."""
    return filter_by_quality(docs, train_quality_model(spark, docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, update ``n_chars`` and drop documents that lose every line."""
    deduped_df = remove_similar_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_lines"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate group."""
    return deduplicate_by_simhash(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into ``doc_id``, ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    return round_trip_pieces(
        docs.select("doc_id", "text"), get_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
