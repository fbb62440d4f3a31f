"""Corpus operators with their production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.chat import audit_examples, format_conversations
from skyledger.llm.decontamination import flag_contaminated
from skyledger.llm.embedding_dedup import cluster_embeddings
from skyledger.llm.language_model import score_texts
from skyledger.llm.line_dedup import remove_similar_lines
from skyledger.llm.pieces import round_trip_pieces
from skyledger.llm.quality import QualityModel, fit_quality_model, score_quality
from skyledger.llm.sharding import shard_by_bytes
from skyledger.llm.simhash import cluster_by_simhash
from skyledger.llm.texts import get_tokenizer_path, utf8_text
from skyledger.llm.token_counts import count_tokens

NUM_SHARDS = 40
CONTEXT_TOKENS = 2048
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id, so any tool can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the classifier on two thirds of the labels, holding out fold 1 of 3 for evaluation."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(assign_fold(3) != 1)
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 40 size-balanced shards, with a checksum of its text."""
    return shard_by_bytes(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(utf8_text()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    cleaned = remove_similar_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip_pieces(docs, get_tokenizer_path(PIECE_MODEL), packed=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", assign_fold(3).eqNullSafe(1).alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        F.length(utf8_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=assign_fold(10) == 0
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format the conversations and audit each one by decoding its tokens."""
    tokenizer_path = get_tokenizer_path(CHAT_TOKENIZER)
    return audit_examples(format_conversations(turns, tokenizer_path), tokenizer_path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the highest coverage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")
