"""Helpers for passing text to Python in bounded batches and joining results back to documents."""

import gc
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.values import column_named
from skyledger.operators.lookup import lookup_join

CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 2 * CHUNK_BYTES
MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

T = TypeVar("T")


def utf8_text() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def document_key() -> list[Column]:
    """Return the expressions that compute the ``DOCUMENT_KEY`` columns from a corpus."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def wide_hash(value: Column | str) -> list[Column]:
    """Return a 128-bit hash as two columns. Collisions are negligible even across trillions of values."""
    return [
        F.xxhash64(value).alias("hash_1"),
        F.xxhash64(F.lit(1), value).alias("hash_2"),
    ]


def join_to_documents(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` on ``DOCUMENT_KEY``, nesting the document columns in the ``doc`` struct.

    Nesting prevents name collisions with intermediate columns.
    """
    nested_docs = docs.select(
        F.struct(*map(column_named, docs.columns)).alias("doc"), *document_key()
    )
    return lookup_join(nested_docs, results, DOCUMENT_KEY, spread_by="doc_id", how=how)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, unless a limit is already configured.

    With text data, Spark's default uses hundreds of megabytes of off-heap memory per executor.
    The limit is read at execution time, so it must remain set.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def split_batches(batches: Iterable, max_bytes: int = CHUNK_BYTES) -> Iterator:
    """Recursively halve Arrow arrays or batches until each fits in ``max_bytes`` or has one row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif len(batch):
            yield batch


def map_in_chunks(
    values: Column,
    return_type: str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Map chunks of ``values`` to a ``return_type`` column, calling ``mapper_factory`` once per task."""

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(mapper_factory(), split_batches(batches))

    return map_batches(values)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes so that executors do not need a local copy."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} is over {MAX_TOKENIZER_BYTES} bytes, too large for a vocabulary"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def built_once(shipped: Broadcast, build: Callable[[bytes], T]) -> T:
    """Apply ``build`` to a broadcast value and cache the result. Workers reuse both across tasks."""
    if not hasattr(shipped, "built"):
        # Objects built by an earlier job may still hold memory through a reference cycle.
        gc.collect()
        shipped.built = build(shipped.value)
    return shipped.built
