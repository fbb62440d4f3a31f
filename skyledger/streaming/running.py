"""Helpers for reading the streaming source and running streaming queries."""

import threading
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.schema import READING_SCHEMA
from skyledger.sources.deliveries import file_stream
from skyledger.storage import default_settings, staging

_START_LOCK = threading.Lock()


def read_feed(
    spark: SparkSession, folder: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the readings that land as Parquet files in ``folder``.

    ``max_batch_bytes`` splits a backlog into several micro-batches; no file is skipped.
    """
    reader = file_stream(spark).schema(READING_SCHEMA)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(folder)


def catch_up(spark: SparkSession, job: DataStreamWriter, progress_folder: str) -> None:
    """Process all data that has landed since the last run, then stop.

    The checkpoint in ``progress_folder`` and the job's output tables must be kept or dropped together.
    """
    _start(spark, job.trigger(availableNow=True), progress_folder).awaitTermination()


def run_continuously(
    spark: SparkSession,
    job: DataStreamWriter,
    progress_folder: str,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Like ``catch_up``, but keep polling for new files until the query is stopped."""
    return _start(spark, job.trigger(processingTime=interval), progress_folder)


def replay(
    batches: Iterable[DataFrame],
    folder: str,
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Backfill a job from stored readings, resuming from its checkpoint after writing each batch."""
    for batch_df in batches:
        spark = batch_df.sparkSession
        batch_df.write.mode("append").parquet(f"{folder}/feed")
        catch_up(spark, job(read_feed(spark, f"{folder}/feed")), f"{folder}/progress")


def for_each_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch, then cleans up staged data."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with staging(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_with_cleanup)


def batch_load_name(batch_id: int) -> str:
    """Return the load name for a batch, so that a retried append overwrites its earlier output."""
    return f"batch-{batch_id}"


def _start(
    spark: SparkSession, job: DataStreamWriter, progress_folder: str
) -> StreamingQuery:
    with _START_LOCK, default_settings(spark, _state_defaults(spark)):
        return job.option("checkpointLocation", progress_folder).start()


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings, which a query copies at startup."""
    defaults = {
        # State may outgrow the heap, so keep it on disk in RocksDB and upload only the changelog.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
