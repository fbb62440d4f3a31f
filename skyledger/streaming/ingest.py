"""Streaming jobs that unpack, clean or deduplicate rows. Each row is written exactly once."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.cleaning import clean_readings
from skyledger.operators.readings import (
    READING_KEY,
    nullify_missing,
    timed_readings,
    with_instant,
)
from skyledger.operators.statistics import FillValues, exact_fill_values
from skyledger.schema import CONDITIONS
from skyledger.sources.deliveries import (
    UnpackedArchives,
    empty_archives,
    stream_files,
    unpack_archives,
)
from skyledger.sources.tables import FolderTable
from skyledger.storage import checkpoint, read_marker, write_marker
from skyledger.streaming.running import batch_load_name, for_each_batch

_EMPTY_ARCHIVES_LOAD = "empty-archives"


def ingest_archives(
    folder: str, records: FolderTable, unreadable: FolderTable
) -> DataStreamWriter:
    """Append the typed records of each archive that lands in ``folder``; record unreadable archives."""
    incoming = unpack_archives(stream_files(records.spark, folder, "zip"))
    records.create(incoming.records.schema)
    unreadable.create(incoming.unreadable.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unpacked = UnpackedArchives(batch_df.persist())
        try:
            records.append(unpacked.records, batch_load_name(batch_id))
            unreadable.append(unpacked.unreadable, batch_load_name(batch_id))
        finally:
            batch_df.unpersist()
        known_empty = unreadable.read([_EMPTY_ARCHIVES_LOAD])
        new_empty = checkpoint(
            empty_archives(records.spark, folder).join(known_empty, "path", "left_anti")
        )
        if not new_empty.isEmpty():
            all_empty = known_empty.unionByName(unpack_archives(new_empty).unreadable)
            unreadable.append(checkpoint(all_empty), _EMPTY_ARCHIVES_LOAD)

    return for_each_batch(incoming.rows, process_batch)


def get_or_create_fill_values(history: DataFrame, progress_folder: str) -> FillValues:
    """Compute and save fill values from ``history`` on a stream's first run; reuse them on restarts."""
    spark = history.sparkSession
    path = f"{progress_folder}/fill_values.json"
    if read_marker(spark, path) is None:
        write_marker(spark, path, json.dumps(exact_fill_values(history, CONDITIONS)))
    return json.loads(read_marker(spark, path))


def clean_feed(
    feed: DataFrame,
    fill_values: FillValues,
    cleaned: FolderTable,
    quarantine: FolderTable,
) -> DataStreamWriter:
    """Clean readings with fixed fill values. Rows without a valid timestamp are quarantined as is."""
    has_timestamp = F.col("instant").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = (
            clean_readings(batch_df, fill_values=fill_values)
            .withColumnRenamed("formatted_date", "instant")
            .select("obs_id", *READING_KEY, *CONDITIONS, "wind_strength")
        )
        cleaned.append(cleaned_df.filter(has_timestamp), batch_load_name(batch_id))
        quarantine.append(
            with_instant(batch_df).filter(~has_timestamp).drop("instant"),
            batch_load_name(batch_id),
        )

    return for_each_batch(feed, process_batch)


def deduplicate_feed(feed: DataFrame, deduplicated: FolderTable) -> DataStreamWriter:
    """Append each distinct reading once, no matter how late its duplicates arrive.

    Duplicates can arrive months later, so there is no watermark to evict state. The state store
    holds one key per output row, distributed evenly across the executors' disks.
    """
    # Aggregate to avoid skew: dropDuplicates would shuffle every copy of a hot key to a single task.
    # current_timestamp() is the batch timestamp, which stays the same when a batch is retried.
    new_readings = (
        nullify_missing(timed_readings(feed))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*READING_KEY, *CONDITIONS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return new_readings.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: deduplicated.append(
            batch_df, batch_load_name(batch_id)
        )
    )
