"""Ingest data logger deliveries (ZIP archives and plain CSV files) from a landing folder.

Files with the same filename stem belong to one delivery. An integer stem is used directly as
the ``delivery_id``; any other stem is hashed to produce the ID.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skyledger.functions.values import parse_whole
from skyledger.schema import RECORD_SCHEMA
from skyledger.sources import file_tasks
from skyledger.sources.csv_records import discover_schema, filter_records, parse_records
from skyledger.storage import checkpoint, default_settings, make_folder

# The task that reads a large file only splits it into blocks, which are parsed across the cluster.
# A file is large if it exceeds LARGE_FILE_BYTES or one core's share of the total input size.
LARGE_FILE_BYTES = 32 * 1024 * 1024
SMALL_FILE_MAX_BYTES = 512 * 1024
BLOCK_CHARACTERS = 1024 * 1024

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_ARCHIVE_STATUS_COLUMNS = ("path", "csv_members", "error")

_BULK_READ_SETTINGS = {
    # The default open cost of 4 MB per file limits each task to at most 32 files.
    "spark.sql.files.openCostInBytes": "2k",
    # Keep partitions small: 1 MB of archives contains tens of thousands of records.
    "spark.sql.files.maxPartitionBytes": "8m",
    # The JVM does not JIT-compile larger methods, and the generated record parser can exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class UnpackedArchives:
    """Records extracted from archives, combined with one status row per archive.

    Both are produced in a single pass over the files. Materialize ``rows`` before using more
    than one view, otherwise each view extracts the archives again.
    """

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        """The ``delivery_id``, ``member_name`` and typed fields of every record."""
        return filter_records(self.rows).drop(*_ARCHIVE_STATUS_COLUMNS)

    @property
    def readable(self) -> DataFrame:
        return self.rows.filter(F.col("csv_members").isNotNull()).select("delivery_id")

    @property
    def unreadable(self) -> DataFrame:
        return self.rows.filter(F.col("error").isNotNull()).select(
            "delivery_id", "path", "error"
        )


def read_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read files with ``extension`` as ``delivery_id``, ``path``, ``length`` and ``content``.

    Zero-byte archives are included so that they get a status row. Empty plain files are skipped.
    """
    files_df = _load_files(spark.read, folder, extension)
    if extension != "zip":
        return files_df
    return files_df.unionByName(checkpoint(_list_empty_files(files_df)))


def bulk_read_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that sizes input partitions by bytes rather than file count."""
    return default_settings(spark, _BULK_READ_SETTINGS)


def empty_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List zero-byte archives, which streaming reads skip, with the ``read_files`` schema."""
    return _list_empty_files(_load_files(spark.read, folder, "zip"))


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that also picks up new files with an old modification time."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Stream files with the ``read_files`` schema, processing each file once."""
    return _load_files(file_stream(spark), folder, extension)


def unpack_archives(
    files_df: DataFrame, schema: StructType = RECORD_SCHEMA
) -> UnpackedArchives:
    """Extract and parse the CSV members of the archives returned by ``read_files``.

    An archive that cannot be fully extracted yields no records, only a status row with the
    error message.
    """
    return UnpackedArchives(parse_records(read_archive_blocks(files_df), schema))


def read_csv_records(
    files_df: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Parse plain CSV files into typed records with their ``delivery_id``."""
    return filter_records(parse_records(read_csv_blocks(files_df), schema))


def infer_delivery_schema(spark: SparkSession, folder: str) -> StructType:
    """Infer a schema covering every column in the folder's deliveries. Requires a full scan."""
    archive_blocks_df = read_archive_blocks(read_files(spark, folder, "zip"))
    csv_blocks_df = read_csv_blocks(read_files(spark, folder, "csv"))
    return discover_schema(
        archive_blocks_df.unionByName(csv_blocks_df, allowMissingColumns=True)
    )


def read_archive_blocks(files_df: DataFrame) -> DataFrame:
    """Return each archive's status row and its CSV ``text`` in blocks that include the header."""
    small_df, large_df = _split_by_size(files_df)
    blocks_df = _extract_blocks(small_df, file_tasks.unzip)
    if large_df is not None:
        blocks_df = blocks_df.unionByName(
            _repartition_blocks(_extract_blocks(large_df, file_tasks.unzip))
        )
    return blocks_df.drop("block_no")


def read_csv_blocks(files_df: DataFrame) -> DataFrame:
    """Return ``delivery_id`` and CSV ``text``, splitting large files into blocks with headers."""
    small_df, large_df = _split_by_size(files_df)
    blocks_df = small_df.select(
        "delivery_id", F.col("content").cast("string").alias("text")
    )
    if large_df is not None:
        blocks_df = blocks_df.unionByName(
            _repartition_blocks(_extract_blocks(large_df, file_tasks.cut)).select(
                blocks_df.columns
            )
        )
    return blocks_df


def land_files(stored_df: DataFrame, folder: str, extension: str) -> None:
    """Write deliveries stored in a table to ``<delivery_id>.<extension>`` files in parallel."""
    files_df = stored_df.select(
        F.concat("delivery_id", F.lit(f".{extension}")).alias("name"), "content"
    )
    write_files = partial(
        file_tasks.write, folder=make_folder(stored_df.sparkSession, folder)
    )
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def _load_files(
    reader: DataFrameReader | DataStreamReader, folder: str, extension: str
) -> DataFrame:
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.option("pathGlobFilter", f"*.{extension_glob}").load(folder)
    return files_df.select(_delivery_id(), "path", "length", "content")


def _delivery_id() -> Column:
    stem = F.regexp_extract("path", r"([^/]*)\.[^./]*$", 1)
    return F.coalesce(parse_whole(stem), F.xxhash64(stem)).alias("delivery_id")


def _list_empty_files(files_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but does not scan."""
    spark = files_df.sparkSession
    # Keep the file listing in the JVM. Fetching it would take one Py4J call per file.
    input_files = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(
        files_df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    path = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B"))).alias("path")
    deliveries_df = listing_df.select(path).select(_delivery_id(), "path")
    unscanned_df = deliveries_df.join(
        files_df.select("delivery_id"), "delivery_id", "left_anti"
    )
    return unscanned_df.withColumns(
        {"length": F.lit(0).cast("bigint"), "content": F.lit(b"")}
    )


def _split_by_size(files_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split files into small and large. The latter is None for a batch with no large files."""
    threshold = LARGE_FILE_BYTES
    if not files_df.isStreaming:
        total_bytes, max_bytes = files_df.agg(F.sum("length"), F.max("length")).first()
        threshold = min(
            threshold,
            max(
                SMALL_FILE_MAX_BYTES,
                (total_bytes or 0) // _default_parallelism(files_df),
            ),
        )
        if (max_bytes or 0) <= threshold:
            return files_df, None
    small_df = files_df.filter(F.col("length") <= threshold)
    large_df = files_df.filter(F.col("length") > threshold)
    # Stream large files from their path, if available, so they need not fit in executor memory.
    return small_df, (
        large_df.drop("content") if "path" in files_df.columns else large_df
    )


def _extract_blocks(files_df: DataFrame, extract_fn: Callable) -> DataFrame:
    input_columns = [
        name for name in ("delivery_id", "path", "content") if name in files_df.columns
    ]
    return files_df.select(input_columns).mapInArrow(
        partial(extract_fn, block_size=BLOCK_CHARACTERS),
        from_arrow_schema(file_tasks.BLOCK_SCHEMA),
    )


def _repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.repartition(
        2 * _default_parallelism(blocks_df), "delivery_id", "member_name", "block_no"
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
