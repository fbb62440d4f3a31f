"""Queries that read and audit delivered files."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.monitoring.files import audit_deliveries, detect_schema_drift
from skyledger.operators.readings import normalize_column_names
from skyledger.schema import SOURCE_HEADERS
from skyledger.sources.csv_records import extract_raw_fields, filter_records
from skyledger.sources.datasets import read_stored_archives, read_stored_csv_files
from skyledger.sources.deliveries import (
    UnpackedArchives,
    land_files,
    read_csv_blocks,
    read_files,
    read_csv_records,
    unpack_archives,
)
from skyledger.sources.tables import FolderTable
from skyledger.storage import scratch_folder, stage


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from a folder of CSV files, mapping columns by each file's header."""
    folder = scratch_folder(spark, "landing")
    land_files(read_stored_csv_files(spark, data_dir), folder, "csv")
    return read_csv_records(read_files(spark, folder, "csv"))


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed CSV records from a folder of ZIP archives and record unreadable archives."""
    folder = scratch_folder(spark, "landing")
    land_files(read_stored_archives(spark, data_dir), folder, "zip")
    unpacked = UnpackedArchives(
        stage(unpack_archives(read_files(spark, folder, "zip")).rows)
    )
    FolderTable(spark, scratch_folder(spark, "unreadable")).replace(unpacked.unreadable)
    return unpacked.records


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV weather fields as raw strings with normalized column names."""
    csv_blocks = read_csv_blocks(read_stored_csv_files(spark, data_dir))
    return normalize_column_names(
        filter_records(extract_raw_fields(csv_blocks, list(SOURCE_HEADERS)))
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by column header and inferred type."""
    return detect_schema_drift(read_stored_csv_files(spark, data_dir))


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's archive as valid, corrupt, duplicate or missing, alongside its CSV."""
    return audit_deliveries(
        read_stored_archives(spark, data_dir), read_stored_csv_files(spark, data_dir)
    )
