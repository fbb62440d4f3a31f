"""Readers for the weather network's raw tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import READING_SCHEMA


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed raw readings, including duplicates, missing data and invalid values."""
    return spark.read.schema(READING_SCHEMA).parquet(
        f"{data_dir}/weather_readings.parquet"
    )


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read station metadata: area, coordinates and expected reporting interval."""
    return spark.read.parquet(f"{data_dir}/weather_stations.parquet")


def read_partner_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partner network's temperature-only readings using ``READING_SCHEMA``."""
    return spark.read.schema(READING_SCHEMA).parquet(
        f"{data_dir}/partner_readings.parquet"
    )


def read_partner_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partner network's station metadata. Its station IDs are unrelated to ours."""
    return spark.read.parquet(f"{data_dir}/partner_stations.parquet")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revisions that update or delete earlier readings."""
    return spark.read.parquet(f"{data_dir}/weather_revisions.parquet")


def read_stored_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ZIP deliveries as ``delivery_id``, ``received_at``, ``length`` and ``content``."""
    return _to_file_layout(
        spark.read.parquet(f"{data_dir}/weather_archives.parquet"), "zip_bytes"
    )


def read_stored_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain CSV deliveries with the same schema as ``read_stored_archives``."""
    return _to_file_layout(
        spark.read.parquet(f"{data_dir}/weather_csv_files.parquet"), "csv_text"
    )


def _to_file_layout(stored_df: DataFrame, payload_column: str) -> DataFrame:
    content = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    return stored_df.select(
        "delivery_id",
        "received_at",
        F.length(content).alias("length"),
        content.alias("content"),
    )
