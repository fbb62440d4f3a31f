"""Delivery auditing and schema drift detection for delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.lookup import lookup_join
from skyledger.sources.csv_records import count_records, infer_column_types
from skyledger.sources.deliveries import read_archive_blocks, read_csv_blocks
from skyledger.storage import checkpoint


def audit_deliveries(archives: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Return one row per delivery with its archive state and its archive and plain CSV record counts.

    ``duplicate_of`` identifies the first delivery with an identical archive. Archives are compared
    by SHA-256 digest, so their contents are never shuffled.
    """
    record_count = F.sum(count_records(F.col("text")))
    archive_stats = (
        read_archive_blocks(archives)
        .groupBy("delivery_id")
        .agg(F.max("csv_members").alias("csv_members"), record_count.alias("records"))
    )
    digests = checkpoint(
        archives.select("delivery_id", F.sha2("content", 256).alias("digest"))
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("delivery_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates = lookup_join(
        digests, duplicate_digests, ["digest"], spread_by="delivery_id", how="inner"
    )
    csv_stats = (
        read_csv_blocks(csv_files)
        .groupBy("delivery_id")
        .agg(record_count.alias("csv_records"))
    )

    is_readable = F.col("csv_members").isNotNull()
    state = (
        F.when(is_readable, "ok")
        .when(F.col("records").isNull(), "absent")
        .otherwise("unreadable")
    )
    return (
        archive_stats.join(duplicates, "delivery_id", "left")
        .join(csv_stats, "delivery_id", "full")
        .select(
            "delivery_id",
            state.alias("archive_state"),
            "csv_members",
            F.when(is_readable, F.col("records")).alias("archive_records"),
            F.when(is_readable, F.nullif("original", "delivery_id")).alias(
                "duplicate_of"
            ),
            "csv_records",
        )
    )


def detect_schema_drift(csv_files: DataFrame) -> DataFrame:
    """Count files, records and missing fields for each column header and inferred type."""
    return (
        infer_column_types(read_csv_blocks(csv_files))
        .groupBy("header", "inferred_type")
        .agg(
            F.count("*").alias("files"),
            F.sum("records").alias("records"),
            F.sum("missing_fields").alias("missing_fields"),
        )
    )
