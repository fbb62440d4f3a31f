"""End-to-end ETL from delivered files to cleaned readings, a daily table and a monthly table.

Three entry points share the same extract and transform steps:

* ``run_append`` applies strict validation and appends each run's output;
* ``run_replace`` applies lenient validation and keeps only the last successful run's output;
* ``run_export`` only writes CSV files.
"""

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import storage
from skyledger.functions.time import is_malformed, parse_instant
from skyledger.operators.cleaning import clean_readings
from skyledger.operators.rollups import (
    MonthlyLayout,
    fill_missing_days,
    rollup_subtotals_to_monthly,
)
from skyledger.operators.subtotals import (
    compute_daily_subtotals,
    rollup_subtotals_to_daily,
)
from skyledger.operators.validation import ValidationResult, validate_or_raise
from skyledger.plans.loading import append_with_ids, replace_or_skip
from skyledger.schema import RECORD_SCHEMA
from skyledger.sources.csv_export import write_export
from skyledger.sources.deliveries import (
    UnpackedArchives,
    bulk_read_settings,
    read_files,
    read_csv_records,
    unpack_archives,
)
from skyledger.sources.tables import CatalogTable, FolderTable, Table

log = logging.getLogger(__name__)

CLEANED_TABLE = "cleaned_weather"
DAILY_TABLE = "daily_weather"
MONTHLY_TABLE = "monthly_weather"
UNREADABLE_ARCHIVES_TABLE = "unreadable_archives"

APPEND_STAGES = ("extract", "transform", "validate", "load_daily", "load_monthly")

# Column in the staged records that holds the raw text of timestamps that failed to parse.
_INVALID_TIMESTAMP_COLUMN = "_bad_time"


class NoDeliveriesError(FileNotFoundError):
    """Raised when the source folder contains no input files for the job."""


class InvalidTimestampError(ValueError):
    """Raised when a timestamp cannot be parsed in strict mode."""


@dataclass(frozen=True)
class TimestampOptions:
    """Options for parsing timestamps in the delivered files."""

    formats: tuple[str, ...] = ()
    """Spark datetime patterns, such as ``dd/MM/yyyy HH:mm``, that override the default format."""
    strict: bool = False
    """Fail on an unparseable timestamp. Otherwise its record only contributes to fill values."""


@dataclass(frozen=True)
class Target:
    """A job's output location. Exports go to ``folder``, as do tables unless ``database`` is set."""

    spark: SparkSession
    folder: str
    database: str | None = None

    def table(self, name: str) -> Table:
        if self.database is not None:
            return CatalogTable(self.spark, f"{self.database}.{name}")
        return FolderTable(self.spark, f"{self.folder}/tables/{name}")

    def export_folder(self, name: str) -> str:
        return f"{self.folder}/csv/{name}"


def run_append(
    source: str,
    target: Target,
    *,
    run_name: str | None = None,
    stop_after: str = APPEND_STAGES[-1],
    schema: StructType = RECORD_SCHEMA,
    times: TimestampOptions = TimestampOptions(),
    plain: bool = False,
) -> None:
    """Apply the strict rules to the daily table, then append daily and monthly rows with sequential IDs.

    Each completed stage writes its output and a marker to ``<target>/runs/<run_name>``. Calling
    again with the same name, from any process, resumes after the last completed stage and needs
    no other state. A new name starts a new run, which appends the full history again.

    Args:
        plain: Read the plain CSV files in ``source`` instead of its archives.

    Raises:
        NoDeliveriesError: ``source`` contains no files of the requested type.
        InvalidTimestampError: ``times.strict`` is set and a timestamp cannot be parsed. Nothing
            is exported or loaded.
        ValidationError: The daily table violates a rule. The exports remain available for
            inspection, but neither table is modified.
    """
    run_name = run_name or uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_name):
        raise ValueError(f"Not usable as a folder name: {run_name!r}")
    spark = target.spark
    run_folder = f"{target.folder}/runs/{run_name}"
    staging_tables = {
        name: FolderTable(spark, f"{run_folder}/{name}")
        for name in (DAILY_TABLE, MONTHLY_TABLE)
    }
    extract_folder = storage.StagingFolder(spark, run_folder, "records")

    def read_stage_marker(stage: str) -> str | None:
        return storage.read_marker(spark, f"{run_folder}/{stage}.done")

    def extract() -> str:
        (files,) = _list_deliveries(spark, source, "csv" if plain else "zip")
        try:
            if plain:
                _stage_csv_files(files, schema, times, extract_folder.store)
            else:
                _stage_archives(files, target, schema, times, extract_folder.store)
        except Exception:
            extract_folder.release()
            raise
        return extract_folder.name

    def transform() -> None:
        staged = spark.read.parquet(f"{run_folder}/{read_stage_marker('extract')}")
        records = (
            UnpackedArchives(staged).records
            if "is_record" in staged.columns
            else staged
        )
        for name, df in _transform(records, target, MonthlyLayout.LABEL).items():
            staging_tables[name].replace(df)
            export_periods(staging_tables[name].read(), target.export_folder(name))

    # Tag loads with the run name so a retry is idempotent if the process exits before writing the marker.
    def load(name: str, period_column: str) -> None:
        append_with_ids(
            target.table(name),
            staging_tables[name].read(),
            [period_column],
            load=run_name,
        )

    actions = {
        "extract": extract,
        "transform": transform,
        "validate": lambda: validate_or_raise(
            staging_tables[DAILY_TABLE].read()
        ).status,
        "load_daily": lambda: load(DAILY_TABLE, "formatted_date"),
        "load_monthly": lambda: load(MONTHLY_TABLE, "month"),
    }
    for stage in APPEND_STAGES[: APPEND_STAGES.index(stop_after) + 1]:
        if read_stage_marker(stage) is None:
            with storage.staging(spark):
                storage.write_marker(
                    spark, f"{run_folder}/{stage}.done", actions[stage]() or ""
                )
            log.info("Run %s has finished its stage %s", run_name, stage)
        if stage == "transform":
            extract_folder.release()


def run_replace(
    source: str,
    target: Target,
    *,
    schema: StructType = RECORD_SCHEMA,
    times: TimestampOptions = TimestampOptions(),
) -> ValidationResult:
    """Overwrite both tables if the daily table passes the lenient rules; skip without raising if not.

    A delivery without a readable archive falls back to its plain CSV file, if it has one.

    Raises:
        NoDeliveriesError: ``source`` contains no archives or CSV files.
        InvalidTimestampError: ``times.strict`` is set and a timestamp cannot be parsed.
    """
    with storage.staging(target.spark):
        archives, csv_files = _list_deliveries(target.spark, source, "zip", "csv")
        unpacked = _stage_archives(archives, target, schema, times, storage.stage)
        fallback_files = csv_files.join(unpacked.readable, "delivery_id", "left_anti")
        fallback_records = _stage_csv_files(
            fallback_files, schema, times, storage.stage
        )
        records = unpacked.records.unionByName(
            fallback_records, allowMissingColumns=True
        )

        rollups = _transform(records, target, MonthlyLayout.PLAIN)
        for name, df in rollups.items():
            export_periods(df, target.export_folder(name))
        result = replace_or_skip(target.table(DAILY_TABLE), rollups[DAILY_TABLE])
        if result.passed:
            target.table(MONTHLY_TABLE).replace(rollups[MONTHLY_TABLE])
    return result


def run_export(
    source: str,
    target: Target,
    *,
    schema: StructType = RECORD_SCHEMA,
    times: TimestampOptions = TimestampOptions(),
) -> None:
    """Export deduplicated readings, gap-filled daily rows and monthly rows without quality checks.

    Raises:
        NoDeliveriesError: ``source`` contains no archives.
        InvalidTimestampError: ``times.strict`` is set and a timestamp cannot be parsed.
    """
    with storage.staging(target.spark):
        (archives,) = _list_deliveries(target.spark, source, "zip")
        records = _stage_archives(
            archives, target, schema, times, storage.stage
        ).records
        rollups = _transform(
            records, target, MonthlyLayout.YEAR_MONTH, deduplicate=True
        )
        export_periods(
            fill_missing_days(rollups[DAILY_TABLE], "formatted_date"),
            target.export_folder(DAILY_TABLE),
        )
        export_periods(rollups[MONTHLY_TABLE], target.export_folder(MONTHLY_TABLE))


def _list_deliveries(
    spark: SparkSession, source: str, *extensions: str
) -> list[DataFrame]:
    """List the input files once per extension, raising if no extension matches any file."""
    extensions_to_read = extensions if storage.exists(spark, source) else ()
    with bulk_read_settings(spark):
        listings = [
            read_files(spark, source, extension) for extension in extensions_to_read
        ]
        if all(files.isEmpty() for files in listings):
            raise NoDeliveriesError(f"No {' or '.join(extensions)} file in {source}")
    return listings


def _stage_archives(
    archives: DataFrame,
    target: Target,
    schema: StructType,
    times: TimestampOptions,
    stage_fn: Callable[[DataFrame], DataFrame],
) -> UnpackedArchives:
    """Unpack the archives once, stage them with ``stage_fn`` and record the unreadable ones."""
    with bulk_read_settings(target.spark):
        unpacked = UnpackedArchives(
            stage_fn(_parse_timestamps(unpack_archives(archives, schema).rows, times))
        )
    _validate_timestamps(unpacked.rows, times)
    target.table(UNREADABLE_ARCHIVES_TABLE).replace(unpacked.unreadable)
    return unpacked


def _stage_csv_files(
    files: DataFrame,
    schema: StructType,
    times: TimestampOptions,
    stage_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse the plain CSV files once and stage the records with ``stage_fn``."""
    with bulk_read_settings(files.sparkSession):
        records = stage_fn(_parse_timestamps(read_csv_records(files, schema), times))
    _validate_timestamps(records, times)
    return records


def _parse_timestamps(records: DataFrame, times: TimestampOptions) -> DataFrame:
    """Parse timestamps before staging so that later passes do not have to parse them again."""
    raw_timestamp = F.col(_INVALID_TIMESTAMP_COLUMN)
    return (
        records.withColumn(_INVALID_TIMESTAMP_COLUMN, F.col("formatted_date"))
        .withColumn("formatted_date", parse_instant(raw_timestamp, times.formats))
        .withColumn(
            _INVALID_TIMESTAMP_COLUMN,
            F.when(is_malformed(raw_timestamp, F.col("formatted_date")), raw_timestamp),
        )
    )


def _validate_timestamps(staged: DataFrame, times: TimestampOptions) -> None:
    invalid_count, example = staged.agg(
        F.count(_INVALID_TIMESTAMP_COLUMN), F.min(_INVALID_TIMESTAMP_COLUMN)
    ).first()
    if invalid_count and times.strict:
        raise InvalidTimestampError(
            f"{invalid_count} records have a bad time, such as {example!r}"
        )
    if invalid_count:
        log.warning(
            "%d records are in no day, having a bad time such as %r",
            invalid_count,
            example,
        )


def _transform(
    records: DataFrame,
    target: Target,
    layout: MonthlyLayout,
    *,
    deduplicate: bool = False,
) -> dict[str, DataFrame]:
    """Export the cleaned readings and return the daily and monthly rollups, keyed by table name."""
    readings = records.drop("delivery_id", "member_name", _INVALID_TIMESTAMP_COLUMN)
    cleaned = clean_readings(readings, deduplicate=deduplicate)
    write_export(cleaned, target.export_folder(CLEANED_TABLE))
    subtotals = storage.checkpoint(compute_daily_subtotals(cleaned))
    return {
        DAILY_TABLE: rollup_subtotals_to_daily(subtotals),
        MONTHLY_TABLE: rollup_subtotals_to_monthly(subtotals, layout=layout),
    }


def export_periods(df: DataFrame, folder: str) -> None:
    """Export a daily or monthly table in chronological order."""
    sort_columns = [
        name for name in ("formatted_date", "year", "month") if name in df.columns
    ]
    write_export(df.orderBy(sort_columns), folder)
