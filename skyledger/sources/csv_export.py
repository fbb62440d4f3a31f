"""Write and read CSV exports with a header row and a lossless round trip."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.operators.readings import nullify_missing
from skyledger.storage import list_names

# Escape quotes by doubling them, and preserve surrounding whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable on read, so limit their size.
_RECORDS_PER_FILE = 1_000_000

_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_.*|\..*\.crc")


def write_export(df: DataFrame, folder: str) -> None:
    """Overwrite the CSV export in ``folder``. Missing values are written as empty fields.

    Raises:
        FileExistsError: The folder contains an entry that is not part of an export.
    """
    for name in list_names(df.sparkSession, folder):
        if not _EXPORT_FILE_PATTERN.fullmatch(name):
            raise FileExistsError(f"{folder} is not an export: it holds {name}")
    writer = nullify_missing(df, df.columns).write.mode("overwrite")
    writer.options(maxRecordsPerFile=_RECORDS_PER_FILE, **_CSV_OPTIONS).csv(folder)


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export, failing on any field that does not match ``schema``."""
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    # This option defaults to NUL, which makes the parser drop NUL characters in quoted fields.
    return reader.csv(folder, charToEscapeQuoteEscaping='"')
