"""Builders for small synthetic test tables and delivery files."""

import csv
import io
import re
import zipfile
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from skyledger.schema import (
    MEASURES,
    MISSING_TOKENS,
    READING_SCHEMA,
    RECORD_SCHEMA,
    SOURCE_HEADERS,
)

_TIMESTAMP_TYPE = pa.timestamp("us")
_DELIVERY_FIELDS = [
    ("delivery_id", pa.int64()),
    ("file_name", pa.string()),
    ("received_at", _TIMESTAMP_TYPE),
]
SCHEMAS = {
    "readings": to_arrow_schema(READING_SCHEMA),
    "stations": pa.schema(
        [
            ("station_id", pa.int64()),
            ("station_name", pa.string()),
            ("area", pa.string()),
        ]
        + [(name, pa.float64()) for name in ("latitude", "longitude", "elevation_m")]
        + [("interval_minutes", pa.int32())]
    ),
    "revisions": pa.schema(
        [("revision_id", pa.int64()), ("station_id", pa.int64())]
        + [
            (name, pa.string())
            for name in ("formatted_date", "change_kind", "precip_type")
        ]
        + [(name, pa.float64()) for name in MEASURES]
        + [("issued_at", _TIMESTAMP_TYPE)]
    ),
    "archives": pa.schema([*_DELIVERY_FIELDS, ("zip_bytes", pa.binary())]),
    "csv_files": pa.schema([*_DELIVERY_FIELDS, ("csv_text", pa.string())]),
}

HEADER_BY_COLUMN = {name: name for name in RECORD_SCHEMA.names} | {
    v: k for k, v in SOURCE_HEADERS.items()
}
DEFAULT_CONDITIONS = dict(
    zip(MEASURES, (10.0, 9.0, 0.5, 8.0, 12.0, 1010.0)), precip_type="rain"
)


def make_reading(
    obs_id: int, time: str | datetime | None, station_id: int | None = 1, **values
) -> dict:
    """Build a reading with mild-weather defaults, overridden by ``values``."""
    formatted_date = (
        time.isoformat(" ", "seconds") if isinstance(time, datetime) else time
    )
    key_fields = {
        "obs_id": obs_id,
        "station_id": station_id,
        "formatted_date": formatted_date,
    }
    return {
        **key_fields,
        **DEFAULT_CONDITIONS,
        "received_at": datetime(2024, 6, 1),
        **values,
    }


def make_station(
    station_id: int, latitude: float | None, longitude: float | None, **values
) -> dict:
    return {
        "station_id": station_id,
        "latitude": latitude,
        "longitude": longitude,
        **values,
    }


def from_arrow(spark: SparkSession, arrow_table: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "readings"
) -> DataFrame:
    return from_arrow(spark, pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def write_network(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every weather table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(
            arrow_table, folder / f"weather_{name}.parquet", write_statistics=False
        )
    return str(folder)


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/weather_{table_name}.parquet").to_pylist()


def csv_text(
    rows: Iterable[dict], columns: Iterable[str] = RECORD_SCHEMA.names, **dialect
) -> str:
    columns, buffer = list(columns), io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(HEADER_BY_COLUMN.get(name, name) for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def parse_csv_text(text: str | None) -> list[dict]:
    """Parse CSV text into typed records using the standard library."""
    stream = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
    header, *rows = [row for row in csv.reader(stream) if row] or [[]]

    def parse_field(row: list[str], name: str, dtype: str):
        index = (
            header.index(HEADER_BY_COLUMN[name])
            if HEADER_BY_COLUMN[name] in header
            else len(row)
        )
        field = row[index] if index < len(row) else ""
        if dtype == "long":
            is_valid = (
                re.fullmatch(r"[+-]?[0-9]+", field) and -(2**63) <= int(field) < 2**63
            )
            return int(field) if is_valid else None
        if dtype == "double":
            is_valid = re.fullmatch(
                r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field
            )
            return float(field) if is_valid else None
        return None if field in MISSING_TOKENS else field

    return [
        {f.name: parse_field(row, f.name, f.dataType.typeName()) for f in RECORD_SCHEMA}
        for row in rows
    ]


def parse_zip_members(content: bytes | None) -> list[tuple[str, list[dict]]] | None:
    """Return the name and records of each CSV member, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        members = [(info.filename, archive.read(info)) for info in archive.infolist()]
    except zipfile.BadZipFile:
        return None
    return [
        (name, parse_csv_text(data.decode(errors="replace")))
        for name, data in members
        if name.lower().endswith(".csv")
    ]


def files_in(folder: str | Path) -> dict[str, int]:
    """Map the path of every file under ``folder`` to its modification time."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}
