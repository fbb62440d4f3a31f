"""Tests for file ingestion and export. All CSV text and corrupt archives are synthetic."""

import io
import random
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DateType, StructField, StructType

from skyledger.queries.deliveries import archive_audit, csv_scan, zip_csv_scan
from skyledger.schema import MISSING_TOKENS, READING_SCHEMA, RECORD_SCHEMA
from skyledger.sources import deliveries, file_tasks
from skyledger.sources.csv_export import read_export, write_export
from skyledger.sources.deliveries import read_files, read_csv_records, unpack_archives
from skyledger.sources.file_tasks import split_csv_blocks
from skyledger.sources.tables import FolderTable
from skyledger.streaming import ingest, running
from tests.building import (
    parse_zip_members,
    csv_text,
    make_dataframe,
    make_reading,
    parse_csv_text,
    read_parquet_rows,
    make_zip,
)
from tests.comparing import assert_same_rows, collect_rows

SPECIAL_CHARS = [
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\r",
    "\\",
    "\t",
    "#",
    "é",
    "\U0001f327",
    "\x85",
    "\x00",
]


@pytest.fixture(params=["whole files", "large files in blocks"])
def either_size(request, monkeypatch):
    if request.param == "large files in blocks":
        monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 300)
        monkeypatch.setattr(deliveries, "BLOCK_CHARACTERS", 500)


def test_zip_csv_scan_matches_stdlib(spark, odd_dir, either_size):
    expected = [
        (archive["delivery_id"], name, *record.values())
        for archive in read_parquet_rows(odd_dir, "archives")
        for name, records in parse_zip_members(archive["zip_bytes"]) or []
        for record in records
    ]
    assert_same_rows(zip_csv_scan(spark, odd_dir), expected)


def test_csv_scan_matches_stdlib(spark, odd_dir, either_size):
    expected = [
        (file["delivery_id"], *record.values())
        for file in read_parquet_rows(odd_dir, "csv_files")
        for record in parse_csv_text(file["csv_text"])
    ]
    assert_same_rows(csv_scan(spark, odd_dir), expected)


def write_corrupt_archives(folder) -> list[int]:
    """Write valid archives 1 to 3 (100 records each) and corrupt ones; return the corrupt IDs."""
    text = csv_text(
        [make_reading(obs_id, None, humidity=obs_id / 7) for obs_id in range(100)]
    )
    methods = (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA)
    valid = [make_zip({"a.csv": text}, method) for method in methods]
    bit_flipped = [
        archive[:60] + bytes([archive[60] ^ 255]) + archive[61:] for archive in valid
    ]
    wrong_offset = valid[0][:-6] + b"\xff\xff\xff\x7f\0\0"
    contents = [*valid, *bit_flipped, valid[0][:-40], valid[0][90:], wrong_offset, b""]
    folder.mkdir()
    for delivery_id, content in enumerate(contents, start=1):
        (folder / f"{delivery_id}.zip").write_bytes(content)
    return list(range(len(valid) + 1, len(contents) + 1))


def test_corrupt_archives_are_quarantined_in_batch_and_streaming(
    spark, tmp_path, either_size
):
    landing_dir = tmp_path / "new + old 100%"
    corrupt_ids = [
        (delivery_id,) for delivery_id in write_corrupt_archives(landing_dir)
    ]
    records, unreadable = (
        FolderTable(spark, str(tmp_path / name)) for name in ("good", "bad")
    )
    job = ingest.ingest_archives(str(landing_dir), records, unreadable)
    running.catch_up(spark, job, str(tmp_path / "progress"))
    batch = unpack_archives(read_files(spark, str(landing_dir), "zip"))
    for valid_df, corrupt_df in [
        (batch.records, batch.unreadable),
        (records.read(), unreadable.read()),
    ]:
        assert_same_rows(valid_df.select("delivery_id"), [(1,), (2,), (3,)] * 100)
        assert_same_rows(corrupt_df.select("delivery_id"), corrupt_ids)


def test_storage_error_is_not_treated_as_corrupt_archive(monkeypatch):
    class FailingFileSystem(io.BytesIO):
        def open_input_file(self, _):
            return self

        def size(self):
            return 5000

        def read_at(self, *_):
            raise OSError("connection reset")

    monkeypatch.setattr(
        file_tasks, "_filesystem", lambda path: (FailingFileSystem(), path)
    )
    files = pa.record_batch({"delivery_id": [1], "path": ["store/1.zip"]})
    with pytest.raises(file_tasks.StorageReadError):
        list(file_tasks.unzip([files], block_size=100))


def test_audit_covers_every_delivery(spark, odd_dir):
    archives = {
        row["delivery_id"]: row["zip_bytes"]
        for row in read_parquet_rows(odd_dir, "archives")
    }
    texts = {
        row["delivery_id"]: row["csv_text"]
        for row in read_parquet_rows(odd_dir, "csv_files")
    }

    def summarize_archive(delivery_id: int) -> tuple:
        if (members := parse_zip_members(archives.get(delivery_id))) is None:
            return (
                "unreadable" if delivery_id in archives else "absent",
                None,
                None,
                None,
            )
        first_id = min(
            other for other in archives if archives[other] == archives[delivery_id]
        )
        record_count = sum(len(records) for _, records in members)
        return (
            "ok",
            len(members),
            record_count,
            None if first_id == delivery_id else first_id,
        )

    expected = [
        (
            key,
            *summarize_archive(key),
            len(parse_csv_text(texts[key])) if key in texts else None,
        )
        for key in archives | texts
    ]
    assert_same_rows(archive_audit(spark, odd_dir), expected)


def test_fields_are_mapped_by_header(spark, tmp_path):
    long_remark = 'a "b",\n' * 40_000
    escaped = long_remark.replace('"', '""')
    text = f'remarks,obs_id,obs_id\n\n5" of snow,1,9,surplus\n"{escaped}",2\r\n\r\nshort\n"NA",3'
    (tmp_path / "1.csv").write_bytes(text.encode())
    records = read_csv_records(read_files(spark, str(tmp_path), "csv"))
    assert_same_rows(
        records.select("obs_id", "remarks", "humidity"),
        [
            (1, '5" of snow', None),
            (2, long_remark, None),
            (None, "short", None),
            (3, None, None),
        ],
    )


def test_reads_arbitrary_file_names_and_extra_columns(spark, tmp_path, either_size):
    folder = tmp_path / "new files 100%"
    folder.mkdir()
    text = "Serviced (approx.),Humidity\n2023-05-01,0.5\n"
    (folder / "history #1 é.ZIP").write_bytes(
        make_zip({"history.csv": text, "x" * 300: ""})
    )
    (folder / "history #1 é.csv").write_text(text + "\n" * 300)
    schema = StructType(
        [*RECORD_SCHEMA.fields, StructField("Serviced (approx.)", DateType())]
    )

    archive_df = unpack_archives(read_files(spark, str(folder), "zip"), schema).records
    csv_df = read_csv_records(read_files(spark, str(folder), "csv"), schema)
    assert csv_df.first()["Serviced (approx.)"].month == 5
    assert_same_rows(archive_df.drop("member_name"), csv_df)


@settings(max_examples=300, deadline=None, database=None)
@given(
    remarks=st.lists(st.text(st.sampled_from(SPECIAL_CHARS), max_size=12), max_size=12),
    block_size=st.integers(1, 60),
    opening=st.sampled_from(["", "\N{ZERO WIDTH NO-BREAK SPACE}", "\r\n\n"]),
)
def test_blocks_split_on_record_boundaries(remarks, block_size, opening):
    rows = [
        {"obs_id": index, "remarks": remark} for index, remark in enumerate(remarks)
    ]
    text = opening + csv_text(rows, ["remarks", "obs_id"])
    blocks = split_csv_blocks(io.BytesIO(text.encode()), block_size)
    assert [
        record for block in blocks for record in parse_csv_text(block)
    ] == parse_csv_text(text)


@pytest.mark.parametrize("header", ["obs_id,remarks\n", 'obs_id,"remarks\n'])
def test_block_size_stays_bounded_with_unterminated_quote(header):
    body = ("" if '"' in header else '1,"open\n') + '2,so ""called""\n' * 5000
    with zipfile.ZipFile(io.BytesIO(make_zip({"a.csv": header + body}))).open(
        "a.csv"
    ) as member:
        blocks = list(split_csv_blocks(member, 101))
    assert max(map(len, blocks)) < 500
    assert "".join(block.removeprefix(header) for block in blocks) == body


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write_export(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    rng = random.Random(3)
    numbers = [
        1e-5,
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7e308,
        float("inf"),
        float("-inf"),
        None,
    ]
    rows = [
        make_reading(
            index,
            rng.choice(MISSING_TOKENS) if index % 9 == 0 else " as written ",
            temperature_c=rng.choice(numbers),
            humidity=float("nan"),
            remarks="".join(
                rng.choices(SPECIAL_CHARS, k=rng.randint(1, 9) if index else 50_000)
            ),
            received_at=datetime(2023, 3, 12, 2, 30, 0, rng.choice([0, 1, 999_999])),
        )
        for index in range(3000)
    ]
    folder = str(tmp_path / "export")
    write_export(make_dataframe(spark, [make_reading(-1, "earlier export")]), folder)
    write_export(make_dataframe(spark, rows).repartition(3), folder)

    expected = [
        row
        | {"humidity": None}
        | ({"formatted_date": None} if row["obs_id"] % 9 == 0 else {})
        for row in rows
    ]
    actual = sorted(collect_rows(read_export(spark, folder, READING_SCHEMA)))
    assert actual == [
        tuple(row.get(name) for name in READING_SCHEMA.names) for row in expected
    ]

    parts = [path.read_bytes().decode() for path in (tmp_path / "export").glob("*.csv")]
    stdlib_remarks = {
        row["obs_id"]: row["remarks"] for part in parts for row in parse_csv_text(part)
    }
    assert stdlib_remarks == {row["obs_id"]: row["remarks"] for row in rows}
