"""Executor-side Python tasks that extract archives, split CSVs into blocks and write files.

This module is pickled by value and shipped with the tasks, so workers do not need the package
installed. It must therefore not import anything from the package.
"""

import io
import re
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO, TextIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = pa.schema(
    [
        ("delivery_id", pa.int64()),
        ("member_name", pa.string()),
        ("block_no", pa.int32()),
        ("text", pa.string()),
        ("path", pa.string()),
        ("csv_members", pa.int64()),
        ("error", pa.string()),
    ]
)

# Archives up to this many uncompressed blocks are buffered in memory and decompressed only once.
_MAX_BUFFERED_BLOCKS = 16

# A newline inside a quoted field does not terminate the record.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELDS_PATTERN = rf'(?:[^"\n]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^,\n])")*+'
_COMPLETE_LINES_PATTERN = re.compile(rf"(?:{_FIELDS_PATTERN}\n)*+")
_HEADER_PATTERN = re.compile(rf"(?:\r?\n)*+{_FIELDS_PATTERN}\n")
_UNCLOSED_QUOTE_PATTERN = re.compile(
    rf'(?:{_FIELDS_PATTERN}\n)*+{_FIELDS_PATTERN}(?P<opening>"){_QUOTED_CONTENT_PATTERN}'
)
_INSIDE_QUOTES_PATTERN = re.compile(_QUOTED_CONTENT_PATTERN)


class _ErrorTrackingFile(io.RawIOBase):
    """File wrapper that records read errors from the underlying storage in ``failure``.

    The exception type cannot distinguish a storage failure from a corrupt archive: decompressors
    also raise ``OSError``, and ``zipfile`` reports some storage errors as archive corruption.
    """

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._size = source.size()
        self._at = 0
        self.failure: Exception | None = None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Seek with ``BytesIO`` semantics so a corrupt offset never reaches the storage layer."""
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"negative seek value {offset}")
        self._at = max(0, (0, self._at, self._size)[whence] + offset)
        return self._at

    def readinto(self, buffer) -> int:
        read_size = min(len(buffer), self._size - self._at)
        try:
            content = (
                self._source.read_at(read_size, self._at) if read_size > 0 else b""
            )
        except Exception as exc:
            self.failure = exc
            raise
        buffer[: len(content)] = content
        self._at += len(content)
        return len(content)

    def close(self) -> None:
        self._source.close()
        super().close()


class StorageReadError(RuntimeError):
    """Raised when a file cannot be read from storage, failing the task so Spark retries it."""


def unzip(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Emit a status row per archive, followed by the blocks of its CSV members if it is valid."""
    rows = (
        row
        for file in _iter_files(batches)
        for row in _iter_archive_rows(file, block_size)
    )
    return _to_record_batches(rows, block_size)


def cut(batches: Iterable[pa.RecordBatch], block_size: int) -> Iterator[pa.RecordBatch]:
    """Split each plain CSV file into blocks."""
    rows = (
        row
        for file in _iter_files(batches)
        for row in _iter_csv_file_rows(file, block_size)
    )
    return _to_record_batches(rows, block_size)


def write(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to ``name`` via a temp file, so retries expose no partial files."""
    filesystem, root = _filesystem(folder)
    for file in _iter_files(batches):
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(file["content"])
        filesystem.move(temp_path, f"{root}/{file['name']}")
    return iter(())


def split_csv_blocks(stream: BinaryIO, block_size: int) -> Iterator[str]:
    """Split a seekable CSV stream at record boundaries into blocks that each start with the header.

    Memory use is roughly bounded by the block size or the longest record, whichever is larger.
    """
    reader = io.TextIOWrapper(
        stream, encoding="utf-8-sig", errors="replace", newline=""
    )
    header, buffer = "", reader.read(block_size)
    # An unclosed quote is treated as a literal character, and every line after it is a record.
    unclosed_quote_pos: int | None = None

    def consume_records(pattern: re.Pattern, find_line_end: Callable) -> str:
        nonlocal buffer, unclosed_quote_pos
        if unclosed_quote_pos is None:
            end = match.end() if (match := pattern.match(buffer)) else 0
        elif end := find_line_end(buffer, "\n", unclosed_quote_pos) + 1:
            unclosed_quote_pos = 0
        records, buffer = buffer[:end], buffer[end:]
        return records

    while chunk := reader.read(max(block_size, len(buffer) // 2)):
        header = header or consume_records(_HEADER_PATTERN, str.find)
        records = header and consume_records(_COMPLETE_LINES_PATTERN, str.rfind)
        buffer += chunk
        if records:
            yield header + records
        elif unclosed_quote_pos is None and (
            quote_match := _UNCLOSED_QUOTE_PATTERN.fullmatch(buffer)
        ):
            unclosed_quote_pos = (
                None
                if _has_closing_quote(reader, block_size)
                else quote_match.start("opening")
            )
    yield header + buffer


def _has_closing_quote(reader: TextIO, block_size: int) -> bool:
    """Scan ahead for a closing quote without buffering the field, then restore the position."""
    start_pos, remainder = reader.tell(), ""
    while len(remainder) < 2 and (chunk := reader.read(block_size)):
        remainder = (remainder + chunk)[
            _INSIDE_QUOTES_PATTERN.match(remainder + chunk).end() :
        ]
    reader.seek(start_pos)
    return bool(remainder)


def _iter_archive_rows(file: dict, block_size: int) -> Iterator[dict]:
    status_row = {"delivery_id": file["delivery_id"], "path": file.get("path")}
    with _open(file) as stream:
        try:
            members = _validate_csv_members(
                zipfile.ZipFile(stream), _MAX_BUFFERED_BLOCKS * block_size
            )
            status_row["csv_members"] = len(members)
        except MemoryError:
            raise
        except Exception as exc:
            members, status_row["error"] = [], f"{type(exc).__name__}: {exc}"
        if isinstance(stream, io.BufferedReader) and stream.raw.failure:
            raise StorageReadError(
                f"Could not read {file['path']}"
            ) from stream.raw.failure
        yield status_row
        for name, open_member in members:
            with open_member() as member_stream:
                yield from _iter_block_rows(file, name, member_stream, block_size)


def _validate_csv_members(
    archive: zipfile.ZipFile, max_buffer_bytes: int
) -> list[tuple[str, Callable]]:
    """Return a ``(name, opener)`` pair for each CSV member. Raise if any member is corrupt."""
    fits_in_buffer = (
        sum(member.file_size for member in archive.infolist()) <= max_buffer_bytes
    )
    members = []
    for member in archive.infolist():
        with archive.open(member) as member_stream:
            buffer = b"".join(
                chunk
                for chunk in iter(partial(member_stream.read, 1 << 20), b"")
                if fits_in_buffer
            )
        open_member = (
            partial(io.BytesIO, buffer)
            if fits_in_buffer
            else partial(archive.open, member)
        )
        if member.filename.lower().endswith(".csv"):
            members.append((member.filename, open_member))
    return members


def _iter_csv_file_rows(file: dict, block_size: int) -> Iterator[dict]:
    with _open(file) as stream:
        yield from _iter_block_rows(file, None, stream, block_size)


def _iter_block_rows(
    file: dict, member_name: str | None, stream: BinaryIO, size: int
) -> Iterator[dict]:
    metadata = {"delivery_id": file["delivery_id"], "member_name": member_name}
    for block_no, text in enumerate(split_csv_blocks(stream, size)):
        yield {**metadata, "block_no": block_no, "text": text}


def _open(file: dict) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"] or b"")
    filesystem, path = _filesystem(file["path"])
    return io.BufferedReader(
        _ErrorTrackingFile(filesystem.open_input_file(path)), 1 << 20
    )


def _filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def _iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _to_record_batches(rows: Iterable[dict], size: int) -> Iterator[pa.RecordBatch]:
    buffered_rows, char_count = [], 0
    for row in rows:
        buffered_rows.append(row)
        char_count += len(row.get("text", "")) + len(row.get("error", "")) + 1
        if char_count >= size:
            yield pa.RecordBatch.from_pylist(buffered_rows, BLOCK_SCHEMA)
            buffered_rows, char_count = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, BLOCK_SCHEMA)
