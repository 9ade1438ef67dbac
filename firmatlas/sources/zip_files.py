"""Distributed reader for CSV records, mainly from ZIP archives, which Spark's built-in readers cannot open.

Each archive is a row with ``href`` (its location) and optionally ``zip_bytes`` (its content). Without
``zip_bytes``, the task streams the archive from ``href``, so there is no size limit. Python only
decompresses members and finds record boundaries; Spark parses the fields. Archives are read with
their input partitioning.
"""

import io
import lzma
import re
import time
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from firmatlas.workers import resolve_arrow_path, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 4 * 2**20

# Storage errors can be transient, so retry after each of these delays before marking an archive as failed.
RETRY_DELAYS_S = (1, 5)

# A quote opens a quoted field only at the start of the field; anywhere else it is a literal character.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?)?+[^;\n]*+'
_RECORD_RE = re.compile(f"({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)(\n?)")

_COUNT_COLUMNS = ("members", "unpacked_bytes", "unclosed_members")

# Raised by truncated, corrupt, encrypted or missing archives. RuntimeError covers unsupported compression methods.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    ValueError,
    RuntimeError,
)


def check_archives(archives: DataFrame) -> DataFrame:
    """Decompress every archive to verify its checksums.

    Returns the input columns except ``zip_bytes``, plus ``members``, ``unpacked_bytes``, ``unclosed_members``
    (members that end inside a quoted field) and ``error``. For readable archives ``error`` is null;
    for unreadable ones the counts are null.
    """
    schema = _schema_without_content(archives)
    for name in _COUNT_COLUMNS:
        schema.add(name, "long")
    return archives.mapInArrow(_check_batches, schema.add("error", "string"))


def read_archive_records(archives: DataFrame) -> DataFrame:
    """Return one row per CSV record from archives that passed :func:`check_archives`.

    The result has the input columns except ``zip_bytes``, plus ``member_name``, ``block`` and
    ``record``. Archives are read in blocks of a few megabytes, and ``block`` is the block index.
    """
    schema = (
        _schema_without_content(archives)
        .add("member_name", "string")
        .add("block", "long")
        .add("record", "string")
    )
    return archives.mapInArrow(_read_archive_batches, schema)


def read_file_records(files: DataFrame) -> DataFrame:
    """Return one ``record`` row per CSV record from the extracted file at each ``href``."""
    return files.select("href").mapInArrow(_read_file_batches, "record string")


def repartition_by_file(paths: DataFrame) -> DataFrame:
    """Repartition to one task per ``href``. Spark sizes tasks by input bytes, and even a large file's path is tiny."""
    return paths.repartitionByRange(max(paths.count(), 1), "href")


def split_records(
    stream: BinaryIO, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[str]]:
    """Yield the records of a Latin-1 stream block by block, dropping unquoted line endings and empty lines.

    An unterminated quoted field extends to the end of the stream; see :class:`QuoteTracker`.
    """
    remainder = ""
    while block := stream.read(max(block_bytes, len(remainder))):
        lines = _RECORD_RE.findall(remainder + block.decode("latin-1"))
        remainder = "".join(line for line, line_end in lines[-2:] if not line_end)
        yield [
            record
            for line, line_end in lines
            if line_end and (record := line.removesuffix("\r"))
        ]
    if remainder:
        yield [remainder]


class QuoteTracker:
    """Detects whether a stream ends inside a quoted field by scanning each block backwards.

    An even-length run of quotes leaves the state unchanged. An odd-length run toggles it at the start of a field;
    anywhere else it leaves no field open, so only the runs after the last such reset matter.
    """

    def __init__(self) -> None:
        self._is_open = False
        self._tail = b"\n"

    def read(self, block: bytes) -> None:
        """Update the quote state with the next block."""
        buffer = self._tail + block
        text = buffer.rstrip(b'"')
        self._tail = text[-1:] + b'"' * ((len(buffer) - len(text)) % 2)
        toggled, start = False, len(text)
        while (end := text.rfind(b'"', 0, start) + 1) > 0:
            start = end
            while text[start - 1] == ord('"'):
                start -= 1
            if (end - start) % 2 and text[start - 1] not in b";\n":
                self._is_open = False
                break
            toggled ^= (end - start) % 2 == 1
        self._is_open ^= toggled

    def ends_inside(self) -> bool:
        """Return whether a quoted field is still open. Call this after all blocks have been read."""
        self.read(b"\n")
        return self._is_open


def _schema_without_content(archives: DataFrame) -> StructType:
    return StructType([field for field in archives.schema if field.name != "zip_bytes"])


@contextmanager
def _open_members(archive: pa.RecordBatch) -> Iterator[Iterator[tuple[str, BinaryIO]]]:
    """Open one archive row and yield an iterator of ``(name, stream)`` pairs for its files."""
    if "zip_bytes" in archive.schema.names:
        source = io.BytesIO(archive["zip_bytes"][0].as_py())
    else:
        file_system, path = resolve_arrow_path(archive["href"][0].as_py())
        source = file_system.open_input_file(path)
    with source, zipfile.ZipFile(source) as zip_file:
        yield (
            (member.filename, zip_file.open(member))
            for member in zip_file.infolist()
            if not member.is_dir()
        )


def _iter_archive_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _with_archive_columns(
    archive: pa.RecordBatch, rows: int, **columns: pa.Array
) -> pa.RecordBatch:
    metadata = {
        name: pa.repeat(archive[name][0], rows)
        for name in archive.schema.names
        if name != "zip_bytes"
    }
    return pa.record_batch({**metadata, **columns})


def _measure_archive(archive: pa.RecordBatch) -> tuple[int, int, int]:
    """Count members, uncompressed bytes and unclosed members. Reading a member to EOF verifies its checksum."""
    member_count = total_bytes = unclosed_count = 0
    with _open_members(archive) as members:
        for _, member in members:
            member_count += 1
            tracker = QuoteTracker()
            while block := member.read(BLOCK_BYTES):
                total_bytes += len(block)
                tracker.read(block)
            unclosed_count += tracker.ends_inside()
    return member_count, total_bytes, unclosed_count


def _measure_archive_with_retries(archive: pa.RecordBatch) -> tuple[int, int, int]:
    delays = () if "zip_bytes" in archive.schema.names else RETRY_DELAYS_S
    for delay in delays:
        try:
            return _measure_archive(archive)
        except (OSError, zipfile.BadZipFile):
            # An I/O error while reading the ZIP central directory surfaces as BadZipFile.
            time.sleep(delay)
    return _measure_archive(archive)


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive in _iter_archive_rows(batches):
        counts, error = [None] * len(_COUNT_COLUMNS), None
        try:
            counts = _measure_archive_with_retries(archive)
        except _ARCHIVE_READ_ERRORS as exc:
            error = f"{type(exc).__name__}: {exc}"
        columns = {
            name: pa.array([count], pa.int64())
            for name, count in zip(_COUNT_COLUMNS, counts)
        }
        yield _with_archive_columns(
            archive, 1, **columns, error=pa.array([error], pa.string())
        )


def _read_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_system, path in (
        resolve_arrow_path(href)
        for batch in batches
        for href in batch["href"].to_pylist()
    ):
        with file_system.open_input_stream(path) as stream:
            for records in split_records(stream):
                yield pa.record_batch({"record": pa.array(records, pa.string())})


def _read_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for archive in _iter_archive_rows(batches):
        with _open_members(archive) as members:
            blocks = (
                (name, records)
                for name, member in members
                for records in split_records(member)
                if records
            )
            for block_index, (name, records) in enumerate(blocks):
                yield _with_archive_columns(
                    archive,
                    len(records),
                    member_name=pa.repeat(name, len(records)),
                    block=pa.repeat(block_index, len(records)),
                    record=pa.array(records, pa.string()),
                )
