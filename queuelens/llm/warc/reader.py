"""Streaming reader for WARC files."""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from queuelens.llm.files import open_stream
from queuelens.llm.warc.writer import GZIP_WBITS

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "start_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
BYTES_PER_BATCH = 4 << 20
READ_BUFFER_BYTES = 16 << 10
FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files in `folder`, one row per record.

    HTTP messages are split into `start_line`, `fields` (with lowercase names) and `payload`, as
    sent. `application/warc-fields` blocks are parsed into `fields`, and any other block becomes the
    `payload`. Each task buffers only a few megabytes or one record, regardless of archive size.

    Missing headers are null. Corrupt data produces a row with only `archive` and `error`, and
    reading resumes at the next record unless the compressed stream itself is corrupt. Returns an
    empty DataFrame if there are no files.
    """
    archives = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
        .load(folder)
        .selectExpr("url_decode(replace(_metadata.file_path, '+', '%2B')) AS archive")
    )
    return archives.mapInArrow(_read_files, from_arrow_schema(RECORD_SCHEMA))


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an uncompressed WARC stream."""
    resyncing = False
    while line := stream.readline(BYTES_PER_BATCH):
        if line.startswith(b"WARC/"):
            record = _read_record(stream)
            resyncing = "error" in record
            yield record
        elif line.strip() and not resyncing:
            resyncing = True
            yield {"error": "data outside a record"}


def _read_record(stream: BinaryIO) -> dict:
    lines = []
    while (line := stream.readline(BYTES_PER_BATCH)) not in (b"\r\n", b"\n", b""):
        lines.append(line)
    headers = _parse_header_fields(b"".join(lines))
    if not headers.get("content-length", "").isdecimal():
        return {"error": "no valid Content-Length"}
    remaining = int(headers["content-length"])
    chunks = []
    while remaining and (chunk := stream.read(min(remaining, BYTES_PER_BATCH))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        return {"error": "truncated record"}
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": re.findall("<[^>]*>", headers.get("warc-concurrent-to", "")),
        "refers_to": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        **_parse_content(headers.get("content-type", ""), b"".join(chunks)),
    }


def _parse_content(media_type: str, block: bytes) -> dict:
    if media_type.startswith("application/warc-fields"):
        return {"fields": _parse_header_fields(block)}
    if not media_type.startswith("application/http"):
        return {"payload": block}
    head, payload = [*BLANK_LINE_PATTERN.split(block, maxsplit=1), b""][:2]
    start_line, _, fields = head.partition(b"\n")
    return {
        "start_line": start_line.strip().decode(errors="replace"),
        "fields": _parse_header_fields(fields),
        "payload": payload,
    }


def _parse_header_fields(data: bytes) -> dict[str, str]:
    """Parse `name: value` lines, joining the values of repeated names with commas."""
    text = data.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = FOLDED_LINE_PATTERN.sub(" ", text)
    fields = {}
    for line in text.split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class _GzipMemberReader(io.RawIOBase):
    """Decompresses consecutive small gzip members, returning all data before any corruption."""

    def __init__(self, compressed: BinaryIO):
        self._compressed = compressed
        self._pending = b""
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            chunk = self._pending or self._compressed.read(READ_BUFFER_BYTES)
            if not chunk and self._member is None:
                return 0
            decompressor = self._member or zlib.decompressobj(GZIP_WBITS)
            data = decompressor.decompress(chunk, len(buffer))
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not chunk:
                raise EOFError


def _read_archive_records(archive_path: str) -> Iterator[dict]:
    with open_stream(archive_path) as raw_stream:
        decompressed = (
            _GzipMemberReader(raw_stream)
            if archive_path.endswith(".gz")
            else raw_stream
        )
        try:
            yield from parse_records(
                io.BufferedReader(decompressed, 4 * READ_BUFFER_BYTES)
            )
        except (EOFError, zlib.error):
            yield {"error": "broken compression"}


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for archive_path in (
        path for batch in batches for path in batch["archive"].to_pylist()
    ):
        for record in _read_archive_records(archive_path):
            record["archive"] = archive_path
            rows.append(record)
            batch_bytes += 1024 + len(record.get("payload", b""))
            if batch_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
