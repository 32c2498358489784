"""Read and write WARC files (ISO 28500) as DataFrames of records.

A record consists of a ``header`` (the named fields as text, excluding the version line and ``Content-Length``) and a
binary ``block``. Files are streamed, so a task holds only a few records in memory regardless of file size.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract

from rowproof.llm import shared_files
from rowproof.llm.batches import CHUNK_BYTES, iter_chunks

RECORD_SCHEMA = "archive string, header string, block binary, error string"
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "kind": pa.string(), "n_records": pa.int64()}
)
_CONTENT_LENGTH = re.compile(rb"(?i)content-length:\s*(\d{1,10})\s*")
_MAX_LINE_BYTES = 1024 * 1024
_GZIP_MAGIC = b"\x1f\x8b"
_DECOMPRESS_CHUNK_BYTES = 8192
TARGET_FILE_BYTES = 1024**3


def field(name: str, header: str = "header") -> Column:
    """Return the first value of a named header field, or null if it is missing or empty."""
    value = regexp_extract(header, rf"(?imd)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def parse_fields(text: str) -> list[tuple[str, str]]:
    """Parse WARC or HTTP headers into ordered (name, value) pairs, keeping duplicates and joining folded lines."""
    lines = (
        line.partition(":") for line in re.sub(r"\r?\n[ \t]+", " ", text).split("\n")
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def to_record_batches(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Group tuples in ``RECORD_SCHEMA`` column order into size-bounded Arrow batches."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record[1] or "") + len(record[2] or b"") + 64
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_ARROW_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_ARROW_SCHEMA)


def _parse_records(
    stream: BinaryIO,
) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    skipping = False
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            if line.strip() and not skipping:
                skipping = True
                yield None, None, "bytes outside a record"
            continue
        fields, length, skipping = [], None, False
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            if length_match := _CONTENT_LENGTH.fullmatch(line):
                length = int(length_match[1])
            else:
                fields.append(line)
        header = b"".join(fields).decode(errors="replace").rstrip("\r\n")
        if length is None:
            skipping = True
            yield header, None, "no Content-Length"
        else:
            block = stream.read(length)
            yield header, block, None if len(block) == length else "block cut short"


class _MultiMemberGzipReader(io.RawIOBase):
    """Decompresses concatenated gzip members. Avoids ``gzip``, which would copy a large buffer for each small member."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = None
        self._pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and (
            compressed := self._pending or self._source.read(_DECOMPRESS_CHUNK_BYTES)
        ):
            inflater = self._inflater or zlib.decompressobj(wbits=31)
            data = inflater.decompress(compressed, len(buffer))
            self._inflater = None if inflater.eof else inflater
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
        if not data and self._inflater:
            raise zlib.error("The last member is cut off.")
        buffer[: len(data)] = data
        return len(data)


def _read_file(path: str) -> Iterator[tuple]:
    with shared_files.open_file(path) as source:
        stream = io.BufferedReader(source, CHUNK_BYTES)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(
                _MultiMemberGzipReader(stream), 8 * _DECOMPRESS_CHUNK_BYTES
            )
        try:
            for record in _parse_records(stream):
                yield path, *record
        except zlib.error:
            yield path, None, None, "compressed data is damaged"


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each file in a folder or glob, partitioned by file size. File contents are not read."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_records(files: DataFrame) -> DataFrame:
    """Read all records from the plain or gzipped files in the ``path`` column, tagged with their source ``archive``.

    Corrupt data produces a row with an ``error``, and reading resumes at the next record unless decompression failed.
    Null paths are skipped, and duplicate paths are read once per occurrence.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (
            path for batch in batches for path in batch["path"].drop_null().to_pylist()
        )
        return to_record_batches(
            record for path in paths for record in _read_file(path)
        )

    return files.select("path").mapInArrow(read_partition, RECORD_SCHEMA)


def write_records(
    records: DataFrame,
    folder: str,
    kind: Column,
    file_bytes: int = TARGET_FILE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write records to ``<name>.<kind>.gz`` files, one gzip member per record, and return the file manifest.

    The manifest has ``path``, ``kind`` and ``n_records`` and is also saved as ``manifest`` in the folder. It includes
    only files from committed tasks, so use it instead of listing the folder. Null blocks are written as empty, and
    rows with a null header are dropped because they are not records.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        manifest_rows, writers = [], {}
        with ExitStack() as stack:
            for chunk in iter_chunks(batches, "block"):
                for file_kind, header, block in zip(
                    *(values.to_pylist() for values in chunk.columns)
                ):
                    if (
                        file_kind not in writers
                        or writers[file_kind][0].tell() >= file_bytes
                    ):
                        manifest_rows.append(
                            {
                                "path": f"{folder}/{uuid.uuid4().hex}.{file_kind}.gz",
                                "kind": file_kind,
                                "n_records": 0,
                            }
                        )
                        writers[file_kind] = (
                            stack.enter_context(
                                shared_files.create(manifest_rows[-1]["path"])
                            ),
                            manifest_rows[-1],
                        )
                    record = (
                        b"WARC/1.1\r\n%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
                        % (header, len(block), block)
                    )
                    writers[file_kind][0].write(
                        zlib.compress(record, compression_level, wbits=31)
                    )
                    writers[file_kind][1]["n_records"] += 1
        yield pa.RecordBatch.from_pylist(manifest_rows, _MANIFEST_SCHEMA)

    rows = records.where(col("header").isNotNull()).select(
        kind.alias("kind"),
        col("header").cast("binary"),
        coalesce("block", lit(b"")).alias("block"),
    )
    rows.mapInArrow(
        write_partition, "path string, kind string, n_records bigint"
    ).write.parquet(f"{folder}/manifest")
    manifest = records.sparkSession.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count()))
