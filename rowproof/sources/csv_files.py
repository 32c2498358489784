"""Readers for CSV files with a shared header or per-file headers. All values are read as strings."""

from __future__ import annotations

import codecs
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    explode,
    get,
    lit,
    split,
    substring_index,
    transform,
    url_decode,
)

from rowproof.functions import csv_text
from rowproof.functions.text import ascii_lower, base_name
from rowproof.operators.reshape import union_all
from rowproof.sources import byte_ranges
from rowproof.sources.byte_ranges import SPLIT_BYTES, SplitPlan, FileSystemCache
from rowproof.sources.scratch import checkpoint
from rowproof.sources.tables import DEFAULT_BATCH_BYTES

# Streams inline the body of files up to this size. Larger files are read directly from storage.
WHOLE_FILE_BYTES = 32 * 1024 * 1024
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_csv(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Read one or more files with the same header. Return the dataset and its name (the last path segment)."""
    df = spark.read.csv(path, header=True)
    if len(df.inputFiles()) > 1:
        # Validate every header, or a file with a different column order would silently be read by position.
        df = spark.read.csv(path, schema=df.schema, header=True, enforceSchema=False)
    return df, path.rstrip("/").rsplit("/", 1)[-1]


def _read_header_line(file: BinaryIO) -> tuple[bytes, int]:
    """Return the first non-blank line (empty if there is none) and the byte offset after it."""
    offset = 0
    for line in file:
        text = (
            (line if offset else line.removeprefix(codecs.BOM_UTF8))
            .removesuffix(b"\n")
            .removesuffix(b"\r")
        )
        offset += len(line)
        if text.strip(b" "):
            return text, offset
    return b"", offset


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    for batch in batches:
        headers = []
        for uri in batch["file_id"].to_pylist():
            with fs_cache.open(uri) as file:
                headers.append(_read_header_line(file))
        lines, offsets = zip(*headers)
        yield batch.append_column("line", pa.array(lines, pa.binary())).append_column(
            "data_start", pa.array(offsets)
        )


@dataclass(frozen=True)
class CsvFiles:
    """CSV files with per-file headers, held inline in a DataFrame or read from storage.

    ``files`` has one row per file with ``file_id``, ``dataset_name``, ``header`` (the original column names, empty if
    there is no header) and ``body``. Files in storage have a null body, plus ``file_size`` and ``data_start`` (the byte
    offset after the header). They are read according to ``splits``, which affects parallelism but never the results.
    """

    files: DataFrame
    splits: SplitPlan | None = None

    @classmethod
    def from_uploads(cls, uploads: DataFrame) -> CsvFiles:
        """Build from one row per file with ``file_id``, ``file_path`` and ``body``. Other columns are preserved."""
        header = csv_text.parse_header(csv_text.first_line(col("body")))
        return cls(
            uploads.withColumns(
                {"dataset_name": base_name(col("file_path")), "header": header}
            )
        )

    @classmethod
    def from_listing(
        cls, listing: DataFrame, split_bytes: int = SPLIT_BYTES
    ) -> CsvFiles:
        """Build from all or part of a ``byte_ranges.list_files`` result, reading only each file's header."""
        splits = byte_ranges.plan_splits(listing, split_bytes)
        file_info = listing.select("file_id", "file_size").repartition(splits.tasks)
        headers = file_info.mapInArrow(
            _read_headers,
            "file_id string, file_size bigint, line binary, data_start bigint",
        )
        metadata_cols = {
            "dataset_name": dataset_name_from_uri(col("file_id")),
            "header": csv_text.parse_header(col("line").cast("string")),
        }
        files = checkpoint(headers.withColumns(metadata_cols).drop("line"))
        return cls(files.withColumn("body", lit(None).cast("string")), splits)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
    ) -> CsvFiles:
        """Build from a recursive listing of a path or glob pattern. Each ``file_id`` is the file's URI."""
        return cls.from_listing(byte_ranges.list_files(spark, path), split_bytes)

    @classmethod
    def from_arrivals(cls, uploads: DataFrame) -> CsvFiles:
        """Like ``from_uploads``, but add a ``body_hash`` of each file's raw bytes, even if its body is not inlined."""
        files = cls.from_uploads(uploads).files.withColumn(
            "body_hash", byte_ranges.content_hash(col("body"))
        )
        large_files = files.where(col("body").isNull())
        if "file_size" not in uploads.columns or large_files.isEmpty():
            return cls(files)
        large_files = checkpoint(large_files.drop("header", "body_hash"))
        large_csv = cls.from_listing(large_files)
        hashes = byte_ranges.compute_content_hashes(
            large_files, large_csv.splits.tasks
        ).toDF("file_id", "body_hash")
        with_headers = large_files.join(
            large_csv.files.select("file_id", "header", "data_start"), "file_id"
        )
        dfs = [
            files.where(col("body").isNotNull()),
            checkpoint(with_headers.join(hashes, "file_id")),
        ]
        return replace(large_csv, files=union_all(dfs))

    def where(self, condition: Column) -> CsvFiles:
        """Filter the files. Excluded files are not opened again."""
        return replace(self, files=self.files.where(condition))

    def lines(self, *file_cols: Column | str) -> DataFrame:
        """Return one row per data line with ``file_id``, the ``file_cols``, ``line`` and the parsed ``fields``.

        The ``file_cols`` expressions are evaluated against ``files``, once per file rather than per line.
        """
        bodies = self.files.select("body", "file_id", *file_cols)
        metadata_cols = bodies.columns[1:]
        lines = bodies.select(
            *metadata_cols, explode(csv_text.remaining_lines(col("body"))).alias("line")
        )
        if self.splits:
            stored = self.files.where("data_start IS NOT NULL").select(
                "file_size", "data_start", "file_id", *file_cols
            )
            blocks = byte_ranges.read_line_blocks(stored, "data_start", self.splits)
            line_col = explode(split(col("block").cast("string"), "\n")).alias("line")
            lines = lines.unionByName(blocks.select(*metadata_cols, line_col))
        lines = lines.withColumn("line", csv_text.strip_carriage_return(col("line")))
        return lines.where(csv_text.has_content(col("line"))).withColumn(
            "fields", csv_text.fields(col("line"))
        )

    def records(self, columns: Sequence[str], *file_cols: str) -> DataFrame:
        """Parse the data lines into the given lowercase columns, resolved by name against each file's header.

        Matching ignores ASCII case and uses the first match. Missing columns and missing trailing fields are null.
        """
        lines = self.lines(*file_cols, header_positions(columns).alias("positions"))
        values = [
            csv_text.field_value("fields", get("positions", index)).alias(name)
            for index, name in enumerate(columns)
        ]
        return lines.select("file_id", *file_cols, *values)


def lowercase_header() -> Column:
    return transform("header", ascii_lower)


def has_column(name: str) -> Column:
    """Check whether a ``CsvFiles.files`` header contains the given lowercase name, ignoring ASCII case."""
    return array_contains(lowercase_header(), name)


def header_positions(columns: Sequence[str]) -> Column:
    """Return each column's index in a ``CsvFiles.files`` header, or -1 if it is missing."""
    header = lowercase_header()
    return transform(
        lit(list(columns)), lambda name: (array_position(header, name) - 1).cast("int")
    )


def stream_uploads(
    spark: SparkSession,
    path: str,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the files that land in ``<path>/<source_id>/`` as a stream of uploads.

    ``file_path`` is the base name, so a file redelivered to a dated subdirectory counts as the same file. Files
    larger than ``whole_file_bytes`` have a null ``body`` and are read in splits by ``CsvFiles.from_arrivals``.
    """
    reader = spark.readStream.format("binaryFile").options(
        maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
    )
    uri = col("_metadata.file_path")
    is_small = col("length") <= whole_file_bytes
    relative_path = substring_index(
        uri, f"/{quote(path.rstrip('/').rsplit('/', 1)[-1])}/", -1
    )
    source_id = substring_index(relative_path, "/", 1)
    metadata_cols = (
        uri.alias("file_id"),
        source_id.alias("source_id"),
        dataset_name_from_uri(uri).alias("file_path"),
    )

    def load_files(condition: Column, body: Column) -> DataFrame:
        files = reader.load(path, schema=_BINARY_FILE_SCHEMA).where(condition)
        return files.select(
            *metadata_cols,
            col("length").alias("file_size"),
            body.cast("string").alias("body"),
        )

    return load_files(is_small, col("content")).union(load_files(~is_small, lit(None)))


def dataset_name_from_uri(file_id: Column) -> Column:
    """Extract the URL-decoded file name from a URI."""
    return url_decode(F.replace(base_name(file_id), lit("+"), lit("%2B")))
