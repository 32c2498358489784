"""Distributed file listing and byte-range reads, on a shared mount or any file system that Arrow supports.

A file listing is a DataFrame with ``file_id`` (the URI) and ``file_size``. It is never collected to the driver.
"""

from __future__ import annotations

import fnmatch
import hashlib
import io
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, repeat
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from rowproof.operators.reshape import union_all
from rowproof.sources.filesystem import FileSystem
from rowproof.sources.scratch import checkpoint
from rowproof.sources.tables import create_local_df

SPLIT_BYTES = 128 * 1024 * 1024
# Chunk size for ``content_hash``. Hash values depend on it, so it must never change.
HASHED_BYTES = 32 * 1024 * 1024
_BLOCK_BYTES = 1024 * 1024
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 256 * 1024
_ROWS_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema({"file_id": pa.string(), "file_size": pa.int64()})
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COMPRESSED = r"\.(gz|bz2|zst)$"
_WILDCARD = re.compile(r"[*?\[{]")
_GROUP = re.compile(r"\{([^{}]*)\}")
# Files that Spark's readers also skip: markers, checksums and in-progress copies.
_HIDDEN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
# The characters that Hadoop escapes in a path's URI.
_ESCAPED = re.compile(r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\xa0]|\s')


class FileSystemCache:
    """Opens files by URI, caching one connection per file system."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[fs.FileSystem, str]] = {}

    def _locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path, _, _ = urlsplit(uri)
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self._connected:
            self._connected[root] = fs.FileSystem.from_uri(root)
        filesystem, base_path = self._connected[root]
        return filesystem, base_path.rstrip("/") + unquote(path)

    def open(self, uri: str, decompress: bool = True) -> BinaryIO:
        filesystem, path = self._locate(uri)
        is_stream = decompress and re.search(_COMPRESSED, path)
        return io.BufferedReader(
            filesystem.open_input_stream(path)
            if is_stream
            else filesystem.open_input_file(path)
        )

    def entries(
        self, uri: str, name_regex: re.Pattern[str]
    ) -> Iterator[tuple[str, int | None]]:
        """Yield the URI and size of each non-hidden directory entry that matches ``name_regex``.

        If ``uri`` is a file, yield the file itself. Directories have a size of ``None``.
        """
        filesystem, path = self._locate(uri)
        if (info := filesystem.get_file_info(path)).is_file:
            yield uri, info.size
            return
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            if name_regex.match(entry.base_name) and not _HIDDEN.fullmatch(
                entry.base_name
            ):
                name = _ESCAPED.sub(
                    lambda match: quote(match[0], safe=""), entry.base_name
                )
                yield f"{uri.rstrip('/')}/{name}", entry.size


def _expand_braces(pattern: str) -> list[str]:
    """Expand ``{a,b}`` groups into one pattern per combination of alternatives."""
    if not (group := _GROUP.search(pattern)):
        return [pattern]
    variants = (
        pattern[: group.start()] + choice + pattern[group.end() :]
        for choice in group[1].split(",")
    )
    return [expanded for variant in variants for expanded in _expand_braces(variant)]


def _list_entries(
    patterns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    regex = re.compile(
        "|".join(fnmatch.translate(p.replace("[^", "[!")) for p in patterns)
    )
    uris = (uri for batch in batches for uri in batch["file_id"].to_pylist())
    for entries in batched(
        (entry for uri in uris for entry in fs_cache.entries(uri, regex)),
        _ROWS_PER_BATCH,
    ):
        yield pa.record_batch(list(zip(*entries)), _LISTING_SCHEMA)


def _split_glob_path(path: str) -> tuple[str, list[str]]:
    """Split a glob into the base directory before its first wildcard and one pattern per remaining level."""
    if not (wildcard := _WILDCARD.search(path)):
        return path, []
    base_end = path.rfind("/", 0, wildcard.start()) + 1
    return path[:base_end] or ".", [part for part in path[base_end:].split("/") if part]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a checkpointed, recursive listing of all files under a path, including empty files.

    The directories at each level are listed in parallel. A path that does not exist literally is treated as a glob,
    with ``*``, ``?``, ``[a-z]`` and ``{a,b}`` allowed within each segment. Patterns are matched on the executors,
    and non-matching directories are pruned. Raises ``FileNotFoundError`` if nothing matches.
    """
    hadoop_fs = FileSystem(spark, path)
    root, patterns = (path, []) if hadoop_fs.exists(path) else _split_glob_path(path)
    if not hadoop_fs.exists(root):
        raise FileNotFoundError(f"There is no {path}.")
    dirs = create_local_df(spark, [(hadoop_fs.uri(root),)], "file_id string")
    num_dirs = 1
    levels = []
    for pattern in chain(patterns, repeat("*")):
        parents = dirs.repartition(min(num_dirs, spark.sparkContext.defaultParallelism))
        entries = parents.mapInArrow(
            partial(_list_entries, _expand_braces(pattern)),
            "file_id string, file_size bigint",
        )
        levels.append(checkpoint(entries))
        dirs = levels[-1].where(col("file_size").isNull()).select("file_id")
        if not (num_dirs := dirs.count()):
            break
    matches = levels[max(len(patterns) - 1, 0) :]
    if patterns and (not matches or matches[0].isEmpty()):
        raise FileNotFoundError(f"Nothing matches {path}.")
    return union_all(matches).where(col("file_size").isNotNull())


class SplitPlan(NamedTuple):
    """The number of ``tasks`` and the split ``size`` in bytes for reading a set of files."""

    tasks: int
    size: int


def plan_splits(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> SplitPlan:
    """Plan splits of at most ``split_bytes``, using a smaller size if cores would otherwise be idle."""
    num_files, total_bytes = files.agg(
        count("*"), coalesce(F.sum("file_size"), lit(0))
    ).first()
    cores = files.sparkSession.sparkContext.defaultParallelism
    size = min(split_bytes, max(_BLOCK_BYTES, math.ceil(total_bytes / cores)))
    return SplitPlan(
        max(
            1,
            min(num_files, cores),
            round((total_bytes + num_files * min(_OPEN_COST_BYTES, size)) / size),
        ),
        size,
    )


def _explode_byte_ranges(
    files: DataFrame,
    start: Column,
    range_bytes: int,
    unsplittable: Column,
    num_tasks: int,
) -> DataFrame:
    """Explode each file into one row per ``range_start`` and repartition evenly across the tasks."""
    stop = when(unsplittable, start).otherwise(greatest(start, col("file_size") - 1))
    return files.withColumn(
        "range_start", explode(sequence(start, stop, lit(range_bytes)))
    ).repartition(num_tasks)


def _iter_line_blocks(file: BinaryIO, start: int, end: float) -> Iterator[bytes]:
    """Yield blocks of the complete lines that begin in ``[start, end)``. Non-seekable streams are read to EOF."""
    if not file.seekable():
        file.read(start)
        end = math.inf
    elif start:
        file.seek(start - 1)
        start += len(file.readline(end - start + 1)) - 1
    while start < end and (block := file.read(min(_BLOCK_BYTES, end - start))):
        if not block.endswith(b"\n"):
            block += file.readline()
        start += len(block)
        yield block


def _batch_blocks(
    blocks: Iterable[tuple[int, bytes]],
) -> Iterator[list[tuple[int, bytes]]]:
    batch, batch_bytes = [], 0
    for row_index, block in blocks:
        batch.append((row_index, block))
        if (batch_bytes := batch_bytes + len(block)) >= _BLOCK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def read_line_blocks(files: DataFrame, start: str, splits: SplitPlan) -> DataFrame:
    """Read each file as one row per ``block`` of complete lines, from the byte offset in the ``start`` column.

    Each split keeps its file's columns, which avoids joining them back to the lines. Files ending in
    ``.gz``, ``.bz2`` or ``.zst`` are not splittable, so each is streamed by a single task.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()

        def iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
            for i, (uri, offset) in enumerate(
                zip(batch["file_id"].to_pylist(), batch["range_start"].to_pylist())
            ):
                with fs_cache.open(uri) as file:
                    yield from (
                        (i, block)
                        for block in _iter_line_blocks(
                            file, offset, offset + splits.size
                        )
                    )

        for batch in batches:
            for block_batch in _batch_blocks(iter_blocks(batch)):
                indices, blocks = zip(*block_batch)
                yield batch.drop_columns("range_start").take(
                    list(indices)
                ).append_column("block", pa.array(blocks))

    ranges = _explode_byte_ranges(
        files, col(start), splits.size, col("file_id").rlike(_COMPRESSED), splits.tasks
    )
    return ranges.mapInArrow(
        read_partition,
        StructType([*files.schema.toNullable(), StructField("block", BinaryType())]),
    )


def _combine_digests(digests: Column) -> Column:
    multipart_hash = concat(lit("parts:"), sha2(array_join(digests, ""), 256))
    return when(F.size(digests) == 1, digests[0]).otherwise(multipart_hash)


def content_hash(content: Column) -> Column:
    """Return the SHA-256 of the raw bytes, or a hash of the chunk digests for content over ``HASHED_BYTES``."""
    data = content.cast("binary")
    starts = sequence(lit(1), greatest(length(data), lit(1)), lit(HASHED_BYTES))
    return _combine_digests(
        transform(
            starts, lambda start: sha2(substring(data, start, lit(HASHED_BYTES)), 256)
        )
    )


def compute_content_hashes(files: DataFrame, num_tasks: int) -> DataFrame:
    """Compute the ``content_hash`` for each ``file_id``, hashing chunks in parallel without decompressing them."""
    chunk_bytes = HASHED_BYTES

    def hash_chunks(uris: pa.Array, offsets: pa.Array) -> pa.Array:
        fs_cache, digests = FileSystemCache(), []
        for uri, offset in zip(uris.to_pylist(), offsets.to_pylist()):
            with fs_cache.open(uri, decompress=False) as file:
                file.seek(offset)
                digests.append(hashlib.sha256(file.read(chunk_bytes)).hexdigest())
        return pa.array(digests, pa.string())

    chunks = _explode_byte_ranges(
        files.select("file_id", "file_size"), lit(0), chunk_bytes, lit(False), num_tasks
    )
    hashed = chunks.withColumn(
        "digest", arrow_udf(hash_chunks, "string")("file_id", "range_start")
    )
    ordered_digests = sort_array(collect_list(struct("range_start", "digest")))[
        "digest"
    ]
    return hashed.groupBy("file_id").agg(
        _combine_digests(ordered_digests).alias("content_hash")
    )
