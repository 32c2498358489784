"""Store a corpus as flat files of token ids that a trainer can memory-map.

A folder holds shards in ascending ``doc_id`` order, plus a Parquet table ``manifest`` with one row per shard::

    <shard>.tokens    concatenated token ids, as little-endian unsigned integers of the manifest's ``id_bytes``
    <shard>.offsets   little-endian uint64: each document's start offset in the shard, then the final end offset
    <shard>.docs      document ids, as an Arrow stream

``token_base`` and ``document_base`` in the manifest are prefix sums over the preceding shards, so tasks write
independently and the shards still form one sequence. Each task attempt writes to a unique name, and only the attempt
that Spark commits is added to the manifest, so a lost executor leaves at most orphaned files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from rowproof.llm import shared_files
from rowproof.llm.batches import to_binary_array, iter_chunks
from rowproof.llm.documents import select_texts
from rowproof.llm.tokenization import Encoder, TokenizerConfig
from rowproof.sources.filesystem import FileSystem

_MANIFEST_SCHEMA = pa.schema(
    {
        "position": "int32",
        "shard": "string",
        "id_bytes": "int32",
        "n_documents": "int64",
        "n_tokens": "int64",
    }.items()
)
_DOC_ID_SCHEMA = pa.schema([("doc_id", pa.int64())])


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Encoder, id_bytes: int
) -> Iterator[dict]:
    chunks = iter_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard = f"shard-{partition_id:06d}-{uuid.uuid4().hex[:8]}"
    n_documents, n_tokens = 0, 0
    with (
        shared_files.create(f"{folder}/{shard}.tokens") as token_file,
        shared_files.create(f"{folder}/{shard}.offsets") as offset_file,
        shared_files.create(f"{folder}/{shard}.docs") as doc_file,
        pa.ipc.new_stream(doc_file, _DOC_ID_SCHEMA) as doc_id_writer,
    ):
        offset_file.write(bytes(8))
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.encode(chunk["text"])
            token_file.write(ids.astype(f"<u{id_bytes}"))
            offset_file.write((offsets[1:] + n_tokens).astype("<u8"))
            doc_id_writer.write_batch(
                pa.record_batch([chunk["doc_id"]], schema=_DOC_ID_SCHEMA)
            )
            n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(ids)
    yield {
        "position": partition_id,
        "shard": shard,
        "id_bytes": id_bytes,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def write_token_files(
    docs: DataFrame,
    folder: str,
    config: TokenizerConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text without truncation and write the shards to a folder that has no manifest yet.

    Null or empty text encodes to just the end-of-document token. Null ids sort first, rows with the same id are
    ordered by text hash, and duplicate rows are preserved. Empty input produces an empty manifest.
    """
    if FileSystem(docs.sparkSession, folder).exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    get_encoder = config.encoder_source(docs.sparkSession)
    id_bytes = 2 if config.largest_id < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            list(_write_shard(batches, folder, get_encoder(), id_bytes)),
            _MANIFEST_SCHEMA,
        )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_texts(docs, id_column, text_column)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    preceding_shards = Window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_columns = {"document_base": "n_documents", "token_base": "n_tokens"}
    prefix_sums = {
        base: coalesce(F.sum(count).over(preceding_shards), lit(0))
        for base, count in count_columns.items()
    }
    sorted_docs.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).withColumns(prefix_sums).write.parquet(f"{folder}/manifest")


def _read_shard(folder: str, shard: dict) -> Iterator[pa.RecordBatch]:
    path_prefix = f"{folder}/{shard['shard']}"
    n_docs_read = 0
    with (
        shared_files.MappedArray(
            f"{path_prefix}.tokens", f"<u{shard['id_bytes']}"
        ) as tokens,
        shared_files.MappedArray(f"{path_prefix}.offsets", "<u8") as doc_offsets,
        shared_files.open_file(f"{path_prefix}.docs") as doc_file,
    ):
        for docs in pa.ipc.open_stream(doc_file):
            offsets = doc_offsets.read(n_docs_read, n_docs_read + len(docs) + 1).astype(
                "int64"
            )
            ids = tokens.read(offsets[0], offsets[-1]).astype("<u4")
            n_docs_read += len(docs)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "start": offsets[:-1] + shard["token_base"],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "ids": to_binary_array(ids, offsets - offsets[0]),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, regardless of the integer width on disk.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder, shard)

    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = manifest.repartition(max(1, manifest.count()))
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
