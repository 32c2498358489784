"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rowproof.llm.batches import to_binary_array, iter_chunks, lengths_to_offsets
from rowproof.llm.bin_packing import pack
from rowproof.llm.documents import select_texts
from rowproof.llm.tokenization import TokenizerConfig
from rowproof.sources.scratch import stage

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def split_into_chunks(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append the end token and split into chunks of ``capacity``. Only the first may be shorter.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``
    (token ids as little-endian uint32 bytes). An empty or null text yields one chunk containing only the end token.
    """
    get_encoder = tokenizer_config.encoder_source(docs.sparkSession)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            token_ids, offsets = get_encoder().encode(batch["text"])
            chunk_counts = -(-np.diff(offsets) // capacity)
            rows = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = (
                np.arange(len(rows)) - lengths_to_offsets(chunk_counts)[rows]
            )
            chunk_offsets = np.concatenate(
                [
                    [0],
                    offsets[rows + 1]
                    - (chunk_counts[rows] - 1 - chunk_indices) * capacity,
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_offsets[:-1] - offsets[rows],
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(token_ids, chunk_offsets),
                }
            )

    return select_texts(docs, id_column, text_column).mapInArrow(
        split_partition, _CHUNK_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int, pool_size: int = 16_384) -> DataFrame:
    """Bin-pack chunks into sequences, adding a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Chunks are pseudorandomly partitioned into pools of about ``pool_size``, so every pool has the same length
    distribution regardless of input order, and no source or id can cause skew. Pools are packed independently, which
    wastes less than one sequence per pool. Duplicate rows are each packed. Existing ``sequence_id`` and ``offset``
    columns are overwritten, and all other columns are preserved.
    """
    payload = chunks.drop("sequence_id", "offset")
    with_row_id = payload.select(
        "length",
        struct("*").alias("fields"),
        monotonically_increasing_id().alias("row"),
    )
    staged = stage(with_row_id, "pieces")
    n_pools = max(1, math.ceil(staged.count() / pool_size))

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("row")
        lengths = pool["length"].to_numpy()
        bins = pack(lengths.tolist(), capacity)
        order = np.concatenate(bins)
        bin_sizes = [len(items) for items in bins]
        bin_ids = np.repeat(np.arange(len(bins)), bin_sizes)
        token_offsets = lengths_to_offsets(lengths[order])
        return pa.table(
            {
                "fields": pool["fields"].take(order),
                "sequence_id": bin_ids * n_pools + key[0].as_py(),
                "offset": token_offsets[:-1]
                - token_offsets[lengths_to_offsets(bin_sizes)[bin_ids]],
            }
        )

    schema = (
        staged.select("fields").schema.add("sequence_id", "long").add("offset", "long")
    )
    # An explicit partition count stops AQE from coalescing pools that are small in bytes but expensive to pack.
    partitioned = staged.withColumn(
        "pool", pmod(xxhash64("row"), lit(n_pools))
    ).repartition(n_pools, "pool")
    return (
        partitioned.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("fields.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``lengths`` in order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_chunks)
    return grouped.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
