"""Batch BM25 search that ranks all documents for many queries, reusing partial sums for terms that queries share.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with only A-Z lowercased. Scores are
integers, so summation order cannot affect the ranking.

A single scan of the texts materializes each document's length and its term frequencies for the query terms. Queries are
then processed in size-bounded blocks, and each block's ``SharingDag`` is evaluated over those counts. Texts and postings
are never shuffled: only each task's document frequencies and its top-k documents per query are.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from rowproof.functions.names import column
from rowproof.functions.text import ascii_lower
from rowproof.llm.batches import (
    to_binary_array,
    buffers,
    iter_chunks,
    lengths_to_offsets,
)
from rowproof.llm.documents import null_safe_id_key, text_or_empty, select_texts
from rowproof.llm.shared_terms import SharingDag, mine_shared_sets
from rowproof.operators.joins import lookup_join, measured
from rowproof.operators.reshape import union_all
from rowproof.operators.rows import top_n_per_group
from rowproof.sources.scratch import stage

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_BYTES = 2 * 1024 * 1024
VOCABULARY_BYTES = 8 * 1024 * 1024
# Byte lookup table that lowercases term characters and maps delimiters to a space.
_FOLDED = np.frombuffer(
    bytes(
        b if b > 127 or chr(b) in string.ascii_letters + string.digits else 32
        for b in range(256)
    ).lower(),
    np.uint8,
)
_CELLS_AT_ONCE = 2**22
_TASKS_PER_MERGE = 256


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        idfs = (
            math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
            for df in doc_freqs.tolist()
        )
        return np.fromiter(idfs, np.int64, len(doc_freqs))

    def length_factors(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length normalization factors in percent. Uses Python integers to avoid overflow on huge corpora."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturations(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return saturated term frequencies, in millionths."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length``, in-vocabulary ``terms`` and their ``counts``, skipping zero-length documents."""
    vocabulary_bc = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            data, offsets = buffers(chunk["text"])
            term_lists = pc.ascii_split_whitespace(
                to_binary_array(_FOLDED[data], offsets).view(pa.string())
            )
            terms = term_lists.flatten()
            row_indices = pc.list_parent_indices(term_lists).to_numpy()
            lengths = np.bincount(
                row_indices[pc.binary_length(terms).to_numpy() > 0],
                minlength=len(chunk),
            )
            term_ids = (
                pc.index_in(terms, value_set=vocabulary_bc.value)
                .fill_null(-1)
                .to_numpy()
            )
            postings, counts = np.unique(
                (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
            )
            list_offsets = lengths_to_offsets(
                np.bincount(postings >> 32, minlength=len(chunk))
            ).astype(np.int32)
            arrays = [
                pa.ListArray.from_arrays(list_offsets, values.astype(np.int32))
                for values in (postings, counts)
            ]
            result = pa.record_batch(
                [chunk["doc_id"], lengths, *arrays],
                ["doc_id", "length", "terms", "counts"],
            )
            yield result.filter(lengths > 0)

    schema = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
    return stage(texts.mapInArrow(count_partition, schema), "term-counts")


class _CorpusStats(NamedTuple):
    """The ``_count_terms`` output for one vocabulary, plus the corpus-level statistics needed for scoring."""

    vocabulary: pa.Array
    counts: DataFrame
    frequencies: np.ndarray
    n_documents: int
    n_terms: int


def _read_corpus(texts: DataFrame, vocabulary: pa.Array) -> _CorpusStats:
    counts = _count_terms(texts, vocabulary)
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    docs_per_term = (
        counts.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs[docs_per_term["term"].to_numpy()] = docs_per_term["count"].to_numpy()
    return _CorpusStats(
        vocabulary, counts, doc_freqs, *counts.agg(count("*"), F.sum("length")).first()
    )


def _group_blocks_by_scan(
    blocks: Sequence[DataFrame], vocabulary_bytes: int
) -> Iterator[tuple[pa.Array, list[DataFrame]]]:
    """Yield ``(vocabulary, blocks)`` groups that can share a scan. Vocabulary size grows far slower than block count."""
    vocabulary, group = pa.array([], pa.string()), []
    for block in blocks:
        block_terms = (
            block.select("terms")
            .toArrow()["terms"]
            .combine_chunks()
            .flatten()
            .cast(pa.string())
            .unique()
        )
        merged_terms = pa.concat_arrays([vocabulary, block_terms]).unique()
        if group and merged_terms.nbytes > vocabulary_bytes:
            yield vocabulary, group
            merged_terms, group = block_terms, []
        vocabulary, group = merged_terms, [*group, block]
    yield vocabulary, group


class _TopKAccumulator:
    """Tracks the top ``k`` documents per query within a single task."""

    def __init__(self, n_queries: int, k: int):
        self._k = k
        self._needed = np.ones(n_queries, np.int64)
        self.rows = pa.table(
            {name: pa.array([], pa.int64()) for name in ("query", "doc_id", "score")}
        )

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        # Include documents tied with the k-th score so that doc_id can break the tie.
        over_limit = np.flatnonzero(
            (scores >= self._needed[:, None]).sum(axis=1) > self._k
        )
        if len(over_limit):
            self._needed[over_limit] = np.partition(scores[over_limit], -self._k)[
                :, -self._k
            ]
        query_ids, doc_indices = np.nonzero(scores >= self._needed[:, None])
        candidates = pa.table(
            [query_ids, doc_ids.take(doc_indices), scores[query_ids, doc_indices]],
            self.rows.schema,
        )
        rows = pa.concat_tables([self.rows, candidates]).combine_chunks()
        rows = rows.sort_by(
            [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
        )
        query_ids = rows["query"].to_numpy()
        ranks = np.arange(1, len(rows) + 1) - np.searchsorted(query_ids, query_ids)
        self._needed[query_ids[ranks == self._k]] = rows["score"].to_numpy()[
            ranks == self._k
        ]
        self.rows = rows.filter(ranks <= self._k)


def _top_k_per_partition(
    corpus: _CorpusStats, dag_terms: pa.Array, dag: SharingDag, k: int, bm25: Bm25
) -> DataFrame:
    """Score every document against every ``query`` in the DAG and return each partition's top ``k`` per query."""
    vocabulary, counts, doc_freqs, n_documents, n_terms = corpus
    weights = bm25.weights(
        doc_freqs[pc.index_in(dag_terms, value_set=vocabulary).to_numpy()], n_documents
    )
    dag_term_ids = pc.index_in(vocabulary, value_set=dag_terms).fill_null(-1).to_numpy()
    scoring_bc = counts.sparkSession.sparkContext.broadcast(
        (tuple(dag), weights, dag_term_ids)
    )
    step = max(1, _CELLS_AT_ONCE // max(dag.n_sums, len(dag.takers)))

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_dag, term_weights, vocab_to_dag = (
            SharingDag(*scoring_bc.value[0]),
            *scoring_bc.value[1:],
        )
        top_k = _TopKAccumulator(local_dag.n_queries, k)
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            term_ids = vocab_to_dag[chunk["terms"].flatten().to_numpy()]
            postings = (
                term_ids,
                pc.list_parent_indices(chunk["terms"]).to_numpy(),
                chunk["counts"].flatten().to_numpy(),
            )
            terms, doc_indices, term_freqs = (
                field[term_ids >= 0].astype(np.int64) for field in postings
            )
            length_factors = bm25.length_factors(
                chunk["length"].to_numpy(), n_documents, n_terms
            )
            term_scores = term_weights[terms] * bm25.saturations(
                term_freqs, length_factors[doc_indices]
            )
            top_k.offer(
                local_dag.scores(doc_indices, terms, term_scores, len(chunk)),
                chunk["doc_id"],
            )
        yield from top_k.rows.to_batches()

    return counts.mapInArrow(
        rank_partition, "query bigint, doc_id bigint, score bigint"
    )


def _search_block(
    corpus: _CorpusStats, block: DataFrame, k: int, bm25: Bm25
) -> DataFrame:
    queries = block.select("item_id", "terms").toArrow()
    term_lists = queries["terms"].combine_chunks()
    encoded = term_lists.flatten().cast(pa.string()).dictionary_encode()
    dag = mine_shared_sets(
        pa.ListArray.from_arrays(term_lists.offsets, encoded.indices).to_pylist(),
        len(encoded.dictionary),
    )
    partition_top_k = _top_k_per_partition(corpus, encoded.dictionary, dag, k, bm25)

    sort_order = [desc("score"), asc_nulls_last("doc_id")]
    grouped = partition_top_k.withColumn(
        "merge", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    merged = top_n_per_group(grouped, ["query", "merge"], sort_order, k, "place")
    ranked = top_n_per_group(merged, ["query"], sort_order, k, "rank")
    indexed_items = queries.select(["item_id"]).append_column(
        "query", pa.array(np.arange(len(queries)))
    )
    item_lookup = block.sparkSession.createDataFrame(
        indexed_items, block.selectExpr("item_id", "0L AS query").schema
    )
    return ranked.join(broadcast(item_lookup), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    bm25: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
    vocabulary_bytes: int = VOCABULARY_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` positive-scoring documents: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Rows with the same item id (including null) form one item, and an item's terms are deduplicated. Ties are broken by
    ascending ``doc_id``, nulls last. Every row of ``docs`` is a document, including duplicates. A null or empty text has
    no terms, never matches and is excluded from all statistics. If either input is empty, the result is empty. Other
    columns are not read.

    Items are hash-partitioned into blocks of about ``block_bytes`` of terms, and each block reads the staged term
    counts. Blocks share one scan of the texts as long as their combined vocabulary fits in ``vocabulary_bytes``. Items
    are never split or truncated, and neither setting affects the results.
    """
    if k < 1:
        raise ValueError("At least one document per item must be asked for.")
    tokens = regexp_extract_all(
        ascii_lower(text_or_empty(item_text_column)), lit(TERM), 0
    )
    terms = items.select(
        column(item_id_column).alias("item_id"), explode(tokens).alias("term")
    ).distinct()
    queries = measured(
        terms.groupBy("item_id").agg(collect_list("term").alias("terms"))
    )
    n_blocks = max(1, math.ceil(queries.size / block_bytes))
    bucketed = queries.table.withColumn("block", pmod(xxhash64("item_id"), n_blocks))
    blocks = [
        bucketed.where(col("block") == block_id)
        for (block_id,) in bucketed.select("block").distinct().collect()
    ]
    if not blocks:
        return bucketed.selectExpr(
            "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
        )
    texts = select_texts(docs, id_column, text_column)
    results = []
    for vocabulary, group in _group_blocks_by_scan(blocks, vocabulary_bytes):
        corpus = _read_corpus(texts, vocabulary)
        results += [_search_block(corpus, block, k, bm25) for block in group]
    return union_all(results)


def with_matched_terms(
    matches: DataFrame, docs: DataFrame, items: DataFrame
) -> DataFrame:
    """Add sorted ``matched_terms`` and ``coverage`` (the fraction of item terms matched) to stored ``search`` results.

    Scores are only comparable within one item, whereas coverage shows whether an item was copied at all. Inputs must
    use the default column names, and rows with the same id are combined. Only matched documents are tokenized.
    """
    term = explode(
        array_distinct(
            regexp_extract_all(ascii_lower(text_or_empty("text")), lit(TERM), 0)
        )
    ).alias("term")
    item_key = struct("item_id").alias("item")
    doc_key = null_safe_id_key("doc_id").alias("doc")
    keyed_matches = matches.select(item_key, "rank", doc_key, "score")
    matched_docs = lookup_join(
        docs.select(doc_key, "text"),
        keyed_matches.select("doc").distinct(),
        ["doc"],
        "left_semi",
    )
    doc_terms = (
        matched_docs.select("doc", term).distinct().withColumn("shared", col("term"))
    )
    item_terms = lookup_join(
        items.select(item_key, term).distinct(), keyed_matches, ["item"], "inner"
    )
    grouped = lookup_join(item_terms, doc_terms, ["doc", "term"]).groupBy(
        *keyed_matches.columns
    )
    matched_terms = sort_array(collect_list("shared")).alias("matched_terms")
    aggregated = grouped.agg(
        matched_terms, (count("shared") / count("*")).alias("coverage")
    )
    return aggregated.selectExpr(
        "item.item_id", "rank", "doc.id AS doc_id", "score", "matched_terms", "coverage"
    )
