"""Score texts with a subword language model and a word-count baseline.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. The model
uses the pieces of an existing vocabulary, is initialized from that vocabulary's scores, and is fitted to the
corpus by expectation maximization (EM) over the distinct words. A text's score is its probability summed over
all segmentations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
)

from rowproof.llm.batches import iter_chunks, lengths_to_offsets, split_words
from rowproof.llm.documents import text_or_empty, select_texts
from rowproof.llm.frequencies import commonest
from rowproof.llm.lattice import Lattices, SubwordModel
from rowproof.operators.joins import salted_join
from rowproof.sources.scratch import stage

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_MAX_COMMON_WORD_LENGTH = 64
_COUNTING_CHUNK_BYTES = 8 * 1024 * 1024
_SCORING_CHUNK_BYTES = 4 * 1024 * 1024
_LATTICE_CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """A subword model and a staged table of each training ``word`` and its ``count``."""

    subwords: SubwordModel
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, limit=_COUNTING_CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )
        yield pa.record_batch(
            {"word": pa.array([_END_TOKEN], words.distinct.type), "count": [len(chunk)]}
        )


def _compute_expected_counts(word_counts: DataFrame, model: SubwordModel) -> np.ndarray:
    """Run the E-step in one pass over the distinct words, collecting at most one row per vocabulary piece."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model.pieces))
        for chunk in iter_chunks(batches, "word", _LATTICE_CHUNK_BYTES):
            piece_counts += Lattices(model, chunk["word"]).expected_counts(
                chunk["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = word_counts.mapInArrow(run_e_step, "piece bigint, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.pieces)
    )


def train_language_model(
    docs: DataFrame,
    vocabulary: SubwordModel,
    text_column: str = "text",
    steps: int = 2,
    prior_pieces: float = 1000.0,
) -> LanguageModel:
    """Count the words in the corpus and fit the vocabulary's weights with ``steps`` EM iterations.

    The original scores act as a prior worth ``prior_pieces`` observations, so no piece gets zero probability. They are
    unchanged with zero steps or empty input. Duplicate rows all count, and a null text contributes only the end token.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    grouped = texts.mapInArrow(_count_words, "word string, count bigint").groupBy(
        "word"
    )
    word_counts = stage(grouped.agg(F.sum("count").alias("count")), "word-counts")
    n_tokens, n_distinct = word_counts.agg(F.sum("count"), count("*")).first()
    model = vocabulary
    for _ in range(steps):
        model = vocabulary.adapted(
            _compute_expected_counts(word_counts, model), prior_pieces
        )
    return LanguageModel(model, word_counts, n_tokens or 0, n_distinct)


def _compute_log_likelihoods(model: SubwordModel, words: pa.Array) -> np.ndarray:
    chunks = iter_chunks(
        [pa.record_batch({"word": words})], "word", _LATTICE_CHUNK_BYTES
    )
    return np.concatenate(
        [[], *(Lattices(model, chunk["word"]).log10_likelihoods() for chunk in chunks)]
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    smoothing: float = 0.1,
    common_words: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

    ``score`` is the log10 probability of the full text under the subword model. ``base_score`` is the log10
    probability under the word counts with additive ``smoothing``, where all unseen words share one out-of-vocabulary
    entry. An empty or null text is scored as just the end token.

    Counts for up to ``common_words`` frequent short words are sent to the executors in the task closure. All other
    words are joined to the staged counts, so this limit affects shuffle size but never the results.
    """
    subwords = model.subwords
    unseen_log_count = math.log10(smoothing)
    short_words = model.word_counts.where(
        octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    common_counts = short_words.where(
        commonest(short_words, "count", common_words).condition
    ).toArrow()
    common_vocab = common_counts["word"].combine_chunks()
    # Both arrays end with a default value, which index -1 selects for words missing from common_vocab.
    gains = np.append(
        np.log10(common_counts["count"].to_numpy() + smoothing) - unseen_log_count, 0.0
    )
    log_likelihoods = np.append(_compute_log_likelihoods(subwords, common_vocab), 0.0)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, limit=_SCORING_CHUNK_BYTES):
            words = split_words(pc.ascii_lower(chunk["text"]))
            n_rows = len(chunk)
            distinct_words = pa.concat_arrays(
                [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
            )
            ends = lengths_to_offsets(words.counts)[1:]
            codes = np.insert(words.codes, ends, len(distinct_words) - 1)
            rows = np.insert(words.rows, ends, np.arange(n_rows))
            vocab_indices = (
                pc.index_in(distinct_words, value_set=common_vocab)
                .fill_null(-1)
                .to_numpy()
            )
            scores = log_likelihoods[vocab_indices]
            scores[vocab_indices < 0] = _compute_log_likelihoods(
                subwords, distinct_words.filter(vocab_indices < 0)
            )
            is_rare = (vocab_indices < 0)[codes]
            rare_offsets = lengths_to_offsets(
                np.bincount(rows[is_rare], minlength=n_rows)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": words.counts + 1,
                    "score": np.bincount(rows, scores[codes], n_rows),
                    "gain": np.bincount(rows, gains[vocab_indices][codes], n_rows),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, distinct_words.take(codes[is_rare])
                    ),
                }
            )

    schema = (
        "doc_id bigint, n_tokens bigint, score double, gain double, rare array<string>"
    )
    scored = select_texts(docs, id_column, text_column).mapInArrow(
        score_partition, schema
    )
    scored = stage(scored.withColumn("row", monotonically_increasing_id()), "scores")
    rare_words = salted_join(
        scored.select("row", explode("rare").alias("word")),
        model.word_counts,
        ["word"],
        "inner",
    )
    rare_stats = rare_words.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + smoothing) - unseen_log_count).alias("rare_gain"),
    )
    unseen_log_prob = unseen_log_count - math.log10(
        model.n_tokens + smoothing * (model.n_distinct + 1)
    )
    doc_stats = scored.withColumn("common_known", col("n_tokens") - size("rare")).drop(
        "rare"
    )
    return doc_stats.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("common_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (
            col("n_tokens") * unseen_log_prob
            + col("gain")
            + coalesce("rare_gain", lit(0.0))
        ).alias("base_score"),
        "score",
    )
