"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998), trained with Spark.

The models use UTF-8 byte n-grams, so they need no tokenizer or pruning, have no out-of-vocabulary words, and work for
scripts written without spaces.

Each n-gram is stored with two log values: its *gain* over the backed-off probability, and its *backoff* weight as a
context. A byte's log-probability is the uniform log-probability, plus the gains of the n-grams that end with it, plus
the backoffs of their contexts. Missing entries contribute zero. Because the terms are independent, they can be looked
up separately: the most frequent (*resident*) n-grams in sorted arrays broadcast to every task, and the rest with a
join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    forall,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rowproof.llm.batches import iter_chunks, lengths_to_offsets
from rowproof.llm.byte_ngrams import (
    ALPHABET_SIZE,
    MAX_ORDER,
    group_by_language,
    low_bytes_mask,
    ngram_key,
    ngram_keys,
    pack_ngrams,
)
from rowproof.llm.documents import text_or_empty
from rowproof.llm.frequencies import commonest
from rowproof.operators.joins import MAX_BROADCAST_BYTES, lookup_join, salted_join
from rowproof.operators.reshape import union_all
from rowproof.sources.outputs import OutputFolder
from rowproof.sources.scratch import stage, create_temp_folder

ORDER = 5
# One int64 key and two float32 log values.
_ENTRY_BYTES = 16
MAX_RESIDENT_NGRAMS = MAX_BROADCAST_BYTES // _ENTRY_BYTES
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_NGRAMS_PER_SHARD = 2**16
_MAX_PENDING_COUNTS = 2**21
_SCORE_SCHEMA = "struct<n_bytes: bigint, log_probability: double, gains: array<bigint>, backoffs: array<bigint>>"


def language_code(column: str | Column | None) -> Column:
    """Hash a language column to a numeric code. Nulls, empty strings and ``column=None`` all map to the same code."""
    return xxhash64(text_or_empty(lit(None) if column is None else column))


def _sum_counts(counts: Sequence[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(counts).group_by(
        ["language", "gram"], use_threads=False
    )
    return (
        grouped.aggregate([("seen", "sum")])
        .rename_columns({"seen_sum": "seen"})
        .to_batches()
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count occurrences (``seen``) of each highest-order ``gram`` per ``language``, with map-side pre-aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for chunk in iter_chunks(batches):
            for language, row_indices in group_by_language(chunk["language"]):
                grams, freqs = np.unique(
                    pack_ngrams(chunk["text"].take(row_indices), order)[0],
                    return_counts=True,
                )
                pending.append(
                    pa.record_batch(
                        {
                            "language": np.full(len(freqs), language),
                            "gram": grams,
                            "seen": freqs,
                        }
                    )
                )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from _sum_counts(pending)
                pending = []
        yield from _sum_counts(pending) if pending else ()

    partial_counts = texts.mapInArrow(
        count_partition, "language bigint, gram bigint, seen bigint"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("seen").alias("seen"))


def _compute_adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every ``length``. For lower orders, ``count`` is the number of distinct preceding bytes."""
    levels = [
        stage(raw_counts, "ngrams").withColumns(
            {"count": col("seen"), "length": lit(order)}
        )
    ]
    for length in range(order - 1, 0, -1):
        suffixes = levels[-1].groupBy(
            "language", col("gram").bitwiseAND(low_bytes_mask(length)).alias("gram")
        )
        suffix_counts = suffixes.agg(
            F.sum("seen").alias("seen"), count("*").alias("count")
        )
        levels.append(suffix_counts.withColumn("length", lit(length)))
    return stage(union_all(levels), "adjusted-counts")


def _compute_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` per language and length from the counts-of-counts for 1 to 4."""
    n = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    y = try_divide(n[1], n[1] + 2 * n[2])
    estimates = array(
        *[k - (k + 1) * y * try_divide(n[k + 1], n[k]) for k in (1, 2, 3)]
    )
    is_valid = forall(estimates, lambda discount: discount > 0)
    discounts = when(is_valid, estimates).otherwise(lit(list(FALLBACK_DISCOUNTS)))
    return counts.groupBy("language", "length").agg(discounts.alias("discounts"))


def _build_entries(counts: DataFrame, order: int) -> DataFrame:
    """Compute the ``key``, ``gain``, ``backoff`` and frequency (``seen``) of each n-gram and context."""
    with_discounts = lookup_join(
        counts, _compute_discounts(counts), ["language", "length"], "inner"
    )
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    # No key skew: a context has at most one continuation per byte value, and a suffix at most one extension.
    by_context = Window.partitionBy("language", "length", shiftright("gram", 8))
    total = F.sum("count").over(by_context)
    weights = {
        "own": (col("count") - discount) / total,
        "backoff": F.sum(discount).over(by_context) / total,
    }
    weighted = stage(
        with_discounts.withColumns(weights).drop("discounts", "count"),
        "discounted-ngrams",
    )

    levels = [
        weighted.where(col("length") == 1).withColumn("lower", lit(1 / ALPHABET_SIZE))
    ]
    for length in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            "language", "gram AS suffix", "own + backoff * lower AS lower"
        )
        suffix = col("gram").bitwiseAND(low_bytes_mask(length - 1))
        higher_order = weighted.where(col("length") == length).withColumn(
            "suffix", suffix
        )
        levels.append(
            higher_order.join(lower_order.hint("merge"), ["language", "suffix"]).drop(
                "suffix"
            )
        )

    stack_args = "gram, length, log1p(own / (backoff * lower)), NULL, shiftright(gram, 8), length - 1, NULL, ln(backoff)"
    terms = union_all(levels).selectExpr(
        "language", "seen", f"stack(2, {stack_args}) AS (gram, length, gain, backoff)"
    )
    by_key = terms.groupBy(
        ngram_key(col("language"), col("gram"), col("length")).alias("key")
    )
    log_terms = [
        coalesce(F.max(name), lit(0.0)).cast("float").alias(name)
        for name in ("gain", "backoff")
    ]
    return stage(by_key.agg(*log_terms, F.sum("seen").alias("seen")), "ngram-entries")


def _build_shards(
    entries: DataFrame, resident_ngrams: int
) -> tuple[DataFrame, int, int]:
    """Shard entries by key range into sorted arrays. Return the shards and the resident and non-resident counts."""
    is_resident, n_resident, n_joined = commonest(entries, "seen", resident_ngrams)
    resident_bits, joined_bits = (
        max(1, (n // _NGRAMS_PER_SHARD).bit_length()) for n in (n_resident, n_joined)
    )
    shard = when(is_resident, shiftright("key", 64 - resident_bits)).otherwise(
        shiftright("key", 64 - joined_bits)
    )
    arrays = entries.groupBy(is_resident.alias("resident"), shard.alias("shard")).agg(
        sort_array(collect_list(struct("key", "gain", "backoff"))).alias("entries")
    )
    shards = arrays.select(
        "resident", "shard", "entries.key", "entries.gain", "entries.backoff"
    )
    return shards, n_resident, n_joined


class _SortedArrays(NamedTuple):
    """The resident entries sorted by key, followed by an all-zero sentinel entry for lookup misses."""

    key: np.ndarray
    gain: np.ndarray
    backoff: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if missing. Keys are searched in sorted order for CPU cache locality."""
        sort_order = np.argsort(keys)
        indices = np.empty(len(keys), np.int64)
        indices[sort_order] = np.searchsorted(self.key[:-1], keys[sort_order])
        return np.where(self.key[indices] == keys, indices, -1)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _iter_suffix_keys(
    language: int, grams: np.ndarray, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct suffix keys and each n-gram's index into them, for each of the descending ``lengths``."""
    suffix_ids = np.arange(len(grams))
    for length in lengths:
        grams, codes = _dictionary_encode(grams & low_bytes_mask(length))
        suffix_ids = codes[suffix_ids]
        yield ngram_keys(language, grams, length), suffix_ids


def _score_batch(
    arrays: _SortedArrays,
    language: int,
    texts: pa.Array,
    order: int,
    emit_missing: bool,
) -> pa.StructArray:
    """Return each text's partial log-probability from resident entries and, optionally, the keys not found in them."""
    grams, sizes = pack_ngrams(texts, order)
    distinct, codes = _dictionary_encode(grams)
    bounds = lengths_to_offsets(sizes)
    log_probs = np.full(len(distinct), -math.log(ALPHABET_SIZE))
    missing_keys = []
    # The suffixes and contexts of a resident n-gram are at least as frequent, so they are also resident.
    rare_positions = np.flatnonzero(
        (arrays.find(ngram_keys(language, distinct, order)) < 0)[codes]
        if emit_missing
        else []
    )
    for terms, shift in ((arrays.gain, 0), (arrays.backoff, 1)):
        lookup_keys, miss_masks = [], []
        for keys, suffix_ids in _iter_suffix_keys(
            language, distinct >> 8 * shift, range(order - shift, -shift, -1)
        ):
            indices = arrays.find(keys)
            rare_suffix_ids = suffix_ids[codes[rare_positions]]
            log_probs += terms[indices][suffix_ids]
            lookup_keys.append(keys[rare_suffix_ids])
            miss_masks.append(indices[rare_suffix_ids] < 0)
        is_missing = np.stack(miss_masks, axis=1)
        offsets = lengths_to_offsets(is_missing.sum(axis=1))[
            np.searchsorted(rare_positions, bounds)
        ]
        missing_keys.append(
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.stack(lookup_keys, axis=1)[is_missing]
            )
        )
    fields = [sizes - 1, np.add.reduceat(log_probs[codes], bounds[:-1]), *missing_keys]
    return pa.StructArray.from_arrays(
        fields, ["n_bytes", "log_probability", "gains", "backoffs"]
    )


@dataclass(frozen=True)
class NgramModel:
    """A persisted model. Each row of ``shards`` has a sorted ``key`` array and parallel ``gain``/``backoff`` arrays."""

    shards: DataFrame
    order: int
    resident_ngrams: int
    joined_ngrams: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load the latest model published in ``folder``."""
        release = OutputFolder(spark, folder).latest("shards")
        return cls(release.read("shards"), **release.read_json("model"))

    def _resident_score(self, text: Column, language: Column) -> Column:
        order = self.order
        emit_missing = self.joined_ngrams > 0
        shards = self.shards.where("resident").toArrow().sort_by("shard")
        columns = (
            shards[name].combine_chunks().flatten().to_numpy()
            for name in _SortedArrays._fields
        )
        broadcast = self.shards.sparkSession.sparkContext.broadcast(
            [np.pad(values, (0, 1)) for values in columns]
        )

        def score(texts: pa.Array, languages: pa.Array) -> pa.Array:
            arrays = _SortedArrays(*broadcast.value)
            scores = []
            positions = []
            for code, row_indices in group_by_language(languages):
                chunks = iter_chunks(
                    [pa.record_batch({"text": texts.take(row_indices)})]
                )
                scores += [
                    _score_batch(arrays, code, chunk["text"], order, emit_missing)
                    for chunk in chunks
                ]
                positions.append(row_indices)
            return pa.concat_arrays(scores).take(np.argsort(np.concatenate(positions)))

        return arrow_udf(score, _SCORE_SCHEMA)(text, language)

    def _with_joined_terms(self, scored: DataFrame) -> DataFrame:
        scored = stage(
            scored.withColumn("row", monotonically_increasing_id()), "resident-scores"
        )
        lookups = scored.select(
            "row",
            size("gains").alias("n_gains"),
            posexplode(concat("gains", "backoffs")),
        )
        lookups = lookups.selectExpr("row", "col AS key", "pos < n_gains AS is_gain")
        non_resident = self.shards.where("NOT resident").select(
            inline(arrays_zip("key", "gain", "backoff"))
        )
        matched = salted_join(lookups, non_resident.hint("merge"), ["key"], "inner")
        term_sums = matched.groupBy("row").agg(
            expr("sum(IF(is_gain, gain, backoff)) AS joined")
        )
        joined = scored.join(term_sums.hint("merge"), "row", "left")
        return joined.withColumn(
            "log_probability", expr("log_probability + coalesce(joined, 0)")
        )

    def score(
        self,
        docs: DataFrame,
        passthrough: Column,
        text_column: str = "text",
        language_column: str | None = "lang",
    ) -> DataFrame:
        """Return each text's ``n_bytes`` and natural ``log_probability``, with ``passthrough`` as ``carried``.

        The end-of-text marker is scored as an extra byte, and is the only byte scored for a null or empty text. For
        languages not seen in training, every byte has uniform probability.
        """
        score = self._resident_score(
            text_or_empty(text_column), language_code(language_column)
        )
        scored = docs.select(passthrough.alias("carried"), score.alias("score")).select(
            "carried", "score.*"
        )
        if self.joined_ngrams:
            scored = self._with_joined_terms(scored)
        return scored.select("carried", "n_bytes", "log_probability")


def train_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    text_column: str = "text",
    language_column: str | None = "lang",
    order: int = ORDER,
    resident_ngrams: int = MAX_RESIDENT_NGRAMS,
) -> NgramModel:
    """Count all n-grams, smooth the counts, and publish the model to ``folder`` (a temporary folder by default).

    At most ``resident_ngrams`` entries are broadcast during scoring. This limit affects shuffle volume but never the
    results. Duplicate rows are each counted, and empty input produces an empty model with uniform probabilities.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    spark = docs.sparkSession
    texts = docs.select(
        language_code(language_column).alias("language"),
        text_or_empty(text_column).alias("text"),
    )
    entries = _build_entries(
        _compute_adjusted_counts(_count_ngrams(texts, order), order), order
    )
    shards, n_resident, n_joined = _build_shards(entries, resident_ngrams)
    metadata = {
        "order": order,
        "resident_ngrams": n_resident,
        "joined_ngrams": n_joined,
    }
    with OutputFolder(
        spark, folder or create_temp_folder(spark, "ngram-model")
    ).publish("model") as release:
        release.write_json("model", metadata)
        return NgramModel(release.write("shards", shards), **metadata)
