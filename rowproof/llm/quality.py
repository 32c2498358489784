"""An NBSVM quality classifier: a support vector machine on Naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented by binary features for its hashed word and word-shape n-grams. Features are scaled by their
log-count ratio between good and bad texts, and a linear model with hinge loss is fitted to the scaled vectors by
dual coordinate descent (Hsieh et al., ICML 2008). Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, struct, xxhash64

from rowproof.functions.names import column
from rowproof.llm.batches import (
    iter_chunks,
    hash_strings,
    splitmix64,
    ngram_hashes,
    lengths_to_offsets,
    sorted_distinct,
    split_words,
)
from rowproof.llm.documents import text_or_empty, select_texts
from rowproof.operators.joins import lookup_join
from rowproof.sources.scratch import stage

# The feature space has two blocks: word n-grams hash below _HASH_BUCKETS, shape n-grams and text length from there up.
_HASH_BITS = 19
_HASH_BUCKETS = 1 << _HASH_BITS
_WORD_NGRAM_ORDERS = (1, 2)
_SHAPE_NGRAM_ORDERS = (1, 2, 3)
# (pattern, replacement) pairs that map runs of a character class to a word-shape symbol. Other characters are kept.
_WORD_SHAPE_PATTERNS = (
    (r"\p{Lu}{2,}", "U"),
    (r"\p{Lu}\p{Ll}+", "C"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{N}+", "9"),
)
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class _SparseFeatures:
    """The distinct feature indices of a batch of texts, in coordinate (COO) format and sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    n_texts: int

    def scaled(self, ratios: np.ndarray) -> np.ndarray:
        """Return the features' log-count ratios, L2-normalised per text and block so long texts don't dominate."""
        values = ratios[self.features]
        block_ids = 2 * self.rows + (self.features >= _HASH_BUCKETS)
        norms = np.sqrt(np.bincount(block_ids, values * values, 2 * self.n_texts))
        return values / np.maximum(norms, 1e-9).astype(np.float32)[block_ids]

    def margins(self, ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                self.rows, self.scaled(ratios) * weights[self.features], self.n_texts
            )
            + weights[-1]
        )


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    words = split_words(texts)
    shapes = pc.replace_substring_regex(words.distinct, r"^\p{Lu}(\P{L}|$)", r"Aa\1")
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    # A word that repeats the previous word gets a distinct shape token.
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    shape_tokens = (
        hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][words.codes]
        + is_repeat
    )
    word_tokens = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    length_buckets = np.ceil(np.log2(words.counts + 1)).astype(np.uint64)

    ngrams = [
        (0, *ngram_hashes(word_tokens, words.rows, n)) for n in _WORD_NGRAM_ORDERS
    ]
    ngrams += [
        (_HASH_BUCKETS, *ngram_hashes(shape_tokens, words.rows, n))
        for n in _SHAPE_NGRAM_ORDERS
    ]
    ngrams.append(
        (
            _HASH_BUCKETS,
            splitmix64(length_buckets + np.uint64(1)),
            np.arange(len(texts)),
        )
    )
    keys = [
        (rows << (_HASH_BITS + 1))
        | offset
        | (hashes.view(np.int64) & (_HASH_BUCKETS - 1))
        for offset, hashes, rows in ngrams
    ]
    unique_keys = sorted_distinct(np.concatenate(keys))
    return _SparseFeatures(
        unique_keys >> (_HASH_BITS + 1),
        (unique_keys & (2 * _HASH_BUCKETS - 1)).astype(np.int32),
        len(texts),
    )


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios, SVM weights (bias last), and the Platt scaling parameters that map margins to scores."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, text: str | Column) -> Column:
        """Return the probability that the whole text is of good quality. Null is scored as an empty string."""
        ratios = self.ratios
        weights = self.weights
        slope = self.slope
        intercept = self.intercept

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = iter_chunks(
                    [pa.record_batch({"text": texts})], limit=1024 * 1024
                )
                margins = [
                    _extract_features(chunk["text"]).margins(ratios, weights)
                    for chunk in chunks
                ]
                yield pa.array(
                    _sigmoid(slope * np.concatenate([[], *margins]) + intercept)
                )

        return quality(text_or_empty(text))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _log_count_ratios(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute log-count ratios. Smoothing is proportional to class size, so unseen features get zero weight."""
    counts = np.zeros((2, 2 * _HASH_BUCKETS))
    for features, label in zip(examples, labels):
        counts[label, features] += 1
    class_sizes = np.bincount(labels, minlength=2)[:, None] + 1
    rates = counts / class_sizes + 2 / class_sizes.min()
    return np.log(rates[1] / rates[0]).astype(np.float32)


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.02,
) -> np.ndarray:
    """Return the weights that minimise ``|w|^2 / 2 + cost * hinge loss`` over sparse (indices, values) vectors."""
    weights = np.zeros(n_features)
    duals = np.zeros(len(vectors))
    squared_norms = [float(values @ values) for _, values in vectors]
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > tolerance:
        max_violation = 0.0
        for i in rng.permutation(len(vectors)):
            indices, values = vectors[i]
            gradient = signs[i] * (weights[indices] @ values) - 1
            dual = min(max(duals[i] - gradient / squared_norms[i], 0.0), cost)
            if step := dual - duals[i]:
                weights[indices] += step * signs[i] * values
                duals[i], max_violation = dual, max(
                    max_violation, abs(step) * squared_norms[i]
                )
    return weights


def _fit_svm(
    examples: list[np.ndarray], labels: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray]:
    ratios = _log_count_ratios(examples, labels)
    # All vectors are views into two shared arrays, and each ends with the bias feature.
    offsets = lengths_to_offsets([len(features) + 1 for features in examples])
    indices = np.full(offsets[-1], 2 * _HASH_BUCKETS, np.int32)
    values = np.ones(offsets[-1], np.float32)
    vectors = [
        (indices[start:end], values[start:end]) for start, end in pairwise(offsets)
    ]
    for features, (row_indices, row_values) in zip(examples, vectors):
        row_indices[:-1], row_values[:-1] = features, _single_text_features(
            features
        ).scaled(ratios)
    return ratios, dual_coordinate_descent(
        vectors, 2 * labels - 1, 2 * _HASH_BUCKETS + 1, cost
    ).astype(np.float32)


def _single_text_features(features: np.ndarray) -> _SparseFeatures:
    return _SparseFeatures(np.zeros(len(features), np.int64), features, 1)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method, regularised towards a slope of 3 for when data is scarce."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([3.0, 0.0])
    params = prior / 3
    for _ in range(50):
        scores = _sigmoid(inputs @ params)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (scores - labels) + params - prior)
        params -= step / max(1.0, np.abs(step).max())
    return float(params[0]), float(params[1])


def _fit_model(sample: pa.Table, cost: float) -> QualityModel:
    order = np.argsort(sample["rank"].to_numpy())
    examples = [sample["features"][int(row)].values.to_numpy() for row in order]
    labels = sample["label"].to_numpy().astype(np.int64)[order]

    # Margins on training data are overconfident, so calibrate on a split that is held out from an initial fit.
    is_held_out = (
        np.arange(len(examples)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    initial_fit = _fit_svm(
        [examples[i] for i in np.flatnonzero(~is_held_out)], labels[~is_held_out], cost
    )
    margins = np.array(
        [
            _single_text_features(examples[i]).margins(*initial_fit)[0]
            for i in np.flatnonzero(is_held_out)
        ]
    )
    return QualityModel(
        *_fit_svm(examples, labels, cost),
        *_fit_platt_scaling(margins, labels[is_held_out]),
    )


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample labelled texts in id-hash order, up to the row and byte limits. ``rank`` gives the sample order."""
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).distinct()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(
        max_examples
    )
    examples = stage(
        lookup_join(texts, sampled_labels, ["doc_id"], "inner").distinct(), "examples"
    )
    ranked = examples.withColumn(
        "rank",
        struct(
            xxhash64("doc_id").alias("draw"), "label", xxhash64("text").alias("hash")
        ),
    )
    sizes = (
        ranked.select("rank", octet_length("text").alias("size"))
        .orderBy("rank")
        .limit(max_examples)
    )
    # An unpartitioned window is safe here: it processes at most max_examples narrow rows.
    cumulative_bytes = F.sum(col("size") + 1).over(Window.orderBy("rank"))
    running_totals = sizes.where(col("size") <= max_bytes).withColumn(
        "bytes", cumulative_bytes
    )
    sample = lookup_join(
        ranked, running_totals.where(col("bytes") <= max_bytes), ["rank"], "inner"
    )
    return sample.select(col("bytes").alias("rank"), "label", "text")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 10_000,
    max_bytes: int = 48 * 1024 * 1024,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model on whole texts, joined on the id column to ``labels`` of 1 (good) or 0 (bad).

    Training uses a deterministic sample of at most ``max_examples`` texts and ``max_bytes`` bytes. Labels that are
    null, not 0 or 1, or missing an id are ignored. Labels are deduplicated, and an id with both labels contributes
    an example to each class. With no training examples, every text scores 0.5.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, limit=1024 * 1024):
            sparse = _extract_features(chunk["text"])
            offsets = lengths_to_offsets(
                np.bincount(sparse.rows, minlength=len(chunk))
            ).astype(np.int32)
            yield chunk.drop_columns("text").append_column(
                "features", pa.ListArray.from_arrays(offsets, sparse.features)
            )

    doc_labels = labels.select(
        column(id_column).cast("bigint").alias("doc_id"),
        column(label_column).cast("int").alias("label"),
    )
    sample = _sample_training_data(
        select_texts(docs, id_column, text_column), doc_labels, max_examples, max_bytes
    )
    model = _fit_model(
        sample.mapInArrow(
            featurise, "rank bigint, label int, features array<int>"
        ).toArrow(),
        cost,
    )
    pa.default_memory_pool().release_unused()
    return model
