"""Rule-based quality filters that need no labels: reject short, repetitive and perplexity-outlier documents.

Boilerplate and keyword spam have lower perplexity than normal prose and noise has higher, so each language gets a
band with both a lower and an upper bound. The bounds are interquartile range (IQR) fences rather than fixed
percentiles, so very few documents are dropped from a clean corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, struct, when

from rowproof.functions.names import column
from rowproof.llm.documents import text_or_empty, exclude_ids
from rowproof.llm.kneser_ney import NgramModel
from rowproof.llm.text_statistics import STATISTICS, text_statistics
from rowproof.operators.joins import lookup_join
from rowproof.operators.quantiles import exact_quantiles
from rowproof.sources.scratch import stage


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base rules and the per-language perplexity bands.

    Perplexity is normalised per word, or ``per_byte`` for scripts without spaces; end of text counts as one extra unit.
    On a log scale, the band extends ``spread_below`` IQRs below Q1 and ``spread_above`` IQRs above Q3. The IQR is
    floored at ``least_range`` times Q3, so that many duplicates cannot collapse the band. Languages with fewer than
    ``least_documents`` documents get no band.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    per_byte: bool = False
    spread_below: float = 3.0
    spread_above: float = 3.0
    least_range: float = 0.05
    least_documents: int = 30


def compute_perplexity_bands(
    scores: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute ``band_low`` and ``band_high`` per ``language`` from the exact quartiles of ``log_perplexity``."""
    values = scores.select("language", col("log_perplexity").alias("value"))
    quartiles = exact_quantiles(values, ["language"], q1=0.25, q3=0.75)
    iqr = greatest(col("q3") - col("q1"), limits.least_range * col("q3"))
    return quartiles.where(col("population") >= limits.least_documents).select(
        "language",
        (col("q1") - limits.spread_below * iqr).alias("band_low"),
        (col("q3") + limits.spread_above * iqr).alias("band_high"),
    )


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str | None = "lang",
    limits: QualityThresholds = QualityThresholds(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics``, ``base_failed``, ``kept``, rejection ``reason`` and band.

    The reason is the first of 'too_short', 'repetitive', 'low_perplexity' and 'high_perplexity' that applies; band
    bounds are inclusive. Pass ``bands`` to reuse those of an earlier corpus instead of computing them from ``docs``.
    Null or empty text is too short, a null language is treated as an empty string, and languages without a band are
    checked against the base rules only. Duplicate rows are each counted and evaluated, other columns are not read, and
    empty input gives an empty result.
    """
    metadata = struct(
        column(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(lit(None) if language_column is None else language_column).alias(
            "language"
        ),
        text_statistics(text_column).alias("statistics"),
    )
    n_units = col("n_bytes" if limits.per_byte else "carried.statistics.n_words") + 1
    log_perplexity = (-col("log_probability") / n_units).alias("log_perplexity")
    scored = model.score(docs, metadata, text_column, language_column).select(
        "carried.*", log_perplexity
    )
    scores = stage(
        scored.select("doc_id", "statistics.*", "language", "log_perplexity"), "scores"
    )
    is_too_short = col("n_words") < limits.min_words
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    reason = (
        when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(col("log_perplexity") < col("band_low"), "low_perplexity")
        .when(col("log_perplexity") > col("band_high"), "high_perplexity")
    )
    return lookup_join(
        scores,
        compute_perplexity_bands(scores, limits) if bands is None else bands,
        ["language"],
    ).select(
        "doc_id",
        *STATISTICS,
        (is_too_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "language",
        "log_perplexity",
        "band_low",
        "band_high",
    )


def drop_low_quality(
    docs: DataFrame,
    model: NgramModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str | None = "lang",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Drop every row whose id matches a rejected document, preserving all columns."""
    results = evaluate_quality(
        docs, model, id_column, text_column, language_column, limits
    )
    return exclude_ids(docs, id_column, results.where("NOT kept"))
