from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from rowproof.llm import queries, queries_sql
from rowproof.llm.byte_ngrams import ngram_key, ngram_keys
from rowproof.llm.kneser_ney import NgramModel, train_ngram_model
from rowproof.llm.quality_rules import (
    QualityThresholds,
    drop_low_quality,
    evaluate_quality,
)
from rowproof.llm.text_statistics import text_statistics
from tests.llm.support import edge_case_rows, corpus, generate_words
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    read_table_rows,
)

PREDICTABLE_BYTES = [byte for byte in range(0xF5) if byte not in (0xC0, 0xC1)] + [0xFF]
ROWS = [(i, " ".join(generate_words(i, 120))) for i in range(60)] + edge_case_rows()


class ReferenceKneserNeyModel:
    """Recursive, dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.discounts = {}
        self.followers = defaultdict(dict)
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            n, estimates = Counter(counts.values()), [0]
            if n[1] and n[2] and n[3]:
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str | None) -> list[bytes]:
        padded = b"\xfe" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / len(PREDICTABLE_BYTES)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return lower_order_prob
        ngram_count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def log_probability(self, text: str | None) -> float:
        return sum(
            count * math.log(self.probability(ngram))
            for ngram, count in Counter(self.ngrams(text)).items()
        )


def compute_text_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_language(doc_id: int | None) -> str | None:
    return None if doc_id is None else ("xx", "yy", None)[doc_id % 3]


def create_corpus_with_languages(spark, rows: list[tuple]):
    return corpus(spark, rows).withColumn(
        "lang", expr("get(array('xx', 'yy', NULL), int(doc_id % 3))")
    )


def test_numpy_ngram_hashes_match_spark(spark):
    ngrams = np.array([0, 1, 0xFEFEFEFE41, 2**56 - 1])
    ngrams_df = create_df(spark, "gram bigint", *[(int(ngram),) for ngram in ngrams])
    hashed_df = ngrams_df.select(ngram_key(lit(-5).cast("bigint"), col("gram"), lit(7)))
    assert [key for (key,) in hashed_df.collect()] == ngram_keys(-5, ngrams, 7).tolist()


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([text for _, text in ROWS[:20]], 3)
    for context in (b"th", b"\xfe\xfe", b"zz", b"ze"):
        assert sum(
            model.probability(context + bytes([byte])) for byte in PREDICTABLE_BYTES
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "resident"),
    [(5, 10**6), (4, 300), (1, 0)],
    ids=["resident", "mixed", "joined"],
)
def test_saved_model_scores_match_reference(spark, out, order, resident):
    train_ngram_model(
        create_corpus_with_languages(spark, ROWS),
        out,
        order=order,
        resident_ngrams=resident,
    )
    model = NgramModel.load(spark, out)
    assert model.resident_ngrams <= resident and bool(model.joined_ngrams) == (
        resident < 10**6
    )
    assert all(keys == sorted(keys) for (keys,) in model.shards.select("key").collect())

    reference_models = {
        language: ReferenceKneserNeyModel(
            [text for i, text in ROWS if get_language(i) == language], order
        )
        for language in ("xx", "yy", None, "unseen")
    }
    eval_rows = [(text, get_language(i)) for i, text in ROWS] + [
        ("Quite new: 123", language) for language in reference_models
    ]
    docs_df = create_df(
        spark,
        "n int, text string, lang string",
        *[(n, *row) for n, row in enumerate(eval_rows)],
    )
    actual = dict(
        collect_sorted_rows(
            model.score(docs_df.repartition(2), col("n")), "carried", "log_probability"
        )
    )
    expected = {
        n: reference_models[language].log_probability(text)
        for n, (text, language) in enumerate(eval_rows)
    }
    assert actual == pytest.approx(expected, rel=1e-5, abs=1e-3)


def test_statistics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "b",
        "é*",
        "<#>",
        "🙂",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "\x1c",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)
    ]
    repetitive_texts = [" ".join(rng.choices("ab", k=size)) for size in range(25)]
    rows = [
        *enumerate(
            [
                *random_texts,
                *repetitive_texts,
                "a a a a a",
                "a a a a a a",
                "x\n \n \nx\nx\r",
            ]
        ),
        *edge_case_rows(),
    ]
    stats_df = (
        corpus(spark, rows)
        .select("doc_id", text_statistics("text").alias("counts"))
        .select("doc_id", "counts.*")
    )
    assert_same_rows(
        collect_sorted_rows(stats_df),
        [(i, *compute_text_statistics(text)) for i, text in rows],
    )


@pytest.mark.parametrize("text", [None, "one two"])
def test_statistics_handle_batch_with_no_five_word_windows(spark, text):
    actual = (
        create_df(spark, "text string", (text,))
        .select(text_statistics("text"))
        .first()[0]
    )
    assert tuple(actual) == compute_text_statistics(text)


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    rng = random.Random(0)

    def generate_noise() -> str:
        return " ".join(rng.randbytes(4).hex() for _ in range(100))

    keywords = " ".join(rng.choices(["th", "er", "on", "an", "in"], k=120))
    outliers = {
        70: generate_noise(),
        71: keywords,
        72: "the same five words again " * 9,
    }
    rows = [
        *ROWS,
        *outliers.items(),
        *((i, generate_noise()) for i in range(100, 140)),
        (200, generate_noise()),
    ]
    language = expr(
        "CASE WHEN doc_id BETWEEN 100 AND 139 THEN 'hex' WHEN doc_id = 200 THEN 'rare' END"
    )
    docs_df = corpus(spark, rows).withColumn("lang", language)
    model = train_ngram_model(docs_df, order=3)
    verdicts = evaluate_quality(docs_df, model).collect()
    reasons = {row["doc_id"]: row["reason"] for row in verdicts}
    assert len(verdicts) == len(rows) and all(
        row["kept"] == (row["reason"] is None) for row in verdicts
    )
    assert [reasons[i] for i in outliers] == [
        "high_perplexity",
        "low_perplexity",
        "repetitive",
    ]
    assert {reasons[i] for i in (900, 901, 902, 906, None)} == {"too_short"}
    assert {reasons[i] for i in (*range(60), *range(100, 140), 200, 903)} == {None}

    thresholds = QualityThresholds()
    no_language_rows = [row for row in verdicts if row["language"] == ""]
    q1, q3 = np.quantile(
        [row["log_perplexity"] for row in no_language_rows], [0.25, 0.75]
    )
    effective_iqr = max(q3 - q1, thresholds.least_range * q3)
    assert no_language_rows[0]["band_low"] == pytest.approx(
        q1 - thresholds.spread_below * effective_iqr
    )
    assert no_language_rows[0]["band_high"] == pytest.approx(
        q3 + thresholds.spread_above * effective_iqr
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 102


def test_empty_table_produces_empty_model_and_no_verdicts(spark):
    empty_df = corpus(spark, [])
    model = train_ngram_model(empty_df, language_column=None, order=2)
    assert evaluate_quality(empty_df, model, language_column=None).isEmpty()
    scores_df = model.score(
        corpus(spark, [(1, "abc")]), col("doc_id"), language_column=None
    )
    assert scores_df.first()["log_probability"] == pytest.approx(
        -4 * math.log(len(PREDICTABLE_BYTES))
    )


def test_drops_low_quality_text_and_keeps_prose_in_sample_corpus(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        verdicts_df, queries_sql.TEXT_STATISTICS, sample_dir, subset=True
    )
    kept_by_doc_id = dict(
        collect_sorted_rows(verdicts_df.where("NOT base_failed"), "doc_id", "kept")
    )
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if row["doc_id"] in kept_by_doc_id
    ]
    assert (
        fmean(kept_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == 1)
        >= 0.97
    )
    assert (
        fmean(kept_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == 0)
        <= 0.5
    )
