"""Tests for secret scanning. All credentials are randomly generated fakes and grant no access."""

from __future__ import annotations

import random
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql.functions import array, col, expr, rand

from rowproof.llm import secret_scan
from rowproof.llm.forest import train_forest
from rowproof.llm.secret_scan import (
    find_candidates,
    scan_for_secrets,
    train_secret_model,
)
from tests.llm.support import edge_case_rows, corpus, generate_words
from tests.support import create_df, physical_plan, collect_sorted_rows

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def _files(ids: range) -> list[tuple]:
    """Generate files in groups of five: one leak, then a harmless commit hash, placeholder, test key and long word."""
    rows = []
    for i in ids:
        value = random.Random(i).randbytes(10 + i % 11).hex()
        lines = [
            f'token = "{value}"',
            f"commit {value}",
            "token = your_token_here",
            f'token = "{value}"',
            "thereonan" * 2,
        ]
        rows.append(
            (
                i,
                " ".join([*generate_words(i, 9), lines[i % 5], *generate_words(-i, 9)]),
                "tests/a.py" if i % 5 == 3 else "app/a.py",
            )
        )
    return rows


def test_candidate_offsets_are_relative_to_full_text(spark):
    texts = [
        "é🙂\x00 pwd='hunter22' at https://a.example/?key=abc123def&b=1",
        "word " * 50_000 + "Ab3" * 6 + "== end",
    ]
    rows = [
        *enumerate(texts),
        (2, None),
        (3, ""),
        (None, "k: value1"),
        (None, "k: value1"),
    ]
    assert collect_sorted_rows(
        find_candidates(corpus(spark, rows)), "doc_id", "start", "value"
    ) == [
        (0, texts[0].index("abc123def"), "abc123def"),
        (0, texts[0].index("hunter22"), "hunter22"),
        (1, 250_000, "Ab3" * 6 + "=="),
        (None, 3, "value1"),
        (None, 3, "value1"),
    ]


def test_forest_learns_xor(spark):
    points_df = spark.range(3000).select(
        "id", array(*(rand(seed) for seed in range(3))).alias("vector")
    )
    points_df = points_df.select(
        "vector",
        expr("(vector[0] > 0.5) != (vector[1] > 0.25) AS label"),
        col("id").alias("seed"),
    )
    forest = train_forest(points_df.where("seed < 2000"), 3, n_trees=12, depth=6)
    is_correct = (forest.probability(col("vector")) > 0.5) == col("label")
    assert points_df.where("seed >= 2000").where(is_correct).count() >= 930

    def predict_tree(node: int, vector: list[float]) -> float:
        while forest.child[node] != node:
            node = forest.child[node] + (
                vector[forest.feature[node]] > forest.threshold[node]
            )
        return forest.share[node]

    for vector, probability in points_df.select(
        "vector", forest.probability(col("vector"))
    ).collect():
        assert probability == pytest.approx(
            fmean(predict_tree(root, vector) for root in range(12))
        )


def _expected_value_features(value: str, dictionary: tuple[str, ...]) -> list[float]:
    char_classes = "".join(
        (
            "a"
            if "a" <= c <= "z"
            else "A" if "A" <= c <= "Z" else "9" if c.isdigit() else "-"
        )
        for c in value
    )
    transitions = [
        first + second for first, second in pairwise(char_classes) if first != second
    ]
    length = max(len(value), 1)
    matched_chars = position = 0
    while position < len(value):
        longest_match = max(
            (
                len(word)
                for word in dictionary
                if value.lower().startswith(word, position)
            ),
            default=0,
        )
        matched_chars, position = matched_chars + longest_match, position + max(
            longest_match, 1
        )
    letter_digit_transitions = sum(
        transition.lower() in ("a9", "9a") for transition in transitions
    )
    counts = (
        len(transitions),
        letter_digit_transitions,
        transitions.count("aA"),
        char_classes.count("9"),
        char_classes.count("-"),
    )
    return [
        length,
        *(count / length for count in counts),
        len(set(value)) / min(length, 64),
        matched_chars / length,
    ]


def test_value_features_match_python_reference(spark):
    rng = random.Random(0)
    dictionary = ("the", "there", "here")
    values = [
        "".join(rng.choices([*"aZ09_+é", "The", "re", "here"], k=size))
        for size in range(1, 90)
    ]
    findings_df = create_df(
        spark, FINDING_SCHEMA, *[(value, None, None, None, None) for value in values]
    )
    for value, vector in findings_df.select(
        "value", secret_scan._build_feature_vector(dictionary)
    ).collect():
        assert vector[:8] == pytest.approx(_expected_value_features(value, dictionary))


def test_filters_false_positives_in_unseen_files(spark):
    train_df, test_df = (
        create_df(
            spark, "doc_id bigint, text string, file string", *_files(range(n, n + 400))
        )
        for n in (0, 400)
    )
    findings_df = find_candidates(train_df, path_column="file").withColumn(
        "is_secret", col("doc_id") % 5 == 0
    )
    edge_cases_df = create_df(
        spark,
        FINDING_SCHEMA,
        (None, None, None, None, False),
        ("unjudged", "", "", "", None),
    )
    model = train_secret_model(
        findings_df.select(*edge_cases_df.columns).union(edge_cases_df)
    )
    scanned_df = scan_for_secrets(test_df, model, path_column="file")
    assert {row["doc_id"] for row in scanned_df.where("is_secret").collect()} == set(
        range(400, 800, 5)
    )
    assert not any(
        keyword in physical_plan(scanned_df) for keyword in ("Python", "Arrow", "UDF")
    )
    assert collect_sorted_rows(
        scan_for_secrets(corpus(spark, edge_case_rows()), model), "doc_id", "is_secret"
    ) == [(907, False)]
    assert scan_for_secrets(corpus(spark, []), model).count() == 0


def test_reports_every_candidate_without_training_data(spark):
    scanned_df = scan_for_secrets(
        corpus(spark, [(1, "k = value1")]),
        train_secret_model(create_df(spark, FINDING_SCHEMA), depth=1),
    )
    assert collect_sorted_rows(scanned_df, "probability", "is_secret") == [(0.5, True)]
