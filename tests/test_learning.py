"""Tests for the holdout accuracy and invariants of the trained models."""

from __future__ import annotations

import bisect
from statistics import fmean

import pytest
from pyspark.sql.functions import expr

from rowproof import OutputFolder
from rowproof.learning import columns
from rowproof.learning.classifier import TokenClassifier
from rowproof.operators.joins import measured
from rowproof.queries import learned
from rowproof.sources.tables import read_table
from tests.support import data_dir, create_df, collect_sorted_rows, read_table_rows


def _read_holdout_labels(folder: str, label_col: str) -> dict[int, str]:
    rows = read_table_rows(folder, "catalog_columns")
    return {
        row["column_id"]: row[label_col]
        for row in rows
        if row["fold"] == 0 and row[label_col] is not None
    }


def test_semantic_type_holdout_accuracy(spark, sample_dir):
    predicted = dict(
        collect_sorted_rows(
            learned.learned_semantic_types(spark, sample_dir),
            "column_id",
            "predicted_type",
        )
    )
    assert (
        fmean(
            predicted[key] == label
            for key, label in _read_holdout_labels(sample_dir, "label_type").items()
        )
        >= 0.85
    )


def test_pii_holdout_recall_precision_and_accuracy(spark, sample_dir):
    predicted = dict(
        collect_sorted_rows(
            learned.learned_pii_categories(spark, sample_dir),
            "column_id",
            "predicted_pii",
        )
    )
    pairs = [
        (label, predicted[key])
        for key, label in _read_holdout_labels(sample_dir, "label_pii").items()
    ]
    assert (
        fmean(prediction != "none" for label, prediction in pairs if label != "none")
        >= 0.9
    )
    assert (
        fmean(label != "none" for label, prediction in pairs if prediction != "none")
        >= 0.85
    )
    assert fmean(label == prediction for label, prediction in pairs) >= 0.9


def test_business_domain_holdout_accuracy(spark):
    folder = data_dir("sf0.1")
    predicted = dict(
        collect_sorted_rows(
            learned.learned_business_domain(spark, folder),
            "dataset_id",
            "predicted_domain",
        )
    )
    rows = read_table_rows(folder, "catalog_columns")
    labels = {
        row["dataset_id"]: row["label_domain"]
        for row in rows
        if row["fold"] == 0 and row["label_domain"]
    }
    assert fmean(predicted[key] == label for key, label in labels.items()) >= 0.85


def test_review_priority_holdout_auc(spark):
    folder = data_dir("sf0.1")
    scores = dict(learned.learned_review_priority(spark, folder).collect())
    reviews = sorted(
        read_table_rows(folder, "review_labels"),
        key=lambda row: (row["reviewed_at"], row["review_id"]),
    )
    latest_reviews = {
        row["row_id"]: row
        for row in reviews
        if row["decision"] and row["row_id"] in scores
    }
    accepted, rejected = (
        sorted(
            scores[key]
            for key, row in latest_reviews.items()
            if row["fold"] == 0 and row["decision"] == decision
        )
        for decision in ("accept", "reject")
    )
    concordant_counts = [
        (bisect.bisect_left(accepted, score) + bisect.bisect_right(accepted, score)) / 2
        for score in rejected
    ]
    assert fmean(concordant_counts) / len(accepted) >= 0.78


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (learned.learned_semantic_types, "catalog_columns", "column_id"),
        (learned.learned_pii_categories, "catalog_columns", "column_id"),
        (learned.learned_business_domain, "catalog_columns", "dataset_id"),
        (learned.learned_review_priority, "contacts", "row_id"),
    ],
)
def test_every_row_is_scored(spark, request, tables, query, table, key):
    folder = request.getfixturevalue(tables)
    rows = query(spark, folder).collect()
    assert sorted(row[key] for row in rows) == sorted(
        {row[key] for row in read_table_rows(folder, table)}
    )
    assert all(None not in row and 0 <= row[-1] <= 1 for row in rows)


def test_predictions_are_unaffected_by_holdout_labels_row_order_and_model_reload(
    spark, sample_dir, out
):
    catalog = read_table(spark, sample_dir, "catalog_columns")
    corrupted_catalog = catalog.withColumn(
        "label_type", expr("IF(fold = 0, 'spoiled', label_type)")
    ).repartition(5)
    columns.train_semantic_types(corrupted_catalog).save(OutputFolder(spark, out))
    loaded = TokenClassifier.load(OutputFolder(spark, out))
    baseline = columns.train_semantic_types(catalog)
    predictions = [
        collect_sorted_rows(columns.predict_semantic_types(classifier, catalog))
        for classifier in (loaded, baseline)
    ]
    assert predictions[0] == predictions[1]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], (None, None)), (["only"], ("only", 1.0))]
)
def test_fewer_than_two_labels_give_constant_prediction(spark, out, labels, expected):
    examples = create_df(
        spark,
        "tokens array<string>, label string",
        *[(["a"], label) for label in labels],
    )
    TokenClassifier.train(examples).save(OutputFolder(spark, out))
    classifier = TokenClassifier.load(OutputFolder(spark, out))
    scored = classifier.score(create_df(spark, "tokens array<string>", (["b"],)))
    assert tuple(scored.select(*classifier.likeliest()).first()) == expected


def test_newly_trained_model_scores_in_session_with_observed_metrics(spark):
    examples = create_df(
        spark, "tokens array<string>, label string", (["a"], "first"), (["b"], "second")
    )
    classifier = TokenClassifier.train(measured(examples).table)
    scored = classifier.score(examples.repartition(2))
    assert collect_sorted_rows(scored.select("label", classifier.likeliest()[0])) == [
        ("first", "first"),
        ("second", "second"),
    ]
