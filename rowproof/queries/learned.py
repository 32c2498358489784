"""Queries that train a classifier on labelled rows, save it, and score all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowproof.learning import columns, review_priority
from rowproof.learning.classifier import TokenClassifier
from rowproof.queries.tables import CONTACT_COLUMNS, suite
from rowproof.sources.outputs import OutputFolder
from rowproof.sources.scratch import new_scratch_path
from rowproof.sources.tables import read_table


def _save_classifier(
    spark: SparkSession, classifier: TokenClassifier
) -> TokenClassifier:
    classifier.save(OutputFolder(spark, new_scratch_path(spark, "model")))
    return classifier


def learned_semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the semantic type of each catalog column, including those with uninformative headers."""
    catalog = read_table(spark, data_dir, "catalog_columns")
    return columns.predict_semantic_types(
        _save_classifier(spark, columns.train_semantic_types(catalog)), catalog
    )


def learned_pii_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each catalog column as a direct identifier, an indirect identifier or non-PII."""
    catalog = read_table(spark, data_dir, "catalog_columns")
    return columns.predict_pii_categories(
        _save_classifier(spark, columns.train_pii_categories(catalog)), catalog
    )


def learned_business_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the business domain of each catalog dataset."""
    catalog = read_table(spark, data_dir, "catalog_columns")
    return columns.predict_business_domains(
        _save_classifier(spark, columns.train_business_domains(catalog)), catalog
    )


def learned_review_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each contact is rejected in review."""
    contacts = read_table(spark, data_dir, "contacts")
    labels = read_table(spark, data_dir, "review_labels")
    rules = suite(spark, data_dir)
    classifier = _save_classifier(
        spark,
        review_priority.train_review_priority(contacts, rules, CONTACT_COLUMNS, labels),
    )
    return review_priority.predict_review_priority(
        classifier, contacts, rules, CONTACT_COLUMNS
    )
