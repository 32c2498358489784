"""Prioritise the review queue by predicting from past reviews which records will be rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, concat, lit, when

from rowproof.functions.names import column
from rowproof.learning.classifier import TokenClassifier
from rowproof.learning.columns import HELD_OUT_FOLD
from rowproof.operators.audit import violates, with_violation_columns
from rowproof.operators.reviews import REJECT, latest_decisions
from rowproof.plans.rules import Rule, row_rules


def extract_record_features(
    records_df: DataFrame, rules: Sequence[Rule], columns: Sequence[str]
) -> DataFrame:
    """Add ``tokens``: the record's source, the rules it violates, and which of ``columns`` are null or empty."""
    tokens = [
        concat(lit("source:"), col("source_id").cast("string")),
        *[when(violates(rule), f"rule:{rule.rule_id}") for rule in row_rules(rules)],
        *[
            when(column(name).isNull(), f"null:{name}").when(
                column(name) == "", f"empty:{name}"
            )
            for name in columns
        ],
    ]
    return with_violation_columns(records_df, rules).select(
        *map(column, records_df.columns), array_compact(array(*tokens)).alias("tokens")
    )


def train_review_priority(
    records_df: DataFrame,
    rules: Sequence[Rule],
    columns: Sequence[str],
    reviews_df: DataFrame,
) -> TokenClassifier:
    """Train a classifier to predict each record's latest decision. Rules are evaluated on reviewed records only."""
    decisions_df = latest_decisions(reviews_df).where(col("fold") != HELD_OUT_FOLD)
    train_df = records_df.join(
        decisions_df.select("row_id", col("decision").alias("label")), "row_id"
    )
    return TokenClassifier.train(extract_record_features(train_df, rules, columns))


def predict_review_priority(
    classifier: TokenClassifier,
    records_df: DataFrame,
    rules: Sequence[Rule],
    columns: Sequence[str],
) -> DataFrame:
    """Return each record's ``reject_score``, the estimated probability that a reviewer would reject it."""
    scored_df = classifier.score(
        extract_record_features(records_df, rules, columns).select("row_id", "tokens")
    )
    return scored_df.select(
        "row_id", classifier.chance_of(REJECT).alias("reject_score")
    )
