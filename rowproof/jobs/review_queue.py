"""Persisted queues of records that need manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from rowproof.operators.audit import (
    violated_rules,
    with_violation_columns,
    filter_rules_by_severity,
)
from rowproof.operators.joins import salted_join
from rowproof.operators.reviews import REVIEW_ORDER, review_queue
from rowproof.plans.rules import Rule
from rowproof.plans.validation import validate_rules
from rowproof.sources.outputs import OutputFolder

_DECISION_SCHEMA = (
    "struct<reviewed_at: timestamp_ntz, review_id: bigint, decision: string>"
)


def run_review_queue(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Publish ``queue``, with one row per record and violated rule, including severity and recommended action."""
    validate_rules(df, rules)
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        return release.write(
            "queue", review_queue(with_violation_columns(df, rules), rules, keys)
        )


def _apply_reviews(queue_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Add the reviews to each record's review count. The stored decision is replaced only by a later one."""
    decision = when(
        col("decision").isNotNull(),
        struct(*REVIEW_ORDER, "decision").cast(_DECISION_SCHEMA),
    )
    updates_df = reviews_df.groupBy("row_id").agg(
        count("*").alias("added"), F.max(decision).alias("newest")
    )
    return queue_df.join(updates_df, "row_id", "left").select(
        "row_id",
        "high_rules",
        (col("review_count") + coalesce("added", lit(0))).alias("review_count"),
        greatest("last_decision", "newest").alias("last_decision"),
    )


def create_queue(df: DataFrame, rules: Sequence[Rule], output: OutputFolder) -> None:
    """Publish a ``queue`` of records that violate a high-severity rule, reapplying any previously merged reviews."""
    validate_rules(df, rules)
    high_severity_rules = filter_rules_by_severity(rules, "high")
    queue_df = with_violation_columns(df, high_severity_rules).select(
        "row_id",
        violated_rules(high_severity_rules).alias("high_rules"),
        lit(0).cast("bigint").alias("review_count"),
        lit(None).cast(_DECISION_SCHEMA).alias("last_decision"),
    )
    queue_df = queue_df.where(col("high_rules") != "")
    if output.has("reviews"):
        queue_df = _apply_reviews(queue_df, output.appended("reviews"))
    with output.publish("open") as release:
        release.write_all(queue=queue_df, records=df.select("row_id"))


def merge_reviews(reviews_df: DataFrame, output: OutputFolder) -> None:
    """Merge new reviews into the stored queue, deduplicating on ``review_id``. Reviews may arrive out of order.

    Reviews with no matching record are appended to ``unknown_reviews``.
    """
    new_reviews_df = reviews_df.dropDuplicates(["review_id"])
    if output.has("reviews"):
        new_reviews_df = new_reviews_df.join(
            output.appended("reviews"), "review_id", "left_anti"
        )
    with output.publish("reviews") as release:
        new_reviews_df = release.write("reviews", new_reviews_df)
        release.write_all(
            queue=_apply_reviews(output.current("queue"), new_reviews_df),
            unknown_reviews=salted_join(
                new_reviews_df, output.current("records"), ["row_id"], "left_anti"
            ),
        )


def get_queue_status(output: OutputFolder) -> DataFrame:
    """Return the stored queue with each record's latest decision as ``status``, or 'open' if it has none."""
    return output.current("queue").select(
        "row_id",
        "high_rules",
        "review_count",
        coalesce("last_decision.decision", lit("open")).alias("status"),
        col("last_decision.reviewed_at").alias("decided_at"),
    )
