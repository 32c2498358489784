"""Queries that report contact violations by source, company and rule, and support manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowproof.jobs import review_queue as queue_jobs
from rowproof.operators import reports, reviews
from rowproof.queries.tables import CONTACT_KEY, audited_contacts, suite
from rowproof.sources.outputs import OutputFolder
from rowproof.sources.scratch import new_scratch_path
from rowproof.sources.tables import read_table


def top_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's ten most frequent violating values, to distinguish placeholders from one-off typos."""
    return reports.top_violating_values(*audited_contacts(spark, data_dir))


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data quality scorecard for each company."""
    return reports.build_scorecard(
        *audited_contacts(spark, data_dir), "company", CONTACT_KEY
    )


def severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by rule category and severity, with subtotals."""
    return reports.severity_rollup(*audited_contacts(spark, data_dir))


def daily_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule against each daily load and flag the days on which a rule starts failing."""
    return reports.daily_verdicts(*audited_contacts(spark, data_dir), "loaded_at")


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a threshold for each rule so that typical days pass and only anomalous days fail."""
    return reports.calibrate_thresholds(*audited_contacts(spark, data_dir), "loaded_at")


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in flagged contacts for each pair of rules and identify redundant rules."""
    overlap = reports.rule_overlap(*audited_contacts(spark, data_dir))
    return overlap.select(
        "rule_a", "rule_b", "rows_a", "rows_b", "rows_both", "overlap", "redundant"
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts whose outcome would change if the ``contacts_v2`` suite replaced ``contacts_v1``."""
    old_rules = suite(spark, data_dir)
    new_rules = suite(spark, data_dir, "contacts_v2")
    return reports.rule_change_impact(
        read_table(spark, data_dir, "contacts"),
        old_rules,
        new_rules,
        ["row_id", "source_id"],
    )


def sampled_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rule verdicts can be determined from a 10% random sample of contacts."""
    return reports.sampled_verdicts(
        read_table(spark, data_dir, "contacts"), suite(spark, data_dir), "row_id"
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the review queue: one row per contact and violated rule, with the recommended action."""
    contacts = read_table(spark, data_dir, "contacts")
    key_columns = ["row_id", "source_id"]
    queue = queue_jobs.run_review_queue(
        contacts, suite(spark, data_dir), key_columns, new_scratch_path(spark, "queue")
    )
    return queue.select(
        "row_id",
        "rule_id",
        "source_id",
        "severity",
        "recommended_action",
        "target_column",
        "target_value",
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a stratified sample of 20 violations per source and rule, for queues too large to review in full."""
    return reviews.review_sample(
        *audited_contacts(spark, data_dir), "source_id", "row_id"
    )


def review_queue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue contacts with high-severity violations, merge existing review decisions and return the queue status."""
    output = OutputFolder(spark, new_scratch_path(spark, "queue"))
    queue_jobs.create_queue(
        read_table(spark, data_dir, "contacts"), suite(spark, data_dir), output
    )
    queue_jobs.merge_reviews(read_table(spark, data_dir, "review_labels"), output)
    return queue_jobs.get_queue_status(output)


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall, using reviewer decisions as ground truth."""
    contacts, labels = (
        read_table(spark, data_dir, name) for name in ("contacts", "review_labels")
    )
    return reviews.rule_precision(contacts, suite(spark, data_dir), labels)
