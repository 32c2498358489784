"""Prepare violations for manual review and evaluate rules against reviewer decisions.

A review has a ``review_id``, the ``row_id`` of the reviewed record, ``reviewed_at`` and a ``decision``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, least, lit

from rowproof.functions.names import column
from rowproof.functions.numbers import safe_divide
from rowproof.operators.audit import aggregate_rule_metrics, with_violation_columns
from rowproof.operators.reports import seeded_sort_key, violations
from rowproof.operators.reshape import latest_per_key
from rowproof.operators.rows import top_n_per_group
from rowproof.operators.spreads import compute_exact_spreads
from rowproof.plans.rules import Rule, row_rules, rules_to_df
from rowproof.sources.scratch import checkpoint

ACCEPT = "accept"
REJECT = "reject"
REVIEW_ORDER = ("reviewed_at", "review_id")


def review_queue(
    audited_df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    """Return one row per record and violated rule, with the severity, recommended action and offending value."""
    rule_metadata_df = rules_to_df(audited_df.sparkSession, row_rules(rules)).select(
        "rule_id",
        "severity",
        "recommended_action",
        col("target_columns")[0].alias("target_column"),
    )
    queue_df = violations(audited_df, rules, keys).join(
        broadcast(rule_metadata_df), "rule_id"
    )
    return queue_df.select(
        *map(column, keys), *rule_metadata_df.columns, "target_value"
    )


def review_sample(
    audited_df: DataFrame,
    rules: Sequence[Rule],
    group_col: str,
    row_id_col: str,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample up to ``size`` violations per group and rule, weighted to represent the whole stratum."""
    strata = [group_col, "rule_id"]
    violations_df = checkpoint(
        violations(audited_df, rules, [group_col, row_id_col]).drop("target_value")
    )
    population_df = violations_df.groupBy(*map(column, strata)).agg(
        count("*").alias("population")
    )
    sample_df = top_n_per_group(
        violations_df,
        strata,
        [seeded_sort_key(seed, "rule_id", row_id_col), row_id_col],
        size,
        "draw",
    )
    return sample_df.join(population_df, strata).select(
        *map(column, strata),
        "draw",
        column(row_id_col),
        "population",
        (col("population") / least("population", lit(size))).alias("sample_weight"),
    )


def latest_decisions(reviews_df: DataFrame) -> DataFrame:
    """Return the latest accept or reject review for each record."""
    return latest_per_key(
        reviews_df.where(col("decision").isin(ACCEPT, REJECT)), ["row_id"], REVIEW_ORDER
    )


def rule_precision(
    records_df: DataFrame, rules: Sequence[Rule], reviews_df: DataFrame
) -> DataFrame:
    """Compute precision and recall for each row rule, treating rejected records as the positive class.

    Rules are evaluated after the join, only on records that were accepted or rejected.
    """
    decisions_df = latest_decisions(
        reviews_df.select("row_id", "decision", *REVIEW_ORDER)
    )
    labeled_df = records_df.join(
        decisions_df.select("row_id", (col("decision") == REJECT).alias("_rejected")),
        "row_id",
    )
    labeled_df = with_violation_columns(
        labeled_df, rules, compute_exact_spreads(records_df, rules)
    )
    metrics_df = aggregate_rule_metrics(
        labeled_df,
        rules,
        by=(),
        totals={"rejected_rows": "count_if(_rejected)"},
        decided_flags="count_if({violated})",
        rejected_flags="count_if({violated} AND _rejected)",
    )
    return metrics_df.select(
        "rule_id",
        "decided_flags",
        "rejected_flags",
        safe_divide("rejected_flags", "decided_flags").alias("flag_precision"),
        safe_divide("rejected_flags", "rejected_rows").alias("flag_recall"),
    )
