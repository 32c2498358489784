"""Reports over an audit table: violation breakdowns and rule diagnostics.

``audited_df`` is always the output of ``with_violation_columns`` for the same rules, whether persisted or not.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lag,
    least,
    lit,
    median,
    sqrt,
    struct,
    when,
    xxhash64,
)

from rowproof.functions.names import column, sql_name, sql_string
from rowproof.functions.numbers import safe_divide
from rowproof.operators.audit import (
    count_row_rule_failures,
    summarize,
    violated_rules,
    violates,
    violates_any,
    with_violation_columns,
    filter_rules_by_severity,
    max_violated_severity,
)
from rowproof.operators.reshape import lookup_by_index, stack
from rowproof.operators.rows import top_n_per_group
from rowproof.plans.rules import Rule, row_rules, rules_to_df
from rowproof.sources.scratch import checkpoint
from rowproof.sources.tables import create_local_df

_SUBTOTAL_LABEL = "all"
# Number of standard errors a sampled ratio must be from the threshold for a conclusive verdict.
_CONFIDENCE_SIGMAS = 3
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def violations(
    audited_df: DataFrame, rules: Sequence[Rule], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and violated rule, with ``keep_columns``, ``rule_id`` and the first target's value."""
    rule_exprs = [
        (
            rule.violated_sql,
            sql_string(rule.rule_id),
            f"string({sql_name(rule.target_columns[0])})",
        )
        for rule in row_rules(rules)
    ]
    stacked_df = stack(
        audited_df,
        rule_exprs or [("false", "''", "''")],
        ["_broken", "rule_id", "target_value"],
        keep_columns,
    )
    return stacked_df.where("_broken").drop("_broken")


def top_violating_values(
    audited_df: DataFrame, rules: Sequence[Rule], n: int = 10
) -> DataFrame:
    """Return the ``n`` most frequent violating values per single-column rule, with their share of its failures."""
    single_column_rules = [
        rule for rule in row_rules(rules) if len(rule.target_columns) == 1
    ]
    values_df = violations(audited_df, single_column_rules).withColumnRenamed(
        "target_value", "offending_value"
    )
    counts_df = checkpoint(
        values_df.groupBy("rule_id", "offending_value").agg(
            count("*").alias("row_count")
        )
    )
    totals_df = counts_df.groupBy("rule_id").agg(F.sum("row_count").alias("failures"))
    top_values_df = top_n_per_group(
        counts_df, ["rule_id"], [desc("row_count"), "offending_value"], n, "value_rank"
    )
    return top_values_df.join(broadcast(totals_df), "rule_id").select(
        "rule_id",
        "value_rank",
        "offending_value",
        "row_count",
        (col("row_count") / col("failures")).alias("failure_share"),
    )


def build_scorecard(
    audited_df: DataFrame, rules: Sequence[Rule], group_col: str, id_col: str
) -> DataFrame:
    """Compute data quality metrics per group, treating null as its own group.

    ``repeated_ids`` counts duplicates of ``id_col`` within the group. Aggregating by group and ID first
    distributes a skewed group across all tasks.
    """
    sorted_rules = sorted(row_rules(rules), key=lambda rule: rule.rule_id)
    metrics = {
        "total_rows": count("*"),
        "flagged_rows": count_if(violates_any(rules)),
        "high_rows": count_if(violates_any(filter_rules_by_severity(rules, "high"))),
        **{
            f"_rule{index}": count_if(violates(rule))
            for index, rule in enumerate(sorted_rules)
        },
    }
    per_id_df = audited_df.groupBy(column(group_col), column(id_col)).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    per_group_df = per_id_df.groupBy(column(group_col)).agg(
        *[F.sum(name).alias(name) for name in metrics], count("*").alias("_ids")
    )

    failure_counts = [col(f"_rule{index}") for index in range(len(sorted_rules))]
    max_failures = array_max(array(*failure_counts))
    worst_rule_id = lookup_by_index(
        [rule.rule_id for rule in sorted_rules],
        array_position(array(*failure_counts), max_failures) - 1,
    )
    return per_group_df.select(
        column(group_col),
        "total_rows",
        "flagged_rows",
        "high_rows",
        sum(failure_counts).alias("violations"),
        ((col("total_rows") - col("flagged_rows")) / col("total_rows")).alias(
            "clean_share"
        ),
        when(max_failures > 0, worst_rule_id).alias("worst_rule_id"),
        (col("total_rows") - col("_ids")).alias("repeated_ids"),
    )


def severity_rollup(audited_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate violations by category and severity, with 'all' subtotals that count each flagged row once."""
    rules_by_group: dict[tuple[str, str], list[Rule]] = {}
    for rule in row_rules(rules):
        for category in (rule.rule_category, _SUBTOTAL_LABEL):
            for severity in (rule.severity, _SUBTOTAL_LABEL):
                rules_by_group.setdefault((category, severity), []).append(rule)
    group_metrics = [
        struct(
            lit(category).alias("rule_category"),
            lit(severity).alias("severity"),
            lit(len(group_rules)).cast("bigint").alias("rule_count"),
            expr(
                " + ".join(f"count_if({rule.violated_sql})" for rule in group_rules)
            ).alias("violations"),
            count_if(violates_any(group_rules)).alias("flagged_rows"),
        )
        for (category, severity), group_rules in rules_by_group.items()
    ]
    totals_df = audited_df.agg(
        count("*").alias("total_rows"), array(*group_metrics).alias("groups")
    )
    per_group_df = totals_df.select(inline("groups"), "total_rows")
    return per_group_df.withColumn(
        "flagged_share", safe_divide("flagged_rows", "total_rows")
    ).drop("total_rows")


def daily_verdicts(
    audited_df: DataFrame, rules: Sequence[Rule], timestamp_col: str
) -> DataFrame:
    """Evaluate each rule separately per ``load_day``, marking the days it changes from passing to failing."""
    daily_df = summarize(
        audited_df.withColumn("load_day", column(timestamp_col).cast("date")),
        rules,
        by=["load_day"],
    )
    previously_passed = lag("passed").over(
        Window.partitionBy("rule_id").orderBy("load_day")
    )
    return daily_df.select(
        "load_day",
        "rule_id",
        "total_rows",
        "failure_count",
        col("metric_value").alias("violation_ratio"),
        "passed",
        coalesce(previously_passed & ~col("passed"), lit(False)).alias("newly_failing"),
    )


def calibrate_thresholds(
    audited_df: DataFrame,
    rules: Sequence[Rule],
    timestamp_col: str,
    sigmas: float = 3.0,
) -> DataFrame:
    """Suggest a threshold for each row rule from its history, and count failing days under the old and new thresholds.

    The suggestion is the median daily violation ratio plus ``sigmas`` robust (MAD-based) standard deviations, so
    past incidents don't inflate it. Each window partition holds only one row per day.
    """
    daily_df = count_row_rule_failures(
        audited_df.withColumn("_day", column(timestamp_col).cast("date")),
        rules,
        ["_day"],
    )
    thresholds_df = rules_to_df(audited_df.sparkSession, rules).select(
        "rule_id", "threshold"
    )
    violation_ratio = col("failure_count") / col("total_rows")
    rule_window = Window.partitionBy("rule_id")
    history_df = daily_df.join(broadcast(thresholds_df), "rule_id").withColumn(
        "usual_ratio", median(violation_ratio).over(rule_window)
    )
    robust_stddev = _MAD_SCALE_FACTOR * median(
        F.abs(violation_ratio - col("usual_ratio"))
    ).over(rule_window)
    history_df = history_df.withColumn(
        "suggested_threshold",
        least(col("usual_ratio") + sigmas * robust_stddev, lit(1.0)),
    )
    return history_df.groupBy(
        "rule_id", "threshold", "usual_ratio", "suggested_threshold"
    ).agg(
        count("*").alias("days"),
        count_if(violation_ratio > col("threshold")).alias("days_failing"),
        count_if(violation_ratio > col("suggested_threshold")).alias(
            "days_failing_suggested"
        ),
    )


def rule_overlap(audited_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute the Jaccard overlap of flagged rows for each pair of row rules.

    ``redundant`` means one rule's violations are a non-empty subset of the other's. Rows are first aggregated into
    distinct sets of violated rules, so pairs are generated per set rather than per row.
    """
    sorted_rules = sorted(row_rules(rules), key=lambda rule: rule.rule_id)
    violated_ids = array_compact(
        array(*[when(violates(rule), rule.rule_id) for rule in sorted_rules])
    )
    rule_sets_df = (
        audited_df.groupBy(*[column(rule.flag) for rule in sorted_rules])
        .count()
        .select(violated_ids.alias("ids"), "count")
    )
    pairs_df = rule_sets_df.withColumn("rule_a", explode("ids")).withColumn(
        "rule_b", explode("ids")
    )
    pair_counts_df = checkpoint(
        pairs_df.groupBy("rule_a", "rule_b").agg(F.sum("count").alias("rows_both"))
    )
    rule_counts_df = pair_counts_df.where(col("rule_a") == col("rule_b"))

    rule_ids = [rule.rule_id for rule in sorted_rules]
    counts_df = (
        create_local_df(
            audited_df.sparkSession,
            combinations(rule_ids, 2),
            "rule_a string, rule_b string",
        )
        .join(
            broadcast(
                rule_counts_df.select("rule_a", col("rows_both").alias("rows_a"))
            ),
            "rule_a",
            "left",
        )
        .join(
            broadcast(
                rule_counts_df.select("rule_b", col("rows_both").alias("rows_b"))
            ),
            "rule_b",
            "left",
        )
        .join(pair_counts_df, ["rule_a", "rule_b"], "left")
        .fillna(0)
    )
    rows_a = col("rows_a")
    rows_b = col("rows_b")
    rows_both = col("rows_both")
    return counts_df.withColumns(
        {
            "overlap": safe_divide(rows_both, rows_a + rows_b - rows_both),
            "redundant": (rows_both > 0) & (rows_both == least(rows_a, rows_b)),
        }
    )


def rule_change_impact(
    df: DataFrame,
    old_rules: Sequence[Rule],
    new_rules: Sequence[Rule],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return the rows whose highest violated severity would change if ``new_rules`` replaced ``old_rules``."""

    def apply_rules(
        input_df: DataFrame, rules: Sequence[Rule], prefix: str
    ) -> DataFrame:
        result_columns = {
            f"{prefix}_severity": max_violated_severity(rules),
            f"{prefix}_rules": violated_rules(rules),
        }
        return (
            with_violation_columns(input_df, rules)
            .withColumns(result_columns)
            .drop(*[rule.flag for rule in row_rules(rules)])
        )

    compared_df = apply_rules(apply_rules(df, old_rules, "old"), new_rules, "new")
    changed_df = compared_df.where(col("old_severity") != col("new_severity"))
    return changed_df.select(
        *map(column, keep_columns),
        "old_severity",
        "new_severity",
        "old_rules",
        "new_rules",
    )


def seeded_sort_key(seed: int, *columns: str) -> Column:
    """Return a pseudo-random bigint sort key that is deterministic across runs and storage layouts."""
    return xxhash64(lit(seed), *map(column, columns))


def sampled_verdicts(
    df: DataFrame,
    rules: Sequence[Rule],
    id_col: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each row rule's violation ratio from a random sample, with a verdict of 'pass', 'fail' or 'unsure'.

    The rules are evaluated on the sample only. Those marked 'unsure' still need a full audit.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1.")
    sample_df = df.where(
        seeded_sort_key(seed, id_col) <= min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    )
    counts_df = count_row_rule_failures(
        with_violation_columns(sample_df, rules), rules
    ).withColumnRenamed("total_rows", "sample_rows")
    thresholds_df = rules_to_df(df.sparkSession, rules).select("rule_id", "threshold")

    estimate = safe_divide("failure_count", "sample_rows")
    threshold = col("threshold")
    margin = _CONFIDENCE_SIGMAS * sqrt(
        safe_divide(threshold * (1 - threshold), "sample_rows")
    )
    verdict = when(estimate < threshold - margin, "pass").when(
        estimate > threshold + margin, "fail"
    )
    return counts_df.join(broadcast(thresholds_df), "rule_id").select(
        "rule_id",
        lit(df.count()).cast("bigint").alias("total_rows"),
        "sample_rows",
        estimate.alias("estimated_ratio"),
        verdict.otherwise("unsure").alias("verdict"),
    )
