"""Apply data quality rules: add a violation column per row rule and compute a pass/fail result per rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, when

from rowproof.functions.names import (
    column,
    enclosed,
    sql_name,
    sql_string,
    make_unique_name,
)
from rowproof.functions.numbers import double, safe_divide
from rowproof.operators.correlation import pair_correlations
from rowproof.operators.group_fences import with_group_fences
from rowproof.operators.reshape import lookup_by_index, union_all
from rowproof.operators.spreads import SpreadsByMeasure, compute_exact_spreads
from rowproof.plans.metadata import DatasetDescription
from rowproof.plans.params import Spread
from rowproof.plans.rules import (
    CORRELATION_CHECK,
    OUTLIER,
    REGEX,
    SEVERITIES,
    UNIQUENESS,
    Rule,
    RuleError,
    match_condition,
    row_rules,
    rules_to_df,
    rules_of_type,
)
from rowproof.plans.validation import QUARTILES, validate_rules


class Audit(NamedTuple):
    """Audit result: the input rows with their violation columns, and one summary row of metrics per rule."""

    rows: DataFrame
    summary: DataFrame


def violation_flag(is_valid: Column) -> Column:
    """Return 1 where the condition is false, else 0. Null passes, so missing values need an explicit null check."""
    return when(~is_valid, 1).otherwise(0)


def with_violation_flag(df: DataFrame, name: str, is_valid: Column) -> DataFrame:
    """Add a ``violation_<name>`` column. Raise ``RuleError`` if it already exists."""
    flag_name = f"violation_{name}"
    if make_unique_name(df.columns, flag_name) != flag_name:
        raise RuleError(
            f"The table already has a column {flag_name}; give the check another name."
        )
    return df.withColumn(flag_name, violation_flag(is_valid))


def _build_rule_flag(
    rule: Rule, spreads: SpreadsByMeasure, fences_col: str | None = None
) -> Column:
    if rule.code:
        return violation_flag(rule.code.on(rule.target_columns)).alias(rule.flag)
    condition = rule.condition
    if rule.rule_type == OUTLIER and rule.params:
        condition = rule.params.bound_condition(
            rule.measure.target, spreads[rule.measure], fences_col
        )
    return expr(
        f"CASE WHEN NOT {enclosed(condition)} THEN 1 ELSE 0 END AS {sql_name(rule.flag)}"
    )


def _with_quartile_flag(df: DataFrame, flag: Column, quartiles: Spread) -> DataFrame:
    """Add a flag that references ``q1`` and ``q3``, temporarily renaming any input columns with those names."""
    temp_names = {
        name: make_unique_name(df.columns, name)
        for name in df.columns
        if name.lower() in QUARTILES
    }
    bound_df = df.withColumnsRenamed(temp_names).withColumns(
        dict(zip(QUARTILES, map(double, quartiles)))
    )
    return (
        bound_df.select("*", flag)
        .drop(*QUARTILES)
        .withColumnsRenamed({new: old for old, new in temp_names.items()})
    )


def with_violation_columns(
    df: DataFrame, rules: Sequence[Rule], spreads: SpreadsByMeasure | None = None
) -> DataFrame:
    """Append a 0/1 ``violation_<rule_id>`` column per row rule, in rule order. Input columns are unchanged.

    This is a projection, so it also works on streaming DataFrames regardless of how the rules are defined. Outlier
    rules first compute the ``spreads`` of their targets unless provided. Only grouped outlier rules add a join, to
    look up the per-group fences.
    """
    spreads, num_input_cols = (
        compute_exact_spreads(df, rules) if spreads is None else spreads
    ), len(df.columns)
    df, fence_cols = with_group_fences(df, rules)
    temp_cols = df.columns[num_input_cols:]
    for uses_quartiles, batch in groupby(
        row_rules(rules), lambda rule: rule.rule_type == OUTLIER and not rule.params
    ):
        if uses_quartiles:
            for rule in batch:
                df = _with_quartile_flag(
                    df, _build_rule_flag(rule, spreads), spreads[rule.measure]
                )
        else:
            df = df.select(
                "*",
                *[
                    _build_rule_flag(rule, spreads, fence_cols.get(rule))
                    for rule in batch
                ],
            )
    return df.drop(*temp_cols) if temp_cols else df


def violates(rule: Rule) -> Column:
    """Return whether an audited row violates the rule."""
    return expr(rule.violated_sql)


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether an audited row violates at least one row rule."""
    return expr(" OR ".join(rule.violated_sql for rule in row_rules(rules)) or "false")


def filter_rules_by_severity(rules: Sequence[Rule], severity: str) -> list[Rule]:
    return [rule for rule in row_rules(rules) if rule.severity == severity]


def violated_rules(rules: Sequence[Rule]) -> Column:
    """Return the IDs of the rules an audited row violates, comma-separated in ascending order."""
    sorted_rules = sorted(row_rules(rules), key=lambda rule: rule.rule_id)
    ids_sql = "".join(
        f", IF({rule.violated_sql}, {sql_string(rule.rule_id)}, NULL)"
        for rule in sorted_rules
    )
    return expr(f"concat_ws(','{ids_sql})")


def max_violated_severity(rules: Sequence[Rule]) -> Column:
    """Return the highest severity among the rules an audited row violates, or 'none'."""
    levels = [
        when(violates_any(filter_rules_by_severity(rules, level)), level)
        for level in reversed(SEVERITIES)
    ]
    return coalesce(*levels, lit("none"))


def route(rules: Sequence[Rule]) -> Column:
    """Route an audited row: 'quarantine' for a high-severity violation, 'warn' for any other, else 'clean'."""
    has_high_severity = violates_any(filter_rules_by_severity(rules, "high"))
    return (
        when(has_high_severity, "quarantine")
        .when(violates_any(rules), "warn")
        .otherwise("clean")
    )


def aggregate_rule_metrics(
    audit_df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str],
    totals: Mapping[str, str],
    **metrics: str,
) -> DataFrame:
    """Compute metrics over an audit table in a single aggregation, returning one row per group and row rule.

    ``totals`` and ``metrics`` map output column names to SQL aggregate expressions. Each metric is computed for
    every rule, with the ``{violated}`` placeholder replaced by that rule's violation predicate.
    """

    def build_rule_struct(rule: Rule) -> str:
        fields = [
            f"{template.format(violated=rule.violated_sql)} AS {name}"
            for name, template in metrics.items()
        ]
        return f"struct({sql_string(rule.rule_id)} AS rule_id, {', '.join(fields)})"

    if not row_rules(rules):
        raise RuleError("There is no row rule to report on.")
    per_rule = expr(
        f"array({', '.join(map(build_rule_struct, row_rules(rules)))})"
    ).alias("_rules")
    agg_df = audit_df.groupBy(*map(column, by)).agg(
        per_rule, *[expr(sql).alias(n) for n, sql in totals.items()]
    )
    return agg_df.selectExpr(*map(sql_name, by), *totals, "inline(_rules)")


def count_row_rule_failures(
    audit_df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``total_rows`` and ``failure_count`` per group and row rule."""
    return aggregate_rule_metrics(
        audit_df,
        rules,
        by,
        {"total_rows": "count(*)"},
        failure_count="count_if({violated})",
    )


def key_counts(df: DataFrame, key: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return ``total_rows``, ``distinct_keys`` (including null) and their difference, ``failure_count``, per group."""
    key_columns = map(column, dict.fromkeys([*by, *key]))
    count_col = make_unique_name([*by, *key], "repeats")
    counts_df = df.groupBy(*key_columns).agg(count("*").alias(count_col))
    totals_df = counts_df.groupBy(*map(column, by)).agg(
        coalesce(F.sum(count_col), lit(0)).alias("total_rows"),
        count("*").alias("distinct_keys"),
    )
    return totals_df.withColumn(
        "failure_count", col("total_rows") - col("distinct_keys")
    )


def count_correlation_failures(
    correlations_df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``failure_counts`` for correlation rules from the ``pair_correlations`` of their target columns."""
    has_r = col("r").isNotNull()
    results = [
        when((col("pair") == index) & has_r, expr(rule.condition))
        for index, rule in enumerate(rules)
    ]
    return correlations_df.withColumn("holds", coalesce(*results)).select(
        *map(column, by),
        lookup_by_index([rule.rule_id for rule in rules], col("pair")).alias("rule_id"),
        "total_rows",
        violation_flag(col("holds")).cast("bigint").alias("failure_count"),
        "r",
        "holds",
    )


def failure_counts(
    audit_df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``total_rows`` and ``failure_count`` per group and rule, plus ``r`` and ``holds`` for correlation rules.

    All row rules share one scan, as do all correlation rules. A uniqueness rule reads only its key columns.
    """
    count_dfs = (
        [count_row_rule_failures(audit_df, rules, by)] if row_rules(rules) else []
    )
    for rule in rules_of_type(rules, UNIQUENESS):
        key_counts_df = key_counts(audit_df, rule.target_columns, by)
        count_dfs.append(
            key_counts_df.drop("distinct_keys").withColumn("rule_id", lit(rule.rule_id))
        )
    if correlation_rules := rules_of_type(rules, CORRELATION_CHECK):
        correlations_df = pair_correlations(
            audit_df, [rule.target_columns for rule in correlation_rules], by
        )
        return union_all(
            [
                *count_dfs,
                count_correlation_failures(correlations_df, correlation_rules, by),
            ]
        )
    return union_all(count_dfs).withColumns(
        {"r": double(None), "holds": lit(None).cast("boolean")}
    )


def summarize(
    audit_df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return the pass/fail result of every rule for an audit table, optionally per group.

    ``metric_value`` is the failure rate, which passes if it is at most the threshold. For a correlation rule it
    is ``r``, evaluated against the rule's condition. Both it and ``passed`` are null when the metric is undefined.
    """
    return judge_counts(failure_counts(audit_df, rules, by), rules, by)


def judge_counts(
    counts_df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Build the ``summarize`` output from precomputed ``failure_counts``."""
    enriched_df = counts_df.join(
        broadcast(rules_to_df(counts_df.sparkSession, rules)), "rule_id"
    )
    is_correlation = col("rule_type").eqNullSafe(CORRELATION_CHECK)
    failure_rate = safe_divide("failure_count", "total_rows")
    return enriched_df.select(
        *map(column, by),
        "rule_id",
        "rule_category",
        "rule_type",
        "target_columns",
        "rule_condition",
        "total_rows",
        "failure_count",
        "evaluation_metric",
        when(is_correlation, col("r")).otherwise(failure_rate).alias("metric_value"),
        "threshold",
        when(is_correlation, col("holds"))
        .otherwise(failure_rate <= col("threshold"))
        .alias("passed"),
        "severity",
        "recommended_action",
    )


def summarize_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the failure count of every rule, including zeros, without materializing the audit table."""
    return evaluate_thresholds(df, rules).select(
        "rule_id", "rule_type", "total_rows", "failure_count"
    )


def evaluate_thresholds(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's result, severity and recommended action, without materializing the audit table."""
    return apply_dq_rules(df, None, rules).summary


def prepare_rules(
    df: DataFrame, metadata: DatasetDescription | None, rules: Sequence[Rule]
) -> list[Rule]:
    """Return the validated rules. A regex rule without a condition uses its column's pattern from the metadata."""

    def resolve_regex_condition(rule: Rule) -> Rule:
        if (
            metadata is None
            or rule.condition
            or rule.rule_type != REGEX
            or len(rule.target_columns) != 1
        ):
            return rule
        (target,) = rule.target_columns
        pattern = metadata.expression_for(target, REGEX)
        return (
            replace(rule, condition=match_condition(target, pattern))
            if pattern
            else rule
        )

    resolved_rules = [resolve_regex_condition(rule) for rule in rules]
    validate_rules(df, resolved_rules)
    return resolved_rules


def apply_dq_rules(
    df: DataFrame, metadata: DatasetDescription | None, quality_rules: Sequence[Rule]
) -> Audit:
    """Check every row against every rule. An invalid rule list raises ``RuleError`` before any data is read."""
    rules = prepare_rules(df, metadata, quality_rules)
    audit_df = with_violation_columns(df, rules)
    return Audit(audit_df, summarize(audit_df, rules))
