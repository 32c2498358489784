"""Incrementally update the verdicts for a growing table without rereading earlier deliveries.

After each delivery, the verdicts match a full audit of all rows so far: a key is a duplicate if any earlier delivery
contained it, and correlations cover the whole table. Each rule type stores the minimum state needed for exact results:
counts for row rules, co-moments for correlation rules, and keys in a ``ValueStore`` for uniqueness rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from rowproof.concurrency import run_concurrently
from rowproof.functions.json_values import serialize_key
from rowproof.functions.names import column, make_unique_name
from rowproof.jobs.incremental import Delivery, get_pending_deliveries
from rowproof.operators.audit import (
    count_correlation_failures,
    judge_counts,
    count_row_rule_failures,
    with_violation_columns,
)
from rowproof.operators.comoments import comoments, merge_comoments
from rowproof.operators.correlation import correlations_from_moments, get_paired_columns
from rowproof.operators.joins import measured
from rowproof.operators.reshape import union_all
from rowproof.operators.value_store import StoreLayout, ValueStore, with_value_hash
from rowproof.plans.rules import (
    CORRELATION_CHECK,
    OUTLIER,
    UNIQUENESS,
    Rule,
    RuleError,
    row_rules,
    rules_of_type,
)
from rowproof.plans.validation import validate_rules
from rowproof.sources.outputs import OutputFolder, Release
from rowproof.sources.tables import create_local_df

_COUNT_SCHEMA = (
    "rule_id string, total_rows bigint, failure_count bigint, r double, holds boolean"
)


def _get_rule_definitions(rows: DataFrame, rules: Sequence[Rule]) -> dict[str, list]:
    """Map each rule ID to the parts of its definition that its stored state depends on."""
    dtypes = dict(rows.dtypes)

    def get_state_dependencies(rule: Rule) -> list[str]:
        if rule.rule_type == UNIQUENESS:
            return [f"{name} {dtypes[name]}" for name in rule.target_columns]
        return [rule.condition] if rule.is_row_rule else list(rule.target_columns)

    return {
        rule.rule_id: [rule.rule_type, *get_state_dependencies(rule)] for rule in rules
    }


def _validate_cumulative_rules(
    output: OutputFolder, rows: DataFrame, rules: Sequence[Rule]
) -> None:
    validate_rules(rows, rules)
    if outlier_ids := [rule.rule_id for rule in rules_of_type(rules, OUTLIER)]:
        raise RuleError(
            f"New fences would change earlier rows' flags; use a running audit: {', '.join(outlier_ids)}."
        )
    if output.releases:
        previous = output.latest().read_json("definitions")
        current = _get_rule_definitions(rows, rules)
        if changed_ids := sorted(
            rule_id
            for rule_id in previous | current
            if previous.get(rule_id) != current.get(rule_id)
        ):
            raise RuleError(
                f"Earlier deliveries were counted by other rules or key types: {', '.join(changed_ids)}."
            )


def _count_rows_per_key(rows: DataFrame, rule: Rule) -> DataFrame:
    """Count ``key_rows`` per key, in the store's schema: the rule ID as ``column_name``, the JSON key as ``value``."""
    key_cols = list(map(column, dict.fromkeys(rule.target_columns)))
    count_col = make_unique_name(rule.target_columns, "key_rows")
    return (
        rows.groupBy(*key_cols)
        .agg(count("*").alias(count_col))
        .select(
            lit(rule.rule_id).alias("column_name"),
            serialize_key(struct(*key_cols)).alias("value"),
            col(count_col).alias("key_rows"),
        )
    )


def _merge_keys(
    store: ValueStore, release: Release, rows: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Store new keys and write ``repeated_keys``. Return partial counts that sum to the delivery's totals."""
    keys = measured(
        with_value_hash(union_all([_count_rows_per_key(rows, rule) for rule in rules]))
    )
    new_keys = measured(store.unseen(keys).drop("key_rows"))
    new_key_lookup = new_keys.table.selectExpr(
        "column_name AS new_column", "value AS new_value"
    ).hint("merge")
    flagged_keys = keys.table.join(
        new_key_lookup, expr("column_name = new_column AND value = new_value"), "left"
    ).select(
        lit(release.label).alias("delivery"),
        col("column_name").alias("rule_id"),
        col("value").alias("key"),
        "key_rows",
        col("new_value").isNull().alias("seen_before"),
    )
    run_concurrently(
        release.spark,
        partial(store.add, release, new_keys),
        partial(
            release.write,
            "repeated_keys",
            flagged_keys.where("seen_before OR key_rows > 1"),
        ),
    )
    duplicate_counts = release.read("repeated_keys").selectExpr(
        "rule_id", "key_rows - int(NOT seen_before) AS failure_count"
    )
    return union_all(
        [
            keys.table.selectExpr("column_name AS rule_id", "key_rows AS total_rows"),
            duplicate_counts,
        ]
    )


def _audit_rows(release: Release, rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return count_row_rule_failures(
        release.write("audit", with_violation_columns(rows, rules)), rules
    )


def _merge_correlations(
    output: OutputFolder, release: Release, rows: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    pairs = [rule.target_columns for rule in rules]
    moments = output.upsert(
        release,
        "comoments",
        comoments(rows, get_paired_columns(pairs)),
        merge_comoments,
    )
    return count_correlation_failures(correlations_from_moments(moments, pairs), rules)


def _compute_cumulative_counts(
    output: OutputFolder,
    release: Release,
    rows: DataFrame,
    rules: Sequence[Rule],
    layout: StoreLayout,
) -> DataFrame:
    tasks = [partial(_audit_rows, release, rows, rules)] if row_rules(rules) else []
    if uniqueness_rules := rules_of_type(rules, UNIQUENESS):
        tasks.append(
            partial(
                _merge_keys, ValueStore(output, layout), release, rows, uniqueness_rules
            )
        )
    if correlation_rules := rules_of_type(rules, CORRELATION_CHECK):
        tasks.append(
            partial(_merge_correlations, output, release, rows, correlation_rules)
        )
    partial_counts = [
        create_local_df(
            output.spark,
            [(rule.rule_id, 0, 0, None, None) for rule in rules],
            _COUNT_SCHEMA,
        )
    ]
    if output.releases:
        # Exclude correlation rules because their statistics already include earlier deliveries.
        previous_verdicts = output.current("verdicts").where(
            col("rule_type") != CORRELATION_CHECK
        )
        partial_counts.append(
            previous_verdicts.select("rule_id", "total_rows", "failure_count")
        )
    return (
        union_all([*partial_counts, *run_concurrently(output.spark, *tasks)])
        .groupBy("rule_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("total_rows", "failure_count")],
            *[F.max(name).alias(name) for name in ("r", "holds")],
        )
    )


def run_cumulative_audit(
    output: OutputFolder,
    deliveries: Iterable[Delivery],
    rules: Sequence[Rule],
    layout: StoreLayout = StoreLayout(),
) -> DataFrame:
    """Process each pending delivery and return all ``verdicts``, with one row per rule as of each delivery.

    If there are row rules, a delivery's rows are appended to ``audit`` with their flags. Keys that are duplicated
    within it or were ``seen_before`` are appended to ``repeated_keys`` as JSON objects; null counts as a key value.

    Thresholds, severities and correlation bounds may change between deliveries. Changes that affect what is counted
    are rejected, as are outlier rules. Custom code is identified only by name, so use a new output folder when its
    implementation changes.
    """
    for name, rows in get_pending_deliveries(output, deliveries):
        _validate_cumulative_rules(output, rows, rules)
        with output.publish(name) as release:
            verdicts = judge_counts(
                _compute_cumulative_counts(output, release, rows, rules, layout), rules
            )
            release.write("verdicts", verdicts.select(lit(name).alias("delivery"), "*"))
            release.write_json("definitions", _get_rule_definitions(rows, rules))
    return output.appended("verdicts")
