"""Audit a growing table incrementally, with outlier fences computed from all deliveries so far.

The only state is ``summaries``, a quantile sketch and two moments per column, so it doesn't grow with the table and
earlier deliveries are never reread. A column added by a later rule list is summarised from that delivery onwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, broadcast, lit, struct, when

from rowproof.functions.names import column, make_unique_name
from rowproof.functions.numbers import double
from rowproof.jobs.incremental import Delivery, get_pending_deliveries
from rowproof.operators.audit import (
    summarize,
    violates,
    violates_any,
    with_violation_columns,
)
from rowproof.operators.spreads import (
    SpreadsByMeasure,
    get_outlier_measures,
    merge_summaries,
    build_numeric_summaries,
    compute_summary_stats,
)
from rowproof.plans.params import IQR
from rowproof.plans.rules import OUTLIER, Rule, RuleError, rules_of_type
from rowproof.plans.validation import validate_rules
from rowproof.sources.outputs import OutputFolder, Release
from rowproof.sources.tables import create_local_df

SUMMARIES = "summaries"
_FENCE_SCHEMA = (
    "rule_id string, column_name string, finite_count bigint, q1 double, q3 double, mean double, stddev double, "
    "low_fence double, high_fence double"
)
_EMPTY_STATS = (0, None, None, None, None)


def validate_running_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    validate_rules(df, rules)
    if not rules_of_type(rules, OUTLIER):
        raise RuleError(
            "A running audit needs an outlier rule; other rules keep no state."
        )
    if grouped_rule_ids := [rule.rule_id for rule in rules if rule.grouped_by]:
        raise RuleError(
            f"A running audit keeps one summary per column, not per group: {', '.join(grouped_rule_ids)}."
        )


def _get_fences(
    rule: Rule, spreads: SpreadsByMeasure
) -> tuple[float | None, float | None]:
    """Return the rule's low and high fences, or ``(None, None)`` if it uses the quartiles in custom SQL."""
    return (rule.params and rule.params.fences(spreads[rule.measure])) or (None, None)


def _select_outlier_rows(
    audited_df: DataFrame,
    columns: Sequence[str],
    rules: Sequence[Rule],
    spreads: SpreadsByMeasure,
) -> DataFrame:
    violations = []
    for rule in rules:
        low, high = map(double, _get_fences(rule, spreads))
        id_fields = lit(rule.rule_id).alias("rule_id"), lit(rule.measure.target).alias(
            "column_name"
        )
        violations.append(
            when(
                violates(rule),
                struct(*id_fields, low.alias("low_fence"), high.alias("high_fence")),
            )
        )
    violated_fences = array_compact(array(*violations)).alias(
        make_unique_name(columns, "broken_fences")
    )
    return audited_df.where(violates_any(rules)).select(
        *map(column, columns), violated_fences
    )


def audit_delivery(
    output: OutputFolder, release: Release, df: DataFrame, rules: Sequence[Rule]
) -> None:
    """Merge a delivery into the summaries, then write its ``verdicts`` and ``outliers`` using the updated fences."""
    measures = get_outlier_measures(rules)
    outlier_rules = rules_of_type(rules, OUTLIER)
    summaries_df = output.upsert(
        release,
        SUMMARIES,
        build_numeric_summaries(df, [m.target for m in measures]),
        merge_summaries,
    )
    stats_by_column = {
        name: stats for name, *stats in compute_summary_stats(summaries_df).collect()
    }
    spreads = {}
    for measure in measures:
        _, q1, q3, mean, stddev = stats_by_column.setdefault(
            measure.target, _EMPTY_STATS
        )
        spreads[measure] = (q1, q3) if measure.method == IQR else (mean, stddev)

    audited_df = with_violation_columns(df, rules, spreads)
    fence_rows = [
        (
            r.rule_id,
            r.measure.target,
            *stats_by_column[r.measure.target],
            *_get_fences(r, spreads),
        )
        for r in outlier_rules
    ]
    fences_df = broadcast(create_local_df(output.spark, fence_rows, _FENCE_SCHEMA))
    verdicts_df = summarize(audited_df, rules).join(fences_df, "rule_id", "left")
    release.write_all(
        verdicts=verdicts_df.select(lit(release.label).alias("delivery"), "*"),
        outliers=_select_outlier_rows(audited_df, df.columns, outlier_rules, spreads),
    )


def run_running_audit(
    output: OutputFolder, deliveries: Iterable[Delivery], rules: Sequence[Rule]
) -> DataFrame:
    """Audit each pending delivery and return the ``verdicts`` of all deliveries, one row per delivery and rule.

    Outlier rules use cumulative statistics up to and including the current delivery, which the verdict reports along
    with the fences. Quartiles are approximate, but counts are exact for the reported fences. Other rules use only the
    current delivery. Rows that violate an outlier rule are appended to ``outliers`` with their ``broken_fences``.
    """
    for name, df in get_pending_deliveries(output, deliveries):
        validate_running_rules(df, rules)
        with output.publish(name) as release:
            audit_delivery(output, release, df, rules)
    return output.appended("verdicts")
