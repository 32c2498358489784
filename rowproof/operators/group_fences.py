"""Compute per-group fences (lower and upper bounds) for grouped outlier rules, for any number of groups.

The fences stay distributed. Quartiles come from histograms and moments from a plain aggregate, both combined
map-side, and the join back to the rows is broadcast or salted, so heavily skewed groups are supported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    struct,
    when,
)

from rowproof.concurrency import run_concurrently
from rowproof.functions.names import column, make_unique_name
from rowproof.functions.numbers import double, is_finite
from rowproof.operators.joins import SizedTable, measured
from rowproof.operators.quantiles import exact_quantiles
from rowproof.operators.reshape import union_all
from rowproof.operators.spreads import mean_and_stddev, to_numeric
from rowproof.plans.params import IQR, MAX_FLOAT
from rowproof.plans.rules import Rule


def _compute_group_spreads(
    df: DataFrame, rules: Sequence[Rule], method: str
) -> DataFrame:
    """Compute ``low``, ``high`` and ``unit`` per ``group`` and ``rule`` for the rules that use ``method``.

    The fences lie ``k * unit`` below ``low`` and above ``high``.
    """
    rule_values = [
        struct(
            lit(index).alias("rule"),
            to_numeric(df, rule.measure.target).cast("double").alias("value"),
        )
        for index, rule in enumerate(rules)
        if rule.measure.method == method
    ]
    values_df = df.select(
        struct(*map(column, rules[0].grouped_by)).alias("group"),
        inline(array(*rule_values)),
    )
    if method == IQR:
        return exact_quantiles(
            values_df, ["group", "rule"], low=0.25, high=0.75
        ).withColumn("unit", expr("high - low"))
    mean, stddev = mean_and_stddev(col("value"))
    grouped = values_df.where(is_finite(col("value"))).groupBy("group", "rule")
    return grouped.agg(
        count("*").alias("population"),
        mean.alias("low"),
        mean.alias("high"),
        stddev.alias("unit"),
    )


def _compute_fences(df: DataFrame, rules: Sequence[Rule]) -> SizedTable:
    """Map rule index to ``fences`` for each ``group`` that meets ``min_rows``. The rules must share grouping columns."""
    methods = dict.fromkeys(rule.measure.method for rule in rules)
    k = array(*[double(float(rule.params.k)) for rule in rules])[col("rule")]
    min_rows = lit([rule.params.min_rows for rule in rules])[col("rule")]
    margin = when(k > 0, k * col("unit")).otherwise(0.0)
    low = greatest(col("low") - margin, double(-MAX_FLOAT))
    high = least(col("high") + margin, double(MAX_FLOAT))
    entries = collect_list(struct("rule", struct(low.alias("low"), high.alias("high"))))
    spreads_df = union_all(
        _compute_group_spreads(df, rules, method) for method in methods
    ).where(col("population") >= min_rows)
    return measured(
        spreads_df.groupBy("group").agg(map_from_entries(entries).alias("fences"))
    )


def with_group_fences(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, dict[Rule, str]]:
    """Return ``df`` with one fences column per distinct grouping, and a SQL expression for each grouped rule's fences.

    Rules with the same grouping columns share their scans and a single join. If no rule is grouped, this is a no-op.
    """
    rules_by_grouping = defaultdict(list)
    for rule in rules:
        if rule.grouped_by:
            rules_by_grouping[rule.grouped_by].append(rule)
    if not rules_by_grouping:
        return df, {}
    fence_tables = run_concurrently(
        df.sparkSession,
        *[
            partial(_compute_fences, df, group_rules)
            for group_rules in rules_by_grouping.values()
        ],
    )
    fence_exprs = {}
    for (group_cols, group_rules), fences in zip(
        rules_by_grouping.items(), fence_tables
    ):
        join_key, fences_col = make_unique_name(df.columns, "group"), make_unique_name(
            df.columns, "fences"
        )
        keyed_df = df.withColumn(join_key, struct(*map(column, group_cols)))
        df = (
            fences._replace(table=fences.table.toDF(join_key, fences_col))
            .joined_to(keyed_df, [join_key])
            .drop(join_key)
        )
        fence_exprs |= {
            rule: f"{fences_col}[{index}]" for index, rule in enumerate(group_rules)
        }
    return df, fence_exprs
