"""Statistics for outlier rules, computed exactly over a table or incrementally from compact, mergeable summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sqrt,
    stddev_samp,
    when,
)

from rowproof.concurrency import run_concurrently
from rowproof.functions.names import column
from rowproof.functions.numbers import finite_or_null, is_finite, parse_number
from rowproof.operators.histograms import column_quartiles
from rowproof.operators.reshape import unpivot_columns, text_columns
from rowproof.plans.params import IQR, ZSCORE, Measure, Spread
from rowproof.plans.rules import OUTLIER, Rule, rules_of_type

SpreadsByMeasure = Mapping[Measure, Spread]

# A KLL sketch of this size takes about 25 KB and has a rank error below 0.3% with 99% confidence.
SKETCH_SIZE = 1024
# Dividing by this power of two is exact and keeps the square of any double from overflowing.
_SCALE_FACTOR = 2.0**600
_MAX_SAFE_TO_SQUARE = 2.0**400


def get_outlier_measures(rules: Sequence[Rule]) -> list[Measure]:
    return list(dict.fromkeys(rule.measure for rule in rules_of_type(rules, OUTLIER)))


def to_numeric(df: DataFrame, target: str) -> Column:
    """Parse a string column as a number, with null for unparseable values. Other types are returned unchanged."""
    return (
        parse_number(column(target)) if target in text_columns(df) else column(target)
    )


def select_numeric(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Select only the target columns, applying ``to_numeric`` to each."""
    return df.select(
        *[to_numeric(df, name).alias(name) for name in dict.fromkeys(targets)]
    )


def _finite_values(numbers: DataFrame, targets: Sequence[str]) -> DataFrame:
    return unpivot_columns(numbers, targets, "double").where(is_finite(col("value")))


def mean_and_stddev(value: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the mean and sample standard deviation of finite values.

    Constant input yields exactly that value and a deviation of zero. On overflow, scaled-down values are used.
    """
    has_variance = F.min(value) < F.max(value)
    scaled_value = value / _SCALE_FACTOR
    mean, stddev = (
        coalesce(finite_or_null(agg_fn(value)), agg_fn(scaled_value) * _SCALE_FACTOR)
        for agg_fn in (avg, stddev_samp)
    )
    return when(has_variance, mean).otherwise(F.min(value)), when(
        has_variance, stddev
    ).otherwise(0.0)


def _collect_mean_and_stddev(
    numbers: DataFrame, targets: Sequence[str]
) -> dict[str, Spread]:
    if not targets:
        return {}
    stats_df = (
        _finite_values(numbers, targets)
        .groupBy("column_name")
        .agg(*mean_and_stddev(col("value")))
    )
    return {name: (mean, stddev) for name, mean, stddev in stats_df.collect()}


def compute_exact_spreads(df: DataFrame, rules: Sequence[Rule]) -> SpreadsByMeasure:
    """Compute the statistics required by outlier rules over all rows. No data is read if there are no such rules.

    Regardless of the number of rules, all means share one scan and all quartiles usually share two.
    """
    measures = get_outlier_measures(rules)
    if not measures:
        return {}
    numbers = select_numeric(df, [measure.target for measure in measures])
    collectors = {IQR: column_quartiles, ZSCORE: _collect_mean_and_stddev}
    jobs = [
        partial(collector, numbers, [m.target for m in measures if m.method == method])
        for method, collector in collectors.items()
    ]
    stats_by_method = dict(zip(collectors, run_concurrently(df.sparkSession, *jobs)))
    return {
        measure: stats_by_method[measure.method].get(measure.target, (None, None))
        for measure in measures
    }


def build_numeric_summaries(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Build one bounded-size row per target with finite values: count, quantile ``sketch``, mean and stddev."""
    numbers, (mean, stddev) = select_numeric(df, targets), mean_and_stddev(col("value"))
    return (
        _finite_values(numbers, numbers.columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("finite_count"),
            kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
            mean.alias("mean"),
            stddev.alias("stddev"),
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge ``build_numeric_summaries`` rows into one per column, as if computed over the combined data."""
    count = col("finite_count")
    mean = col("mean")
    column_window = Window.partitionBy("column_name")
    needs_scaling = (
        F.max(greatest(F.abs(mean), "stddev")).over(column_window) > _MAX_SAFE_TO_SQUARE
    )
    scaled_df = summaries.withColumn(
        "scale", when(needs_scaling, _SCALE_FACTOR).otherwise(1.0)
    )
    scaled_df = scaled_df.withColumns(
        {name: col(name) / col("scale") for name in ("mean", "stddev")}
    )
    min_mean = F.min(mean).over(column_window)
    weighted_df = scaled_df.withColumns(
        {"lowest": min_mean, "share": count / F.sum(count).over(column_window)}
    )
    pooled_mean = col("lowest") + F.sum(col("share") * (mean - col("lowest"))).over(
        column_window
    )
    sum_of_squares = F.sum(
        (count - 1) * F.pow("stddev", 2) + count * F.pow(mean - col("overall"), 2)
    )
    return (
        weighted_df.withColumn("overall", pooled_mean)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("finite_count"),
            kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
            (F.min("overall") * F.min("scale")).alias("mean"),
            (
                sqrt(sum_of_squares / greatest(F.sum(count) - 1, lit(1)))
                * F.min("scale")
            ).alias("stddev"),
        )
    )


def compute_summary_stats(summaries: DataFrame) -> DataFrame:
    """Return each column's exact ``finite_count``, ``mean`` and ``stddev``, and approximate ``q1`` and ``q3``."""
    return summaries.select(
        "column_name",
        "finite_count",
        kll_sketch_get_quantile_double("sketch", lit(0.25)).alias("q1"),
        kll_sketch_get_quantile_double("sketch", lit(0.75)).alias("q3"),
        "mean",
        "stddev",
    )
