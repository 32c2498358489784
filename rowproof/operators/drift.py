"""Detect monthly data drift and backtest rules derived from earlier months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    when,
)

from rowproof.functions.names import column
from rowproof.functions.numbers import is_finite, truncate_to_month
from rowproof.functions.text import shape
from rowproof.operators.quantiles import values_at_ranks
from rowproof.operators.reshape import require_numeric, unpivot_columns
from rowproof.plans.rules import DEFAULT_THRESHOLD
from rowproof.sources.scratch import checkpoint
from rowproof.sources.tables import collect_at_most

# Covers every month in the years 1 to 9999, so it bounds the size of every per-month table in this module.
MAX_MONTHS = 120_000


def _unpivot_by_month(
    df: DataFrame, timestamp_col: str, columns: Sequence[str], value_type: str
) -> DataFrame:
    dated_df = df.where(column(timestamp_col).isNotNull()).withColumn(
        "_month", truncate_to_month(column(timestamp_col))
    )
    return unpivot_columns(
        dated_df, columns, value_type, keep=["_month"]
    ).withColumnRenamed("_month", "month")


def get_distinct_months(df: DataFrame, timestamp_col: str) -> list:
    """Return the first day of each calendar month present in a date or timestamp column, in ascending order."""
    months_df = (
        df.select(truncate_to_month(column(timestamp_col)).alias("month"))
        .dropna()
        .distinct()
    )
    return sorted(
        row["month"] for row in collect_at_most(months_df, MAX_MONTHS, "months")
    )


def profile_drift(
    df: DataFrame, timestamp_col: str, columns: Sequence[str], tolerance: float = 0.05
) -> DataFrame:
    """Compare each month's null ratio and format distribution with those of the previous non-empty month.

    ``shape_distance`` is the total variation distance: the fraction of rows that would have to change format to
    match the previous distribution. Null counts as a separate format. The distance uses integer arithmetic up to
    the final division, so identical distributions give exactly zero.
    """
    values_df = _unpivot_by_month(df, timestamp_col, columns, "string")
    shape_counts_df = checkpoint(
        values_df.groupBy(
            "column_name", "month", shape(col("value")).alias("shape")
        ).count()
    )

    column_window = Window.partitionBy("column_name").orderBy("month")
    null_count = F.sum(when(col("shape").isNull(), col("count")).otherwise(0))
    monthly_stats_df = shape_counts_df.groupBy("column_name", "month").agg(
        F.sum("count").cast("decimal(18, 0)").alias("rows"),
        (null_count / F.sum("count")).alias("null_ratio"),
    )
    monthly_stats_df = monthly_stats_df.withColumns(
        {
            f"previous_{name}": lag(name).over(column_window)
            for name in ("month", "rows", "null_ratio")
        }
    )

    shape_window = Window.partitionBy("column_name", "shape").orderBy("month")
    shape_counts_df = shape_counts_df.withColumns(
        {
            "last_seen": lag("month").over(shape_window),
            "last_count": lag("count").over(shape_window),
        }
    )
    shape_overlap = least(
        col("count") * col("previous_rows"), col("last_count") * col("rows")
    )
    total_overlap = F.sum(
        when(col("last_seen") == col("previous_month"), shape_overlap).otherwise(0)
    )
    denominator = F.max(col("rows") * col("previous_rows"))
    return (
        shape_counts_df.join(broadcast(monthly_stats_df), ["column_name", "month"])
        .groupBy(
            "column_name",
            col("month").alias("load_month"),
            "null_ratio",
            "previous_null_ratio",
        )
        .agg(
            (
                (denominator - total_overlap).cast("double")
                / denominator.cast("double")
            ).alias("shape_distance")
        )
        .withColumn("drifted", col("shape_distance") > tolerance)
    )


def backtest_range_rules(
    df: DataFrame,
    timestamp_col: str,
    columns: Sequence[str],
    tail_percent: int = 1,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Evaluate each month against a range rule derived from all preceding months.

    The bounds are the exact percentiles that cut off ``tail_percent`` of the earlier finite values in each tail.
    """
    require_numeric(df, columns)
    values_df = _unpivot_by_month(df, timestamp_col, columns, "double")

    def compute_tail_ranks(value_count: Column) -> list[Column]:
        percentiles = (tail_percent, 100 - tail_percent)
        return [
            greatest(ceil(value_count * percentile / 100), lit(1))
            for percentile in percentiles
        ]

    months = lit(get_distinct_months(df, timestamp_col)).cast("array<date>")
    later_months = F.filter(months, lambda month: month > col("part"))
    bounds_df = values_at_ranks(
        values_df.withColumnRenamed("month", "part"),
        ["column_name"],
        compute_tail_ranks,
        later_months,
    )
    bounds_df = bounds_df.select(
        "column_name",
        col("pool").alias("month"),
        col("picked")[0].alias("low_bound"),
        col("picked")[1].alias("high_bound"),
    )
    value = col("value")
    is_violation = ~is_finite(value) | ~value.between(
        col("low_bound"), col("high_bound")
    )
    return (
        values_df.join(broadcast(bounds_df), ["column_name", "month"])
        .groupBy(
            "column_name", col("month").alias("order_month"), "low_bound", "high_bound"
        )
        .agg(
            count("*").alias("total_rows"),
            count_if(is_violation).alias("failure_count"),
        )
        .withColumn("passed", col("failure_count") / col("total_rows") <= threshold)
    )
