"""Column profiles with approximate distinct counts, for tables where exact counts are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from rowproof.functions.names import column, sql_name, sql_string
from rowproof.functions.numbers import safe_divide
from rowproof.operators.reshape import ensure_row_per_column

# 2**15 HyperLogLog registers take 32 KiB and give a standard error of 0.6%.
_REGISTER_BITS = 15
# Per-task sketches are first merged into this many groups, so no single task has to read all of them.
_MERGE_GROUPS = 64


def _build_hll_sketches(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> DataFrame:
    """Compute the row count, null count and HyperLogLog sketch for each group and column.

    Values are hashed first because the sketch itself ignores nulls and empty strings.
    """
    column_stats_sql = ", ".join(
        f"struct({sql_string(name)} AS column_name, count_if({sql_name(name)} IS NULL) AS null_count, "
        f"hll_sketch_agg(xxhash64({sql_name(name)}), {_REGISTER_BITS}) AS sketch)"
        for name in columns
    )
    grouped = df.withColumn("_group", group_key).groupBy("_group")
    stats_df = grouped.agg(
        count("*").alias("row_count"),
        expr(f"array({column_stats_sql})").alias("columns"),
    )
    return stats_df.select("_group", "row_count", inline("columns"))


def _merged_distinct_estimate() -> Column:
    # Union the sketch with itself so the estimate depends only on the registers, not on row order.
    merged_sketch = hll_union_agg("sketch")
    return least(
        hll_sketch_estimate(hll_union(merged_sketch, merged_sketch)), F.sum("row_count")
    )


def approx_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts in one scan that shuffles only sketches."""
    columns = columns or df.columns
    merged = _build_hll_sketches(
        df, columns, spark_partition_id() % _MERGE_GROUPS
    ).groupBy("column_name")
    merged = merged.agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        _merged_distinct_estimate().alias("distinct_estimate"),
    )
    return ensure_row_per_column(merged, columns).withColumn(
        "distinct_ratio", safe_divide("distinct_estimate", "row_count")
    )


def rolling_distinct_profile(
    df: DataFrame, timestamp_col: str, columns: Sequence[str], days: int = 30
) -> DataFrame:
    """Estimate distinct counts over a trailing window of ``days`` calendar days for each ``load_day`` with data.

    Each day is sketched once; only the sketches are replicated across the windows that include them.
    """
    daily_df = _build_hll_sketches(df, columns, column(timestamp_col).cast("date"))
    exploded_df = daily_df.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    rolling_df = exploded_df.groupBy(
        date_add("_group", "age").alias("load_day"), "column_name"
    ).agg(
        F.sum("row_count").alias("row_count"),
        _merged_distinct_estimate().alias("distinct_estimate"),
        F.min("age").alias("age"),
    )
    load_days_df = rolling_df.where(col("age") == 0).drop("age")
    return load_days_df.withColumn(
        "distinct_ratio", safe_divide("distinct_estimate", "row_count")
    )
