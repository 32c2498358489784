"""Discover column pairs that are candidates for a rule: numeric correlations and functional dependencies."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, regexp_extract

from rowproof.functions.names import column, sql_name
from rowproof.functions.numbers import safe_divide
from rowproof.operators.correlation import compute_correlations
from rowproof.operators.reshape import stack, fill_null_counts
from rowproof.plans.rules import DEFAULT_THRESHOLD
from rowproof.sources.tables import create_local_df

STRONG_CORRELATION = 0.8
# SQL templates for numeric features of a text value. All except "missing" return null for null input.
TEXT_FEATURES = {
    "missing": "int({0} IS NULL)",
    "length": "length({0})",
    "digits": "length(regexp_replace({0}, '[^0-9]+', ''))",
    "capitals": "length(regexp_replace({0}, '[^A-Z]+', ''))",
}


def discover_correlations(
    df: DataFrame, columns: Sequence[str], min_abs_r: float = STRONG_CORRELATION
) -> DataFrame:
    """Compute the correlation of every pair of numeric columns, flagging rule candidates as ``suggested``."""
    is_suggested = coalesce(F.abs("r") >= min_abs_r, lit(False))
    return compute_correlations(df, list(combinations(columns, 2))).withColumn(
        "suggested", is_suggested
    )


def compare_group_correlations(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    tolerance: float = 0.2,
    min_rows: int = 100,
) -> DataFrame:
    """Compare each pair's per-group ``r`` with its ``overall_r`` to find where a correlation rule would not hold.

    ``departs`` is true if the group has at least ``min_rows`` for the pair and the two differ by more than
    ``tolerance``. This exposes sources that mix up units, and correlations caused only by pooling dissimilar groups.
    """
    pairs = list(combinations(columns, 2))
    join_keys = ["column_a", "column_b"]
    overall_df = broadcast(
        compute_correlations(df, pairs).select(*join_keys, col("r").alias("overall_r"))
    )
    deviates = (col("pair_rows") >= min_rows) & (
        F.abs(col("r") - col("overall_r")) > tolerance
    )
    return (
        compute_correlations(df, pairs, group_cols)
        .join(overall_df, join_keys)
        .select(
            *map(column, group_cols),
            *join_keys,
            "pair_rows",
            "r",
            "overall_r",
            coalesce(deviates, lit(False)).alias("departs"),
        )
    )


def discover_text_feature_correlations(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Correlate each of the ``TEXT_FEATURES`` of each text column with each feature of every later column.

    Correlation rules do not apply to text, but this exposes quality issues that occur together: fields missing from
    the same rows, a source that sends uppercase values, or two dates in the same wrong format.
    """
    feature_exprs = {
        f"{name}:{feature}": sql.format(sql_name(name))
        for name in columns
        for feature, sql in TEXT_FEATURES.items()
    }
    features_df = df.selectExpr(
        *[f"{sql} AS {sql_name(name)}" for name, sql in feature_exprs.items()]
    )
    pairs = [
        (f"{a}:{x}", f"{b}:{y}")
        for a, b in combinations(columns, 2)
        for x, y in product(TEXT_FEATURES, repeat=2)
    ]
    label_cols = [
        regexp_extract(f"column_{side}", "(?s)(.*):(.*)", group_index).alias(
            f"{prefix}_{side}"
        )
        for side in "ab"
        for group_index, prefix in enumerate(("column", "trait"), start=1)
    ]
    return compute_correlations(features_df, pairs).select(
        *label_cols, "pair_rows", "r"
    )


def discover_functional_dependencies(
    df: DataFrame, columns: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Measure how closely each ordered column pair satisfies the dependency ``determinant`` -> ``dependent``.

    ``violating_rows`` is the minimum number of rows to remove for it to hold exactly. Rows with a null in either
    column are excluded. Value combinations are counted once and reused for both directions of a pair.
    """
    pairs = list(combinations(range(len(columns)), 2))
    string_exprs = [f"string({sql_name(name)})" for name in columns]
    stacked_df = stack(
        df,
        [(i, j, string_exprs[i], string_exprs[j]) for i, j in pairs],
        ["i", "j", "x", "y"],
    ).dropna()
    combination_counts_df = stacked_df.groupBy("i", "j", "x", "y").count()
    directed_df = stack(
        combination_counts_df,
        [("i", "j", "x"), ("j", "i", "y")],
        ["source", "target", "value"],
        ["count"],
    )
    value_stats_df = directed_df.groupBy("source", "target", "value").agg(
        F.sum("count").alias("rows"), F.max("count").alias("agreeing")
    )
    pair_stats_df = value_stats_df.groupBy("source", "target").agg(
        F.sum("rows").alias("pair_rows"),
        count("*").alias("determinant_values"),
        F.sum(col("rows") - col("agreeing")).alias("violating_rows"),
    )
    all_pairs_df = create_local_df(
        df.sparkSession,
        [
            (i, j, columns[i], columns[j])
            for i, j in permutations(range(len(columns)), 2)
        ],
        "source int, target int, determinant string, dependent string",
    )
    result_df = fill_null_counts(
        all_pairs_df.join(broadcast(pair_stats_df), ["source", "target"], "left")
    )
    return result_df.drop("source", "target").withColumn(
        "holds", safe_divide("violating_rows", "pair_rows") <= threshold
    )
