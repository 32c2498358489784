"""Pearson correlations that skip non-finite values and never raise on a constant column."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, transform

from rowproof.functions.names import column, sql_name
from rowproof.functions.numbers import is_finite_sql
from rowproof.operators.comoments import comoments, group_comoments, pearson
from rowproof.operators.reshape import require_numeric, fill_null_counts
from rowproof.sources.tables import create_local_df

# Maximum pairs to compute in one generated aggregate. Beyond this, the cost grows quadratically with the column count.
MAX_INLINE_PAIRS = 6


def _pair_moments(pairs: Sequence[tuple[str, str]]) -> Column:
    """Build an aggregate expression that returns an array with the moments of each pair."""

    def build_moments_sql(index: int, pair: tuple[str, str]) -> str:
        x, y = (
            f"IF({' AND '.join(map(is_finite_sql, pair))}, double({sql_name(name)}), NULL)"
            for name in pair
        )
        # Rounding errors can give a constant column a tiny nonzero variance.
        var_x, var_y = (
            f"IF(min({expr}) < max({expr}), var_pop({expr}), 0)" for expr in (x, y)
        )
        stats_sql = f"{var_x} AS squares_a, {var_y} AS squares_b, covar_pop({x}, {y}) AS products"
        return f"struct({index} AS pair, count(*) AS total_rows, count({x}) AS pair_rows, {stats_sql})"

    return F.expr(
        f"array({', '.join(build_moments_sql(*indexed_pair) for indexed_pair in enumerate(pairs))})"
    )


def _aggregate_pair_moments(
    df: DataFrame, pairs: Sequence[tuple[str, str]], group_cols: Sequence[str]
) -> DataFrame:
    grouped_df = df.groupBy(*map(column, group_cols)).agg(
        _pair_moments(pairs).alias("_pairs")
    )
    return grouped_df.select(*map(column, group_cols), inline("_pairs"))


def _with_pearson_r(moments_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    r = pearson(col("products"), col("squares_a"), col("squares_b"))
    return moments_df.select(
        *map(column, group_cols), "pair", "total_rows", "pair_rows", r.alias("r")
    )


def get_paired_columns(pairs: Sequence[tuple[str, str]]) -> list[str]:
    return sorted({name for pair in pairs for name in pair})


def _build_pair_index(
    spark: SparkSession, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    index_by_name = {
        name: index for index, name in enumerate(get_paired_columns(pairs))
    }
    index_rows = [
        (index, *sorted(map(index_by_name.get, pair)))
        for index, pair in enumerate(pairs)
    ]
    return create_local_df(spark, index_rows, "pair int, a int, b int")


def correlations_from_moments(
    moments_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``pair_correlations`` from the ``comoments`` of ``get_paired_columns``, which may be stored or merged."""
    return _with_pearson_r(
        fill_null_counts(
            _build_pair_index(moments_df.sparkSession, pairs).join(
                moments_df, ["a", "b"], "left"
            )
        )
    )


def pair_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``total_rows``, ``pair_rows`` and ``r`` for each group and ``pair`` (its index in ``pairs``).

    Each pair uses the rows in which both values are finite. ``r`` is null if there are fewer than two such rows
    or either column is constant. All pairs share a single scan that does not duplicate rows: plain aggregates
    for up to ``MAX_INLINE_PAIRS`` pairs, and ``comoments`` for more.
    """
    require_numeric(df, get_paired_columns(pairs))
    if len(pairs) <= MAX_INLINE_PAIRS:
        return _with_pearson_r(
            _aggregate_pair_moments(df, pairs, group_cols), group_cols
        )
    if not group_cols:
        return correlations_from_moments(
            comoments(df, get_paired_columns(pairs)), pairs
        )
    pair_index_df = broadcast(_build_pair_index(df.sparkSession, pairs))
    result_df = _with_pearson_r(
        group_comoments(df, get_paired_columns(pairs), group_cols).join(
            pair_index_df, ["a", "b"]
        ),
        ["group"],
    )
    return result_df.select("group.*", *result_df.columns[1:])


def compute_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pair_rows`` and ``r`` for each group and pair of numeric columns."""
    if not pairs:
        placeholder_exprs = (
            "'' AS column_a",
            "'' AS column_b",
            "0L AS pair_rows",
            "0D AS r",
        )
        return df.selectExpr(*map(sql_name, group_cols), *placeholder_exprs).limit(0)
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    names_df = broadcast(
        create_local_df(
            df.sparkSession, indexed_pairs, "pair int, column_a string, column_b string"
        )
    )
    correlations_df = pair_correlations(df, pairs, group_cols).join(names_df, "pair")
    return correlations_df.select(
        *map(column, group_cols), "column_a", "column_b", "pair_rows", "r"
    )


class DiscoveryStats(NamedTuple):
    """The ``r`` of each strongly correlated pair, and each predicate's pass rate over the rows where it is not null."""

    strong: dict[tuple[str, str], float]
    shares: list[float | None]


def _compute_wide_discovery_stats(
    df: DataFrame, columns: Sequence[str], predicates: Sequence[str], min_abs_r: float
) -> DiscoveryStats:
    r = pearson(col("products"), col("squares_a"), col("squares_b"))
    # Recover the integer count of passing rows to remove the rounding error from merging means.
    pass_rate = F.expr("try_divide(rint(mean_a * pair_rows), pair_rows)")
    is_relevant = (col("a") >= len(columns)) | (
        (col("a") < col("b")) & (F.abs(r) >= min_abs_r)
    )
    rows = (
        comoments(df, columns, predicates)
        .where(is_relevant)
        .select("a", "b", r.alias("r"), pass_rate.alias("share"))
        .collect()
    )
    pass_rates = {
        row["a"] - len(columns): row["share"] for row in rows if row["a"] == row["b"]
    }
    strong_pairs = {
        (columns[row["a"]], columns[row["b"]]): row["r"]
        for row in rows
        if row["a"] < row["b"]
    }
    return DiscoveryStats(
        strong_pairs, [pass_rates.get(index) for index in range(len(predicates))]
    )


def compute_discovery_stats(
    df: DataFrame, columns: Sequence[str], predicates: Sequence[str], min_abs_r: float
) -> DiscoveryStats:
    """Find the column pairs with ``abs(r) >= min_abs_r`` and the pass rate of each predicate in a single scan."""
    require_numeric(df, columns)
    pairs = list(combinations(columns, 2))
    if len(pairs) > MAX_INLINE_PAIRS:
        return _compute_wide_discovery_stats(df, columns, predicates, min_abs_r)
    if not pairs and not predicates:
        return DiscoveryStats({}, [])

    def compute_r(moments: Column) -> Column:
        return pearson(moments["products"], moments["squares_a"], moments["squares_b"])

    r_array = transform(_pair_moments(pairs), compute_r) if pairs else array()
    r_values, *pass_rates = df.agg(
        r_array, *[F.expr(f"avg(int({predicate}))") for predicate in predicates]
    ).first()
    return DiscoveryStats(
        {
            pair: r
            for pair, r in zip(pairs, r_values)
            if r is not None and abs(r) >= min_abs_r
        },
        pass_rates,
    )
