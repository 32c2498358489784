"""Outlier detection per column, per group, and against a fitted linear relation.

NaN and infinite values are excluded from all statistics and count as outliers when rows are flagged. Like those in
``checks``, these checks never modify an input column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    count,
    count_if,
    covar_pop,
    expr,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from rowproof.functions.names import column, sql_name
from rowproof.functions.numbers import double, finite_or_null, is_finite, is_finite_sql
from rowproof.operators.audit import with_violation_flag
from rowproof.operators.histograms import column_quartiles
from rowproof.operators.joins import lookup_join
from rowproof.operators.quantiles import exact_quantiles
from rowproof.operators.reshape import (
    ensure_row_per_column,
    require_numeric,
    unpivot_columns,
    text_columns,
    append_columns,
)
from rowproof.operators.spreads import compute_exact_spreads
from rowproof.plans import rules
from rowproof.plans.params import (
    IQR,
    DEFAULT_IQR_MULTIPLIER,
    DEFAULT_ZSCORE_THRESHOLD,
    ZSCORE,
)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUARTILE_ACCURACY = 10_000
# Relative differences below this are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-12


def _iqr_fences(q1: Column, q3: Column, multiplier: float) -> dict[str, Column]:
    return {
        "low_fence": q1 - multiplier * (q3 - q1),
        "high_fence": q3 + multiplier * (q3 - q1),
    }


def _within_fences(value: Column) -> Column:
    return is_finite(value) & value.between(F.col("low_fence"), F.col("high_fence"))


def check_outlier_iqr(
    df: DataFrame,
    target: str,
    multiplier: float = DEFAULT_IQR_MULTIPLIER,
    name: str = "outlier",
) -> DataFrame:
    """Add ``low_fence`` and ``high_fence``, computed from exact quartiles, and flag values outside them."""
    q1, q3 = column_quartiles(df, [target])[target]
    fences = _iqr_fences(double(q1), double(q3), multiplier)
    value = column(target)
    return with_violation_flag(
        append_columns(df, fences),
        name,
        is_finite(value) & value.between(*fences.values()),
    )


def check_outlier_zscore(
    df: DataFrame,
    target: str,
    sigmas: float = DEFAULT_ZSCORE_THRESHOLD,
    name: str = "outlier",
) -> DataFrame:
    """Add ``z_score`` (null for a constant column) and flag rows whose absolute z-score exceeds ``sigmas``."""
    require_numeric(df, [target])
    ((mean, stddev),) = compute_exact_spreads(
        df, [rules.outlier(name, target, method=ZSCORE)]
    ).values()
    z_score = (finite_or_null(column(target)) - double(mean)) / double(stddev or None)
    is_valid = is_finite(column(target)) & (F.abs(z_score) <= sigmas)
    return with_violation_flag(append_columns(df, {"z_score": z_score}), name, is_valid)


def check_outlier(
    df: DataFrame,
    target: str,
    method: str = IQR,
    k: float | None = None,
    cast: bool = False,
    name: str = "outlier",
) -> DataFrame:
    """Flag outliers using the 'iqr' or 'zscore' method, adding only the flag column.

    ``k`` is the IQR multiplier or the z-score threshold, depending on the method. String columns are rejected
    unless ``cast`` is set, in which case non-numeric strings are flagged like NaN.
    """
    rule = rules.outlier(name, target, k, method, cast)
    if not (cast and target in text_columns(df)):
        require_numeric(df, [target])
    return with_violation_flag(
        df,
        name,
        expr(
            rule.params.bound_condition(
                target, compute_exact_spreads(df, [rule])[rule.measure]
            )
        ),
    )


def approx_outlier_fences(
    df: DataFrame, columns: Sequence[str], multiplier: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Return each column's IQR fences from approximate quartiles, with the exact count of values outside them."""
    require_numeric(df, columns)
    values_df = unpivot_columns(df, columns, "double")
    finite_value = finite_or_null(F.col("value"))
    quartiles_df = values_df.groupBy("column_name").agg(
        count(finite_value).alias("finite_count"),
        percentile_approx(finite_value, [0.25, 0.75], _QUARTILE_ACCURACY).alias(
            "quartiles"
        ),
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    fences_df = quartiles_df.withColumns(
        {"q1": q1, "q3": q3, **_iqr_fences(q1, q3, multiplier)}
    ).drop("quartiles")
    grouped = values_df.join(broadcast(fences_df), "column_name").groupBy(
        *fences_df.columns
    )
    return ensure_row_per_column(
        grouped.agg(count_if(~_within_fences(F.col("value"))).alias("outlier_rows")),
        columns,
    )


def compute_group_fences(
    df: DataFrame,
    group_col: str,
    target: str,
    min_rows: int = 10,
    multiplier: float = DEFAULT_IQR_MULTIPLIER,
) -> DataFrame:
    """Return ``usable_rows`` and exact IQR fences for each non-null group. Fences are null below ``min_rows``."""
    require_numeric(df, [target])
    values_df = df.select(
        column(group_col).alias("group"), column(target).cast("double").alias("value")
    )
    quartiles_df = exact_quantiles(values_df, ["group"], q1=0.25, q3=0.75)
    has_min_rows = F.col("population") >= min_rows
    return quartiles_df.select(
        F.col("group").alias(group_col),
        F.col("population").alias("usable_rows"),
        *[
            when(has_min_rows, fence).alias(name)
            for name, fence in _iqr_fences(F.col("q1"), F.col("q3"), multiplier).items()
        ],
    )


def find_group_outliers(
    df: DataFrame, group_col: str, target: str, fences_df: DataFrame
) -> DataFrame:
    """Return rows with a finite value strictly outside their group's fences, including the fence columns."""
    joined_df = lookup_join(
        df,
        fences_df.select(column(group_col), "low_fence", "high_fence").dropna(),
        [group_col],
        "inner",
    )
    return joined_df.where(is_finite(column(target)) & ~_within_fences(column(target)))


@dataclass(frozen=True)
class LinearRelation:
    """Linear model ``target = intercept + sum(slope * predictor)``, with residuals allowed up to ``tolerance``."""

    target: str
    intercept: float
    slopes: dict[str, float]
    tolerance: float

    def _expected_sql(self) -> str:
        terms = [
            f"{slope!r}D * {sql_name(name)}" for name, slope in self.slopes.items()
        ]
        return " + ".join([f"{self.intercept!r}D", *terms])

    def _usable_sql(self) -> str:
        return " AND ".join(map(is_finite_sql, [self.target, *self.slopes]))

    def expected(self) -> Column:
        """Return the fitted value, or null unless the target and all predictors are finite."""
        return when(expr(self._usable_sql()), expr(self._expected_sql()))

    def as_rule(self, rule_id: str) -> rules.Rule:
        """Convert the relation to an expression rule. Rows with a null or non-finite input pass."""
        within_tolerance = f"abs({sql_name(self.target)} - ({self._expected_sql()})) <= {self.tolerance!r}D"
        return rules.expression(
            rule_id,
            [self.target, *self.slopes],
            f"NOT ({self._usable_sql()}) OR {within_tolerance}",
        )


def fit_linear_relation(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    sigmas: float = DEFAULT_ZSCORE_THRESHOLD,
) -> LinearRelation | None:
    """Fit ordinary least squares on rows whose inputs are all finite. Return None if the fit is not unique.

    The first scan computes the covariances used to solve the normal equations. The second computes the
    residuals; the tolerance is ``sigmas`` times the RMSE.
    """
    column_names = [*predictors, target]
    require_numeric(df, column_names)
    numeric_cols = [column(name).cast("double") for name in column_names]
    finite_df = df.where(reduce(and_, map(is_finite, numeric_cols)))
    index_pairs = list(combinations_with_replacement(range(len(column_names)), 2))
    has_variance, means, covariances = finite_df.agg(
        array(*[F.min(col) < F.max(col) for col in numeric_cols[:-1]]),
        array(*map(avg, numeric_cols)),
        array(*[covar_pop(numeric_cols[i], numeric_cols[j]) for i, j in index_pairs]),
    ).first()
    if not all(has_variance) or not np.isfinite(covariances).all():
        return None

    cov_matrix = np.zeros((len(column_names), len(column_names)))
    for (i, j), covariance in zip(index_pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    stddevs = np.sqrt(np.diag(cov_matrix)[:-1])
    predictor_correlations = cov_matrix[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.matrix_rank(predictor_correlations, tol=_ROUNDING_TOLERANCE) < len(
        predictors
    ):
        return None
    slopes = (
        np.linalg.solve(predictor_correlations, cov_matrix[:-1, -1] / stddevs) / stddevs
    )
    intercept = float(means[-1] - slopes @ means[:-1])
    relation = LinearRelation(
        target, intercept, dict(zip(predictors, slopes.tolist())), tolerance=0.0
    )

    residual = numeric_cols[-1] - relation.expected()
    rmse, max_abs_target = finite_df.agg(
        sqrt(avg(residual * residual)), F.max(F.abs(numeric_cols[-1]))
    ).first()
    return LinearRelation(
        target,
        intercept,
        relation.slopes,
        max(sigmas * rmse, _ROUNDING_TOLERANCE * max_abs_target),
    )


def check_relation(
    df: DataFrame,
    relation: LinearRelation | None,
    expected_col: str,
    name: str = "relation",
) -> DataFrame:
    """Add the fitted value as ``expected_col`` and flag rows whose residual exceeds the tolerance.

    No rows are flagged if ``relation`` is None.
    """
    if relation is None:
        return with_violation_flag(
            append_columns(df, {expected_col: double(None)}), name, lit(True)
        )
    fitted_df = append_columns(df, {expected_col: relation.expected()})
    return with_violation_flag(fitted_df, name, expr(relation.as_rule(name).condition))
