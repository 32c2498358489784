"""Standalone data quality checks for use outside a rule list.

Row-level checks return their input with a 0/1 ``violation_<name>`` column. Nulls pass unless the check tests for
them. Input columns are never modified: a flag name collision raises an error, and any other added column gets a
numeric suffix on collision, as in ``reason_2``. Table-level checks return one row of metrics.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnan,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StringType

from rowproof.functions import patterns
from rowproof.functions.names import column, make_unique_name
from rowproof.functions.numbers import parse_date, parse_number, safe_divide
from rowproof.functions.text import join_matching_names, shape
from rowproof.operators.audit import key_counts, violation_flag, with_violation_flag
from rowproof.operators.correlation import compute_correlations
from rowproof.operators.joins import lookup_join, salted_join
from rowproof.operators.profile import shape_profile
from rowproof.operators.reshape import require_numeric, union_all, append_columns
from rowproof.operators.rows import top_n_per_group
from rowproof.plans import rules
from rowproof.plans.validation import require_column_predicates, require_predicates

MIN_SHAPE_SHARE = 0.05


def check_completeness(
    df: DataFrame, required: Sequence[str], name: str = "completeness"
) -> DataFrame:
    """Flag rows where a required column is null, and list the null columns in ``missing_columns``."""
    flagged_df = with_violation_flag(
        df, name, expr(rules.completeness(name, required).condition)
    )
    return append_columns(
        flagged_df,
        {
            "missing_columns": join_matching_names(
                {c: column(c).isNull() for c in required}
            )
        },
    )


def check_regex(
    df: DataFrame, target: str | Column, pattern: str, name: str = "regex"
) -> DataFrame:
    """Flag values that do not match the pattern. The pattern is used as given, without adding anchors."""
    return with_violation_flag(df, name, column(target).rlike(pattern))


def check_email(df: DataFrame, target: str | Column, name: str = "email") -> DataFrame:
    """Flag values that are not an email address."""
    return check_regex(df, target, patterns.anchor_pattern(patterns.EMAIL), name)


def check_phone(df: DataFrame, target: str | Column, name: str = "phone") -> DataFrame:
    """Flag values with characters other than digits, whitespace, ``+ - ( ) .`` and the ``x`` of an extension."""
    return check_regex(df, target, patterns.anchor_pattern(patterns.PHONE), name)


def check_name(df: DataFrame, target: str | Column, name: str = "name") -> DataFrame:
    """Flag values that are not a personal name. Letters of any script and ``. , ' -`` are allowed."""
    return check_regex(df, target, patterns.anchor_pattern(patterns.PERSON_NAME), name)


def check_company(
    df: DataFrame, target: str | Column, name: str = "company"
) -> DataFrame:
    """Flag values with characters other than ASCII letters, digits, whitespace and ``, . & -``."""
    return check_regex(df, target, patterns.anchor_pattern(patterns.COMPANY), name)


def check_job_title(
    df: DataFrame, target: str | Column, name: str = "job_title"
) -> DataFrame:
    """Flag values that are not a job title. Commas, slashes, ampersands and brackets are allowed."""
    return check_regex(df, target, patterns.anchor_pattern(patterns.JOB_TITLE), name)


def check_range(
    df: DataFrame,
    target: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
    cast: bool = False,
    name: str = "range",
) -> DataFrame:
    """Flag values outside the bounds, with a ``reason``: 'not_a_number' or 'out_of_range'.

    A string column is rejected unless ``cast`` is set, in which case non-numeric strings fail. NaN always fails.
    """
    value = column(target)
    if cast and isinstance(df.schema[target].dataType, StringType):
        number = parse_number(value)
    else:
        require_numeric(df, [target])
        number = when(~isnan(value), value)
    out_of_range = lit(False)
    if low is not None:
        out_of_range |= number < low if inclusive else number <= low
    if high is not None:
        out_of_range |= number > high if inclusive else number >= high
    reason = when(value.isNotNull() & number.isNull(), "not_a_number").when(
        out_of_range, "out_of_range"
    )
    return with_violation_flag(
        append_columns(df, {"reason": reason}), name, reason.isNull()
    )


def check_cross_column(
    df: DataFrame, left: str, operator: str, right: str, name: str = "cross_column"
) -> DataFrame:
    """Flag rows where a comparison of two columns is false. The columns are compared using their declared types."""
    return with_violation_flag(
        df, name, expr(rules.cross_column(name, left, operator, right).condition)
    )


def check_expression(
    df: DataFrame, condition: str | Column, name: str = "expression"
) -> DataFrame:
    """Flag rows where a condition is false, and add its result (true, false or null) as ``condition_result``."""
    if isinstance(condition, str):
        require_predicates(df, [condition])
        condition = expr(condition)
    else:
        require_column_predicates(df, [condition])
    evaluated_df = append_columns(df, {"condition_result": condition})
    return with_violation_flag(evaluated_df, name, column(evaluated_df.columns[-1]))


def find_accepted_shapes(
    df: DataFrame, columns: Sequence[str], min_share: float = MIN_SHAPE_SHARE
) -> dict[str, dict[str, float]]:
    """Return each column's top shape and all shapes covering ``min_share``, with their shares, most frequent first.

    At most ``1 / min_share`` shapes per column can qualify, which bounds the data collected to the driver.
    """
    shapes_df = shape_profile(df, columns, examples=False)
    top_shapes_df = top_n_per_group(
        shapes_df,
        ["column_name"],
        [desc("row_count"), "shape"],
        math.ceil(1 / min_share),
        "place",
    )
    frequent_df = top_shapes_df.where(
        (col("place") == 1) | (col("shape_share") >= min_share)
    )
    accepted: dict[str, dict[str, float]] = {name: {} for name in columns}
    for row in sorted(frequent_df.collect(), key=lambda row: row["place"]):
        accepted[row["column_name"]][row["shape"]] = row["shape_share"]
    return accepted


def check_format_consistency(
    df: DataFrame, columns: Sequence[str], min_share: float = MIN_SHAPE_SHARE
) -> DataFrame:
    """Add ``<column>_shape`` for each column, and flag rare shapes in ``violation_<column>_format``."""
    accepted = find_accepted_shapes(df, columns, min_share)
    result_df = append_columns(
        df, {f"{name}_shape": shape(column(name)) for name in accepted}
    )
    for name, shape_col in zip(
        accepted, map(column, result_df.columns[len(df.columns) :])
    ):
        result_df = with_violation_flag(
            result_df,
            f"{name}_format",
            shape_col.isNull() | shape_col.isin(list(accepted[name])),
        )
    return result_df


def check_functional_dependency(
    df: DataFrame,
    determinant: str,
    dependent: str,
    expected: str = "expected_value",
    name: str = "dependency",
) -> DataFrame:
    """Flag rows whose ``dependent`` value is not the mode for their ``determinant``.

    The mode is added in the column named by ``expected``. Ties resolve to the smallest value.
    """
    key = column(determinant)
    value = column(dependent)
    expected = make_unique_name(df.columns, expected)
    counts_df = (
        df.where(key.isNotNull() & value.isNotNull())
        .groupBy(key, value)
        .agg(count("*").alias("_rows"))
    )
    modes_df = counts_df.groupBy(key).agg(
        min_by(value, struct(-col("_rows"), value)).alias(expected)
    )
    joined_df = lookup_join(df, modes_df, [determinant]).select(
        *map(column, df.columns), column(expected)
    )
    return with_violation_flag(joined_df, name, value == column(expected))


def check_referential_integrity(
    df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    name: str = "unknown_parent",
) -> DataFrame:
    """Join in the parent table's columns, and flag orphan rows whose non-null foreign key has no match.

    ``parent_key`` must be unique in ``parent_df`` to avoid join fan-out. Further checks on the result
    can then span both tables.
    """
    lookup_df = parent_df.withColumnRenamed(parent_key, foreign_key).withColumn(
        "_found", lit(True)
    )
    parent_cols = [col_name for col_name in parent_df.columns if col_name != parent_key]
    joined_df = salted_join(df, lookup_df, [foreign_key])
    flagged_df = with_violation_flag(
        joined_df, name, column(foreign_key).isNull() | col("_found").isNotNull()
    )
    return flagged_df.select(
        *map(column, [*df.columns, *parent_cols, f"violation_{name}"])
    )


def convert_types(
    df: DataFrame, numbers: Mapping[str, str], dates: Mapping[str, str]
) -> DataFrame:
    """Add typed copies of string columns. ``numbers`` and ``dates`` map source column names to output column names.

    Values are not trimmed or cleaned. ``failed_columns`` lists the columns whose non-null value failed to parse.
    """
    converted_df = df.withColumns(
        {
            **{
                dest: parse_number(column(source), patterns.PLAIN_DECIMAL)
                for source, dest in numbers.items()
            },
            **{dest: parse_date(column(source)) for source, dest in dates.items()},
        }
    )
    failed = {
        source: column(source).isNotNull() & column(dest).isNull()
        for source, dest in {**numbers, **dates}.items()
    }
    return converted_df.withColumn("failed_columns", join_matching_names(failed))


def check_uniqueness(
    df: DataFrame,
    keys: Sequence[Sequence[str]],
    threshold: float = rules.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare the row count with the distinct count, one row per key. A value seen three times is two failures."""
    counts_df = union_all(
        key_counts(df, key).select(lit(",".join(key)).alias("target_columns"), "*")
        for key in keys
    )
    return counts_df.withColumn(
        "passed", safe_divide("failure_count", "total_rows") <= threshold
    )


def check_correlation(
    df: DataFrame, bounds: Mapping[tuple[str, str], tuple[float, float]]
) -> DataFrame:
    """Check that ``r`` is within its inclusive bounds, returning one row per pair of numeric columns."""
    pair_checks = [
        when(
            (col("column_a") == col_a) & (col("column_b") == col_b),
            col("r").between(low, high),
        )
        for (col_a, col_b), (low, high) in bounds.items()
    ]
    evaluated_df = compute_correlations(df, list(bounds)).withColumn(
        "passed", coalesce(*pair_checks)
    )
    return evaluated_df.withColumn(
        "failure_count", violation_flag(col("passed")).cast("bigint")
    )
