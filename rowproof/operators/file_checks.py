"""Profile and validate many CSV files in a single job, using each file's own header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    stack,
    struct,
    when,
)

from rowproof.functions import csv_text, patterns
from rowproof.functions.numbers import safe_divide
from rowproof.functions.text import ascii_lower
from rowproof.operators.inference import MIN_MATCH_SHARE
from rowproof.operators.joins import lookup_join
from rowproof.plans.derivation import Evidence
from rowproof.plans.rules import DEFAULT_THRESHOLD
from rowproof.sources.csv_files import CsvFiles, lowercase_header

_PATTERN_RULES = {"email": patterns.EMAIL, "phone": patterns.PHONE}
_COLUMN_KEY = ["file_id", "column_position"]


def profile_files(csv: CsvFiles) -> DataFrame:
    """Compute row, null and distinct counts and ratios, and pattern mismatches, per file and column position.

    Values are grouped first, so each distinct value is matched once and large files are distributed across tasks.
    """
    lines_df = csv.lines(size("header").alias("width"))
    cells_df = lines_df.select(
        "file_id", "fields", explode(sequence(lit(1), "width")).alias("column_position")
    )
    value = csv_text.field_value("fields", col("column_position") - 1)
    value_counts_df = cells_df.groupBy(*_COLUMN_KEY, value.alias("value")).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    count_exprs = {
        "row_count": F.sum("count"),
        "null_count": count_rows_where(col("value").isNull()),
        "distinct_count": count("*"),
        **{
            f"not_{rule_name}": count_rows_where(~patterns.matches(col("value"), p))
            for rule_name, p in _PATTERN_RULES.items()
        },
    }
    stats_df = value_counts_df.groupBy(*_COLUMN_KEY).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    columns_df = csv.files.select(
        "file_id", "dataset_name", posexplode("header").alias("index", "column_name")
    )
    columns_df = columns_df.withColumn("column_position", col("index") + 1).drop(
        "index"
    )
    return (
        columns_df.join(stats_df, _COLUMN_KEY, "left")
        .fillna(0, list(count_exprs))
        .withColumns(
            {
                "null_ratio": safe_divide("null_count", "row_count"),
                "distinct_ratio": safe_divide("distinct_count", "row_count"),
            }
        )
    )


def evaluate_files(
    profile_df: DataFrame,
    evidence: Evidence = Evidence(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Derive and evaluate each file's rules from its profile, which already contains all the required counts.

    A column gets 'completeness' if it is mostly non-null, 'uniqueness' if it is named 'id' or ends in '_id', 'email'
    if most of its values are email addresses, and 'phone' if its name contains 'phone'.
    """
    lowercase_name = ascii_lower(col("column_name"))
    non_null_count = col("row_count") - col("null_count")
    rules = {
        "completeness": (
            col("null_ratio") <= evidence.max_null_ratio,
            col("null_count"),
        ),
        "uniqueness": (
            (lowercase_name == "id") | lowercase_name.endswith("_id"),
            col("row_count") - col("distinct_count"),
        ),
        "email": (
            safe_divide(non_null_count - col("not_email"), non_null_count)
            >= MIN_MATCH_SHARE,
            col("not_email"),
        ),
        "phone": (lowercase_name.contains("phone"), col("not_phone")),
    }
    stack_args = [
        expr
        for rule_name, (applies, failures) in rules.items()
        for expr in (lit(rule_name), applies, failures)
    ]
    candidates_df = profile_df.where(col("row_count") > 0).select(
        *_COLUMN_KEY,
        "dataset_name",
        "column_name",
        col("row_count").alias("total_rows"),
        stack(lit(len(rules)), *stack_args).alias(
            "rule_name", "applies", "failure_count"
        ),
    )
    applicable_df = candidates_df.where("applies").drop("applies")
    return applicable_df.withColumn(
        "passed", safe_divide("failure_count", "total_rows") <= threshold
    )


def extract_file_rules(results_df: DataFrame) -> DataFrame:
    """Extract the rules from the output of ``evaluate_files``, each with its regex pattern if it has one."""
    pattern = coalesce(
        *[
            when(col("rule_name") == rule_name, patterns.anchor_pattern(p))
            for rule_name, p in _PATTERN_RULES.items()
        ]
    )
    return results_df.select(
        *_COLUMN_KEY,
        "dataset_name",
        "column_name",
        "rule_name",
        pattern.alias("pattern"),
    )


def find_violating_lines(csv: CsvFiles, results_df: DataFrame) -> DataFrame:
    """Return one row per line and row-level rule it violates, with the column and the offending value."""
    violated_rules_df = results_df.where(
        (col("failure_count") > 0) & (col("rule_name") != "uniqueness")
    )
    # One entry per column and rule, so the size of each file's list is bounded by its column count.
    rule_entry = struct("column_position", "column_name", "rule_name")
    file_rules_df = violated_rules_df.groupBy("file_id").agg(
        collect_list(rule_entry).alias("rules")
    )
    lines_df = lookup_join(
        csv.lines("dataset_name"), file_rules_df, ["file_id"], "inner"
    )
    line_rules_df = lines_df.select(
        "file_id", "dataset_name", "line", "fields", inline("rules")
    )
    line_rules_df = line_rules_df.withColumn(
        "value", csv_text.field_value("fields", col("column_position") - 1)
    )

    is_violation = when(col("rule_name") == "completeness", col("value").isNull())
    for rule_name, pattern in _PATTERN_RULES.items():
        is_violation = is_violation.when(
            col("rule_name") == rule_name, ~patterns.matches(col("value"), pattern)
        )
    return line_rules_df.where(is_violation).drop("fields")


def with_field_counts(csv: CsvFiles) -> DataFrame:
    """Return each data line with its actual (``line_fields``) and expected (``header_fields``) field counts."""
    lines_df = csv.lines("dataset_name", size("header").alias("header_fields"))
    return lines_df.withColumn("line_fields", size("fields")).drop("fields")


def find_ragged_lines(csv: CsvFiles) -> DataFrame:
    """Return lines whose field count differs from the header's, which a CSV reader would silently pad or truncate."""
    return with_field_counts(csv).where(col("line_fields") != col("header_fields"))


def layout_report(csv: CsvFiles, expected_columns: Sequence[str]) -> DataFrame:
    """Compare each file's header with the lowercase ``expected_columns``, and count its short and long lines."""
    line_fields = col("line_fields")
    header_fields = col("header_fields")
    line_counts_df = (
        with_field_counts(csv)
        .groupBy("file_id")
        .agg(
            count("*").alias("data_lines"),
            count_if(line_fields < header_fields).alias("short_lines"),
            count_if(line_fields > header_fields).alias("long_lines"),
        )
    )
    headers_df = csv.files.select(
        "file_id",
        size("header").alias("header_fields"),
        array_except(lit(list(expected_columns)), lowercase_header()).alias("missing"),
        F.filter(
            "header", lambda name: ~ascii_lower(name).isin(*expected_columns)
        ).alias("extra"),
    )
    report_df = headers_df.join(line_counts_df, "file_id", "left").fillna(
        0, line_counts_df.columns[1:]
    )
    error_count = (
        size("missing") + size("extra") + col("short_lines") + col("long_lines")
    )
    return report_df.select(
        "file_id",
        "header_fields",
        array_join("missing", ",").alias("missing_columns"),
        array_join("extra", ",").alias("extra_columns"),
        *line_counts_df.columns[1:],
        (error_count == 0).alias("layout_ok"),
    )
