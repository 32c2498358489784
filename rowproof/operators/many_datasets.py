"""Audit many datasets at once, each against its own list of rules.

A plan per dataset would require a Spark job per dataset. Here both the rows and the rules are tables, so the audit
takes a few joins regardless of the number of datasets, rules and distinct conditions. Conditions are column expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    forall,
    greatest,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from rowproof.functions import patterns
from rowproof.functions.column_expressions import holds, parse_condition
from rowproof.functions.numbers import safe_divide
from rowproof.operators.audit import violation_flag
from rowproof.operators.joins import lookup_join
from rowproof.operators.reshape import union_all
from rowproof.plans.rules import UNIQUENESS

STATUS_OK = "ok"
_RULE_KEY = ["dataset_id", "rule_id"]
_COLUMN_KEY = ["dataset_id", "column_name"]
_ROWS_PER_BLOCK = 100_000


class Datasets(NamedTuple):
    """String-valued tables in long format, keyed by ``dataset_id``: their ``total_rows``, column names and cells.

    Each cell has a ``column_name``, a 1-based ``row_number`` and a ``value``. Missing cells are treated as null.
    """

    sizes: DataFrame
    columns: DataFrame
    cells: DataFrame

    @classmethod
    def from_catalog(cls, catalog_df: DataFrame) -> Datasets:
        """Build datasets in which row k holds each column's k-th sample value.

        Columns with the same name are deduplicated by keeping the smallest ``column_id``.
        """
        max_sample_count = greatest(F.max(size("sample_values")), lit(0)).cast("bigint")
        grouped_by_column = catalog_df.where(col("column_name").isNotNull()).groupBy(
            *_COLUMN_KEY
        )
        columns_df = grouped_by_column.agg(
            min_by("sample_values", "column_id").alias("values")
        )
        cells_df = columns_df.select(
            *_COLUMN_KEY, posexplode("values").alias("index", "value")
        )
        return cls(
            catalog_df.groupBy("dataset_id").agg(max_sample_count.alias("total_rows")),
            columns_df.select(*_COLUMN_KEY),
            cells_df.selectExpr(*_COLUMN_KEY, "index + 1L AS row_number", "value"),
        )


def validate_dataset_rules(datasets: Datasets, rules_df: DataFrame) -> DataFrame:
    """Return each rule of a known dataset with its ``status``, ``total_rows``, ``steps`` and the columns it ``reads``.

    ``rules_df`` has one row per ``dataset_id`` and ``rule_id``. The status is the first match among 'unsupported' (not a
    column expression), 'broken_pattern', 'unknown_column' and 'ok'. A uniqueness rule's condition is ignored.
    """
    is_key = col("rule_type").eqNullSafe(UNIQUENESS)
    parsed_df = lookup_join(rules_df, datasets.sizes, ["dataset_id"], "inner").select(
        *_RULE_KEY,
        "target_columns",
        "threshold",
        "total_rows",
        is_key.alias("is_key"),
        parse_condition(when(~is_key, col("rule_condition"))).alias("read"),
    )
    input_columns = coalesce("read.columns", "target_columns")
    # Attach the rule struct to each rule's first exploded row, so that its condition is parsed only once.
    exploded_df = parsed_df.select(
        "*",
        posexplode_outer(array_union("target_columns", input_columns)).alias(
            "place", "column_name"
        ),
    )
    rule = struct(
        "threshold",
        "total_rows",
        "is_key",
        "read.steps",
        "read.patterns",
        input_columns.alias("reads"),
    )
    exploded_df = exploded_df.select(
        *_RULE_KEY,
        "column_name",
        when(col("place") > 0, None).otherwise(rule).alias("rule"),
    )
    grouped_by_rule = exploded_df.join(
        datasets.columns.withColumn("found", lit(True)), _COLUMN_KEY, "left"
    ).groupBy(*_RULE_KEY)
    validated_df = grouped_by_rule.agg(
        any_value("rule", True).alias("rule"),
        every(col("found").isNotNull()).alias("complete"),
    )
    status = (
        when(~col("is_key") & col("steps").isNull(), "unsupported")
        .when(~forall("patterns", patterns.is_valid), "broken_pattern")
        .when(~col("complete"), "unknown_column")
        .otherwise(STATUS_OK)
    )
    return (
        validated_df.select(*_RULE_KEY, "rule.*", "complete")
        .withColumn("status", status)
        .drop("patterns", "complete")
    )


def records(datasets: Datasets, validated_rules_df: DataFrame) -> DataFrame:
    """Return every row of the datasets with runnable rules as a ``record``: a map of the values those rules read."""
    runnable_df = validated_rules_df.where(col("status") == STATUS_OK)
    input_columns_df = runnable_df.select(
        "dataset_id", explode("reads").alias("column_name")
    ).distinct()
    cells_df = lookup_join(
        datasets.cells.where(col("value").isNotNull()),
        input_columns_df,
        _COLUMN_KEY,
        "left_semi",
    )
    sizes_df = (
        runnable_df.select("dataset_id", "total_rows")
        .where(col("total_rows") > 0)
        .distinct()
    )
    blocks_df = sizes_df.selectExpr(
        "*", f"explode(sequence(1, total_rows, {_ROWS_PER_BLOCK})) AS first"
    )
    row_numbers_df = blocks_df.repartition("dataset_id", "first").selectExpr(
        "dataset_id",
        f"explode(sequence(first, least(first + {_ROWS_PER_BLOCK - 1}, total_rows))) AS row_number",
    )
    entries_df = cells_df.select(
        "dataset_id", "row_number", struct("column_name", "value").alias("entry")
    )
    grouped_by_row = union_all([entries_df, row_numbers_df]).groupBy(
        "dataset_id", "row_number"
    )
    return grouped_by_row.agg(map_from_entries(collect_list("entry")).alias("record"))


def _join_runnable_rules(
    records_df: DataFrame, validated_rules_df: DataFrame, is_key: bool, rule_col: str
) -> DataFrame:
    runnable_df = validated_rules_df.where(
        (col("status") == STATUS_OK) & (col("is_key") == is_key)
    )
    return lookup_join(
        records_df, runnable_df.select(*_RULE_KEY, rule_col), ["dataset_id"], "inner"
    )


def flag_row_violations(
    records_df: DataFrame, validated_rules_df: DataFrame
) -> DataFrame:
    """Return a 0/1 ``violation`` flag per record and runnable row-level rule of its dataset. A null result passes."""
    violation = violation_flag(holds(col("steps"), col("record"))).alias("violation")
    return _join_runnable_rules(records_df, validated_rules_df, False, "steps").select(
        *_RULE_KEY, "row_number", violation
    )


def compute_rule_verdicts(
    records_df: DataFrame, flags_df: DataFrame, validated_rules_df: DataFrame
) -> DataFrame:
    """Return each rule's ``status`` and ``total_rows``, plus ``failure_count`` and ``passed`` for runnable rules."""
    key = transform("reads", lambda name: col("record")[name]).alias("key")
    grouped_by_key = (
        _join_runnable_rules(records_df, validated_rules_df, True, "reads")
        .select(*_RULE_KEY, key)
        .groupBy(*_RULE_KEY, "key")
    )
    failures_df = union_all(
        [
            flags_df.drop("row_number"),
            grouped_by_key.agg((count("*") - 1).alias("violation")).drop("key"),
        ]
    )
    counts_df = validated_rules_df.join(
        failures_df.groupBy(*_RULE_KEY).agg(F.sum("violation").alias("failures")),
        _RULE_KEY,
        "left",
    )
    failure_count = when(col("status") == STATUS_OK, coalesce("failures", lit(0)))
    passed = (safe_divide(failure_count, "total_rows") <= col("threshold")).alias(
        "passed"
    )
    return counts_df.select(
        *_RULE_KEY, "status", "total_rows", failure_count.alias("failure_count"), passed
    )
