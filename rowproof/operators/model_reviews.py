"""Evaluate model-generated catalog metadata against the catalog's sample values and data steward labels.

``documents_df`` contains valid metadata documents with their ``reply_id``, ``dataset_id`` and ``attempt``, as
published by ``jobs.replies.run_metadata_load``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    rlike,
    struct,
    when,
)

from rowproof.functions import patterns
from rowproof.operators.joins import lookup_join, salted_join
from rowproof.operators.reshape import stack
from rowproof.plans.rules import DEFAULT_THRESHOLD, REGEX
from rowproof.sources.scratch import checkpoint

_COLUMN_KEY = ["dataset_id", "column_name"]


def explode_recommended_rules(documents_df: DataFrame) -> DataFrame:
    """Return one row per recommended rule, with its dataset and column fields and 1-based column and rule positions.

    A column without rules yields one row with ``rule_position`` 0. A document without columns yields one row with
    both positions 0.
    """
    passthrough_cols = [
        name
        for name in documents_df.columns
        if name not in ("dataset_metadata", "columns", "dataset_name")
    ]
    columns_df = documents_df.select(
        *passthrough_cols,
        "dataset_metadata.*",
        posexplode_outer("columns").alias("column_index", "column"),
    )
    rules_df = columns_df.select(
        "*",
        posexplode_outer("column.recommended_quality_rules").alias(
            "rule_index", "rule"
        ),
    )
    return rules_df.select(
        *passthrough_cols,
        *[
            coalesce(col(f"{prefix}_index") + 1, lit(0)).alias(f"{prefix}_position")
            for prefix in ("column", "rule")
        ],
        "dataset_name",
        "contains_pii",
        "business_domain",
        "column.column_name",
        "column.semantic_type",
        "column.pii_category",
        "rule.*",
    )


def pattern_coverage(
    documents_df: DataFrame, catalog_df: DataFrame, tolerance: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count the sample values that each recommended regex rule tests and rejects in its column.

    ``status`` is the first match among 'broken_pattern', 'unknown_column', 'no_values', 'too_strict' (rejection rate
    above ``tolerance``) and 'ok'. Within a column, each distinct pattern is evaluated once per distinct value.
    """
    key_cols = ["reply_id", "column_position", "rule_position", *_COLUMN_KEY]
    regex_rules_df = (
        explode_recommended_rules(documents_df)
        .where(col("rule_type") == REGEX)
        .select(*key_cols, "expression")
    )
    # Invalid patterns become null. Wrapping the pattern in a struct makes it a null-safe join key.
    pattern = struct(
        when(patterns.is_valid(col("expression")), col("expression")).alias("text")
    )
    regex_rules_df = checkpoint(
        regex_rules_df.select(*key_cols, pattern.alias("pattern"))
    )

    samples_df = catalog_df.select(
        *_COLUMN_KEY, explode_outer("sample_values").alias("value")
    )
    value_counts_df = samples_df.groupBy(*_COLUMN_KEY, "value").agg(
        count("value").alias("copies")
    )
    pairs_df = lookup_join(
        checkpoint(value_counts_df),
        regex_rules_df.select(*_COLUMN_KEY, "pattern").distinct(),
        _COLUMN_KEY,
        "inner",
    )
    rejected_count = when(
        ~rlike("value", col("pattern.text")), col("copies")
    ).otherwise(0)
    counts_df = pairs_df.groupBy(*_COLUMN_KEY, "pattern").agg(
        F.sum("copies").alias("tested"), F.sum(rejected_count).alias("rejected")
    )

    is_invalid = col("pattern.text").isNull()
    tested_count = col("tested")
    status = (
        when(is_invalid, "broken_pattern")
        .when(tested_count.isNull(), "unknown_column")
        .when(tested_count == 0, "no_values")
        .when(col("rejected") / tested_count > tolerance, "too_strict")
        .otherwise("ok")
    )
    return salted_join(regex_rules_df, counts_df, [*_COLUMN_KEY, "pattern"]).select(
        *key_cols,
        coalesce(tested_count, lit(0)).alias("tested_values"),
        when(~is_invalid, coalesce("rejected", lit(0))).alias("rejected_values"),
        status.alias("status"),
    )


def annotation_confusion_matrix(
    documents_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Count each pair of steward ``label`` and model ``answer`` for semantic type, PII category and business domain.

    Only each dataset's first document and the first occurrence of a duplicate column name are used. A missing answer
    is reported as 'not_described', and a null PII category as 'none'. Catalog rows without a label are skipped.
    """
    first_replies_df = documents_df.groupBy("dataset_id").agg(
        F.min(struct("attempt", "reply_id"))["reply_id"].alias("reply_id")
    )
    first_documents_df = checkpoint(
        documents_df.join(first_replies_df.select("reply_id"), "reply_id", "left_semi")
    )
    grouped_by_column = first_documents_df.select(
        "dataset_id", posexplode("columns")
    ).groupBy("dataset_id", "col.column_name")
    answers_df = grouped_by_column.agg(
        min_by(struct("col.semantic_type", "col.pii_category"), "pos").alias("answer")
    )

    labels_df = catalog_df.select(
        *_COLUMN_KEY, "label_type", "label_pii", "label_domain"
    )
    labels_with_domain_df = lookup_join(
        labels_df,
        first_documents_df.select("dataset_id", "dataset_metadata.business_domain"),
        ["dataset_id"],
    )
    fields = [
        ("'semantic_type'", "label_type", "answer.semantic_type"),
        (
            "'pii_category'",
            "label_pii",
            "IF(answer IS NULL, NULL, coalesce(answer.pii_category, 'none'))",
        ),
        ("'business_domain'", "label_domain", "business_domain"),
    ]
    pairs_df = stack(
        lookup_join(labels_with_domain_df, answers_df, _COLUMN_KEY),
        fields,
        ["field_name", "label", "answer"],
    )
    pairs_df = pairs_df.where(col("label").isNotNull()).fillna(
        "not_described", "answer"
    )
    counts_df = checkpoint(
        pairs_df.groupBy("field_name", "label", "answer").agg(
            count("*").alias("column_count")
        )
    )
    totals_df = counts_df.groupBy("field_name", "label").agg(
        F.sum("column_count").alias("total")
    )
    return lookup_join(counts_df, totals_df, ["field_name", "label"], "inner").select(
        *counts_df.columns,
        (col("column_count") / col("total")).alias("label_share"),
        (col("answer") == col("label")).alias("agrees"),
    )
