"""Infer metadata and rules for many datasets from a catalog with one row, including sample values, per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    get,
    inline,
    lit,
    min_by,
    regexp_like,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rowproof.functions import patterns
from rowproof.functions.numbers import safe_divide
from rowproof.functions.text import shape, word_tokens
from rowproof.operators.joins import lookup_join
from rowproof.plans.rules import COMPLETENESS, FORMAT_CONSISTENCY, REGEX, UNIQUENESS

# Column name tokens that indicate PII.
PII_TOKENS = (
    "email",
    "phone",
    "mobile",
    "tel",
    "name",
    "company",
    "employer",
    "job",
    "occupation",
)
KEY_TOKENS = ("id", "key")
MIN_SUPPORT = 0.8


def _has_token(tokens: Column, keywords: tuple[str, ...]) -> Column:
    return arrays_overlap(tokens, lit(list(keywords)))


def dataset_metadata(catalog_df: DataFrame, domain_terms: DataFrame) -> DataFrame:
    """Return the name, PII flag and business domain of each ``dataset_id``.

    Each column name token counts as one vote for every domain it maps to in ``domain_terms``. Ties resolve to the
    first domain in code-point order. If no token matches, the domain is 'unknown'.
    """
    tokens = word_tokens(col("column_name"))
    is_pii = _has_token(tokens, PII_TOKENS) | exists(
        "sample_values", patterns.holds_email
    )
    datasets_df = catalog_df.groupBy("dataset_id").agg(
        F.min("dataset_name").alias("dataset_name"),
        count("*").alias("column_count"),
        count_if(is_pii).alias("pii_columns"),
    )
    terms_df = catalog_df.select("dataset_id", explode(tokens).alias("term"))
    votes_df = lookup_join(
        terms_df,
        domain_terms.select("term", "business_domain").distinct(),
        ["term"],
        "inner",
    )
    votes_df = votes_df.groupBy("dataset_id", "business_domain").count()
    top_domains_df = votes_df.groupBy("dataset_id").agg(
        min_by("business_domain", struct(-col("count"), "business_domain")).alias(
            "business_domain"
        ),
        F.max("count").alias("votes"),
    )
    return datasets_df.join(top_domains_df, "dataset_id", "left").select(
        *datasets_df.columns,
        (col("pii_columns") > 0).alias("contains_pii"),
        coalesce("business_domain", lit("unknown")).alias("business_domain"),
        coalesce("votes", lit(0)).alias("votes"),
    )


def _build_recommendation(
    rule_type: str,
    support: Column,
    severity: Column,
    expression: Column,
    description: str,
) -> Column:
    return struct(
        lit(rule_type).alias("rule_type"),
        support.alias("support"),
        severity.alias("severity"),
        expression.cast("string").alias("expression"),
        lit(description).alias("description"),
    )


def recommend_column_rules(
    catalog_df: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Recommend, per ``column_id``, the rules that at least ``min_support`` of its sample satisfies. No shuffle."""
    if min_support <= 0.5:
        raise ValueError(
            "A rule is only recommended for a majority of the sample: min_support must exceed 0.5."
        )
    values, tokens = col("values"), col("tokens")
    samples_df = catalog_df.where(
        exists("sample_values", lambda value: value.isNotNull())
    ).select(
        "column_id",
        size("sample_values").alias("sampled"),
        array_compact("sample_values").alias("values"),
        word_tokens(col("column_name")).alias("tokens"),
    )
    pattern = (
        when(array_contains(tokens, "phone"), patterns.anchor_pattern(patterns.PHONE))
        .when(
            array_contains(tokens, "company"), patterns.anchor_pattern(patterns.COMPANY)
        )
        .otherwise(patterns.anchor_pattern(patterns.EMAIL))
    )
    samples_df = samples_df.withColumns(
        {
            "pattern": pattern,
            "shapes": sort_array(transform(values, shape)),
            "is_key": _has_token(tokens, KEY_TOKENS),
        }
    )
    # If a majority shape exists, it is the middle element of the sorted array.
    samples_df = samples_df.withColumn(
        "usual_shape", get("shapes", floor(size("shapes") / 2).cast("int"))
    )

    def compute_support(subset: Column) -> Column:
        return safe_divide(size(subset), size(values))

    no_expression = lit(None)
    candidates = [
        _build_recommendation(
            COMPLETENESS,
            safe_divide(size(values), "sampled"),
            when(col("is_key"), "high").otherwise("medium"),
            no_expression,
            "The value is usually present and should not be null.",
        ),
        _build_recommendation(
            UNIQUENESS,
            when(col("is_key"), compute_support(array_distinct(values))),
            lit("high"),
            no_expression,
            "The column looks like a key and should not repeat.",
        ),
        _build_recommendation(
            FORMAT_CONSISTENCY,
            compute_support(
                F.filter(
                    "shapes", lambda value_shape: value_shape == col("usual_shape")
                )
            ),
            lit("low"),
            col("usual_shape"),
            "Values should keep their usual shape, in which A stands for letters and 9 for digits.",
        ),
        _build_recommendation(
            REGEX,
            compute_support(
                F.filter(values, lambda value: regexp_like(value, col("pattern")))
            ),
            lit("high"),
            col("pattern"),
            "Values should match the pattern of their kind as a whole.",
        ),
    ]
    return samples_df.select("column_id", inline(array(*candidates))).where(
        col("support") >= min_support
    )
