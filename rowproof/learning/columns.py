"""Classifiers for semantic types, PII categories and business domains, trained on a labelled catalog.

Features come only from names and sample values. Rows in ``HELD_OUT_FOLD`` are excluded from training, so they can
be used for evaluation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    length,
    lit,
    nullif,
    pmod,
    posexplode_outer,
    regexp_replace,
    size,
    substring_index,
    transform,
    when,
    xxhash64,
)

from rowproof.functions import patterns
from rowproof.functions.text import word_tokens
from rowproof.learning.classifier import TokenClassifier, TrainingConfig
from rowproof.operators.inference import (
    DETECTORS,
    DIRECT_IDENTIFIER,
    INDIRECT_IDENTIFIER,
    SemanticTypeDetector,
)

ValuePredicate = Callable[[Column], Column]

HELD_OUT_FOLD = 0
NON_PII_LABEL = "none"
# For PII, a false negative costs more than a false positive, so the threshold is below 0.5.
PII_THRESHOLD = 0.4

_RATIO_THRESHOLDS = (0.0, 0.35, 0.7)
_LENGTH_THRESHOLDS = (3, 6, 9, 12, 18, 30, 60)
# Words are hashed into this many buckets before the per-dataset collect_set, which bounds the size of the set.
_DATASET_WORD_BUCKETS = 2**16
_DATASET_FEATURES = (
    "email",
    "has_phone",
    "date",
    "integer",
    "number",
    "code",
    "capitalised_words",
)
_DOMAIN_TRAINING_CONFIG = TrainingConfig(penalty=0.005)


def _regex_predicate(pattern: str) -> ValuePredicate:
    return lambda value: value.rlike(pattern)


def _detector_predicate(detector: SemanticTypeDetector) -> ValuePredicate:
    return lambda value: detector.matches(value)


_VALUE_PREDICATES: dict[str, ValuePredicate] = {
    **{detector.semantic_type: _detector_predicate(detector) for detector in DETECTORS},
    "has_email": patterns.holds_email,
    "has_phone": patterns.holds_phone,
    "has_space": lambda value: value.contains(" "),
    "has_digit": _regex_predicate("[0-9]"),
    "capitalised_words": _regex_predicate(r"^\p{Lu}\S*+(?: \p{Lu}\S*+)++\z"),
    "lower_case_word": _regex_predicate(r" \p{Ll}"),
    "code": _regex_predicate(r"^[A-Z]{1,4}-?[0-9]+\z"),
    "ends_with_period": lambda value: value.endswith("."),
    "leading_zero": lambda value: value.startswith("0"),
}


def _add_prefix(prefix: str, words: Column) -> Column:
    return transform(words, lambda word: concat(lit(prefix), word))


def _tokenize_name(name: Column) -> Column:
    return word_tokens(regexp_replace(name, "(?<=[a-z])(?=[A-Z])", " "))


def _last_words(values: Column) -> Column:
    """Return the distinct last words of multi-word values, which capture suffixes such as 'Ltd' and job title nouns."""
    phrases = F.filter(values, lambda value: value.contains(" "))
    return array_distinct(
        transform(phrases, lambda phrase: substring_index(phrase, " ", -1))
    )


def _threshold_tokens_sql(metric_col: str, thresholds: Sequence[float]) -> list[str]:
    """Build SQL that emits a token for each threshold a metric exceeds, so similar values share most of their tokens."""
    return [
        f"IF({metric_col} > {threshold}, '{metric_col}>{threshold}', NULL)"
        for threshold in thresholds
    ]


def extract_column_features(catalog_df: DataFrame) -> DataFrame:
    """Add ``tokens``: words from each column's name and values, and binned statistics of its sample values."""
    values = col("_values")
    non_null_count = nullif(size(values), lit(0))
    ratios = {
        f"_{name}": size(F.filter(values, predicate)) / non_null_count
        for name, predicate in _VALUE_PREDICATES.items()
    }
    ratios["_distinct"] = size(array_distinct(values)) / non_null_count
    metrics_df = catalog_df.withColumn(
        "_values", coalesce(array_compact("sample_values"), array())
    )
    metrics_df = metrics_df.withColumns(
        {**ratios, "_length": length(array_join(values, "")) / non_null_count}
    )

    token_exprs = [
        expr
        for ratio_col in ratios
        for expr in _threshold_tokens_sql(ratio_col, _RATIO_THRESHOLDS)
    ]
    token_exprs += _threshold_tokens_sql("_length", _LENGTH_THRESHOLDS)
    tokens = concat(
        array_compact(F.expr(f"array({', '.join(token_exprs)})")),
        _add_prefix("name:", _tokenize_name(col("column_name"))),
        _add_prefix("word:", _last_words(values)),
    )
    return metrics_df.select(*catalog_df.columns, tokens.alias("tokens"))


def _train_classifier(catalog_df: DataFrame, label: Column) -> TokenClassifier:
    train_df = catalog_df.withColumn("label", label).where(
        col("label").isNotNull() & (col("fold") != HELD_OUT_FOLD)
    )
    return TokenClassifier.train(extract_column_features(train_df))


def train_semantic_types(catalog_df: DataFrame) -> TokenClassifier:
    """Train a classifier to predict ``label_type``."""
    return _train_classifier(catalog_df, col("label_type"))


def predict_semantic_types(
    classifier: TokenClassifier, catalog_df: DataFrame
) -> DataFrame:
    """Return ``predicted_type`` and its ``confidence`` for each column."""
    label, probability = classifier.likeliest()
    scored_df = classifier.score(
        extract_column_features(catalog_df).select("column_id", "tokens")
    )
    return scored_df.select(
        "column_id", label.alias("predicted_type"), probability.alias("confidence")
    )


def train_pii_categories(catalog_df: DataFrame) -> TokenClassifier:
    """Train a classifier to predict ``label_pii``."""
    label = col("label_pii")
    return _train_classifier(
        catalog_df,
        when(label.isin(DIRECT_IDENTIFIER, INDIRECT_IDENTIFIER, NON_PII_LABEL), label),
    )


def predict_pii_categories(
    classifier: TokenClassifier, catalog_df: DataFrame
) -> DataFrame:
    """Return each column's ``predicted_pii`` and ``pii_score``, the probability that it holds PII of any category."""
    pii_score = classifier.chance_of(DIRECT_IDENTIFIER, INDIRECT_IDENTIFIER)
    identifier_type = when(
        classifier.chance_of(DIRECT_IDENTIFIER)
        >= classifier.chance_of(INDIRECT_IDENTIFIER),
        DIRECT_IDENTIFIER,
    ).otherwise(INDIRECT_IDENTIFIER)
    category = when(pii_score >= PII_THRESHOLD, identifier_type).otherwise(
        NON_PII_LABEL
    )
    scored_df = classifier.score(
        extract_column_features(catalog_df).select("column_id", "tokens")
    )
    return scored_df.select(
        "column_id", category.alias("predicted_pii"), pii_score.alias("pii_score")
    )


def extract_dataset_features(catalog_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build ``tokens`` for each ``dataset_id`` from its name, its column names and the types of its sample values."""
    type_tokens = [
        when(exists("sample_values", _VALUE_PREDICATES[name]), f"kind:{name}")
        for name in _DATASET_FEATURES
    ]
    words = concat(
        _add_prefix("dataset:", _tokenize_name(col("dataset_name"))),
        _add_prefix("name:", _tokenize_name(col("column_name"))),
        array_compact(array(*type_tokens)),
    )
    exploded_df = catalog_df.select(
        "*", posexplode_outer(words).alias("_place", "_word")
    )
    bucket = pmod(xxhash64("_word"), lit(_DATASET_WORD_BUCKETS)).cast("string")
    return exploded_df.groupBy("dataset_id").agg(
        collect_set(bucket).alias("tokens"),
        count_if(coalesce("_place", lit(0)) == 0).alias("column_count"),
        *extra_aggs,
    )


def train_business_domains(catalog_df: DataFrame) -> TokenClassifier:
    """Train a classifier to predict ``label_domain``.

    A dataset takes the minimum label of its columns, and is held out if any of its columns is.
    """
    held_out = bool_or(col("fold") == HELD_OUT_FOLD).alias("held_out")
    datasets_df = extract_dataset_features(
        catalog_df, F.min("label_domain").alias("label"), held_out
    )
    return TokenClassifier.train(
        datasets_df.where(col("label").isNotNull() & ~col("held_out")),
        _DOMAIN_TRAINING_CONFIG,
    )


def predict_business_domains(
    classifier: TokenClassifier, catalog_df: DataFrame
) -> DataFrame:
    """Return ``predicted_domain`` and its ``confidence`` for each dataset."""
    label, probability = classifier.likeliest()
    scored_df = classifier.score(extract_dataset_features(catalog_df))
    return scored_df.select(
        "dataset_id",
        "column_count",
        label.alias("predicted_domain"),
        probability.alias("confidence"),
    )
