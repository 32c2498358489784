"""Validation of raw LLM replies before downstream use. Values are never coerced or repaired.

Each reply is a row with a ``body`` column; other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    forall,
    get,
    inline_outer,
    is_variant_null,
    lit,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from rowproof.functions import json_values as js
from rowproof.functions.json_values import get_member
from rowproof.functions.python_text import deduplicate_json_keys
from rowproof.operators.joins import lookup_join
from rowproof.operators.reshape import latest_per_key
from rowproof.plans.metadata import DOCUMENT_SCHEMA
from rowproof.plans.rules import (
    CATEGORIES,
    CORRELATION_CHECK,
    OUTLIER,
    RANGE_CHECK,
    SEVERITIES,
)

_INVALID_JSON_MESSAGE = "The body is not one strict JSON value."
_INVALID_FORMAT_MESSAGE = "The body is not one value in the form that was asked for."
_INVALID_LIST_MESSAGE = "The body is not one strict JSON list."
_NUMERIC_SEMANTIC_TYPES = ("integer", "number")
_RULE_TEXT_FIELDS = (
    "rule_id",
    "rule_type",
    "condition",
    "evaluation_metric",
    "recommended_action",
)
_RULE_OBJECT_SCHEMA = (
    "struct<rule_id: string, rule_category: string, rule_type: string, target_columns: array<string>, "
    "condition: string, evaluation_metric: string, threshold: double, severity: string, recommended_action: string>"
)


def with_parsed_json(df: DataFrame, output_col: str) -> DataFrame:
    """Add the ``body`` as a variant, or null unless it is one strict JSON value. Of a repeated name the last counts.

    Spark's parser refuses a whole text for one repeated name. Only such bodies are sent to Python to be rewritten.
    """
    parsed_df = df.withColumn(output_col, js.parse_strict(col("body")))
    deduplicated_json = deduplicate_json_keys(
        when(col(output_col).isNull() & js.may_be_json(col("body")), col("body"))
    )
    return parsed_df.withColumn(
        output_col, coalesce(output_col, try_parse_json(deduplicated_json))
    )


def _first_failed_requirement(requirements: Mapping[str, Column]) -> Column:
    """Return the message of the first requirement that is false or null, or null if all pass."""
    return coalesce(
        *[
            when(~condition.eqNullSafe(True), message)
            for message, condition in requirements.items()
        ]
    )


def _list_error(
    value: Column, name: str, validate_item: Callable[[Column], Column]
) -> Column:
    """Return an error message if field ``name`` is not a list or has an invalid element, otherwise null."""
    items = js.elements(get_member(value, name))
    errors = transform(items, validate_item)
    return coalesce(array_min(errors), when(items.isNull(), f"{name} must be a list."))


def _require_strings(value: Column, *names: str) -> dict[str, Column]:
    return {
        f"{name} must be a string.": js.is_string(get_member(value, name))
        for name in names
    }


def _is_string_or_null(value: Column) -> Column:
    return js.is_string(value) | is_variant_null(value)


def _require_known_severity(value: Column) -> dict[str, Column]:
    return {
        f"severity must be one of {', '.join(SEVERITIES)}.": js.is_one_of(
            get_member(value, "severity"), SEVERITIES
        )
    }


def _recommendation_error(rule: Column) -> Column:
    expression = get_member(rule, "expression")
    return _first_failed_requirement(
        {
            **_require_strings(rule, "rule_type", "description"),
            **_require_known_severity(rule),
            "expression must be a string, null or absent.": expression.isNull()
            | _is_string_or_null(expression),
        }
    )


def _column_error(entry: Column) -> Column:
    requirements = {
        **_require_strings(entry, "column_name", "semantic_type"),
        "pii_category must be a string or null.": _is_string_or_null(
            get_member(entry, "pii_category")
        ),
    }
    return coalesce(
        _first_failed_requirement(requirements),
        _list_error(entry, "recommended_quality_rules", _recommendation_error),
    )


def _document_error(document: Column) -> Column:
    dataset = get_member(document, "dataset_metadata")
    requirements = {
        "dataset_metadata is missing.": dataset.isNotNull(),
        **_require_strings(dataset, "dataset_name", "business_domain"),
        "contains_pii must be a boolean.": js.is_boolean(
            get_member(dataset, "contains_pii")
        ),
    }
    return coalesce(
        _first_failed_requirement(requirements),
        _list_error(document, "columns", _column_error),
    )


def check_metadata_replies(
    replies_df: DataFrame, json_converter: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Add ``status`` ('valid', 'invalid' or 'unparsable'), ``reason``, and the typed ``document`` for valid replies.

    Bodies must be strict JSON, unless a ``json_converter`` such as ``literal_as_json`` converts them from another
    format.
    """
    parsed = col("_parsed")
    validated_df = replies_df.withColumn(
        "_parsed",
        (
            try_parse_json(json_converter(col("body")))
            if json_converter
            else js.parse_strict(col("body"))
        ),
    )
    parse_error = _INVALID_FORMAT_MESSAGE if json_converter else _INVALID_JSON_MESSAGE
    validated_df = validated_df.withColumn(
        "reason", when(parsed.isNull(), parse_error).otherwise(_document_error(parsed))
    )
    is_valid = col("reason").isNull()
    return validated_df.withColumns(
        {
            "status": when(is_valid, "valid")
            .when(parsed.isNull(), "unparsable")
            .otherwise("invalid"),
            "document": when(
                is_valid, try_variant_get(parsed, "$", f"struct<{DOCUMENT_SCHEMA}>")
            ),
        }
    ).drop("_parsed")


def document_counts(columns: Column) -> list[Column]:
    """Return expressions counting the columns, PII columns and recommended rules in a document's column list."""
    rule_counts = transform(
        columns, lambda entry: size(entry["recommended_quality_rules"])
    )
    counts = {
        "column_count": size(columns),
        "pii_columns": size(
            F.filter(columns, lambda entry: entry["pii_category"].isNotNull())
        ),
        "rule_count": aggregate(rule_counts, lit(0), lambda acc, count: acc + count),
    }
    return [
        when(columns.isNotNull(), count).alias(name) for name, count in counts.items()
    ]


def _rule_error(rule: Column) -> Column:
    targets = js.elements(get_member(rule, "target_columns"))
    threshold = get_member(rule, "threshold")
    category = get_member(rule, "rule_category")
    return _first_failed_requirement(
        {
            **_require_strings(rule, *_RULE_TEXT_FIELDS),
            **_require_known_severity(rule),
            f"rule_category must be one of {', '.join(CATEGORIES)}.": js.is_one_of(
                category, CATEGORIES
            ),
            "target_columns must be a non-empty list of strings.": (
                (size(targets) > 0) & forall(targets, js.is_string)
            ),
            "threshold must be a number from 0 to 1.": (
                js.is_number(threshold) & threshold.try_cast("double").between(0, 1)
            ),
        }
    )


def _id_if_valid(rule: Column, fault: Column) -> Column:
    return when(fault.isNull(), get_member(rule, "rule_id").cast("string"))


def with_rule_verdicts(replies_df: DataFrame) -> DataFrame:
    """Add a ``verdicts`` array with the ``rule_position``, ``status`` and ``reason`` of each rule in a reply.

    The status is 'ok', 'invalid', or 'duplicate' for a valid rule that reuses the ID of an earlier valid rule.
    'ok' entries contain the typed ``rule``; all others contain the rejected text as ``body``. A body that is not
    a list produces a single 'unparsable' entry at position 0. Each reply is validated within its own row, so no
    shuffle is needed. For duplicate JSON keys, the last value is kept.
    """
    items = col("items")
    errors = col("faults")
    rule_ids = col("ids")
    parsed_df = with_parsed_json(replies_df, "parsed").withColumn(
        "items", js.elements(col("parsed"))
    )
    parsed_df = parsed_df.withColumn("faults", transform(items, _rule_error))
    parsed_df = parsed_df.withColumn("ids", zip_with(items, errors, _id_if_valid))

    def build_verdict(
        position: Column, status: Column, reason: Column, body: Column, rule: Column
    ) -> Column:
        fields = {
            "rule_position": position,
            "status": status,
            "reason": reason,
            "body": body,
            "rule": rule,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def validate_item(item: Column, index: Column) -> Column:
        is_duplicate = array_position(rule_ids, rule_ids[index]) <= index
        status = (
            when(errors[index].isNotNull(), "invalid")
            .when(is_duplicate, "duplicate")
            .otherwise("ok")
        )
        reason = coalesce(
            errors[index], when(is_duplicate, "An earlier rule has the same rule_id.")
        )
        rule = when(reason.isNull(), try_variant_get(item, "$", _RULE_OBJECT_SCHEMA))
        return build_verdict(
            index + 1, status, reason, when(reason.isNotNull(), to_json(item)), rule
        )

    null_rule = lit(None).cast(_RULE_OBJECT_SCHEMA)
    unparsable_verdict = build_verdict(
        lit(0), lit("unparsable"), lit(_INVALID_LIST_MESSAGE), col("body"), null_rule
    )
    return parsed_df.select(
        *replies_df.columns,
        coalesce(transform(items, validate_item), array(unparsable_verdict)).alias(
            "verdicts"
        ),
    )


def check_rule_replies(replies_df: DataFrame) -> DataFrame:
    """Explode the result of ``with_rule_verdicts`` to one row per verdict. An empty list produces no rows."""
    passthrough_columns = [name for name in replies_df.columns if name != "body"]
    # Use inline_outer: with inline, Spark would evaluate every check a second time just to filter out empty lists early.
    verdicts_df = with_rule_verdicts(replies_df).select(
        *passthrough_columns, inline_outer("verdicts")
    )
    return verdicts_df.where(col("status").isNotNull())


def check_rules_against_metadata(
    rules_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Validate a model's rules against the metadata it generated for the same ``dataset_name``, without reading the data.

    The inputs are the tables published by ``jobs.replies``; the latest document per dataset is used. Returns one
    row per rule and distinct target column, with a ``status`` of 'no_metadata', 'unknown_column' (a hallucinated
    column), 'not_numeric' (a numeric rule on a non-numeric column) or 'ok'.
    """
    latest_df = latest_per_key(
        documents_df.select(
            "dataset_name",
            "replied_at",
            "reply_id",
            "columns.column_name",
            "columns.semantic_type",
        ),
        ["dataset_name"],
        ["replied_at", "reply_id"],
    )
    metadata_df = latest_df.selectExpr(
        "dataset_name", "column_name AS names", "semantic_type AS types"
    )
    targets_df = lookup_join(rules_df, metadata_df, ["dataset_name"]).select(
        "*", explode(array_distinct("target_columns")).alias("column_name")
    )
    column_position = array_position("names", col("column_name")).cast("int")
    targets_df = targets_df.withColumn(
        "semantic_type", get("types", column_position - 1)
    )
    is_numeric_rule = col("rule_type").isin(RANGE_CHECK, OUTLIER, CORRELATION_CHECK)
    status = (
        when(col("names").isNull(), "no_metadata")
        .when(col("semantic_type").isNull(), "unknown_column")
        .when(
            is_numeric_rule & ~col("semantic_type").isin(*_NUMERIC_SEMANTIC_TYPES),
            "not_numeric",
        )
        .otherwise("ok")
    )
    return targets_df.select(
        "reply_id",
        "rule_id",
        "rule_type",
        "column_name",
        "semantic_type",
        status.alias("status"),
    )
