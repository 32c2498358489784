"""Validate rules against a table's schema without reading any data."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException, PythonException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BooleanType, NumericType, VariantType

from rowproof.functions.names import enclosed
from rowproof.functions.numbers import double
from rowproof.operators.reshape import columns_of_type, text_columns
from rowproof.plans.params import InvalidParams
from rowproof.plans.rules import (
    CATEGORY_BY_TYPE,
    CORRELATION_CHECK,
    OUTLIER,
    PARAMS_BY_TYPE,
    RANGE_CHECK,
    SEVERITIES,
    UNIQUENESS,
    Rule,
    RuleError,
)

T = TypeVar("T")

QUARTILES = ("q1", "q3")
_NUMERIC_TARGET_COUNTS = {OUTLIER: 1, CORRELATION_CHECK: 2}
# SQLSTATE classes attributable to a condition: data errors (22), syntax or type errors (42), and raise_error (P0).
_CONDITION_ERROR = re.compile(
    r"(\[[A-Z_.0-9]+\] (?:(?!SQLSTATE).)*) SQLSTATE: (?:22|42|P0)", re.DOTALL
)
# Java exceptions that propagate from generated code without a SQLSTATE.
_BARE_CONDITION_ERROR = re.compile(
    r"(java\.(?:util\.regex\.PatternSyntax|lang\.Arithmetic|lang\.NumberFormat|time\.DateTime)Exception: .*)"
)
# Exceptions raised by user code on unexpected values, as shown on the last line of a Python worker's traceback.
_CODE_ERROR = re.compile(
    r"^(?:Arithmetic|Assertion|Attribute|Index|Key|Lookup|Name|Overflow|Type|Unicode\w*|Value|ZeroDivision)Error\b.*",
    re.MULTILINE,
)


def extract_condition_error(error: Exception, has_code: bool = False) -> str | None:
    """Return the error message if a rule condition caused the exception, otherwise None.

    Infrastructure failures, such as a lost executor or a full disk, must fail the job and never be reported as
    rule errors.
    """
    if isinstance(error, RuleError):
        return str(error)
    if (
        has_code
        and isinstance(error, PythonException)
        and (code_errors := _CODE_ERROR.findall(str(error)))
    ):
        return code_errors[-1]
    if not isinstance(error, (PySparkException, Py4JJavaError)):
        return None
    if error_match := _CONDITION_ERROR.search(
        str(error)
    ) or _BARE_CONDITION_ERROR.search(str(error)):
        return error_match.group(1)
    return str(error).splitlines()[0] if isinstance(error, AnalysisException) else None


def isolate_errors(
    items: Sequence[T], run_batch: Callable[[Sequence[T]], object]
) -> dict[T, str]:
    """Call ``run_batch`` on all items, bisecting on failure to map each failing item to its error message.

    Valid rules share a single pass, and a few invalid ones add a logarithmic number of extra passes.
    """
    if not items:
        return {}
    try:
        run_batch(items)
    except Exception as error:
        message = extract_condition_error(
            error, any(isinstance(item, Rule) and item.code for item in items)
        )
        if message is None:
            raise
    else:
        return {}
    if len(items) == 1:
        return {items[0]: message}
    middle = len(items) // 2
    return {
        **isolate_errors(items[:middle], run_batch),
        **isolate_errors(items[middle:], run_batch),
    }


def _require_booleans(results_df: DataFrame) -> None:
    for field in results_df.schema:
        if not isinstance(field.dataType, BooleanType):
            raise RuleError(
                f"The condition gives {field.dataType.simpleString()}, not boolean."
            )


def require_column_predicates(df: DataFrame, conditions: Sequence[Column]) -> None:
    """Like ``require_predicates``, for ``Column`` expressions. These are user code, so may use UDFs and subqueries."""
    _require_booleans(df.select(*conditions))
    _require_booleans(df.select(*map(F.max, conditions)))


def require_predicates(df: DataFrame, conditions: Sequence[str]) -> None:
    """Raise unless every condition is a deterministic, row-level boolean expression over ``df``.

    Validation relies on Spark's analyzer. Each condition is first parsed on its own, so it cannot escape its
    enclosing parentheses later. Wrapping it in an aggregate makes Spark reject nested aggregates, window functions
    and non-deterministic expressions, including Java calls; wrapping it in a lambda makes Spark reject subqueries.
    """
    _require_booleans(df.selectExpr(*conditions))
    df.selectExpr(
        f"max(transform(array(0), _unused -> array({', '.join(map(enclosed, conditions))})))"
    ).schema


def find_target_error(df: DataFrame, rule: Rule) -> str | None:
    if not rule.target_columns:
        return "There are no target columns."
    missing_columns = [
        str(name) for name in rule.target_columns if name not in df.columns
    ]
    return f"No such column: {', '.join(missing_columns)}." if missing_columns else None


def _find_statistics_error(df: DataFrame, rule: Rule) -> str | None:
    expected_count = _NUMERIC_TARGET_COUNTS[rule.rule_type]
    numeric_columns = columns_of_type(df, NumericType) + (
        text_columns(df) if rule.casts else []
    )
    if rule.code:
        return f"A rule of type {rule.rule_type} cannot be given as code."
    if len(rule.target_columns) != expected_count or not set(
        rule.target_columns
    ) <= set(numeric_columns):
        return f"A rule of type {rule.rule_type} needs exactly {expected_count} numeric target column(s)."
    if (
        rule.rule_type == OUTLIER
        and not rule.params
        and rule.target_columns[0].lower() in QUARTILES
    ):
        return "In an outlier condition q1 and q3 are the quartiles, so a target of that name needs params instead."
    groupable_columns = set(columns_of_type(df, AtomicType)) - set(
        columns_of_type(df, VariantType)
    )
    if invalid_columns := [
        name for name in rule.grouped_by if name not in groupable_columns
    ]:
        return f"No column of plain values to group by: {', '.join(invalid_columns)}."
    return None


def _find_params_error(rule: Rule) -> str | None:
    if isinstance(rule.params, InvalidParams):
        return rule.params.reason
    if (
        rule.code
        or type(rule.params) is not PARAMS_BY_TYPE.get(rule.rule_type)
        or not rule.stated_by_params
    ):
        return "The params need one target, a rule type that takes them, and no code."
    if rule.condition != rule.stated_by_params:
        return "The condition and the params disagree; leave out one of them."
    return None


def _find_static_error(df: DataFrame, rule: Rule) -> str | None:
    if rule.params and (error := _find_params_error(rule)):
        return error
    if rule.rule_type == UNIQUENESS:
        return (
            "A uniqueness rule cannot be given as code."
            if rule.code
            else find_target_error(df, rule)
        )
    if not isinstance(rule.condition, str):
        return "There is no condition."
    return (
        _find_statistics_error(df, rule)
        if rule.rule_type in _NUMERIC_TARGET_COUNTS
        else None
    )


def _condition_scope(df: DataFrame, rule_type: str | None) -> DataFrame:
    """Return a DataFrame with the columns that a condition of this rule type may reference."""
    if rule_type == CORRELATION_CHECK:
        return df.sparkSession.range(0).select(double(None).alias("r"))
    return (
        df.withColumns(dict.fromkeys(QUARTILES, double(None)))
        if rule_type == OUTLIER
        else df
    )


def find_evaluation_errors(df: DataFrame, rules: Sequence[Rule]) -> dict[Rule, str]:
    """Map each rule that cannot be evaluated on ``df`` to its error message."""
    errors = {rule: error for rule in rules if (error := _find_static_error(df, rule))}

    def validate_code_rules(batch: Sequence[Rule]) -> None:
        require_column_predicates(
            df, [rule.code.on(rule.target_columns) for rule in batch]
        )

    errors.update(
        isolate_errors(
            [rule for rule in rules if rule.code and rule not in errors],
            validate_code_rules,
        )
    )
    rules_by_scope: dict[str | None, list[Rule]] = {}
    for rule in rules:
        is_description_only = (
            rule.code
            or rule.rule_type == UNIQUENESS
            or (rule.rule_type == OUTLIER and rule.params)
        )
        if rule not in errors and not is_description_only:
            rules_by_scope.setdefault(
                rule.rule_type if rule.rule_type in _NUMERIC_TARGET_COUNTS else None, []
            ).append(rule)
    for rule_type, scoped_rules in rules_by_scope.items():
        scope = _condition_scope(df, rule_type)
        conditions = list(dict.fromkeys(rule.condition for rule in scoped_rules))
        sql_errors = isolate_errors(
            conditions, lambda batch, scope=scope: require_predicates(scope, batch)
        )
        errors.update(
            {
                rule: sql_errors[rule.condition]
                for rule in scoped_rules
                if rule.condition in sql_errors
            }
        )
    return errors


def find_rule_list_errors(df: DataFrame, rules: Sequence[Rule]) -> list[str]:
    """Return the errors that block an audit: an empty rule list, invalid IDs, missing targets or invalid conditions."""
    if not rules:
        return ["There are no rules."]
    id_counts = Counter(rule.rule_id for rule in rules if isinstance(rule.rule_id, str))
    errors = ["A rule has no text as its id."] if id_counts.total() < len(rules) else []
    errors += [
        f"{rule_id}: The id is repeated."
        for rule_id, count in id_counts.items()
        if count > 1
    ]
    existing_columns = {name.lower() for name in df.columns}
    rule_id_by_flag = {}
    evaluation_errors = find_evaluation_errors(df, rules)
    for rule in rules:
        if error := find_target_error(df, rule) or evaluation_errors.get(rule):
            errors.append(f"{rule.rule_id}: {error}")
        elif rule.is_row_rule and rule.flag.lower() in existing_columns:
            errors.append(
                f"{rule.rule_id}: The table already has a column {rule.flag}."
            )
        elif (
            rule_id_by_flag.setdefault(rule.flag.lower(), rule.rule_id) != rule.rule_id
        ):
            errors.append(
                f"{rule.rule_id}: The id is repeated in another case, which column names cannot tell apart."
            )
    return errors


def _find_approval_error(
    rule: Rule, non_numeric_cols: set[str], string_cols: set[str]
) -> str | None:
    if rule.rule_type not in CATEGORY_BY_TYPE:
        return f"Unknown rule type {rule.rule_type!r}."
    if rule.severity not in SEVERITIES:
        return f"Unknown severity {rule.severity!r}."
    if not isinstance(rule.threshold, (int, float)) or not 0 <= rule.threshold <= 1:
        return f"The threshold {rule.threshold!r} is not a number from 0 to 1."
    unsupported_cols = (
        non_numeric_cols - string_cols if rule.casts else non_numeric_cols
    )
    if rule.rule_type == RANGE_CHECK and unsupported_cols.intersection(
        rule.target_columns
    ):
        return "A range rule needs numeric target columns, or text and the param cast."
    return None


def validate_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Validate the rules and raise a ``RuleError`` listing all errors found. Invalid rules are never skipped."""
    non_numeric_cols = set(df.columns) - set(columns_of_type(df, NumericType))
    string_cols = set(text_columns(df))
    errors = find_rule_list_errors(df, rules)
    errors += [
        f"{rule.rule_id}: {error}"
        for rule in rules
        if (error := _find_approval_error(rule, non_numeric_cols, string_cols))
    ]
    if errors:
        raise RuleError("\n".join(errors))
