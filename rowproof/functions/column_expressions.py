"""Parse LLM-generated column expressions, such as ``col('price') > 0``, without executing them as Python.

A condition may combine the following predicates with ``~``, ``&``, ``|`` and parentheses: ``isNull``, ``isNotNull``,
``rlike``, ``isin`` with strings, ``between`` with numbers, and comparisons with a number, a string or another column.
It is parsed into *steps*: its predicates and logical operators in postfix order. For a single table, the steps are
compiled to SQL based on the schema. For many datasets with their own rules, the steps are stored as data and
evaluated per record by ``holds``.
"""

from __future__ import annotations

import ast
import io
import re
import tokenize
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    concat,
    get,
    rlike,
    size,
    when,
)
from pyspark.sql.types import DataType, DateType, NumericType, StringType, StructType

from rowproof.functions import patterns
from rowproof.functions.names import quote_identifier, sql_string
from rowproof.functions.python_text import is_number, parse, make_text_udf

_STEPS_SCHEMA = "array<struct<op: string, subject: string, other: string, texts: array<string>, numbers: array<string>>>"
_REFERENCES_SCHEMA = "columns: array<string>, patterns: array<string>"
_COMPARISONS = {
    ast.Eq: "=",
    ast.NotEq: "<>",
    ast.Lt: "<",
    ast.LtE: "<=",
    ast.Gt: ">",
    ast.GtE: ">=",
}
_LOGICAL_OPERATORS = {ast.BitAnd: "AND", ast.BitOr: "OR"}
_NULL_CHECKS = {"isNull": "IS NULL", "isNotNull": "IS NOT NULL"}
_DECIMAL_PATTERN = re.compile(r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


class _Step(NamedTuple):
    """A SQL operator. Predicates also store their column in ``subject`` and their operands in one of the other fields."""

    op: str
    subject: str | None = None
    other: str | None = None
    texts: Sequence[str] = ()
    numbers: Sequence[str] = ()


def _parse_string_literal(node: ast.expr) -> str:
    if not isinstance(node, ast.Constant) or not isinstance(node.value, str):
        raise ValueError("Not a string.")
    return node.value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _parse_number_literal(node: ast.expr) -> str:
    has_sign = isinstance(node, ast.UnaryOp) and isinstance(
        node.op, (ast.UAdd, ast.USub)
    )
    literal = node.operand if has_sign else node
    if not isinstance(literal, ast.Constant) or not is_number(literal.value):
        raise ValueError("Not a number.")
    return f"{'-' * (has_sign and isinstance(node.op, ast.USub))}{literal.value!r}"


def _parse_column_name(node: ast.expr) -> str:
    match node:
        case ast.Call(
            func=ast.Name(id="col") | ast.Attribute(value=ast.Name(id="F"), attr="col"),
            args=[name],
            keywords=[],
        ):
            return _parse_string_literal(name)
    raise ValueError("Not a column.")


def _parse_method_call(
    column_name: str, method: str, arguments: list[ast.expr]
) -> _Step:
    match method, arguments:
        case "isNull" | "isNotNull", []:
            return _Step(_NULL_CHECKS[method], column_name)
        case ("rlike", [_]) | ("isin", [_, *_]):
            return _Step(
                "RLIKE" if method == "rlike" else "IN",
                column_name,
                texts=list(map(_parse_string_literal, arguments)),
            )
        case "between", [_, _]:
            return _Step(
                "BETWEEN",
                column_name,
                numbers=list(map(_parse_number_literal, arguments)),
            )
    raise ValueError("Not a known method.")


def _parse_comparison(column_name: str, op: str, operand: ast.expr) -> _Step:
    match operand:
        case ast.Call():
            return _Step(op, column_name, other=_parse_column_name(operand))
        case ast.Constant(value=str()):
            return _Step(op, column_name, texts=[_parse_string_literal(operand)])
    return _Step(op, column_name, numbers=[_parse_number_literal(operand)])


def _to_postfix(node: ast.expr) -> Iterator[_Step]:
    match node:
        case ast.UnaryOp(op=ast.Invert(), operand=operand):
            yield from (*_to_postfix(operand), _Step("NOT"))
        case ast.BinOp(left=left, op=op, right=right) if type(op) in _LOGICAL_OPERATORS:
            yield from (
                *_to_postfix(left),
                *_to_postfix(right),
                _Step(_LOGICAL_OPERATORS[type(op)]),
            )
        case ast.Compare(left=left, ops=[op], comparators=[right]) if (
            type(op) in _COMPARISONS
        ):
            yield _parse_comparison(
                _parse_column_name(left), _COMPARISONS[type(op)], right
            )
        case ast.Call(
            func=ast.Attribute(value=column_node, attr=method),
            args=arguments,
            keywords=[],
        ):
            yield _parse_method_call(_parse_column_name(column_node), method, arguments)
        case _:
            raise ValueError("Not a test.")


def _read(condition: str) -> dict:
    source = condition.strip()
    steps = list(_to_postfix(parse(source)))
    for token in tokenize.generate_tokens(io.StringIO(source).readline):
        if token.type == tokenize.COMMENT or (
            token.type == tokenize.NUMBER
            and not _DECIMAL_PATTERN.fullmatch(token.string)
        ):
            raise ValueError("Not a part of a column expression.")
    columns = {name for step in steps for name in (step.subject, step.other)} - {None}
    return {
        "steps": steps,
        "columns": sorted(columns),
        "patterns": [s.texts[0] for s in steps if s.op == "RLIKE"],
    }


def parse_condition(condition: Column) -> Column:
    """Parse a column expression into ``steps``, sorted ``columns`` and ``patterns``. Unsupported input yields null."""
    return make_text_udf(
        _read, f"struct<steps: {_STEPS_SCHEMA}, {_REFERENCES_SCHEMA}>"
    )(condition)


def _is_iso_date(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def _predicate_to_sql(step: _Step, column_types: Mapping[str, DataType]) -> str | None:
    """Render a predicate as SQL, or return None if it is incompatible with its column types."""

    def columns_have_type(expected_type: type[DataType]) -> bool:
        return all(
            isinstance(column_types.get(name, StringType()), expected_type)
            for name in {step.subject, step.other} - {None}
        )

    column_sql = quote_identifier(step.subject)
    doubles = [f"CAST('{number}' AS DOUBLE)" for number in step.numbers]
    if step.op in _NULL_CHECKS.values():
        return f"{column_sql} {step.op}"
    if step.other is not None:
        comparable = any(map(columns_have_type, (StringType, NumericType, DateType)))
        return (
            f"{column_sql} {step.op} {quote_identifier(step.other)}"
            if comparable
            else None
        )
    if columns_have_type(NumericType) and step.numbers:
        # Keep integer literals as integers, because doubles lose precision beyond 2**53.
        literals = [
            text if re.fullmatch(r"-?\d{1,19}", text) else double
            for text, double in zip(step.numbers, doubles)
        ]
        return f"{column_sql} {step.op} {' AND '.join(literals)}"
    if columns_have_type(StringType) and step.numbers:
        # Non-numeric strings fail the predicate instead of raising, and nulls propagate.
        is_numeric = (
            f"{column_sql} RLIKE {sql_string(patterns.anchor_pattern(patterns.NUMBER))}"
        )
        return f"{is_numeric} AND try_cast({column_sql} AS DOUBLE) {step.op} {' AND '.join(doubles)}"
    if columns_have_type(StringType):
        operands = ", ".join(map(sql_string, step.texts))
        return (
            f"{column_sql} IN ({operands})"
            if step.op == "IN"
            else f"{column_sql} {step.op} {operands}"
        )
    if (
        columns_have_type(DateType)
        and step.op in _COMPARISONS.values()
        and step.texts
        and _is_iso_date(step.texts[0])
    ):
        return f"{column_sql} {step.op} DATE '{step.texts[0]}'"
    return None


def _steps_to_sql(
    steps: Sequence[_Step], column_types: Mapping[str, DataType]
) -> str | None:
    stack: list[str] = []
    for step in steps:
        if step.op == "NOT":
            stack[-1] = f"NOT ({stack[-1]})"
        elif step.subject is None:
            stack[-2:] = [f"({stack[-2]}) {step.op} ({stack[-1]})"]
        elif predicate_sql := _predicate_to_sql(step, column_types):
            stack.append(predicate_sql)
        else:
            return None
    return stack[0]


def translate_condition(condition: Column, schema: StructType) -> Column:
    """Translate a column expression into ``sql``, ``columns`` and ``patterns``. Unsupported input yields null.

    ``sql`` is null if a predicate is incompatible with its column's type. Null checks apply to any type, and string
    columns support every predicate. Columns missing from ``schema`` are treated as strings. Numeric columns compare by
    value with numbers and other numeric columns. Date columns compare with date columns and valid yyyy-mm-dd strings.
    """
    column_types = {field.name: field.dataType for field in schema}

    def translate(text: str) -> dict:
        parsed = _read(text)
        return {**parsed, "sql": _steps_to_sql(parsed["steps"], column_types)}

    return make_text_udf(translate, f"struct<sql: string, {_REFERENCES_SCHEMA}>")(
        condition
    )


def _compare(op: Column, left: Column, right: Column) -> Column:
    if_less = op.isin("<", "<=", "<>")
    if_equal = op.isin("<=", "=", ">=")
    if_greater = op.isin(">", ">=", "<>")
    return (
        when(left < right, if_less)
        .when(left == right, if_equal)
        .when(left > right, if_greater)
    )


def holds(steps: Column, record: Column) -> Column:
    """Evaluate postfix steps against a record (a map of column names to strings), returning true, false or null."""

    def evaluate_predicate(step: Column) -> Column:
        op = step["op"]
        value = record[step["subject"]]
        text = get(step["texts"], 0)
        number, (first, second) = value.try_cast("double"), (
            get(step["numbers"], n).cast("double") for n in (0, 1)
        )
        numeric_result = when(op == "BETWEEN", number.between(first, second)).otherwise(
            _compare(op, number, first)
        )
        return (
            when(op == "IS NULL", value.isNull())
            .when(op == "IS NOT NULL", value.isNotNull())
            .when(op == "RLIKE", rlike(value, text))
            .when(op == "IN", array_contains(step["texts"], value))
            .when(
                first.isNotNull(),
                patterns.matches(value, patterns.NUMBER) & numeric_result,
            )
            .otherwise(_compare(op, value, coalesce(text, record[step["other"]])))
        )

    def apply_step(stack: Column, step: Column) -> Column:
        def pop_and_push(pop_count: int, result: Column) -> Column:
            return concat(array(result), F.slice(stack, pop_count + 1, size(stack)))

        return (
            when(step["op"] == "NOT", pop_and_push(1, ~stack[0]))
            .when(step["op"] == "AND", pop_and_push(2, stack[0] & stack[1]))
            .when(step["op"] == "OR", pop_and_push(2, stack[0] | stack[1]))
            .otherwise(pop_and_push(0, evaluate_predicate(step)))
        )

    return aggregate(steps, array().cast("array<boolean>"), apply_step)[0]
