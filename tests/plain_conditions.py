"""Pure-Python row-wise evaluator for Column expressions. Assumes conditions are well formed and their columns exist."""

from __future__ import annotations

import ast
import datetime as dt
import math
import operator
import re
import warnings
from functools import cache

import regex

_COMPARISONS = {
    ast.Eq: "eq",
    ast.NotEq: "ne",
    ast.Lt: "lt",
    ast.LtE: "le",
    ast.Gt: "gt",
    ast.GtE: "ge",
}


@cache
def _parse_condition(condition: str) -> ast.expr:
    with warnings.catch_warnings(action="ignore"):
        return ast.parse(condition.strip(), mode="eval").body


def _compare(op_name: str, left: object, right: object) -> bool | None:
    if left is None or right is None:
        return None
    if isinstance(left, str) and not isinstance(right, str):
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", left):
            return False
        left = float(left)
    if isinstance(left, dt.date):
        left, right = str(left), str(right)
    elif not isinstance(left, str):
        left, right = (
            (1, 0) if math.isnan(number) else (0, number) for number in (left, right)
        )
    return getattr(operator, op_name)(left, right)


def _value(node: ast.expr, row: dict) -> object:
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.Invert):
        return {True: False, False: True}.get(_value(node.operand, row))
    if isinstance(node, ast.BinOp):
        operands = [_value(node.left, row), _value(node.right, row)]
        short_circuit_value = isinstance(node.op, ast.BitOr)
        return (
            short_circuit_value
            if short_circuit_value in operands
            else None if None in operands else not short_circuit_value
        )
    if isinstance(node, ast.Compare):
        return _compare(
            _COMPARISONS[type(node.ops[0])],
            _value(node.left, row),
            _value(node.comparators[0], row),
        )
    if not isinstance(node, ast.Call):
        return ast.literal_eval(node)
    method = getattr(node.func, "attr", "col")
    args = list(map(ast.literal_eval, node.args))
    if method == "col":
        return row[args[0]]
    value = _value(node.func.value, row)
    if method in ("isNull", "isNotNull"):
        return (value is None) == (method == "isNull")
    if value is None:
        return None
    if method == "between":
        return _compare("ge", value, args[0]) and _compare("le", value, args[1])
    if method == "isin":
        return value in args
    return (
        regex.search(args[0], value, regex.UNICODE if r"\p" in args[0] else regex.ASCII)
        is not None
    )


def violations(condition: str, rows: list[dict]) -> list[int]:
    """Return one flag per row: 1 if the condition is false, 0 if it is true or null."""
    return [int(_value(_parse_condition(condition), row) is False) for row in rows]
