"""Parse LLM output written in Python syntax. The text is never executed."""

from __future__ import annotations

import ast
import json
import math
import re
import sys
import tokenize
import warnings
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python serializes numbers that overflow a double as Infinity, which is not valid JSON.
_STRING_OR_INFINITY = re.compile(r'("(?:[^"\\]++|\\.)*+")|Infinity')
_PARSE_ERRORS = (
    SyntaxError,
    ValueError,
    TypeError,
    RecursionError,
    MemoryError,
    tokenize.TokenError,
)


def parse(text: str) -> ast.expr:
    with warnings.catch_warnings():
        # Invalid escape sequences such as \d keep their backslash, which is the intended behavior in a regex.
        warnings.simplefilter("ignore", SyntaxWarning)
        return ast.parse(text, mode="eval").body


def make_text_udf(
    convert: Callable[[str], object], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a string function as an Arrow UDF that returns null for null or unparseable input."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def try_convert(text: str | None) -> object:
        try:
            return None if text is None else convert(text)
        except _PARSE_ERRORS:
            return None

    def convert_batch(batch: pa.Array) -> pa.Array:
        return pa.array([try_convert(text) for text in batch.to_pylist()], arrow_type)

    return arrow_udf(convert_batch, return_type)


def is_number(value: object) -> bool:
    return type(value) in (int, float)


def _literal_value(node: ast.expr) -> object:
    match node:
        case ast.Constant(value=float() as number):
            return _clamp_to_finite(number)
        case ast.Constant(value=str() | int() | None as value):
            return value
        case ast.UnaryOp(
            op=ast.UAdd() | ast.USub() as sign, operand=ast.Constant(value=number)
        ) if is_number(number):
            return _literal_value(node.operand) * (
                -1 if isinstance(sign, ast.USub) else 1
            )
        case ast.List(elts=items):
            return [_literal_value(item) for item in items]
        case ast.Dict(keys=keys, values=values):
            members = {
                _literal_value(key): _literal_value(value)
                for key, value in zip(keys, values)
            }
            return {
                key: value for key, value in members.items() if isinstance(key, str)
            }
    raise ValueError("Not a literal.")


def literal_as_json(text: Column) -> Column:
    """Convert a single Python literal (dict, list, string, number, boolean or None) to JSON. Other input yields null.

    Duplicate keys keep their last value, and entries with non-string keys are dropped.
    """
    return make_text_udf(
        lambda source: json.dumps(_literal_value(parse(source.strip()))), "string"
    )(text)


def deduplicate_json_keys(text: Column) -> Column:
    """Deduplicate object keys in strict JSON, keeping the last value. Invalid JSON yields null."""

    def deduplicate(raw_json: str) -> str:
        serialized = json.dumps(json.loads(raw_json, parse_constant=int))
        return _STRING_OR_INFINITY.sub(lambda match: match[1] or "1e999", serialized)

    return make_text_udf(deduplicate, "string")(text)


def _clamp_to_finite(number: float) -> float:
    return math.copysign(min(abs(number), sys.float_info.max), number)
