"""SQL quoting helpers that support column names containing spaces, dots or backticks."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import col

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

# Keywords that Spark SQL does not parse as column names when they appear unquoted in a predicate.
_SQL_KEYWORDS = frozenset(
    "all and any between case cast current_date current_time current_timestamp current_user distinct else "
    "end exists false from in interval is like not null or select session_user some table then true user "
    "when where".split()
)


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the top-level column with this exact name. A Column, such as a nested field, is returned unchanged."""
    return name if isinstance(name, Column) else col(quote_identifier(name))


def make_unique_name(existing_names: Iterable[str], base: str) -> str:
    """Return ``base``, adding a suffix (``_2``, ``_3``, ...) if needed to avoid a case-insensitive name collision."""
    existing_lower = {name.lower() for name in existing_names}
    return next(
        name
        for name in chain([base], (f"{base}_{n}" for n in count(2)))
        if name.lower() not in existing_lower
    )


def sql_name(name: str) -> str:
    """Render a column name as a SQL identifier, quoting it only when necessary."""
    is_safe_unquoted = (
        _IDENTIFIER_PATTERN.fullmatch(name) and name.lower() not in _SQL_KEYWORDS
    )
    return name if is_safe_unquoted else quote_identifier(name)


def sql_string(text: str) -> str:
    """Render a Spark SQL string literal. Backslashes are doubled because the parser unescapes them once.

    The brace in ``${...}`` is escaped to prevent variable substitution from the configuration and the environment.
    """
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        + "'"
    )


def enclosed(condition: str) -> str:
    """Parenthesize a condition for embedding in other SQL. The newline terminates any trailing line comment."""
    return f"({condition}\n)"
