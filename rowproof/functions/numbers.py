"""Numeric and date helpers: finiteness checks, safe division, and string parsing that never raises in ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trunc, try_divide, when

from rowproof.functions import patterns
from rowproof.functions.names import sql_name, sql_string


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def is_finite_sql(name: str) -> str:
    """Return the SQL equivalent of ``is_finite`` for a column, for use in a rule condition."""
    return f"abs(double({sql_name(name)})) < double('Infinity')"


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), value.cast("double"))


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is None."""
    return lit(value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null when the denominator is zero."""
    return try_divide(numerator, denominator)


def parse_number(text: Column, pattern: str = patterns.NUMBER) -> Column:
    """Parse text as a double if it fully matches the pattern. A plain cast would also accept '12d' or ' 12'."""
    return when(patterns.matches(text, pattern), text.try_cast("double"))


def parse_number_sql(name: str) -> str:
    """Return the SQL equivalent of ``parse_number`` for a column. Numeric columns keep their finite values."""
    is_number = f"string({sql_name(name)}) RLIKE {sql_string(patterns.anchor_pattern(patterns.NUMBER))}"
    return f"IF({is_number}, try_cast({sql_name(name)} AS DOUBLE), NULL)"


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-mm-dd string as a date. Invalid dates and year 0000 yield null."""
    return when(
        patterns.matches(text, patterns.ISO_DATE) & ~text.startswith("0000"),
        text.try_cast("date"),
    )


def truncate_to_month(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col.cast("date"), "month")
