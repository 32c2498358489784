"""Parse lines and fields from CSV files that each have their own header.

Spark's CSV reader applies one schema to all files and does not expose a line's field count. These expressions
parse the same dialect without a schema: fields are comma-delimited and optionally double-quoted, a backslash
escapes a quote inside a quoted field, multiline fields are not supported, and whitespace is not trimmed.
A byte-order mark at the start of a file is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

_FIRST_LINE_PATTERN = r"\A\uFEFF?+(?: *+\r?\n)*+([^\n]*+)"
_RAW_FIELD_PATTERN = r'(?s),("(?:[^"\\]++|\\.)*+"(?=,|\z)|[^,]*+)'
# For lines without backslashes: captures a field's text, skipping the opening quote if the field ends in a closing one.
_FIELD_TEXT_PATTERN = (
    r',(?:"(?=(?:[^"]*+|[^,]*)"(?:,|\z)))?+((?<=")(?:[^"]*+|[^,]*)(?="(?:,|\z))|[^,]*+)'
)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def has_content(line: Column) -> Column:
    """Return false for blank lines (empty or only spaces), which are skipped."""
    return trim(line) != ""


def first_line(content: Column) -> Column:
    """Return the first non-blank line of a file, or an empty or blank string if there is none."""
    return strip_carriage_return(regexp_extract(content, _FIRST_LINE_PATTERN, 1))


def remaining_lines(content: Column) -> Column:
    """Return the lines after ``first_line``, preserving blank lines and carriage returns."""
    return split(regexp_replace(content, _FIRST_LINE_PATTERN, ""), "\n")


def _unquote_field(raw_field: Column) -> Column:
    is_quoted = raw_field.startswith('"') & raw_field.endswith('"') & (raw_field != '"')
    unquoted = raw_field.substr(lit(2), length(raw_field) - 2)
    return when(is_quoted, regexp_replace(unquoted, r'\\(["\\])', "$1")).otherwise(
        raw_field
    )


def fields(line: Column) -> Column:
    """Split a line into field values. Only lines with both quotes and backslashes need per-field unescaping."""
    prefixed_line = concat(lit(","), line)
    return (
        when(~line.contains('"'), split(line, ","))
        .when(
            ~line.contains("\\"),
            regexp_extract_all(prefixed_line, lit(_FIELD_TEXT_PATTERN), 1),
        )
        .otherwise(
            transform(
                regexp_extract_all(prefixed_line, lit(_RAW_FIELD_PATTERN), 1),
                _unquote_field,
            )
        )
    )


def field_value(field_values: Column | str, index: Column) -> Column:
    """Return the element of ``fields`` at a zero-based index, or null if it is missing or empty (quoted or not).

    Keep this expression small: it is repeated for every column of a wide table, and the JVM won't compile huge methods.
    """
    value = get(field_values, index)
    return when(value != "", value)


def parse_header(line: Column) -> Column:
    """Return the raw column names in a header line, or an empty array for a blank line."""
    return when(has_content(line), fields(line)).otherwise(
        array().cast("array<string>")
    )
