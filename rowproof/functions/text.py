"""String column expressions for value shapes, tokenization and key normalization."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    substring_index,
    translate,
    when,
)

_PHONE_KEY_DIGITS = 10


def shape(value: Column) -> Column:
    """Return the value's format mask, replacing each run of letters with ``A`` and each run of ASCII digits with ``9``.

    For example, ``(100) 555-0100x7`` has the shape ``(9) 9-9A9``.
    """
    return regexp_replace(regexp_replace(value, r"\p{L}+", "A"), "[0-9]+", "9")


def ascii_lower(value: Column) -> Column:
    """Lowercase only A-Z, so that non-ASCII characters never map to ASCII letters."""
    # Checking for uppercase letters is several times cheaper than translating text that has none.
    lowered = translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return when(value.rlike("[A-Z]"), lowered).otherwise(value)


def word_tokens(name: Column) -> Column:
    """Tokenize a name into distinct, lowercased runs of ASCII letters. Null input yields an empty array."""
    lowered = ascii_lower(coalesce(name, lit("")))
    return array_distinct(regexp_extract_all(lowered, lit("[a-z]+"), 0))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def base_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def phone_key(phone: Column) -> Column:
    """Normalize a phone number to its last ten digits before any extension, or null if too short or all zeros."""
    key = right(
        regexp_replace(phone, "(?s)[xX].*|[^0-9xX]+", ""), lit(_PHONE_KEY_DIGITS)
    )
    return when(
        (length(key) == _PHONE_KEY_DIGITS) & (key != "0" * _PHONE_KEY_DIGITS), key
    )
