"""Built-in value patterns and helpers for building and applying regular expressions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_reflect

# Full-match patterns for well-formed values of each type.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE = r"[0-9\s+().x-]+"
PERSON_NAME = r"\p{L}[\p{L}\x20.,'-]*"
COMPANY = r"[A-Za-z0-9\s,.&-]+"
JOB_TITLE = r"\p{L}[\p{L}\x20.,/&()'-]*"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
INTEGER = r"[+-]?[0-9]{1,18}"
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
PLAIN_DECIMAL = r"[+-]?[0-9]{1,15}(\.[0-9]+)?"

# Patterns for PII embedded in free text.
EMBEDDED_EMAIL = r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
EMBEDDED_PHONE = r"[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}"


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern to match the entire value. Uses ``\\z`` because ``$`` allows a trailing newline."""
    return rf"^(?:{pattern})\z" if "|" in pattern else rf"^{pattern}\z"


def matches(value: Column, pattern: str) -> Column:
    """Check whether the entire value matches the pattern. Null input yields null."""
    return value.rlike(anchor_pattern(pattern))


def is_valid(pattern: Column) -> Column:
    """Check whether a string is a valid regular expression for ``rlike``. Null is invalid."""
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNotNull()


def starts_like_number(value: Column) -> Column:
    """Prefilter that accepts all text starting with a sign or digit. A byte comparison avoids a regex on other text."""
    return value < ":"


def holds_email(value: Column) -> Column:
    """Check whether the text contains an email address. The substring check skips the regex for most values."""
    return value.contains("@") & value.rlike(EMBEDDED_EMAIL)


def holds_phone(value: Column) -> Column:
    """Check whether the text contains a phone number."""
    return (value.contains("-") | value.contains(".")) & value.rlike(EMBEDDED_PHONE)


def escape_regex_chars(chars: Iterable[str]) -> str:
    """Escape characters as regex literals that are safe inside or outside a character class and within SQL quotes."""

    def escape_char(char: str) -> str:
        if char <= " " or char in "'\x7f":
            return rf"\x{ord(char):02X}"
        return "\\" + char if char in string.punctuation else char

    return "".join(map(escape_char, chars))


def shape_pattern(shape: str) -> str:
    """Build a regex that matches exactly the values with this shape (see ``text.shape``)."""
    symbol_patterns = {"A": r"\p{L}+", "9": "[0-9]+"}
    return "".join(
        symbol_patterns.get(char) or escape_regex_chars(char) for char in shape
    )
