"""Strict JSON helpers built on VARIANT. Unlike ``from_json``, they never coerce and distinguish null from missing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    xxhash64,
)

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def serialize_key(key: Column) -> Column:
    """Serialize a struct to JSON that is unique per value of its type and independent of the session time zone."""
    return to_json(key, _LOSSLESS_JSON_OPTIONS)


def parse_strict(text: Column) -> Column:
    """Parse text into a variant, returning SQL null unless the entire text is a single JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is parsed as
    the first element of an array whose second element is a sentinel: the text's own hash, which it cannot forge.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "bigint") == sentinel,
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def may_be_json(text: Column) -> Column:
    """Prefilter that accepts all strict JSON, including objects with duplicate keys, which ``parse_strict`` rejects."""
    return json_array_length(concat(lit("["), text, lit("]"))).eqNullSafe(1)


def get_member(value: Column, name: str) -> Column:
    """Return an object member as a variant, or SQL null if it is missing or the value is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")


def members(value: Column) -> Column:
    """Return an object's members as a map of variants, or SQL null if the value is not an object."""
    return try_variant_get(value, "$", "map<string, variant>")


def elements(value: Column) -> Column:
    """Return an array's elements as variants, or SQL null if the value is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def is_string(value: Column) -> Column:
    return schema_of_variant(value).eqNullSafe("STRING")


def is_boolean(value: Column) -> Column:
    return schema_of_variant(value).eqNullSafe("BOOLEAN")


def is_number(value: Column) -> Column:
    return coalesce(
        schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)"), lit(False)
    )


def is_one_of(value: Column, allowed_values: Iterable[str]) -> Column:
    """Check whether the value is a string that exactly matches one of the allowed values."""
    return is_string(value) & value.try_cast("string").isin(*allowed_values)
