"""Helpers for selecting the id and text columns of a document table and filtering it by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, crc32, lit, struct

from rowproof.functions.names import column
from rowproof.operators.joins import lookup_join


def text_or_empty(name: str | Column) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def select_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a non-null string."""
    return docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def null_safe_id_key(name: str) -> Column:
    """Wrap an id in a struct to get a null-safe join key."""
    return struct(column(name).cast("bigint").alias("id"))


def id_hash_bucket(name: str, num_buckets: int) -> Column:
    """Return a stable bucket: the CRC-32 of the id's string form modulo ``num_buckets``. Null hashes as an empty string."""
    return crc32(text_or_empty(name).cast("binary")) % num_buckets


def exclude_ids(docs: DataFrame, id_column: str, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc_id`` values in ``excluded_ids``, preserving all columns."""
    keyed = docs.select(
        null_safe_id_key(id_column).alias("key"), struct("*").alias("row")
    )
    return lookup_join(
        keyed,
        excluded_ids.select(null_safe_id_key("doc_id").alias("key")).distinct(),
        ["key"],
        "left_anti",
    ).select("row.*")
