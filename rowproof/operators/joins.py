"""Skew-resistant joins between a large DataFrame and a lookup table with few rows per join key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rowproof.functions.names import column, make_unique_name
from rowproof.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_HOT_KEY_SAMPLE = 0.01
# A key's frequency cannot be estimated reliably from fewer sampled rows than this.
_LEAST_SAMPLED_ROWS = 10


class SizedTable(NamedTuple):
    """A materialized table with its row count and estimated in-memory size in bytes."""

    table: DataFrame
    rows: int
    size: int

    def joined_to(
        self, rows: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        return join_with_known_size(rows, self.table, on, how, self.size)


def measured(
    table: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> SizedTable:
    """Materialize a table, collecting its row count and estimated size in the same job."""
    observation = Observation()
    materialized_df = materialize(
        table.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(estimate_row_bytes(table)).alias("size"),
        )
    )
    return SizedTable(
        materialized_df, observation.get["rows"], observation.get["size"] or 0
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a derived table of unknown size: broadcast it if its measured size is small, otherwise use a salted join."""
    return measured(table).joined_to(rows, on, how)


def fits_broadcast(size: int) -> bool:
    return size <= MAX_BROADCAST_BYTES


def join_with_known_size(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    size: int,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Like ``lookup_join``, but for a materialized table whose size in bytes is already known."""
    if fits_broadcast(size):
        return rows.join(broadcast(table), list(on), how)
    # Force a sort-merge join: Spark can badly underestimate a derived table's size and broadcast it anyway.
    return salted_join(rows, table.hint("merge"), on, how, hot)


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    size = lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("bigint")
    for field in table.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += coalesce(octet_length(column(field.name).cast("string")), lit(0))
    return size


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of join keys that exceed half an average shuffle partition, based on a sample.

    The number of hot keys is at most twice the number of shuffle partitions.
    """
    max_hot_keys = 2 * get_shuffle_partitions(rows)
    sample_df = rows.select(xxhash64(*map(column, on)).alias("key")).sample(
        _HOT_KEY_SAMPLE, seed=0
    )
    counts_df = (
        sample_df.rollup("key").count().where(col("count") >= _LEAST_SAMPLED_ROWS)
    )
    top_key_counts = dict(
        counts_df.orderBy(desc("count"), "key").limit(max_hot_keys + 1).collect()
    )
    total = top_key_counts.pop(None, 0)
    return [
        key for key, count in top_key_counts.items() if count * max_hot_keys > total
    ]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys, including null, to spread their rows across partitions.

    ``hot`` holds the ``xxhash64`` of each hot key; if omitted, hot keys are detected by sampling. The choice of
    hot keys does not affect the result. The salt is derived from the input partition ID, so a retried task sends
    its rows to the same shuffle partitions.
    """
    hot = find_hot_keys(rows, on) if hot is None else hot
    if not hot:
        return rows.join(table, list(on), how)

    salt_count = when(
        xxhash64(*map(column, on)).isin(list(hot)), get_shuffle_partitions(rows)
    ).otherwise(1)
    salt_col = make_unique_name([*rows.columns, *table.columns], "_salt")
    salted_df = rows.withColumn(salt_col, spark_partition_id() % salt_count)
    replicated_df = table.withColumn(
        salt_col, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)
