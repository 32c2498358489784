"""Exact order statistics for any number of groups, without sorting the data or holding a group in one task.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module builds a histogram
instead, which is pre-aggregated on the map side. The counts identify the bucket containing each target rank,
and the next scan refines only that bucket. This typically takes two scans and never more than four.

The algorithm is the same as in ``histograms``, but stays in DataFrames because there may be too many groups to
collect to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    posexplode,
    when,
)

from rowproof.functions.numbers import is_finite
from rowproof.operators.histograms import COARSE_BITS, log_bucket
from rowproof.operators.joins import join_with_known_size, estimate_row_bytes
from rowproof.sources.scratch import checkpoint

# Precision of ``log_bucket`` at each level; buckets nest inside those of the previous level. The last level, None,
# has one bucket per value. No level has more than 750,000 buckets per parent, which bounds every window partition.
_LEVELS = (COARSE_BITS, 22, 36, None)
# Buckets with at most this many rows skip the intermediate levels and are split into individual values.
SMALL_CELL_ROWS = 100_000


def _bucket_id(bits: int | None) -> Column:
    return col("value") if bits is None else log_bucket(col("value"), bits)


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bits: int | None, pools: Column | None
) -> DataFrame:
    """Return the row count, min and max per group and bucket, with the number of preceding rows in its parent."""
    part_columns = [] if pools is None else ["part"]
    buckets = values_df.groupBy(
        *keys, *part_columns, "parent", _bucket_id(bits).alias("cell")
    ).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    if pools is not None:
        keys = [*keys, "pool"]
        buckets = buckets.withColumn("pool", explode(pools)).groupBy(
            *keys, "parent", "cell"
        )
        buckets = buckets.agg(
            F.sum("size").alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    bucket_window = Window.partitionBy(*keys, "parent").orderBy("cell")
    return buckets.withColumn("before", F.sum("size").over(bucket_window) - col("size"))


def _find_rank_buckets(buckets_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    rank_in_bucket = col("rank") - col("before")
    matched_df = buckets_df.where(
        (rank_in_bucket >= 1) & (rank_in_bucket <= col("size"))
    )
    return matched_df.select(
        *group_keys,
        "population",
        "slot",
        rank_in_bucket.alias("rank"),
        "cell",
        "size",
        "low",
        "high",
    )


def values_at_ranks(
    values_df: DataFrame,
    keys: Sequence[str],
    ranks_fn: Callable[[Column], Sequence[Column]],
    pools: Column | None = None,
) -> DataFrame:
    """Return the k-th smallest finite ``value`` of each group, for several values of k.

    ``ranks_fn`` maps a group's size to the 1-based target ranks. The result contains the keys, the group size
    as ``population``, and ``picked``, an array of the values in the order the ranks were given. Rows with a null
    key are dropped.

    For overlapping groups, ``values_df`` must also have a ``part`` column, and ``pools`` is an array expression
    over it listing the pools that each part belongs to. The result then has one row per key and ``pool``.
    """
    group_keys = [*keys] if pools is None else [*keys, "pool"]
    values_df = values_df.where(is_finite(col("value"))).dropna(subset=list(keys))
    target_ranks = ranks_fn(col("population"))

    buckets_df = _build_histogram(
        values_df.withColumn("parent", lit(0.0)), keys, _LEVELS[0], pools
    )
    buckets_df = buckets_df.withColumn(
        "population", F.sum("size").over(Window.partitionBy(*group_keys, "parent"))
    )
    targets_df = _find_rank_buckets(
        buckets_df.select("*", posexplode(array(*target_ranks)).alias("slot", "rank")),
        group_keys,
    )

    for parent_bits, bits in pairwise(_LEVELS):
        targets_df = checkpoint(targets_df)
        unresolved_df = targets_df.where(col("low") < col("high")).withColumnRenamed(
            "cell", "parent"
        )
        max_bucket_rows, size_bytes = unresolved_df.agg(
            F.max("size"), F.sum(estimate_row_bytes(unresolved_df))
        ).first()
        if max_bucket_rows is None:
            break
        if max_bucket_rows <= SMALL_CELL_ROWS:
            bits = None
        bucketed_df = values_df.withColumn("parent", _bucket_id(parent_bits))
        candidates_df = join_with_known_size(
            bucketed_df,
            unresolved_df.select(*keys, "parent"),
            [*keys, "parent"],
            "left_semi",
            size_bytes,
        )
        buckets_df = _build_histogram(candidates_df, keys, bits, pools)
        buckets_df = join_with_known_size(
            buckets_df,
            unresolved_df.drop("size", "low", "high"),
            [*group_keys, "parent"],
            "inner",
            size_bytes,
        )
        targets_df = targets_df.where(col("low") == col("high")).unionByName(
            _find_rank_buckets(buckets_df, group_keys)
        )
        if bits is None:
            break

    rank_values = [
        F.max(when(col("slot") == index, col("low")))
        for index in range(len(target_ranks))
    ]
    return targets_df.groupBy(*group_keys, "population").agg(
        array(*rank_values).alias("picked")
    )


def exact_quantiles(
    values_df: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's finite ``value``, given as e.g. ``median=0.5``."""

    def get_bounding_ranks(population: Column) -> list[Column]:
        positions = [
            (population - 1) * probability for probability in probabilities.values()
        ]
        return [
            rank + 1
            for position in positions
            for rank in (floor(position), ceil(position))
        ]

    quantiles = []
    for index, (name, probability) in enumerate(probabilities.items()):
        position = (col("population") - 1) * probability
        lower = col("picked")[2 * index]
        upper = col("picked")[2 * index + 1]
        quantiles.append(
            (lower + (position - floor(position)) * (upper - lower)).alias(name)
        )
    return values_at_ranks(values_df, keys, get_bounding_ranks).select(
        *keys, "population", *quantiles
    )
