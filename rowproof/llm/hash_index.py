"""An extendible hash index on shared storage (Fagin et al., TODS 1979), implemented in pure Spark SQL.

The directory has one slot per ``depth``-bit key prefix, and each slot points to a bucket. An overflowing bucket is
split on the next bit, and the directory doubles when the local depth would exceed the global depth. Each bucket is
therefore a key range of bounded size, written by a single task::

    directory/          slot, bucket, local_depth
    buckets/bucket=n/   key, rows
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, from_json, lit, posexplode, shiftright

from rowproof.operators.joins import SizedTable, measured
from rowproof.sources.scratch import stage

KEY_BITS = 63
# Planning the directory collects a histogram with one bin per slot to the driver, so the depth must be bounded.
MAX_DEPTH = 22
_BITS_PER_SCAN = 8


def _directory_slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth)


def split_buckets(histogram: list[int], capacity: int) -> list[tuple[int, int]]:
    """Return the (bucket, local depth) of each directory slot, given key counts for 2^n equal-width ranges.

    A bucket's ID is the index of its first range. Splitting stops at a single range, even if it exceeds ``capacity``.
    """
    directory, width = [(0, 0)], len(histogram)

    def exceeds_capacity(bucket: int, local_depth: int) -> bool:
        return (
            sum(histogram[bucket : bucket + (len(histogram) >> local_depth)]) > capacity
        )

    while width > 1 and (
        to_split := {entry for entry in set(directory) if exceeds_capacity(*entry)}
    ):
        width //= 2
        doubled = [entry for entry in directory for _ in range(2)]
        directory = [
            (slot * width, entry[1] + 1) if entry in to_split else entry
            for slot, entry in enumerate(doubled)
        ]
    return directory


def _plan_directory(
    entries: DataFrame, capacity: int, max_depth: int
) -> list[tuple[int, int]]:
    depth = 0
    while depth < max_depth:
        depth = min(depth + _BITS_PER_SCAN, max_depth)
        slot_counts = dict(entries.groupBy(_directory_slot(depth)).count().collect())
        if max(slot_counts.values(), default=0) <= capacity:
            return split_buckets(
                [slot_counts.get(slot, 0) for slot in range(2**depth)], capacity
            )
    raise ValueError(
        f"A directory of depth {max_depth} cannot keep buckets to {capacity} keys; raise one of the two."
    )


@dataclass(frozen=True)
class HashIndex:
    """A persisted index. ``entries`` holds each distinct ``key`` with its ``bucket`` and row count (``rows``)."""

    folder: str
    depth: int
    directory: SizedTable
    entries: DataFrame

    def route(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``key`` in the directory."""
        return _assign_buckets(df, self.directory, self.depth)


def _assign_buckets(df: DataFrame, directory: SizedTable, depth: int) -> DataFrame:
    joined = directory.joined_to(
        df.withColumn("slot", _directory_slot(depth)), ["slot"], "inner"
    )
    return joined.select(*df.columns, "bucket")


def write_by_bucket(df: DataFrame, path: str) -> DataFrame:
    """Write one file per bucket, sorted by key, and read the result back. ``df`` must be partitioned by ``bucket``."""
    df.sortWithinPartitions("bucket", "key").write.parquet(path, partitionBy="bucket")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_hash_index(
    keys: DataFrame, folder: str, capacity: int, max_depth: int = MAX_DEPTH
) -> HashIndex:
    """Index a ``key`` column of non-negative bigints, with at most ``capacity`` distinct keys per bucket.

    Duplicate keys are aggregated map-side and share one entry, so they never overflow a bucket. Raises ``ValueError``
    if the keys require a directory deeper than ``max_depth``.
    """
    key_counts = stage(keys.groupBy("key").agg(count("*").alias("rows")), "key-counts")
    slots = _plan_directory(key_counts, capacity, max_depth)
    exploded_slots = posexplode(
        from_json(lit(json.dumps(slots)), "array<array<bigint>>")
    )
    directory_df = keys.sparkSession.range(1, numPartitions=1).select(exploded_slots)
    directory_df = directory_df.selectExpr(
        "bigint(pos) AS slot", "col[0] AS bucket", "col[1] AS local_depth"
    )
    directory_df.write.parquet(f"{folder}/directory")
    directory = measured(
        keys.sparkSession.read.parquet(f"{folder}/directory").drop("local_depth")
    )
    depth = len(slots).bit_length() - 1
    entries = write_by_bucket(
        _assign_buckets(key_counts, directory, depth).repartition("bucket"),
        f"{folder}/buckets",
    )
    return HashIndex(folder, depth, directory, entries)
