"""An append-only set of column values on shared storage, with file pruning for lookups.

Each batch adds one *run* per column: its new values bucketed into files by hash range, plus a split-block Bloom filter
per file (Putze, Sanders and Singler, 2007). A lookup reads the filters for the buckets its values hash to, then only
the files whose filter reports a possible match, and compares the actual values, so results are exact. Size-tiered
compaction keeps both the number of runs and the write amplification logarithmic.

Each column has its own files. Most dates and job titles recur in every batch, and looking them up must not trigger
reads of the much larger files of ids and addresses, which rarely recur.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, shiftrightunsigned, xxhash64

from rowproof.concurrency import run_concurrently
from rowproof.operators.joins import SizedTable, join_with_known_size, measured
from rowproof.sources.outputs import OutputFolder, Release
from rowproof.sources.tables import create_local_df

VALUES, FILTERS = "seen_values", "seen_filters"
_HASH_BITS = 63
# Each value sets one bit per word of its block. At 12 to 24 values per block, the false positive rate is under 1/4,000.
_WORD_COLUMNS = [f"word{word_index}" for word_index in range(8)]
_VALUES_PER_BLOCK = 24
_BLOCK_KEY = ("release", "first_bucket", "block")
_PROBE_BYTES = 72
_SCHEMAS = {
    VALUES: "column_name string, value string, hash bigint",
    FILTERS: ", ".join(f"{name} bigint" for name in (*_BLOCK_KEY, *_WORD_COLUMNS)),
}


@dataclass(frozen=True)
class StoreLayout:
    """File sizing and compaction settings.

    Each file holds up to about ``values_per_file`` values. Once a size tier has ``runs_per_merge`` runs, they are
    compacted into one.
    """

    values_per_file: int = 2_000_000
    runs_per_merge: int = 8

    def tier(self, row_count: int) -> int:
        return int(math.log(row_count, self.runs_per_merge))


class SortedRun(NamedTuple):
    """Metadata for the values that one release wrote for one column.

    A value's ``bucket`` and ``block`` are derived from the leading bits of its hash. Buckets are numbered
    consecutively across all runs of a release.
    """

    release: int
    column_name: str
    rows: int
    first_bucket: int
    bucket_bits: int
    block_bits: int
    empty_buckets: Sequence[int] = ()

    @property
    def buckets(self) -> range:
        return range(self.first_bucket, self.first_bucket + 2**self.bucket_bits)


def with_value_hash(values_df: DataFrame) -> DataFrame:
    """Add the ``hash`` column that the store requires, computed from ``column_name`` and ``value``."""
    return values_df.withColumn(
        "hash", shiftrightunsigned(xxhash64("column_name", "value"), 64 - _HASH_BITS)
    )


def _assign_buckets_and_blocks(
    values_df: DataFrame, runs: Sequence[SortedRun]
) -> DataFrame:
    """Join each value to every run of its column and compute its ``bucket`` and ``block`` in that run."""
    schema = "release bigint, column_name string, first_bucket bigint, bucket_bits int, block_bits int"
    layouts = [
        (
            run.release,
            run.column_name,
            run.first_bucket,
            run.bucket_bits,
            run.block_bits,
        )
        for run in runs
    ]
    return values_df.join(
        broadcast(create_local_df(values_df.sparkSession, layouts, schema)),
        "column_name",
    ).selectExpr(
        *values_df.columns,
        "release",
        "first_bucket",
        f"first_bucket + shiftright(hash, {_HASH_BITS} - bucket_bits) AS bucket",
        f"shiftright(hash, {_HASH_BITS} - block_bits) AS block",
    )


def _bloom_mask_sql(word_index: int) -> str:
    """Return SQL for a value's bit mask in one word of its block. Shifts use only the low six bits of the distance."""
    return f"shiftleft(1L, int(shiftright(xxhash64(hash), {6 * word_index}) & 63))"


def _required_hash_bits(row_count: int, max_rows_per_range: int) -> int:
    return (math.ceil(row_count / max_rows_per_range) - 1).bit_length()


class ValueStore:
    """The set of column values added by an output folder's published releases."""

    def __init__(self, output: OutputFolder, layout: StoreLayout = StoreLayout()):
        self._spark, self._layout = output.spark, layout
        self._releases = {release.number: release for release in output.releases}
        self.runs = (
            [SortedRun(**run) for run in output.latest().read_json("runs")]
            if output.releases
            else []
        )

    def _read(
        self, table_name: str, partitions: Sequence[tuple[int, int]]
    ) -> DataFrame:
        """Read the given (release, bucket) partitions by explicit path, so that Spark does not list any others."""
        empty_partitions = {
            (run.release, bucket) for run in self.runs for bucket in run.empty_buckets
        }
        paths = [
            f"{self._releases[n].location(table_name)}/bucket={b}"
            for n, b in partitions
            if (n, b) not in empty_partitions
        ]
        reader = self._spark.read.schema(_SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(*paths)
            if paths
            else create_local_df(self._spark, [], _SCHEMAS[table_name])
        )

    def unseen(self, values: SizedTable) -> DataFrame:
        """Return the values that are not in the store yet.

        The input must be deduplicated and hashed with ``with_value_hash``. Only the keys of the partitions to read
        are collected to the driver, which is comparable to Spark's own file listing.
        """
        if not self.runs:
            return values.table
        probes_df = _assign_buckets_and_blocks(values.table, self.runs).select(
            *_BLOCK_KEY, "bucket", "hash"
        )
        filters_df = self._read(
            FILTERS, probes_df.select("release", "bucket").distinct().collect()
        )
        probe_bytes = (
            values.rows
            * max(Counter(run.column_name for run in self.runs).values())
            * _PROBE_BYTES
        )
        probed_df = join_with_known_size(
            filters_df, probes_df, _BLOCK_KEY, "inner", probe_bytes, hot=[]
        )
        might_contain = " AND ".join(
            f"{word} & {_bloom_mask_sql(i)} != 0"
            for i, word in enumerate(_WORD_COLUMNS)
        )
        candidates = measured(
            probed_df.where(might_contain).select("release", "bucket", "hash")
        )

        stored_df = self._read(
            VALUES, candidates.table.select("release", "bucket").distinct().collect()
        )
        hash_matches_df = join_with_known_size(
            stored_df,
            candidates.table.select("hash"),
            ["hash"],
            "left_semi",
            candidates.size,
            hot=[],
        )
        seen_df = hash_matches_df.selectExpr(
            "column_name AS seen_column", "value AS seen_value"
        ).hint("merge")
        return values.table.join(
            seen_df,
            expr("column_name = seen_column AND value <=> seen_value"),
            "left_anti",
        )

    def _absorbed(self, column_name: str, row_count: int) -> list[SortedRun]:
        """Select the existing runs to compact into a column's new run.

        If the new run would fill its size tier, that tier's runs are merged into it. This cascades to higher tiers.
        """
        column_runs, runs_to_merge = [
            run for run in self.runs if run.column_name == column_name
        ], []
        while True:
            tier = self._layout.tier(row_count + sum(run.rows for run in runs_to_merge))
            tier_runs = [
                run
                for run in column_runs
                if run not in runs_to_merge and self._layout.tier(run.rows) == tier
            ]
            if len(tier_runs) + 1 < self._layout.runs_per_merge:
                return runs_to_merge
            runs_to_merge += tier_runs

    def _laid_out(
        self, release_number: int, rows_by_column: Mapping[str, int]
    ) -> Iterator[SortedRun]:
        first_bucket = 0
        for name, row_count in sorted(rows_by_column.items()):
            bucket_bits = _required_hash_bits(row_count, self._layout.values_per_file)
            yield SortedRun(
                release_number,
                name,
                row_count,
                first_bucket,
                bucket_bits,
                max(bucket_bits, _required_hash_bits(row_count, _VALUES_PER_BLOCK)),
            )
            first_bucket += 2**bucket_bits

    def _write(
        self, release: Release, values_df: DataFrame, runs: Sequence[SortedRun]
    ) -> Sequence[SortedRun]:
        bucketed_df = _assign_buckets_and_blocks(values_df, runs).repartition(
            runs[-1].buckets.stop, "bucket"
        )
        word_aggs = [
            expr(f"bit_or({_bloom_mask_sql(i)}) AS {word}")
            for i, word in enumerate(_WORD_COLUMNS)
        ]
        tables = {
            VALUES: bucketed_df.drop(*_BLOCK_KEY),
            FILTERS: bucketed_df.groupBy("bucket", *_BLOCK_KEY).agg(*word_aggs),
        }
        write_tasks = [
            partial(release.write, name, df, ["bucket"]) for name, df in tables.items()
        ]
        _, filters_df = run_concurrently(self._spark, *write_tasks)
        if not any(run.bucket_bits for run in runs):
            return runs
        non_empty_buckets = {
            bucket for (bucket,) in filters_df.select("bucket").distinct().collect()
        }
        return [
            run._replace(empty_buckets=sorted(set(run.buckets) - non_empty_buckets))
            for run in runs
        ]

    def add(self, release: Release, new_values: SizedTable) -> None:
        """Write values returned by ``unseen`` to a release. They are visible to stores opened after it is published."""
        runs = self.runs
        if new_values.rows:
            rows_by_column = dict(
                new_values.table.groupBy("column_name").count().collect()
            )
            runs_to_merge = [
                run
                for name, count in rows_by_column.items()
                for run in self._absorbed(name, count)
            ]
            for run in runs_to_merge:
                rows_by_column[run.column_name] += run.rows
            existing_df = self._read(
                VALUES,
                [
                    (run.release, bucket)
                    for run in runs_to_merge
                    for bucket in run.buckets
                ],
            )
            new_runs = self._write(
                release,
                new_values.table.unionByName(existing_df),
                list(self._laid_out(release.number, rows_by_column)),
            )
            runs = [*(run for run in runs if run not in runs_to_merge), *new_runs]
        release.write_json("runs", [run._asdict() for run in runs])
