"""Output folders that publish all of a run's outputs atomically.

Each run, delivery or micro-batch writes its tables to its own directory, a *release*, and then writes a commit
marker. Readers see only committed releases. A rerun therefore replaces all outputs together, a failed run
leaves the previous outputs readable, and no run deletes another run's data::

    <output>/000001-run-5f3a9c1e/table=audit/part-...parquet
    <output>/000001-run-5f3a9c1e/table=summary/part-...parquet
    <output>/_published/000001-run-5f3a9c1e

To limit the number of releases, streams compact them into *packs*: releases that supersede a range of earlier ones.

Only one job may write to an output folder at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowproof.concurrency import run_concurrently
from rowproof.sources.filesystem import FileSystem
from rowproof.sources.tables import create_local_df

COMPACT_EVERY = 20
RELEASES_PER_PACK = 16
_PACK_LABEL = re.compile(r"pack\+(\d+)")

# Reduces existing and new rows to one row per key.
MergeFn = Callable[[DataFrame], DataFrame]


class Release:
    """The tables and JSON documents written by one run, delivery or micro-batch."""

    def __init__(self, spark: SparkSession, files: FileSystem, path: str):
        self.spark = spark
        self.path = path
        number, label_and_suffix = path.rsplit("/", 1)[1].split("-", 1)
        self.number = int(number)
        self.label = label_and_suffix.rsplit("-", 1)[0]
        self.first = (
            int(pack_match[1])
            if (pack_match := _PACK_LABEL.fullmatch(self.label))
            else self.number
        )
        self._files = files
        self._schemas: dict[str, StructType] = {}

    def location(self, table: str) -> str:
        return f"{self.path}/table={table}"

    def tables(self) -> list[str]:
        return [
            name.removeprefix("table=")
            for name in self._files.children(self.path)
            if name.startswith("table=")
        ]

    def has(self, table: str) -> bool:
        return table in self._schemas or self._files.exists(self.location(table))

    def read(self, table: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schemas[table])
            if table in self._schemas
            else self.spark.read
        )
        return reader.parquet(self.location(table))

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        df.write.parquet(self.location(table), partitionBy=list(partition_by) or None)
        self._schemas[table] = df.schema
        return self.read(table)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and read them back."""
        return run_concurrently(
            self.spark,
            *[partial(self.write, table, df) for table, df in tables.items()],
        )

    def split(
        self, df: DataFrame, destination: Column, tables: Sequence[str]
    ) -> list[DataFrame]:
        """Route each row to the table named by ``destination``, writing all tables in a single pass."""
        if "table" in map(str.lower, df.columns):
            raise ValueError(
                "Rows with a column named 'table' cannot be split; rename that column."
            )
        df.withColumn("table", destination).write.mode("append").partitionBy(
            "table"
        ).parquet(self.path)
        for table in tables:
            if not self.has(table):
                self.write(table, create_local_df(self.spark, [], df.schema))
            self._schemas[table] = df.schema
        return [self.read(table) for table in tables]

    def write_json(self, name: str, document: Any) -> None:
        self._files.create(
            f"{self.path}/{name}.json",
            json.dumps(document, indent=2, ensure_ascii=False) + "\n",
        )

    def read_json(self, name: str) -> Any:
        return self._files.read_json(f"{self.path}/{name}.json")


class OutputFolder:
    """A snapshot of the releases under a path at construction time, plus those published by this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)
        published = map(self._release, self._files.children(f"{self.path}/_published"))
        self.releases: list[Release] = []
        for release in sorted(
            published, key=lambda release: (release.first, -release.number)
        ):
            if not self.releases or release.first > self.releases[-1].number:
                self.releases.append(release)
        self._made: set[Release] = set()
        self._superseded: list[Release] = []

    def _release(self, name: str) -> Release:
        return Release(self.spark, self._files, f"{self.path}/{name}")

    def is_published(self, label: str) -> bool:
        """Check whether a release with this label is already committed, so its work must not be repeated."""
        return any(release.label == label for release in self.releases)

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[Release]:
        """Yield a new release and commit it if the block exits without an error."""
        if not label or set(label) & set("/:=*?[]{}\\") or _PACK_LABEL.fullmatch(label):
            raise ValueError(f"The label {label!r} cannot be part of a folder name.")
        with self._publishing(
            self.releases[-1].number + 1 if self.releases else 1, label
        ) as release:
            yield release
        self.releases.append(release)

    @contextmanager
    def _publishing(self, number: int, label: str) -> Iterator[Release]:
        name = f"{number:06d}-{label}-{uuid.uuid4().hex[:8]}"
        release = self._release(name)
        yield release
        self._files.create(f"{self.path}/_published/{name}")
        self._made.add(release)

    def pack(
        self,
        replaced: Sequence[str] = (),
        compacted: Sequence[CompactedTable] = (),
        size: int = RELEASES_PER_PACK,
    ) -> None:
        """Run tiered compaction: merge ``size`` releases into a pack, ``size`` packs into a larger one, and so on.

        After n releases, about ``size * log(n)`` remain to list and read, and each row is rewritten ``log(n)`` times.
        A pack keeps the latest version of ``replaced`` tables, merges ``compacted`` tables and keeps every row of the
        rest. The latest release is never packed, because a restarted stream uses its label to detect completed work.
        Superseded releases published by this instance are deleted at the next compaction, which gives their readers
        time to finish.
        """
        cleaned_up = False
        while (
            len(inputs := self.releases[-size - 1 : -1]) == size
            and len({r.number - r.first for r in inputs}) == 1
        ):
            if not cleaned_up:
                self._delete_superseded()
            cleaned_up = True
            with self._publishing(inputs[-1].number, f"pack+{inputs[0].first}") as pack:
                _write_pack(pack, inputs, replaced, compacted)
            self.releases[-size - 1 : -1] = [pack]
            self._superseded += inputs

    def _delete_superseded(self) -> None:
        for release in self._made.intersection(self._superseded):
            self._files.delete(
                f"{self.path}/_published/{release.path.rsplit('/', 1)[1]}"
            )
            self._files.delete(release.path)
        self._made, self._superseded = self._made.difference(self._superseded), []

    def has(self, table: str) -> bool:
        return any(release.has(table) for release in reversed(self.releases))

    def latest(self, table: str | None = None) -> Release:
        """Return the latest release, or the latest one containing ``table`` if given."""
        for release in reversed(self.releases):
            if table is None or release.has(table):
                return release
        raise FileNotFoundError(f"{self.path} has no published {table or 'release'}.")

    def current(self, table: str) -> DataFrame:
        """Read the latest version of a table that each release replaces."""
        return self.latest(table).read(table)

    def appended(self, table: str) -> DataFrame:
        """Read an append-only table across all releases."""
        locations = [
            release.location(table) for release in self.releases if release.has(table)
        ]
        return self.spark.read.schema(self.current(table).schema).parquet(*locations)

    def upsert(
        self, release: Release, table: str, changes: DataFrame, merge: MergeFn
    ) -> DataFrame:
        """Merge the changes with any existing rows and write the result as the table's next version."""
        if self.has(table):
            changes = merge(changes.unionByName(self.current(table))).select(
                *changes.columns
            )
        return release.write(table, changes)


def _write_pack(
    pack: Release,
    inputs: Sequence[Release],
    replaced: Sequence[str],
    compacted: Sequence[CompactedTable],
) -> None:
    releases_by_table: dict[str, list[Release]] = {}
    for release in inputs:
        for table in release.tables():
            releases_by_table.setdefault(table, []).append(release)
    for table in compacted:
        releases_by_table.pop(table.changes, None)
        pack.write(
            table.name if releases_by_table.pop(table.name, None) else table.changes,
            table.merged_over(inputs),
        )
    for table, releases in releases_by_table.items():
        locations = [
            release.location(table)
            for release in (releases[-1:] if table in replaced else releases)
        ]
        pack.write(
            table,
            pack.spark.read.schema(releases[-1].read(table).schema).parquet(*locations),
        )


@dataclass(frozen=True)
class CompactedTable:
    """A merge-on-read table, for data too large to rewrite on every micro-batch or delivery.

    Each release stores its changes, and a full snapshot is also written once per ``every`` releases. A read
    therefore merges at most that many parts, however long the stream has run.
    """

    name: str
    merge: MergeFn
    every: int = COMPACT_EVERY

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"

    def _parts(self, releases: Sequence[Release]) -> list[DataFrame]:
        deltas = []
        for release in reversed(releases):
            if release.has(self.name):
                return [*deltas, release.read(self.name)]
            deltas.append(release.read(self.changes))
        return deltas

    def _merged(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        return self.merge(reduce(lambda left, right: left.unionByName(right), dfs))

    def merged_over(self, releases: Sequence[Release]) -> DataFrame:
        return self._merged(self._parts(releases))

    def read(self, output: OutputFolder) -> DataFrame:
        return self._merged(self._parts(output.releases) or [output.current(self.name)])

    def add(
        self, output: OutputFolder, release: Release, changes: DataFrame
    ) -> DataFrame:
        """Write the changes, plus a snapshot if due, and return the stored changes. The input must be pre-merged."""
        stored_changes = release.write(self.changes, changes)
        if release.number % self.every == 0:
            release.write(
                self.name, self._merged([stored_changes, *self._parts(output.releases)])
            )
        return stored_changes
