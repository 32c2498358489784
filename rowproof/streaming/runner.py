"""Shared utilities for streaming jobs: exactly-once output and event deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from rowproof.operators.reshape import latest_per_key
from rowproof.plans.rules import OUTLIER, Rule, RuleError, row_rules, rules_of_type
from rowproof.plans.validation import validate_rules
from rowproof.sources.outputs import (
    RELEASES_PER_PACK,
    CompactedTable,
    MergeFn,
    OutputFolder,
    Release,
)

BatchWriter = Callable[[OutputFolder, Release, DataFrame], object]


@dataclass(frozen=True)
class StreamSettings:
    """``interval`` is the trigger interval, such as '1 minute'. If unset, the query stops once it has caught up.

    ``remember_days`` sets the watermark that bounds state: events are evicted, and dropped as late, once their
    ``received_at`` date is that many days behind the latest. Set it only if the source is roughly ordered by
    ``received_at``. If unset, every id stays in state and the result is independent of arrival order.

    ``salts`` mitigates skew from a heavily duplicated event or key, at the cost of a second state store. If such
    skew is impossible, set it to 1 to halve the state. It cannot be changed from or to 1 once a stream has started.
    """

    interval: str | None = None
    remember_days: int | None = None
    salts: int = 64
    releases_per_pack: int = RELEASES_PER_PACK


def get_streamable_rules(events: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Validate ``rules`` and return the row rules. Outlier rules are rejected; they need ``streaming.outliers``."""
    validate_rules(events, rules)
    if outlier_rules := rules_of_type(rules, OUTLIER):
        ids = ", ".join(rule.rule_id for rule in outlier_rules)
        raise RuleError(
            f"On a stream, only a running audit takes outlier rules: {ids}."
        )
    return row_rules(rules)


def with_expiry_day(events: DataFrame, settings: StreamSettings) -> DataFrame:
    """Add ``expiry_day``, the ``received_at`` date that ``deduplicate_per_day`` uses to key and evict its state."""
    dated_events = events.withColumn(
        "expiry_day", col("received_at").cast("date").cast("timestamp")
    )
    return (
        dated_events.withWatermark("expiry_day", f"{settings.remember_days} days")
        if settings.remember_days
        else dated_events
    )


def deduplicate_per_day(
    dated_events: DataFrame, key: Sequence[str], settings: StreamSettings
) -> DataFrame:
    """Return one row per key and ``expiry_day``.

    Spark's streaming deduplication has no map-side step, so all rows of a hot key would be shuffled to one task.
    To avoid this skew, rows are first deduplicated on a salted key, across up to ``salts`` tasks.
    """
    dedup_columns = ["expiry_day", *key]
    if settings.salts > 1:
        salted = dated_events.withColumn("_salt", spark_partition_id() % settings.salts)
        dated_events = salted.dropDuplicates([*dedup_columns, "_salt"]).drop("_salt")
    return dated_events.dropDuplicates(dedup_columns)


def distinct_events(events: DataFrame, settings: StreamSettings) -> DataFrame:
    """Deduplicate by ``event_id``. Rows with the same id are identical, so it doesn't matter which is kept."""
    return deduplicate_per_day(
        with_expiry_day(events, settings), ["event_id"], settings
    ).drop("expiry_day")


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a batch so that multiple writes read its source and run its stateful operators only once."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def start(
    stream: DataFrame,
    output_dir: str,
    write_batch: BatchWriter,
    settings: StreamSettings,
    mode: str = "append",
    replaced: Sequence[str] = (),
    compacted: Sequence[CompactedTable] = (),
) -> StreamingQuery:
    """Start a streaming query that publishes the output of ``write_batch`` as one release per micro-batch.

    On restart, Spark replays the last batch with the same id. If its release is already published, the batch goes
    to a no-op sink, which updates the state stores without duplicating output. Old releases are merged into packs;
    ``replaced`` and ``compacted`` tell that step which tables are not append-only.
    """
    output = OutputFolder(stream.sparkSession, output_dir)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if output.is_published(label):
            batch.write.format("noop").mode("append").save()
            return
        with output.publish(label) as release:
            write_batch(output, release, batch)
        output.pack(replaced, compacted, settings.releases_per_pack)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output.path}/_stream"
    )
    return writer.foreachBatch(publish_batch).trigger(**trigger).start()


def start_aggregate_sink(
    totals: DataFrame,
    output_dir: str,
    table: str,
    keys: Sequence[str],
    version_column: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, ordering each key's rows by the increasing ``version_column``."""

    def upsert_batch(
        output: OutputFolder, release: Release, updates: DataFrame
    ) -> None:
        output.upsert(
            release,
            table,
            updates,
            lambda df: latest_per_key(df, keys, [version_column]),
        )

    return start(
        totals, output_dir, upsert_batch, settings, mode="update", replaced=[table]
    )


def sum_per_key(keys: Sequence[str]) -> MergeFn:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in df.columns if name not in keys]
        )

    return merge
