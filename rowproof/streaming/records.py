"""Record-level streaming jobs: quarantine routing and upserts of the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowproof.functions.names import column
from rowproof.jobs.audit import write_routed
from rowproof.operators.audit import violated_rules, with_violation_columns
from rowproof.operators.reshape import latest_per_key
from rowproof.plans.rules import Rule
from rowproof.sources.outputs import (
    COMPACT_EVERY,
    CompactedTable,
    OutputFolder,
    Release,
)
from rowproof.streaming.runner import (
    StreamSettings,
    cached,
    distinct_events,
    start,
    get_streamable_rules,
)

EVENT_ORDER = ("event_time", "event_id")


def start_quarantine(
    events: DataFrame,
    rules: Sequence[Rule],
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Append each event exactly once to ``published``, or to ``quarantine`` if it violates a high-severity rule."""
    rules = get_streamable_rules(events, rules)

    def write_batch(_: OutputFolder, release: Release, batch: DataFrame) -> None:
        write_routed(release, batch, rules)

    return start(distinct_events(events, settings), output_dir, write_batch, settings)


def latest_records_table(
    key: str, compact_every: int = COMPACT_EVERY
) -> CompactedTable:
    """Return the table maintained by ``start_latest_records``. Call its ``read`` method for the current snapshot."""
    return CompactedTable(
        "latest", lambda df: latest_per_key(df, [key], EVENT_ORDER), compact_every
    )


def start_latest_records(
    events: DataFrame,
    rules: Sequence[Rule],
    key: str,
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert the latest event per non-null key, with its ``violated_rules``, into ``latest_records_table``.

    The upsert is idempotent and order-independent, so keyed events need no state beyond the table itself.
    Events with a null key are deduplicated and appended to ``set_aside``.
    """
    rules = get_streamable_rules(events, rules)
    table = latest_records_table(key, compact_every)
    has_key = column(key).isNotNull()

    def write_batch(output: OutputFolder, release: Release, batch: DataFrame) -> None:
        with cached(batch):
            release.write("set_aside", batch.where(~has_key))
            latest_events = with_violation_columns(
                table.merge(batch.where(has_key)), rules
            )
            updates = latest_events.select(
                *map(column, batch.columns),
                violated_rules(rules).alias("violated_rules"),
            )
            table.add(output, release, updates)

    null_key_events = distinct_events(events.where(~has_key), settings)
    return start(
        events.where(has_key).unionByName(null_key_events),
        output_dir,
        write_batch,
        settings,
        compacted=[table],
    )
