"""Streaming outlier detection, with bounds computed from all rows seen so far."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowproof.jobs.running_audit import (
    SUMMARIES,
    audit_delivery,
    validate_running_rules,
)
from rowproof.plans.rules import Rule
from rowproof.sources.outputs import OutputFolder, Release
from rowproof.streaming.runner import StreamSettings, cached, start


def start_running_audit(
    rows: DataFrame,
    rules: Sequence[Rule],
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Run ``jobs.running_audit`` on each micro-batch, counting it exactly once even across restarts.

    Unlike in the other streaming jobs, a row's result depends on the data received up to and including its batch.
    Deduplicate with ``runner.distinct_events`` first if the source can redeliver rows.
    """
    validate_running_rules(rows, rules)

    def write_batch(output: OutputFolder, release: Release, batch: DataFrame) -> None:
        with cached(batch):
            audit_delivery(output, release, batch, rules)

    return start(rows, output_dir, write_batch, settings, replaced=[SUMMARIES])
