"""Streaming jobs that maintain data quality metrics: rule results, uniqueness, null drift and incidents.

An event has an ``event_id``, a ``source_id``, the producer's ``event_time`` and the broker's ``received_at``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rowproof.functions.names import column, sql_string
from rowproof.functions.numbers import safe_divide
from rowproof.operators.audit import (
    aggregate_rule_metrics,
    count_row_rule_failures,
    violates_any,
    with_violation_columns,
    filter_rules_by_severity,
)
from rowproof.operators.reshape import latest_per_key, union_all
from rowproof.plans.rules import DEFAULT_THRESHOLD, Rule
from rowproof.sources.outputs import OutputFolder, Release
from rowproof.streaming.runner import (
    StreamSettings,
    cached,
    distinct_events,
    deduplicate_per_day,
    start,
    start_aggregate_sink,
    get_streamable_rules,
    sum_per_key,
    with_expiry_day,
)

_DRIFT_FACTOR = 2
_MIN_DRIFT_RATIO = 0.05


def _received_day() -> Column:
    return col("received_at").cast("date").alias("received_day")


def _rule_threshold(rules: Sequence[Rule]) -> Column:
    """Look up the threshold for each row's ``rule_id``."""
    map_entries = ", ".join(
        f"{sql_string(rule.rule_id)}, double({rule.threshold!r})" for rule in rules
    )
    return expr(f"map({map_entries})[rule_id]")


def start_running_summary(
    events: DataFrame,
    rules: Sequence[Rule],
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Maintain the ``summary`` table of failure counts per source and row rule, including redelivered events."""
    rules = get_streamable_rules(events, rules)
    totals = aggregate_rule_metrics(
        with_violation_columns(events, rules),
        rules,
        by=["source_id"],
        totals={"deliveries": "count(*)"},
        failure_count="count_if({violated})",
        last_failure_at="max(IF({violated}, received_at, NULL))",
    )
    totals = totals.withColumn(
        "passed", safe_divide("failure_count", "deliveries") <= _rule_threshold(rules)
    )
    return start_aggregate_sink(
        totals, output_dir, "summary", ["source_id", "rule_id"], "deliveries", settings
    )


def start_window_verdicts(
    events: DataFrame,
    rules: Sequence[Rule],
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
    window: str = "1 hour",
    max_delay: dt.timedelta = dt.timedelta(hours=24),
) -> StreamingQuery:
    """Maintain the ``verdicts`` table, checking each row rule against its threshold per event-time window.

    Events with a null event time, or received more than ``max_delay`` after it, are appended to ``set_aside``.
    Lateness is computed from each event's own timestamps; a watermark would make it depend on processing order.
    """
    rules = get_streamable_rules(events, rules)
    keys = ["window_start", "rule_id"]
    is_on_time = coalesce(
        col("received_at") - lit(max_delay) <= col("event_time"), lit(False)
    )

    def write_batch(output: OutputFolder, release: Release, batch: DataFrame) -> None:
        with cached(batch):
            release.write("set_aside", batch.where(~is_on_time))
            audited = with_violation_columns(batch.where(is_on_time), rules)
            windowed = audited.withColumn(
                "window_start", F.window("event_time", window)["start"]
            )
            totals = count_row_rule_failures(
                windowed, rules, ["window_start"]
            ).withColumnRenamed("total_rows", "total_events")
            if output.releases:
                totals = sum_per_key(keys)(
                    totals.unionByName(
                        output.current("verdicts").select(*totals.columns)
                    )
                )
            violation_ratio = safe_divide("failure_count", "total_events")
            metrics = totals.select(
                *keys,
                "total_events",
                "failure_count",
                violation_ratio.alias("violation_ratio"),
            )
            release.write(
                "verdicts",
                metrics.withColumn("passed", violation_ratio <= _rule_threshold(rules)),
            )

    return start(
        distinct_events(events, settings),
        output_dir,
        write_batch,
        settings,
        replaced=["verdicts"],
    )


def start_daily_uniqueness(
    events: DataFrame,
    key: Sequence[str],
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Maintain the ``uniqueness`` table, counting deliveries, distinct events and distinct keys per received day.

    Only distinct events with a duplicate key count as failures; redeliveries do not.
    """
    dated_events = with_expiry_day(events, settings)
    streams_by_metric = {
        "deliveries": dated_events,
        "distinct_events": deduplicate_per_day(dated_events, ["event_id"], settings),
        "distinct_keys": deduplicate_per_day(dated_events, key, settings),
    }
    tagged = union_all(
        df.select(_received_day(), lit(name).alias("kind"))
        for name, df in streams_by_metric.items()
    )
    daily = tagged.groupBy("received_day").agg(
        *[count_if(col("kind") == name).alias(name) for name in streams_by_metric]
    )
    daily = daily.withColumn(
        "failure_count", col("distinct_events") - col("distinct_keys")
    )
    daily = daily.withColumn(
        "passed", safe_divide("failure_count", "distinct_events") <= threshold
    )
    return start_aggregate_sink(
        daily, output_dir, "uniqueness", ["received_day"], "deliveries", settings
    )


def _null_ratios(
    df: DataFrame, by: Sequence[Column | str], columns: Sequence[str], ratio_name: str
) -> DataFrame:
    ratio_structs = [
        struct(
            lit(name).alias("column_name"),
            (count_if(column(name).isNull()) / count("*")).alias(ratio_name),
        )
        for name in columns
    ]
    totals = df.groupBy(*by).agg(
        count("*").alias("total_events"), array(*ratio_structs).alias("columns")
    )
    return totals.select(*totals.columns[:-1], inline("columns"))


def start_null_drift(
    events: DataFrame,
    history: DataFrame,
    columns: Sequence[str],
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Maintain the ``null_drift`` table of current and baseline null ratios per source, received day and column.

    A column is flagged as ``drifted`` if its null ratio exceeds both 5% and twice the source's baseline. The
    baseline is computed from ``history`` on the first start only, and stored in ``<output_dir>/baseline``.
    """
    baseline_output = OutputFolder(events.sparkSession, f"{output_dir}/baseline")
    if not baseline_output.releases:
        with baseline_output.publish() as release:
            profile = _null_ratios(
                history, ["source_id"], columns, "baseline_null_ratio"
            )
            release.write("baseline", profile.drop("total_events"))
    baseline = baseline_output.current("baseline")

    keys = ["source_id", "received_day", "column_name"]
    null_ratio = col("null_ratio")
    baseline_ratio = col("baseline_null_ratio")
    drifted = when(
        baseline_ratio.isNotNull(),
        (null_ratio > _DRIFT_FACTOR * baseline_ratio) & (null_ratio > _MIN_DRIFT_RATIO),
    )

    def write_batch(output: OutputFolder, release: Release, updates: DataFrame) -> None:
        with_baseline = updates.join(baseline, ["source_id", "column_name"], "left")
        metrics = with_baseline.select(
            *keys, "total_events", null_ratio, baseline_ratio, drifted.alias("drifted")
        )
        output.upsert(
            release,
            "null_drift",
            metrics,
            lambda df: latest_per_key(df, keys, ["total_events"]),
        )

    daily = _null_ratios(
        distinct_events(events, settings),
        ["source_id", _received_day()],
        columns,
        "null_ratio",
    )
    return start(
        daily, output_dir, write_batch, settings, mode="update", replaced=["null_drift"]
    )


def _merge_bursts(bursts: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Merge each source's violation bursts that overlap or are at most ``gap`` apart."""
    source_window = Window.partitionBy("source_id").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = coalesce(col("first_at") - lit(gap) <= max_previous_end, lit(False))
    sessionized = bursts.withColumn("starts", (~within_gap).cast("int")).withColumn(
        "run", F.sum("starts").over(source_window)
    )
    merged = sessionized.groupBy("source_id", "run").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("bad_events").alias("bad_events"),
    )
    return merged.drop("run")


def start_violation_bursts(
    events: DataFrame,
    rules: Sequence[Rule],
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
    gap: dt.timedelta = dt.timedelta(minutes=10),
    min_events: int = 3,
) -> StreamingQuery:
    """Maintain the ``incidents`` table of high-severity violation bursts, sessionized per source by ``gap``.

    Invalid events are pre-aggregated into tumbling windows of length ``gap``, which cannot span two bursts. This
    bounds the rows per source and day that one task processes, regardless of event volume. Bursts with fewer than
    ``min_events`` events are retained in ``runs``, because a later event may extend or merge them.
    """
    high_severity_rules = filter_rules_by_severity(
        get_streamable_rules(events, rules), "high"
    )
    invalid_events = with_violation_columns(events, high_severity_rules).where(
        violates_any(high_severity_rules)
    )
    tumbling_window = F.window(
        "received_at", f"{gap // dt.timedelta(microseconds=1)} microseconds"
    )

    def write_batch(output: OutputFolder, release: Release, batch: DataFrame) -> None:
        window_counts = batch.groupBy("source_id", tumbling_window).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("bad_events"),
        )
        stored_bursts = [output.current("runs")] if output.has("runs") else []
        bursts = release.write(
            "runs",
            _merge_bursts(
                union_all([window_counts.drop("window"), *stored_bursts]), gap
            ),
        )
        release.write("incidents", bursts.where(col("bad_events") >= min_events))

    deduplicated = distinct_events(
        invalid_events.select("event_id", "source_id", "received_at"), settings
    )
    return start(
        deduplicated, output_dir, write_batch, settings, replaced=["runs", "incidents"]
    )
