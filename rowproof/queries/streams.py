"""Queries that run a streaming job over all available input and return its persisted output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.streaming import StreamingQuery

from rowproof.jobs.audit import PUBLISHED, QUARANTINE
from rowproof.plans import rules
from rowproof.queries.tables import (
    CONTACT_COLUMNS,
    CONTACT_KEY,
    FEED_SCHEMA,
    UPLOAD_SCHEMA,
    suite,
)
from rowproof.sources.outputs import OutputFolder
from rowproof.sources.scratch import new_scratch_path
from rowproof.sources.tables import read_table, stream_table
from rowproof.streaming import arrivals, monitors, outliers, records
from rowproof.streaming.runner import StreamSettings, distinct_events

WATCHED_COLUMNS = ("full_name", "email", "phone", "company", "job")
ORDER_KEY = (CONTACT_KEY, "order_date")
PRICE_RULES = tuple(
    rules.outlier(f"price_{method}", "price", method=method, cast=True)
    for method in ("iqr", "zscore")
)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "contact_feed", FEED_SCHEMA)


def _run_until_caught_up(
    spark: SparkSession, start: Callable[[str], StreamingQuery]
) -> OutputFolder:
    output_dir = new_scratch_path(spark, "stream")
    start(output_dir).awaitTermination()
    return OutputFolder(spark, output_dir)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or quarantine each feed event and return its route and violated rules."""
    output = _run_until_caught_up(
        spark,
        partial(
            records.start_quarantine,
            _read_feed_stream(spark, data_dir),
            suite(spark, data_dir),
        ),
    )
    routed_events = output.appended(PUBLISHED).unionByName(output.appended(QUARANTINE))
    return routed_events.select(
        "event_id", "source_id", CONTACT_KEY, "route", "violated_rules"
    )


def stream_audit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest event for each customer and return it with its violated rules."""
    start = partial(
        records.start_latest_records,
        _read_feed_stream(spark, data_dir),
        suite(spark, data_dir),
        CONTACT_KEY,
    )
    latest_records = records.latest_records_table(CONTACT_KEY).read(
        _run_until_caught_up(spark, start)
    )
    return latest_records.select(
        CONTACT_KEY, "event_id", "event_time", "email", "phone", "violated_rules"
    )


def stream_running_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative failure counts per source and rule since the start of the feed."""
    start = partial(
        monitors.start_running_summary,
        _read_feed_stream(spark, data_dir),
        suite(spark, data_dir),
    )
    summary = _run_until_caught_up(spark, start).current("summary")
    return summary.select(
        "source_id",
        "rule_id",
        "deliveries",
        "failure_count",
        "passed",
        "last_failure_at",
    )


def stream_window_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's verdict per hourly event-time window."""
    start = partial(
        monitors.start_window_verdicts,
        _read_feed_stream(spark, data_dir),
        suite(spark, data_dir),
    )
    return _run_until_caught_up(spark, start).current("verdicts")


def stream_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate order keys (customer ID and order date) among each day's distinct events."""
    start = partial(
        monitors.start_daily_uniqueness, _read_feed_stream(spark, data_dir), ORDER_KEY
    )
    return _run_until_caught_up(spark, start).current("uniqueness")


def stream_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a source's null ratio for a column far exceeds its baseline in the contacts table."""
    baseline = read_table(spark, data_dir, "contacts")
    start = partial(
        monitors.start_null_drift,
        _read_feed_stream(spark, data_dir),
        baseline,
        WATCHED_COLUMNS,
    )
    return _run_until_caught_up(spark, start).current("null_drift")


def stream_violation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one incident per burst of high-severity violations from a source."""
    start = partial(
        monitors.start_violation_bursts,
        _read_feed_stream(spark, data_dir),
        suite(spark, data_dir),
    )
    return _run_until_caught_up(spark, start).current("incidents")


def stream_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploaded files and flagged rows per source, deduplicating re-uploaded files."""
    uploads = stream_table(spark, data_dir, "csv_files", UPLOAD_SCHEMA)
    start = partial(
        arrivals.start_csv_arrivals,
        uploads,
        CONTACT_COLUMNS,
        CONTACT_KEY,
        suite(spark, data_dir),
    )
    return _run_until_caught_up(spark, start).current("totals")


def stream_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose price string is non-numeric or an outlier among prices so far, with the violated bounds."""
    events = distinct_events(
        _read_feed_stream(spark, data_dir).select("event_id", "received_at", "price"),
        StreamSettings(),
    )
    output = _run_until_caught_up(
        spark, partial(outliers.start_running_audit, events, PRICE_RULES)
    )
    return (
        output.appended("outliers")
        .select("event_id", "price", inline("broken_fences"))
        .drop("column_name")
    )
