"""DuckDB reference SQL for each stream's expected output, as a batch query over its full input table."""

from __future__ import annotations

from rowproof.queries import streams
from rowproof.queries.common_sql import (
    PARSED_CSV,
    ROUTE,
    ROW_RULES,
    cells,
    joined,
    judged,
)

_EVENTS = "(SELECT DISTINCT * FROM contact_feed)"
_FAILURES = "count(*) FILTER (WHERE list_contains(broken, rule_id))"

STREAM_QUARANTINE = f"""
SELECT event_id, source_id, customer_id, {ROUTE} AS route, {joined("broken")} AS violated_rules
FROM ({judged(_EVENTS)})"""

STREAM_AUDIT_UPSERT = f"""
SELECT customer_id, event_id, event_time, email, phone, {joined("broken")} AS violated_rules
FROM ({judged("contact_feed")}) WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1"""

STREAM_RUNNING_SUMMARY = f"""
SELECT source_id, rule_id, count(*) AS deliveries, {_FAILURES} AS failure_count,
       failure_count / deliveries <= threshold AS passed,
       max(received_at) FILTER (WHERE list_contains(broken, rule_id)) AS last_failure_at
FROM ({judged("contact_feed")}), {ROW_RULES} GROUP BY source_id, rule_id, threshold"""

STREAM_WINDOW_VERDICTS = f"""
SELECT date_trunc('hour', event_time) AS window_start, rule_id, count(*) AS total_events, {_FAILURES} AS failure_count,
       failure_count / total_events AS violation_ratio, violation_ratio <= threshold AS passed
FROM ({judged(_EVENTS)}), {ROW_RULES} WHERE received_at <= event_time + INTERVAL 24 HOUR
GROUP BY window_start, rule_id, threshold"""

STREAM_UNIQUENESS = """
SELECT received_at::DATE AS received_day, count(*) AS deliveries, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT [customer_id, order_date]) AS distinct_keys, distinct_events - distinct_keys AS failure_count,
       failure_count / distinct_events <= 0.05 AS passed
FROM contact_feed GROUP BY 1"""

STREAM_NULL_DRIFT = f"""
WITH daily AS (
    SELECT source_id, received_day, column_name, count(*) AS total_events,
           (count(*) - count(value)) / count(*) AS null_ratio
    FROM ({cells(_EVENTS, streams.WATCHED_COLUMNS, keep="source_id, received_at::DATE AS received_day")})
    GROUP BY 1, 2, 3
),
history AS (
    SELECT source_id, column_name, (count(*) - count(value)) / count(*) AS baseline_null_ratio
    FROM ({cells("contacts", streams.WATCHED_COLUMNS, keep="source_id")}) GROUP BY 1, 2
)
SELECT daily.*, baseline_null_ratio,
       CASE WHEN baseline_null_ratio IS NOT NULL
            THEN null_ratio > 2 * baseline_null_ratio AND null_ratio > 0.05 END AS drifted
FROM daily LEFT JOIN history USING (source_id, column_name)"""

STREAM_VIOLATION_BURSTS = f"""
WITH bad AS (
    SELECT source_id, event_id, received_at,
           coalesce(received_at > lag(received_at) OVER (PARTITION BY source_id ORDER BY received_at, event_id)
                    + INTERVAL 10 MINUTE, true) AS starts
    FROM ({judged(_EVENTS)}) WHERE serious
)
SELECT source_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS bad_events
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY source_id ORDER BY received_at, event_id) AS burst FROM bad)
GROUP BY source_id, burst HAVING count(*) >= 3"""

STREAM_CSV_ARRIVALS = f"""
WITH {PARSED_CSV},
marked AS (
    SELECT source_id, file_id, list_contains(names, 'customer_id') AS accepted,
           row_number() OVER (PARTITION BY source_id, file_path, body ORDER BY file_id) = 1 AS is_first
    FROM files
),
counted AS (
    SELECT file_id, count(*) AS total, count(*) FILTER (WHERE len(broken) > 0) AS flagged
    FROM ({judged("records")}) GROUP BY 1
)
SELECT source_id, count(*) AS uploads, count(*) FILTER (WHERE is_first AND accepted) AS accepted_files,
       count(*) FILTER (WHERE is_first AND NOT accepted) AS rejected_files,
       coalesce(sum(total) FILTER (WHERE is_first), 0)::BIGINT AS total_rows,
       coalesce(sum(flagged) FILTER (WHERE is_first), 0)::BIGINT AS flagged_rows
FROM marked LEFT JOIN counted USING (file_id) GROUP BY 1"""
