"""DuckDB reference SQL for the report queries."""

from __future__ import annotations

from rowproof.queries.common_sql import (
    FIRST_SUITE,
    FIRST_SUITE_KEYS,
    ROW_RULES,
    SECOND_SUITE,
    broken,
    failure_counts,
    rule_ids_by_severity,
    joined,
    judged,
)
from rowproof.queries.tables import CONTACT_COLUMNS

_VIOLATIONS = f"""
judged AS ({judged("contacts")}),
violations AS (
    SELECT *, target_columns[1] AS target_column,
           CASE target_column {" ".join(f"WHEN '{name}' THEN {name}" for name in CONTACT_COLUMNS)} END AS target_value
    FROM (SELECT *, unnest(broken) AS rule_id FROM judged) JOIN dq_rules USING (rule_id)
)"""

REVIEW_QUEUE = f"""
WITH {_VIOLATIONS}
SELECT row_id, rule_id, source_id, severity, recommended_action, target_column, target_value FROM violations"""

TOP_OFFENDING_VALUES = f"""
WITH {_VIOLATIONS}
SELECT rule_id,
       row_number() OVER (PARTITION BY rule_id ORDER BY count(*) DESC, target_value NULLS FIRST)::INTEGER AS value_rank,
       target_value AS offending_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY rule_id) AS failure_share
FROM violations WHERE len(target_columns) = 1 GROUP BY rule_id, target_value QUALIFY value_rank <= 10"""

COMPANY_SCORECARD = f"""
WITH {_VIOLATIONS},
worst AS (
    SELECT company, rule_id FROM violations GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, rule_id) = 1
)
SELECT judged.company, count(*) AS total_rows, count(*) FILTER (WHERE len(broken) > 0) AS flagged_rows,
       count(*) FILTER (WHERE serious) AS high_rows, sum(len(broken))::BIGINT AS violations,
       (total_rows - flagged_rows) / total_rows AS clean_share, any_value(rule_id) AS worst_rule_id,
       total_rows - count(DISTINCT [customer_id]) AS repeated_ids
FROM judged LEFT JOIN worst ON worst.company IS NOT DISTINCT FROM judged.company GROUP BY 1"""

SEVERITY_ROLLUP = f"""
WITH {_VIOLATIONS}
SELECT coalesce(r.rule_category, 'all') AS rule_category, coalesce(r.severity, 'all') AS severity,
       count(DISTINCT rule_id) AS rule_count, count(row_id) AS violations, count(DISTINCT row_id) AS flagged_rows,
       flagged_rows / nullif((SELECT count(*) FROM contacts), 0) AS flagged_share
FROM {ROW_RULES} r LEFT JOIN violations USING (rule_id) GROUP BY CUBE (r.rule_category, r.severity)"""

DAILY_RULE_VERDICTS = f"""
WITH days AS (SELECT *, loaded_at::DATE AS load_day FROM contacts),
verdicts AS (
    SELECT load_day, rule_id, total_rows, failure_count, failure_count / total_rows AS violation_ratio,
           violation_ratio <= threshold AS passed
    FROM ({failure_counts("days", FIRST_SUITE, FIRST_SUITE_KEYS, "load_day")}) JOIN dq_rules USING (rule_id)
)
SELECT *, NOT passed AND lag(passed, 1, false) OVER (PARTITION BY rule_id ORDER BY load_day) AS newly_failing
FROM verdicts"""

CALIBRATE_THRESHOLDS = f"""
WITH days AS (SELECT *, loaded_at::DATE AS load_day FROM contacts),
shares AS (
    SELECT rule_id, failure_count / total_rows AS share FROM ({failure_counts("days", FIRST_SUITE, {}, "load_day")})
),
suggested AS (
    SELECT rule_id, median(share) AS usual_ratio,
           least(median(share) + 3 * (1.4826 * mad(share)), 1) AS suggested_threshold
    FROM shares GROUP BY 1
)
SELECT rule_id, threshold, usual_ratio, suggested_threshold, count(*) AS days,
       count(*) FILTER (WHERE share > threshold) AS days_failing,
       count(*) FILTER (WHERE share > suggested_threshold) AS days_failing_suggested
FROM shares JOIN suggested USING (rule_id) JOIN dq_rules USING (rule_id) GROUP BY 1, 2, 3, 4"""

RULE_OVERLAP = f"""
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b,
       count(*) FILTER (WHERE list_contains(broken, a.rule_id)) AS rows_a,
       count(*) FILTER (WHERE list_contains(broken, b.rule_id)) AS rows_b,
       count(*) FILTER (WHERE list_has_all(broken, [a.rule_id, b.rule_id])) AS rows_both,
       rows_both / nullif(rows_a + rows_b - rows_both, 0) AS overlap,
       (rows_a > 0 AND rows_both = rows_a) OR (rows_b > 0 AND rows_both = rows_b) AS redundant
FROM {ROW_RULES} a JOIN {ROW_RULES} b ON a.rule_id < b.rule_id LEFT JOIN ({judged("contacts")}) ON true GROUP BY 1, 2"""


def _max_severity(ids: str) -> str:
    when_clauses = " ".join(
        f"WHEN list_has_any({ids}, {rule_ids_by_severity(s)}) THEN '{s}'"
        for s in ("high", "medium", "low")
    )
    return f"CASE {when_clauses} ELSE 'none' END"


RULE_CHANGE_IMPACT = f"""
SELECT * FROM (
    SELECT row_id, source_id, {_max_severity("old_ids")} AS old_severity, {_max_severity("new_ids")} AS new_severity,
           {joined("old_ids")} AS old_rules, {joined("new_ids")} AS new_rules
    FROM (SELECT row_id, source_id, {broken(FIRST_SUITE)} AS old_ids, {broken(SECOND_SUITE)} AS new_ids FROM contacts)
) WHERE old_severity <> new_severity"""


def _latest_review(condition: str) -> str:
    return f"""
    SELECT * FROM review_labels WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC, review_id DESC) = 1"""


REVIEW_QUEUE_MERGE = f"""
WITH {_VIOLATIONS},
queue AS (
    SELECT row_id, string_agg(rule_id, ',' ORDER BY rule_id) AS high_rules
    FROM violations WHERE severity = 'high' GROUP BY 1
)
SELECT row_id, high_rules, (SELECT count(*) FROM review_labels r WHERE r.row_id = queue.row_id) AS review_count,
       coalesce(decision, 'open') AS status, reviewed_at AS decided_at
FROM queue LEFT JOIN ({_latest_review("decision IS NOT NULL")}) USING (row_id)"""

RULE_PRECISION = f"""
WITH decided AS (
    SELECT broken, decision = 'reject' AS rejected
    FROM ({judged("contacts")}) JOIN ({_latest_review("decision IN ('accept', 'reject')")}) USING (row_id)
)
SELECT rule_id, count(rejected) AS decided_flags, count(*) FILTER (WHERE rejected) AS rejected_flags,
       rejected_flags / nullif(decided_flags, 0) AS flag_precision,
       rejected_flags / nullif((SELECT count(*) FROM decided WHERE rejected), 0) AS flag_recall
FROM {ROW_RULES} LEFT JOIN decided ON list_contains(broken, rule_id) GROUP BY 1"""
