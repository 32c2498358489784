"""Audit a table with the first draft rule list that passes a dry run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from rowproof.jobs.audit import write_audit
from rowproof.operators.audit import violates_any
from rowproof.operators.trials import find_dry_run_errors, fetch_sample_rows
from rowproof.plans.rules import MAX_RULES, Rule, with_distinct_flags
from rowproof.plans.validation import extract_condition_error
from rowproof.sources.outputs import OutputFolder
from rowproof.sources.tables import collect_at_most, create_local_df

MAX_ATTEMPTS = 5

_LOG = logging.getLogger(__name__)
_ATTEMPT_SCHEMA = (
    "dataset_name string, attempt int, rule_count bigint, outcome string, total_rows bigint, flagged_rows bigint, "
    "error_text string"
)


@dataclass
class _Attempt:
    dataset_name: str
    attempt: int
    rule_count: int
    outcome: str
    total_rows: int | None = None
    flagged_rows: int | None = None
    error_text: str | None = None


class RetryReport(NamedTuple):
    """The attempt log (one row per attempt), and the failure reason if no audit was published."""

    attempts: DataFrame
    failure: str | None


def load_attempts(
    drafts_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> list[list[Rule]]:
    """Load the draft rule lists for attempts 1 to ``max_attempts``. A missing attempt gives an empty list."""
    rows = collect_at_most(
        drafts_df.where(col("attempt").between(1, max_attempts)),
        MAX_RULES,
        "draft rules",
    )
    return [
        [
            Rule.from_record(row.asDict())
            for row in rows
            if row["attempt"] == attempt_num
        ]
        for attempt_num in range(1, max_attempts + 1)
    ]


def _audit_whole_table(
    df: DataFrame, rules: Sequence[Rule], output_dir: str, attempt: _Attempt
) -> None:
    """Audit the full table and record the row counts or the rule error on ``attempt``.

    A rule that passed the dry run may still raise on a row outside the sample, in which case nothing is published.
    """
    try:
        with OutputFolder(df.sparkSession, output_dir).publish() as release:
            audit = write_audit(release, df, rules)
    except Exception as error:
        attempt.error_text = extract_condition_error(error)
        if attempt.error_text is None:
            raise
    else:
        counts_df = audit.rows.agg(count("*"), count_if(violates_any(rules)))
        attempt.total_rows, attempt.flagged_rows = counts_df.first()


def run_audit_with_retries(
    df: DataFrame,
    dataset_name: str,
    drafts: Sequence[Sequence[Rule]],
    output_dir: str,
    order_by: Sequence[str] = (),
) -> RetryReport:
    """Dry-run the draft rule lists in order on a 20-row sample, and audit the table with the first that succeeds.

    Every attempt and its errors are logged to ``<output_dir>/attempts``. The audit table and summary are written
    to ``<output_dir>/result``, which is left unchanged if all drafts fail.
    """
    if not drafts:
        raise ValueError("There must be at least one draft.")
    sample = fetch_sample_rows(df, order_by=order_by)
    attempts: list[_Attempt] = []
    for attempt_num, rules in enumerate(map(with_distinct_flags, drafts), start=1):
        if errors := find_dry_run_errors(sample, rules):
            outcome = "retry" if attempt_num < len(drafts) else "exhausted"
            attempts.append(
                _Attempt(
                    dataset_name,
                    attempt_num,
                    len(rules),
                    outcome,
                    error_text="\n".join(errors),
                )
            )
            continue
        attempts.append(_Attempt(dataset_name, attempt_num, len(rules), "success"))
        _audit_whole_table(df, rules, f"{output_dir}/result", attempts[-1])
        break

    failure = attempts[-1].error_text
    if failure:
        _LOG.error(
            "%s was not audited after %d attempt(s). Last error: %s",
            dataset_name,
            len(attempts),
            failure,
        )
    with OutputFolder(df.sparkSession, f"{output_dir}/attempts").publish() as release:
        attempts_df = create_local_df(
            df.sparkSession, map(astuple, attempts), _ATTEMPT_SCHEMA
        )
        return RetryReport(release.write("attempts", attempts_df.coalesce(1)), failure)
