"""Jobs that audit a table against supplied rules and route its rows based on the results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rowproof.functions.names import column
from rowproof.operators.audit import (
    Audit,
    prepare_rules,
    route,
    summarize,
    violated_rules,
    with_violation_columns,
)
from rowproof.operators.checks import convert_types
from rowproof.operators.spreads import SpreadsByMeasure
from rowproof.plans.metadata import DatasetDescription
from rowproof.plans.rules import Rule
from rowproof.plans.validation import validate_rules
from rowproof.sources.outputs import OutputFolder, Release

PUBLISHED = "published"
QUARANTINE = "quarantine"


def write_audit(
    release: Release,
    df: DataFrame,
    rules: Sequence[Rule],
    spreads: SpreadsByMeasure | None = None,
) -> Audit:
    """Write ``audit`` and ``summary``. The summary aggregates the stored flags, so no rule is evaluated twice."""
    audit_df = release.write("audit", with_violation_columns(df, rules, spreads))
    return Audit(audit_df, release.write("summary", summarize(audit_df, rules)))


def run_audit(
    df: DataFrame,
    metadata: DatasetDescription | None,
    rules: Sequence[Rule],
    output_dir: str,
) -> Audit:
    """Run the main audit job and publish ``audit``, ``summary`` and ``rules.json``. A rerun replaces all three."""
    rules = prepare_rules(df, metadata, rules)
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        release.write_json("rules", [rule.to_record() for rule in rules])
        return write_audit(release, df, rules)


def run_violation_columns(
    df: DataFrame, rules: Sequence[Rule], output_dir: str
) -> DataFrame:
    """Publish only the ``audit`` table."""
    validate_rules(df, rules)
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        return release.write("audit", with_violation_columns(df, rules))


def write_routed(
    release: Release, df: DataFrame, rules: Sequence[Rule]
) -> list[DataFrame]:
    """Write each row, with its ``route`` and ``violated_rules``, to ``published`` or to ``quarantine``."""
    routed_df = with_violation_columns(df, rules).select(
        *map(column, df.columns),
        route(rules).alias("route"),
        violated_rules(rules).alias("violated_rules"),
    )
    destination = when(col("route") == "quarantine", QUARANTINE).otherwise(PUBLISHED)
    return release.split(routed_df, destination, [PUBLISHED, QUARANTINE])


def run_quarantine(
    df: DataFrame, rules: Sequence[Rule], output_dir: str
) -> list[DataFrame]:
    """Quarantine rows that violate a high-severity rule and publish the rest, in a single pass."""
    validate_rules(df, rules)
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        return write_routed(release, df, rules)


def run_typed_load(
    df: DataFrame, numbers: Mapping[str, str], dates: Mapping[str, str], output_dir: str
) -> list[DataFrame]:
    """Publish fully converted rows as ``typed``, and the rest with their raw strings as ``quarantine``."""
    converted_df = convert_types(df, numbers, dates)
    is_valid = col("failed_columns") == ""
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        typed_df = converted_df.where(is_valid).drop(*numbers, *dates, "failed_columns")
        return release.write_all(
            typed=typed_df, quarantine=converted_df.where(~is_valid)
        )
