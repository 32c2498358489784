"""Jobs that audit a table with automatically derived rules, either end to end or one stage at a time."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowproof.functions.names import column
from rowproof.jobs.audit import write_audit
from rowproof.operators.audit import (
    Audit,
    count_row_rule_failures,
    with_violation_columns,
)
from rowproof.operators.trials import require_runnable
from rowproof.operators.value_patterns import (
    InductionConfig,
    LearnedPattern,
    learn_patterns,
    build_pattern_rules,
)
from rowproof.plans.derivation import (
    derive_rules,
    describe_dataset,
    generate_rules,
    compute_table_stats,
)
from rowproof.plans.metadata import DatasetDescription
from rowproof.plans.rules import Rule, RuleError, row_rules
from rowproof.sources.csv_files import read_csv
from rowproof.sources.outputs import OutputFolder, Release
from rowproof.sources.scratch import stage


class MetadataResult(NamedTuple):
    profile: DataFrame
    metadata: DatasetDescription


def _write_metadata(
    release: Release, df: DataFrame, dataset_name: str
) -> MetadataResult:
    stats = compute_table_stats(df)
    profile = release.write("profile", stats.profile.coalesce(1))
    metadata = describe_dataset(df, dataset_name, stats)
    release.write_json("metadata", metadata.to_document())
    return MetadataResult(profile, metadata)


def _write_rules(release: Release, df: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Write the rules, then read them back and dry-run them on a few rows."""
    release.write_json("rules", [rule.to_record() for rule in rules])
    reloaded_rules = [Rule.from_record(record) for record in release.read_json("rules")]
    if reloaded_rules:
        require_runnable(df, reloaded_rules)
    return reloaded_rules


def run_generate_metadata(
    df: DataFrame, dataset_name: str, output_dir: str
) -> MetadataResult:
    """First stage: publish the table's ``profile`` and its validated ``metadata.json``."""
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        return _write_metadata(release, df, dataset_name)


def run_generate_rules(
    df: DataFrame, metadata: DatasetDescription | None, output_dir: str
) -> list[Rule]:
    """Second stage: publish ``rules.json`` and ``fit``, the row-rule failure counts over the full table."""
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        rules = _write_rules(release, df, generate_rules(df, metadata))
        if row_rules(rules):
            release.write(
                "fit", count_row_rule_failures(with_violation_columns(df, rules), rules)
            )
        return rules


def run_learn_patterns(
    df: DataFrame,
    columns: Sequence[str],
    output_dir: str,
    induction: InductionConfig = InductionConfig(),
) -> dict[str, LearnedPattern]:
    """Infer a pattern for each string column and publish the patterns as regex rules in ``rules.json``."""
    patterns = learn_patterns(df, columns, induction)
    with OutputFolder(df.sparkSession, output_dir).publish() as release:
        _write_rules(release, df, build_pattern_rules(patterns))
    return patterns


def run_auto_audit(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    dataset_name: str | None = None,
    columns: Sequence[str] | None = None,
) -> Audit:
    """Profile a table or a CSV with a header, generate metadata, derive and dry-run rules, then audit every row.

    Publishes ``profile``, ``metadata.json``, ``rules.json``, ``audit`` and ``summary`` together. Rules are
    derived for ``columns`` (all columns by default); the audit table keeps every column either way. A CSV is
    parsed once and staged in a columnar format for the later passes.
    """
    if isinstance(source, str):
        csv_df, file_name = read_csv(spark, source)
        source = stage(csv_df, "csv")
        dataset_name = dataset_name or file_name
    if not dataset_name:
        raise ValueError("A table needs a dataset_name.")
    selected_df = source.select(*map(column, columns or source.columns))
    with OutputFolder(spark, output_dir).publish() as release:
        metadata = _write_metadata(release, selected_df, dataset_name).metadata
        derived = derive_rules(selected_df, metadata, outliers=True)
        rules = _write_rules(release, source, derived.rules)
        if not rules:
            raise RuleError(f"No rule could be derived for {dataset_name}.")
        return write_audit(release, source, rules, derived.spreads)
