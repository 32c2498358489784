"""Command-line interface. Run ``python -m rowproof --help`` for usage."""

from __future__ import annotations

import argparse
import runpy
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col

from rowproof.jobs import (
    audit,
    auto_audit,
    csv_folders,
    exports,
    retries,
    rule_import,
    running_audit,
)
from rowproof.jobs.cumulative_audit import run_cumulative_audit
from rowproof.jobs.incremental import Delivery
from rowproof.operators.reshape import text_columns
from rowproof.operators.rows import SAMPLE_ROWS
from rowproof.operators.trials import dry_run_rules
from rowproof.plans.metadata import DatasetDescription, MetadataError
from rowproof.plans.rules import Rule, RuleError, rules_to_df
from rowproof.session import build_session
from rowproof.sources.csv_files import read_csv
from rowproof.sources.filesystem import FileSystem
from rowproof.sources.outputs import OutputFolder

PASSED = 0
FAILED = 1
REFUSED = 2
NOTHING_MEASURED = 3
_MAX_DISPLAY_ROWS = 200

Command = Callable[[SparkSession, argparse.Namespace], int]


def _is_csv(args: argparse.Namespace) -> bool:
    return (
        args.format == "csv"
        if args.format
        else not args.source.rstrip("/").endswith(".parquet")
    )


def _source(spark: SparkSession, args: argparse.Namespace) -> tuple[DataFrame, str]:
    if _is_csv(args):
        return read_csv(spark, args.source)
    return spark.read.parquet(args.source), args.source.rstrip("/").rsplit("/", 1)[-1]


def _rules(spark: SparkSession, path: str, code_file: str | None = None) -> list[Rule]:
    records = FileSystem(spark, path).read_json(path)
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise RuleError(f"{path} is not a JSON list of rule objects.")
    namespace = runpy.run_path(code_file) if code_file else None
    return [Rule.from_record(record, namespace) for record in records]


def _metadata(spark: SparkSession, path: str | None) -> DatasetDescription | None:
    return (
        DatasetDescription.from_document(FileSystem(spark, path).read_json(path))
        if path
        else None
    )


def _report_results(
    results_df: DataFrame, *columns: str, verdict: str = "passed"
) -> int:
    """Print the results, failures first, and return the corresponding exit code."""
    results_df.select(*columns, verdict).orderBy(verdict, *columns[:2]).show(
        _MAX_DISPLAY_ROWS, truncate=60
    )
    return {True: PASSED, False: FAILED, None: NOTHING_MEASURED}[
        results_df.agg(bool_and(verdict)).first()[0]
    ]


def _report_summary(summary_df: DataFrame) -> int:
    return _report_results(
        summary_df,
        "rule_id",
        "rule_type",
        "target_columns",
        "severity",
        "total_rows",
        "failure_count",
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count the nulls and distinct values of every column, and the paths inside JSON and VARIANT columns."""
    df, name = _source(spark, args)
    exports.run_profile(spark, {name: df}, args.output, args.json).orderBy(
        "column_position"
    ).show(_MAX_DISPLAY_ROWS)
    return PASSED


def _describe(spark: SparkSession, args: argparse.Namespace) -> int:
    """Infer semantic types, PII categories and recommended rules, and write metadata.json."""
    metadata = auto_audit.run_generate_metadata(
        *_source(spark, args), args.output
    ).metadata
    for column_meta in metadata.columns:
        print(
            column_meta.column_name,
            column_meta.semantic_type,
            column_meta.pii_category or "-",
            sep="\t",
        )
    return PASSED


def _derive(spark: SparkSession, args: argparse.Namespace) -> int:
    """Derive executable rules and write rules.json."""
    for rule in auto_audit.run_generate_rules(
        _source(spark, args)[0], _metadata(spark, args.metadata), args.output
    ):
        print(rule.rule_id, rule.rule_type, rule.condition, sep="\t")
    return PASSED


def _learn_patterns(spark: SparkSession, args: argparse.Namespace) -> int:
    """Learn a value pattern (token order and length) for each text column, and write rules.json."""
    df, _ = _source(spark, args)
    for name, result in auto_audit.run_learn_patterns(
        df, text_columns(df), args.output
    ).items():
        print(name, result.pattern or "-", sep="\t")
    return PASSED


def _dry_run_rules(spark: SparkSession, args: argparse.Namespace) -> int:
    """Dry-run each rule on 20 rows and report whether it executes. Rules are numbered by list position."""
    draft_rules = dict(enumerate(_rules(spark, args.rules, args.code), start=1))
    results_df = dry_run_rules(
        _source(spark, args)[0], draft_rules, None if args.all_rows else SAMPLE_ROWS
    )
    return _report_results(
        results_df, "draft_id", "failure_count", "error_text", verdict="success"
    )


def _import_rules(spark: SparkSession, args: argparse.Namespace) -> int:
    """Translate conditions such as col('price') > 0 into SQL, and write the translated rules as rules.json."""
    rules_df = rules_to_df(spark, _rules(spark, args.rules))
    _, imported_df, rejected_df = rule_import.run_rule_import(
        rules_df, _source(spark, args)[0], args.output
    )
    with OutputFolder(spark, args.output).publish() as release:
        release.write_json(
            "rules",
            [
                Rule.from_record(row.asDict()).to_record()
                for row in imported_df.orderBy("rule_id").collect()
            ],
        )
    rejected_df.select("rule_id", "rule_condition", "reason").show(
        _MAX_DISPLAY_ROWS, truncate=60
    )
    return PASSED if rejected_df.isEmpty() else REFUSED


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply a rule list to every row, and write the audit table and the summary."""
    df, _ = _source(spark, args)
    result = audit.run_audit(
        df,
        _metadata(spark, args.metadata),
        _rules(spark, args.rules, args.code),
        args.output,
    )
    return _report_summary(result.summary)


def _audit_incremental(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit a new delivery, named after its file, using outlier bounds computed over all deliveries so far."""
    df, name = _source(spark, args)
    output = OutputFolder(spark, args.output)
    rules = _rules(spark, args.rules, args.code)
    results_df = running_audit.run_running_audit(output, [Delivery(name, df)], rules)
    return _report_summary(results_df.where(col("delivery") == name))


def _audit_cumulative(spark: SparkSession, args: argparse.Namespace) -> int:
    """Add a new delivery, named after its file, and audit all rows so far, including key and correlation rules."""
    df, name = _source(spark, args)
    output = OutputFolder(spark, args.output)
    rules = _rules(spark, args.rules, args.code)
    return _report_summary(
        run_cumulative_audit(output, [Delivery(name, df)], rules).where(
            col("delivery") == name
        )
    )


def _audit_with_retries(spark: SparkSession, args: argparse.Namespace) -> int:
    """Dry-run several rule lists in order on 20 rows, and audit every row with the first one that executes."""
    drafts = [_rules(spark, path, args.code) for path in args.drafts]
    report = retries.run_audit_with_retries(*_source(spark, args), drafts, args.output)
    report.attempts.show(truncate=60)
    if report.failure:
        raise RuleError(report.failure)
    return _report_summary(
        OutputFolder(spark, f"{args.output}/result").current("summary")
    )


def _auto_audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Profile, describe, derive rules and audit, with no hand-written rules."""
    source, name = (args.source, None) if _is_csv(args) else _source(spark, args)
    return _report_summary(
        auto_audit.run_auto_audit(spark, source, args.output, name).summary
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> int:
    """Quarantine rows that violate a high-severity rule and publish the rest."""
    published_df, quarantined_df = audit.run_quarantine(
        _source(spark, args)[0], _rules(spark, args.rules, args.code), args.output
    )
    print(
        f"{published_df.count()} rows published, {quarantined_df.count()} quarantined."
    )
    return PASSED


def _audit_folder(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit each CSV file in a folder against one rule list. Subsequent runs process only new files."""
    rules = _rules(spark, args.rules, args.code)
    summary_df = csv_folders.run_csv_folder_audit(
        spark, args.folder, args.columns, args.key, rules, args.output
    )
    return _report_results(
        summary_df, "dataset_name", "rule_id", "total_rows", "failure_count"
    )


def _auto_audit_folder(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit each CSV file in a folder using rules derived from its own header and values."""
    summary_df = csv_folders.run_csv_auto_audit(spark, args.folder, args.output)
    return _report_results(
        summary_df,
        "dataset_name",
        "column_name",
        "rule_name",
        "total_rows",
        "failure_count",
    )


_ARGUMENTS = {
    "source": {"help": "a header CSV or a Parquet table, as a file or a folder"},
    "folder": {"help": "a folder of CSV files, each with its own header"},
    "rules": {"help": "a JSON list of rules"},
    "drafts": {
        "nargs": "+",
        "help": "JSON lists of rules, in the order in which to try them",
    },
    "output": {"help": "the output folder"},
    "--format": {
        "choices": ("csv", "parquet"),
        "help": "by default Parquet if the path ends in .parquet",
    },
    "--metadata": {"help": "a metadata document, as written by describe"},
    "--code": {
        "help": "a Python file, which is run, with the predicates that rules name as their code"
    },
    "--all-rows": {"action": "store_true", "help": "try the rules on the whole table"},
    "--json": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "text columns that hold JSON",
    },
    "--columns": {
        "nargs": "+",
        "required": True,
        "type": str.lower,
        "help": "the columns to take from each file",
    },
    "--key": {
        "required": True,
        "type": str.lower,
        "help": "the column without which a file is quarantined",
    },
}
_COMMANDS: dict[str, tuple[Command, str]] = {
    "profile": (_profile, "source output --format --json"),
    "describe": (_describe, "source output --format"),
    "derive": (_derive, "source output --format --metadata"),
    "learn-patterns": (_learn_patterns, "source output --format"),
    "try-rules": (_dry_run_rules, "source rules --format --code --all-rows"),
    "import-rules": (_import_rules, "source rules output --format"),
    "audit": (_audit, "source rules output --format --metadata --code"),
    "audit-delivery": (_audit_incremental, "source rules output --format --code"),
    "audit-so-far": (_audit_cumulative, "source rules output --format --code"),
    "audit-drafts": (_audit_with_retries, "source drafts output --format --code"),
    "auto-audit": (_auto_audit, "source output --format"),
    "quarantine": (_quarantine, "source rules output --format --code"),
    "audit-folder": (_audit_folder, "folder rules output --columns --key --code"),
    "auto-audit-folder": (_auto_audit_folder, "folder output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowproof",
        description="Data quality for Spark tables.",
        epilog=(
            f"The exit status is {FAILED} if a rule fails, {REFUSED} if the rules or metadata are refused, "
            f"and {NOTHING_MEASURED} if no rule had anything to measure, as in an empty table."
        ),
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        return args.run(build_session(), args)
    except (RuleError, MetadataError) as error:
        print(error, file=sys.stderr)
        return REFUSED
