"""Jobs for a landing folder of CSV files. Files are processed in bulk, never with one Spark job per file."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from rowproof.operators import file_checks
from rowproof.operators.audit import summarize, with_violation_columns
from rowproof.plans.rules import Rule
from rowproof.plans.validation import validate_rules
from rowproof.sources.byte_ranges import list_files
from rowproof.sources.csv_files import CsvFiles, has_column
from rowproof.sources.outputs import OutputFolder, Release
from rowproof.sources.scratch import stage

# Approximate number of files audited and published per batch. This also bounds the work lost if a run is interrupted.
FILES_PER_RELEASE = 50_000


def run_csv_scan(
    spark: SparkSession, folder: str, columns: Sequence[str], key: str, output_dir: str
) -> DataFrame:
    """Publish the records of all files that have the ``key`` column as one all-string table, ``rows``."""
    records = (
        CsvFiles.from_folder(spark, folder)
        .where(has_column(key))
        .records(columns, "dataset_name")
    )
    with OutputFolder(spark, output_dir).publish() as release:
        return release.write("rows", records)


def run_layout_check(
    csv: CsvFiles, expected: Sequence[str], output_dir: str
) -> DataFrame:
    """Publish each file's ``layout`` report, and write lines with too few or too many fields to ``quarantine``."""
    with OutputFolder(csv.files.sparkSession, output_dir).publish() as release:
        layout, _ = release.write_all(
            layout=file_checks.layout_report(csv, expected),
            quarantine=file_checks.find_ragged_lines(csv),
        )
        return layout


def run_csv_auto_audit(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Profile each file using its own header, derive its rules and audit it. Return the summary.

    Publishes ``profile``, ``rules``, ``violations`` (the lines that violate a rule) and ``summary``.
    """
    csv = CsvFiles.from_folder(spark, folder)
    with OutputFolder(spark, output_dir).publish() as release:
        profile = release.write("profile", file_checks.profile_files(csv))
        verdicts = file_checks.evaluate_files(profile)
        summary, _, _ = release.write_all(
            summary=verdicts,
            rules=file_checks.extract_file_rules(verdicts),
            violations=file_checks.find_violating_lines(csv, verdicts),
        )
        return summary


def validate_file_rules(
    spark: SparkSession, columns: Sequence[str], rules: Sequence[Rule]
) -> None:
    """Raise if the rules cannot be applied to an all-string CSV schema with these columns."""
    validate_rules(
        spark.range(0).select(*[lit("").alias(name) for name in columns]), rules
    )


def _pending_batches(
    listing: DataFrame, output: OutputFolder, size: int
) -> Iterator[DataFrame]:
    """Yield unprocessed files in evenly sized batches. The first run yields a batch even if there are no files."""
    is_first_run = not output.has("files")
    pending_files = (
        listing
        if is_first_run
        else listing.join(output.appended("files"), "file_id", "left_anti")
    )
    num_batches = max(math.ceil(pending_files.count() / size), int(is_first_run))
    if num_batches:
        batched_files = stage(
            pending_files.repartition(num_batches).withColumn(
                "batch", spark_partition_id()
            ),
            "pending-files",
        )
        yield from (
            batched_files.where(col("batch") == batch_id)
            for batch_id in range(num_batches)
        )


def _audit_files(
    release: Release,
    csv: CsvFiles,
    columns: Sequence[str],
    key: str,
    rules: Sequence[Rule],
) -> None:
    files = release.write(
        "files",
        csv.files.select("file_id", has_column(key).alias("accepted"), "dataset_name"),
    )
    rejected_files = files.where(~col("accepted")).drop("accepted")
    rejected_files = rejected_files.withColumn(
        "reason", lit(f"The header has no {key} column.")
    )

    accepted_files = files.where("accepted").drop("accepted")
    records = csv.where(has_column(key)).records(columns, "dataset_name")
    audit_df, _ = release.write_all(
        audit=with_violation_columns(records, rules), quarantine=rejected_files
    )

    verdicts = summarize(audit_df, rules, by=["file_id"])
    verdicts = verdicts.select(
        "file_id", "rule_id", "total_rows", "failure_count", "passed"
    )
    # A header-only file has no records to aggregate, but still needs a summary row for each rule.
    file_rule_pairs = accepted_files.withColumn(
        "rule_id", explode(lit([rule.rule_id for rule in rules]))
    )
    release.write(
        "summary",
        file_rule_pairs.join(verdicts, ["file_id", "rule_id"], "left").fillna(0),
    )


def run_csv_folder_audit(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    key: str,
    rules: Sequence[Rule],
    output_dir: str,
    files_per_release: int = FILES_PER_RELEASE,
) -> DataFrame:
    """Audit each file in a landing folder separately against the same rules. Return the summary for all files.

    Appends to ``audit``, ``summary`` and, for files without the ``key`` column, ``quarantine``. The ``files``
    table tracks processed files, so a rerun after an interruption or after new files land skips them.
    """
    validate_file_rules(spark, columns, rules)
    output = OutputFolder(spark, output_dir)
    for batch in _pending_batches(list_files(spark, folder), output, files_per_release):
        with output.publish("files") as release:
            _audit_files(release, CsvFiles.from_listing(batch), columns, key, rules)
    return output.appended("summary")
