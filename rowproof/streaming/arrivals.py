"""Streaming audit of uploaded CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from rowproof.jobs.csv_folders import validate_file_rules
from rowproof.operators.audit import violates_any, with_violation_columns
from rowproof.operators.reshape import union_all
from rowproof.plans.rules import Rule
from rowproof.sources.csv_files import CsvFiles, has_column
from rowproof.sources.outputs import CompactedTable, OutputFolder, Release
from rowproof.streaming.runner import StreamSettings, start, sum_per_key

_FILE_DEDUP_KEY = ["source_id", "file_path", "body_hash"]
# Each file is inserted once and never updated, so the merge is a no-op.
SEEN_FILES = CompactedTable("files", merge=lambda df: df)


def start_csv_arrivals(
    uploads: DataFrame,
    columns: Sequence[str],
    key: str,
    rules: Sequence[Rule],
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Deduplicate and audit a stream of uploads (``file_id``, ``source_id``, ``file_path``, ``body``).

    Uploads can come from a table, or from a landing directory via ``csv_files.stream_uploads``.
    Uploads with the same source, path and body are duplicates. ``SEEN_FILES`` tracks them by a hash of the body,
    so deduplication never shuffles file contents. Audited rows are appended to ``audit``, files missing the
    ``key`` column are appended to ``quarantine``, and per-source counts are upserted into ``totals``.
    """
    validate_file_rules(uploads.sparkSession, columns, rules)

    def write_batch(output: OutputFolder, release: Release, batch: DataFrame) -> None:
        csv = CsvFiles.from_arrivals(batch)
        files = csv.files.groupBy(*_FILE_DEDUP_KEY).agg(
            F.min("file_id").alias("file_id"),
            bool_or(has_column(key)).alias("accepted"),
        )
        if output.releases:
            files = files.join(SEEN_FILES.read(output), _FILE_DEDUP_KEY, "left_anti")
        files = SEEN_FILES.add(
            output, release, files.select(*_FILE_DEDUP_KEY, "file_id", "accepted")
        )

        def get_new_uploads(uploads: DataFrame, accepted: bool) -> DataFrame:
            return uploads.join(
                files.where(col("accepted") == accepted).select("file_id"),
                "file_id",
                "left_semi",
            )

        rejected = get_new_uploads(batch, accepted=False).withColumn(
            "reason", lit(f"The header has no {key} column.")
        )
        accepted_csv = replace(
            csv, files=get_new_uploads(csv.files.drop("body_hash"), accepted=True)
        )
        records = accepted_csv.records(columns, "source_id", "dataset_name")
        audited, _ = release.write_all(
            audit=with_violation_columns(records, rules), quarantine=rejected
        )

        counts = [
            batch.groupBy("source_id").agg(count("*").alias("uploads")),
            files.groupBy("source_id").agg(
                count_if("accepted").alias("accepted_files"),
                count_if(~col("accepted")).alias("rejected_files"),
            ),
            audited.groupBy("source_id").agg(
                count("*").alias("total_rows"),
                count_if(violates_any(rules)).alias("flagged_rows"),
            ),
        ]
        sum_by_source = sum_per_key(["source_id"])
        output.upsert(
            release, "totals", sum_by_source(union_all(counts).fillna(0)), sum_by_source
        )

    return start(
        uploads,
        output_dir,
        write_batch,
        settings,
        replaced=["totals"],
        compacted=[SEEN_FILES],
    )
