"""Queries over uploaded CSV files stored in a table. See ``jobs.csv_folders`` for directories of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowproof.jobs.csv_folders import run_layout_check
from rowproof.operators.file_checks import profile_files
from rowproof.queries.tables import CONTACT_COLUMNS
from rowproof.sources.csv_files import CsvFiles
from rowproof.sources.scratch import new_scratch_path
from rowproof.sources.tables import read_table


def _read_uploads(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.from_uploads(read_table(spark, data_dir, "csv_files"))


def csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column null and distinct ratios for each uploaded file, using that file's header."""
    return profile_files(_read_uploads(spark, data_dir)).select(
        "file_id",
        "column_position",
        "dataset_name",
        "column_name",
        "row_count",
        "null_ratio",
        "distinct_ratio",
    )


def csv_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag uploads whose header does not match the contact schema or whose lines have too few or too many fields."""
    return run_layout_check(
        _read_uploads(spark, data_dir),
        CONTACT_COLUMNS,
        new_scratch_path(spark, "layout"),
    )
