"""Queries that load, evaluate and apply LLM-generated metadata and rules for catalog datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, inline, lit

from rowproof.functions.python_text import literal_as_json
from rowproof.jobs.annotation import RecordedReplies, annotate_catalog
from rowproof.jobs.catalog_audit import select_first_valid_rule_lists, run_catalog_audit
from rowproof.jobs.exports import run_evidence
from rowproof.jobs.replies import run_metadata_load, run_rule_load
from rowproof.jobs.rule_import import run_imported_audit, run_rule_import
from rowproof.operators import model_reviews
from rowproof.operators.many_datasets import Datasets
from rowproof.operators.reshape import union_all
from rowproof.queries.tables import CONTACT_COLUMNS
from rowproof.sources.scratch import new_scratch_path
from rowproof.sources.tables import read_table

ANNOTATED_TABLES = ("contacts", "shipments", "orders")


def _read_replies(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "catalog_replies")
        .where(col("stage") == stage)
        .drop("stage")
    )


def _load_documents(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return run_metadata_load(
        _read_replies(spark, data_dir, "metadata"),
        new_scratch_path(spark, "documents"),
        literal_as_json,
    )


def _accepted_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_rule_load(
        _read_replies(spark, data_dir, "rules"), new_scratch_path(spark, "rules")
    )[0]


def load_literal_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load metadata from dict literals, returning one row per recommended rule and one per invalid reply."""
    documents, rejected = _load_documents(spark, data_dir)
    valid_rows = model_reviews.explode_recommended_rules(
        documents.select("reply_id", "dataset_metadata", "columns")
    )
    invalid_rows = rejected.select(
        "reply_id",
        lit(0).alias("column_position"),
        lit(0).alias("rule_position"),
        "status",
    )
    return union_all([invalid_rows, valid_rows.withColumn("status", lit("valid"))])


def check_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag recommended patterns that are invalid or reject too many of their column's sample values."""
    documents, _ = _load_documents(spark, data_dir)
    return model_reviews.pattern_coverage(
        documents, read_table(spark, data_dir, "catalog_columns")
    )


def score_model_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of model annotations against data steward labels, including missed PII."""
    documents, _ = _load_documents(spark, data_dir)
    return model_reviews.annotation_confusion_matrix(
        documents, read_table(spark, data_dir, "catalog_columns")
    )


def import_rule_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate draft and model-generated rule conditions to SQL and count their failures on contacts."""
    rules = union_all(
        [read_table(spark, data_dir, "draft_rules"), _accepted_rules(spark, data_dir)]
    )
    contacts = read_table(spark, data_dir, "contacts").select(*CONTACT_COLUMNS)
    conditions, _, _ = run_rule_import(
        rules, contacts, new_scratch_path(spark, "import")
    )
    column_names = array_join("columns", ",").alias("column_names")
    return conditions.select(
        "rule_condition",
        "rule_count",
        "status",
        column_names,
        "sql_condition",
        "failure_count",
    )


def audit_imported_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit typed shipments with each model-generated condition on their columns, or report why it is incompatible."""
    shipments = read_table(spark, data_dir, "shipments")
    conditions = run_imported_audit(
        _accepted_rules(spark, data_dir), shipments, new_scratch_path(spark, "audit")
    )
    return conditions.select("rule_condition", "rule_count", "status", "failure_count")


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each catalog dataset's stored rows with the first model-generated rule list containing an accepted rule."""
    datasets = Datasets.from_catalog(read_table(spark, data_dir, "catalog_columns"))
    return run_catalog_audit(
        datasets,
        select_first_valid_rule_lists(_accepted_rules(spark, data_dir)),
        new_scratch_path(spark, "audit"),
    )


def annotation_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the annotation evidence (model input) for three source tables and return one row per column."""
    tables = {name: read_table(spark, data_dir, name) for name in ANNOTATED_TABLES}
    return run_evidence(spark, tables, new_scratch_path(spark, "evidence")).select(
        "dataset_name", inline("columns")
    )


def model_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate the catalog from recorded model replies and return each dataset's outcome and cost."""
    recorded_replies = RecordedReplies(read_table(spark, data_dir, "catalog_replies"))
    return annotate_catalog(
        read_table(spark, data_dir, "catalog_columns"),
        recorded_replies,
        new_scratch_path(spark, "annotations"),
    )
