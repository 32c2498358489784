"""Queries that infer semantic types, metadata and data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, col, inline, lit, to_json

from rowproof.concurrency import run_concurrently
from rowproof.functions.numbers import truncate_to_month
from rowproof.jobs import auto_audit, replies
from rowproof.operators import catalog, discovery, inference, keys, value_patterns
from rowproof.operators.replies import check_rules_against_metadata, document_counts
from rowproof.operators.reshape import union_all
from rowproof.plans.metadata import COLUMNS_SCHEMA
from rowproof.plans.rules import rules_to_df
from rowproof.queries.tables import CONTACT_COLUMNS, MEASURES
from rowproof.sources.scratch import new_scratch_path
from rowproof.sources.tables import read_table, create_local_df

FREE_FORM_COLUMNS = ("full_name", "phone", "company", "job")
STRUCTURED_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "phone",
    "company",
    "job",
    "order_date",
)
CATEGORY_COLUMNS = ("product_code", "product_group", "warehouse")
DESTINATION_FIELDS = ("city", "postcode", "country")
KEY_CANDIDATES = tuple(name for name in CONTACT_COLUMNS if name != "notes")


def infer_semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the semantic type of each contact column from its name and all of its values."""
    return inference.infer_semantic_types(
        read_table(spark, data_dir, "contacts"), CONTACT_COLUMNS
    )


def classify_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify contact columns that contain PII, including PII embedded in free text."""
    return inference.classify_pii(read_table(spark, data_dir, "contacts"))


def induce_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a regex for each free-form contact column from its common characters."""
    return inference.infer_regex(
        read_table(spark, data_dir, "contacts"), FREE_FORM_COLUMNS
    )


def learned_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn value patterns for seven contact columns, holding out the latest month for evaluation."""
    contacts_df = read_table(spark, data_dir, "contacts")
    load_month = truncate_to_month(col("loaded_at"))
    is_holdout = load_month.eqNullSafe(contacts_df.agg(F.max(load_month)).first()[0])
    output_dir = new_scratch_path(spark, "patterns")
    patterns = auto_audit.run_learn_patterns(
        contacts_df.where(~is_holdout), STRUCTURED_COLUMNS, output_dir
    )
    return value_patterns.evaluate_patterns(contacts_df.where(is_holdout), patterns)


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, PII flag and business domain of each dataset in the catalog."""
    columns_df, terms_df = (
        read_table(spark, data_dir, table)
        for table in ("catalog_columns", "domain_terms")
    )
    return catalog.dataset_metadata(columns_df, terms_df)


def recommend_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend rules for each catalog column based on its sample values."""
    return catalog.recommend_column_rules(
        read_table(spark, data_dir, "catalog_columns")
    )


def generate_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metadata document for contacts and return it as one row per column."""
    df = read_table(spark, data_dir, "contacts").select(*CONTACT_COLUMNS)
    profile_df, metadata = auto_audit.run_generate_metadata(
        df, "contacts", new_scratch_path(spark, "metadata")
    )
    metadata_df = create_local_df(
        spark,
        [
            (
                metadata.dataset_name,
                metadata.contains_pii,
                metadata.business_domain,
                metadata.to_document()["columns"],
            )
        ],
        f"dataset_name string, contains_pii boolean, business_domain string, columns {COLUMNS_SCHEMA}",
    )
    column_metadata_df = metadata_df.select(
        "dataset_name", "contains_pii", "business_domain", inline("columns")
    )
    return profile_df.join(broadcast(column_metadata_df), "column_name").select(
        "column_name",
        "dataset_name",
        "contains_pii",
        "business_domain",
        "null_ratio",
        "distinct_ratio",
        "semantic_type",
        "pii_category",
        to_json("recommended_quality_rules", {"ignoreNullFields": "false"}).alias(
            "rules_json"
        ),
    )


def generate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return rules derived from the schema and statistics of the shipments table."""
    rules = auto_audit.run_generate_rules(
        read_table(spark, data_dir, "shipments"), None, new_scratch_path(spark, "rules")
    )
    return rules_to_df(spark, rules).select(
        "rule_type",
        array_join("target_columns", ",").alias("target_columns"),
        "rule_id",
        "rule_category",
        "rule_condition",
        "evaluation_metric",
        "threshold",
        "severity",
        "recommended_action",
    )


def discover_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify pairs of shipment measures correlated strongly enough to suggest a correlation rule."""
    return discovery.discover_correlations(
        read_table(spark, data_dir, "shipments"), MEASURES
    )


def correlations_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-warehouse correlations between shipment measures with those of the full table."""
    return discovery.compare_group_correlations(
        read_table(spark, data_dir, "shipments"), MEASURES, ["warehouse"]
    )


def discover_trait_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate 40 text features of the contact columns (720 pairs) in one scan to find co-occurring issues."""
    return discovery.discover_text_feature_correlations(
        read_table(spark, data_dir, "contacts"), CONTACT_COLUMNS
    )


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate functional dependencies among the product, warehouse and address columns."""
    shipments_df = read_table(spark, data_dir, "shipments").select(
        *CATEGORY_COLUMNS, "destination.*"
    )
    return discovery.discover_functional_dependencies(
        shipments_df, (*CATEGORY_COLUMNS, *DESTINATION_FIELDS)
    )


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate candidate keys: minimal sets of contact columns that are nearly unique."""
    return keys.discover_keys(read_table(spark, data_dir, "contacts"), KEY_CANDIDATES)


def _read_replies(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "model_replies")
        .where(col("stage") == stage)
        .drop("stage")
    )


def validate_metadata_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load model-generated metadata documents and return each reply's validation status and counts."""
    replies_df = _read_replies(spark, data_dir, "metadata")
    metadata_df, rejected_df = replies.run_metadata_load(
        replies_df, new_scratch_path(spark, "documents")
    )
    valid_df = metadata_df.select(
        "reply_id", lit("valid").alias("status"), *document_counts(col("columns"))
    )
    return union_all([valid_df, rejected_df.select("reply_id", "status")])


def load_rule_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load model-generated rule lists and return each rule's validation status."""
    rules_df, rejected_df = replies.run_rule_load(
        _read_replies(spark, data_dir, "rules"), new_scratch_path(spark, "rules")
    )
    accepted_df = rules_df.select(
        "reply_id",
        "rule_position",
        lit("ok").alias("status"),
        "rule_id",
        "rule_type",
        array_join("target_columns", ",").alias("target_columns"),
        "threshold",
        "severity",
    )
    return union_all(
        [accepted_df, rejected_df.select("reply_id", "rule_position", "status")]
    )


def check_reply_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each accepted rule's columns exist in the model-generated metadata and have compatible types."""
    (metadata_df, _), (rules_df, _) = run_concurrently(
        spark,
        lambda: replies.run_metadata_load(
            _read_replies(spark, data_dir, "metadata"),
            new_scratch_path(spark, "documents"),
        ),
        lambda: replies.run_rule_load(
            _read_replies(spark, data_dir, "rules"), new_scratch_path(spark, "rules")
        ),
    )
    return check_rules_against_metadata(rules_df, metadata_df)
