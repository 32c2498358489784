"""Input tables used by the queries.

``contacts``        untyped customer records loaded from CSV, with ``row_id``, ``source_id``, ``loaded_at``
``contact_feed``    a stream of updates to those records, with at-least-once delivery
``csv_files``       uploaded CSV files, one row per upload
``shipments``       a typed export of the order system
``dq_rules``        approved rule suites; ``draft_rules`` holds unvalidated ones from successive attempts
``model_replies``   raw LLM-generated metadata documents and rule lists
``catalog_columns`` one row per column of each catalog dataset, with sample values; partially labelled
``catalog_replies`` recorded LLM replies for those datasets, in Python syntax
``review_labels``   reviewer decisions on contact records
``domain_terms``    a lookup from column name tokens to business domains
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowproof.operators.audit import with_violation_columns
from rowproof.plans.rules import Rule, load_suite
from rowproof.sources.tables import read_table

CONTACT_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "phone",
    "company",
    "job",
    "price",
    "order_date",
    "ship_date",
    "notes",
)
CONTACT_KEY = "customer_id"
LOAD_ORDER = ("loaded_at", "row_id")
MEASURES = (
    "quantity",
    "distance_m",
    "price",
    "amount",
    "weight_kg",
    "freight",
    "tax_rate",
)

FEED_SCHEMA = (
    "event_id bigint, source_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in CONTACT_COLUMNS)
)
UPLOAD_SCHEMA = "file_id bigint, source_id bigint, received_at timestamp_ntz, file_path string, body string"


def suite(spark: SparkSession, data_dir: str, name: str = "contacts_v1") -> list[Rule]:
    return load_suite(read_table(spark, data_dir, "dq_rules"), name)


def audited_contacts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Rule]]:
    """Return contacts with violation columns for the current suite, along with the suite's rules."""
    rules = suite(spark, data_dir)
    return with_violation_columns(read_table(spark, data_dir, "contacts"), rules), rules
