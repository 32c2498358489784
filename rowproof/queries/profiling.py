"""Queries for row inspection, data profiling and drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from rowproof.jobs import exports, incremental
from rowproof.operators import drift, json_paths, profile, rows, sketches
from rowproof.queries.tables import CONTACT_COLUMNS, LOAD_ORDER, MEASURES
from rowproof.sources.outputs import OutputFolder
from rowproof.sources.scratch import new_scratch_path
from rowproof.sources.tables import read_table

WAREHOUSE_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")
FORMATTED_COLUMNS = ("customer_id", "phone", "price", "order_date", "ship_date")
DRIFTING_COLUMNS = (
    "customer_id",
    "email",
    "phone",
    "job",
    "price",
    "order_date",
    "ship_date",
)
KEY_COLUMNS = ("customer_id", "email", "phone")
IDENTIFYING_COLUMNS = (*KEY_COLUMNS, "full_name")
GROWING_COLUMNS = (*KEY_COLUMNS, "company")


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts with a null email."""
    return rows.filter_nulls(read_table(spark, data_dir, "contacts"), "email")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of company and job."""
    return rows.distinct_values(
        read_table(spark, data_dir, "contacts"), ["company", "job"]
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 contacts per source as a preview for rule authors."""
    contacts = read_table(spark, data_dir, "contacts")
    return rows.top_n_per_group(
        contacts, ["source_id"], LOAD_ORDER, rows.SAMPLE_ROWS, "sample_rank"
    )


def records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export contacts as JSON Lines and return each line with the row ID parsed from its first field."""
    lines = exports.run_json_export(
        read_table(spark, data_dir, "contacts"), new_scratch_path(spark, "records")
    )
    first_field = substring_index(substring_index("record_json", ",", 1), ":", -1)
    return lines.select(first_field.cast("bigint").alias("row_id"), "record_json")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts, including duplicates."""
    return profile.row_count(read_table(spark, data_dir, "contacts"))


def null_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null ratio of each column in the contacts table."""
    return profile.null_ratio(read_table(spark, data_dir, "contacts"))


def distinct_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct ratio of each of the ten contact columns as a measure of uniqueness."""
    return profile.distinct_ratio(
        read_table(spark, data_dir, "contacts"), CONTACT_COLUMNS
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of each column in the contacts table."""
    return profile.table_profile(read_table(spark, data_dir, "contacts"))


def nested_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile shipments, including nested struct fields and array elements."""
    return profile.nested_profile(read_table(spark, data_dir, "shipments"))


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in raw model replies by stage, without assuming a schema."""
    return json_paths.json_path_profile(
        read_table(spark, data_dir, "model_replies"), "body", ["stage"]
    )


def json_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find value types in model replies that differ from the most common type at the same JSON path."""
    return json_paths.find_json_type_conflicts(
        json_path_profile(spark, data_dir), ["stage"]
    )


def profile_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a combined profile of the warehouse tables and flag candidate key columns."""
    tables = {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    profiles = exports.run_profile(spark, tables, new_scratch_path(spark, "profiles"))
    return profiles.select(
        "table_name",
        "column_name",
        "row_count",
        "null_ratio",
        "distinct_ratio",
        "is_key",
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, standard deviation and quartiles of shipment measures to inform numeric rules."""
    return profile.numeric_profile(read_table(spark, data_dir, "shipments"), MEASURES)


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value formats of contact columns that are expected to have a single format."""
    return profile.shape_profile(
        read_table(spark, data_dir, "contacts"), FORMATTED_COLUMNS
    )


def find_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder IDs, names, emails and phone numbers that mask missing values."""
    return profile.find_placeholders(
        read_table(spark, data_dir, "contacts"), IDENTIFYING_COLUMNS
    )


def profile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile contact columns by source to compare completeness."""
    return profile.profile_by_group(
        read_table(spark, data_dir, "contacts"), "source_id", CONTACT_COLUMNS
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag month-over-month drift in contact columns that may make their rules stale."""
    return drift.profile_drift(
        read_table(spark, data_dir, "contacts"), "loaded_at", DRIFTING_COLUMNS
    )


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for the contact columns."""
    return sketches.approx_profile(
        read_table(spark, data_dir, "contacts"), CONTACT_COLUMNS
    )


def rolling_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ID, email and phone uniqueness over a rolling 30-day window ending on each load day."""
    return sketches.rolling_distinct_profile(
        read_table(spark, data_dir, "contacts"), "loaded_at", KEY_COLUMNS
    )


def incremental_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile contacts incrementally and return the exact cumulative profile after each monthly delivery."""
    contacts = read_table(spark, data_dir, "contacts").select(
        "loaded_at", *GROWING_COLUMNS
    )
    output = OutputFolder(spark, new_scratch_path(spark, "profile"))
    history = incremental.update_running_profile(
        output,
        incremental.split_into_monthly_deliveries(contacts, "loaded_at"),
        GROWING_COLUMNS,
    )
    return history.select(
        col("delivery").cast("date").alias("load_month"), *history.columns[1:]
    )
