"""Queries that run individual data quality checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from rowproof.functions.numbers import is_finite
from rowproof.jobs import outliers as outlier_jobs
from rowproof.operators import checks, clipping, drift, duplicates, outliers
from rowproof.queries.tables import CONTACT_COLUMNS, CONTACT_KEY
from rowproof.sources.scratch import new_scratch_path
from rowproof.sources.tables import read_table

REQUIRED_COLUMNS = ("customer_id", "full_name", "email", "phone")
CONTACT_KEYS = (("customer_id",), ("email",), ("company", "full_name", "phone"))
FENCED_MEASURES = ("distance_m", "price", "amount", "weight_kg", "freight")
CLIPPED_MEASURES = ("price", "amount", "weight_kg", "freight")
BACKTESTED_MEASURES = ("quantity", "price", "weight_kg", "freight")
EXPECTED_CORRELATIONS = {
    ("l_quantity", "l_extendedprice"): (0.5, 1.0),
    ("l_discount", "l_tax"): (-0.1, 0.1),
}
POSTCODE_PATTERN = "[0-9]{5}"
DELIVERY_PROMISE = (
    "quantity > 0 AND (NOT express OR datediff(delivery_date, order_date) <= 7)"
)

_PATTERN_CHECKS = {
    "email": checks.check_email,
    "phone": checks.check_phone,
    "full_name": checks.check_name,
    "company": checks.check_company,
    "job": checks.check_job_title,
}


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts missing an ID, name, email or phone, and list the missing columns."""
    checked_df = checks.check_completeness(
        read_table(spark, data_dir, "contacts"), REQUIRED_COLUMNS
    )
    return checked_df.select("row_id", "violation_completeness", "missing_columns")


def check_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipments whose nested postcode field does not contain five consecutive digits."""
    postcodes_df = read_table(spark, data_dir, "shipments").select(
        "shipment_id", "destination.postcode"
    )
    return checks.check_regex(postcodes_df, "postcode", POSTCODE_PATTERN)


def _run_pattern_check(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    check: Callable[[DataFrame, str], DataFrame] = _PATTERN_CHECKS[column]
    return check(
        read_table(spark, data_dir, "contacts").select("row_id", column), column
    )


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts with a malformed email address."""
    return _run_pattern_check(spark, data_dir, "email")


def check_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts with a malformed phone number."""
    return _run_pattern_check(spark, data_dir, "phone")


def check_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts with a malformed full name."""
    return _run_pattern_check(spark, data_dir, "full_name")


def check_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts with a malformed company name."""
    return _run_pattern_check(spark, data_dir, "company")


def check_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts with a malformed job title."""
    return _run_pattern_check(spark, data_dir, "job")


def check_contact_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five built-in pattern checks on contacts in a single pass."""
    checked_df = read_table(spark, data_dir, "contacts").select(
        "row_id", *_PATTERN_CHECKS
    )
    for column, check in _PATTERN_CHECKS.items():
        checked_df = check(checked_df, column)
    return checked_df.drop(*_PATTERN_CHECKS)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts whose price, stored as a string, is not a positive number."""
    checked_df = checks.check_range(
        read_table(spark, data_dir, "contacts"),
        "price",
        low=0,
        inclusive=False,
        cast=True,
    )
    return checked_df.select("row_id", "price", "violation_range", "reason")


def check_cross_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipments shipped on or before the order date, or delivered before the ship date."""
    df = read_table(spark, data_dir, "shipments").select(
        "shipment_id", "order_date", "ship_date", "delivery_date"
    )
    checked_df = checks.check_cross_column(
        df, "ship_date", ">", "order_date", "ship_after_order"
    )
    return checks.check_cross_column(
        checked_df, "delivery_date", ">=", "ship_date", "delivery_after_ship"
    )


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipments with a non-positive quantity or an express delivery over seven days after the order."""
    checked_df = checks.check_expression(
        read_table(spark, data_dir, "shipments"), DELIVERY_PROMISE
    )
    return checked_df.select("shipment_id", "condition_result", "violation_expression")


def check_format_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts whose phone or order date uses a rare format."""
    target_columns = ["phone", "order_date"]
    contacts_df = read_table(spark, data_dir, "contacts").select(
        "row_id", *target_columns
    )
    return checks.check_format_consistency(contacts_df, target_columns).drop(
        *target_columns
    )


def check_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipments whose product group is not the most frequent one for their product code."""
    products_df = read_table(spark, data_dir, "shipments").select(
        "shipment_id", "product_code", "product_group"
    )
    return checks.check_functional_dependency(
        products_df, "product_code", "product_group", expected="expected_group"
    )


def joined_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipments whose contact does not exist, has no email or phone, or was loaded after the order date."""
    shipments_df = read_table(spark, data_dir, "shipments").select(
        "shipment_id", "contact_row_id", "order_date"
    )
    contacts_df = read_table(spark, data_dir, "contacts").select(
        "row_id",
        (col("email").isNotNull() | col("phone").isNotNull()).alias("reachable"),
        col("loaded_at").cast("date").alias("load_date"),
    )
    df = checks.check_referential_integrity(
        shipments_df, "contact_row_id", contacts_df, "row_id", "unknown_contact"
    )
    df = checks.check_expression(df, col("reachable"), "unreachable")
    df = checks.check_cross_column(
        df, "order_date", ">=", "load_date", "order_before_load"
    )
    return df.drop("order_date", "reachable", "load_date", "condition_result")


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate contacts by customer ID, by email, and by the composite key of company, name and phone."""
    return checks.check_uniqueness(
        read_table(spark, data_dir, "contacts"), CONTACT_KEYS
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer IDs and whether their records are identical or conflicting."""
    contacts_df = read_table(spark, data_dir, "contacts")
    return duplicates.duplicate_key_report(
        contacts_df, CONTACT_KEY, CONTACT_COLUMNS, "row_id", "loaded_at"
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts that are transitively linked by a shared ID, email or phone."""
    match_keys = duplicates.contact_match_keys(CONTACT_KEY, "email", "phone")
    return duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "contacts"), "row_id", match_keys
    )


def check_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that line item price correlates with quantity and that discount is uncorrelated with tax."""
    return checks.check_correlation(
        read_table(spark, data_dir, "lineitem"), EXPECTED_CORRELATIONS
    )


def check_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag freight outliers by both IQR and z-score so the two methods can be compared."""
    freight_df = read_table(spark, data_dir, "shipments").select(
        "shipment_id", "freight"
    )
    iqr_checked_df = outliers.check_outlier(freight_df, "freight", "iqr", name="iqr")
    return outliers.check_outlier(iqr_checked_df, "freight", "zscore", name="zscore")


def check_outlier_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipment weights outside the IQR fences computed over all shipments."""
    weights_df = read_table(spark, data_dir, "shipments").select(
        "shipment_id", "weight_kg"
    )
    return outliers.check_outlier_iqr(weights_df, "weight_kg")


def check_outlier_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag event values more than three standard deviations from the mean."""
    return outliers.check_outlier_zscore(
        read_table(spark, data_dir, "events").select("event_id", "value"), "value"
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate outlier fences for five shipment measures and count the values outside them."""
    return outliers.approx_outlier_fences(
        read_table(spark, data_dir, "shipments"), FENCED_MEASURES
    )


def grouped_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments with an outlying unit weight within each product."""
    valid_df = read_table(spark, data_dir, "shipments").where(
        is_finite(col("weight_kg")) & (col("quantity") > 0)
    )
    df = valid_df.withColumn("unit_weight", try_divide("weight_kg", "quantity"))
    return outlier_jobs.run_grouped_outliers(
        df, "product_code", "unit_weight", new_scratch_path(spark, "outliers")
    )


def outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of four shipment measures after iterative three-sigma clipping."""
    return clipping.sigma_clip_columns(
        read_table(spark, data_dir, "shipments"), CLIPPED_MEASURES
    )


def learned_numeric_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress freight on weight and distance over all shipments, and flag those with large residuals."""
    shipments_df = read_table(spark, data_dir, "shipments")
    model = outlier_jobs.run_learn_relation(
        shipments_df,
        "freight",
        ["weight_kg", "distance_m"],
        "freight_relation",
        new_scratch_path(spark, "relation"),
    )
    checked_df = outliers.check_relation(shipments_df, model, "expected_freight")
    return checked_df.select(
        "shipment_id", "freight", "expected_freight", "violation_relation"
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest range rules on each month's shipments, using bounds derived from earlier months."""
    return drift.backtest_range_rules(
        read_table(spark, data_dir, "shipments"), "order_date", BACKTESTED_MEASURES
    )
