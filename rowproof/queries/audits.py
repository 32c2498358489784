"""Audit queries for approved, draft and auto-generated rule suites."""

from __future__ import annotations

from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, when

from rowproof.concurrency import run_concurrently
from rowproof.jobs import audit as audit_jobs
from rowproof.jobs import incremental
from rowproof.jobs.auto_audit import run_auto_audit
from rowproof.jobs.cumulative_audit import run_cumulative_audit
from rowproof.jobs.retries import load_attempts, run_audit_with_retries
from rowproof.jobs.running_audit import run_running_audit
from rowproof.operators import audit, trials
from rowproof.operators.joins import salted_join
from rowproof.operators.reshape import union_all
from rowproof.plans import rules
from rowproof.plans.code import vectorised
from rowproof.queries.checks import FENCED_MEASURES
from rowproof.queries.tables import CONTACT_COLUMNS, CONTACT_KEY, LOAD_ORDER, suite
from rowproof.sources.outputs import OutputFolder
from rowproof.sources.scratch import new_scratch_path
from rowproof.sources.tables import read_table

DRAFTED_DATASETS = ("contacts", "shipments")
ORDER_LINE_RULES = (
    rules.completeness("dq_01", ["l_orderkey"], severity="high"),
    rules.in_range("dq_02", "l_discount", 0, 0.08),
    rules.expression("dq_03", ["l_returnflag"], "l_returnflag IN ('A', 'N', 'R')"),
    rules.cross_column("dq_04", "l_shipdate", ">", "o_orderdate"),
    rules.uniqueness("dq_05", ["l_orderkey", "l_linenumber"], severity="high"),
)
GROUPED_OUTLIER_RULES = (
    rules.outlier("price", "price"),
    rules.outlier("price_of_product", "price", by=["product_code"]),
    rules.outlier(
        "weight_of_product", "weight_kg", method="zscore", by=["product_code"]
    ),
    rules.outlier("freight_of_service", "freight", k=3, by=["warehouse", "express"]),
)


def _violation_ratio() -> Column:
    return col("metric_value").alias("violation_ratio")


def apply_dq_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all contacts against the approved suite, write the audit table, and return the result for each rule."""
    contacts = read_table(spark, data_dir, "contacts")
    summary = audit_jobs.run_audit(
        contacts, None, suite(spark, data_dir), new_scratch_path(spark, "audit")
    ).summary
    return summary.select(
        "rule_id",
        "rule_type",
        "total_rows",
        "failure_count",
        _violation_ratio(),
        "threshold",
        "passed",
        "severity",
        "recommended_action",
    )


def apply_dq_rules_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``apply_dq_rules``, for the shipments suite, which also has range, outlier and correlation rules."""
    shipments = read_table(spark, data_dir, "shipments")
    approved_rules = suite(spark, data_dir, "shipments_v1")
    summary = audit_jobs.run_audit(
        shipments, None, approved_rules, new_scratch_path(spark, "audit")
    ).summary
    return summary.select(
        "rule_id", "rule_type", "total_rows", "failure_count", "metric_value", "passed"
    )


@vectorised
def is_normalised(names: pd.Series) -> pd.Series:
    """Check whether each string is in Unicode NFKC form. Spark SQL has no built-in function for this."""
    return names == names.str.normalize("NFKC")


def custom_rules() -> list[rules.Rule]:
    """Return contact rules covering each definition style: SQL, a ``Column``, a vectorised function and parameters."""
    return [
        rules.expression(
            "dq_01", ["email", "phone"], "email IS NOT NULL OR phone IS NOT NULL"
        ),
        rules.expression(
            "dq_02", ["ship_date", "order_date"], col("ship_date") > col("order_date")
        ),
        rules.expression("dq_03", ["full_name"], is_normalised),
        rules.in_range("dq_04", "price", low=0, inclusive=False, cast=True),
        rules.outlier("dq_05", "price", method="zscore", cast=True),
        rules.uniqueness("dq_06", [CONTACT_KEY]),
    ]


def apply_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all contacts against ``custom_rules``, write the rules and audit table, and return the results."""
    contacts = read_table(spark, data_dir, "contacts")
    summary = audit_jobs.run_audit(
        contacts, None, custom_rules(), new_scratch_path(spark, "audit")
    ).summary
    return summary.select(
        "rule_id", "total_rows", "failure_count", _violation_ratio(), "passed"
    )


def apply_grouped_outlier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each shipment's outlier flags, computed globally, by product and by service type."""
    shipments = read_table(spark, data_dir, "shipments")
    audit_df = audit_jobs.run_audit(
        shipments, None, GROUPED_OUTLIER_RULES, new_scratch_path(spark, "audit")
    ).rows
    return audit_df.select(
        "shipment_id", "product_code", *[rule.flag for rule in GROUPED_OUTLIER_RULES]
    )


def violation_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all contacts with one violation column per approved row-level rule."""
    contacts = read_table(spark, data_dir, "contacts")
    return audit_jobs.run_violation_columns(
        contacts, suite(spark, data_dir), new_scratch_path(spark, "audit")
    )


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the approved contacts suite without writing any output."""
    return audit.summarize_failures(
        read_table(spark, data_dir, "contacts"), suite(spark, data_dir)
    )


def threshold_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate contacts against the proposed ``contacts_v2`` suite without writing any output."""
    results = audit.evaluate_thresholds(
        read_table(spark, data_dir, "contacts"), suite(spark, data_dir, "contacts_v2")
    )
    return results.select(
        "rule_id",
        _violation_ratio(),
        "threshold",
        "passed",
        "severity",
        "recommended_action",
    )


def order_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their order dates and audit them against ``ORDER_LINE_RULES``."""
    orders = read_table(spark, data_dir, "orders").select(
        col("o_orderkey").alias("l_orderkey"), "o_orderdate"
    )
    order_lines = salted_join(
        read_table(spark, data_dir, "lineitem"), orders, ["l_orderkey"]
    )
    summary = audit_jobs.run_audit(
        order_lines, None, ORDER_LINE_RULES, new_scratch_path(spark, "audit")
    ).summary
    return summary.select(
        "rule_id", "total_rows", "failure_count", _violation_ratio(), "passed"
    )


def _select_derived_verdicts(summary: DataFrame) -> DataFrame:
    return summary.select(
        "rule_id",
        "rule_category",
        "rule_type",
        array_join("target_columns", ",").alias("target_columns"),
        when(col("rule_type") != rules.UNIQUENESS, col("rule_condition")).alias(
            "rule_condition"
        ),
        "severity",
        "total_rows",
        "failure_count",
        "passed",
    )


def auto_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end audit of the contact columns using only auto-generated rules."""
    contacts = read_table(spark, data_dir, "contacts")
    result = run_auto_audit(
        spark, contacts, new_scratch_path(spark, "audit"), "contacts", CONTACT_COLUMNS
    )
    return _select_derived_verdicts(result.summary)


def auto_audit_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the automatic audit on shipments, whose column types also support range, outlier and correlation rules."""
    result = run_auto_audit(
        spark,
        read_table(spark, data_dir, "shipments"),
        new_scratch_path(spark, "audit"),
        "shipments",
    )
    return _select_derived_verdicts(result.summary)


def _read_drafts(spark: SparkSession, data_dir: str, dataset_name: str) -> DataFrame:
    return read_table(spark, data_dir, "draft_rules").where(
        col("dataset_name") == dataset_name
    )


def dry_run_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the draft contact rules on the first 20 rows and return each rule's status and results."""
    drafts = trials.load_drafts(_read_drafts(spark, data_dir, "contacts"))
    return trials.dry_run_rules(
        read_table(spark, data_dir, "contacts"), drafts, order_by=["row_id"]
    )


def audit_unchecked_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each draft shipment rule on all rows and return its failure count or error message."""
    drafts = trials.load_drafts(_read_drafts(spark, data_dir, "shipments"))
    return trials.audit_unchecked_rules(
        read_table(spark, data_dir, "shipments"), drafts
    )


def rule_applicability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each draft rule's target columns exist and have compatible types."""
    datasets = {name: read_table(spark, data_dir, name) for name in DRAFTED_DATASETS}
    return trials.rule_applicability(
        datasets, read_table(spark, data_dir, "draft_rules")
    )


def audit_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit contacts and shipments, trying each one's draft rule lists until one runs. Return one row per attempt."""

    def audit_dataset(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        drafts = load_attempts(_read_drafts(spark, data_dir, name))
        return run_audit_with_retries(
            df, name, drafts, new_scratch_path(spark, "audit"), order_by=df.columns[:1]
        ).attempts

    reports = run_concurrently(
        spark, *[partial(audit_dataset, name) for name in DRAFTED_DATASETS]
    )
    return union_all(reports).drop("error_text")


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted contacts, quarantine the rest, and return each row's route and violated rules."""
    contacts = read_table(spark, data_dir, "contacts")
    tables = audit_jobs.run_quarantine(
        contacts, suite(spark, data_dir), new_scratch_path(spark, "split")
    )
    return union_all(tables).select("row_id", "route", "violated_rules")


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the contacts' price and date columns, quarantining rows where any cast fails."""
    numeric_cols = {"price": "price_value"}
    date_cols = {"order_date": "order_day", "ship_date": "ship_day"}
    contacts = read_table(spark, data_dir, "contacts")
    tables = audit_jobs.run_typed_load(
        contacts, numeric_cols, date_cols, new_scratch_path(spark, "typed")
    )
    typed_df = union_all(tables).select(
        "row_id", *numeric_cols.values(), *date_cols.values(), "failed_columns"
    )
    return typed_df.fillna("", ["failed_columns"])


def incremental_audit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly batches of contacts and return each customer's current data quality state."""
    contacts = read_table(spark, data_dir, "contacts")
    batches = incremental.split_into_monthly_deliveries(contacts, "loaded_at") or [
        incremental.Delivery("empty", contacts)
    ]
    output = OutputFolder(spark, new_scratch_path(spark, "states"))
    states = incremental.merge_quality_states(
        output, batches, suite(spark, data_dir), CONTACT_KEY, LOAD_ORDER
    )
    return states.select(
        CONTACT_KEY, "row_id", "loaded_at", "violated_rules", "versions", "ever_flagged"
    )


def incremental_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each month's shipments against cumulative IQR bounds, storing history only as quantile sketches."""
    shipments = read_table(spark, data_dir, "shipments")
    batches = incremental.split_into_monthly_deliveries(
        shipments, "order_date", undated_first=True
    )
    outlier_rules = [rules.outlier(f"usual_{name}", name) for name in FENCED_MEASURES]
    output = OutputFolder(spark, new_scratch_path(spark, "fences"))
    results = run_running_audit(
        output,
        batches or [incremental.Delivery("empty", shipments.limit(0))],
        outlier_rules,
    )
    return results.where(col("total_rows") > 0).select(
        col("delivery").try_cast("date").alias("order_month"),
        "column_name",
        "finite_count",
        "q1",
        "q3",
        "low_fence",
        "high_fence",
        "total_rows",
        "failure_count",
        "passed",
    )


def cumulative_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative shipment audit results by month, using that month's rows and stored keys, moments and counts.

    Applies all approved rules except outlier rules, which ``incremental_outlier_audit`` covers.
    """
    shipments = read_table(spark, data_dir, "shipments")
    batches = incremental.split_into_monthly_deliveries(
        shipments, "order_date", undated_first=True
    )
    approved_rules = [
        rule
        for rule in suite(spark, data_dir, "shipments_v1")
        if rule.rule_type != rules.OUTLIER
    ]
    output = OutputFolder(spark, new_scratch_path(spark, "verdicts"))
    results = run_cumulative_audit(
        output, batches or [incremental.Delivery("undated", shipments)], approved_rules
    )
    month = col("delivery").try_cast("date").alias("order_month")
    return results.where(col("total_rows") > 0).select(
        month,
        "rule_id",
        "rule_type",
        "total_rows",
        "failure_count",
        "metric_value",
        "passed",
    )
