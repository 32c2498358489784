"""Tests for physical plans: single scans, column pruning, no Python UDFs and no unnecessary shuffles."""

from __future__ import annotations

import re

import pytest

from rowproof import (
    apply_dq_rules,
    describe_dataset,
    generate_rules,
    rules,
    table_profile,
)
from rowproof.operators import catalog, replies
from rowproof.operators import rows as row_operators
from rowproof.operators.profile import profile_by_group
from rowproof.queries.tables import CONTACT_COLUMNS
from rowproof.sources.tables import read_table
from tests.support import physical_plan


def _count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", physical_plan(df), re.MULTILINE))


@pytest.fixture
def contacts(spark, sample_dir):
    return read_table(spark, sample_dir, "contacts")


def test_row_rule_summary_scans_once_with_column_pruning(contacts):
    row_rules = [
        rules.completeness("a", ["email"]),
        rules.regex("b", "phone", "1"),
        rules.regex("c", "email", "@"),
    ]
    audit = apply_dq_rules(contacts, None, row_rules)
    assert _count_plan_nodes(audit.summary, "Scan parquet") == 1
    assert "ReadSchema: struct<email:string,phone:string>" in physical_plan(
        audit.summary
    )
    assert "Python" not in physical_plan(audit.summary)
    assert _count_plan_nodes(audit.rows, "Exchange") == 0


def test_table_profile_scans_once_for_all_columns(contacts):
    assert _count_plan_nodes(table_profile(contacts), "Scan parquet") == 1
    assert _count_plan_nodes(table_profile(contacts), "Exchange") == 2


def test_null_filter_is_pushed_down(contacts):
    assert "PushedFilters: [IsNull(email)]" in physical_plan(
        row_operators.filter_nulls(contacts, "email")
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(contacts):
    top_n_df = row_operators.top_n_per_group(
        contacts, ["source_id"], ["row_id"], 20, "place"
    )
    assert "row_number(), 20, Partial" in physical_plan(top_n_df)


def test_reply_validation_and_rule_recommendation_do_not_shuffle(spark, sample_dir):
    replies_df = read_table(spark, sample_dir, "model_replies")
    recommended_df = catalog.recommend_column_rules(
        read_table(spark, sample_dir, "catalog_columns")
    )
    for df in (
        replies.check_metadata_replies(replies_df),
        replies.check_rule_replies(replies_df),
        recommended_df,
    ):
        assert _count_plan_nodes(df, "Exchange") == 0


def test_reading_small_table_does_not_shuffle(contacts):
    assert _count_plan_nodes(contacts, "Exchange") == 0


def test_profile_by_group_ranks_without_global_window(contacts):
    assert (
        _count_plan_nodes(profile_by_group(contacts, "row_id", ["email"]), "Window")
        == 0
    )


def test_metadata_and_rule_generation_scan_string_table_twice(spark, contacts):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    string_df = contacts.select(*CONTACT_COLUMNS).coalesce(1)
    instrumented_df = string_df.mapInArrow(count_scans, string_df.schema)
    assert generate_rules(
        instrumented_df, describe_dataset(instrumented_df, "contacts"), outliers=True
    )
    assert scan_count.value == 2
