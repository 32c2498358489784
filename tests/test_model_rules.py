"""Tests for audits with LLM-generated rules and the evidence sent to the model. Rules defined here are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from itertools import zip_longest

import pytest
from pyspark.sql.functions import lit

from rowproof import OutputFolder, Rule
from rowproof.jobs.catalog_audit import select_first_valid_rule_lists, run_catalog_audit
from rowproof.jobs.replies import run_rule_load
from rowproof.jobs.rule_import import run_imported_audit, run_rule_import
from rowproof.operators import joins
from rowproof.operators.evidence import build_evidence_documents
from rowproof.operators.many_datasets import Datasets
from rowproof.plans.rules import rules_to_df
from rowproof.queries import model_replies
from rowproof.sources.tables import read_table
from tests.plain_conditions import violations
from tests.support import create_df, collect_sorted_rows, read_table_rows

CATALOG_SCHEMA = "column_id bigint, dataset_id bigint, column_name string, sample_values array<string>"
RULE_SCHEMA = "dataset_id bigint, rule_id string, rule_type string, target_columns array<string>, rule_condition string"
TYPED_CASES = {
    "col('x') > 0": ("ok", 1),
    "col('x') <= 1e308": ("ok", 1),
    "col('x') == col('x')": ("ok", 0),
    "col('n') == 9007199254740993": ("ok", 2),
    "col('n').between(-1.5, 3) & (col('x') > col('n'))": ("ok", 2),
    "col('day') >= '2024-02-29'": ("ok", 1),
    "~(col('day') == col('day')) | col('tags').isNull()": ("ok", 1),
    "col('code') > 5": ("ok", 2),
    "col('day') > '2025-02-29'": ("wrong_type", None),
    "col('day') > '20250101'": ("wrong_type", None),
    "col('day') > 0": ("wrong_type", None),
    "col('day').isin('2024-02-29')": ("wrong_type", None),
    "col('x') == '1'": ("wrong_type", None),
    "col('code') < col('n')": ("wrong_type", None),
    "col('code').isNull() | col('n').rlike('1')": ("wrong_type", None),
    "col('tags') == col('tags')": ("wrong_type", None),
    "col('n').rlike('(')": ("broken_pattern", None),
}


@pytest.fixture
def typed(spark):
    rows = [
        (2**53 + 1, 0.5, dt.date(2024, 2, 29), "7", ["a"], 0),
        (2**53, -0.0, dt.date(2024, 2, 28), "x", None, 0),
        (3, math.nan, None, "5", [], 0),
        (None, None, None, None, None, 0),
    ]
    schema = "n bigint, x double, day date, code string, tags array<string>, violation_condition_1 int"
    return create_df(spark, schema, *rows)


def _create_rules_df(spark, conditions: list[str | None]):
    return rules_to_df(
        spark,
        [
            Rule(f"r{i}", "range_check", ("x",), condition)
            for i, condition in enumerate(conditions)
        ],
    )


def test_imported_audit_compares_by_value_and_rejects_type_mismatches(
    spark, typed, out
):
    rules_df = _create_rules_df(
        spark, [*TYPED_CASES, "col('x') > 0", "col('X') > 0", "x > 0", None]
    )
    conditions = run_imported_audit(
        rules_df, typed, out, conditions_per_table=5
    ).collect()
    assert {
        row["rule_condition"]: (row["status"], row["failure_count"])
        for row in conditions
    } == TYPED_CASES
    output = OutputFolder(spark, out)
    audits = {
        name: [row.asDict() for row in output.current(name).collect()]
        for name in ("audit", "audit_2")
    }
    for row in (row for row in conditions if row["status"] == "ok"):
        audit_rows = audits[row["audit_table"]]
        assert [audit_row[row["flag"]] for audit_row in audit_rows] == violations(
            row["rule_condition"], audit_rows
        )
    assert output.current("quarantine").groupBy("reason").count().count() == 5
    assert output.current("quarantine").count() == 12


def test_rule_import_counts_failures_on_typed_columns(spark, typed, out):
    conditions_df, _, _ = run_rule_import(
        _create_rules_df(spark, list(TYPED_CASES)), typed, out
    )
    counts = dict(collect_sorted_rows(conditions_df, "rule_condition", "failure_count"))
    assert counts == {condition: count for condition, (_, count) in TYPED_CASES.items()}


def test_shipment_failure_counts_match_python_reference(spark, sample_dir):
    shipments = read_table_rows(sample_dir, "shipments")
    audit_df = model_replies.audit_imported_rules(spark, sample_dir)
    counts = dict(
        collect_sorted_rows(
            audit_df.where("status = 'ok'"), "rule_condition", "failure_count"
        )
    )
    assert counts and counts == {
        condition: sum(violations(condition, shipments)) for condition in counts
    }


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_each_dataset_is_audited_with_its_own_rules(
    spark, out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    columns = [
        (2, 1, "a", ["9"] * 5),
        (1, 1, "a", ["1", "x", None, "1"]),
        (3, 1, "b", ["1", "y"]),
        (4, 1, None, []),
    ]
    columns += [(5, 2, "a", None), (6, 3, "a", [str(i % 10) for i in range(5000)])]
    cases = [
        (1, "regex", ["a"], "col('a').isNotNull()", ("ok", 5, 2, False)),
        (
            1,
            "regex",
            ["a"],
            "col('a').between(0, 1.5) | (col('a') >= col('b'))",
            ("ok", 5, 1, True),
        ),
        (
            1,
            "regex",
            ["b"],
            "~col('a').isin('x', 'z') & col('b').rlike(r'^\\d')",
            ("ok", 5, 1, True),
        ),
        (1, "uniqueness", ["a", "b", "a"], "anything (", ("ok", 5, 1, True)),
        (
            1,
            "uniqueness",
            ["c"],
            "col('a').isNull()",
            ("unknown_column", 5, None, None),
        ),
        (1, "regex", ["c"], "a > 0", ("unsupported", 5, None, None)),
        (1, "regex", ["c"], "col('c').rlike('[')", ("broken_pattern", 5, None, None)),
        (1, "regex", ["a"], "col('A').isNull()", ("unknown_column", 5, None, None)),
        (1, "regex", ["A"], "col('a').isNull()", ("unknown_column", 5, None, None)),
        (2, "regex", ["a"], "col('a') != ''", ("ok", 0, 0, None)),
        (2, "uniqueness", ["a"], "", ("ok", 0, 0, None)),
        (3, "regex", ["a"], "col('a') < 7", ("ok", 5000, 1500, False)),
        (3, "uniqueness", ["a"], "", ("ok", 5000, 4990, False)),
        (4, "regex", ["a"], "col('a').isNull()", None),
    ]
    rules_df = create_df(
        spark,
        RULE_SCHEMA,
        *[
            (dataset_id, f"r{i}", *rule)
            for i, (dataset_id, *rule, _) in enumerate(cases)
        ],
    )
    datasets = Datasets.from_catalog(create_df(spark, CATALOG_SCHEMA, *columns))
    summary_df = run_catalog_audit(
        datasets, rules_df.withColumn("threshold", lit(0.2)), out
    )
    assert {row[1]: row[2:] for row in summary_df.collect()} == {
        f"r{i}": case[-1] for i, case in enumerate(cases) if case[-1]
    }
    flags_df = OutputFolder(spark, out).current("flags")
    assert collect_sorted_rows(
        flags_df.where("rule_id = 'r0'"), "row_number", "violation"
    ) == list(enumerate([0, 0, 1, 0, 1], 1))
    assert flags_df.count() == 3 * 5 + 5000


def test_catalog_audit_matches_python_reference(spark, sample_dir, out):
    replies_df = read_table(spark, sample_dir, "catalog_replies").where(
        "stage = 'rules'"
    )
    accepted_rules = defaultdict(list)
    catalog = defaultdict(list)
    for rule in run_rule_load(replies_df, out)[0].collect():
        accepted_rules[rule["dataset_id"]].append(rule)
    for entry in sorted(
        read_table_rows(sample_dir, "catalog_columns"),
        key=lambda entry: -entry["column_id"],
    ):
        catalog[entry["dataset_id"]].append(
            (entry["column_name"], entry["sample_values"] or [])
        )

    results = {
        row[:2]: row[2:]
        for row in model_replies.catalog_audit(spark, sample_dir).collect()
    }
    assert {status for status, *_ in results.values()} == {
        "ok",
        "unsupported",
        "broken_pattern",
        "unknown_column",
    }
    for dataset_id in accepted_rules.keys() & catalog.keys():
        names, samples = zip(*catalog[dataset_id])
        rows = [dict(zip(names, values)) for values in zip_longest(*samples)]
        first_reply_key = min(
            (rule["attempt"], rule["reply_id"]) for rule in accepted_rules[dataset_id]
        )
        for rule in (
            rule
            for rule in accepted_rules[dataset_id]
            if rule["reply_id"] == first_reply_key[1]
        ):
            status, *metrics = results.pop((dataset_id, rule["rule_id"]))
            failure_count = None
            if status == "ok" and rule["rule_type"] == "uniqueness":
                failure_count = len(rows) - len(
                    {
                        tuple(row[name] for name in rule["target_columns"])
                        for row in rows
                    }
                )
            elif status == "ok":
                failure_count = sum(violations(rule["rule_condition"], rows))
            passed = (
                failure_count / len(rows) <= rule["threshold"]
                if rows and status == "ok"
                else None
            )
            assert metrics == [len(rows), failure_count, passed], rule
    assert not results


def test_catalog_audit_returns_no_rows_for_empty_catalog(spark, out):
    rules_df = create_df(
        spark, RULE_SCHEMA + ", threshold double, attempt int, reply_id bigint"
    )
    assert run_catalog_audit(
        Datasets.from_catalog(create_df(spark, CATALOG_SCHEMA)),
        select_first_valid_rule_lists(rules_df),
        out,
    ).isEmpty()


def test_evidence_preserves_types_nulls_and_sample_order(spark):
    schema = "id int, x double, at timestamp_ntz, day date, place struct<city:string>, tags array<string>, `a.b` string"
    edge_case_row = (
        0,
        math.nan,
        dt.datetime(2025, 3, 9, 2, 30, 0, 5),
        dt.date(1, 1, 1),
        {"city": None},
        [None, "a"],
        '"\n',
    )
    rows = [
        (None, -math.inf, *[None] * 5),
        edge_case_row,
        *[(n, 0.0 * (-1) ** n, *edge_case_row[2:]) for n in range(40, 2, -1)],
    ]
    df = create_df(spark, schema, *rows).repartition(3)
    full_doc, empty_doc = sorted(
        build_evidence_documents({"full": df, "empty": df.limit(0)}).collect()
    )
    types = [column["data_type"] for column in full_doc["columns"]]
    assert types == ["int", "double", "timestamp", "date", "struct", "array", "string"]
    assert [
        (c["null_ratio"], c["distinct_ratio"]) for c in full_doc["columns"][:2]
    ] == [(1 / 40, 1.0), (0.0, 3 / 40)]
    samples = [json.loads(column["rules_sample"]) for column in full_doc["columns"]]
    assert samples[0] == [None, 0, *range(3, 21)] and samples[1][:2] == [
        "-Infinity",
        "NaN",
    ]
    assert [values[1] for values in samples[2:]] == [
        "2025-03-09T02:30:00.000005",
        "0001-01-01",
        *edge_case_row[4:],
    ]
    assert [
        json.loads(column["metadata_sample"]) for column in full_doc["columns"]
    ] == [s[:10] for s in samples]
    assert [
        tuple(json.loads(record).values()) for record in full_doc["sample_records"]
    ] == list(zip(*samples))
    assert (
        full_doc["row_count"],
        empty_doc["row_count"],
        empty_doc["columns"][0][3:],
    ) == (40, 0, (None, None, "[]", "[]"))
