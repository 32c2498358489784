"""Tests that cumulative audit results match a full audit without rereading earlier deliveries."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql.functions import col

from rowproof import OutputFolder, RuleError, apply_dq_rules, rules
from rowproof.cli import FAILED, PASSED, main
from rowproof.jobs import cumulative_audit
from rowproof.jobs.cumulative_audit import run_cumulative_audit
from rowproof.jobs.incremental import Delivery
from rowproof.operators.value_store import StoreLayout
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def test_cumulative_results_match_full_audit_after_each_delivery(spark, out):
    rng = random.Random(1)
    schema = "value int, `key.rows` string, a double, b double"
    dq_rules = [
        rules.completeness("filled", ["value"]),
        rules.expression("ordered", ["a", "b"], col("a") < col("b")),
        rules.uniqueness("single", ["value"]),
        rules.uniqueness("pair", ["value", "key.rows"]),
        rules.correlation("follows", "b", "a", 0.5, 1.0),
    ]

    def generate_row(shift: int) -> tuple:
        a = rng.choice([None, math.nan, *[rng.gauss(3 * shift, 1)] * 8])
        return (
            rng.choice([None, *range(25)]),
            rng.choice([None, "", "null"]),
            a,
            rng.gauss(3 * shift, 1),
        )

    all_rows, processed = [], []
    for index, size in enumerate([0, 20, 30]):
        rows = [generate_row(index) for _ in range(size)]
        all_rows += rows
        delivery = Delivery(f"d{index}", create_df(spark, schema, *rows))
        summary = run_cumulative_audit(
            OutputFolder(spark, out),
            [*processed, delivery],
            dq_rules,
            StoreLayout(8, 2),
        )
        expected_df = apply_dq_rules(
            create_df(spark, schema, *all_rows), None, dq_rules
        ).summary
        assert_same_rows(
            collect_sorted_rows(
                summary.where(col("delivery") == delivery.name).drop("delivery")
            ),
            collect_sorted_rows(expected_df),
        )
        processed.append(
            delivery._replace(
                rows=delivery.rows.where("raise_error('read again') IS NULL")
            )
        )
        dq_rules.reverse()
    assert OutputFolder(spark, out).appended("audit").count() == len(all_rows)


def test_key_equality_is_consistent_within_and_across_deliveries(spark, out):
    def make_delivery(name: str, *keys: tuple) -> Delivery:
        df = create_df(spark, "micros bigint, key_rows double", *keys)
        return Delivery(
            name, df.selectExpr("timestamp_micros(micros) AS moment", "key_rows")
        )

    deliveries = [
        make_delivery("may", (1, -0.0), (2, math.nan), (3, None), (3, None)),
        make_delivery("june", (1, 0.0), (2, math.nan), (4, None)),
    ]
    output = OutputFolder(spark, out)
    summary = run_cumulative_audit(
        output, deliveries, [rules.uniqueness("key", ["moment", "key_rows"])]
    )
    assert collect_sorted_rows(summary, "delivery", "total_rows", "failure_count") == [
        ("june", 7, 3),
        ("may", 4, 1),
    ]
    assert collect_sorted_rows(
        output.appended("repeated_keys"), "delivery", "key", "key_rows", "seen_before"
    ) == [
        ("june", '{"moment":"1970-01-01T00:00:00.000001Z","key_rows":0.0}', 1, True),
        ("june", '{"moment":"1970-01-01T00:00:00.000002Z","key_rows":"NaN"}', 1, True),
        ("may", '{"moment":"1970-01-01T00:00:00.000003Z","key_rows":null}', 2, False),
    ]


def test_failed_delivery_does_not_commit_keys(spark, out, monkeypatch):
    deliveries = [Delivery("may", spark.range(5))]
    dq_rules = [rules.uniqueness("key", ["id"])]

    def raise_disk_full(*_: object) -> None:
        raise OSError("No space left on device")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(cumulative_audit, "judge_counts", raise_disk_full)
        run_cumulative_audit(OutputFolder(spark, out), deliveries, dq_rules)
    summary = run_cumulative_audit(OutputFolder(spark, out), deliveries, dq_rules)
    assert collect_sorted_rows(summary, "total_rows", "failure_count") == [(5, 0)]


def test_allows_threshold_changes_but_rejects_rule_definition_changes(spark, out):
    def audit_delivery(name: str, *dq_rules: rules.Rule):
        return run_cumulative_audit(
            OutputFolder(spark, out), [Delivery(name, spark.range(4))], dq_rules
        )

    positive_rule = rules.in_range("positive", "id", low=1)
    audit_delivery("may", positive_rule)
    for changed_rules, expected_error in [
        (
            [rules.in_range("positive", "id", low=2)],
            "other rules or key types: positive",
        ),
        (
            [positive_rule, rules.uniqueness("key", ["id"])],
            "other rules or key types: key",
        ),
        ([positive_rule, rules.outlier("usual", "id")], "running audit: usual"),
    ]:
        with pytest.raises(RuleError, match=expected_error):
            audit_delivery("june", *changed_rules)
    summary = audit_delivery(
        "june", rules.in_range("positive", "id", low=1, threshold=0.25)
    )
    assert collect_sorted_rows(summary, "delivery", "failure_count", "passed") == [
        ("june", 2, True),
        ("may", 1, False),
    ]


def test_cli_detects_duplicate_key_from_earlier_file(spark, tmp_path, out):
    (tmp_path / "rules.json").write_text(
        json.dumps([rules.uniqueness("key", ["id"]).to_record()])
    )
    for name, body, exit_code in (
        ("may.csv", "id\n1\n2\n", PASSED),
        ("june.csv", "id\n2\n3\n", FAILED),
    ):
        (tmp_path / name).write_text(body)
        assert (
            main(
                [
                    "audit-so-far",
                    str(tmp_path / name),
                    str(tmp_path / "rules.json"),
                    out,
                ]
            )
            == exit_code
        )
