"""Tests for rule semantics, rule list validation and per-rule error isolation."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, current_date, lit

from rowproof import Rule, RuleError, apply_dq_rules, describe_dataset, rules
from rowproof.functions import patterns
from rowproof.functions.text import shape
from rowproof.operators import checks, inference, outliers, trials
from rowproof.plans.metadata import (
    ColumnDescription,
    DatasetDescription,
    Recommendation,
)
from rowproof.plans.validation import isolate_errors
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def items(spark):
    rows = [
        (1, "a", 1.0),
        (2, "a", 1.0),
        (3, None, 1.0),
        (4, None, 1.0),
        (5, "b", None),
    ]
    return create_df(spark, "id int, x string, y double", *rows)


def _get_failure_counts(df, *dq_rules: Rule) -> dict[str, int]:
    return dict(
        collect_sorted_rows(
            apply_dq_rules(df, None, dq_rules).summary, "rule_id", "failure_count"
        )
    )


def test_nulls_only_violate_completeness_rules(items):
    audit = apply_dq_rules(
        items,
        None,
        [rules.regex("match", "x", "a"), rules.completeness("filled", ["x"])],
    )
    assert audit.rows.columns == ["id", "x", "y", "violation_match", "violation_filled"]
    assert [row[3:] for row in collect_sorted_rows(audit.rows)] == [
        (0, 0),
        (0, 0),
        (0, 1),
        (0, 1),
        (1, 0),
    ]


def test_uniqueness_treats_null_keys_as_equal(items):
    dq_rules = [
        rules.uniqueness("one", ["x"]),
        rules.uniqueness("two", ["x", "y"]),
        rules.uniqueness("id", ["id", "id"]),
    ]
    assert _get_failure_counts(items, *dq_rules) == {"one": 2, "two": 2, "id": 0}


def test_failure_ratio_equal_to_threshold_passes(items):
    dq_rules = [
        rules.regex(rule_id, "x", "a", threshold=threshold)
        for rule_id, threshold in (("at", 0.2), ("below", 0.19))
    ]
    summary_df = apply_dq_rules(items, None, dq_rules).summary
    assert collect_sorted_rows(summary_df, "rule_id", "passed") == [
        ("at", True),
        ("below", False),
    ]


def test_correlation_result_is_null_for_constant_column(items):
    summary_df = apply_dq_rules(
        items, None, [rules.correlation("r", "id", "y", 0.5, 1)]
    ).summary
    assert collect_sorted_rows(
        summary_df, "total_rows", "failure_count", "metric_value", "passed"
    ) == [(5, 0, None, None)]


def test_perfect_correlation_does_not_exceed_one(spark):
    linear_df = spark.range(1000).selectExpr("id * 0.1D AS a", "id * 0.3D + 7 AS b")
    assert checks.check_correlation(linear_df, {("a", "b"): (0.99, 1.0)}).first()[
        "passed"
    ]


def test_quartiles_are_computed_per_outlier_rule(spark):
    df = create_df(
        spark,
        "a double, b double",
        *[(float(n), n * 100.0) for n in range(10)],
        (99.0, 99.0),
        (math.nan, None),
    )
    dq_rules = [
        rules.outlier("a", "a"),
        rules.completeness("c", ["b"]),
        rules.outlier("b", "b"),
    ]
    assert apply_dq_rules(df, None, dq_rules).rows.columns == [
        "a",
        "b",
        "violation_a",
        "violation_c",
        "violation_b",
    ]
    assert _get_failure_counts(df, *dq_rules) == {"a": 2, "b": 0, "c": 1}


def test_column_names_and_rule_ids_with_special_characters_are_quoted(spark):
    names = ["list price", "Sales.Region", "tick`s", "select", "it's"]
    df = create_df(
        spark,
        "a string, b string, c string, d string, e string",
        ("1", None, "x", "y", "z"),
    ).toDF(*names)
    dq_rules = [
        rules.completeness("no. {1}", names),
        rules.regex("it's", "tick`s", r"^\d'"),
    ]
    assert _get_failure_counts(df, *dq_rules, rules.uniqueness("k", names)) == {
        "no. {1}": 1,
        "it's": 1,
        "k": 0,
    }


def test_missing_regex_pattern_falls_back_to_metadata(items):
    recommendation = Recommendation("regex", "^a", "high", "Starts with a")
    metadata = DatasetDescription(
        "items",
        False,
        "unknown",
        (ColumnDescription("x", "text", None, (recommendation,)),),
    )
    summary_df = apply_dq_rules(
        items, metadata, [Rule("r", "regex", ("x",), None)]
    ).summary
    assert summary_df.first()["failure_count"] == 1


@pytest.mark.parametrize(
    ("refused", "complaint"),
    [
        ([], "no rules"),
        ([rules.completeness("r", ["x"]), rules.uniqueness("R", ["x"])], "repeated"),
        ([Rule("r", "telepathy", ("x",), "x = 'a'")], "Unknown rule type"),
        ([rules.completeness("r", ["x"], severity="urgent")], "Unknown severity"),
        ([rules.completeness("r", ["x"], threshold=5)], "threshold"),
        ([rules.uniqueness("r", ["x", "fax"])], "No such column: fax"),
        ([rules.in_range("r", "x", low=0)], "numeric"),
        ([rules.outlier("r", "x")], "numeric"),
        ([rules.correlation("r", "x", "y", 0, 1)], "numeric"),
        ([rules.expression("r", ["x"], "length(x)")], "not boolean"),
        ([rules.expression("r", ["x"], "col('x').isNotNull()")], "SYNTAX"),
        ([rules.expression("r", ["x"], "x = 'a') OR (true")], "SYNTAX"),
        ([rules.expression("r", ["x"], "x IS NULL AS missing")], "SYNTAX"),
        ([rules.expression("r", ["x"], "count(*) > 1")], "AGGREGATE"),
        ([rules.expression("r", ["x"], "id IN (SELECT 1)")], "(?i)subquery"),
        (
            [
                rules.expression(
                    "r", ["x"], "reflect('java.lang.System', 'getenv', 'HOME') = x"
                )
            ],
            "DETERMINISTIC",
        ),
    ],
)
def test_invalid_rule_lists_are_rejected(items, refused, complaint):
    with pytest.raises(RuleError, match=complaint):
        apply_dq_rules(items, None, refused)


def test_runtime_error_in_one_rule_does_not_affect_other_counts(spark):
    df = spark.range(500).selectExpr("id", "IF(id = 499, 'oops', string(id)) AS text")
    conditions = [
        "id < 490",
        "int(text) >= 0",
        "text RLIKE '['",
        "text RLIKE IF(id = 499, '[', '.')",
        "id > 0 -- note",
    ]
    drafts = {
        draft_id: rules.expression("same", ["id"], condition)
        for draft_id, condition in enumerate(conditions)
    }
    report_df = trials.audit_unchecked_rules(df, drafts)
    assert collect_sorted_rows(report_df, "draft_id", "failure_count") == [
        (0, 10),
        (1, None),
        (2, None),
        (3, None),
        (4, 1),
    ]
    assert "CAST_INVALID_INPUT" in report_df.where("draft_id = 1").first()["error_text"]
    assert [
        row["success"]
        for row in trials.dry_run_rules(df, drafts, order_by=["id"]).collect()
    ] == [1, 1, 0, 1, 1]


def test_isolate_errors_propagates_infrastructure_failures(spark, tmp_path):
    # Write dummy text instead of valid Parquet so that the read fails.
    (tmp_path / "part.parquet").write_text("corrupted")
    corrupt_df = spark.read.schema("id int").parquet(str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        isolate_errors(
            ["id > 0"], lambda conditions: corrupt_df.selectExpr(*conditions).collect()
        )


def test_range_check_requires_cast_for_strings_and_tolerates_malformed_values(spark):
    df = create_df(
        spark,
        "price string",
        *[(text,) for text in ("12", "12.5", "0", "free", "12d", "1e999", None)],
    )
    with pytest.raises(TypeError):
        checks.check_range(df, "price", low=0)
    reasons = dict(
        collect_sorted_rows(
            checks.check_range(df, "price", low=0, inclusive=False, cast=True),
            "price",
            "reason",
        )
    )
    assert {text: reason for text, reason in reasons.items() if reason} == {
        "0": "out_of_range",
        "free": "not_a_number",
        "12d": "not_a_number",
    }


@pytest.mark.parametrize(("method", "k"), [("iqr", None), ("zscore", 2)])
def test_outlier_check_requires_cast_for_strings(spark, method, k):
    df = create_df(
        spark,
        "price string",
        *[(text,) for text in (*"123456789", "500", "free", None)],
    )
    with pytest.raises(TypeError):
        outliers.check_outlier(df, "price", method)
    flagged_df = outliers.check_outlier(df, "price", method, k, cast=True).where(
        "violation_outlier = 1"
    )
    assert collect_sorted_rows(flagged_df) == [("500", 1), ("free", 1)]


def test_semantic_types_are_inferred_from_names_values_and_schema(spark):
    # Synthetic test record.
    record = {
        "orderKey": "7",
        "Mobile No": "100-555-0100",
        "fax": "100-555-0100",
        "employer": "A & Co",
        "size": "1.5",
    }
    df = create_df(
        spark, ", ".join(f"`{name}` string" for name in record), tuple(record.values())
    )
    df = df.withColumns({"born": current_date(), "blank": lit(None).cast("string")})
    inferred_df = inference.infer_semantic_types(df, overrides={"size": "code"})
    assert dict(collect_sorted_rows(inferred_df, "column_name", "semantic_type")) == {
        "orderKey": "identifier",
        "Mobile No": "phone",
        "fax": "text",
        "employer": "company",
        "size": "code",
        "born": "date",
        "blank": "unknown",
    }


def test_column_name_overrides_inferred_text_type_only_for_pii(spark):
    df = create_df(
        spark,
        "invoice_number string, phone string, due_date string",
        ("INV-1", "n/a", None),
    )
    column_descriptions = describe_dataset(df, "invoices").columns
    assert [(c.semantic_type, c.pii_category) for c in column_descriptions] == [
        ("text", None),
        ("phone", "direct_identifier"),
        ("date", None),
    ]


@pytest.mark.parametrize("condition", ["id + 1", col])
def test_non_boolean_expression_is_rejected(items, condition):
    with pytest.raises(RuleError, match="not boolean"):
        checks.check_expression(
            items, condition if isinstance(condition, str) else condition("id")
        )


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text("aA9é١ .-\\[]^\n", max_size=5), min_size=1, max_size=12))
def test_shape_pattern_matches_exactly_the_values_with_that_shape(spark, values):
    shapes_df = create_df(
        spark, "value string", *[(value,) for value in values]
    ).withColumn("shape", shape(col("value")))
    target_shape = shapes_df.first()["shape"]
    matches_df = shapes_df.withColumn(
        "matched", patterns.matches(col("value"), patterns.shape_pattern(target_shape))
    )
    assert all(
        row["matched"] == (row["shape"] == target_shape) for row in matches_df.collect()
    )


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "", "a", "b"]),
            st.sampled_from([None, -1.0, 1.0, math.nan]),
        )
    )
)
def test_audit_preserves_row_count_and_violation_counts_match_summary(spark, values):
    dq_rules = [
        rules.completeness("filled", ["x", "y"]),
        rules.regex("a", "x", "a"),
        rules.in_range("low", "y", high=0),
    ]
    audit = apply_dq_rules(
        create_df(spark, "x string, y double", *values).repartition(3), None, dq_rules
    )
    rows = audit.rows.collect()
    assert len(rows) == len(values)
    violation_counts = {
        rule.rule_id: sum(row[rule.flag] for row in rows) for rule in dq_rules
    }
    assert violation_counts == dict(
        collect_sorted_rows(audit.summary, "rule_id", "failure_count")
    )
