"""Tests for rules defined by custom code or parameters, and for checks preserving their input columns."""

from __future__ import annotations

import json
import math
import re
import statistics
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, rand, rank

from rowproof import (
    OutputFolder,
    Rule,
    RuleError,
    apply_dq_rules,
    rules,
    run_audit,
    run_auto_audit,
    vectorised,
)
from rowproof.cli import FAILED, REFUSED, main
from rowproof.operators import checks, outliers, trials
from rowproof.queries import audits, audits_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    physical_plan,
    collect_sorted_rows,
    read_table_rows,
)

PRICES = [*"123456789", "500", "free", "1e999", "7\n", None]


@vectorised
def is_palindrome(words: pd.Series) -> pd.Series:
    return words.map(lambda word: word == word[::-1])


@pytest.fixture
def items(spark):
    rows = [
        (1, "level", "3"),
        (2, "lever", "0"),
        (3, None, "x"),
        (4, "noon", None),
        (5, "ab", "-1.5e0"),
    ]
    return create_df(spark, "id int, word string, price string", *rows).repartition(2)


def _get_failure_counts(df, *dq_rules: Rule) -> dict[str, int]:
    return dict(
        collect_sorted_rows(
            apply_dq_rules(df, None, dq_rules).summary, "rule_id", "failure_count"
        )
    )


def _mixed_rules() -> list[Rule]:
    return [
        rules.expression("sql", ["id"], "id < 5"),
        rules.expression("column", ["word"], length("word") > 4),
        rules.expression(
            "function", ["id", "word"], lambda item_id, word: length(word) > item_id
        ),
        rules.expression("pandas", ["word"], is_palindrome),
        rules.in_range("positive", "price", low=0, inclusive=False, cast=True),
        rules.outlier("usual", "price", k=1, method="zscore", cast=True),
    ]


MIXED_FAILURE_COUNTS = {
    "sql": 1,
    "column": 2,
    "function": 2,
    "pandas": 2,
    "positive": 3,
    "usual": 2,
}


def test_audit_evaluates_mixed_rule_types_in_one_scan(spark, items, tmp_path):
    items.write.parquet(str(tmp_path / "items"))
    audit = apply_dq_rules(
        spark.read.parquet(str(tmp_path / "items")), None, _mixed_rules()
    )
    assert (
        dict(collect_sorted_rows(audit.summary, "rule_id", "failure_count"))
        == MIXED_FAILURE_COUNTS
    )
    assert collect_sorted_rows(audit.rows.where("id = 3")) == [
        (3, None, "x", 0, 0, 0, 0, 1, 1)
    ]
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan parquet|ArrowEvalPython|Exchange)",
        physical_plan(audit.rows),
        re.MULTILINE,
    )
    assert plan_nodes == ["Scan parquet", "ArrowEvalPython"]


def test_dry_run_on_sample_supports_dataframe_bound_columns(items):
    drafts = {
        1: rules.expression("long", ["word"], length(items.word) > items["id"]),
        2: rules.expression("broken", ["price"], items.price.cast("int") > 0),
        3: rules.expression("pandas", ["word"], is_palindrome(items.word)),
    }
    sample_results, full_results = (
        trials.dry_run_rules(items, drafts, n, order_by=["id"]) for n in (2, None)
    )
    assert collect_sorted_rows(sample_results, "draft_id", "failure_count") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(full_results, "draft_id", "failure_count") == [
        (1, 2),
        (2, None),
        (3, 2),
    ]
    trials.require_runnable(items, [drafts[1], drafts[3]])
    with pytest.raises(RuleError, match="broken: .CAST_INVALID_INPUT"):
        trials.require_runnable(items, [drafts[2]])


def test_sample_rows_do_not_rescan_source(spark, items, tmp_path):
    items.write.parquet(str(tmp_path / "items"))
    assert "parquet" not in physical_plan(
        trials.fetch_sample_rows(spark.read.parquet(str(tmp_path / "items")))
    )


def test_rules_round_trip_through_json_and_dataframe(spark, items, out):
    dq_rules = _mixed_rules()
    predicates = {rule.code.name: rule.code.predicate for rule in dq_rules if rule.code}
    assert list(predicates) == ["column", "function", "is_palindrome"]
    run_audit(items, None, dq_rules, out)
    records = OutputFolder(spark, out).latest().read_json("rules")
    assert [Rule.from_record(record, predicates) for record in records] == dq_rules
    assert [
        Rule.from_record(row.asDict(), predicates)
        for row in rules.rules_to_df(spark, dq_rules).collect()
    ] == dq_rules
    with pytest.raises(RuleError, match="No code named 'is_palindrome'"):
        apply_dq_rules(items, None, [Rule.from_record(record) for record in records])


def _make_draft_rule(rule_type: str, params: object, **overrides: object) -> Rule:
    record = {
        "rule_id": "r",
        "rule_type": rule_type,
        "target_columns": ["price"],
        "params": params,
    }
    return Rule.from_record(record | overrides)


def test_rule_can_be_defined_by_params_only(items):
    assert _get_failure_counts(
        items, _make_draft_rule("range_check", {"high": 0, "cast": True})
    ) == {"r": 2}
    assert _get_failure_counts(
        items, _make_draft_rule("regex", {"pattern": r"^\d\z"})
    ) == {"r": 2}


@pytest.mark.parametrize(
    ("refused", "complaint"),
    [
        (lambda: _make_draft_rule("range_check", {"low": 0}), "param cast"),
        (lambda: _make_draft_rule("outlier", {"method": "zscore"}), "numeric"),
        (lambda: _make_draft_rule("range_check", {"low": 2, "high": 1}), "above"),
        (
            lambda: _make_draft_rule("range_check", {"low": "0 OR true"}),
            "neither a number",
        ),
        (
            lambda: _make_draft_rule("range_check", {"lowest": 0}),
            "Unknown params: lowest",
        ),
        (lambda: _make_draft_rule("outlier", {"method": "guess"}), "Unknown method"),
        (lambda: _make_draft_rule("completeness", {"low": 0}), "take params"),
        (
            lambda: _make_draft_rule(
                "range_check", {"low": 0, "cast": True}, condition="price > 5"
            ),
            "disagree",
        ),
        (
            lambda: _make_draft_rule(
                "range_check", {"low": 0}, target_columns=["id", "price"]
            ),
            "one target",
        ),
        (lambda: rules.expression("r", ["id"], col("id") + 1), "not boolean"),
        (lambda: rules.expression("r", ["id"], col("fax").isNull()), "UNRESOLVED"),
        (lambda: rules.expression("r", ["id"], F.max("id") > 1), "AGGREGATE"),
        (
            lambda: rules.expression(
                "r", ["id"], rank().over(Window.orderBy("id")) > 1
            ),
            "(?i)window",
        ),
        (lambda: rules.expression("r", ["id"], rand() > 0.5), "DETERMINISTIC"),
        (
            lambda: rules.expression("r", ["id"], lambda a, b: a > b),
            "cannot be applied",
        ),
        (lambda: rules.expression("r", ["id"], lambda item_id: True), "not a column"),
        (
            lambda: Rule("r", "outlier", ("id",), col("id") > 0),
            "cannot be given as code",
        ),
    ],
)
def test_rejects_invalid_params_and_code(items, refused, complaint):
    with pytest.raises(RuleError, match=complaint):
        apply_dq_rules(items, None, [refused()])


def test_full_dry_run_finds_failures_missed_by_sample(spark):
    @vectorised
    def is_small(values: pd.Series) -> pd.Series:
        return values.map(int) < 100

    df = spark.range(500).selectExpr(
        "id",
        "IF(id = 499, 'oops', string(id)) AS text",
        "IF(id < 20, id, -id) AS other",
    )
    drafts = [
        rules.expression("same", ["text"], is_small),
        rules.expression("same", ["id"], col("id") < 490),
        rules.expression("same", ["id"], col("id") < 10),
        rules.in_range("same", "text", high=400, cast=True),
        rules.outlier("same", "text", cast=True),
        rules.correlation("same", "id", "other", 0.9, 1),
        _make_draft_rule("outlier", {"k": -1}),
    ]
    sample_results, full_results = (
        trials.dry_run_rules(df, dict(enumerate(drafts)), n, ["id"]).collect()
        for n in (20, None)
    )
    assert [row["failure_count"] for row in sample_results] == [0, 0, 10, 0, 0, 0, None]
    assert [row["failure_count"] for row in full_results] == [
        None,
        10,
        490,
        99,
        1,
        1,
        None,
    ]
    assert full_results[0]["error_text"].startswith("ValueError: invalid literal")


@pytest.mark.parametrize(("method", "k"), [("iqr", None), ("zscore", 2)])
def test_outlier_rules_cast_strings_to_numbers(spark, method, k):
    df = create_df(spark, "price string", *[(price,) for price in PRICES])
    flagged_df = apply_dq_rules(
        df, None, [rules.outlier("r", "price", k, method, cast=True)]
    ).rows
    assert collect_sorted_rows(flagged_df.where("violation_r = 1"), "price") == [
        ("1e999",),
        ("500",),
        ("7\n",),
        ("free",),
    ]


@pytest.mark.parametrize(
    ("values", "failures"),
    [
        ([0.1] * 7, 0),
        ([0.1], 0),
        ([math.nan, -math.inf, None], 2),
        ([1e308] * 30 + [-1e308], 1),
        ([], 0),
    ],
    ids=["equal", "single", "none_finite", "huge", "empty"],
)
def test_outlier_rules_handle_degenerate_columns(spark, values, failures):
    df = create_df(spark, "x double", *[(value,) for value in values])
    dq_rules = [
        rules.outlier(method, "x", method=method) for method in ("iqr", "zscore")
    ]
    assert _get_failure_counts(df, *dq_rules) == {"iqr": failures, "zscore": failures}


@pytest.fixture
def quarters(spark):
    names = [
        "q1",
        "Q3",
        "q1_2",
        "mean",
        "stddev",
        "z_score",
        "low_fence",
        "reason",
        "repeats",
        "condition_result",
    ]
    return spark.range(30).selectExpr(
        *[f"IF(id = {n}, 900D, id % 7 + {n}) AS {name}" for n, name in enumerate(names)]
    )


def test_input_columns_can_share_names_with_statistics(quarters):
    dq_rules = [
        rules.outlier("a", "q1"),
        Rule("b", "outlier", ("mean",), "mean <= q3 + 3 * (q3 - q1)"),
        rules.outlier("c", "stddev", method="zscore"),
        rules.expression("d", ["Q3"], "q3 < 900"),
        rules.uniqueness("e", ["repeats"]),
    ]
    assert _get_failure_counts(quarters, *dq_rules) == {
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 1,
        "e": 22,
    }
    audited_df = apply_dq_rules(quarters, None, dq_rules).rows
    assert audited_df.columns[:-4] == quarters.columns and collect_sorted_rows(
        audited_df, *quarters.columns
    ) == collect_sorted_rows(quarters)
    with pytest.raises(RuleError, match="needs params"):
        _get_failure_counts(quarters, Rule("r", "outlier", ("q1",), "q1 <= q3"))


def test_auto_audit_handles_columns_named_like_statistics(spark, quarters, out):
    summary = run_auto_audit(
        spark, quarters.select("q1", "Q3", "mean"), out, "quarters"
    ).summary
    assert (
        collect_sorted_rows(summary.where("rule_type = 'outlier'"), "failure_count")
        == [(1,)] * 3
    )


def test_checks_preserve_input_columns(quarters):
    for checked_df, added_columns in [
        (outliers.check_outlier(quarters, "z_score", "zscore"), []),
        (outliers.check_outlier(quarters, "low_fence"), []),
        (outliers.check_outlier_zscore(quarters, "z_score"), ["z_score_2"]),
        (
            outliers.check_outlier_iqr(quarters, "low_fence"),
            ["low_fence_2", "high_fence"],
        ),
        (checks.check_range(quarters, "reason", high=100), ["reason_2"]),
        (
            checks.check_expression(quarters, "condition_result < 100"),
            ["condition_result_2"],
        ),
    ]:
        assert checked_df.columns[:-1] == quarters.columns + added_columns
        assert collect_sorted_rows(
            checked_df, *quarters.columns
        ) == collect_sorted_rows(quarters)
        assert checked_df.agg(F.sum(checked_df.columns[-1])).first()[0] == 1
    with pytest.raises(RuleError, match="already has"):
        checks.check_range(checks.check_range(quarters, "q1", low=0), "mean", low=0)


def test_cli_loads_custom_code_only_from_specified_file(spark, tmp_path, out):
    (tmp_path / "a.csv").write_text("word\nnoon\nnight\n")
    (tmp_path / "checks.py").write_text(
        "from rowproof import vectorised\n\n@vectorised\ndef is_short(words):\n    return words.str.len() < 5\n"
    )
    record = {
        "rule_id": "r",
        "rule_type": "expression",
        "target_columns": ["word"],
        "code": "is_short",
    }
    (tmp_path / "rules.json").write_text(json.dumps([record]))
    command = ["audit", str(tmp_path / "a.csv"), str(tmp_path / "rules.json"), out]
    assert (main(command), main([*command, "--code", str(tmp_path / "checks.py")])) == (
        REFUSED,
        FAILED,
    )
    assert collect_sorted_rows(OutputFolder(spark, out).current("audit")) == [
        ("night", 1),
        ("noon", 0),
    ]


def test_custom_contact_rules_match_python_and_sql_references(spark, any_dir):
    def parse_number(text: str) -> float | None:
        is_number = re.fullmatch(
            r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
        ) and math.isfinite(float(text))
        return float(text) if is_number else None

    rows = read_table_rows(any_dir, "contacts")
    prices = [parse_number(row["price"]) for row in rows if row["price"] is not None]
    numeric_prices = [price for price in prices if price is not None]
    mean, stddev = (
        (statistics.fmean(numeric_prices), statistics.stdev(numeric_prices))
        if numeric_prices
        else (0, 0)
    )
    dates = [(row["order_date"], row["ship_date"]) for row in rows]
    failure_counts = [
        sum(row["email"] is None and row["phone"] is None for row in rows),
        sum(
            order_date >= ship_date
            for order_date, ship_date in dates
            if None not in (order_date, ship_date)
        ),
        sum(
            not unicodedata.is_normalized("NFKC", row["full_name"] or "")
            for row in rows
        ),
        sum(price is None or price <= 0 for price in prices),
        sum(price is None or abs(price - mean) > 3 * stddev for price in prices),
        len(rows) - len({row["customer_id"] for row in rows}),
    ]
    expected = [
        (
            f"dq_{n:02d}",
            len(rows),
            count,
            *((count / len(rows), count / len(rows) <= 0.05) if rows else (None, None)),
        )
        for n, count in enumerate(failure_counts, start=1)
    ]
    summary = audits.apply_custom_rules(spark, any_dir)
    assert_same_rows(collect_sorted_rows(summary), expected)
    assert_matches_sql(
        summary.where("rule_id <> 'dq_03'"), audits_sql.CUSTOM_RULE_VERDICTS, any_dir
    )


def test_vectorised_predicates_receive_exact_values_in_batches_with_nulls(spark):
    # 2**60 + 1 is odd, but would round to an even number if cast to double.
    df = create_df(
        spark,
        "id bigint, place struct<city string, zip string>",
        (2**60 + 1, ("a", None)),
        (None, None),
    )
    df = df.coalesce(1).withColumn("moment", expr("timestamp'2025-01-01 09:00:00'"))
    dq_rules = [
        rules.expression("odd", ["id"], vectorised(lambda ids: ids % 2 == 1)),
        rules.expression(
            "zip", ["place"], vectorised(lambda places: places.str["zip"].notna())
        ),
        rules.expression(
            "at_nine",
            ["moment"],
            vectorised(lambda timestamps: timestamps.dt.hour == 9),
        ),
    ]
    summary = apply_dq_rules(df, None, dq_rules).summary
    assert collect_sorted_rows(summary, "rule_id", "failure_count") == [
        ("at_nine", 0),
        ("odd", 0),
        ("zip", 1),
    ]
