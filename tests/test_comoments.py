"""Tests for wide-table correlations, using NumPy as the reference."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowproof import apply_dq_rules, generate_rules, run_auto_audit
from rowproof.operators import histograms
from rowproof.operators.comoments import comoments, merge_comoments
from rowproof.operators.correlation import (
    MAX_INLINE_PAIRS,
    compute_correlations,
    compute_discovery_stats,
)
from rowproof.operators.discovery import compare_group_correlations
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows


def _create_df_with_nulls(
    spark, values: np.ndarray, null_mask: np.ndarray | None = None
):
    null_mask = np.zeros(values.shape, bool) if null_mask is None else null_mask
    columns = {
        f"c{n}": pa.array(values[:, n], mask=null_mask[:, n])
        for n in range(values.shape[1])
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def _expected_comoments(values: np.ndarray, null_mask: np.ndarray) -> list[tuple]:
    valid_mask = np.isfinite(values) & ~null_mask
    expected = []
    for i, j in combinations(range(values.shape[1]), 2):
        x, y = values[:, [i, j]][valid_mask[:, i] & valid_mask[:, j]].T
        has_variance = len(x) and x.min() < x.max() and y.min() < y.max()
        expected.append(
            (
                f"c{i}",
                f"c{j}",
                len(x),
                float(np.corrcoef(x, y)[0, 1]) if has_variance else None,
            )
        )
    return expected


def test_wide_table_correlations_match_numpy_without_exploding_rows(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(400, 200)) + rng.normal(size=(400, 1)) * np.linspace(
        -3, 3, 200
    )
    values[rng.random(values.shape) < 0.02] = np.nan
    values[rng.random(values.shape) < 0.02] = -np.inf
    null_mask = rng.random(values.shape) < np.linspace(0, 0.9, 200)
    df = _create_df_with_nulls(spark, values, null_mask)
    result_df = compute_correlations(df, list(combinations(df.columns, 2)))
    assert not {"Generate", "Expand"} & set(physical_plan(result_df).split())
    assert_same_rows(
        collect_sorted_rows(result_df), _expected_comoments(values, null_mask)
    )


def test_matrix_and_inline_paths_handle_constant_offset_and_disjoint_columns(spark):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(40_000, 3))
    is_leading_row = np.arange(40_000) < 9000
    columns = [
        np.where(is_leading_row, noise[:, 0], np.nan),
        np.where(is_leading_row, np.nan, noise[:, 1]),
        np.full(40_000, 0.1),
        # The next two columns are constant, or far from their other values, only where the first is not NaN.
        np.where(is_leading_row, 0.1, noise[:, 2]),
        np.where(is_leading_row, noise[:, 0] + noise[:, 2], 1e13 + noise[:, 1] * 1e9),
        1e6 + noise[:, 0],
        np.full(40_000, np.nan),
    ]
    values = np.stack(columns, axis=1)
    df = _create_df_with_nulls(spark, values)
    expected = _expected_comoments(values, np.zeros(values.shape, bool))
    pairs = list(combinations(df.columns, 2))
    assert_same_rows(collect_sorted_rows(compute_correlations(df, pairs)), expected)
    assert_same_rows(
        collect_sorted_rows(compute_correlations(df, pairs[:MAX_INLINE_PAIRS])),
        expected[:MAX_INLINE_PAIRS],
    )


def test_overflow_only_affects_pairs_that_include_the_row(spark):
    values = np.array(
        [[1e200, np.nan, 1, 1, 1], [1, 2, 2, 3, 5], [2, 4, 4, 2, 1], [3, 6, 3, 9, 2]]
    )
    df = _create_df_with_nulls(spark, values).coalesce(1)
    correlations = {
        row[:2]: row[3]
        for row in compute_correlations(df, list(combinations(df.columns, 2))).collect()
    }
    assert (
        correlations["c0", "c1"] == pytest.approx(1)
        and correlations["c0", "c2"] is None
    )


def test_grouped_correlations_match_numpy_across_batches_and_partitions(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(60_000, 6)) + rng.normal(size=(60_000, 1))
    values[:, 0] = [3, *rng.choice(3, 59_999, p=[0.8, 0.1, 0.1])]
    values[:, 1] *= values[:, 0] - 1
    null_mask = rng.random(values.shape) < np.linspace(0, 0.5, 6)
    keys = [("x", None), (None, "x"), (None, None), ("x", "x")]
    key_exprs = (
        "IF(c0 IN (0, 3), 'x', NULL) AS a",
        "IF(c0 IN (1, 3), 'x', NULL) AS `the.name`",
    )
    df = _create_df_with_nulls(spark, values, null_mask).selectExpr("*", *key_exprs)
    result_df = compute_correlations(
        df, list(combinations(df.columns[:6], 2)), df.columns[6:]
    )
    group_masks = [values[:, 0] == group_id for group_id in range(4)]
    expected = [
        (*key, *row)
        for key, mask in zip(keys, group_masks)
        for row in _expected_comoments(values[mask], null_mask[mask])
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_group_comparison_detects_simpsons_paradox(spark):
    df = spark.range(400).selectExpr(
        "id DIV 200 AS site", "id AS x", "id DIV 200 * 1000 - id % 200 AS y"
    )
    result_df = compare_group_correlations(df, ["x", "y"], ["site"])
    assert_same_rows(
        collect_sorted_rows(result_df, "site", "r", "departs"),
        [(0, -1.0, True), (1, -1.0, True)],
    )
    assert (
        result_df.first()["overall_r"] > 0.7
        and compare_group_correlations(df, ["x"], ["site"]).isEmpty()
    )


def test_merged_comoments_match_full_dataset(spark):
    values = np.random.default_rng(2).normal(size=(300, 4)) + np.arange(300)[:, None]
    first_df, second_df, full_df = (
        _create_df_with_nulls(spark, part)
        for part in (values[:50], values[50:], values)
    )
    merged_df = merge_comoments(
        comoments(first_df, full_df.columns).union(
            comoments(second_df, full_df.columns)
        )
    )
    assert_same_rows(
        collect_sorted_rows(merged_df),
        collect_sorted_rows(comoments(full_df, full_df.columns)),
    )


def test_generates_and_applies_rules_for_correlated_pairs_in_wide_table(spark):
    values = np.random.default_rng(3).normal(size=(500, 40))
    values[:, 30:] = values[:, :10] * -2 + values[:, 30:] / 10
    df = _create_df_with_nulls(spark, values)
    correlation_rules = [
        rule for rule in generate_rules(df) if rule.rule_type == "correlation_check"
    ]
    assert {rule.target_columns for rule in correlation_rules} == {
        (f"c{n}", f"c{n + 30}") for n in range(10)
    }
    assert (
        collect_sorted_rows(
            apply_dq_rules(df, None, correlation_rules).summary, "total_rows", "passed"
        )
        == [(500, True)] * 10
    )


@pytest.mark.parametrize("width", [1, 3, 9], ids=["no_pair", "aggregates", "matrices"])
def test_discovery_stats_return_exact_pass_rates_and_strong_correlations(spark, width):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(997, width)) + rng.normal(size=(997, 1)) * np.linspace(
        -4, 4, width
    )
    null_mask = rng.random(values.shape) < 0.1
    df = _create_df_with_nulls(spark, values, null_mask)
    predicates = ["c0 >= 0", "c0 IS NULL", "c0 > NULL"]
    stats = compute_discovery_stats(df, df.columns, predicates, 0.8)
    non_null_values = values[~null_mask[:, 0], 0]
    assert stats.shares == [
        (non_null_values >= 0).sum() / len(non_null_values),
        null_mask[:, 0].sum() / 997,
        None,
    ]
    assert stats.strong == pytest.approx(
        {
            (a, b): r
            for a, b, _, r in _expected_comoments(values, null_mask)
            if abs(r) >= 0.8
        }
    )
    assert compute_discovery_stats(df.limit(0), df.columns, predicates, 0.8) == (
        {},
        [None] * 3,
    )


@pytest.mark.parametrize("width", [3, 40], ids=["aggregates", "matrices"])
def test_generates_completeness_range_and_correlation_rules_in_one_scan(spark, width):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = _create_df_with_nulls(
        spark, np.arange(100.0)[:, None] * np.arange(1, width + 1)
    ).coalesce(1)
    generated_rules = generate_rules(df.mapInArrow(count_scans, df.schema))
    assert {rule.rule_type for rule in generated_rules} == {
        "completeness",
        "range_check",
        "correlation_check",
    }
    assert scan_count.value == 1


def test_auto_audit_computes_quartiles_once(spark, out, monkeypatch):
    original_cls = histograms.Histograms
    row_counts = []
    monkeypatch.setattr(
        histograms,
        "Histograms",
        lambda df, columns: row_counts.append(df.count()) or original_cls(df, columns),
    )
    values = np.array([[*range(99), 1000], [-500, 900, *range(98)]], float).T
    summary = run_auto_audit(
        spark, _create_df_with_nulls(spark, values), out, "numbers"
    ).summary
    assert collect_sorted_rows(
        summary.where("rule_type = 'outlier'"), "failure_count"
    ) == [(1,), (2,)]
    assert row_counts.count(100) == 1
