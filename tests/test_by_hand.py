"""Small test cases with hand-computed expected results."""

from __future__ import annotations

import datetime as dt

import pytest

from rowproof import Rule, rules
from rowproof.operators import profile, reports, trials
from rowproof.operators.audit import with_violation_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows

COMPLETENESS_RULES = [rules.completeness("filled", ["x"])]


def test_detects_placeholders_by_relative_frequency(spark):
    # 130 non-null rows have 101 distinct values, so the threshold is 20 * 130 / 101 = 25.7 rows. No city qualifies.
    rows = (
        [(f"user{n}", "Oslo") for n in range(100)]
        + [("n/a", "Bern")] * 30
        + [(None, None)] * 50
    )
    placeholders_df = profile.find_placeholders(
        create_df(spark, "email string, city string", *rows), ["email", "city"]
    )
    assert_same_rows(
        collect_sorted_rows(placeholders_df), [("email", "n/a", 30, 30 / 130)]
    )


def test_calibrated_threshold_is_robust_to_outlier_day(spark):
    # Daily null ratios are 0, 0.1, 0.1, 0.2 and 0.9, so the median and the median absolute deviation are both 0.1.
    rows = [
        (dt.date(2025, 1, day), None if n < null_count else 1)
        for day, null_count in enumerate([0, 1, 1, 2, 9], 1)
        for n in range(10)
    ]
    audited_df = with_violation_columns(
        create_df(spark, "day date, x int", *rows), COMPLETENESS_RULES
    )
    [actual] = reports.calibrate_thresholds(
        audited_df, COMPLETENESS_RULES, "day"
    ).collect()
    assert tuple(actual)[1:] == pytest.approx(
        (0.05, 0.1, 0.1 + 3 * 1.4826 * 0.1, 5, 4, 1), rel=1e-4
    )


def test_groups_with_equal_null_ratios_share_a_rank(spark):
    df = create_df(
        spark,
        "g int, x int",
        (1, None),
        (2, None),
        (2, 5),
        (None, None),
        (None, None),
        (4, 7),
        (4, 7),
        (4, 8),
    )
    expected = [
        (1, 1, 1.0, 1.0, 1),
        (None, 2, 1.0, 0.5, 1),
        (2, 2, 0.5, 1.0, 3),
        (4, 3, 0.0, 2 / 3, 4),
    ]
    profile_df = profile.profile_by_group(df, "g", ["x"])
    assert_same_rows(
        collect_sorted_rows(
            profile_df, "g", "row_count", "null_ratio", "distinct_ratio", "null_rank"
        ),
        expected,
    )
    assert set(collect_sorted_rows(profile_df, "overall_null_ratio")) == {(0.5,)}


def test_sampling_accepts_full_table_and_rejects_invalid_fractions(spark):
    df = create_df(spark, "id int, x int", (1, None), (2, 1))
    assert collect_sorted_rows(
        reports.sampled_verdicts(df, COMPLETENESS_RULES, "id", 1.0),
        "sample_rows",
        "estimated_ratio",
    ) == [(2, 0.5)]
    for fraction in (0, 1.5):
        with pytest.raises(ValueError, match="fraction"):
            reports.sampled_verdicts(df, COMPLETENESS_RULES, "id", fraction)


def test_dry_run_exposes_quartiles_and_correlation_only_to_eligible_rules(spark):
    # For x, Q1 = 2 and Q3 = 4. y is perfectly correlated with x, and z is constant.
    df = create_df(
        spark,
        "x int, y int, z int, t string",
        *[(x, 2 * x, 0, "a") for x in (1, 2, 3, 4, 100)],
    )
    cases = [
        (rules.outlier("", "x"), 1),
        (rules.outlier("", "t"), None),
        (Rule("", rules.EXPRESSION, ("x",), "x < q3"), None),
        (rules.correlation("", "x", "y", -1, 0.5), 1),
        (rules.correlation("", "x", "z", 0.5, 1), 0),
        (Rule("", rules.CORRELATION_CHECK, ("x", "z"), "r IS NOT NULL"), 1),
        (Rule("", rules.CORRELATION_CHECK, ("x", "y"), "x > 2"), 2),
        (Rule("", rules.CORRELATION_CHECK, ("x", "y"), "x > r"), None),
    ]
    report_df = trials.dry_run_rules(
        df, {draft_id: rule for draft_id, (rule, _) in enumerate(cases)}
    )
    assert collect_sorted_rows(report_df, "draft_id", "failure_count") == [
        (draft_id, count) for draft_id, (_, count) in enumerate(cases)
    ]
