"""Tests for outlier rules with per-group bounds, using plain Python as the reference."""

from __future__ import annotations

import json
import math
import random
import statistics

import numpy as np
import pytest

from rowproof import OutputFolder, Rule, RuleError, apply_dq_rules, rules
from rowproof.jobs.incremental import Delivery
from rowproof.jobs.running_audit import run_running_audit
from rowproof.operators import joins, trials
from tests.support import create_df, physical_plan, collect_sorted_rows

# The last three names deliberately collide with the audit's internal columns.
SCHEMA = "id int, `the.product` string, site int, value double, text string, group int, fences int, _salt int"
COLUMNS = ["id", "the.product", "site", "value"]
OUTLIER_RULES = [
    rules.outlier("product", "value", by=["the.product"]),
    rules.outlier("column", "value"),
    rules.outlier(
        "sigmas", "text", k=2, method="zscore", cast=True, by=["the.product"]
    ),
    rules.outlier(
        "site", "value", k=1, method="zscore", by=["the.product", "site"], min_rows=12
    ),
]


def _rows() -> list[tuple]:
    rng = random.Random(0)
    group_specs = {
        "hot": (2000, 10),
        "heavy": (40, 500),
        None: (30, -80),
        "rare": (5, 200),
    }
    values = [
        (product, rng.gauss(mean, 2))
        for product, (size, mean) in group_specs.items()
        for _ in range(size)
    ]
    values += [
        ("heavy", edge_case) for edge_case in (10.0, None, math.nan, math.inf)
    ] + [("constant", 0.1)] * 25
    return [
        (n, product, rng.choice([None, 1]), x, x and repr(x), 1, 2, 3)
        for n, (product, x) in enumerate(values)
    ]


def _expected_outlier_flags(rows: list[tuple], params) -> list[int]:
    def compute_bounds(values: list[float]) -> tuple[float, float]:
        q1, q3 = np.quantile(values, [0.25, 0.75])
        mean = statistics.mean(values)
        low, high, spread = (
            (q1, q3, q3 - q1)
            if params.method == "iqr"
            else (mean, mean, statistics.stdev(values))
        )
        return low - params.k * spread, high + params.k * spread

    keyed_values = [
        (tuple(row[COLUMNS.index(name)] for name in params.by), row[3]) for row in rows
    ]
    finite_values = [
        (key, x) for key, x in keyed_values if x is not None and math.isfinite(x)
    ]
    bounds = {}
    for group in dict(keyed_values):
        group_values = [x for key, x in finite_values if key == group]
        bounds[group] = compute_bounds(
            group_values
            if len(group_values) >= params.min_rows
            else [x for _, x in finite_values]
        )
    return [
        int(x is not None and not bounds[key][0] <= x <= bounds[key][1])
        for key, x in keyed_values
    ]


@pytest.mark.parametrize("salted", [False, True], ids=["broadcast", "salted"])
def test_outlier_flags_match_reference_and_preserve_input_columns(
    spark, monkeypatch, salted
):
    if salted:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows = _rows()
    df = create_df(spark, SCHEMA, *rows)
    dq_rules = [*OUTLIER_RULES, rules.expression("own_column", ["id"], df.id >= 0)]
    audited_df = apply_dq_rules(df, None, dq_rules).rows
    assert audited_df.columns == [*df.columns, *(rule.flag for rule in dq_rules)]
    assert ("_salt_2" in physical_plan(audited_df)) == salted
    expected = [
        (1, 2, 3, *flags, 0)
        for flags in zip(
            *[_expected_outlier_flags(rows, rule.params) for rule in OUTLIER_RULES]
        )
    ]
    actual = [row[5:] for row in sorted(audited_df.collect())]
    assert actual == expected
    # 10.0 is an outlier within the "heavy" product group, but not for the column overall.
    assert actual[[row[3] for row in rows].index(10.0)][3:5] == (1, 0)


def test_grouped_rules_round_trip_through_json_and_dataframe(spark):
    assert [
        Rule.from_record(json.loads(json.dumps(rule.to_record())))
        for rule in OUTLIER_RULES
    ] == OUTLIER_RULES
    assert [
        Rule.from_record(row.asDict())
        for row in rules.rules_to_df(spark, OUTLIER_RULES).collect()
    ] == OUTLIER_RULES


def test_dry_run_reports_invalid_grouping_params_and_evaluates_valid_rule(spark):
    df = create_df(
        spark,
        "kind int, tags array<int>, x int",
        *[(0, None, 1)] * 9,
        (0, None, 2),
        *[(1, None, 99)] * 9,
    )

    def make_draft(**params: object) -> Rule:
        params |= {"method": "zscore", "k": 2}
        return Rule.from_record(
            {
                "rule_id": "r",
                "rule_type": "outlier",
                "target_columns": ["x"],
                "params": params,
            }
        )

    drafts = [
        make_draft(by=["kind"], min_rows=5),
        make_draft(by=["tags", "gone"]),
        make_draft(by="kind"),
        make_draft(min_rows=0),
    ]
    assert collect_sorted_rows(
        trials.dry_run_rules(df, dict(enumerate(drafts))),
        "draft_id",
        "failure_count",
        "error_text",
    ) == [
        (0, 1, None),
        (1, None, "No column of plain values to group by: tags, gone."),
        (2, None, "'kind' is neither a number nor a boolean nor a list."),
        (3, None, "min_rows must be a whole number of at least 1."),
    ]


def test_running_audit_rejects_grouped_rules(spark, out):
    with pytest.raises(RuleError, match="not per group: product, sigmas, site"):
        run_running_audit(
            OutputFolder(spark, out),
            [Delivery("may", create_df(spark, SCHEMA))],
            OUTLIER_RULES,
        )
