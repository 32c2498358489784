"""Tests for learning regex patterns from column values. All IDs, names and phone numbers here are synthetic."""

from __future__ import annotations

import random

import regex

from rowproof import OutputFolder, Rule, apply_dq_rules
from rowproof.jobs.auto_audit import run_learn_patterns
from rowproof.operators.value_patterns import learn_patterns, evaluate_patterns
from rowproof.queries.inference import learned_value_patterns
from tests.support import create_df, collect_sorted_rows, read_table_rows


def _matches(pattern: str, value: str) -> bool:
    return regex.search(pattern.replace(r"\z", r"\Z"), value) is not None


def _learn_pattern(spark, values: list[str | None]) -> str | None:
    return learn_patterns(
        create_df(spark, "x string", *[(value,) for value in values]), ["x"]
    )["x"].pattern


def test_learned_pattern_merges_common_prefixes_and_excludes_noise(spark):
    values = [f"{n}-555-0{n}" for n in range(100, 400)] + [
        f"{n}-555-0{n}x{n % 12}" for n in range(100, 200)
    ]
    values += (
        [f"{n}5550{n}" for n in range(100, 130)]
        + ["n/a"] * 15
        + ["1-2-3", "-----", "", None]
    )
    expected = r"^(?:[0-9]{10}|[0-9]{3}\-[0-9]{3}\-[0-9]{4}(?:\p{Ll}[0-9]{1,2})?)\z"
    assert (
        _learn_pattern(spark, values)
        == _learn_pattern(spark, random.Random(0).sample(values, len(values)))
        == expected
    )


def test_rare_codes_are_not_placeholders_and_free_text_gets_only_length_bounds(spark):
    codes = ["a" + "-" * length for length in range(30)]
    pattern = _learn_pattern(spark, codes * 3)
    assert sum(_matches(pattern, code) for code in codes) >= 27 and not _matches(
        pattern, "-a"
    )
    assert (
        _learn_pattern(spark, ["word, " * count for count in range(1, 300)])
        == r"^[\s\S]{6,1794}\z"
    )
    assert _learn_pattern(spark, [None]) is None


def test_special_and_unicode_characters_produce_valid_rules(spark, out):
    columns = {
        "a.b": [f"[{n}]\\^$'\n{'é' * (n % 3 + 1)}" for n in range(10, 60)],
        "names": [f"李雷 Zoë {'Ж' * (n % 2 + 1)}🙂" for n in range(50)],
        "empty": [""] * 50,
        "missing": [None] * 50,
    }
    df = create_df(
        spark,
        ", ".join(f"`{name}` string" for name in columns),
        *zip(*columns.values()),
    )
    metrics_df = evaluate_patterns(df, run_learn_patterns(df, df.columns, out))
    assert collect_sorted_rows(
        metrics_df, "column_name", "matched_values", "scrambled_matches"
    ) == [
        ("a.b", 50, 0),
        ("empty", 50, 50),
        ("missing", 0, 0),
        ("names", 50, 0),
    ]
    saved_rules = [
        Rule.from_record(record)
        for record in OutputFolder(spark, out).latest().read_json("rules")
    ]
    assert (
        collect_sorted_rows(
            apply_dq_rules(df, None, saved_rules).summary, "rule_type", "failure_count"
        )
        == [("regex", 0)] * 3
    )


def test_contact_patterns_match_holdout_values_and_reject_scrambled_values(
    spark, sample_dir
):
    rows = read_table_rows(sample_dir, "contacts")
    latest_month = max(row["loaded_at"] for row in rows).strftime("%Y%m")
    metrics_by_column = {
        metrics["column_name"]: metrics
        for metrics in learned_value_patterns(spark, sample_dir).collect()
    }
    for name, (
        _,
        pattern,
        _,
        holdout_count,
        holdout_matches,
        scrambled_matches,
        doubled_matches,
    ) in metrics_by_column.items():
        values = [
            row[name]
            for row in rows
            if row["loaded_at"].strftime("%Y%m") == latest_month
            and row[name] is not None
        ]
        variants = (
            values,
            ["".join(sorted(value)) for value in values],
            [value * 2 for value in values],
        )
        assert [holdout_matches, scrambled_matches, doubled_matches] == [
            sum(_matches(pattern, text) for text in variant) for variant in variants
        ]
        assert (
            holdout_matches >= 0.9 * holdout_count
            and scrambled_matches <= 0.05 * holdout_count
        )
        assert doubled_matches <= 0.05 * holdout_count or name in (
            "full_name",
            "company",
            "job",
        )
    phone_samples = ["100.555.0100", "100-555-0100x123", "-----", "1-2-3", "n/a"]
    assert [
        _matches(metrics_by_column["phone"]["pattern"], phone)
        for phone in phone_samples
    ] == [True, True, False, False, False]
