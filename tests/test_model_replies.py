"""Tests for model replies in Python literal syntax. All replies and catalogs built here are synthetic."""

from __future__ import annotations

import ast
import json
import warnings

import pytest

from rowproof import OutputFolder, Rule, apply_dq_rules
from rowproof.cli import REFUSED, main
from rowproof.functions.python_text import literal_as_json
from rowproof.jobs.replies import run_metadata_load
from rowproof.jobs.rule_import import run_rule_import
from rowproof.operators import model_reviews
from rowproof.operators.replies import check_metadata_replies, check_rule_replies
from rowproof.plans.rules import rules_to_df
from rowproof.queries import model_replies
from rowproof.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    read_table_rows,
)

REPLY_SCHEMA = "reply_id bigint, dataset_id bigint, attempt int, body string"
CATALOG_SCHEMA = (
    "dataset_id bigint, column_name string, sample_values array<string>, "
    "label_type string, label_pii string, label_domain string"
)


def _make_column_metadata(
    name: str, *patterns: str | None, kind: str = "text", pii: str | None = None
) -> dict:
    rules = [
        {
            "rule_type": "regex",
            "expression": pattern,
            "severity": "low",
            "description": "d",
        }
        for pattern in patterns
    ]
    return {
        "column_name": name,
        "semantic_type": kind,
        "pii_category": pii,
        "recommended_quality_rules": rules,
    }


def _make_metadata_document(*columns: dict, domain: str = "sales") -> dict:
    return {
        "dataset_metadata": {
            "dataset_name": "d",
            "contains_pii": False,
            "business_domain": domain,
        },
        "columns": list(columns),
    }


def _load_documents(spark, out, *replies: tuple):
    rows = [
        (reply_id, dataset_id, attempt, repr(document))
        for reply_id, (dataset_id, attempt, document) in enumerate(replies)
    ]
    return run_metadata_load(
        create_df(spark, REPLY_SCHEMA, *rows), out, literal_as_json
    )[0]


def test_parses_only_complete_literals_without_executing_code(spark, tmp_path):
    valid_body = repr(
        _make_metadata_document(_make_column_metadata("a", "PATTERN"))
    ).replace("PATTERN", r"\d\x41\n")
    cases = {
        f"\n {valid_body[:-1]}, 1: -2.5e999, 'x': 0, 'x': [],}} ": "valid",
        valid_body.replace("False", "'no'"): "invalid",
        "[None]": "invalid",
        json.dumps(_make_metadata_document()): "unparsable",
        valid_body + " and more": "unparsable",
        f"{{'columns': open({str(tmp_path / 'ran')!r}, 'w')}}": "unparsable",
        "[" * 5000: "unparsable",
        None: "unparsable",
    }
    results = check_metadata_replies(
        create_df(spark, "body string", *[(body,) for body in cases]), literal_as_json
    ).collect()
    assert {row["body"]: row["status"] for row in results} == cases and not (
        tmp_path / "ran"
    ).exists()
    assert (
        results[0]["document"]["columns"][0]["recommended_quality_rules"][0][
            "expression"
        ]
        == "\\dA\n"
    )


def test_duplicate_json_key_does_not_affect_other_elements(spark):
    rule_json = json.dumps(Rule("dq_01", "regex", ("a",), "a > 0").to_record())
    body = f'[{rule_json}, {{"x":1,"x":2}}, {rule_json[:-1].replace("dq_01", "dq_02")}, "x":1, "x":2}}, {rule_json}]'
    result_df = check_rule_replies(
        create_df(
            spark,
            "n int, body string",
            (1, body),
            (2, body + "]"),
            (3, '[NaN, {"x":1,"x":2}]'),
        )
    )
    assert collect_sorted_rows(result_df, "n", "rule_position", "status") == [
        (1, 1, "ok"),
        (1, 2, "invalid"),
        (1, 3, "ok"),
        (1, 4, "duplicate"),
        (2, 0, "unparsable"),
        (3, 0, "unparsable"),
    ]


def test_rule_import_translates_column_expressions_and_counts_failures(spark, out):
    df = create_df(
        spark,
        "price string, name string",
        ("5", "Ann"),
        ("-1e1", "it's"),
        ("free", None),
        (None, "${x}"),
        ("7\n", "7"),
    )
    cases = {
        " F.col('price') > 0 ": ("translated", 3),
        "~(col('price') > +0)": ("translated", 1),
        "col('price').between(-10, 5.0)": ("translated", 2),
        "col('name').isNotNull() & (col('price') != 'free') | col('price').isNull()": (
            "translated",
            1,
        ),
        "col('name').rlike(r'^\\d$') | col('name').isin('Ann', \"it's\", '${x}')": (
            "translated",
            0,
        ),
        "col('name') <= col('price')": ("translated", 2),
        "col('Price').isNull()": ("translated", None),
        "col('name').rlike('(')": ("broken_pattern", None),
    }
    unsupported = [
        "price > 0",
        "col('price') > 0 & col('name').isNull()",
        "0 < col('price')",
        "col('price') > 0x1",
    ]
    unsupported += [
        "col('price') > True",
        "col('name').isin(['a'])",
        "col('name').isNull() # note",
        "col('name')",
    ]
    cases |= dict.fromkeys(
        [*unsupported, "__import__('os').getpid()", ""], ("unsupported", None)
    )
    rules = [
        Rule(f"r{i}", "range_check", ("price",), condition)
        for i, condition in enumerate([*cases, "price > 0", None])
    ]
    conditions_df, imported_df, rejected_df = run_rule_import(
        rules_to_df(spark, rules), df, out
    )
    assert {
        row["rule_condition"]: (row["status"], row["failure_count"])
        for row in conditions_df.collect()
    } == cases
    assert collect_sorted_rows(
        conditions_df.where("rule_count > 1"), "rule_condition"
    ) == [("price > 0",)]
    assert (imported_df.count(), rejected_df.where("reason IS NOT NULL").count()) == (
        7,
        13,
    )
    summary_df = apply_dq_rules(
        df, None, [Rule.from_record(row.asDict()) for row in imported_df.collect()]
    ).summary
    assert collect_sorted_rows(summary_df, "rule_id", "failure_count")[:2] == [
        ("r0", 3),
        ("r1", 1),
    ]


def test_cli_imports_rule_list(spark, tmp_path, out):
    (tmp_path / "a.csv").write_text("price\n1\n")
    rules = [
        Rule("good", "regex", ("price",), "col('price').rlike('1')"),
        Rule("bad", "regex", ("price",), "print(1)"),
    ]
    (tmp_path / "rules.json").write_text(
        json.dumps([rule.to_record() for rule in rules])
    )
    assert (
        main(
            ["import-rules", str(tmp_path / "a.csv"), str(tmp_path / "rules.json"), out]
        )
        == REFUSED
    )
    assert [
        rule["condition"]
        for rule in OutputFolder(spark, out).latest().read_json("rules")
    ] == ["`price` RLIKE '1'"]


def test_pattern_coverage_validates_patterns_against_column_samples(spark, out):
    document = _make_metadata_document(
        _make_column_metadata("a", "1", r"^\d", "[", None),
        _make_column_metadata("A", "1", "("),
        _make_column_metadata("empty", "1"),
        _make_column_metadata("plain"),
    )
    samples = [
        (1, "a", ["1"] * 18 + [None]),
        (1, "a", ["x1", "2"]),
        (1, "empty", None),
        (2, "A", ["1"]),
    ]
    catalog_df = create_df(
        spark, CATALOG_SCHEMA, *[(*row, None, None, None) for row in samples]
    )
    coverage_df = model_reviews.pattern_coverage(
        _load_documents(spark, out, (1, 1, document)), catalog_df
    )
    assert collect_sorted_rows(
        coverage_df,
        "column_position",
        "rule_position",
        "tested_values",
        "rejected_values",
        "status",
    ) == [
        (1, 1, 20, 1, "ok"),
        (1, 2, 20, 1, "ok"),
        (1, 3, 20, None, "broken_pattern"),
        (1, 4, 20, None, "broken_pattern"),
        (2, 1, 0, 0, "unknown_column"),
        (2, 2, 0, None, "broken_pattern"),
        (3, 1, 0, 0, "no_values"),
    ]
    strict_df = model_reviews.pattern_coverage(
        _load_documents(spark, out, (1, 1, document)), catalog_df, tolerance=0.04
    )
    assert strict_df.where("status = 'too_strict'").count() == 2


def test_confusion_matrix_compares_annotations_with_labels(spark, out):
    first_attempt = _make_metadata_document(
        _make_column_metadata("a", kind="email", pii="direct_identifier"),
        _make_column_metadata("a", kind="name"),
        _make_column_metadata("b"),
    )
    documents_df = _load_documents(
        spark,
        out,
        (1, 2, _make_metadata_document(domain="late")),
        (1, 1, first_attempt),
    )
    labels = [
        (1, "a", "email", "direct_identifier", "sales"),
        (1, "b", "email", "none", None),
        (1, None, "text", None, "hr"),
        (2, "a", None, None, "hr"),
    ]
    catalog_df = create_df(
        spark,
        CATALOG_SCHEMA,
        *[(dataset_id, name, None, *rest) for dataset_id, name, *rest in labels],
    )
    assert_same_rows(
        collect_sorted_rows(
            model_reviews.annotation_confusion_matrix(documents_df, catalog_df)
        ),
        [
            ("semantic_type", "email", "email", 1, 0.5, True),
            ("semantic_type", "email", "text", 1, 0.5, False),
            ("semantic_type", "text", "not_described", 1, 1.0, False),
            ("pii_category", "direct_identifier", "direct_identifier", 1, 1.0, True),
            ("pii_category", "none", "none", 1, 1.0, True),
            ("business_domain", "sales", "sales", 1, 1.0, True),
            ("business_domain", "hr", "sales", 1, 0.5, False),
            ("business_domain", "hr", "not_described", 1, 0.5, False),
        ],
    )


def _is_literal(body: str | None) -> bool:
    with warnings.catch_warnings(action="ignore"):
        try:
            ast.literal_eval((body or "").strip())
        except (SyntaxError, ValueError):
            return False
    return True


def test_sample_reply_parse_status_matches_literal_eval(spark, sample_dir):
    bodies = {
        row["reply_id"]: row["body"]
        for row in read_table_rows(sample_dir, "catalog_replies")
        if row["stage"] == "metadata"
    }
    loaded_rows = model_replies.load_literal_metadata(spark, sample_dir).collect()
    parsable_by_id = {
        row["reply_id"]: row["status"] != "unparsable" for row in loaded_rows
    }
    assert parsable_by_id == {
        reply_id: _is_literal(body) for reply_id, body in bodies.items()
    }
    assert (
        len({tuple(row)[:3] for row in loaded_rows}) == len(loaded_rows) > len(bodies)
    )


@pytest.mark.parametrize(
    "query",
    ["check_pattern_coverage", "score_model_annotations", "import_rule_conditions"],
)
def test_queries_return_one_row_per_key_on_sample_tables(spark, sample_dir, query):
    rows = getattr(model_replies, query)(spark, sample_dir).collect()
    assert 0 < len(rows) == len({tuple(row)[:3] for row in rows})


@pytest.mark.parametrize(
    "query",
    [
        "load_literal_metadata",
        "check_pattern_coverage",
        "score_model_annotations",
        "model_annotation",
    ],
)
def test_queries_return_no_rows_on_empty_tables(spark, sample_dir, tmp_path, query):
    for name in ("catalog_replies", "catalog_columns"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert getattr(model_replies, query)(spark, str(tmp_path)).count() == 0
