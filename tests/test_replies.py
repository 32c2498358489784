"""Validate model replies using Python's JSON parser as the reference. All replies built here are synthetic."""

from __future__ import annotations

import copy
import json
from collections.abc import Iterator

import pytest

from rowproof.jobs.replies import run_metadata_load, run_rule_load
from rowproof.operators.replies import check_metadata_replies, check_rule_replies
from rowproof.plans.metadata import DatasetDescription, MetadataError
from rowproof.plans.rules import CATEGORIES, SEVERITIES, Rule
from rowproof.queries import inference
from rowproof.sources.outputs import OutputFolder
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    read_table_rows,
)

RECOMMENDED_RULE = {
    "rule_type": "regex",
    "expression": "^a",
    "severity": "low",
    "description": "Starts with a",
}
COLUMN = {
    "column_name": "a",
    "semantic_type": "text",
    "pii_category": None,
    "recommended_quality_rules": [RECOMMENDED_RULE],
}
DATASET_METADATA = {"dataset_name": "d", "contains_pii": False, "business_domain": "x"}
DOCUMENT = {"dataset_metadata": DATASET_METADATA, "columns": [COLUMN]}
RULE = Rule("dq_01", "regex", ("a", "b"), "a RLIKE '\\\\d'").to_record()

_UNPARSABLE = object()
_REPLACEMENT_VALUES = [
    None,
    True,
    0,
    1,
    0.5,
    1.5,
    -0.1,
    "",
    "true",
    "0.5",
    "High",
    "high",
    [],
    [None],
    ["a"],
    [1],
    [[]],
    {},
]


def _parsed(body: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return _UNPARSABLE


def _generate_mutations(value: object) -> Iterator[object]:
    """Recursively yield variants of the value, each with one element replaced or removed."""
    yield from _REPLACEMENT_VALUES
    keys = (
        list(value)
        if isinstance(value, dict)
        else range(len(value)) if isinstance(value, list) else ()
    )
    for key in keys:
        for replacement in _generate_mutations(value[key]):
            mutated = copy.deepcopy(value)
            mutated[key] = replacement
            yield mutated
        without_key = copy.deepcopy(value)
        del without_key[key]
        yield without_key


def _generate_reply_bodies(value: object) -> list[str | None]:
    text = json.dumps(value)
    wrapped = [
        f" \n{text}\t",
        f"{text} done",
        f"Here: {text}",
        text * 2,
        f"{text},1",
        f"{text}]",
        f"```{text}```",
    ]
    malformed = [
        None,
        "",
        " ",
        text[:-1],
        repr(value),
        "NaN",
        "[NaN]",
        "[1,]",
        f"{text}//",
        "\ufeff" + text,
    ]
    return [text, *wrapped, *malformed, *map(json.dumps, _generate_mutations(value))]


def _expected_metadata_outcome(body: str | None) -> tuple:
    document = _parsed(body)
    if document is _UNPARSABLE:
        return "unparsable", None, None, None
    try:
        columns = DatasetDescription.from_document(document).columns
    except MetadataError:
        return "invalid", None, None, None
    pii_count = sum(column.pii_category is not None for column in columns)
    return (
        "valid",
        len(columns),
        pii_count,
        sum(len(column.recommended_quality_rules) for column in columns),
    )


def _is_valid_rule(item: object) -> bool:
    string_fields = (
        "rule_id",
        "rule_type",
        "condition",
        "evaluation_metric",
        "recommended_action",
    )
    return (
        isinstance(item, dict)
        and all(isinstance(item.get(name), str) for name in string_fields)
        and item.get("rule_category") in CATEGORIES
        and item.get("severity") in SEVERITIES
        and isinstance(item.get("target_columns"), list)
        and {type(name) for name in item["target_columns"]} == {str}
        and type(item.get("threshold")) in (int, float)
        and 0 <= item["threshold"] <= 1
    )


def _expected_rule_outcomes(body: str | None) -> Iterator[tuple]:
    items = _parsed(body)
    seen_ids = set()
    null_fields = (None,) * 5
    if not isinstance(items, list):
        yield 0, "unparsable", *null_fields
        return
    for position, item in enumerate(items, start=1):
        if not _is_valid_rule(item):
            yield position, "invalid", *null_fields
        elif item["rule_id"] in seen_ids:
            yield position, "duplicate", *null_fields
        else:
            seen_ids.add(item["rule_id"])
            targets = ",".join(item["target_columns"])
            threshold = float(item["threshold"])
            yield position, "ok", item["rule_id"], item[
                "rule_type"
            ], targets, threshold, item["severity"]


def _create_replies_df(spark, bodies: list):
    return create_df(spark, "reply_id bigint, body string", *enumerate(bodies))


def test_mutated_metadata_replies_get_expected_status(spark):
    bodies = _generate_reply_bodies(DOCUMENT)
    expected = [
        (reply_id, _expected_metadata_outcome(body)[0])
        for reply_id, body in enumerate(bodies)
    ]
    assert {status for _, status in expected} == {"valid", "invalid", "unparsable"}
    assert_same_rows(
        collect_sorted_rows(
            check_metadata_replies(_create_replies_df(spark, bodies)),
            "reply_id",
            "status",
        ),
        expected,
    )


def test_mutated_rule_replies_get_expected_statuses(spark):
    bodies = _generate_reply_bodies(
        [RULE, RULE, {**RULE, "rule_id": "DQ_01", "extra": 1}]
    )
    expected = [
        (reply_id, *outcome[:2])
        for reply_id, body in enumerate(bodies)
        for outcome in _expected_rule_outcomes(body)
    ]
    assert {status for *_, status in expected} == {
        "ok",
        "invalid",
        "duplicate",
        "unparsable",
    }
    checked_df = check_rule_replies(_create_replies_df(spark, bodies))
    assert_same_rows(
        collect_sorted_rows(checked_df, "reply_id", "rule_position", "status"), expected
    )


def test_metadata_query_matches_python_reference(spark, any_dir):
    replies = [
        reply
        for reply in read_table_rows(any_dir, "model_replies")
        if reply["stage"] == "metadata"
    ]
    expected = [
        (reply["reply_id"], *_expected_metadata_outcome(reply["body"]))
        for reply in replies
    ]
    assert_same_rows(
        collect_sorted_rows(inference.validate_metadata_replies(spark, any_dir)),
        expected,
    )


def test_rule_query_matches_python_reference(spark, any_dir):
    replies = [
        reply
        for reply in read_table_rows(any_dir, "model_replies")
        if reply["stage"] == "rules"
    ]
    expected = [
        (reply["reply_id"], *outcome)
        for reply in replies
        for outcome in _expected_rule_outcomes(reply["body"])
    ]
    assert_same_rows(
        collect_sorted_rows(inference.load_rule_replies(spark, any_dir)), expected
    )


def test_consistency_query_matches_python_reference(spark, any_dir):
    replies = sorted(
        read_table_rows(any_dir, "model_replies"),
        key=lambda reply: (reply["replied_at"], reply["reply_id"]),
    )
    types_by_dataset = {
        reply["dataset_name"]: {
            c["column_name"]: c["semantic_type"]
            for c in _parsed(reply["body"])["columns"][::-1]
        }
        for reply in replies
        if reply["stage"] == "metadata"
        and _expected_metadata_outcome(reply["body"])[0] == "valid"
    }

    def check_target_column(dataset: str, rule_type: str, target: str) -> tuple:
        semantic_type = types_by_dataset.get(dataset, {}).get(target)
        if semantic_type is None:
            return None, (
                "unknown_column" if dataset in types_by_dataset else "no_metadata"
            )
        is_numeric_rule = rule_type in ("range_check", "outlier", "correlation_check")
        return semantic_type, (
            "not_numeric"
            if is_numeric_rule and semantic_type not in ("integer", "number")
            else "ok"
        )

    expected = [
        (
            reply["reply_id"],
            rule_id,
            rule_type,
            target,
            *check_target_column(reply["dataset_name"], rule_type, target),
        )
        for reply in replies
        if reply["stage"] == "rules"
        for _, status, rule_id, rule_type, targets, *_ in _expected_rule_outcomes(
            reply["body"]
        )
        if status == "ok"
        for target in set(targets.split(","))
    ]
    assert_same_rows(
        collect_sorted_rows(inference.check_reply_consistency(spark, any_dir)), expected
    )


def test_metadata_load_stores_nested_documents_and_quarantines_invalid_replies(
    spark, out
):
    run_metadata_load(
        _create_replies_df(spark, [json.dumps(DOCUMENT), "{}", "sorry"]), out
    )
    output = OutputFolder(spark, out)
    assert output.current("documents").first().asDict(recursive=True) == {
        "reply_id": 0,
        **DOCUMENT,
    }
    assert collect_sorted_rows(output.current("quarantine"), "body", "reason") == [
        ("sorry", "The body is not one strict JSON value."),
        ("{}", "dataset_metadata is missing."),
    ]


def test_accepted_rules_are_stored_with_all_nine_fields(spark, out):
    rules_df, rejected_df = run_rule_load(
        _create_replies_df(spark, [json.dumps([RULE, {**RULE, "threshold": 2}])]), out
    )
    assert Rule.from_record(rules_df.first().asDict()).to_record() == RULE
    assert collect_sorted_rows(rejected_df, "rule_position", "reason") == [
        (2, "threshold must be a number from 0 to 1.")
    ]


def test_dataset_description_round_trips_and_rejects_invalid_severity():
    assert (
        json.loads(json.dumps(DatasetDescription.from_document(DOCUMENT).to_document()))
        == DOCUMENT
    )
    invalid_column = {
        **COLUMN,
        "recommended_quality_rules": [{**RECOMMENDED_RULE, "severity": "urgent"}],
    }
    with pytest.raises(MetadataError, match="severity"):
        DatasetDescription.from_document({**DOCUMENT, "columns": [invalid_column]})
