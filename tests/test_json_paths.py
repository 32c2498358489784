"""Test JSON path profiles against a pure Python reference traversal. The malformed documents are synthetic."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql.functions import array, parse_json, struct

from rowproof import OutputFolder, describe_dataset
from rowproof.jobs.exports import run_profile
from rowproof.operators.json_paths import json_path_profile, find_json_type_conflicts
from rowproof.queries import profiling
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    read_table_rows,
)

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
BODIES = [
    *(
        None,
        "",
        " ",
        "{",
        "[1,]",
        "1 2",
        "1,2",
        "1],[2",
        "NaN",
        "{'a': 1}",
        "[01]",
        '"tab\there"',
        "{} x",
        "/**/1",
    ),
    *(
        "null",
        " true ",
        '"text"',
        '"[1]"',
        "[]",
        "{}",
        "-0.0",
        "0",
        "1",
        "1.0",
        "1e0",
        "1e999",
        "0.1",
        "1E-1",
    ),
    "[9007199254740993, 9007199254740992.0, 123456789012345678901234567890123456789012345678901234567890]",
    '{"a": 1, "a": {"b": [1e999, true]}, "A": null}',
    '{"a": {"b": [1e999, [2, [null]], {"c": "x"}, "x", "\\u0078", false]}, "a.b": [], "": {"": 0}, "\\u00e9\\n": "🙂"}',
    '{\n  "A" : null,\t"a.b" : [ 7 ], "a": {"b": [7]}}',
    '{"deep":[' * 11 + '"bottom"' + "]}" * 11,
    json.dumps({f"key{i}": i % 3 for i in range(300)}),
]


def _walk_json_paths(path: str, value: object):
    yield path, JSON_TYPE_NAMES[type(value)], value
    if isinstance(value, dict):
        for name, member in value.items():
            yield from _walk_json_paths(f"{path}.{name}", member)
    elif isinstance(value, list):
        for element in value:
            yield from _walk_json_paths(f"{path}[]", element)


def _expected_profile(documents: list[tuple]) -> list[tuple]:
    occurrences_by_key = defaultdict(list)
    group_sizes = Counter(group for group, _ in documents)
    for doc_id, (group, body) in enumerate(documents):
        try:
            values = list(
                _walk_json_paths(
                    "$", json.loads(body or "", parse_int=float, parse_constant=int)
                )
            )
        except ValueError:
            values = [("$", "unparsable", None)]
        for path, json_type, value in values:
            occurrences_by_key[group, path, json_type].append((doc_id, value))
    expected = []
    for (group, path, json_type), occurrences in occurrences_by_key.items():
        doc_ids, values = zip(*occurrences)
        distinct_count = (
            len(set(values)) if json_type in ("string", "number", "boolean") else None
        )
        expected.append(
            (
                group,
                path,
                json_type,
                len(occurrences),
                len(set(doc_ids)),
                len(set(doc_ids)) / group_sizes[group],
                distinct_count,
            )
        )
    return expected


def test_edge_case_profile_matches_python_reference(spark):
    documents = [(group, body) for group in ("first", None, "first") for body in BODIES]
    df = create_df(spark, "value string, group string", *documents).repartition(3)
    assert_same_rows(
        collect_sorted_rows(json_path_profile(df, "group", ["value"])),
        _expected_profile(documents),
    )


def test_model_replies_profile_matches_python_reference(spark, any_dir):
    documents = [
        (row["stage"], row["body"]) for row in read_table_rows(any_dir, "model_replies")
    ]
    assert_same_rows(
        collect_sorted_rows(profiling.json_path_profile(spark, any_dir)),
        _expected_profile(documents),
    )


def test_variant_columns_are_profiled_as_values_and_by_path(spark, out):
    bodies = ['{"a": 1, "b": [true]}', '{"b":[true],"a":1}', '"1"', "1", "null", None]
    df = create_df(spark, "text string", *[(body,) for body in bodies]).select(
        parse_json("text").alias("v")
    )
    df = df.withColumn("nested", array(struct("v")))
    profile = run_profile(spark, {"t": df}, out)
    assert collect_sorted_rows(
        profile, "column_name", "data_type", "null_count", "distinct_count"
    ) == [
        ("nested", "array<struct<v:variant>>", 0, 5),
        ("v", "variant", 1, 5),
    ]
    paths = OutputFolder(spark, out).current("paths").drop("table_name")
    assert_same_rows(
        collect_sorted_rows(paths), _expected_profile([("v", body) for body in bodies])
    )
    assert [column.semantic_type for column in describe_dataset(df, "t").columns] == [
        "other",
        "other",
    ]


def test_non_dominant_types_for_path_are_conflicts(spark):
    bodies = [
        '{"n": 1}',
        '{"n": 2}',
        '{"n": 3, "s": "x"}',
        '{"n": "4", "s": null}',
        '{"n": null}',
    ]
    profile = json_path_profile(
        create_df(spark, "body string", *[(body,) for body in bodies]), "body"
    )
    assert collect_sorted_rows(find_json_type_conflicts(profile)) == [
        ("$.n", "number", "string", 1, 1, 0.25)
    ]
