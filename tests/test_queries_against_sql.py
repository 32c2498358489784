"""Check that every query expressible in plain SQL matches its reference SQL run in DuckDB."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from rowproof.queries import (
    audits,
    audits_sql,
    checks,
    checks_sql,
    files,
    files_sql,
    inference,
    inference_sql,
    model_replies,
    model_replies_sql,
    profiling,
    profiling_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

_MODULES = {
    profiling: profiling_sql,
    inference: inference_sql,
    checks: checks_sql,
    audits: audits_sql,
    reports: reports_sql,
    files: files_sql,
    streams: streams_sql,
}
FULL_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), False, id=name)
    for module, sql_module in _MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]
PARTIAL_SQL_CASES = [
    pytest.param(query, sql, True, id=query.__name__)
    for query, sql in [
        (inference.induce_regex, inference_sql.COMMON_CHARACTERS),
        (inference.recommend_column_rules, inference_sql.COLUMN_RULE_SUPPORT),
        (inference.generate_rules, inference_sql.DERIVED_RULES),
        (inference.learned_value_patterns, inference_sql.PATTERN_SAMPLE_SIZES),
        (audits.incremental_outlier_audit, audits_sql.DELIVERED_MEASURE_COUNTS),
        (model_replies.annotation_evidence, model_replies_sql.COLUMN_RATIOS),
    ]
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each runs many small Spark jobs that leave most cores idle."""

    def compare(query, sql, subset, data_dir):
        assert_matches_sql(query(spark, data_dir), sql, data_dir, subset)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for item in selected_items:
            query, sql, subset, tables = map(
                item.callspec.params.get, ("query", "sql", "subset", "tables")
            )
            futures[query, tables] = pool.submit(
                compare, query, sql, subset, request.getfixturevalue(tables)
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql", "subset"), FULL_SQL_CASES + PARTIAL_SQL_CASES)
def test_query_matches_reference_sql(comparisons, query, sql, subset, tables):
    comparisons[query, tables].result()
