"""Check queries with no plain SQL equivalent against brute-force Python references or their error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import statistics
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql.functions import count_if, expr, lit

from rowproof.plans.rules import CATEGORIES, SEVERITIES
from rowproof.queries import audits, checks, inference, profiling, reports
from rowproof.queries.tables import CONTACT_COLUMNS
from rowproof.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    reference_sigma_clip,
    collect_sorted_rows,
    read_table_rows,
)


def _get_finite_values(rows: list[dict], column_name: str) -> list[float]:
    return [
        float(row[column_name])
        for row in rows
        if row[column_name] is not None and math.isfinite(row[column_name])
    ]


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_json_records_round_trip(spark, any_dir):
    contacts = {row["row_id"]: row for row in read_table_rows(any_dir, "contacts")}
    exported = profiling.records_json(spark, any_dir).collect()
    assert sorted(row_id for row_id, _ in exported) == sorted(contacts)
    for row_id, record_json in exported:
        record = json.loads(record_json)
        record["loaded_at"] = dt.datetime.fromisoformat(record["loaded_at"])
        assert list(record.items()) == list(contacts[row_id].items())


def test_approx_profile_is_within_error_bounds(spark, any_dir):
    contacts = read_table_rows(any_dir, "contacts")
    profile = profiling.approx_profile(spark, any_dir).collect()
    assert sorted(row["column_name"] for row in profile) == sorted(CONTACT_COLUMNS)
    for name, row_count, null_count, estimate, distinct_ratio in profile:
        values = [row[name] for row in contacts]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert estimate <= row_count and _is_within_tolerance(
            estimate, len(set(values))
        )
        assert distinct_ratio == (estimate / row_count if row_count else None)


def test_rolling_distinct_profile_is_within_error_bounds(spark, any_dir):
    rows_by_day = defaultdict(list)
    for row in read_table_rows(any_dir, "contacts"):
        rows_by_day[row["loaded_at"].date()].append(row)
    profile = profiling.rolling_distinct_profile(spark, any_dir).collect()
    assert len(profile) == len(rows_by_day) * len(profiling.KEY_COLUMNS)
    for day, name, row_count, estimate, _ in profile:
        window_values = [
            row[name]
            for offset in range(30)
            for row in rows_by_day.get(day - dt.timedelta(days=offset), ())
        ]
        assert (
            row_count == len(window_values)
            and estimate <= row_count
            and _is_within_tolerance(estimate, len(set(window_values)))
        )


def test_approx_fences_are_within_error_bounds_with_exact_outlier_counts(
    spark, any_dir
):
    shipments = read_table_rows(any_dir, "shipments")
    fences = checks.approx_outlier_fences(spark, any_dir).collect()
    assert len(fences) == len(checks.FENCED_MEASURES)
    for name, count, q1, q3, low, high, outlier_count in fences:
        values = sorted(_get_finite_values(shipments, name))
        assert count == len(values)
        for probability, quartile in ((0.25, q1), (0.75, q3)) if values else ():
            min_rank = math.floor((probability - 0.001) * count)
            max_rank = math.ceil((probability + 0.001) * count + 1)
            assert (
                values[max(min_rank, 1) - 1]
                <= quartile
                <= values[min(max_rank, count) - 1]
            )
        assert outlier_count == sum(
            row[name] is not None and not low <= row[name] <= high for row in shipments
        )


def test_outlier_clipping_matches_reference_sigma_clip(spark, any_dir):
    shipments = read_table_rows(any_dir, "shipments")
    expected = [
        (name, *reference_sigma_clip(_get_finite_values(shipments, name)))
        for name in checks.CLIPPED_MEASURES
    ]
    assert_same_rows(
        collect_sorted_rows(checks.outlier_clipping(spark, any_dir)), expected
    )


def _get_link_keys(row: dict) -> list[tuple]:
    email = re.sub("[A-Z]", lambda match: match[0].lower(), row["email"] or "")
    digits = re.sub("[^0-9]", "", re.split("[xX]", row["phone"] or "")[0])[-10:]
    candidates = {
        ("id", row["customer_id"]): row["customer_id"],
        ("email", email): "@" in email and email != "none@example.com",
        ("phone", digits): len(digits) == 10 and int(digits),
    }
    return [key for key, is_valid in candidates.items() if is_valid]


def test_duplicate_clusters_match_connected_components(spark, any_dir):
    keys_by_row_id = {
        row["row_id"]: _get_link_keys(row)
        for row in read_table_rows(any_dir, "contacts")
    }
    row_ids_by_key = defaultdict(list)
    for row_id, keys in keys_by_row_id.items():
        for key in keys:
            row_ids_by_key[key].append(row_id)
    expected, unvisited = [], set(keys_by_row_id)
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbors = {
                other
                for key in keys_by_row_id[member]
                for other in row_ids_by_key.pop(key, ())
            } & unvisited
            unvisited -= neighbors
            cluster += neighbors
        cluster_id = min(cluster)
        expected += [(member, cluster_id, len(cluster)) for member in cluster]
    assert_same_rows(
        collect_sorted_rows(checks.duplicate_clusters(spark, any_dir)), expected
    )


def test_inferred_regex_rejection_counts_match_python_reference(spark, any_dir):
    contacts = read_table_rows(any_dir, "contacts")
    for row in inference.induce_regex(spark, any_dir).collect():
        values = [
            contact[row["column_name"]]
            for contact in contacts
            if contact[row["column_name"]] is not None
        ]
        rejected = [
            value
            for value in values
            if not (row["pattern"] and regex.search(row["pattern"], value))
        ]
        assert len(rejected) == row["rejected_rows"]


def test_review_sample_returns_violations_with_sampling_weights(spark, any_dir):
    population = defaultdict(set)
    for source_id, rule_id, row_id in collect_sorted_rows(
        reports.review_queue(spark, any_dir), "source_id", "rule_id", "row_id"
    ):
        population[source_id, rule_id].add(row_id)
    samples = defaultdict(dict)
    for (
        source_id,
        rule_id,
        sample_rank,
        row_id,
        stratum_size,
        weight,
    ) in reports.review_sample(spark, any_dir).collect():
        assert stratum_size == len(
            population[source_id, rule_id]
        ) and weight == stratum_size / min(stratum_size, 20)
        samples[source_id, rule_id][sample_rank] = row_id
    assert samples.keys() == population.keys()
    for stratum, sample in samples.items():
        assert sorted(sample) == list(range(1, min(20, len(population[stratum])) + 1))
        assert (
            len(set(sample.values())) == len(sample)
            and set(sample.values()) <= population[stratum]
        )


def test_sampled_verdicts_are_within_error_bounds(spark, any_dir):
    exact_results = {
        row["rule_id"]: row for row in audits.apply_dq_rules(spark, any_dir).collect()
    }
    verdicts = reports.sampled_verdicts(spark, any_dir).collect()
    assert len(verdicts) == sum(
        row["rule_type"] != "uniqueness" for row in exact_results.values()
    )
    for rule_id, total, n, estimate, verdict in verdicts:
        assert total == exact_results[rule_id]["total_rows"] and abs(
            n - total / 10
        ) <= 2 * math.sqrt(total)
        if not n:
            assert (estimate, verdict) == (None, "unsure")
            continue
        p = exact_results[rule_id]["violation_ratio"]
        threshold = exact_results[rule_id]["threshold"]
        assert abs(estimate - p) <= 5 * math.sqrt(p * (1 - p) / n) + 3 / n
        margin = 3 * math.sqrt(threshold * (1 - threshold) / n)
        assert verdict == (
            "pass"
            if estimate < threshold - margin
            else "fail" if estimate > threshold + margin else "unsure"
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_generate_metadata_classifies_contact_columns(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    metadata = {
        row["column_name"]: row
        for row in inference.generate_metadata(spark, data_dir).collect()
    }
    assert metadata.keys() == set(CONTACT_COLUMNS)
    assert {row[1:4] for row in metadata.values()} == {
        ("contacts", True, "customer_data")
    }
    categories = {
        name: metadata[name]["pii_category"]
        for name in ("full_name", "email", "phone", "company", "price")
    }
    direct_identifiers = dict.fromkeys(
        ("full_name", "email", "phone"), "direct_identifier"
    )
    assert categories == {
        **direct_identifiers,
        "company": "indirect_identifier",
        "price": None,
    }
    # Synthetic values in formats that the generated patterns must accept.
    variants = {
        "full_name": "Dr. A. Stone",
        "phone": "100.555.0100x7",
        "company": "Wu-Park & Co",
        "job": "Editor, a/b",
    }
    for name, variant in variants.items():
        (rule,) = [
            rule
            for rule in json.loads(metadata[name]["rules_json"])
            if rule["rule_type"] == "regex"
        ]
        assert regex.search(rule["expression"], variant) and not regex.search(
            rule["expression"], "???"
        )
        assert rule["severity"] == "high"


def _count_rule_failures(df, rule) -> int:
    if rule["rule_type"] == "uniqueness":
        return (
            df.count()
            - df.select(*rule["target_columns"].split(",")).distinct().count()
        )
    return df.where(~expr(rule["rule_condition"])).count()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_auto_audit_covers_all_categories_with_correct_failure_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    summary = audits.auto_audit(spark, data_dir).collect()
    contacts_df = read_table(spark, data_dir, "contacts")
    derived_rules = {(rule["rule_type"], rule["target_columns"]) for rule in summary}
    regex_rules = {("regex", name) for name in ("email", "phone", "full_name")}
    assert derived_rules >= regex_rules | {
        ("uniqueness", "customer_id"),
        ("cross_column", "ship_date,order_date"),
    }
    assert {rule["rule_category"] for rule in summary} == set(CATEGORIES)
    assert not {rule_type for rule_type, _ in derived_rules} & {
        "range_check",
        "outlier",
        "correlation_check",
    }
    assert sorted(rule["rule_id"] for rule in summary) == [
        f"dq_{n:02d}" for n in range(1, len(summary) + 1)
    ]
    for rule in summary:
        assert (
            rule["failure_count"] == _count_rule_failures(contacts_df, rule)
            and rule["severity"] in SEVERITIES
        )


def test_auto_audit_returns_zero_counts_for_empty_table(spark, empty_dir):
    assert set(
        collect_sorted_rows(
            audits.auto_audit(spark, empty_dir), "total_rows", "failure_count", "passed"
        )
    ) == {(0, 0, None)}


def test_auto_audit_adds_numeric_rules_for_typed_table(spark, sample_dir):
    summary = audits.auto_audit_typed(spark, sample_dir).collect()
    shipments_df = read_table(spark, sample_dir, "shipments")
    type_counts = Counter(rule["rule_type"] for rule in summary)
    assert all(
        type_counts[rule_type]
        for rule_type in (
            "range_check",
            "outlier",
            "correlation_check",
            "cross_column",
            "uniqueness",
        )
    )
    for rule in summary:
        if rule["rule_type"] in ("range_check", "cross_column", "uniqueness"):
            assert rule["failure_count"] == _count_rule_failures(shipments_df, rule)


def _count_failures_in_isolation(df, draft: dict) -> int | None:
    """Return the failure count of a draft rule run in isolation, or None if it cannot be evaluated."""
    target_columns = draft["target_columns"] or []
    rule_type = draft["rule_type"]
    try:
        if rule_type == "uniqueness":
            return (
                df.count() - df.select(*target_columns).distinct().count()
                if target_columns
                else None
            )
        return df.agg(count_if(~expr(draft["rule_condition"]))).first()[0]
    except Exception:
        return None


def _get_failure_counts_by_draft(report_df) -> dict[int, int | None]:
    rows = report_df.collect()
    assert all(
        row["success"] == (row["failure_count"] is not None) != bool(row["error_text"])
        for row in rows
    )
    return {row["draft_id"]: row["failure_count"] for row in rows}


def test_dry_run_matches_rules_run_in_isolation(spark, sample_dir):
    sample_df = (
        read_table(spark, sample_dir, "contacts")
        .orderBy("row_id")
        .limit(20)
        .checkpoint()
    )
    drafts = [
        draft
        for draft in read_table_rows(sample_dir, "draft_rules")
        if draft["dataset_name"] == "contacts"
    ]
    expected = {
        draft["draft_id"]: _count_failures_in_isolation(sample_df, draft)
        for draft in drafts
    }
    assert (
        _get_failure_counts_by_draft(audits.dry_run_rules(spark, sample_dir))
        == expected
    )


def test_unchecked_audit_matches_rules_run_in_isolation(spark, awkward_dir):
    shipments_df = read_table(spark, awkward_dir, "shipments")
    rows = read_table_rows(awkward_dir, "shipments")

    def count_expected_failures(draft: dict) -> int | None:
        target_columns = draft["target_columns"]
        if draft["rule_type"] not in ("outlier", "correlation_check"):
            return _count_failures_in_isolation(shipments_df, draft)
        if any(
            dict(shipments_df.dtypes)[name] not in ("int", "bigint", "double")
            for name in target_columns
        ):
            return None
        if draft["rule_type"] == "outlier":
            q1, _, q3 = statistics.quantiles(
                _get_finite_values(rows, target_columns[0]), n=4, method="inclusive"
            )
            return _count_failures_in_isolation(
                shipments_df.withColumns({"q1": lit(q1), "q3": lit(q3)}), draft
            )
        finite_rows = [
            row
            for row in rows
            if all(_get_finite_values([row], name) for name in target_columns)
        ]
        r = statistics.correlation(
            *[_get_finite_values(finite_rows, name) for name in target_columns]
        )
        return _count_failures_in_isolation(
            spark.range(1).select(lit(r).alias("r")), draft
        )

    drafts = [
        draft
        for draft in read_table_rows(awkward_dir, "draft_rules")
        if draft["dataset_name"] == "shipments"
    ]
    assert _get_failure_counts_by_draft(
        audits.audit_unchecked_rules(spark, awkward_dir)
    ) == {d["draft_id"]: count_expected_failures(d) for d in drafts}


def test_retries_stop_at_first_executable_rule_list(spark, any_dir):
    contacts_df = read_table(spark, any_dir, "contacts")
    drafts = read_table_rows(any_dir, "draft_rules")
    fourth_attempt_drafts = [
        draft
        for draft in drafts
        if (draft["dataset_name"], draft["attempt"]) == ("contacts", 4)
    ]
    violation_predicates = [
        f"NOT ({draft['rule_condition']})"
        for draft in fourth_attempt_drafts
        if draft["rule_type"] != "uniqueness"
    ]
    row_counts = (
        contacts_df.count(),
        contacts_df.where(" OR ".join(violation_predicates)).count(),
    )
    rule_counts = Counter((draft["dataset_name"], draft["attempt"]) for draft in drafts)
    outcomes_by_dataset = {
        "contacts": ["retry"] * 3 + ["success"],
        "shipments": ["retry"] * 4 + ["exhausted"],
    }
    expected = [
        (
            name,
            attempt,
            rule_counts[name, attempt],
            outcome,
            *(row_counts if outcome == "success" else (None, None)),
        )
        for name, outcomes in outcomes_by_dataset.items()
        for attempt, outcome in enumerate(outcomes, start=1)
    ]
    assert_same_rows(
        collect_sorted_rows(audits.audit_with_retries(spark, any_dir)), expected
    )
