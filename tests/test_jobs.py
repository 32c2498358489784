"""Tests for batch job outputs and their correctness after reruns, duplicate inputs and failures."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, raise_error

from rowproof import (
    DatasetDescription,
    OutputFolder,
    Rule,
    RuleError,
    rules,
    run_audit,
    run_auto_audit,
    run_quarantine,
)
from rowproof.cli import FAILED, NOTHING_MEASURED, PASSED, REFUSED, main
from rowproof.jobs import incremental, outliers, review_queue
from rowproof.jobs.audit import run_typed_load
from rowproof.jobs.incremental import Delivery
from rowproof.jobs.retries import load_attempts, run_audit_with_retries
from rowproof.sources import scratch
from rowproof.sources.tables import collect_at_most
from tests.support import create_df, collect_sorted_rows

RULES = [
    rules.completeness("filled", ["name"], severity="high"),
    rules.regex("short", "name", "^.{1,3}$"),
]
PEOPLE_SCHEMA = "row_id bigint, name string"


@pytest.fixture
def people(spark):
    return create_df(
        spark, PEOPLE_SCHEMA, (1, "Ann"), (2, None), (3, "Benedict"), (4, "Ann")
    )


@pytest.fixture
def contacts_csv(tmp_path) -> str:
    # Synthetic contacts, a few of them deliberately malformed.
    lines = ["customer_id,Full Name,email,phone,order_date,ship_date"]
    lines += [
        f'C{n},"Stone, Ada",user{n}@mail.example,100.555.01{n:02d}x7,2025-01-01,2025-01-03'
        for n in range(30)
    ]
    lines += ["C1,???,n/a,n/a,2025-01-05,2025-01-02"] * 3
    (tmp_path / "customers.csv").write_text("\n".join(lines))
    return str(tmp_path / "customers.csv")


def test_rerun_replaces_both_outputs_atomically(spark, people, out):
    run_audit(people, None, RULES, out)
    run_audit(people.where("row_id < 3"), None, RULES, out)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        run_audit(
            people, None, [rules.expression("raises", ["name"], "int(name) > 0")], out
        )
    output = OutputFolder(spark, out)
    assert collect_sorted_rows(output.current("audit")) == [
        (1, "Ann", 0, 0),
        (2, None, 1, 0),
    ]
    assert collect_sorted_rows(
        output.current("summary"), "rule_id", "failure_count"
    ) == [("filled", 1), ("short", 0)]


def test_quarantine_routes_every_row_exactly_once(spark, people, out):
    for _ in range(2):
        run_quarantine(people, RULES, out)
    output = OutputFolder(spark, out)
    assert collect_sorted_rows(output.current("quarantine")) == [
        (2, None, "quarantine", "filled")
    ]
    assert collect_sorted_rows(output.current("published"), "row_id", "route") == [
        (1, "clean"),
        (3, "warn"),
        (4, "clean"),
    ]
    run_quarantine(people.dropna(), RULES, out)
    assert OutputFolder(spark, out).current("quarantine").count() == 0


def test_typed_load_preserves_raw_values_of_failed_casts(spark, out):
    df = create_df(
        spark,
        "price string, day string",
        ("1.5", "2024-02-29"),
        ("12,50", "2025-02-29"),
        (None, None),
    )
    typed_df, rejected_df = run_typed_load(df, {"price": "value"}, {"day": "date"}, out)
    assert set(collect_sorted_rows(typed_df)) == {
        (1.5, dt.date(2024, 2, 29)),
        (None, None),
    }
    assert collect_sorted_rows(rejected_df, "price", "day", "failed_columns") == [
        ("12,50", "2025-02-29", "price,day")
    ]


def test_auto_audit_of_csv_publishes_every_stage(spark, contacts_csv, out):
    run_auto_audit(spark, contacts_csv, out)
    release = OutputFolder(spark, out).latest()
    metadata = DatasetDescription.from_document(release.read_json("metadata"))
    assert (metadata.dataset_name, metadata.contains_pii) == ("customers.csv", True)
    assert [c.semantic_type for c in metadata.columns] == [
        "identifier",
        "name",
        "email",
        "phone",
        "date",
        "date",
    ]
    assert release.read("profile").count() == 6
    derived_rules = [Rule.from_record(record) for record in release.read_json("rules")]
    failures = dict(
        collect_sorted_rows(release.read("summary"), "rule_id", "failure_count")
    )
    assert failures.keys() == {rule.rule_id for rule in derived_rules}
    assert {
        (rule.rule_type, rule.target_columns[0])
        for rule in derived_rules
        if failures[rule.rule_id] == 3
    } == {
        ("uniqueness", "customer_id"),
        ("regex", "Full Name"),
        ("regex", "email"),
        ("regex", "phone"),
        ("cross_column", "ship_date"),
    }
    assert release.read("audit").columns[6:] == [
        rule.flag for rule in derived_rules if rule.is_row_rule
    ]


def test_auto_audit_raises_when_no_rules_can_be_derived(spark, out):
    with pytest.raises(RuleError, match="No rule could be derived"):
        run_auto_audit(spark, create_df(spark, "remark string", (None,)), out, "blank")


def test_cli_runs_stages_individually(spark, contacts_csv, tmp_path, capsys):
    def get_json_path(folder: str, name: str) -> str:
        return (
            f"{OutputFolder(spark, str(tmp_path / folder)).latest().path}/{name}.json"
        )

    assert main(["describe", contacts_csv, str(tmp_path / "a")]) == PASSED
    assert (
        main(
            [
                "derive",
                contacts_csv,
                str(tmp_path / "b"),
                "--metadata",
                get_json_path("a", "metadata"),
            ]
        )
        == PASSED
    )
    rules_path = Path(get_json_path("b", "rules"))
    rules_path.write_text(
        rules_path.read_text().replace("Flag for manual review", "Edited by hand")
    )
    assert main(["try-rules", contacts_csv, get_json_path("b", "rules")]) == PASSED
    assert (
        main(["audit", contacts_csv, get_json_path("b", "rules"), str(tmp_path / "c")])
        == FAILED
    )
    (tmp_path / "bad.json").write_text(
        json.dumps([rules.completeness("r", ["fax"]).to_record()])
    )
    assert (
        main(["audit", contacts_csv, str(tmp_path / "bad.json"), str(tmp_path / "d")])
        == REFUSED
    )
    assert "No such column: fax" in capsys.readouterr().err
    drafts = [str(tmp_path / "bad.json"), get_json_path("b", "rules")]
    assert main(["audit-drafts", contacts_csv, *drafts, str(tmp_path / "e")]) == FAILED
    assert (
        main(["audit-drafts", contacts_csv, drafts[0], str(tmp_path / "f")]) == REFUSED
    )


def test_empty_delivery_returns_distinct_exit_code(spark, tmp_path, out):
    (tmp_path / "empty.csv").write_text("row_id,name\n")
    (tmp_path / "rules.json").write_text(
        json.dumps([rule.to_record() for rule in RULES])
    )
    assert (
        main(["audit", str(tmp_path / "empty.csv"), str(tmp_path / "rules.json"), out])
        == NOTHING_MEASURED
    )


def test_rule_ids_are_case_sensitive(spark, people, out):
    drafts = [
        [rules.completeness("dq_01", ["name"]), rules.regex("DQ_01", "name", "^$")]
    ]
    assert run_audit_with_retries(people, "people", drafts, out).failure is None
    output = OutputFolder(spark, f"{out}/result")
    assert output.current("audit").columns[-2:] == [
        "violation_dq_01",
        "violation_DQ_01_2",
    ]
    assert collect_sorted_rows(
        output.current("summary"), "rule_id", "failure_count"
    ) == [("DQ_01", 3), ("dq_01", 1)]


def _load_drafts(spark, *conditions: str | None):
    rows = [
        (n, "r", "expression", ["name"], condition)
        for n, condition in enumerate(conditions, start=1)
        if condition
    ]
    schema = "attempt int, rule_id string, rule_type string, target_columns array<string>, rule_condition string"
    return load_attempts(create_df(spark, schema, *rows))


def test_retries_record_each_error_and_publish_first_success(spark, people, out):
    drafts = _load_drafts(spark, "name RLIKE '['", None, "name <> 'Ann'", "false")
    report = run_audit_with_retries(people, "people", drafts, out)
    attempts = report.attempts.orderBy("attempt").collect()
    assert [(row["outcome"], row["flagged_rows"]) for row in attempts] == [
        ("retry", None)
    ] * 2 + [("success", 2)]
    assert (
        "PATTERN" in attempts[0]["error_text"]
        and attempts[1]["error_text"] == "There are no rules."
    )
    assert (
        report.failure is None
        and OutputFolder(spark, f"{out}/result").current("audit").count() == 4
    )


@pytest.mark.parametrize(
    ("condition", "outcome"), [("fax > 0", "exhausted"), ("int(name) >= 0", "success")]
)
def test_audit_is_not_published_unless_rules_run_on_every_row(
    spark, out, condition, outcome
):
    df = spark.range(50).selectExpr("id", "IF(id = 49, 'oops', string(id)) AS name")
    report = run_audit_with_retries(
        df, "numbers", _load_drafts(spark, condition), out, order_by=["id"]
    )
    assert report.failure and not OutputFolder(spark, f"{out}/result").releases
    assert collect_sorted_rows(report.attempts, "attempt", "outcome", "total_rows")[-1][
        1:
    ] == (outcome, None)


def _make_deliveries(spark) -> list[Delivery]:
    schema = "customer string, row_id bigint, name string"
    return [
        Delivery(
            "first",
            create_df(spark, schema, ("a", 1, None), ("b", 2, "Bo"), (None, 3, "Cy")),
        ),
        Delivery(
            "second",
            create_df(
                spark, schema, ("a", 4, "Ann"), ("a", 5, "Annabel"), ("c", 6, "")
            ),
        ),
    ]


def _with_injected_failure(delivery: Delivery) -> Delivery:
    return Delivery(
        delivery.name,
        delivery.rows.withColumn("name", raise_error("lost").cast("string")),
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (1, 1, 0, 1)])
def test_state_merge_is_order_independent_and_idempotent(spark, out, order):
    deliveries = [_make_deliveries(spark)[index] for index in order]
    states = incremental.merge_quality_states(
        OutputFolder(spark, out), deliveries, RULES, "customer", ["row_id"]
    )
    assert collect_sorted_rows(states) == [
        ("a", 5, "short", 3, True),
        ("b", 2, "", 1, False),
        ("c", 6, "short", 1, True),
    ]
    assert collect_sorted_rows(OutputFolder(spark, out).appended("set_aside")) == [
        (None, 3, "Cy")
    ]


def test_state_merge_writes_only_keys_in_delivery(spark, out):
    incremental.merge_quality_states(
        OutputFolder(spark, out), _make_deliveries(spark), RULES, "customer", ["row_id"]
    )
    latest_release = OutputFolder(spark, out).latest()
    assert not latest_release.has("states") and collect_sorted_rows(
        latest_release.read("states_changes"), "customer"
    ) == [("a",), ("c",)]


def test_failed_merge_leaves_table_readable_and_can_resume(spark, out):
    def merge(*deliveries: Delivery):
        return incremental.merge_quality_states(
            OutputFolder(spark, out), deliveries, RULES, "customer", ["row_id"]
        )

    first, second = _make_deliveries(spark)
    with pytest.raises(Exception, match="lost"):
        merge(first, _with_injected_failure(second))
    states = incremental.quality_states_table("customer", ["row_id"]).read(
        OutputFolder(spark, out)
    )
    assert collect_sorted_rows(states, "customer") == [("a",), ("b",)]
    assert collect_sorted_rows(
        merge(_with_injected_failure(first), second), "customer", "versions"
    ) == [("a", 3), ("b", 1), ("c", 1)]


def test_profile_resumes_without_rereading_earlier_deliveries(spark, out):
    first, second = _make_deliveries(spark)
    incremental.update_running_profile(
        OutputFolder(spark, out), [first], ["customer", "name"]
    )
    deliveries = [_with_injected_failure(first), second, second]
    history = incremental.update_running_profile(
        OutputFolder(spark, out), deliveries, ["customer", "name"]
    )
    assert collect_sorted_rows(history) == [
        ("first", "customer", 3, 1, 3, 3),
        ("first", "name", 3, 1, 3, 3),
        ("second", "customer", 6, 1, 4, 1),
        ("second", "name", 6, 1, 6, 3),
    ]


def test_reviews_merge_idempotently_in_any_order_and_survive_queue_recreation(
    spark, people, out
):
    def make_reviews(*rows: tuple):
        review_rows = [
            (review_id, row_id, dt.datetime(2025, 1, day), decision)
            for review_id, row_id, day, decision in rows
        ]
        return create_df(
            spark,
            "review_id bigint, row_id bigint, reviewed_at timestamp_ntz, decision string",
            *review_rows,
        )

    earlier_df = make_reviews((1, 2, 1, "reject"), (2, 99, 1, "accept"))
    later_df = make_reviews((3, 2, 2, "accept"), (4, 2, 3, None))
    output = OutputFolder(spark, out)
    review_queue.create_queue(people, RULES, output)
    assert collect_sorted_rows(review_queue.get_queue_status(output)) == [
        (2, "filled", 0, "open", None)
    ]
    for batch in (later_df, earlier_df, later_df):
        review_queue.merge_reviews(batch, OutputFolder(spark, out))
    expected = [(2, "filled", 3, "accept", dt.datetime(2025, 1, 2))]
    output = OutputFolder(spark, out)
    assert collect_sorted_rows(review_queue.get_queue_status(output)) == expected
    assert collect_sorted_rows(output.appended("unknown_reviews"), "review_id") == [
        (2,)
    ]
    review_queue.create_queue(people, RULES, output)
    assert collect_sorted_rows(review_queue.get_queue_status(output)) == expected


def test_learned_relation_is_published_as_executable_rule(spark, out):
    df = spark.range(200).selectExpr("id AS a", "id * id % 17 AS b")
    df = df.withColumn("y", expr("2 + 3 * a - b + IF(a = 50, 40, a % 2 / 10)"))
    relation = outliers.run_learn_relation(df, "y", ["a", "b"], "relation", out)
    assert relation.slopes == pytest.approx({"a": 3, "b": -1}, abs=0.1)
    learned_rules = [
        Rule.from_record(record)
        for record in OutputFolder(spark, out).latest().read_json("rules")
    ]
    assert collect_sorted_rows(
        run_audit(df, None, learned_rules, out).rows.where("violation_relation = 1"),
        "a",
    ) == [(50,)]


@pytest.mark.parametrize("second", ["2 * id + 1", "0.1D"])
def test_no_relation_is_learned_without_unique_fit(spark, out, second):
    df = spark.range(50).selectExpr("id AS a", f"{second} AS b", "id * id AS y")
    assert outliers.run_learn_relation(df, "y", ["a", "b"], "relation", out) is None


def test_outliers_are_published_with_their_fences(spark, out):
    df = create_df(
        spark,
        "kind string, size double",
        *[("big", 100.0 + n) for n in range(12)],
        ("big", 1.0),
        ("few", 1.0),
    )
    fences = outliers.run_grouped_outliers(df, "kind", "size", out)
    assert collect_sorted_rows(fences) == [
        ("big", 13, 93.0, 117.0, 1),
        ("few", 1, None, None, 0),
    ]
    assert collect_sorted_rows(OutputFolder(spark, out).current("outliers")) == [
        ("big", 1.0, 93.0, 117.0)
    ]


def test_scratch_uses_checkpoint_dir_and_requires_it_on_cluster(spark, monkeypatch):
    assert scratch.new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(scratch, "_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.get_scratch_root(spark)


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_at_most(spark.range(4), 3, "rules")
