"""Tests for incremental state on growing tables: the distinct value store and numeric summaries."""

from __future__ import annotations

import json
import math
import random
import re
import statistics
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowproof import OutputFolder, Rule, rules
from rowproof.cli import FAILED, PASSED, main
from rowproof.jobs.incremental import Delivery, update_running_profile
from rowproof.jobs.running_audit import run_running_audit
from rowproof.operators import joins
from rowproof.operators.value_store import (
    FILTERS,
    VALUES,
    StoreLayout,
    ValueStore,
    with_value_hash,
)
from rowproof.queries import audits, streams
from rowproof.sources.tables import read_stream
from rowproof.streaming.outliers import start_running_audit
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    read_table_rows,
)


def test_small_delivery_reads_only_matching_files(spark, out, monkeypatch):
    initial_df = spark.range(30_000).selectExpr("string(id) AS key")
    update_running_profile(
        OutputFolder(spark, out),
        [Delivery("first", initial_df)],
        ["key"],
        StoreLayout(values_per_file=1000),
    )
    assert len(list(Path(out).glob(f"*/table={VALUES}/*/*.parquet"))) == 32

    files_read, original_read = {}, ValueStore._read

    def spy_read(store: ValueStore, table: str, files: list):
        files_read[table] = len(original_read(store, table, files).inputFiles())
        return original_read(store, table, files)

    def find_unseen(*keys: str) -> set[str]:
        values_df = with_value_hash(
            create_df(
                spark,
                "column_name string, value string",
                *[("key", key) for key in keys],
            )
        )
        return {
            row["value"]
            for row in ValueStore(OutputFolder(spark, out))
            .unseen(joins.measured(values_df))
            .collect()
        }

    monkeypatch.setattr(ValueStore, "_read", spy_read)
    assert find_unseen("7", "new") == {"new"} and files_read == {FILTERS: 2, VALUES: 1}
    new_keys = [f"new{i}" for i in range(500)]
    assert (
        find_unseen(*new_keys, "7") == set(new_keys)
        and files_read[FILTERS] == 32
        and files_read[VALUES] <= 2
    )


def test_repeated_low_cardinality_values_skip_high_cardinality_files(
    spark, out, monkeypatch
):
    def profile_delivery(name: str, start: int, end: int):
        df = spark.range(start, end).selectExpr(
            "string(id) AS key", "string(id % 200) AS job", "string(id % 2) AS b"
        )
        return update_running_profile(
            OutputFolder(spark, out),
            [Delivery(name, df)],
            df.columns,
            StoreLayout(1000),
        )

    profile_delivery("first", 0, 15_000)
    rows_read, original_read = {}, ValueStore._read

    def spy_read(store: ValueStore, table: str, files: list):
        rows_read[table] = (
            rows_read.get(table, 0) + original_read(store, table, files).count()
        )
        return original_read(store, table, files)

    monkeypatch.setattr(ValueStore, "_read", spy_read)
    history = profile_delivery("second", 15_000, 15_200).where("delivery = 'second'")
    expected = [("b", 2, 0), ("job", 200, 0), ("key", 15_200, 200)]
    assert (
        collect_sorted_rows(history, "column_name", "distinct_count", "new_values")
        == expected
        and rows_read[VALUES] == 202
    )


def test_profile_stays_exact_across_run_splits_and_merges(spark, out, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 3000)
    rng = random.Random(0)
    seen = set()
    deliveries = []
    expected = []
    for i, size in enumerate([0, 5, 5, 60, 0, 9]):
        keys = rng.choices([None, "", *map(str, range(80))], k=size)
        deliveries.append(
            Delivery(f"d{i}", create_df(spark, "key string", *[(key,) for key in keys]))
        )
        expected.append((f"d{i}", len(seen | set(keys)), len(set(keys) - seen)))
        seen |= set(keys)
    history = update_running_profile(
        OutputFolder(spark, out), deliveries, ["key"], StoreLayout(3, runs_per_merge=2)
    )
    assert (
        collect_sorted_rows(history, "delivery", "distinct_count", "new_values")
        == expected
    )
    runs = ValueStore(OutputFolder(spark, out)).runs
    assert len(runs) < 4 and sum(run.rows for run in runs) == len(seen)


def _with_read_error(delivery: Delivery) -> Delivery:
    return delivery._replace(
        rows=delivery.rows.where("raise_error('read again') IS NULL")
    )


def test_fences_cover_all_deliveries_with_bounded_state(spark, out):
    rng = np.random.default_rng(0)
    batches = [rng.lognormal(shift, 1, 100_000) for shift in range(3)]
    deliveries = [
        Delivery(f"d{n}", spark.createDataFrame(pa.table({"x": batch})))
        for n, batch in enumerate(batches)
    ]
    audit_rules = [
        rules.outlier("iqr", "x"),
        rules.outlier("zscore", "x", method="zscore"),
    ]
    run_running_audit(OutputFolder(spark, out), deliveries[:2], audit_rules)
    replayed_deliveries = [
        *map(_with_read_error, deliveries[:2]),
        deliveries[2],
        _with_read_error(deliveries[2]),
    ]
    verdicts = run_running_audit(
        OutputFolder(spark, out), replayed_deliveries, audit_rules
    ).collect()

    assert len(verdicts) == 6
    for row in verdicts:
        processed_batches = batches[: int(row["delivery"][1]) + 1]
        cumulative, current = np.concatenate(processed_batches), processed_batches[-1]
        assert row["finite_count"] == len(cumulative)
        assert [
            (cumulative <= row[name]).mean() for name in ("q1", "q3")
        ] == pytest.approx([0.25, 0.75], abs=0.006)
        assert (row["mean"], row["stddev"]) == pytest.approx(
            (cumulative.mean(), cumulative.std(ddof=1))
        )
        assert (
            row["failure_count"]
            == ((current < row["low_fence"]) | (current > row["high_fence"])).sum()
            > 0
        )
    output = OutputFolder(spark, out)
    assert len(output.current("summaries").first()["sketch"]) < 30_000
    violations = output.appended("outliers").selectExpr("x", "inline(broken_fences)")
    assert (
        violations.where("x > high_fence").count()
        == violations.count()
        == sum(row["failure_count"] for row in verdicts)
    )


def test_running_audit_handles_mixed_rules_and_columns_without_finite_values(
    spark, out
):
    df = create_df(
        spark,
        "x double, y int, broken_fences int",
        (math.nan, 1, 0),
        (None, 1, 0),
        (math.inf, 2, 0),
    )
    audit_rules = [
        rules.outlier("x", "x"),
        Rule("y", "outlier", ("y",), "y <= q1"),
        rules.uniqueness("key", ["y"]),
    ]
    verdicts = run_running_audit(
        OutputFolder(spark, out), [Delivery("only", df)], audit_rules
    )
    assert collect_sorted_rows(
        verdicts, "rule_id", "finite_count", "q1", "low_fence", "failure_count"
    ) == [
        ("key", None, None, None, 1),
        ("x", 0, None, None, 2),
        ("y", 3, 1.0, None, 1),
    ]
    assert OutputFolder(spark, out).current("outliers").columns == [
        *df.columns,
        "broken_fences_2",
    ]


def test_value_whose_square_overflows_is_flagged_without_corrupting_state(spark, out):
    batches = [[*map(float, range(30)), 1e200], [1.0, -1e250]]
    deliveries = [
        Delivery(f"d{n}", create_df(spark, "x double", *zip(batch)))
        for n, batch in enumerate(batches)
    ]
    verdicts = run_running_audit(
        OutputFolder(spark, out), deliveries, [rules.outlier("r", "x", method="zscore")]
    )
    expected = [
        ("d0", statistics.stdev(batches[0]), 1),
        ("d1", statistics.stdev(batches[0] + batches[1]), 1),
    ]
    assert_same_rows(
        collect_sorted_rows(verdicts, "delivery", "stddev", "failure_count"), expected
    )


def test_monthly_fences_are_within_rank_error_and_counts_are_exact(spark, awkward_dir):
    rows = read_table_rows(awkward_dir, "shipments")
    earliest = min(row["order_date"] for row in rows if row["order_date"])
    months = [(row["order_date"] or earliest).replace(day=1) for row in rows]
    verdicts = audits.incremental_outlier_audit(spark, awkward_dir).collect()
    assert len(verdicts) == 5 * len(set(months))
    for month, name, n, q1, q3, low, high, total, failures, passed in verdicts:
        values = [
            (row_month, row[name])
            for row_month, row in zip(months, rows)
            if row[name] is not None
        ]
        cumulative = sorted(
            value
            for row_month, value in values
            if row_month <= month and math.isfinite(value)
        )
        for p, estimate in ((0.25, q1), (0.75, q3)) if cumulative else ():
            min_rank, max_rank = (
                min(max(rank, 1), n)
                for rank in (math.floor((p - 0.01) * n), math.ceil((p + 0.01) * n + 1))
            )
            assert cumulative[min_rank - 1] <= estimate <= cumulative[max_rank - 1]
            assert (low, high) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        outlier_count = sum(
            not (math.isfinite(value) and low <= value <= high)
            for row_month, value in values
            if row_month == month
        )
        assert (n, total, failures, passed) == (
            len(cumulative),
            months.count(month),
            outlier_count,
            outlier_count / total <= 0.05,
        )


def test_stream_preserves_fences_across_restarts(spark, tmp_path, out):
    (tmp_path / "feed").mkdir()
    for i, prices in enumerate([["10", "11", "12", "13"] * 5, ["90", "12"]]):
        pq.write_table(pa.table({"price": prices}), tmp_path / "feed" / f"{i}.parquet")
        stream = read_stream(spark, str(tmp_path / "feed"), "price string")
        start_running_audit(
            stream, [rules.outlier("r", "price", cast=True)], out
        ).awaitTermination()
    output = OutputFolder(spark, out)
    assert collect_sorted_rows(
        output.appended("verdicts"), "finite_count", "failure_count"
    ) == [(20, 0), (22, 1)]
    assert collect_sorted_rows(output.appended("outliers"), "price") == [("90",)]


def test_stream_price_outliers_match_python_reference(spark, awkward_dir):
    prices = {
        row["event_id"]: row["price"]
        for row in read_table_rows(awkward_dir, "contact_feed")
    }
    is_number = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?").fullmatch
    parsed_prices = {
        event_id: float(text)
        for event_id, text in prices.items()
        if is_number(text or "")
    }
    mean = statistics.fmean(parsed_prices.values())
    stddev = statistics.stdev(parsed_prices.values())
    inlier_ids = {
        event_id
        for event_id, price in parsed_prices.items()
        if abs(price - mean) <= 3 * stddev
    }
    actual = (
        streams.stream_outlier_audit(spark, awkward_dir)
        .where("rule_id = 'price_zscore'")
        .collect()
    )
    assert sorted(row["event_id"] for row in actual) == sorted(
        {e for e in prices if prices[e] is not None} - inlier_ids
    )


def test_cli_audits_deliveries_incrementally(spark, tmp_path, out):
    (tmp_path / "rules.json").write_text(
        json.dumps([rules.outlier("r", "price", cast=True).to_record()])
    )
    (tmp_path / "may.csv").write_text("price\n" + "10\n11\n12\n13\n" * 5)
    (tmp_path / "june.csv").write_text("price\n90\n91\n")
    for name, status in (("may.csv", PASSED), ("june.csv", FAILED)):
        assert (
            main(
                [
                    "audit-delivery",
                    str(tmp_path / name),
                    str(tmp_path / "rules.json"),
                    out,
                ]
            )
            == status
        )
