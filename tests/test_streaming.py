"""Verify that streaming results match batch results despite out-of-order input, restarts and micro-batch replay."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest

from rowproof import OutputFolder, RuleError, rules
from rowproof.queries import streams_sql
from rowproof.queries.streams import ORDER_KEY, WATCHED_COLUMNS
from rowproof.queries.tables import (
    CONTACT_COLUMNS,
    CONTACT_KEY,
    FEED_SCHEMA,
    UPLOAD_SCHEMA,
    suite,
)
from rowproof.sources.csv_files import stream_uploads
from rowproof.sources.tables import read_stream, read_table
from rowproof.streaming import arrivals, monitors, records
from rowproof.streaming.runner import StreamSettings
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)

_SCHEMAS = {"contact_feed": FEED_SCHEMA, "csv_files": UPLOAD_SCHEMA}


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, out):
    """Stream a table's three files, one per query run, deleting the second micro-batch's commit to force a replay."""

    def run(table: str, start_query) -> OutputFolder:
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_id, part_file in enumerate(
            sorted((Path(awkward_dir) / f"{table}.parquet").iterdir())
        ):
            shutil.copy(part_file, input_dir)
            start_query(
                read_stream(spark, str(input_dir), _SCHEMAS[table])
            ).awaitTermination()
            if batch_id == 1:
                for name in ("1", ".1.crc"):
                    (Path(out) / "_stream" / "commits" / name).unlink()
                start_query(
                    read_stream(spark, str(input_dir), _SCHEMAS[table])
                ).awaitTermination()
        output = OutputFolder(spark, out)
        assert [release.label for release in output.releases] == [
            "batch0",
            "batch1",
            "batch2",
        ]
        return output

    return run


@pytest.fixture(scope="module")
def approved(spark, awkward_dir):
    return suite(spark, awkward_dir)


def _query_event_ids(data_dir: str, condition: str) -> list[int]:
    rows = (
        connect_duckdb(data_dir)
        .sql(f"SELECT DISTINCT event_id FROM contact_feed WHERE {condition}")
        .fetchall()
    )
    return sorted(event_id for (event_id,) in rows)


def _get_quarantined_event_ids(output: OutputFolder) -> list[int]:
    return sorted(row["event_id"] for row in output.appended("set_aside").collect())


def test_quarantine(replay, approved, awkward_dir, out):
    output = replay(
        "contact_feed",
        lambda events_df: records.start_quarantine(events_df, approved, out),
    )
    published_df = output.appended("published")
    quarantined_df = output.appended("quarantine")
    assert set(collect_sorted_rows(quarantined_df, "route")) == {("quarantine",)} and (
        "quarantine",
    ) not in collect_sorted_rows(published_df, "route")
    assert_matches_sql(
        published_df.unionByName(quarantined_df),
        streams_sql.STREAM_QUARANTINE,
        awkward_dir,
        subset=True,
    )


def test_latest_records(replay, approved, awkward_dir, out):
    output = replay(
        "contact_feed",
        lambda events_df: records.start_latest_records(
            events_df, approved, CONTACT_KEY, out, compact_every=2
        ),
    )
    assert [release.has("latest") for release in output.releases] == [
        False,
        True,
        False,
    ]
    latest_df = records.latest_records_table(CONTACT_KEY).read(output)
    assert_matches_sql(
        latest_df, streams_sql.STREAM_AUDIT_UPSERT, awkward_dir, subset=True
    )
    assert _get_quarantined_event_ids(output) == _query_event_ids(
        awkward_dir, "customer_id IS NULL"
    )


def test_running_summary(replay, approved, awkward_dir, out):
    output = replay(
        "contact_feed",
        lambda events_df: monitors.start_running_summary(events_df, approved, out),
    )
    assert_matches_sql(
        output.current("summary"),
        streams_sql.STREAM_RUNNING_SUMMARY,
        awkward_dir,
        subset=True,
    )


def test_window_verdicts(replay, approved, awkward_dir, out):
    output = replay(
        "contact_feed",
        lambda events_df: monitors.start_window_verdicts(events_df, approved, out),
    )
    assert_matches_sql(
        output.current("verdicts"), streams_sql.STREAM_WINDOW_VERDICTS, awkward_dir
    )
    late_event_condition = (
        "event_time IS NULL OR received_at > event_time + INTERVAL 1 DAY"
    )
    assert _get_quarantined_event_ids(output) == _query_event_ids(
        awkward_dir, late_event_condition
    )


def test_daily_uniqueness(replay, awkward_dir, out):
    output = replay(
        "contact_feed",
        lambda events_df: monitors.start_daily_uniqueness(events_df, ORDER_KEY, out),
    )
    assert_matches_sql(
        output.current("uniqueness"), streams_sql.STREAM_UNIQUENESS, awkward_dir
    )


def test_null_drift(spark, replay, awkward_dir, out):
    history_df = read_table(spark, awkward_dir, "contacts")
    output = replay(
        "contact_feed",
        lambda events_df: monitors.start_null_drift(
            events_df, history_df, WATCHED_COLUMNS, out
        ),
    )
    assert_matches_sql(
        output.current("null_drift"), streams_sql.STREAM_NULL_DRIFT, awkward_dir
    )


def test_violation_bursts(replay, approved, awkward_dir, out):
    output = replay(
        "contact_feed",
        lambda events_df: monitors.start_violation_bursts(events_df, approved, out),
    )
    assert output.current("incidents").where("source_id = 999").count() == 2
    assert_matches_sql(
        output.current("incidents"), streams_sql.STREAM_VIOLATION_BURSTS, awkward_dir
    )


def test_csv_arrivals(replay, approved, awkward_dir, out):
    output = replay(
        "csv_files",
        lambda uploads_df: arrivals.start_csv_arrivals(
            uploads_df, CONTACT_COLUMNS, CONTACT_KEY, approved, out
        ),
    )
    totals_df = output.current("totals")
    assert_matches_sql(totals_df, streams_sql.STREAM_CSV_ARRIVALS, awkward_dir)
    stored_counts = (
        output.appended("audit").count(),
        output.appended("quarantine").count(),
    )
    assert stored_counts == tuple(
        totals_df.selectExpr("sum(total_rows)", "sum(rejected_files)").first()
    )


@pytest.mark.parametrize("job", ["quarantine", "uniqueness"])
def test_retention_period_bounds_state_size(spark, tmp_path, out, job):
    schema = "event_id bigint, received_at timestamp_ntz, name string"
    input_dir = str(tmp_path / "inbox")
    settings = StreamSettings(remember_days=2)
    dq_rules = [rules.completeness("filled", ["name"])]
    for day, event_ids in ((1, range(50)), (10, [100, 100]), (11, [101])):
        events = [
            (event_id, dt.datetime(2025, 7, day, 12), f"name {event_id}")
            for event_id in event_ids
        ]
        create_df(spark, schema, *events).write.mode("append").parquet(input_dir)
        events_df = read_stream(spark, input_dir, schema)
        if job == "quarantine":
            query = records.start_quarantine(events_df, dq_rules, out, settings)
        else:
            query = monitors.start_daily_uniqueness(events_df, ["name"], out, settings)
        query.awaitTermination()
    assert (
        max(
            operator["numRowsTotal"]
            for operator in query.lastProgress["stateOperators"]
        )
        <= 3
    )
    output = OutputFolder(spark, out)
    if job == "quarantine":
        assert output.appended("published").count() == 52
    else:
        assert collect_sorted_rows(
            output.current("uniqueness"), "deliveries", "distinct_keys"
        ) == [(1, 1), (2, 1), (50, 50)]


@pytest.mark.parametrize(("salts", "most_in_one_store"), [(1, 4000), (64, 8)])
def test_salting_reduces_hot_key_skew_before_final_deduplication(
    spark, tmp_path, out, salts, most_in_one_store
):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "1L AS event_id", "TIMESTAMP_NTZ '2025-07-01' received_at"
    )
    duplicates_df.write.parquet(str(tmp_path / "inbox"))
    events_df = read_stream(spark, str(tmp_path / "inbox"), duplicates_df.schema)
    dq_rules = [rules.completeness("filled", ["event_id"])]
    query = records.start_quarantine(
        events_df, dq_rules, out, StreamSettings(salts=salts)
    )
    query.awaitTermination()
    final_state_operator = query.lastProgress["stateOperators"][0]
    assert (
        final_state_operator["numRowsUpdated"]
        == OutputFolder(spark, out).appended("published").count()
        == 1
    )
    assert (
        final_state_operator["customMetrics"]["numDroppedDuplicateRows"]
        < most_in_one_store
    )


def test_files_in_landing_directory_are_audited_once(spark, tmp_path, out):
    dq_rules = [rules.completeness("filled", ["name"])]
    files_by_day = {
        "mon": {"a.csv": "id,name\n1,\n2,Bo\n"},
        "tue": {"a.csv": "id,name\n1,\n2,Bo\n", "b.csv": "sku\n9\n"},
    }
    for day, files in files_by_day.items():
        (tmp_path / "landing" / "north" / day).mkdir(parents=True)
        for name, body in files.items():
            (tmp_path / "landing" / "north" / day / name).write_text(body)
        uploads_df = stream_uploads(spark, str(tmp_path / "landing"))
        arrivals.start_csv_arrivals(
            uploads_df, ["id", "name"], "id", dq_rules, out
        ).awaitTermination()
    assert collect_sorted_rows(OutputFolder(spark, out).current("totals")) == [
        ("north", 3, 1, 1, 2, 1)
    ]


def test_large_files_are_deduplicated_across_split_sizes(spark, tmp_path, out):
    lines = [f"{n},n{n}\n" for n in range(2000)]
    lines_by_day = {"monday": lines, "tuesday": lines, "wednesday": lines[::-1]}
    for split_bytes, (day, body) in zip((4096, 7000, 4096), lines_by_day.items()):
        (tmp_path / "landing" / "north" / day).mkdir(parents=True)
        (tmp_path / "landing" / "north" / day / "a [1].csv").write_text(
            "".join(["id,name\n", *body])
        )
        uploads_df = stream_uploads(
            spark, str(tmp_path / "landing"), whole_file_bytes=100
        )
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            arrivals.start_csv_arrivals(
                uploads_df, ["id", "name"], "id", [rules.regex("r", "id", "..")], out
            ).awaitTermination()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted_rows(OutputFolder(spark, out).current("totals")) == [
        ("north", 3, 2, 0, 4000, 20)
    ]


@pytest.mark.parametrize(
    "limits", [(100, 0), (0, 100)], ids=["whole_first", "split_first"]
)
def test_file_deduplication_distinguishes_line_endings_in_both_read_modes(
    spark, tmp_path, out, limits
):
    for day, whole_file_bytes in enumerate(limits):
        for index, body in enumerate([b"id\n1\n", b"id\r\n1\r\n", b"id\n1"]):
            (tmp_path / "landing" / "north" / f"{day}-{index}").mkdir(parents=True)
            (tmp_path / "landing" / "north" / f"{day}-{index}" / "a.csv").write_bytes(
                body
            )
        uploads_df = stream_uploads(
            spark, str(tmp_path / "landing"), whole_file_bytes=whole_file_bytes
        )
        arrivals.start_csv_arrivals(
            uploads_df, ["id"], "id", [rules.completeness("r", ["id"])], out
        ).awaitTermination()
    assert collect_sorted_rows(OutputFolder(spark, out).current("totals")) == [
        ("north", 6, 3, 0, 3, 0)
    ]


def test_streaming_rejects_outlier_rules(spark, tmp_path, out):
    with pytest.raises(RuleError, match="stream"):
        records.start_quarantine(
            read_stream(spark, str(tmp_path), FEED_SCHEMA),
            [rules.outlier("o", "source_id")],
            out,
        )
