"""Tests for compacting the releases of a long-running stream into packs."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rowproof import OutputFolder, rules
from rowproof.sources.outputs import CompactedTable
from rowproof.sources.tables import read_stream
from rowproof.streaming import records
from rowproof.streaming.runner import StreamSettings
from tests.support import create_df, collect_sorted_rows

SUMS_TABLE = CompactedTable(
    "sums", lambda df: df.groupBy("key").agg(F.sum("n").alias("n")), every=5
)


def _publish_release(output: OutputFolder, batch_id: int) -> None:
    """Publish a release and run packing. Writes with PyArrow instead of Spark to keep hundreds of releases fast."""
    with output.publish(f"batch{batch_id}") as release:
        for table in ("events", "newest"):
            Path(release.location(table)).mkdir(parents=True)
            pq.write_table(
                pa.table({"batch": [batch_id]}),
                f"{release.location(table)}/part.parquet",
            )
    output.pack(replaced=["newest"], size=25)


def test_packing_reduces_release_count_and_preserves_rows_after_restart(spark, out):
    for batch_ids in (range(60), range(60, 200)):
        output = OutputFolder(spark, out)
        for batch_id in batch_ids:
            _publish_release(output, batch_id)
    restarted = OutputFolder(spark, out)
    assert (
        len(restarted.releases) == 7 + 25 and len(os.listdir(f"{out}/_published")) < 100
    )
    assert restarted.is_published("batch199") and collect_sorted_rows(
        restarted.current("newest")
    ) == [(199,)]
    assert sorted(collect_sorted_rows(restarted.appended("events"))) == [
        (batch_id,) for batch_id in range(200)
    ]


def test_compacted_table_counts_each_change_once_across_packs(spark, out):
    output = OutputFolder(spark, out)
    for batch_id in range(9):
        with output.publish(f"batch{batch_id}") as release:
            SUMS_TABLE.add(
                output,
                release,
                create_df(spark, "key int, n bigint", (batch_id % 2, 1)),
            )
        output.pack(compacted=[SUMS_TABLE], size=2)
        assert (
            sum(
                n
                for _, n in collect_sorted_rows(
                    SUMS_TABLE.read(OutputFolder(spark, out))
                )
            )
            == batch_id + 1
        )
    assert len(output.releases) == 2


def test_stream_compacts_releases_into_packs(spark, tmp_path, out):
    schema = "event_id bigint, received_at timestamp, name string"
    for event_id in range(4):
        create_df(spark, schema, (event_id, None, "x")).coalesce(1).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
    events_df = read_stream(spark, str(tmp_path / "feed"), schema, max_batch_bytes=1)
    settings = StreamSettings(salts=1, releases_per_pack=3)
    records.start_quarantine(
        events_df, [rules.completeness("r", ["name"])], out, settings
    ).awaitTermination()
    output = OutputFolder(spark, out)
    assert [release.label for release in output.releases] == ["pack+1", "batch3"]
    assert collect_sorted_rows(output.appended("published"), "event_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
