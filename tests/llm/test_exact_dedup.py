from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rowproof.llm import queries, queries_sql
from rowproof.llm.exact_dedup import IndexLayout, drop_exact_duplicates, mark_duplicates
from rowproof.llm.hash_index import build_hash_index, split_buckets
from tests.llm.support import edge_case_rows, corpus
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
)

ROWS = (
    [(i, f"text {i % 40}" if i % 3 else "hot") for i in range(200)]
    + [(300, "Hot"), (None, "hot")]
    + edge_case_rows()
)


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda i: (i is not None, i)) for ids in ids_by_text.values()
    ]
    return [
        (i, ids[-1], len(ids), rank == len(ids))
        for ids in sorted_groups
        for rank, i in enumerate(ids, 1)
    ]


@pytest.mark.parametrize(
    "layout",
    [IndexLayout(), IndexLayout(bucket_capacity=3, key_bits=4)],
    ids=["usual", "collisions"],
)
def test_mark_duplicates_groups_identical_texts(spark, layout):
    marked = mark_duplicates(corpus(spark, ROWS), layout)
    assert_same_rows(
        collect_sorted_rows(marked, "doc.doc_id", "keep_id", "group_size", "kept"),
        brute_force_exact_dedup(ROWS),
    )
    assert "Python" not in physical_plan(marked)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["awkward", "empty"])
def test_drop_exact_duplicates_keeps_one_row_per_text_and_all_columns(spark, rows):
    docs = corpus(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated, "doc_id"),
        [row[:1] for row in brute_force_exact_dedup(rows) if row[3]],
    )


def test_duplicate_groups_match_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(
        queries.exact_copy_groups(spark, sample_dir),
        queries_sql.EXACT_COPY_GROUPS,
        sample_dir,
    )


def test_directory_doubling_splits_only_buckets_over_capacity():
    assert split_buckets([1, 1, 0, 1, 0, 0, 0, 0], capacity=4) == [(0, 0)]
    assert split_buckets([1, 1, 0, 1, 3, 1, 2, 2], capacity=4) == [
        (0, 1),
        (0, 1),
        (4, 2),
        (6, 2),
    ]
    assert split_buckets([9, 0], capacity=4) == [(0, 1), (1, 1)]


def test_buckets_are_disjoint_key_ranges_within_capacity(spark, out):
    keys = spark.range(3000).select(IndexLayout().key(col("id") % 1000).alias("key"))
    index = build_hash_index(keys, out, capacity=100)
    buckets = sorted(
        index.entries.groupBy("bucket")
        .agg(F.min("key"), F.max("key"), count("*"), F.sum("rows"))
        .collect()
    )
    assert (
        all(0 < bucket[3] <= 100 for bucket in buckets)
        and sum(bucket[4] for bucket in buckets) == 3000
    )
    assert all(
        previous[2] < current[1] for previous, current in zip(buckets, buckets[1:])
    )


def test_raises_when_max_depth_is_too_low_for_bucket_capacity(spark):
    with pytest.raises(ValueError, match="depth 2"):
        mark_duplicates(
            corpus(spark, ROWS), IndexLayout(bucket_capacity=3, max_depth=2)
        )
