from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import pytest

from rowproof.llm import queries
from rowproof.llm.decontamination import (
    build_benchmark_windows,
    drop_contaminated,
    find_contamination,
    search_windows,
)
from rowproof.llm.positional_index import PositionalIndex, build_index, find_phrases
from rowproof.operators import joins
from tests.llm.support import edge_case_rows, corpus, tokenize_for_index, generate_words
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    read_table_rows,
)

LONG_ITEM_WORDS = generate_words(1, 25)
BENCHMARK_ITEMS = [
    (10, " ".join(LONG_ITEM_WORDS)),
    (9, " ".join(LONG_ITEM_WORDS[5:15])),
    (2, "École naïve"),
    (3, "la la la"),
    (4, None),
    (5, "?!"),
    (None, "twice"),
]
ROWS = [
    (
        1,
        "Before: "
        + ", ".join(LONG_ITEM_WORDS[3:17]).replace("th", "TH")
        + " and after "
        + " ".join(LONG_ITEM_WORDS[:10]),
    ),
    (2, " ".join(LONG_ITEM_WORDS[:9] + ["other"] + LONG_ITEM_WORDS[10:19])),
    (3, "la la la la x la la"),
    (4, "école naïve"),
    (5, "École-NAïVE"),
    *edge_case_rows(),
]


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize_for_index(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            item_ids_by_window[tuple(words[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )
    results = []
    window_lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = tokenize_for_index(text)
        hit_positions = set()
        item_ids = set()
        for length in window_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(item_ids),
                bool(hit_positions),
            )
        )
    return results


def _build_benchmark_windows(spark, items):
    return build_benchmark_windows(
        create_df(spark, "item_id bigint, text string", *items, *items)
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_find_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    actual = find_contamination(
        corpus(spark, ROWS), _build_benchmark_windows(spark, BENCHMARK_ITEMS)
    ).collect()
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert_same_rows(
        [tuple(row[name] for name in columns) for row in actual],
        brute_force_contamination(ROWS, BENCHMARK_ITEMS),
    )
    assert [list(map(tuple, row["spans"])) for row in actual if row["doc_id"] == 1] == [
        [(1, 15), (17, 27)]
    ]


@pytest.mark.parametrize(
    ("rows", "items"),
    [(ROWS, BENCHMARK_ITEMS), (ROWS, []), ([], BENCHMARK_ITEMS)],
    ids=["both", "no_items", "no_rows"],
)
def test_drop_contaminated_keeps_clean_rows_and_all_columns(spark, rows, items):
    docs = corpus(spark, rows)
    clean_docs = drop_contaminated(docs, _build_benchmark_windows(spark, items))
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(clean_docs, "doc_id"),
        [row[:1] for row in brute_force_contamination(rows, items) if not row[4]],
    )


def test_persisted_index_supports_phrase_and_proximity_search(spark, out):
    build_index(
        corpus(
            spark,
            [
                (1, "the quick fox ran"),
                (2, "so the quick brown fox ran"),
                (3, "the fox ran a b quick"),
            ],
        ),
        out,
    )
    index = PositionalIndex.open(spark, out)
    phrases = create_df(
        spark,
        "phrase int, words array<string>",
        (1, ["the", "quick", "fox", "ran"]),
        (2, ["the", "wolf"]),
    )
    for slack, expected in [(0, [(1, 1, 0, 3)]), (1, [(1, 1, 0, 3), (2, 1, 1, 5)])]:
        actual = find_phrases(index, phrases, slack).join(index.documents, "row")
        assert (
            collect_sorted_rows(actual, "doc_id", "phrase", "first", "last") == expected
        )


def test_proximity_search_with_repeated_words_matches_brute_force(spark, out):
    rng, slack = random.Random(0), 2
    texts = [rng.choices("aabbcd", k=rng.randrange(14)) for _ in range(40)] + [
        ["it", "is", "very", "good"]
    ]
    phrases = [rng.choices("aabbcd", k=rng.randint(1, 4)) for _ in range(15)] + [
        ["very", "very"]
    ]
    expected = {}
    for doc_id, words in enumerate(texts):
        for phrase_id, phrase in enumerate(phrases):
            for positions in combinations(range(len(words)), len(phrase)):
                if [words[pos] for pos in positions] == phrase and positions[
                    -1
                ] - positions[0] < len(phrase) + slack:
                    expected.setdefault(
                        (doc_id, phrase_id, positions[0]), positions[-1]
                    )
    index = build_index(corpus(spark, list(enumerate(map(" ".join, texts)))), out)
    actual = find_phrases(
        index,
        create_df(spark, "phrase int, words array<string>", *enumerate(phrases)),
        slack,
    )
    actual = collect_sorted_rows(
        actual.join(index.documents, "row"), "doc_id", "phrase", "first", "last"
    )
    assert_same_rows(actual, [(*key, last) for key, last in expected.items()])


def test_existing_index_finds_exact_and_near_matches_for_new_benchmark(spark, out):
    build_index(
        corpus(spark, [(1, "a b c"), (2, "x a y b c"), (3, "a y y b c"), (4, "b a c")]),
        out,
    )
    actual = search_windows(
        PositionalIndex.open(spark, out),
        _build_benchmark_windows(spark, [(7, "A, b, c.")]),
        slack=1,
    )
    assert collect_sorted_rows(
        actual,
        "doc_id",
        "n_hit",
        "item_ids",
        "n_near_hit",
        "near_item_ids",
        "contaminated",
    ) == [
        (1, 3, ["7"], 3, ["7"], True),
        (2, 0, [], 4, ["7"], True),
        (3, 0, [], 0, [], False),
        (4, 0, [], 0, [], False),
    ]


def test_benchmark_overlap_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force_contamination(
            rows, items
        )
    ]
    actual = queries.benchmark_overlap(spark, sample_dir).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        row["n_near_hit"] >= row["n_hit"] and row["n_near_items"] >= row["n_items"]
        for row in actual
    )
