from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowproof.llm import lexical_search, queries, queries_sql
from rowproof.llm.lexical_search import Bm25, search
from rowproof.llm.shared_terms import mine_shared_sets
from tests.llm.support import edge_case_rows, corpus, tokenize_for_index, generate_words
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    physical_plan,
    collect_sorted_rows,
    read_table_rows,
)

DOCS = [
    *((i, " ".join(generate_words(i, 5 + i))) for i in range(120)),
    *((i, "Many copies, of ONE text") for i in (None, *range(300, 200, -1))),
    *edge_case_rows(),
]
QUERIES = [
    *((f"q{i}", " ".join(generate_words(1000 + i, 25))) for i in range(30)),
    ("ties", "one ONE copies"),
    ("twice", "row twice"),
    ("accents", "ÉCOLE naïve space_it's"),
    ("unknown", "zzz"),
    ("long", " ".join(generate_words(5, 20_000))),
    ("two rows", "without"),
    ("two rows", "other"),
    (None, "id"),
    ("null", None),
    ("empty", " .,"),
]


def items(spark, rows: list[tuple]):
    return create_df(
        spark,
        "item_id string, text string, terms int, rank int",
        *[(*row, 1, None) for row in rows],
    )


def brute_force_top_k(
    docs: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in docs
        if (counts := Counter(tokenize_for_index(text)))
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    terms_by_item = defaultdict(set)
    for item_id, text in query_rows:
        terms_by_item[item_id].update(tokenize_for_index(text))

    def compute_bm25(terms: set[str], counts: Counter) -> int:
        length_factor = 100 - 90 + 90 * counts.total() * n_documents // n_terms
        return sum(
            idf[term] * (10**9 * tf // (1000 * tf + 8 * length_factor))
            for term, tf in counts.items()
            if term in terms
        )

    results = []
    for item_id, terms in terms_by_item.items():
        hits = [
            (doc_id, score)
            for doc_id, counts in doc_term_counts
            if (score := compute_bm25(terms, counts)) > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return results


@given(st.lists(st.sets(st.integers(0, 11)), max_size=12))
def test_dag_adds_each_query_term_once(term_sets):
    dag = mine_shared_sets([sorted(terms) for terms in term_sets], 12)
    times_added = dag.scores(np.arange(12), np.arange(12), np.ones(12, np.int64), 12)
    assert times_added.tolist() == [
        [int(term in terms) for term in range(12)] for terms in term_sets
    ]
    assert dag.additions <= sum(map(len, term_sets))


def test_shared_sets_reuse_smaller_shared_sets():
    dag = mine_shared_sets(
        [[0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 4, 6], [0, 1, 2, 3, 4], [0, 1, 2, 7]], 8
    )
    # {0, 1, 2} and {3, 4} combine into {0, ..., 4}, which three queries share; the fourth uses {0, 1, 2}.
    assert (dag.n_sums - dag.n_queries, len(dag.edges), dag.additions) == (3, 6, 14)


def test_shared_sets_reduce_additions_for_frequent_benchmark_terms(sample_dir):
    term_sets = [
        set(tokenize_for_index(item["text"]))
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    frequent_terms = [
        term
        for term, count in Counter(
            term for terms in term_sets for term in terms
        ).items()
        if count >= 10
    ]
    query_term_ids = [
        [
            term_id
            for term_id, term in enumerate(sorted(frequent_terms))
            if term in terms
        ]
        for terms in term_sets
    ]
    assert mine_shared_sets(query_term_ids, len(frequent_terms)).additions < 0.75 * sum(
        map(len, query_term_ids)
    )


@pytest.mark.parametrize(
    ("k", "block_bytes", "cells"),
    [(10, 2**21, 2**22), (3, 30_000, 20_000), (500, 2**21, 2**22)],
)
def test_ranks_match_brute_force(spark, monkeypatch, k, block_bytes, cells):
    monkeypatch.setattr(lexical_search, "_CELLS_AT_ONCE", cells)
    result_df = search(
        corpus(spark, DOCS), items(spark, QUERIES), k, block_bytes=block_bytes
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_top_k(DOCS, QUERIES, k)
    )


@pytest.mark.parametrize(
    "fits", [True, False], ids=["one_vocabulary", "too_many_terms"]
)
def test_blocks_share_one_corpus_scan_when_vocabulary_fits(spark, monkeypatch, fits):
    calls = Counter()

    def spy_on(name: str) -> None:
        original = getattr(lexical_search, name)
        monkeypatch.setattr(
            lexical_search, name, lambda *args: calls.update([name]) or original(*args)
        )

    spy_on("_read_corpus")
    spy_on("_search_block")
    size_limits = {"block_bytes": 3000, "vocabulary_bytes": 2**20 if fits else 1}
    result_df = search(
        corpus(spark, DOCS), items(spark, QUERIES[:34]), 3, **size_limits
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_top_k(DOCS, QUERIES[:34], 3)
    )
    assert calls["_search_block"] > 1 and calls["_read_corpus"] == (
        1 if fits else calls["_search_block"]
    )


@pytest.mark.parametrize(
    ("docs", "asked"),
    [([], QUERIES[:2]), ([(1, None), (2, "?")], QUERIES[:2]), (DOCS[:2], [])],
)
def test_empty_corpus_or_queries_return_no_rows(spark, docs, asked):
    result_df = search(corpus(spark, docs), items(spark, asked))
    assert result_df.isEmpty()
    assert result_df.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


def test_length_factors_do_not_overflow_in_a_huge_corpus():
    assert Bm25().length_factors(np.array([10**8]), 10**11, 10**14).tolist() == [
        10 + 9 * 10**6
    ]


def test_sample_search_matches_sql_without_shuffling_text_or_terms(spark, sample_dir):
    result_df = queries.benchmark_neighbours(spark, sample_dir)
    assert not re.search(r"Exchange\nInput.*(text|terms)#", physical_plan(result_df))
    assert_matches_sql(result_df, queries_sql.BENCHMARK_NEIGHBOURS, sample_dir)
