from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from rowproof.llm import near_dedup, queries, set_sketch
from rowproof.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from rowproof.operators import joins
from tests.llm.support import (
    edge_case_rows,
    split_on_whitespace,
    corpus,
    generate_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, read_table_rows


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_on_whitespace(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
            if words
            else set()
        )
    inverted_index = defaultdict(set)
    components = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        for j in set().union(*(inverted_index[shingle] for shingle in shingles)):
            if components[i] is not components[j] and 100 * len(
                shingles & shingle_sets[j]
            ) >= 75 * len(shingles | shingle_sets[j]):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
        for shingle in shingles:
            inverted_index[shingle].add(i)
    min_ids = [
        min((rows[j][0] for j in component if rows[j][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def _replace_random_words(words: list[str], rng: random.Random, n_edits: int) -> str:
    edit_positions = dict.fromkeys(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"new{rng.random()}" if position in edit_positions else word
        for position, word in enumerate(words)
    )


def _near_duplicate_edge_cases() -> list[tuple]:
    """Build a transitive chain, variants linked only via their original, boilerplate, and pairs at/below the threshold."""
    rng = random.Random(1)
    base = generate_words(1, 140)
    footer = generate_words(2, 90)
    chain_words = generate_words(3, 400)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [_replace_random_words(base, rng, 3) for _ in range(120)] + [
        " ".join(base).upper(),
        " ".join(base),
    ]
    texts += [
        " ".join(generate_words(100 + i, rng.choice([10, 16, 40])) + footer)
        for i in range(60)
    ]
    at_threshold = generate_words(4, 104)
    below_threshold = generate_words(5, 104)
    texts += [
        " ".join(at_threshold),
        " ".join(at_threshold[:79]),
        " ".join(below_threshold),
        " ".join(below_threshold[:78]),
        "Two Words",
        "two  words",
        "two",
    ]
    return (
        list(zip(rng.sample(range(800), len(texts)), texts))
        + edge_case_rows()
        + [(908, None)]
    )


def test_components_match_brute_force(spark):
    rows = _near_duplicate_edge_cases()
    assert_same_rows(
        collect_sorted_rows(find_near_duplicates(corpus(spark, rows))),
        brute_force_near_dedup(rows),
    )


def test_exact_comparison_finds_pairs_missed_by_hubs_with_small_blocks_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_HUBS_TRIED", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    rows = _near_duplicate_edge_cases()
    result_df = find_near_duplicates(
        corpus(spark, rows), SimilarityConfig(block_shingles=15_000)
    )
    assert_same_rows(collect_sorted_rows(result_df), brute_force_near_dedup(rows))


def test_skips_pairwise_comparison_for_pages_sharing_only_a_template(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_hidden_links", None)
    rows = [
        (i, " ".join(generate_words(i, 20) + generate_words(-1, 84)[::-1]))
        for i in range(1000)
    ]
    assert find_near_duplicates(corpus(spark, rows)).where("kept").count() == len(rows)


def test_sample_corpus_components_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        collect_sorted_rows(queries.near_copy_groups(spark, sample_dir)),
        brute_force_near_dedup(rows),
    )


def test_drop_near_duplicates_keeps_lowest_id_per_group_and_all_columns(spark):
    docs_df = corpus(
        spark,
        [
            (3, "a b c d e f"),
            (1, "A B C D E F"),
            (2, None),
            (4, None),
            (None, "a b c d e f"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(1,), (2,), (4,)]


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0


def _build_sketch(elements: np.ndarray) -> np.ndarray:
    return set_sketch.sketch(elements, np.zeros(len(elements), np.int64), 1)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    assert (
        set_sketch.merge(_build_sketch(elements[:3]), _build_sketch(elements[1:]))
        == _build_sketch(elements)
    ).all()


@pytest.mark.parametrize("shared", [100, 600, 900])
def test_joint_estimate_approximates_jaccard_similarity(shared):
    sets = np.random.default_rng(shared).integers(
        0, 2**64, (40, 2000 - shared), np.uint64
    )
    left, right = (
        np.vstack([_build_sketch(row) for row in side])
        for side in (sets[:, :1000], sets[:, -1000:])
    )
    estimates = set_sketch.JointEstimator(
        left, right, np.full(40, 1000), np.full(40, 1000)
    ).most_likely()
    assert estimates.mean() == pytest.approx(shared / (2000 - shared), abs=0.02)
