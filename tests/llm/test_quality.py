from __future__ import annotations

import zlib

import numpy as np
import pytest

from rowproof.llm import queries
from rowproof.llm.quality import dual_coordinate_descent, train_quality_model
from tests.llm.support import edge_case_rows, corpus, generate_words
from tests.support import create_df, read_table_rows

LABEL_SCHEMA = "doc_id bigint, quality int, text string"


def _generate_text(doc_id: int) -> str:
    """Generate synthetic text: prose for even ids and repeated words for odd ids."""
    words = generate_words(doc_id, 60)
    return (
        " ".join(word for word in words[:6] for _ in range(10))
        if doc_id % 2
        else " ".join(words)
    )


def _collect_scores(docs_df, model) -> dict:
    return dict(docs_df.select("doc_id", model.score("text")).collect())


def test_coordinate_descent_finds_maximum_margin():
    points = np.array([[2.0, 0.0], [3.0, 1.0], [0.0, -1.0], [-1.0, -4.0]])
    vectors = [(np.arange(2), point) for point in points]
    assert dual_coordinate_descent(
        vectors, np.array([1, 1, -1, -1]), 2, 100.0, 1e-9
    ) == pytest.approx([0.5, 1.0])


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    docs_df = corpus(
        spark, [(i, _generate_text(i)) for i in range(300)] + edge_case_rows()
    )
    labels = [(i, 1 - i % 2) for i in range(200)] + [
        (0, 1),
        (900, None),
        (None, 1),
        (905, 0),
        (905, 1),
        (906, 7),
        (5000, 1),
    ]
    scores = _collect_scores(
        docs_df,
        train_quality_model(
            docs_df,
            create_df(spark, LABEL_SCHEMA, *[(*label, "clash") for label in labels]),
        ),
    )
    assert all((scores[i] >= 0.7) == (i % 2 == 0) for i in range(200, 300))
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[900] == scores[901]
    )


@pytest.mark.parametrize("bounds", [{"max_examples": 0}, {"max_bytes": 10}])
def test_scores_default_to_one_half_without_training_examples(spark, bounds):
    docs_df = corpus(spark, [(i, _generate_text(i)) for i in range(4)])
    model = train_quality_model(
        docs_df, create_df(spark, LABEL_SCHEMA, (0, 1, None), (1, 0, None)), **bounds
    )
    assert (
        set(_collect_scores(docs_df, model).values()) == {0.5}
        and _collect_scores(corpus(spark, []), model) == {}
    )


def test_sample_corpus_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        len(scored_rows) == len(read_table_rows(sample_dir, "documents"))
        and np.mean(is_correct) >= 0.95
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    results = []
    for flip_labels in (False, True):
        data_dir = tmp_path / str(flip_labels)
        labels = [
            (i, (i + 1 + flip_labels * is_held_out(i)) % 2, None) for i in range(60)
        ]
        corpus(spark, [(i, _generate_text(i)) for i in range(60)]).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        create_df(spark, LABEL_SCHEMA, *labels).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        results.append(sorted(queries.quality_scores(spark, str(data_dir)).collect()))
    assert results[0] == results[1] and [row["held_out"] for row in results[0]] == list(
        map(is_held_out, range(60))
    )
