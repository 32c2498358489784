from __future__ import annotations

import math
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowproof.llm import queries
from rowproof.llm.lattice import Lattices, SubwordModel
from rowproof.llm.lm_scoring import score_texts, train_language_model
from rowproof.llm.tokenization import get_tokenizer_path
from tests.llm.support import (
    edge_case_rows,
    split_on_whitespace,
    corpus,
    generate_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, read_table_rows

VOCABULARY = SubwordModel.of(
    {
        b" th": 5,
        b"th": 3,
        b"er": 4,
        b" ther": 2,
        b"e": 6,
        b"he": 2,
        "é".encode(): 1,
        b"a b": 9,
    }
)


def _enumerate_segmentations(word_bytes: bytes, pieces: dict[bytes, float]):
    if not word_bytes:
        yield []
    for end in range(1, len(word_bytes) + 1):
        if word_bytes[:end] in pieces:
            yield from (
                [word_bytes[:end], *rest]
                for rest in _enumerate_segmentations(word_bytes[end:], pieces)
            )


def _weights(model: SubwordModel) -> dict[bytes, float]:
    return dict(zip(model.pieces, np.exp(model.log_weights)))


def _expected_baseline_scores(train_texts: list, texts: list) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*split_on_whitespace(text), None]
    )
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    counts_per_text = [
        [counts[token] for token in [*split_on_whitespace(text), None]]
        for text in texts
    ]
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.1) / total) for count in token_counts),
        )
        for token_counts in counts_per_text
    ]


def test_forward_backward_sums_over_all_segmentations():
    words = ["there", "é", "thethe漢", "", "x"]
    pieces = _weights(VOCABULARY)
    lattices = Lattices(VOCABULARY, pa.array(words))
    likelihoods = []
    expected_counts = Counter()
    for count, word in enumerate(words, 1):
        paths = list(
            _enumerate_segmentations(b" " + word.encode() if word else b"\t", pieces)
        )
        probabilities = [math.prod(pieces[piece] for piece in path) for path in paths]
        likelihoods.append(math.log10(sum(probabilities)))
        for path, probability in zip(paths, probabilities):
            for piece in path:
                expected_counts[piece] += count * probability / sum(probabilities)
    assert sum(pieces.values()) == pytest.approx(1)
    assert lattices.log10_likelihoods() == pytest.approx(likelihoods)
    assert lattices.expected_counts(np.arange(1, 6)) == pytest.approx(
        [expected_counts[piece] for piece in VOCABULARY.pieces]
    )


def test_megabyte_word_scores_about_as_fast_as_prose_of_same_size():
    model = SubwordModel.load(get_tokenizer_path("piece_bpe_32k.model"))
    words = generate_words(0, 200_000)
    cpu_seconds = []
    for batch in (words, ["".join(words)]):
        start = time.process_time()
        assert np.isfinite(Lattices(model, pa.array(batch)).log10_likelihoods()).all()
        cpu_seconds.append(time.process_time() - start)
    assert cpu_seconds[1] < 5 * cpu_seconds[0]


@pytest.mark.parametrize("training", [40, 0], ids=["trained", "untrained"])
def test_scores_match_whole_text_reference_regardless_of_common_words(spark, training):
    rows = edge_case_rows() + [(i, " ".join(generate_words(i, 30))) for i in range(50)]
    model = train_language_model(corpus(spark, rows[:training]), VOCABULARY)
    texts = [text for _, text in rows]
    scores = [
        Lattices(model.subwords, pa.array([*split_on_whitespace(text), ""]))
        .log10_likelihoods()
        .sum()
        for text in texts
    ]
    expected = [
        (row[0], *baseline, float(score))
        for row, baseline, score in zip(
            rows, _expected_baseline_scores(texts[:training], texts), scores
        )
    ]
    assert_same_rows(
        collect_sorted_rows(score_texts(corpus(spark, rows), model, common_words=20)),
        expected,
    )
    assert score_texts(corpus(spark, []), model).count() == 0


def test_adapting_weights_increases_likelihood_of_unseen_texts(spark):
    train_df, test_df = (
        corpus(spark, [(seed, " ".join(generate_words(seed, 2000)))]) for seed in (1, 2)
    )
    before, after = (
        score_texts(
            test_df, train_language_model(train_df, VOCABULARY, steps=n)
        ).first()
        for n in (0, 2)
    )
    assert before["score"] < after["score"] < 0


def test_sample_corpus_baseline_uses_training_split(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows]
    train_texts = [
        text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out
    ]
    n_tokens = sum(len(split_on_whitespace(text)) + 1 for text in train_texts)
    baselines = _expected_baseline_scores(train_texts, [text for _, text in rows])
    expected = [
        (row[0], is_held_out, *baseline[:2], n_tokens, baseline[2])
        for row, is_held_out, baseline in zip(rows, held_out, baselines)
    ]
    scores_df = queries.lattice_scores(spark, sample_dir).cache()
    assert_same_rows(collect_sorted_rows(scores_df.drop("score")), expected)
    assert (
        -7
        < scores_df.where("held_out").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
        < -3
    )
