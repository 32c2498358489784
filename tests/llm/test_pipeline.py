from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rowproof.llm.queries import quality_model
from rowproof.llm.tokenization import TokenizerConfig, get_tokenizer_path
from rowproof.sources.scratch import stage
from tests.llm.support import edge_case_rows, corpus, generate_words
from tests.support import assert_same_rows, create_df, collect_sorted_rows

CLEAN = [" ".join(generate_words(i, 80)) for i in range(120)]
LEAK = " ".join(generate_words(999, 12))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write synthetic tables: prose, low-quality text from id 200, exact and near duplicates, and a benchmark leak."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    low_quality_rows = [
        (200 + i, "!! ".join(generate_words(200 + i, 80)).upper()) for i in range(60)
    ]
    injected_rows = [
        (300, CLEAN[0]),
        (301, CLEAN[1] + " more"),
        (302, f"{' '.join(generate_words(302, 60))} {LEAK}"),
    ]
    labels = [(i, 1) for i in range(100)] + [(i, 0) for i in range(200, 250)]
    corpus(spark, [*enumerate(CLEAN), *low_quality_rows, *injected_rows]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id bigint, quality int", *labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", (1, LEAK)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


def test_only_clean_and_distinct_documents_are_packed(spark, tables):
    assert {row["doc_id"] for row in corpus_pipeline.run(spark, tables).collect()} == {
        *range(1, 120),
        300,
    }


def test_published_sequences_decode_to_clean_texts(spark, tables, out):
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = {}
    tokenizer = Tokenizer.from_file(path)
    for sequence in corpus_pipeline.run_sequence_pipeline(
        spark, tables, TokenizerConfig.load(path, 0), out
    ).collect():
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        pieces = np.split(token_ids, np.cumsum(sequence["lengths"])[:-1])
        assert len(token_ids) <= 2048 and all(piece[-1] == 0 for piece in pieces)
        texts |= {
            doc_id: tokenizer.decode(piece[:-1].tolist())
            for doc_id, piece in zip(sequence["doc_ids"], pieces)
        }
    assert texts == {**dict(enumerate(CLEAN[1:], 1)), 300: CLEAN[0]}


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_each_stage_handles_edge_cases_and_empty_input(spark, tables, rows):
    docs_df = stage(corpus(spark, rows), "docs")
    *filters, (_, pack) = corpus_pipeline.STAGES
    scores = dict(
        docs_df.select("text", quality_model(spark, tables).score("text")).collect()
    )
    # The null text counts as a duplicate of the empty string, which is kept because it has the larger id.
    distinct_rows = list(set(rows) - {(900, None)})
    expected = {
        "quality_classifier": [row for row in rows if scores[row[1]] >= 0.7],
        "exact_dedup": distinct_rows,
    }
    for stage_name, apply_filter in filters:
        filtered_df = apply_filter(spark, docs_df, tables)
        assert filtered_df.dtypes == docs_df.dtypes and set(
            collect_sorted_rows(filtered_df)
        ) <= set(collect_sorted_rows(docs_df))
        assert_same_rows(
            collect_sorted_rows(filtered_df, "doc_id", "text"),
            expected.get(stage_name, rows),
        )
    assert pack(spark, docs_df, tables).where("piece = 0").count() == len(rows)
