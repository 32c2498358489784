"""Tests for tokenization, token files and sequence packing."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowproof.llm import bin_packing, queries
from rowproof.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from rowproof.llm.token_files import read_token_files, write_token_files
from rowproof.llm.tokenization import Encoder, TokenizerConfig, get_tokenizer_path
from tests.llm.support import edge_case_rows, corpus, generate_words
from tests.support import assert_same_rows, collect_sorted_rows, read_table_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
ROWS = [
    (i * 7 % 101, " ".join(generate_words(i, i * 2))) for i in range(101)
] + edge_case_rows()
FRAGMENTS = [
    *" \n\r\t.,!#'sA9é×-\u0301\u00a0\u2028Σ漢",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def _load_encoder(name: str) -> Encoder:
    return Encoder(TokenizerConfig.load(get_tokenizer_path(name), end_id=2))


def _ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def _pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = _load_encoder(name).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        _ids(name, text, 2) for text in texts
    ]


def test_prefix_space_disables_per_word_encoding(tmp_path):
    tokenizer_json = Path(get_tokenizer_path(BYTES)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert (
        TokenizerConfig.load(get_tokenizer_path(BYTES), 0).wordwise
        and TokenizerConfig.load(get_tokenizer_path(WORDS), 0).wordwise
    )
    assert not TokenizerConfig.load(str(tmp_path / "prefixed.json"), 0).wordwise


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_are_contiguous_and_sorted_by_doc_id(spark, out, end_id, dtype):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            corpus(spark, ROWS),
            out,
            TokenizerConfig.load(get_tokenizer_path(WORDS), end_id),
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = read_token_files(spark, out).orderBy("start").collect()
    expected = [
        (doc_id, _pack_token_ids(_ids(WORDS, text, end_id))) for doc_id, text in ROWS
    ]
    assert_same_rows([(row["doc_id"], row["ids"]) for row in actual], expected)
    assert [row["doc_id"] for row in actual] == [
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]

    shards = spark.read.parquet(f"{out}/manifest").orderBy("position").collect()
    all_ids = np.concatenate(
        [np.memmap(f"{out}/{shard['shard']}.tokens", dtype, "r") for shard in shards]
    )
    starts = [
        np.memmap(f"{out}/{shard['shard']}.offsets", "<u8", "r")[:-1]
        + shard["token_base"]
        for shard in shards
    ]
    assert len(shards) > 1 and _pack_token_ids(all_ids) == b"".join(
        row["ids"] for row in actual
    )
    assert np.concatenate(starts).tolist() == [row["start"] for row in actual]


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, out):
    config = TokenizerConfig.load(get_tokenizer_path(WORDS), 2)
    write_token_files(corpus(spark, []), out, config)
    assert read_token_files(spark, out).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(corpus(spark, ROWS), out, config)


def test_sample_corpus_round_trips_through_token_files(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], _ids(WORDS, row["text"], 2))
        for row in read_table_rows(sample_dir, "documents")
    )
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(_pack_token_ids(ids)))
        for (doc_id, ids), start in zip(rows, starts)
    ]
    assert_same_rows(
        collect_sorted_rows(queries.token_file_digests(spark, sample_dir)), expected
    )


@pytest.mark.parametrize(
    ("lengths", "capacity"), [([5, 4, 3, 3, 3, 2], 10), ([40, 30, 30] * 20, 100)]
)
def test_swaps_use_fewer_bins_than_best_fit_decreasing(lengths, capacity):
    bins = bin_packing.pack(lengths, capacity)
    assert (
        len(bin_packing.best_fit_decreasing(lengths, capacity))
        > len(bins)
        == sum(lengths) / capacity
    )


@pytest.mark.parametrize("longest", [1, 30, 100])
def test_packs_each_item_once_within_capacity(longest):
    lengths = random.Random(longest).choices(
        range(max(1, longest // 4), longest + 1), k=2000
    )
    bins = bin_packing.pack(lengths, 100)
    assert sorted(item for items in bins for item in items) == list(range(2000))
    assert all(0 < sum(lengths[item] for item in items) <= 100 for items in bins)
    assert len(bins) <= len(bin_packing.best_fit_decreasing(lengths, 100))


def _brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count by trying every item in every bin."""
    states = {()}
    for length in lengths:
        with_new_bin = [(*loads, 0) for loads in states]
        candidates = (
            (*loads[:i], load + length, *loads[i + 1 :])
            for loads in with_new_bin
            for i, load in enumerate(loads)
        )
        states = {
            tuple(sorted(filter(None, loads)))
            for loads in candidates
            if max(loads) <= capacity
        }
    return min(map(len, states))


def test_packing_is_close_to_brute_force_optimum():
    cases = [random.Random(seed).choices(range(15, 60), k=9) for seed in range(200)]
    extra_bins = [
        len(bin_packing.pack(lengths, 100)) - _brute_force_min_bins(lengths, 100)
        for lengths in cases
    ]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 2


@given(st.lists(st.integers(1, 30), max_size=25))
@example([1, 3, 3, 5, 6, 7, 7, 7, 10, 10, 16, 21, 21])
def test_packing_reaches_local_optimum_or_lower_bound(lengths):
    bins = [
        [lengths[item] for item in items] for items in bin_packing.pack(lengths, 30)
    ]

    def small_subset_sums(items: list[int]) -> set[int]:
        return {
            sum(subset) for size in range(3) for subset in combinations(items, size)
        }

    gains = [
        added - removed
        for fuller, emptier in permutations(bins, 2)
        for removed in small_subset_sums(fuller)
        for added in small_subset_sums(emptier)
        if sum(fuller) >= sum(emptier) and 0 < added - removed <= 30 - sum(fuller)
    ]
    assert not gains or len(bins) == -(-sum(lengths) // 30)


def _expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = _ids(BYTES, text, 0)
        bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        chunks += [
            (doc_id, n, a, b - a, _pack_token_ids(ids[a:b]))
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
    return chunks


def _count_gapless_sequences(packed_df, capacity: int) -> int:
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == next_offsets[sequence_id] <= capacity - length
        next_offsets[sequence_id] += length
    return len(next_offsets)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["awkward", "empty"])
def test_sequences_contain_each_chunk_exactly_once(spark, rows):
    chunks_df = split_into_chunks(
        corpus(spark, rows), TokenizerConfig.load(get_tokenizer_path(BYTES), 0), 128
    )
    packed_df = pack_chunks(chunks_df, 128, pool_size=300).cache()
    expected = _expected_pieces(rows, 128)
    assert_same_rows(
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids"),
        expected,
    )
    assert (
        _count_gapless_sequences(packed_df, 128)
        <= sum(chunk[3] for chunk in expected) / 128 * 1.03
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in packed_df.collect()
    )


def test_sample_corpus_packs_with_minimal_unused_capacity(spark, sample_dir):
    chunks = _expected_pieces(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ],
        2048,
    )
    packed_df = queries.packed_sequences(spark, sample_dir).cache()
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert_same_rows(
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        ),
        expected,
    )
    assert (
        _count_gapless_sequences(packed_df, 2048)
        <= sum(chunk[3] for chunk in chunks) / 2048 + 2
    )
