"""Word shingles as sorted sets of 64-bit hashes, and exact intersection sizes between blocks of such sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowproof.llm.batches import (
    hash_strings,
    ngram_hashes,
    lengths_to_offsets,
    sorted_distinct,
    split_words,
)

_COLUMNS_PER_BATCH = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.codes]
    shingle_hashes, rows = ngram_hashes(word_hashes, words.rows, width)
    shingle_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    shingle_sets = [
        sorted_distinct(shingle_hashes[start:end])
        for start, end in pairwise(shingle_offsets)
    ]
    word_offsets = lengths_to_offsets(words.counts)
    for row in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        shingle_sets[row] = np.array(
            [
                xxhash.xxh3_64_intdigest(
                    word_hashes[word_offsets[row] : word_offsets[row + 1]]
                )
            ],
            np.uint64,
        )
    return shingle_sets


def compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every (left, right) pair of sets, computed as a product of incidence matrices."""
    common_hashes = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    sparse_matrices = []
    for sets in (left, right):
        columns = (
            pc.index_in(sets.flatten(), value_set=pa.array(common_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        order = np.argsort(columns)
        sparse_matrices.append(
            (len(sets), pc.list_parent_indices(sets).to_numpy()[order], columns[order])
        )
    counts = np.zeros((len(left), len(right)), np.int64)
    for first_column in range(0, len(common_hashes), _COLUMNS_PER_BATCH):
        matrices = []
        for n_rows, rows, columns in sparse_matrices:
            start, end = np.searchsorted(
                columns, [first_column, first_column + _COLUMNS_PER_BATCH]
            )
            matrices.append(np.zeros((n_rows, _COLUMNS_PER_BATCH), np.float32))
            matrices[-1][rows[start:end], columns[start:end] - first_column] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts
