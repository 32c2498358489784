"""Statistics for heuristic text quality filtering: counts of words, symbols, duplicate lines and repeated n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rowproof.llm.batches import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    buffers,
    iter_chunks,
    sorted_distinct,
    split_words,
)
from rowproof.llm.documents import text_or_empty

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_symbols(words: pa.Array) -> np.ndarray:
    data, offsets = buffers(words)
    positions = np.flatnonzero(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    return np.diff(np.searchsorted(positions, offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    non_blank = pc.and_not(
        pc.greater(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
    )
    rows = pc.list_parent_indices(lines_per_text).filter(non_blank).to_numpy()
    distinct_keys = sorted_distinct(
        rows << 32 | lines.filter(non_blank).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(rows, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts, width: int) -> np.ndarray:
    """Count each text's words in repeated windows. Hashes only select candidates, which are then compared exactly."""
    n_windows = max(0, len(words.codes) - width + 1)
    hashes = words.rows[:n_windows].astype(np.uint64)
    codes = words.codes.astype(np.uint64)
    for shift in range(width):
        hashes = hashes * GOLDEN_GAMMA + codes[shift : shift + n_windows]
    starts = np.flatnonzero(words.rows[:n_windows] == words.rows[width - 1 :])
    # Pack each window's start index into the low bits so that a single integer sort groups equal hashes.
    index_bits = n_windows.bit_length()
    packed = np.sort(
        (hashes[starts] * GOLDEN_GAMMA).view(np.int64) >> index_bits << index_bits
        | starts
    )
    candidates = (
        packed[_duplicate_mask(np.diff(packed >> index_bits) == 0, len(packed))]
        & (1 << index_bits) - 1
    )

    windows = np.stack(
        [
            words.rows[candidates],
            *(words.codes[candidates + shift] for shift in range(width)),
        ]
    )
    order = np.lexsort(windows)
    repeated_starts = candidates[order][
        _duplicate_mask(~np.diff(windows[:, order]).any(axis=0), len(order))
    ]
    covered = np.zeros(len(words.codes), bool)
    for shift in range(width):
        covered[repeated_starts + shift] = True
    return np.bincount(words.rows[covered], minlength=len(words.counts))


def _duplicate_mask(equals_next: np.ndarray, size: int) -> np.ndarray:
    is_duplicate = np.zeros(size, bool)
    is_duplicate[:-1] |= equals_next
    is_duplicate[1:] |= equals_next
    return is_duplicate


def _compute_statistics(texts: pa.Array, window_words: int) -> pa.StructArray:
    words = split_words(texts)

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, per_word[words.codes], len(texts)).astype(
            np.int64
        )

    n_chars = sum_per_text(pc.utf8_length(words.distinct).to_numpy())
    n_symbols = sum_per_text(_count_symbols(words.distinct))
    stats = (
        words.counts,
        n_chars,
        n_symbols,
        _count_duplicate_lines(texts),
        _count_repeated_words(words, window_words),
    )
    return pa.StructArray.from_arrays(stats, STATISTICS)


def text_statistics(text: str | Column, window_words: int = WINDOW_WORDS) -> Column:
    """Return a struct of exact counts over the whole text. All counts are zero for null or empty text.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points and ``n_symbols`` counts those in
    ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any window of ``window_words`` words that occurs more than once, including its first occurrence.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_compute_statistics(chunk["text"], window_words) for chunk in chunks]
        )

    return arrow_udf(
        compute_batch_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )(text_or_empty(text))
