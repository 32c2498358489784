"""UTF-8 byte n-grams packed into integers, with matching hash implementations for NumPy and Spark SQL.

An n-gram's last byte is the least significant, so its context is ``gram >> 8`` and its suffixes are its low bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, xxhash64

from rowproof.llm.batches import buffers

MAX_ORDER = 7
# UTF-8 never uses these two bytes, so they can mark the start and the end of a text.
START, END = 0xFE, 0xFF
# The symbols a model can predict: the 243 bytes valid in UTF-8, plus the end marker.
ALPHABET_SIZE = 244
# The five primes of the XXH64 hash.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SPARK_HASH_SEED = 42


def low_bytes_mask(length: int) -> int:
    return (1 << 8 * length) - 1


def pack_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte and end marker, and the n-gram count of each text."""
    data, offsets = buffers(texts)
    counts = np.diff(offsets) + 1
    symbols = np.concatenate([np.zeros(7, np.uint8), np.insert(data, offsets[1:], END)])
    grams = np.ndarray(len(symbols) - 7, ">i8", symbols, strides=1) & low_bytes_mask(
        order
    )
    starts = np.cumsum(counts) - counts
    for prefix_len in range(1, order):
        indices = (starts + prefix_len - 1)[counts >= prefix_len]
        grams[indices] = (
            grams[indices] & low_bytes_mask(prefix_len)
            | int.from_bytes([START] * (order - prefix_len)) << 8 * prefix_len
        )
    return grams, counts


def group_by_language(languages: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Return an iterator of (language code, row indices) pairs."""
    codes = languages.to_numpy()
    sort_order = np.argsort(codes, kind="stable")
    unique_codes, starts = np.unique(codes[sort_order], return_index=True)
    return zip(unique_codes.tolist(), np.split(sort_order, starts[1:]))


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def _xxhash64(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Compute XXH64 of 8-byte values, matching Spark's ``xxhash64`` on a bigint."""
    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    hashes = (seed + prime5 + np.uint64(8)) ^ _rotate_left(
        values.view(np.uint64) * prime2, 31
    ) * prime1
    hashes = _rotate_left(hashes, 27) * prime1 + prime4
    hashes = (hashes ^ hashes >> np.uint64(33)) * prime2
    hashes = (hashes ^ hashes >> np.uint64(29)) * prime3
    return hashes ^ hashes >> np.uint64(32)


def ngram_keys(language: int, grams: np.ndarray, length: int) -> np.ndarray:
    """Return the model's hash keys for n-grams of the given language and length."""
    seed = _xxhash64(
        np.array([language], np.int64), np.array([_SPARK_HASH_SEED], np.uint64)
    )
    return _xxhash64(grams | length << 8 * MAX_ORDER, seed).view(np.int64)


def ngram_key(language: Column, gram: Column, length: Column) -> Column:
    """Return the Spark column expression equivalent to ``ngram_keys``."""
    return xxhash64(
        language, gram.bitwiseOR(shiftleft(length.cast("bigint"), 8 * MAX_ORDER))
    )
