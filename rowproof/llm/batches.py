"""Arrow and NumPy helpers shared by the operators' executor tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column_name: str = "text",
    limit: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield slices holding about ``limit`` bytes of a column to bound task memory. Values are never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column_name])
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        chunk_starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // limit, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def returning_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task to release unused Arrow memory to the OS when it finishes.

    Otherwise an idle Python worker would hold on to it, leaving less for the executor's next job.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words. ``codes`` index into ``distinct``, and ``rows`` into the input texts."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    encoded = word_lists.flatten().filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        row_indices,
        np.bincount(row_indices, minlength=len(texts)),
    )


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each slice of ``data`` between consecutive offsets."""
    arrow_buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, arrow_buffers
    ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_strings(values: pa.Array) -> np.ndarray:
    as_bytes = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(
    token_hashes: np.ndarray, row_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every n-gram of tokens that lies within a single text."""
    num_windows = max(0, len(token_hashes) - n + 1)
    hashes = np.full(num_windows, n, np.uint64)
    for shift in range(n):
        hashes = hashes * GOLDEN_GAMMA + token_hashes[shift : shift + num_windows]
    is_same_row = row_indices[:num_windows] == row_indices[n - 1 :]
    return splitmix64(hashes[is_same_row]), row_indices[:num_windows][is_same_row]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )
