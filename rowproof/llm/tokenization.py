"""Encode text to token ids using a ``tokenizers`` file, with a per-worker cache of previously encoded words."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rowproof.llm.batches import to_binary_array, buffers, sorted_distinct

_CACHE_BYTES = 128 * 1024 * 1024
_CACHE_ENTRY_BYTES = 130
_WORDS_PER_CALL = 4096
# Excludes punctuation that appears in contractions and special token names.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?"()#$%&*@'))
# Sample text for detecting tokenizers whose output depends on context across word boundaries.
_PROBE_TEXT = "It's the end, isn't it?  Twelve: 12, 3.5.\n\n Ça été  vu...\r\n\tin the U.S., at last. \n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


@dataclass(frozen=True)
class TokenizerConfig:
    """A serialized tokenizer definition that is shipped to executors, and the end-of-document token id."""

    definition: str
    end_id: int
    largest_id: int
    wordwise: bool

    @classmethod
    def load(cls, path: str, end_id: int) -> TokenizerConfig:
        """Load a tokenizer file, enabling per-word encoding if it preserves the probe text's ids (typical for BPE)."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        config = cls(
            definition,
            end_id,
            max(end_id, *tokenizer.get_vocab().values()),
            wordwise=True,
        )
        ids, _ = Encoder(config).encode(pa.array([_PROBE_TEXT]))
        return replace(
            config,
            wordwise=ids[:-1].tolist()
            == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids,
        )

    def encoder_source(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a function that tasks call to get a lazily initialized encoder.

        A Python worker caches broadcast values across tasks, so its tasks share one encoder and its word cache.
        """
        broadcast = spark.sparkContext.broadcast({"settings": asdict(self)})

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(
                    TokenizerConfig(**broadcast.value["settings"])
                )
            return broadcast.value["encoder"]

        return get_encoder


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: a space or newline after a visible character, or punctuation after a letter."""
    whitespace_offsets = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    prev_byte = data[whitespace_offsets - 1]
    lead_byte = data[whitespace_offsets - 2]
    follows_visible = ((prev_byte > ord(" ")) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    punctuation_offsets = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    prev_lower = data[punctuation_offsets - 1] | 0x20
    return np.concatenate(
        [
            whitespace_offsets[follows_visible],
            punctuation_offsets[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
        ]
    )


class Encoder:
    """Encodes batches of texts without truncation, using a size-bounded word cache."""

    def __init__(self, config: TokenizerConfig):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._settings = config
        self._tokenizer = Tokenizer.from_str(config.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        if self._held > _CACHE_BYTES:
            self._known, self._held = {}, 0
        cache = self._known
        uncached = [word for word in words if word not in cache]
        for start in range(0, len(uncached), _WORDS_PER_CALL):
            batch = uncached[start : start + _WORDS_PER_CALL]
            texts = [word.decode(errors="replace") for word in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            cache.update(
                zip(
                    batch,
                    [array("I", encoding.ids).tobytes() for encoding in encodings],
                )
            )
        self._held += 3 * sum(map(len, uncached)) + _CACHE_ENTRY_BYTES * len(uncached)
        return pa.array([cache[word] for word in words], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return the concatenated ids and per-text offsets."""
        data, text_offsets = buffers(texts)
        split_points = sorted_distinct(
            np.concatenate([text_offsets, _find_word_boundaries(data)])
            if self._settings.wordwise
            else text_offsets
        )
        words = to_binary_array(data, split_points).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded, word_offsets = buffers(
            self._ids_of(distinct_words).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(split_points, text_offsets)] // 4
        ids = np.insert(encoded.view(np.uint32), offsets[1:], self._settings.end_id)
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))
