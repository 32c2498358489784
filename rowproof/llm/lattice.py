"""Word likelihoods under a unigram subword model, marginalized over all segmentations (Kudo, ACL 2018).

Words are encoded as bytes with a leading space. Every byte is a piece, so each word has at least one path. Pieces never
cross word boundaries, so a text's lattice is the concatenation of its word lattices. The empty word marks end of text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowproof.llm.batches import buffers

_END_OF_TEXT = b"\t"
_END_OF_WORD = b"\n"
_WORD_BOUNDARY_MARKER = "▁"
_SINGLE_WORD_PATTERN = re.compile(rb" ?\S*")


@dataclass(frozen=True)
class SubwordModel:
    """A vocabulary of subword pieces with their natural log-probabilities and a trie for lookups.

    Each trie level stores a key per node (``parent_index * 256 + byte``) and the ID of the piece that ends at that
    node, or -1 if there is none.
    """

    pieces: tuple[bytes, ...]
    log_weights: np.ndarray
    levels: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> SubwordModel:
        """Build a model from unnormalized weights. Missing single bytes and end-of-text get the minimum weight."""
        vocab = {
            piece: weight
            for piece, weight in weights.items()
            if piece and _SINGLE_WORD_PATTERN.fullmatch(piece)
        }
        required = [
            _END_OF_TEXT,
            b" ",
            *(bytes([byte]) for byte in range(256) if not bytes([byte]).isspace()),
        ]
        vocab = dict.fromkeys(required, min(vocab.values(), default=1.0)) | vocab
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocab)}
        levels, parents = [], {b"": 0}
        for depth in range(1, max(map(len, vocab)) + 1):
            prefixes = sorted({piece[:depth] for piece in vocab if len(piece) >= depth})
            keys = np.array(
                [parents[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes],
                np.int32,
            )
            levels.append(
                (
                    keys,
                    np.array(
                        [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
                    ),
                )
            )
            parents = {prefix: node for node, prefix in enumerate(prefixes)}
        values = np.array(list(vocab.values()))
        return cls(tuple(vocab), np.log(values / values.sum()), tuple(levels))

    @classmethod
    def load(cls, path: str) -> SubwordModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log-probabilities. BPE scores are only ranks, so they are converted using Zipf's law.
        """
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        regular_ids = [
            i
            for i in range(len(sp))
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))
        ]
        scores = np.array([sp.get_score(i) for i in regular_ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights: dict[bytes, float] = defaultdict(float)
        for i, weight in zip(
            regular_ids,
            1 / ranks if (scores == scores.round()).all() else np.exp(scores),
        ):
            weights[
                sp.id_to_piece(i).replace(_WORD_BOUNDARY_MARKER, " ").encode()
            ] += weight
        return cls.of(weights)

    def adapted(
        self, expected_counts: np.ndarray, prior_strength: float
    ) -> SubwordModel:
        """Return a model re-estimated from the counts, using current weights as ``prior_strength`` pseudo-counts."""
        counts = expected_counts + prior_strength * np.exp(self.log_weights)
        return replace(self, log_weights=np.log(counts / counts.sum()))


class Lattices:
    """Segmentation lattices for a batch of words. Node ``i`` precedes byte ``i`` of the concatenated words.

    A lattice splits into independent *segments* at every node that no piece spans. The forward-backward recursion is
    vectorized across segments, so even a very long word takes no more steps than its longest segment.
    """

    def __init__(self, model: SubwordModel, words: pa.Array):
        words = words.cast(pa.binary())
        prefixes = pc.if_else(pc.equal(pc.binary_length(words), 0), _END_OF_TEXT, b" ")
        data, offsets = buffers(
            pc.binary_join_element_wise(prefixes, words, _END_OF_WORD, b"")
        )
        # Append a sentinel weight for piece ID -1, which means no arc.
        self._weights = np.append(model.log_weights, -np.inf)

        # arcs[k][i] is the ID of the (k + 1)-byte piece that starts at node i.
        arcs = []
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        for depth, (keys, piece_ids) in enumerate(model.levels):
            matches = (
                pc.index_in(
                    nodes * 256 + data[positions + depth], value_set=pa.array(keys)
                )
                .fill_null(-1)
                .to_numpy()
            )
            positions = positions[matches >= 0]
            nodes = matches[matches >= 0]
            if not len(positions):
                break
            arcs.append(np.full(len(data), -1, np.int32))
            arcs[-1][positions] = piece_ids[nodes]
        self._arcs = np.array(arcs, np.int32).reshape(len(arcs), len(data))
        max_arc_len = (
            (self._arcs >= 0) * np.arange(1, len(arcs) + 1, dtype=np.int16)[:, None]
        ).max(axis=0, initial=0)
        nodes = np.arange(len(data))
        boundaries = np.flatnonzero(
            np.concatenate([[0], np.maximum.accumulate(nodes + max_arc_len)])[:-1]
            <= nodes
        )
        has_arcs = max_arc_len[boundaries[:-1]] > 0
        self._starts = boundaries[:-1][has_arcs]
        self._ends = boundaries[1:][has_arcs]
        self._words = np.searchsorted(offsets, self._starts, side="right") - 1
        self._n_words = len(words)
        self._forward, self._totals = self._recursion(backwards=False)

    def _recursion(self, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward or backward pass. Return the log of the summed path weights per node and per segment."""
        lengths = self._ends - self._starts
        longest_first = np.argsort(-lengths, kind="stable")
        origins, direction = (
            (self._ends[longest_first], -1)
            if backwards
            else (self._starts[longest_first], 1)
        )
        n_active = np.append(np.cumsum(np.bincount(lengths)[::-1])[::-1], 0)
        sums = np.zeros(self._arcs.shape[1])
        totals = np.zeros(len(lengths))
        rows = np.arange(len(self._arcs))[:, None]
        for step in range(1, len(n_active) - 1):
            nodes = origins[: n_active[step]] + direction * step
            arc_rows = rows[:step]
            n_next = n_active[step + 1]
            prev_nodes = nodes - direction * (arc_rows + 1)
            terms = (
                sums[prev_nodes]
                + self._weights[
                    self._arcs[arc_rows, nodes if backwards else prev_nodes]
                ]
            )
            max_term = terms.max(axis=0)
            log_sum = max_term + np.log(np.exp(terms - max_term).sum(axis=0))
            sums[nodes[:n_next]], totals[longest_first[n_next : len(nodes)]] = (
                log_sum[:n_next],
                log_sum[n_next:],
            )
        return sums, totals

    def log10_likelihoods(self) -> np.ndarray:
        return np.bincount(self._words, self._totals, self._n_words) / np.log(10)

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by ``word_counts``."""
        spans = np.diff(self._starts, append=len(self._forward))
        log_scale = np.repeat(np.log(word_counts)[self._words] - self._totals, spans)
        forward, (backward, _) = self._forward + log_scale, self._recursion(
            backwards=True
        )
        counts = np.zeros(len(self._weights) - 1)
        for length, arcs in enumerate(self._arcs, 1):
            positions = np.flatnonzero(arcs >= 0)
            arc_counts = np.exp(
                forward[positions]
                + self._weights[arcs[positions]]
                + backward[positions + length]
            )
            counts += np.bincount(arcs[positions], arc_counts, len(counts))
        return counts
