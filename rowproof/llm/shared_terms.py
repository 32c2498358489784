"""Mine term sets shared between queries so that each set's partial score is computed only once."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rowproof.llm.batches import lengths_to_offsets

# Pair each term with at most this many of its query's next most frequent terms, to keep mining linear in query length.
_MAX_PARTNERS = 8


class SharingDag(NamedTuple):
    """A plan for scoring ``n_queries`` queries with ``n_sums`` accumulators. The per-query accumulators come last.

    Term ``t`` is added to the accumulators ``takers[offsets[t]:offsets[t + 1]]``. Each row of ``edges`` then adds a
    shared accumulator to a later one. Edges are in topological order, so an accumulator is complete before it is read.
    """

    n_queries: int
    n_sums: int
    offsets: np.ndarray
    takers: np.ndarray
    edges: np.ndarray

    @property
    def additions(self) -> int:
        """Number of additions for a document containing every term. Without sharing, this is the total query length."""
        return len(self.takers) + len(self.edges)

    def scores(
        self,
        documents: np.ndarray,
        terms: np.ndarray,
        values: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Return the query-by-document score matrix, given a value for each (document, term) pair."""
        fan_out = self.offsets[terms + 1] - self.offsets[terms]
        starts = lengths_to_offsets(fan_out)
        targets = self.takers[
            np.arange(starts[-1])
            + np.repeat(self.offsets[terms] - starts[:-1], fan_out)
        ]
        sums = np.zeros((self.n_sums, n_documents), np.int64)
        np.add.at(
            sums.reshape(-1),
            targets * n_documents + np.repeat(documents, fan_out),
            np.repeat(values, fan_out),
        )
        for source, target in self.edges.tolist():
            sums[target] += sums[source]
        return sums[self.n_sums - self.n_queries :]


def _find_frequent_pairs(
    queries_by_node: Sequence[set[int]],
) -> list[tuple[tuple[int, int], int]]:
    nodes_by_query: dict[int, list[int]] = defaultdict(list)
    for node in sorted(
        (node for node, query_ids in enumerate(queries_by_node) if len(query_ids) > 1),
        key=lambda n: -len(queries_by_node[n]),
    ):
        for query_id in queries_by_node[node]:
            nodes_by_query[query_id].append(node)
    pair_counts: Counter[tuple[int, int]] = Counter()
    for nodes in nodes_by_query.values():
        for distance in range(1, _MAX_PARTNERS + 1):
            pair_counts.update(zip(nodes, nodes[distance:]))
    return [(pair, count) for pair, count in pair_counts.most_common() if count > 1]


def mine_shared_sets(queries: Sequence[Sequence[int]], n_terms: int) -> SharingDag:
    """Build the sharing DAG for queries given as sequences of term ids.

    Terms used by exactly the same queries are grouped into one set. The most frequent pairs of terms or sets are then
    greedily merged into larger sets, until no remaining pair is shared by two queries.
    """
    # Terms and shared sets use one node id space. Each node maps to the queries that still add it directly.
    queries_by_node: list[set[int]] = [set() for _ in range(n_terms)]
    for query_id, terms in enumerate(queries):
        for term in terms:
            queries_by_node[term].add(query_id)
    shared_sets: list[Sequence[int]] = []

    def add_shared_set(members: Sequence[int], query_ids: set[int]) -> None:
        for member in members:
            queries_by_node[member] -= query_ids
        shared_sets.append(members)
        queries_by_node.append(query_ids)

    terms_by_query_set: dict[frozenset[int], list[int]] = defaultdict(list)
    for term, query_ids in enumerate(queries_by_node):
        terms_by_query_set[frozenset(query_ids)].append(term)
    for query_ids, terms in terms_by_query_set.items():
        if len(query_ids) > 1 and len(terms) > 1:
            add_shared_set(terms, set(query_ids))
    while pairs := _find_frequent_pairs(queries_by_node):
        for (first, second), count in pairs:
            # Defer a pair to the next pass if higher-ranked merges have already covered most of its queries.
            if len(
                common_queries := queries_by_node[first] & queries_by_node[second]
            ) > max(1, count // 2):
                add_shared_set((first, second), common_queries)

    links = [
        (member, set_id)
        for set_id, members in enumerate(shared_sets)
        for member in members
    ]
    links += [
        (node, len(shared_sets) + query_id)
        for node, query_ids in enumerate(queries_by_node)
        for query_id in query_ids
    ]
    sorted_links = np.array(sorted(links), np.int64).reshape(-1, 2)
    offsets = np.searchsorted(sorted_links[:, 0], np.arange(n_terms + 1))
    targets = sorted_links[: offsets[-1], 1]
    edges = sorted_links[offsets[-1] :] - [n_terms, 0]
    return SharingDag(
        len(queries), len(shared_sets) + len(queries), offsets, targets, edges
    )
