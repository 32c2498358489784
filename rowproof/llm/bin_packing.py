"""Single-task bin packing: best-fit decreasing, followed by a local search that swaps items between underfull bins.

Moving length from an emptier bin to a fuller one always increases the sum of squared bin loads. The search applies
such swaps until none remain, which concentrates free space in fewer bins and empties some of them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Items = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of item indices, placing each item, longest first, where it leaves the least free space."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        position = bisect_left(free_spaces, lengths[item])
        if position == len(free_spaces):
            bin_index, free_space = len(bins), capacity
            bins.append([])
        else:
            free_space = free_spaces[position]
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[position]
        bins[bin_index].append(item)
        free_space -= lengths[item]
        if not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_free_space[free_space].append(bin_index)
    return bins


def _subsets_by_length(items: list[int], lengths: Sequence[int]) -> dict[int, Items]:
    """Map each total length achievable with one or two of a bin's items to one such subset."""
    by_length: dict[int, list[int]] = defaultdict(list)
    for item in items:
        by_length[lengths[item]].append(item)
    pairs = {
        a + b: (by_length[a][0], by_length[b][0]) for a, b in combinations(by_length, 2)
    }
    pairs |= {
        2 * length: (group[0], group[1])
        for length, group in by_length.items()
        if len(group) > 1
    }
    return pairs | {length: (group[0],) for length, group in by_length.items()}


class _SwapCandidates:
    """Item subsets available from emptier bins, indexed by total length.

    A candidate is invalidated when its bin is updated or withdrawn.
    """

    def __init__(self) -> None:
        self._by_length: dict[int, list[tuple[int, int, Items]]] = defaultdict(list)
        self._edition: dict[int, int] = defaultdict(int)
        self._length_bits = 0

    def withdraw(self, source_bin: int) -> None:
        self._edition[source_bin] += 1

    def post(self, source_bin: int, subsets: dict[int, Items]) -> None:
        self.withdraw(source_bin)
        for length, items in subsets.items():
            self._by_length[length].append(
                (source_bin, self._edition[source_bin], items)
            )
            self._length_bits |= 1 << length

    def longest(
        self, min_exclusive: int, max_inclusive: int
    ) -> tuple[int, int, Items] | None:
        """Return the length, bin and items of the longest candidate in a range. Ties go to the most recently added."""
        while (
            length := (self._length_bits & ((2 << max_inclusive) - 1)).bit_length() - 1
        ) > min_exclusive:
            stack = self._by_length[length]
            while stack:
                source_bin, version, items = stack[-1]
                if version == self._edition[source_bin]:
                    return length, source_bin, items
                stack.pop()
            self._length_bits ^= 1 << length
        return None


def _run_swap_pass(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> bool:
    """Swap items between each underfull bin, fullest first, and the emptier bins. Return whether any were swapped."""
    free_space = [capacity - sum(lengths[item] for item in items) for items in bins]
    underfull = sorted(
        (bin_index for bin_index, space in enumerate(free_space) if space),
        key=free_space.__getitem__,
    )
    candidates, swapped = _SwapCandidates(), False
    for bin_index in underfull:
        candidates.post(bin_index, _subsets_by_length(bins[bin_index], lengths))
    for target in underfull:
        candidates.withdraw(target)
        while bins[target] and free_space[target]:
            swaps = [
                (match[0] - length, match[1], match[2], outgoing)
                for length, outgoing in [
                    (0, ()),
                    *_subsets_by_length(bins[target], lengths).items(),
                ]
                if (match := candidates.longest(length, length + free_space[target]))
                and free_space[match[1]] >= free_space[target]
            ]
            if not swaps:
                break
            gain, source, incoming, outgoing = max(swaps, key=lambda swap: swap[0])
            bins[target] = [
                item for item in bins[target] if item not in outgoing
            ] + list(incoming)
            bins[source] = [
                item for item in bins[source] if item not in incoming
            ] + list(outgoing)
            free_space[target] -= gain
            free_space[source] += gain
            candidates.post(source, _subsets_by_length(bins[source], lengths))
            swapped = True
    return swapped


def improve_packing(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Move or swap up to two items per bin at a time, until no swap helps or the bin count reaches its lower bound."""
    bins, min_bins, idle_passes = (
        [list(items) for items in bins],
        -(-sum(lengths) // capacity),
        0,
    )
    while len(bins) > min_bins and idle_passes < 2:
        if _run_swap_pass(bins, lengths, capacity):
            bins, idle_passes = [items for items in bins if items], 0
        else:
            # Between equally full bins, only the earlier one can be the swap target, so retry in reverse order.
            bins, idle_passes = bins[::-1], idle_passes + 1
    return bins


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item indices. Lengths must be between 1 and ``capacity``."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    return improve_packing(best_fit_decreasing(lengths, capacity), lengths, capacity)
