"""T-occurrence search over inverted lists using MergeSkip and DivideSkip (Li, Lu and Lu, 2008)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from zonepulse.llm.text import sizes_to_offsets, find_run_starts

# The paper's coefficient for the cost trade-off between probing a long list and merging it.
_PROBE_COST = 0.0085


def required_overlap(total_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for two sets of the given combined size to reach the Jaccard threshold."""
    return -(
        -threshold.numerator
        * total_sizes
        // (threshold.numerator + threshold.denominator)
    )


def merge_skip(
    posting_lists: Sequence[Sequence[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield `(id, count)` for each id that occurs in at least `min_count` of the sorted posting lists.

    If the smallest id occurs too few times, so does every id below the `min_count`-th smallest list head, so the
    lists skip ahead to that head.
    """
    heap = [(ids[0], index, 0) for index, ids in enumerate(posting_lists) if ids]
    heapify(heap)
    while len(heap) >= min_count:
        min_id = heap[0][0]
        popped = []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, index, position in popped:
            position = bisect_left(posting_lists[index], target, position)
            if position < len(posting_lists[index]):
                heappush(heap, (posting_lists[index][position], index, position))


class InvertedIndex:
    """An index from each element to the sorted positions of the sets that contain it. Sets must be non-empty."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        self._sizes = sizes
        self._bounds = sizes_to_offsets(sizes)
        order = np.argsort(elements, stable=True)
        lengths = np.diff(find_run_starts(elements[order]), append=len(order))
        self._holders = np.repeat(np.arange(len(sizes)), sizes)[order]
        self._list_ends = np.repeat(np.cumsum(lengths), lengths)
        # Encode all posting lists as one sorted array so that a single call can search many of them.
        self._keys = self._list_ends * len(sizes) + self._holders
        self._entries = np.empty_like(order)
        self._entries[order] = np.arange(len(order))
        self._n_shared = np.bincount(
            self._holders[np.repeat(lengths > 1, lengths)], minlength=len(sizes)
        )

    def divide_skip(
        self, query: int, min_overlap: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield `(position, overlap)` for candidates after `query` that share at least `min_overlap` elements with it.

        The longest lists are excluded from the merge. A candidate must occur in enough short lists to still reach
        `min_overlap`, and only then is it looked up in the long lists by binary search.
        """
        entries = self._entries[self._bounds[query] : self._bounds[query + 1]]
        lengths = self._list_ends[entries] - entries - 1
        entries = entries[np.argsort(-lengths)[: np.count_nonzero(lengths)]]
        if len(entries) < min_overlap:
            return
        n_long = min(
            int(min_overlap / (_PROBE_COST * log2(lengths.max()) + 1)), min_overlap - 1
        )
        long_list_keys = self._keys[np.sort(entries[:n_long])] - query
        short_lists = (
            self._holders[entry + 1 : self._list_ends[entry]]
            for entry in entries[n_long:].tolist()
        )
        for other, count in merge_skip(
            [ids[candidate_mask[ids]].tolist() for ids in short_lists],
            min_overlap - n_long,
        ):
            probes = long_list_keys + other
            count += np.count_nonzero(
                self._keys.take(self._keys.searchsorted(probes), mode="clip") == probes
            )
            if count >= min_overlap:
                yield other, count

    def similar(
        self, query: int, threshold: Fraction, candidate_mask: np.ndarray
    ) -> list[tuple[int, float]]:
        """Return `(position, similarity)` for candidates after `query` that meet the Jaccard threshold with it."""
        total_sizes = self._sizes + self._sizes[query]
        min_overlap = required_overlap(total_sizes, threshold)
        eligible = candidate_mask & (
            np.minimum(self._n_shared, self._n_shared[query]) >= min_overlap
        )
        eligible[: query + 1] = False
        if not eligible.any():
            return []
        matches = self.divide_skip(query, int(min_overlap[eligible].min()), eligible)
        return [
            (other, count / (total_sizes[other] - count))
            for other, count in matches
            if count >= min_overlap[other]
        ]
