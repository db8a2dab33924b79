"""Shard assignment and query routing for a permutation index."""

from dataclasses import dataclass
from math import ceil

import numpy as np

from zonepulse.llm.text import sizes_to_offsets, concat_ranges, find_run_starts


def order_by_nearest_neighbor(pivots: np.ndarray) -> np.ndarray:
    """Order unit vectors by a greedy nearest-neighbor traversal, so that consecutive pivots are close together."""
    order = [0][: len(pivots)]
    is_unvisited = np.ones(len(pivots), bool)
    while len(order) < len(pivots):
        is_unvisited[order[-1]] = False
        order.append(
            np.where(is_unvisited, pivots @ pivots[order[-1]], -np.inf).argmax()
        )
    return pivots[order]


@dataclass(frozen=True)
class Cells:
    """Ranges of consecutive pivots that each cover about one shard of vectors. Larger cells get multiple shards.

    The number of cells never exceeds the number of pivots, regardless of the number of vectors.
    """

    first_pivots: np.ndarray
    sizes: np.ndarray
    n_shards: np.ndarray

    @classmethod
    def of_lists(cls, list_sizes: np.ndarray, rows_per_shard: int) -> "Cells":
        """Group pivots into cells as evenly as possible, given the number of vectors assigned to each pivot."""
        total = max(list_sizes.sum(), 1)
        first_pivots = find_run_starts(
            sizes_to_offsets(list_sizes)[:-1]
            // ceil(total / ceil(total / rows_per_shard))
        )
        sizes = np.add.reduceat(list_sizes, first_pivots)
        return cls(
            first_pivots,
            sizes,
            np.maximum(np.rint(sizes / rows_per_shard), 1).astype(np.int64),
        )

    @property
    def first_shards(self) -> np.ndarray:
        return sizes_to_offsets(self.n_shards)[:-1]

    def of_pivots(self, pivot_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_pivots, pivot_ids, "right") - 1

    def vectors_ahead(self, similarities: np.ndarray) -> np.ndarray:
        """Count the vectors in cells with a closer pivot, per query and cell, given query-to-pivot similarities."""
        order = np.argsort(
            -np.maximum.reduceat(similarities, self.first_pivots, axis=1), stable=True
        )
        n_preceding = np.empty_like(order)
        np.put_along_axis(
            n_preceding,
            order,
            self.sizes[order].cumsum(axis=1) - self.sizes[order],
            axis=1,
        )
        return n_preceding

    def shards_within(
        self, similarities: np.ndarray, reach: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard ids of each query's nearest cells, enough to cover `reach` vectors, and query offsets."""
        is_probed = self.vectors_ahead(similarities) < reach
        _, cells = np.nonzero(is_probed)
        return concat_ranges(
            self.first_shards[cells], self.n_shards[cells]
        ), sizes_to_offsets(is_probed @ self.n_shards)
