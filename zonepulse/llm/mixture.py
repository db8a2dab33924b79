"""Allocate token windows across queues with deficit round-robin (Shreedhar and Varghese, 1995)."""

from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import accumulate
from math import inf


class Mixture:
    """Deficit round-robin scheduler for queues with known sizes and integer weights, with one round per window.

    Each queue is credited with its share of the remaining capacity, by weight among the queues not yet served. It
    emits as many whole tokens as its credit covers and carries the remainder over as its deficit. Queues are served in
    the order they will be exhausted, so unused capacity is redistributed by weight and every window but the last is full.
    """

    def __init__(
        self, sizes: Mapping[int, int], weights: Mapping[int, int], window: int
    ):
        def exhaustion_key(queue: int):
            return (
                Fraction(sizes[queue], weights[queue]) if weights[queue] else inf
            ), queue

        self.queues = sorted(sizes, key=exhaustion_key)
        self.window = window
        self.n_tokens = sum(sizes.values())
        self.n_windows = -(-self.n_tokens // window)
        self._sizes = [sizes[queue] for queue in self.queues]
        queue_weights = [weights[queue] for queue in self.queues]
        suffix_sums = reversed(list(accumulate(reversed(queue_weights))))
        # A queue is credited `weight` per token of remaining capacity and charged `cost` per token emitted.
        self._terms = [
            (weight, cost) if cost else (1, 1)
            for weight, cost in zip(queue_weights, suffix_sums)
        ]

    def state_before(self, window: int) -> tuple[list[int], list[int]]:
        """Return each queue's emitted token count and deficit at the start of `window`.

        Credit is proportional to cumulative capacity, so a task can start at any window without replaying earlier ones.
        """
        capacity = min(window * self.window, self.n_tokens)
        served, deficits = [], []
        for size, (weight, cost) in zip(self._sizes, self._terms):
            served.append(min(capacity * weight // cost, size))
            deficits.append(capacity * weight - served[-1] * cost)
            capacity -= served[-1]
        return served, deficits

    def fill(self, start: int, stop: int) -> Iterator[list[int]]:
        """Yield the per-queue token counts for each window from `start` to `stop` (exclusive)."""
        served, deficits = self.state_before(start)
        for window in range(start, min(stop, self.n_windows)):
            capacity = min(self.window, self.n_tokens - window * self.window)
            allocations = []
            for queue, (weight, cost) in enumerate(self._terms):
                deficits[queue] += capacity * weight
                n_allocated = min(
                    deficits[queue] // cost, self._sizes[queue] - served[queue]
                )
                deficits[queue] -= n_allocated * cost
                served[queue] += n_allocated
                capacity -= n_allocated
                allocations.append(n_allocated)
            yield allocations
