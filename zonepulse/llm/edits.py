"""Find the minimum-cost edits that make turns alternate, using min-plus products over run-length encoded turns.

Each turn is encoded as one symbol: `s`, `u`, `a` or `o` for a system, user, assistant or other role, in upper case if
its text is truncated, or `x` if it must be deleted. An audit is an edit script with one letter per operation: Delete,
Insert, Keep or Rerole.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cache, lru_cache
from itertools import groupby
from math import inf
from operator import add
from typing import NamedTuple

UNUSABLE = "x"

# A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# The minimum remaining cost from each state.
CostToGo = tuple[float, ...]

_RUN_CACHE_SIZE = 4096


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation. Keeping a turn is free; `truncated` is added per truncated turn retained."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "Costs must not be negative, and inserting must cost something"
            )


class EditPath(NamedTuple):
    """The minimum-cost edit script for a sequence of turns, from an entry state to an exit state."""

    audit: str
    entry: int
    exit: int
    cost: int


def expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def next_state(state: int, role: str) -> int | None:
    """Return the next state based on the first letter of `role`, or None if the transition is invalid."""
    if role[:1] == expected_role(state)[0]:
        return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return AFTER_SYSTEM if (state, role[:1]) == (START, "s") else None


def _min_plus_product(matrix: tuple[CostToGo, ...], vector: CostToGo) -> CostToGo:
    return tuple(min(map(add, row, vector)) for row in matrix)


def _terminal_costs(goal: int) -> CostToGo:
    return tuple(0 if state == goal else inf for state in STATES)


class EditPlanner:
    """Plans edits for a given set of costs. Matrix powers and recent runs are cached, so each task creates its own."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._power = cache(self._power)
        self._before_run = lru_cache(_RUN_CACHE_SIZE)(self._before_run)
        self._unroll = lru_cache(_RUN_CACHE_SIZE)(self._unroll)

    def routes(
        self, symbols: str, is_first: bool = True, is_last: bool = True
    ) -> list[EditPath]:
        """Return the minimum-cost path for each feasible (entry, exit) state pair of a conversation segment.

        A complete conversation has exactly one path. Paths are sorted by `audit`, which also breaks cost ties.
        """
        runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
        missing_turns = 0, 2, 1, 0
        terminal_vectors = (
            [tuple(self.costs.insert * count for count in missing_turns)]
            if is_last
            else map(_terminal_costs, STATES)
        )
        paths = [
            path
            for terminal_costs in terminal_vectors
            for path in self._routes_to(runs, terminal_costs, is_first)
        ]
        return sorted(
            path._replace(audit=path.audit + "I" * missing_turns[path.exit] * is_last)
            for path in paths
        )

    def _routes_to(
        self, runs: list[tuple[str, int]], terminal_costs: CostToGo, is_first: bool
    ) -> Iterator[EditPath]:
        # Only relative costs affect the choice of edits. Subtracting the minimum lets equal runs share cache entries.
        cost_vectors, cost_offset = [terminal_costs], 0
        for run in reversed(runs):
            cost_to_go = self._before_run(*run, cost_vectors[-1])
            if (min_cost := min(cost_to_go)) == inf:
                return
            cost_vectors.append(tuple(cost - min_cost for cost in cost_to_go))
            cost_offset += min_cost
        entry_costs = cost_vectors.pop()
        for entry_state in [START] if is_first else STATES:
            if entry_costs[entry_state] < inf:
                state, audit = entry_state, []
                for run, exit_costs in zip(runs, reversed(cost_vectors)):
                    edits, state = self._unroll(*run, state, exit_costs)
                    audit.append(edits)
                yield EditPath(
                    "".join(audit),
                    entry_state,
                    state,
                    cost_offset + entry_costs[entry_state],
                )

    def _moves(self, symbol: str, state: int) -> Iterator[tuple[int, str, int]]:
        """Yield (cost, edits, next state) for each transition on one turn. A third insertion would only add a cycle."""
        costs = self.costs
        for n_inserted in range(3):
            base_cost = n_inserted * costs.insert
            edits = "I" * n_inserted
            expected_state = next_state(state, expected_role(state))
            yield base_cost + costs.delete, edits + "D", state
            if symbol != UNUSABLE:
                base_cost += costs.truncated * symbol.isupper()
                yield base_cost + costs.rerole, edits + "R", expected_state
                if (state_if_kept := next_state(state, symbol.lower())) is not None:
                    yield base_cost, edits + "K", state_if_kept
            state = expected_state

    def _power(self, symbol: str, exponent: int) -> tuple[CostToGo, ...]:
        """Return the matrix of minimum state-to-state costs over `2 ** exponent` repetitions of `symbol`."""
        if exponent:
            half_matrix = self._power(symbol, exponent - 1)
            return tuple(
                _min_plus_product(tuple(zip(*half_matrix)), row) for row in half_matrix
            )

        def min_transition_cost(state: int, goal: int) -> float:
            return min(
                (
                    cost
                    for cost, _, to_state in self._moves(symbol, state)
                    if to_state == goal
                ),
                default=inf,
            )

        return tuple(
            tuple(min_transition_cost(state, goal) for goal in STATES)
            for state in STATES
        )

    def _before_run(self, symbol: str, length: int, cost_to_go: CostToGo) -> CostToGo:
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                cost_to_go = _min_plus_product(
                    self._power(symbol, exponent), cost_to_go
                )
        return cost_to_go

    def _unroll(
        self, symbol: str, length: int, state: int, exit_costs: CostToGo
    ) -> tuple[str, int]:
        """Return a run's edit script and exit state, solving its first half against the cost-to-go of the second."""
        if length == 1:
            _, edits, state = min(
                (cost + exit_costs[to_state], edit, to_state)
                for cost, edit, to_state in self._moves(symbol, state)
            )
            return edits, state
        half = length // 2
        midpoint_costs = self._before_run(symbol, length - half, exit_costs)
        head, state = self._unroll(
            symbol,
            half,
            state,
            tuple(cost - min(midpoint_costs) for cost in midpoint_costs),
        )
        tail, state = self._unroll(symbol, length - half, state, exit_costs)
        return head + tail, state
