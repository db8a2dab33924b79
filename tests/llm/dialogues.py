"""Reference implementation of conversation repair, using uniform-cost search over edits."""

import hashlib
import heapq
import re
from itertools import pairwise
from string import whitespace

from zonepulse.llm.edits import EditCosts


def detect_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    def detect_fault(index: int, text: str) -> str | None:
        if not text.strip(whitespace):
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if text.strip(whitespace)[-1] in ".!?" else "truncated"

    return [detect_fault(index, text) for index, (_, text) in enumerate(turns)]


def find_min_cost_repair(
    turns: list[tuple[str, str]], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and resulting turns of the cheapest repair of the (role, text) turns."""
    faults = detect_turn_faults(turns)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (index, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((index, role_initials))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((costs.delete, "D", []))
            if faults[index] in (None, "truncated"):
                penalty = costs.truncated if faults[index] else 0
                edits.append((penalty, "K", [turns[index]]))
                edits += [
                    (penalty + costs.rerole, "R", [(role, turns[index][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op,
                    index + (op != "I"),
                    (*repaired, *new_turns),
                ),
            )


def expected_report(conv_id, records, costs: EditCosts = EditCosts()) -> tuple:
    """Compute the expected report row for one conversation from the input records."""
    conv_records = [
        (turn, role or "", text or "")
        for key, turn, role, text in records
        if key == conv_id
    ]
    conv_records.sort(key=lambda record: (record[0] is not None, record))
    turns = [record[1:] for record in conv_records]
    turn_numbers = {record[0] for record in conv_records} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal_transitions = sum(
        prev_role[:1] + role[:1] not in ("su", "ua", "au")
        for (prev_role, _), (role, _) in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns, costs)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    fault_counts = map(
        detect_turn_faults(turns).count, ("blank", "duplicate", "truncated")
    )
    return conv_id, n_gaps, *fault_counts, n_illegal_transitions, cost, audit, digest
