"""Role transition rules and minimum-cost repair of conversations that violate them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

# Allowed next roles for each role. None represents the start of a conversation.
ALTERNATING_TRANSITIONS = {
    None: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user",),
    "system": ("user",),
}

START_STATE = 0


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit type.

    With the defaults, consecutive turns with the same role are merged and a missing turn is
    inserted, but a single wrong label is corrected rather than repaired with two other edits.
    """

    merge: int = 3
    insertion: int = 4
    relabel: int = 5


class Edit(NamedTuple):
    """The repair for one turn, including the empty turns ``inserted`` before it and its final role."""

    cost: int
    inserted: tuple[str, ...]
    role: str
    relabelled: bool
    merged: bool


class TurnAutomaton:
    """An automaton whose state is the most recent role, numbered from ``START_STATE``.

    Each turn is represented by a matrix of minimum transition costs between states. The min-plus
    product of these matrices gives the cost matrix for a sequence of turns.
    """

    def __init__(
        self,
        transitions: Mapping[str | None, Sequence[str]] = ALTERNATING_TRANSITIONS,
        endings: Sequence[str] = ("assistant",),
        costs: RepairCosts = RepairCosts(),
    ):
        self.costs = costs
        self._states = [None, *(role for role in transitions if role is not None)]
        self._routes = [
            _find_shortest_paths(transitions, state) for state in self._states
        ]
        if not all(
            {*endings} & {state, *paths}
            for state, paths in zip(self._states, self._routes)
        ):
            raise ValueError("a conversation must be able to end after any role")
        # For each last state, the empty turns to append to reach a valid ending.
        self.closings = [
            (
                ()
                if state in endings
                else min((paths[end] for end in endings if end in paths), key=len)
            )
            for state, paths in zip(self._states, self._routes)
        ]
        state_ids = range(len(self._states))
        self._edits = {
            role: [
                [self._cheapest(role, from_state, to_state) for to_state in state_ids]
                for from_state in state_ids
            ]
            for role in self._states
        }
        self._matrices = {
            role: np.array(
                [[edit.cost if edit else np.inf for edit in row] for row in edits]
            )
            for role, edits in self._edits.items()
        }

    def matrix(self, role: str | None) -> np.ndarray:
        """Return the cost matrix for a turn with this role. Unknown roles are always relabelled."""
        return self._matrices.get(role, self._matrices[None])

    def edit(self, role: str | None, from_state: int, to_state: int) -> Edit:
        """Return the edit corresponding to an entry of ``matrix``."""
        return self._edits.get(role, self._edits[None])[from_state][to_state]

    def cheapest_states(
        self, matrices: Sequence[np.ndarray], start_state: int, end_state: int | None
    ) -> list:
        """Return the states on a minimum-cost path through ``matrices``, including both endpoints.

        If ``end_state`` is None, the path may end in any state, and the cost of that state's closing
        turns is added. Ties are broken by the lowest state index at the last position where the
        paths differ.
        """
        path_costs = np.where(np.arange(len(self._states)) == start_state, 0, np.inf)
        backpointers = []
        for matrix in matrices:
            candidate_costs = path_costs[:, None] + matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            path_costs = np.floor(candidate_costs.min(axis=0))
        if end_state is None:
            end_state = (
                path_costs
                + [self.costs.insertion * len(closing) for closing in self.closings]
            ).argmin()
        states = [int(end_state)]
        for predecessors in reversed(backpointers):
            states.append(int(predecessors[states[-1]]))
        return states[::-1]

    def _cheapest(
        self, label: str | None, from_state: int, to_state: int
    ) -> Edit | None:
        role, costs = self._states[to_state], self.costs
        relabelled = label != role
        relabel_cost = costs.relabel * relabelled
        candidates = []
        if from_state == to_state != START_STATE:
            candidates.append(
                Edit(relabel_cost + costs.merge, (), role, relabelled, True)
            )
        if role in self._routes[from_state]:
            inserted = self._routes[from_state][role][:-1]
            candidates.append(
                Edit(
                    relabel_cost + costs.insertion * len(inserted),
                    inserted,
                    role,
                    relabelled,
                    False,
                )
            )
        return min(candidates, default=None)


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the min-plus product: the minimum cost between each pair of states over all matrices.

    Costs are integers. The fractional part of an entry encodes its path's tie-breaking rank among
    paths with the same end state, so the product selects the same path as the individual matrices.
    """
    return reduce(_min_plus_multiply, matrices)


def _min_plus_multiply(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    (earlier_ranks, costs), later_ranks = np.modf(earlier), np.modf(later)[0]
    candidate_costs = costs[:, :, None] + later
    middle, (start, end) = candidate_costs.argmin(axis=1), np.indices(earlier.shape)
    order = np.lexsort(
        (earlier_ranks[start, middle], middle, later_ranks[middle, end]), axis=0
    )
    return np.floor(candidate_costs.min(axis=1)) + order.argsort(axis=0) / len(order)


def _find_shortest_paths(
    transitions: Mapping, start_role: str | None
) -> dict[str, tuple[str, ...]]:
    """Map each reachable role to the shortest turn sequence after ``start_role`` that ends in it."""
    paths: dict[str, tuple[str, ...]] = {}
    queue = [(role,) for role in transitions[start_role]]
    for path in queue:
        if paths.setdefault(path[-1], path) is path:
            queue += [(*path, role) for role in transitions[path[-1]]]
    return paths
