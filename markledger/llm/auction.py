"""Shortest paths through a layered lattice, using the auction algorithm (Bertsekas, 1991).

Each node has a price, which is a lower bound on its cost to the goal. The algorithm maintains a
single path and extends it along a *tight* arc, one whose cost equals the drop in price. If the last
node has no tight arc, its price is raised until it does, and the path contracts. Once the path
reaches the goal, every shortest path consists of tight arcs. Prices never decrease, so an arc that
leaves the path and is tight at that point was also tight when the path was extended from its node.
Following the first tight arc from each node therefore gives the first shortest path in arc order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition to state ``target`` of the next layer, with a non-negative cost."""

    target: int
    cost: int


# The outgoing arcs of each state, in tie-breaking order.
Layer = Sequence[Sequence[Arc]]


class AuctionSolver:
    """Maintains the node prices of a lattice for one ``goal`` state after its last layer."""

    def __init__(self, layers: Sequence[Layer], goal: int) -> None:
        self._layers = layers
        # Initial prices sum the minimum arc cost of each remaining layer. Dead ends get infinity.
        lower_bound, prices = 0, [
            [0 if state == goal else math.inf for state in range(len(layers[0]))]
        ]
        for layer in reversed(layers):
            reaches_goal = [price < math.inf for price in prices[-1]]
            costs = [
                [arc.cost for arc in arcs if reaches_goal[arc.target]] for arcs in layer
            ]
            lower_bound += min(
                (cost for state_costs in costs for cost in state_costs), default=0
            )
            prices.append(
                [lower_bound if state_costs else math.inf for state_costs in costs]
            )
        self._prices = prices[::-1]

    def cost_from(self, start: int) -> float:
        """Return the minimum cost from ``start`` to the goal, or infinity if there is no path."""
        path = [start]
        while len(path) <= len(self._layers) and self._prices[0][start] < math.inf:
            depth, state = len(path) - 1, path[-1]
            estimates = self._offers(depth, state)
            if self._prices[depth][state] == (best := min(estimates)):
                path.append(self._layers[depth][state][estimates.index(best)].target)
            else:
                self._prices[depth][state] = best
                del path[max(depth, 1) :]
        return self._prices[0][start]

    def choices_from(self, start: int) -> list[tuple[int, int]]:
        """Return the state and arc index at each layer of the first shortest path."""
        self.cost_from(start)
        choices, state = [], start
        for depth, layer in enumerate(self._layers):
            arc_index = self._offers(depth, state).index(self._prices[depth][state])
            choices.append((state, arc_index))
            state = layer[state][arc_index].target
        return choices

    def _offers(self, depth: int, state: int) -> list[float]:
        next_prices = self._prices[depth + 1]
        return [
            cost + next_prices[target] for target, cost in self._layers[depth][state]
        ]


def compose_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse layers into one, with an arc for the first shortest path between each state pair.

    Arcs are sorted by those paths, so a lattice of composed layers breaks ties the same way.
    """
    states = range(len(layers[0]))
    solvers = [AuctionSolver(layers, goal) for goal in states]

    def build_arcs(start: int) -> list[Arc]:
        arcs = (Arc(goal, solvers[goal].cost_from(start)) for goal in states)
        feasible_arcs = (arc for arc in arcs if arc.cost < math.inf)
        return sorted(
            feasible_arcs, key=lambda arc: solvers[arc.target].choices_from(start)
        )

    return [build_arcs(start) for start in states]
