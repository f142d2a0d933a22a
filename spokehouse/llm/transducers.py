"""Weighted finite-state transducers over the max-plus semiring: sum along a path, take the maximum across paths."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on an input symbol, with its output symbol, target state and weight."""

    output: int
    target: Hashable
    weight: float = 0.0


@dataclass(frozen=True)
class Transducer:
    """A transducer that emits one output symbol per input symbol. States are integers, and 0 is the initial state."""

    arcs: Sequence[Mapping[int, Sequence[Arc]]]
    final_weights: Mapping[int, float]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[int],
        start: Hashable,
        transition_fn: Callable[[Hashable, int], Iterable[Arc]],
        final_weight: Callable[[Hashable], float | None] = lambda _state: 0.0,
    ) -> Transducer:
        """Build a transducer from all reachable states. ``final_weight`` returns ``None`` for non-accepting states."""
        states, state_ids, arcs = [start], {start: 0}, []

        def encode_arc(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return Arc(arc.output, state_ids[arc.target], arc.weight)

        for state in states:
            arcs.append(
                {
                    symbol: [encode_arc(arc) for arc in transition_fn(state, symbol)]
                    for symbol in alphabet
                }
            )
        return cls(
            arcs,
            {
                i: final_weight(state)
                for state, i in state_ids.items()
                if final_weight(state) is not None
            },
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other`` and sums their weights."""

        def transition_fn(states: tuple[int, int], symbol: int) -> Iterator[Arc]:
            for left in self.arcs[states[0]][symbol]:
                for right in other.arcs[states[1]][left.output]:
                    yield Arc(
                        right.output,
                        (left.target, right.target),
                        left.weight + right.weight,
                    )

        def final_weight(states: tuple[int, int]) -> float | None:
            weights = self.final_weights.get(states[0]), other.final_weights.get(
                states[1]
            )
            return None if None in weights else sum(weights)

        return Transducer.explore(
            self.arcs[0].keys(), (0, 0), transition_fn, final_weight
        )

    def best_weight(self, lattice: Iterable[Iterable[tuple[int, float]]]) -> float:
        """Return the best accepting path's weight (Viterbi), given ``(symbol, weight)`` candidates per position.

        Returns ``-inf`` if there is no accepting path.
        """
        scores = {0: 0.0}
        for candidates in lattice:
            prev_scores, scores = scores, {}
            for symbol, symbol_weight in candidates:
                for state, prev_score in prev_scores.items():
                    for _, target, weight in self.arcs[state][symbol]:
                        score = prev_score + symbol_weight + weight
                        if score > scores.get(target, -math.inf):
                            scores[target] = score
        totals = (
            weight + self.final_weights[state]
            for state, weight in scores.items()
            if state in self.final_weights
        )
        return max(totals, default=-math.inf)
