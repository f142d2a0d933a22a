"""A generalised suffix automaton (Blumer et al., 1985) that recognises every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions. There are fewer than two states per token."""

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.longest = [0]
        self.link = [-1]
        end_positions = []
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                end_positions.append((state, sequence_index, end))

        self.own_ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        self.children: list[list[int]] = [[] for _ in self.moves]
        for state, sequence_index, end in end_positions:
            self.own_ends[state].append((sequence_index, end))
        for state in range(1, len(self.moves)):
            self.children[self.link[state]].append(state)

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """For each token, yield the length and state of the longest indexed substring ending at that token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield length, state

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(sequence_index, end, length)`` wherever a match's suffix of ``min_length`` or more tokens occurs."""
        visited = None
        while length >= min_length:
            stack = [state]
            while stack:
                node = stack.pop()
                yield from (
                    (sequence_index, end, length)
                    for sequence_index, end in self.own_ends[node]
                )
                stack += [child for child in self.children[node] if child != visited]
            visited, state = state, self.link[state]
            length = self.longest[state]

    def _extend(self, last: int, token: Hashable) -> int:
        """Return the state for the longest string of ``last`` followed by ``token``, creating it if needed."""
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state(self.longest[last] + 1, ROOT, {})
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Follow a transition, first cloning the target state if it also represents longer strings."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.link.append(suffix_link)
        return len(self.moves) - 1
