"""A word-level suffix automaton over reference passages that tracks the first occurrence of each phrase."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Terminates each passage. It never equals a word, so matches cannot cross passage boundaries.
_SEPARATOR = b" "


class SuffixAutomaton(NamedTuple):
    """Suffix automaton of the reference passages, concatenated in corpus order. Offsets are measured in words."""

    places: list[tuple]  # corpus position of each passage
    offsets: list[
        int
    ]  # start offset of each passage, followed by the end offset of the last
    edges: list[dict[bytes, int]]  # per state: transitions from word to next state
    link: list[
        int
    ]  # per state: suffix link (the state of its longest suffix that occurs more often)
    length: list[int]  # per state: word count of its longest phrase
    first_end: list[int]  # per state: end offset of the first occurrence of its phrases

    @classmethod
    def of(cls, passages: Iterable[tuple[tuple, bytes]]) -> SuffixAutomaton:
        """Build the automaton from ``(position, text)`` pairs in linear time, keeping the first of duplicate texts."""
        automaton = cls([], [0], [{}], [-1], [0], [-1])
        state, seen = 0, set()
        for position, text in sorted(passages):
            if text not in seen:
                seen.add(text)
                state = automaton._extend(state, [*text.split(), _SEPARATOR])
                automaton.places.append(position)
                automaton.offsets.append(automaton.length[state])
        return automaton

    def _extend(self, last: int, words: Sequence[bytes]) -> int:
        """Append words to the reference, which currently ends in state ``last``, and return the new last state."""
        edges = self.edges
        link = self.link
        length = self.length
        first_end = self.first_end
        for word in words:
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            first_end.append(length[state])
            length.append(length[state] + 1)
            while (
                state >= 0 and (target := edges[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            link.append(link[target])
            first_end.append(first_end[target])
            length.append(length[state] + 1)
            link[target] = link[last] = clone
            while state >= 0 and edges[state][word] == target:
                edges[state][word] = clone
                state = link[state]
        return last

    def matches(self, words: Sequence[bytes], window: int) -> Iterator[tuple[int, int]]:
        """Compute matching statistics: the length of the longest reference phrase ending at each word.

        When it is at least ``window``, yield the word's index and the end offset of that window's first occurrence.
        """
        edges = self.edges
        link = self.link
        length = self.length
        first_end = self.first_end
        state = match_length = 0
        for index, word in enumerate(words):
            while (target := edges[state].get(word)) is None and state:
                state = link[state]
                match_length = length[state]
            if target is None:
                continue
            state, match_length = target, match_length + 1
            if match_length >= window:
                if length[link[state]] >= window:
                    state = link[state]
                yield index, first_end[state]

    def repeated_spans(
        self, position: tuple, text: bytes, window: int
    ) -> list[list[int]]:
        """Return a passage's maximal word spans covered by windows that occur earlier in the reference."""
        passage_idx = bisect_left(self.places, position)
        prefix_end = self.offsets[passage_idx]
        is_reference = self.places[passage_idx : passage_idx + 1] == [position]
        spans = []
        for index, first_end in self.matches(text.split(), window):
            if first_end < prefix_end or (
                is_reference and first_end < prefix_end + index
            ):
                if spans and index + 1 - window <= spans[-1][1]:
                    spans[-1][1] = index + 1
                else:
                    spans.append([index + 1 - window, index + 1])
        return spans
