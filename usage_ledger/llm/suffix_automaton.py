"""A word-level generalised suffix automaton for multi-pattern matching (Blumer et al., 1987)."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

from usage_ledger.llm.spans import Span, merge_spans

ROOT, NO_STATE = 0, -1


class SearchPattern(NamedTuple):
    """A word sequence to search for. Any ``window`` consecutive words from it count as a match."""

    name: str
    words: Sequence[bytes]
    window: int


class SuffixAutomaton(NamedTuple):
    """A suffix automaton with fields indexed by state. A state represents phrases with the same end positions.

    ``depths`` holds the length of each state's longest phrase, and ``links`` its suffix link. ``windows`` maps a state
    and a window length to the names of the patterns with that window. ``shortest`` holds the minimum window length
    over the state and all states reachable through its suffix links.
    """

    edges: list[dict[bytes, int]]
    links: list[int]
    depths: list[int]
    windows: dict[int, dict[int, set[str]]]
    shortest: list[int]

    @classmethod
    def of(cls, patterns: Sequence[SearchPattern]) -> "SuffixAutomaton":
        """Build an automaton from the given patterns. It has at most two states per word."""
        automaton = cls([{}], [NO_STATE], [0], {}, [])
        for pattern in patterns:
            state = ROOT
            for word in pattern.words:
                state = automaton._extend(state, word)
        for pattern in patterns:
            automaton._mark_windows(pattern)
        _, links, depths, windows, shortest = automaton
        shortest += [sys.maxsize] * len(links)
        for state in sorted(range(1, len(links)), key=depths.__getitem__):
            shortest[state] = min([shortest[links[state]], *windows.get(state, ())])
        return automaton

    def _new_state(self, edges: dict[bytes, int], link: int, depth: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.depths.append(depth)
        return len(self.edges) - 1

    def _successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest phrase is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self.edges[state][word]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = self.links[target] = self._new_state(
            dict(self.edges[target]), self.links[target], depth
        )
        while state != NO_STATE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.edges[state]:
            return self._successor(state, word)
        new_state = self._new_state({}, ROOT, self.depths[state] + 1)
        while state != NO_STATE and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state != NO_STATE:
            self.links[new_state] = self._successor(state, word)
        return new_state

    def _mark_windows(self, pattern: SearchPattern) -> None:
        state = ROOT
        for words_read, word in enumerate(pattern.words, 1):
            state = self.edges[state][word]
            while self.depths[self.links[state]] >= pattern.window:
                state = self.links[state]
            if words_read >= pattern.window:
                self.windows.setdefault(state, {}).setdefault(
                    pattern.window, set()
                ).add(pattern.name)

    def scan(self, words: Sequence[bytes]) -> tuple[list[Span], set[str], int]:
        """Return the matched word spans, their pattern names, and the length of the longest match ending in a window."""
        edges, links, depths, windows, shortest = self
        spans, matches = [], set()
        state = match_length = max_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = links[state]
                match_length = depths[state]
            if state := edges[state].get(word, ROOT):
                match_length += 1
                suffix_state = state
                while shortest[suffix_state] <= match_length:
                    for size in windows.get(suffix_state, ()):
                        if size <= match_length:
                            spans.append((end - size, end))
                            matches.add((suffix_state, size))
                            max_length = max(max_length, match_length)
                    suffix_state = links[suffix_state]
        return (
            merge_spans(spans),
            set().union(*(windows[state][size] for state, size in matches)),
            max_length,
        )
