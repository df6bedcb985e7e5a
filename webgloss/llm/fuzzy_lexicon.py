"""Fuzzy matching of words against a lexicon by edit distance.

The terms are stored in a trie. A word's Levenshtein automaton accepts strings within a few edits
of it, and its intersection with the trie has states of the form (trie node, edit count). The set
of active states depends only on the prefix read so far. Each such set therefore becomes one DFA
state, built lazily on first use and cached for later words. Matching a word then takes one lookup
per character, and exits early once no term can match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# Minimum term lengths for allowing one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 8)
MAX_STATES = 100_000


class Match(NamedTuple):
    """The edit distance and lexicon index of the closest term. Ties go to the lowest index."""

    edits: int
    term: int


def max_edit_distance(term: str) -> int:
    return sum(len(term) >= min_length for min_length in EDIT_LENGTH_THRESHOLDS)


@dataclass(slots=True, eq=False)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: int | None = None
    most_edits_below: int = 0


@dataclass(slots=True)
class _AutomatonState:
    nodes: tuple[_TrieNode, ...]
    edits: bytes
    match: Match | None
    following: dict[str, _AutomatonState] = field(default_factory=dict)


class FuzzyLexicon:
    """Matches words against terms. The state cache resets above ``max_states`` to bound memory."""

    def __init__(self, terms: Sequence[str], max_states: int = MAX_STATES):
        self._allowed = [max_edit_distance(term) for term in terms]
        self._letters = set().union(*terms)
        self._max_states = max_states
        self._root = _TrieNode(most_edits_below=max(self._allowed, default=0))
        for term_index, term in enumerate(terms):
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.most_edits_below = max(
                    node.most_edits_below, self._allowed[term_index]
                )
            if node.term is None:
                node.term = term_index
        self._start_afresh()

    def match(self, word: str) -> Match | None:
        state = self._start
        for char in word:
            state = state.following.get(char) or self._follow(state, char)
            if not state.nodes:
                return None
        return state.match

    def _start_afresh(self) -> None:
        self._states: dict[tuple, _AutomatonState] = {}
        self._start = self._state_of([(self._root, 0)])

    def _follow(self, state: _AutomatonState, char: str) -> _AutomatonState:
        if len(self._states) > self._max_states:
            self._start_afresh()
        # All characters outside the lexicon's alphabet share one transition.
        char = char if char in self._letters else ""
        if char not in state.following:
            frontier = []
            for node, edits in zip(state.nodes, state.edits):
                if char in node.children:
                    frontier.append((node.children[char], edits))
                if edits < node.most_edits_below:
                    frontier += [
                        (target, edits + 1)
                        for target in (node, *node.children.values())
                    ]
            state.following[char] = self._state_of(frontier)
        return state.following[char]

    def _state_of(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the DFA state for these nodes and descendants reachable by deletions."""
        active: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < active.get(node, node.most_edits_below + 1):
                active[node] = edits
                if edits < node.most_edits_below:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        nodes = tuple(sorted(active, key=id))
        key = nodes, bytes(map(active.get, nodes))
        if key not in self._states:
            candidates = (
                Match(active[node], node.term)
                for node in nodes
                if node.term is not None
            )
            matches = (
                match
                for match in candidates
                if match.edits <= self._allowed[match.term]
            )
            self._states[key] = _AutomatonState(*key, min(matches, default=None))
        return self._states[key]
