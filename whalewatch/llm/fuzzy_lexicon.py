"""Fuzzy-match a word against a lexicon by edit distance, in time linear in the word's length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Minimum term lengths at which one and two edits are allowed.
_ONE_EDIT_FROM, _TWO_EDITS_FROM = 5, 9
_MAX_STATES = 50_000


class FuzzyMatch(NamedTuple):
    edits: int
    term: int


def allowed_edits(term: str) -> int:
    return (len(term) >= _ONE_EDIT_FROM) + (len(term) >= _TWO_EDITS_FROM)


class _State(dict):
    """A state of the product automaton, holding its cached transitions keyed by character.

    `edits` maps each active trie node to its edit distance from the input read so far. `~node`
    represents a pending transposition into `node` whose second character has not been read yet.
    """

    __slots__ = ("edits", "match")


class FuzzyLexicon:
    """The intersection of a trie of terms with their Levenshtein automata.

    Each input character advances all active trie nodes by a match, substitution, insertion,
    deletions or adjacent transposition. The DFA is built lazily, so once the cache is warm a word
    costs one lookup per character. Matching stops as soon as no term is reachable.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._prefixes = [""]
        self._endings: dict[int, tuple[int, int]] = {}
        for term_index, term in enumerate(terms):
            self._add(term_index, term)
        self._alphabet = frozenset("".join(terms))
        self._restart()

    def find(self, word: str) -> FuzzyMatch | None:
        """Return the closest term within its `allowed_edits`, or None. Ties go to the first term."""
        if len(self._states) > _MAX_STATES:
            self._restart()
        state = self._start
        for char in word:
            next_state = state.get(char)
            state = self._step(state, char) if next_state is None else next_state
            if not state.edits:
                return None
        return state.match

    def _add(self, term_index: int, term: str) -> None:
        """Insert a term. A node's edit budget is the maximum allowed by any term in its subtree."""
        node, budget = 0, allowed_edits(term)
        self._budgets[0] = max(self._budgets[0], budget)
        for char in term:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
                self._budgets.append(0)
                self._prefixes.append(self._prefixes[node] + char)
            node = self._children[node][char]
            self._budgets[node] = max(self._budgets[node], budget)
        self._endings.setdefault(node, (term_index, budget))

    def _restart(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._start = self._state_of([(0, 0)])

    def _step(self, state: _State, char: str) -> _State:
        # All characters outside the alphabet lead to the same state, so they share one cache entry.
        symbol = char if char in self._alphabet else ""
        if symbol not in state:
            transitions = [
                target
                for active in state.edits.items()
                for target in self._moves(*active, symbol)
            ]
            state[symbol] = self._state_of(transitions)
        return state[symbol]

    def _moves(self, node: int, edits: int, symbol: str) -> Iterator[tuple[int, int]]:
        if node < 0:
            if symbol == self._prefixes[~node][-2]:
                yield ~node, edits
        elif edits < self._budgets[node]:
            yield node, edits + 1
            for label, child in self._children[node].items():
                yield child, edits + (label != symbol)
                if symbol in self._children[child]:
                    yield ~self._children[child][symbol], edits + 1
        elif symbol in self._children[node]:
            yield self._children[node][symbol], edits

    def _state_of(self, frontier: list[tuple[int, int]]) -> _State:
        """Get or create the state for the `frontier` nodes and their epsilon closure (deletions)."""
        distances: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            budget = self._budgets[max(node, ~node)]
            if edits < distances.get(node, budget + 1):
                distances[node] = edits
                if node >= 0 and edits < budget:
                    frontier.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        key = tuple(sorted(distances.items()))
        if key not in self._states:
            state = self._states[key] = _State()
            state.edits = distances
            candidates = (
                (edits, *self._endings[node_id])
                for node_id, edits in key
                if node_id in self._endings
            )
            state.match = min(
                (
                    FuzzyMatch(edits, term_index)
                    for edits, term_index, budget in candidates
                    if edits <= budget
                ),
                default=None,
            )
        return self._states[key]
