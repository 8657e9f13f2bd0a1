"""Match lexicon terms in texts and weight each match by how abusive its context is."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import IntFlag

import numpy as np
import pyarrow as pa

from whalewatch.llm.arrays import owners
from whalewatch.llm.fuzzy_lexicon import FuzzyLexicon, FuzzyMatch
from whalewatch.llm.texts import WordBatch
from whalewatch.llm.workers import kept_by_worker

# Words that indicate reported or discussed speech, and second-person words, in English, German,
# French and Spanish.
_REPORTING_WORDS = frozenset(
    "said says wrote writes called calls quoted quote word words term slur insult "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dir dein deine tu toi vous tú eres".split()
)
_OPENING_QUOTE_PATTERN = re.compile(r"""[(\[]*(["'`]\S*\w|[“„«‘])""")
_CLOSING_QUOTE_PATTERN = re.compile(r"""(\S["'`“’]|[”»])[.,;:!?)\]]{0,3}$""")

# Digits and symbols used as letter substitutes.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
# Invisible characters that can split a word: the soft hyphen and zero-width characters.
_INVISIBLE_CHARS_TABLE = str.maketrans("", "", "\u00ad\u200b\u200c\u200d\u2060\ufeff")
# Benign English words within edit distance 1 or 2 of a common insult.
_ALLOWLIST = frozenset(
    "batch birch botch bustard butch cretan digesting discussing disguising disputing disrupting "
    "distrusting idiom laser loner looser lose loses lover lower moon mormon morn where whole "
    "whorl whose wordless wore workless worthies worthiness".split()
)
_TOKEN_PATTERN = re.compile(r"[^\W_]+(?:[@$*][^\W_]+)*")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
# Minimum number of punctuation-separated single letters to treat as a spelled-out word.
_MIN_SPELLED_OUT_LENGTH = 4

CONTEXT_WORDS = 6
_MAX_QUOTE_WORDS = 40
# Weight multipliers for each type of context.
_QUOTED, _REPORTED, _ADDRESSED = 0.15, 0.4, 1.5
_WORD_CACHE_SIZE = 2**18
_MAX_CACHED_WORD_LENGTH = 64


class _ContextFlag(IntFlag):
    OPENS = 1
    CLOSES = 2
    REPORTS = 4
    ADDRESSES = 8


# Each word's analysis is bit-packed into an integer. From the least significant bit: context flags,
# number of matching tokens, and the edit distance and term index of the best match.
_MATCHES_SHIFT = 4
_EDITS_SHIFT = 36
_TERM_SHIFT = 38


@dataclass(frozen=True)
class TermMatches:
    """The words in a batch that match a term, in order. `bounds` holds each text's word offsets."""

    bounds: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    weights: np.ndarray


def tokenize_word(word: str) -> list[str]:
    """Split a word into lowercase alphanumeric tokens, normalizing leetspeak to letters.

    Invisible characters are ignored, and a word that is s-p-e-l-l-e-d out becomes a single token.
    """
    word = word.lower()
    if word.isalpha():
        return [word]
    tokens = _TOKEN_PATTERN.findall(
        word if word.isascii() else word.translate(_INVISIBLE_CHARS_TABLE)
    )
    if len(tokens) >= _MIN_SPELLED_OUT_LENGTH and all(
        len(token) == 1 for token in tokens
    ):
        tokens = ["".join(tokens)]
    return [
        t if t.isalpha() or t.isdigit() else t.translate(_LEETSPEAK_TABLE)
        for t in tokens
    ]


def find_term_matches(texts: pa.Array, terms: tuple[str, ...]) -> TermMatches:
    """Match every word of every text against `terms`, and weight each match by its context.

    Each match has weight 1 in a neutral context. The weight decreases inside quotation marks and
    after a reporting word; otherwise it increases near a second-person word.
    """
    words = WordBatch(texts)
    analyses = kept_by_worker(_WordAnalyzer, terms).read_all(words.vocabulary)[
        words.codes
    ]
    positions = np.flatnonzero(analyses >> _MATCHES_SHIFT)
    row_indices = owners(words.bounds, positions)
    first_word = words.bounds[row_indices]
    last_word = words.bounds[row_indices + 1] - 1

    def find_last(flag: _ContextFlag, up_to: np.ndarray) -> np.ndarray:
        flag_positions = np.r_[-1, np.flatnonzero(analyses & flag.value)]
        return flag_positions[np.searchsorted(flag_positions, up_to, side="right") - 1]

    def is_near(flag: _ContextFlag, before: int, after: int) -> np.ndarray:
        return find_last(flag, np.minimum(positions + after, last_word)) >= np.maximum(
            positions - before, first_word
        )

    is_quoted = (
        is_near(_ContextFlag.OPENS, _MAX_QUOTE_WORDS, 0)
        & is_near(_ContextFlag.CLOSES, 0, _MAX_QUOTE_WORDS)
        & (
            find_last(_ContextFlag.OPENS, positions)
            > find_last(_ContextFlag.CLOSES, positions - 1)
        )
    )
    is_reported = is_near(_ContextFlag.REPORTS, CONTEXT_WORDS, 0)
    is_addressed = (
        is_near(_ContextFlag.ADDRESSES, CONTEXT_WORDS, CONTEXT_WORDS)
        & ~is_quoted
        & ~is_reported
    )
    match_counts = (analyses[positions] % (1 << _EDITS_SHIFT)) >> _MATCHES_SHIFT
    return TermMatches(
        words.bounds,
        positions,
        terms=analyses[positions] >> _TERM_SHIFT,
        edits=(analyses[positions] % (1 << _TERM_SHIFT)) >> _EDITS_SHIFT,
        weights=match_counts
        * _QUOTED**is_quoted
        * _REPORTED**is_reported
        * _ADDRESSED**is_addressed,
    )


class _WordAnalyzer(dict):
    """A cache that maps each word to its bit-packed analysis, computed on a cache miss."""

    def __init__(self, terms: tuple[str, ...]) -> None:
        self._terms = terms
        self._lexicon = FuzzyLexicon(terms)

    def read_all(self, words: list[bytes]) -> np.ndarray:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def __missing__(self, word_bytes: bytes) -> int:
        word = word_bytes.decode(errors="replace")
        analysis, best_match = 0, None
        if not word.isalpha():
            analysis |= (
                _ContextFlag.OPENS.value if _OPENING_QUOTE_PATTERN.match(word) else 0
            )
            analysis |= (
                _ContextFlag.CLOSES.value if _CLOSING_QUOTE_PATTERN.search(word) else 0
            )
        for token in tokenize_word(word):
            if token in _REPORTING_WORDS:
                analysis |= _ContextFlag.REPORTS.value
            elif token in _SECOND_PERSON_WORDS:
                analysis |= _ContextFlag.ADDRESSES.value
            if match := self._match(token):
                best_match = min(best_match or match, match)
                analysis += 1 << _MATCHES_SHIFT
        if best_match:
            analysis |= (
                best_match.term << _TERM_SHIFT | best_match.edits << _EDITS_SHIFT
            )
        if len(word_bytes) <= _MAX_CACHED_WORD_LENGTH:
            self[word_bytes] = analysis
        return analysis

    def _match(self, token: str) -> FuzzyMatch | None:
        """Return the token's lexicon match, if any. Elongated words count as misspellings."""
        match = self._lexicon.find(token)
        if not match and _REPEATED_CHAR_PATTERN.search(token):
            token = _REPEATED_CHAR_PATTERN.sub(r"\1", token)
            collapsed_match = self._lexicon.find(token)
            match = collapsed_match and collapsed_match._replace(
                edits=max(collapsed_match.edits, 1)
            )
        return (
            match
            if match and (not match.edits or self._is_misspelling(token, match))
            else None
        )

    def _is_misspelling(self, token: str, match: FuzzyMatch) -> bool:
        # A different first letter usually means an unrelated word ("crash"), not obfuscation.
        return token[0] == self._terms[match.term][0] and token not in _ALLOWLIST
