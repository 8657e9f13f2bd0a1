"""Exact byte-pair encoding (BPE) in linear time, by backtracking over longest matches.

A token sequence is the valid BPE encoding if and only if every adjacent pair is **compatible**:
encoding their concatenated text yields the same two tokens. At each position the encoder picks
the longest token that is compatible with the previous one, and backtracks when there is none.
Failed positions are never retried, which keeps the running time linear.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import ahocorasick

# Words are represented with one character per byte. If the vocabulary has an end-of-word suffix,
# this offset is added to the last byte so that the marker can never collide with text.
_WORD_END = 256
_PAIR_CACHE_SIZE = 2**18
# Materializing all matches is fastest, but uses too much memory for words longer than this.
_MAX_LIST_LENGTH = 4096


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves; the rest are assigned code points from 256.
    """
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte)
        for byte in range(256)
    ]


class BacktrackingEncoder:
    """Encodes single words, given a byte-level vocabulary and its merges in priority order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        alphabet = byte_alphabet()
        self._to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._end_shift = _WORD_END if end_of_word_suffix else 0
        token_strings = {
            vocabulary[char]: chr(byte) for byte, char in enumerate(alphabet)
        }
        for byte, char in enumerate(alphabet):
            token_strings[vocabulary[char + end_of_word_suffix]] = chr(
                byte + self._end_shift
            )

        self._size = max(vocabulary.values()) + 1
        self._ranks = [-1] * self._size
        self._halves: list[tuple[int, int] | None] = [None] * self._size
        self._merge_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            token = vocabulary[left_text + right_text]
            if (
                left not in token_strings
                or right not in token_strings
                or token in token_strings
            ):
                raise ValueError(
                    f"merge {rank} must make a new token out of two earlier ones"
                )
            if not self._stay_apart(left, right):
                raise ValueError(
                    f"merge {rank} can never apply, since an earlier one gets there"
                )
            token_strings[token] = token_strings[left] + token_strings[right]
            self._ranks[token], self._halves[token] = rank, (left, right)
            self._merge_ranks[left * self._size + right] = rank

        # The automaton scans the reversed word, so it finds the tokens that start at each position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths = [0] * self._size
        for token, byte_str in token_strings.items():
            self._automaton.add_word(byte_str[::-1], token)
            self._lengths[token] = len(byte_str)
        self._automaton.make_automaton()
        self._next_shorter = [-1] * self._size
        for token, byte_str in token_strings.items():
            if len(byte_str) > 1:
                self._next_shorter[token] = self._longest_matches(byte_str[:-1])[
                    len(byte_str) - 2
                ]

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word written in the `byte_alphabet`."""
        byte_str = word.translate(self._to_bytes)
        longest = self._longest_matches(
            byte_str[:-1] + chr(ord(byte_str[-1]) + self._end_shift)
        )
        lengths = self._lengths
        next_shorter = self._next_shorter
        tokens: list[int] = []
        # Positions count down to 0 at the last byte. Failed positions are removed from `longest`.
        pos = len(byte_str) - 1
        token = longest[pos]
        while True:
            next_pos = pos - lengths[token]
            if (next_pos < 0 or next_pos in longest) and (
                not tokens or self._fits(tokens[-1], token)
            ):
                tokens.append(token)
                if next_pos < 0:
                    return tokens
                pos, token = next_pos, longest[next_pos]
                continue
            while next_shorter[token] < 0:
                del longest[pos]
                token = tokens.pop()
                pos += lengths[token]
            token = next_shorter[token]

    def _longest_matches(self, byte_str: str) -> dict[int, int]:
        """Map each position to the longest token starting there (the automaton's first match)."""
        matches = self._automaton.iter(byte_str[::-1])
        if len(byte_str) <= _MAX_LIST_LENGTH:
            return dict(reversed(list(matches)))
        return dict(next(group) for _, group in groupby(matches, itemgetter(0)))

    def _fits(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible, caching the result."""
        cache_key = left * self._size + right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= _PAIR_CACHE_SIZE:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge would cross the boundary between two tokens.

        Their merges are undone in reverse order. At each step, the two subtokens at the boundary
        must have no merge that precedes the one just undone. Equal-rank merges apply left to right.
        """
        ranks, rank_limit = self._ranks, math.inf
        while self._merge_ranks.get(left * self._size + right, math.inf) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._halves[left][1]
            elif ranks[right] >= 0:
                rank_limit = ranks[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False
