"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. Each prefix of a piece of text therefore has exactly one valid last token: the one
that can follow the last token of the preceding prefix. Storing these in a table with one entry per
byte allows any prefix to be encoded by backtracking. Appending bytes never changes an entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import regex

# Matches contractions, runs of letters, digits or symbols (optional leading space), and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space after a non-whitespace character always starts a new piece, regardless of context.
_SAFE_SPLIT_PATTERN = r"(?<=\S) "
_PAIR_CACHE_SIZE = 1 << 18


class PrefixBpe:
    """Incremental BPE encoder. ``ranks`` defines both the token ids and the merge order."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._longest = max(map(len, ranks))
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._merges_to)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode_piece(self, piece: str) -> list[int]:
        """Return the token ids for one match of the split pattern."""
        data = piece.encode()
        if data in self._ranks:
            return [self._ranks[data]]
        return self._walk_back(self._extend(data, []))

    def table(
        self, text: str, cached_table: Sequence[int] = (), cached_text: str = ""
    ) -> list[int]:
        """Build the table of last tokens for every byte prefix of each piece of ``text``.

        ``cached_table`` is an optional table built for ``cached_text``. Its entries are reused for
        the leading pieces the texts share, and for the common prefix of the first differing piece.
        """
        table: list[int] = []
        cached_pieces = map(str.encode, self.split(cached_text))
        for piece in map(str.encode, self.split(text)):
            cached_piece = next(cached_pieces, b"")
            prefix_length = _common_prefix_length(piece, cached_piece)
            table += self._extend(
                piece, list(cached_table[len(table) : len(table) + prefix_length])
            )
            if piece != cached_piece:
                cached_pieces = iter(())
        return table

    def ids(self, text: str, table: Sequence[int]) -> Iterator[int]:
        """Yield the token ids of ``text`` from its prefix ``table``."""
        start = 0
        for piece in map(str.encode, self.split(text)):
            # A piece in the vocabulary is emitted as one token, even if no merges would produce it.
            if piece in self._ranks:
                yield self._ranks[piece]
            else:
                yield from self._walk_back(table[start : start + len(piece)])
            start += len(piece)

    def edit(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> tuple[str, list[int]]:
        """Replace ``text[start:end]`` and return the updated text and table.

        Only the affected words are re-encoded.
        """
        left_match = regex.compile(_SAFE_SPLIT_PATTERN, regex.REVERSE).search(
            text, 0, start
        )
        right_match = regex.compile(_SAFE_SPLIT_PATTERN).search(text, end + 1)
        left = left_match.start() if left_match else 0
        right = right_match.start() if right_match else len(text)
        old_span = text[left:right]
        new_span = text[left:start] + replacement + text[end:right]
        byte_start = len(text[:left].encode())
        byte_end = byte_start + len(old_span.encode())
        span_table = self.table(new_span, table[byte_start:byte_end], old_span)
        return (
            text[:left] + new_span + text[right:],
            table[:byte_start] + span_table + table[byte_end:],
        )

    def _extend(self, piece: bytes, table: list[int]) -> list[int]:
        """Extend the ``table`` for a prefix of ``piece`` in place to cover the whole piece."""
        get_rank = self._ranks.get
        token_prefixes = self._beginnings
        may_follow = self._may_follow
        min_start = max(len(table) - self._longest, 0)
        for end in range(len(table) + 1, len(piece) + 1):
            while piece[min_start:end] not in token_prefixes:
                min_start += 1
            for start in range(min_start, end):
                token = get_rank(piece[start:end])
                if token is not None and may_follow(
                    table[start - 1] if start else None, token
                ):
                    table.append(token)
                    break
        return table

    def _walk_back(self, table: Sequence[int]) -> list[int]:
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def _merges_to(self, first: int | None, second: int) -> bool:
        """Check whether BPE reproduces a token pair (or ``second`` alone) from its bytes."""
        expected = [
            self._tokens[token] for token in (first, second) if token is not None
        ]
        get_rank = self._ranks.get
        parts = [bytes([byte]) for byte in b"".join(expected)]
        ranks = [get_rank(left + right, math.inf) for left, right in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts == expected


def _common_prefix_length(first: bytes, second: bytes) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(first, second)) if a != b)
    return next(mismatches, min(len(first), len(second)))
