"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import re
from typing import NamedTuple

import numpy as np
import xxhash

# Kana and Han characters are written without spaces, so each is a token.
_CJK_RANGES = "぀-ヿ一-鿿"
_TOKEN_PATTERN = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")
# Any odd base is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A run of matching tokens. Start positions are zero-based token offsets."""

    item_start: int
    doc_start: int
    length: int


class Tokens:
    """A text's case-folded tokens, with prefix sums for computing the hash of any window."""

    def __init__(self, text: bytes):
        words = map(
            str.encode, _TOKEN_PATTERN.findall(text.decode(errors="replace").casefold())
        )
        self.codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        self._sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.codes * np.full(len(self), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(len(self), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def __len__(self) -> int:
        return len(self.codes)

    def window_hashes(
        self, length: int, starts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the Karp-Rabin hashes of the windows at ``starts`` (all windows by default)."""
        starts = np.arange(len(self) - length + 1) if starts is None else starts
        return (self._sums[starts + length] - self._sums[starts]) * self._unshift[
            starts
        ]


def greedy_tiles(item: Tokens, doc: Tokens, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length ``min_match``.

    No token is used twice. Ties on length are broken by the earliest position in the item, then
    in the document.
    """
    item_seeds = item.window_hashes(min_match)
    doc_seeds = doc.window_hashes(min_match)
    item_candidates = _MatchCandidates(
        item, np.flatnonzero(np.isin(item_seeds, doc_seeds))
    )
    doc_candidates = _MatchCandidates(
        doc, np.flatnonzero(np.isin(doc_seeds, item_seeds))
    )
    tiles, max_length = [], min(len(item), len(doc))
    while (
        length := _find_longest_match_length(
            item_candidates, doc_candidates, min_match, max_length
        )
    ) >= min_match:
        tiles += _mark_matches(item_candidates, doc_candidates, length)
        max_length = length - 1
    return tiles


class _MatchCandidates:
    """Candidate match offsets in a text. ``room`` holds the unmarked run length from each offset."""

    def __init__(self, tokens: Tokens, starts: np.ndarray):
        self.tokens = tokens
        self.starts = starts
        self.room = len(tokens) - starts

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate indices and hashes of the unmarked windows of this length."""
        unmarked_indices = np.flatnonzero(self.room >= length)
        return unmarked_indices, self.tokens.window_hashes(
            length, self.starts[unmarked_indices]
        )

    def codes(self, index: int, length: int) -> np.ndarray:
        return self.tokens.codes[self.starts[index] :][:length]

    def mark(self, index: int, length: int) -> int:
        """Mark a tile's tokens as used and return its start offset.

        Tile lengths never increase, so candidates more than ``length`` tokens earlier need no update.
        """
        start = int(self.starts[index])
        affected = slice(
            *np.searchsorted(self.starts, [start - length, start + length])
        )
        self.room[affected] = np.minimum(
            self.room[affected], start - self.starts[affected]
        )
        return start


def _find_longest_match_length(
    item_candidates: _MatchCandidates,
    doc_candidates: _MatchCandidates,
    low: int,
    high: int,
) -> int:
    """Binary search for the longest unmarked match length. The result is below ``low`` if none exists."""
    while low <= high:
        middle = (low + high) // 2
        if set(item_candidates.windows(middle)[1].tolist()).isdisjoint(
            doc_candidates.windows(middle)[1].tolist()
        ):
            high = middle - 1
        else:
            low = middle + 1
    return high


def _mark_matches(
    item_candidates: _MatchCandidates, doc_candidates: _MatchCandidates, length: int
) -> list[Tile]:
    doc_indices_by_hash: dict[int, list[int]] = {}
    for index, window_hash in zip(
        *(values[::-1].tolist() for values in doc_candidates.windows(length))
    ):
        doc_indices_by_hash.setdefault(window_hash, []).append(index)
    tiles = []
    for index, window_hash in zip(
        *(values.tolist() for values in item_candidates.windows(length))
    ):
        doc_indices = (
            doc_indices_by_hash.get(window_hash, [])
            if item_candidates.room[index] >= length
            else []
        )
        while doc_indices and doc_candidates.room[doc_indices[-1]] < length:
            doc_indices.pop()
        for doc_index in reversed(doc_indices):
            is_match = np.array_equal(
                item_candidates.codes(index, length),
                doc_candidates.codes(doc_index, length),
            )
            if is_match and doc_candidates.room[doc_index] >= length:
                tiles.append(
                    Tile(
                        item_candidates.mark(index, length),
                        doc_candidates.mark(doc_index, length),
                        length,
                    )
                )
                break
    return tiles
