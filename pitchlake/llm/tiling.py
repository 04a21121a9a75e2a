"""Greedy string tiling with running Karp-Rabin matching.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = 2**61 - 1
_HASH_BASE = 1_000_003
_INITIAL_SEARCH_LENGTH = 16

Tokens = Sequence[int | None]


class Tile(NamedTuple):
    """A run of tokens common to the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(pattern: Tokens, text: Tokens, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest unmarked match until none has at least ``min_match`` tokens.

    Tiles never overlap, and ``None`` never matches. Ties are broken by the earliest start in the
    pattern, then in the text.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(_find_maximal_matches(pattern, text, search_length))
        while heap:
            neg_length, pattern_start, text_start = heapq.heappop(heap)
            length = -neg_length
            unmarked_runs = list(
                _find_unmarked_runs(pattern, text, pattern_start, text_start, length)
            )
            if unmarked_runs == [(neg_length, pattern_start, text_start)]:
                tiles.append(Tile(pattern_start, text_start, length))
                pattern[pattern_start : pattern_start + length] = text[
                    text_start : text_start + length
                ] = [None] * length
                continue
            for run in unmarked_runs:
                if -run[0] >= search_length:
                    heapq.heappush(heap, run)
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for unmarked matches of at least ``width``."""
    starts_by_hash = defaultdict(list)
    for pattern_start, hash_value in _rolling_hashes(pattern, width):
        starts_by_hash[hash_value].append(pattern_start)
    for text_start, hash_value in _rolling_hashes(
        text if starts_by_hash else (), width
    ):
        for pattern_start in starts_by_hash.get(hash_value, ()):
            if (
                pattern_start
                and text_start
                and _tokens_match(pattern[pattern_start - 1], text[text_start - 1])
            ):
                continue
            length = 0
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            while length < max_length and _tokens_match(
                pattern[pattern_start + length], text[text_start + length]
            ):
                length += 1
            if length >= width:
                yield -length, pattern_start, text_start


def _rolling_hashes(tokens: Tokens, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and hash of every window of ``width`` unmarked tokens."""
    base_power = pow(_HASH_BASE, width, _MODULUS)
    hash_value = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            hash_value, run_length = 0, 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[position - width] * base_power if run_length > width else 0
        )
        hash_value = (hash_value * _HASH_BASE + token - outgoing_term) % _MODULUS
        if run_length >= width:
            yield position - width + 1, hash_value


def _find_unmarked_runs(
    pattern: Tokens, text: Tokens, pattern_start: int, text_start: int, length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the parts of a match that are not covered by earlier tiles."""
    offset = 0
    flags = map(
        _tokens_match,
        pattern[pattern_start : pattern_start + length],
        text[text_start : text_start + length],
    )
    for is_unmarked, run in groupby(flags):
        run_length = len(list(run))
        if is_unmarked:
            yield -run_length, pattern_start + offset, text_start + offset
        offset += run_length


def _tokens_match(token: int | None, other: int | None) -> bool:
    return token is not None and token == other
