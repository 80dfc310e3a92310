"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

_MODULUS, _BASE = 2**61 - 1, 1_000_003
_FIRST_SEARCH_LENGTH = 20

# None represents a marked token or a gap, and never matches.
Tokens = list[int | None]


def _rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of ``length`` unmarked tokens."""
    base_power = pow(_BASE, length, _MODULUS)
    digest = 0
    run_len = 0
    for index, token in enumerate(tokens):
        if token is None:
            digest = run_len = 0
            continue
        run_len += 1
        digest = (
            digest * _BASE
            + token
            - (base_power * tokens[index - length] if run_len > length else 0)
        ) % _MODULUS
        if run_len >= length:
            yield index - length + 1, digest


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal matches of at least ``min_length`` tokens as ``(-length, pattern_pos, text_pos)``."""
    starts_by_hash = defaultdict(list)
    for start, digest in _rolling_hashes(pattern, min_length):
        starts_by_hash[digest].append(start)
    for text_pos, digest in _rolling_hashes(text, min_length):
        for pattern_pos in starts_by_hash.get(digest, ()):
            if (
                pattern[pattern_pos - 1] is None
                or pattern[pattern_pos - 1] != text[text_pos - 1]
            ):
                size = 0
                while (
                    token := pattern[pattern_pos + size]
                ) is not None and token == text[text_pos + size]:
                    size += 1
                if size >= min_length:
                    yield -size, pattern_pos, text_pos


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest match of at least ``min_match`` unmarked tokens.

    Return the tiles as ``(pattern_pos, text_pos, length)``. Ties are broken by the earliest start position.
    """
    pattern, text, tiles = [*pattern, None], [*text, None], []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(_find_maximal_matches(pattern, text, search_length))
        while heap:
            neg_size, pattern_pos, text_pos = heapq.heappop(heap)
            size = -neg_size
            unmarked = [
                None not in (pattern[pattern_pos + offset], text[text_pos + offset])
                for offset in range(size)
            ]
            if all(unmarked):
                pattern[pattern_pos : pattern_pos + size] = text[
                    text_pos : text_pos + size
                ] = [None] * size
                tiles.append((pattern_pos, text_pos, size))
                continue
            for is_unmarked, offsets in groupby(range(size), unmarked.__getitem__):
                if is_unmarked and len(offsets := list(offsets)) >= search_length:
                    heapq.heappush(
                        heap,
                        (
                            -len(offsets),
                            pattern_pos + offsets[0],
                            text_pos + offsets[0],
                        ),
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)
