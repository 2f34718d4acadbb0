"""Recompression of word sequences and anchor symbol selection for sliding windows.

Each round has two steps. Run compression replaces each maximal run of a symbol with a new symbol.
Pair compression partitions the symbols into left and right classes, and replaces each adjacent
left-right pair with a new symbol. A new symbol's name is a hash of its parts and its class is
derived from its name, so names are consistent across tasks without a shared dictionary.

Identical passages are therefore parsed identically, except near their boundaries. Each symbol
records its *context*, the range of words that always produces it. Identical windows contain the
contexts of the same symbols, so they can independently select the same one as their anchor.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from tickloom.llm.words import combine, mix64

# Bit widths of the fields in an anchor's priority: length shortfall, context size, name and index.
SHORTFALL_BITS = 8
REACH_BITS = 11
NAME_BITS = 12
NUMBER_BITS = 32
MAX_WINDOW = 1024
# Target ratio of window to anchor length: anchors should be selective, yet shared by many windows.
WINDOW_PER_ANCHOR = 10


class Symbols(NamedTuple):
    """Symbols in text order: their names, lengths in words, and context ranges ``low:high``."""

    name: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indexes: np.ndarray) -> "Symbols":
        return Symbols(*[field[indexes] for field in self])


def select_anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor index for the window starting at each word, and the key of each anchor.

    Identical windows select anchors with equal keys, at the same offset from their start. A window
    that contains no symbol's full context, e.g. inside a long run, falls back to its first word.
    """
    if not 0 < window <= MAX_WINDOW:
        raise ValueError(f"a window has 1 to {MAX_WINDOW} words")
    name, length, low, high = map(
        np.concatenate, zip(*recompress(hashes, window), strict=True)
    )
    shortfall = np.maximum(window // WINDOW_PER_ANCHOR - length, 0).astype(np.int64)
    score = (shortfall << REACH_BITS | (high - low)) << NAME_BITS
    score |= (name >> (64 - NAME_BITS)).astype(np.int64)
    priority = score << NUMBER_BITS | np.arange(len(name))
    best = _min_over_covering_ranges(
        np.maximum(high - window, 0), low, priority, len(hashes)
    )
    fallback = len(name) + np.arange(len(hashes))
    anchors = np.where(
        best == np.iinfo(np.int64).max, fallback, best & (2**NUMBER_BITS - 1)
    )
    # Include the context words in the key, so that a common phrase alone is not enough to match.
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return anchors, np.concatenate(
        [combine(name, prefix_sums[high] - prefix_sums[low]), hashes]
    )


def recompress(hashes: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield each step's new symbols whose context fits in ``max_context`` words, until none fit."""
    positions = np.arange(len(hashes), dtype=np.int32)
    symbols = Symbols(hashes, np.ones_like(positions), positions, positions + 1)
    # Symbols that depend on out-of-bounds words get a context too large for any window.
    sentinels = np.array([-max_context, len(hashes) + max_context], np.int32)
    for round_number in count(1):
        symbols, runs = _compress_runs(symbols, sentinels)
        symbols, pairs = _compress_pairs(symbols, sentinels, round_number)
        for merged in (runs, pairs):
            yield merged.take(np.flatnonzero(merged.high - merged.low <= max_context))
        if not np.any(symbols.high - symbols.low <= max_context):
            return


def _adjacent_bounds(
    symbols: Symbols, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sentinel-padded bounds, holding ``low[i - 1]`` and ``high[i]`` at index ``i``."""
    return np.concatenate([sentinels[:1], symbols.low]), np.concatenate(
        [symbols.high, sentinels[1:]]
    )


def _group_bounds(
    merges_with_next: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and exclusive stop index of each group of merged symbols."""
    is_boundary = np.ones(size + 1, bool)
    is_boundary[1:size] = ~merges_with_next
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def _compress_runs(symbols: Symbols, sentinels: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge runs of equal symbols. Return all resulting symbols and the newly created ones.

    A run's context includes its neighbours, since they determine whether it is maximal.
    """
    start, stop = _group_bounds(
        symbols.name[:-1] == symbols.name[1:], len(symbols.name)
    )
    lows, highs = _adjacent_bounds(symbols, sentinels)
    repeats = (stop - start).astype(np.int32)
    result = Symbols(
        symbols.name[start], symbols.length[start] * repeats, lows[start], highs[stop]
    )
    merged = np.flatnonzero(repeats > 1)
    result.name[merged] = combine(
        result.name[merged], repeats[merged].astype(np.uint64)
    )
    return result, result.take(merged)


def _compress_pairs(
    symbols: Symbols, sentinels: np.ndarray, round_number: int
) -> tuple[Symbols, Symbols]:
    """Merge left-right pairs. Return all resulting symbols and the newly created ones.

    An unpaired symbol's context includes the neighbour that it could have merged with.
    """
    is_left = mix64(symbols.name + round_number) < 2**63
    start, stop = _group_bounds(is_left[:-1] & ~is_left[1:], len(symbols.name))
    lows, highs = _adjacent_bounds(symbols, sentinels)
    low = lows[start + is_left[start]]
    high = highs[stop - 1 + is_left[stop - 1]]
    result = Symbols(symbols.name[start], symbols.length[start], low, high)
    merged = np.flatnonzero(stop - start > 1)
    right_indexes = start[merged] + 1
    result.name[merged] = combine(result.name[merged], symbols.name[right_indexes])
    result.length[merged] += symbols.length[right_indexes]
    return result, result.take(merged)


def _min_over_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the minimum value among the inclusive ranges that cover it.

    Uses a reverse sparse table: each range is stored as two blocks of power-of-two length, and
    each block's minimum is then pushed down to its halves.
    """
    levels = np.frexp(ends - starts + 1)[1] - 1
    minima = np.full(size, np.iinfo(np.int64).max)
    for level in range(levels.max(initial=-1), -1, -1):
        block_size = 2**level
        minima[block_size:] = np.minimum(minima[block_size:], minima[:-block_size])
        at_level = np.flatnonzero(levels == level)
        for block_starts in (starts[at_level], ends[at_level] + 1 - block_size):
            np.minimum.at(minima, block_starts, values[at_level])
    return minima
