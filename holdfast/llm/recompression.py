"""Recompression (Jeż, 2016): a parse in which equal passages get equal interior symbols.

Rounds alternate between compressing runs of one symbol and compressing selected pairs of symbols.
A new symbol is identified by the hash of its parts, so all tasks derive the same identifiers
without exchanging a dictionary, and all rounds over a corpus run in a single stage.

Each symbol tracks its context, the range of words inspected to form it. Wherever those words
recur, so does the symbol, which makes the search for repeated passages exact.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import GOLDEN_RATIO_64, combine, find_runs, sliding_max

_OUT_OF_RANGE = np.array([1 << 30], np.int32)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes (``name``), lengths in words and context word ranges."""

    name: np.ndarray
    length: np.ndarray
    since: np.ndarray
    until: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(values.take(indices) for values in self))


class PassageHasher:
    """Computes a polynomial rolling hash of any range of words in constant time."""

    def __init__(self, words: np.ndarray):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64)), out=self._sums[1:]
        )
        self._shifts = np.cumprod(np.full(len(words), _GOLDEN_RATIO_INVERSE))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._shifts[start]


def find_anchors(words: np.ndarray, window: int) -> tuple[Symbols, np.ndarray]:
    """Return candidate symbols and the index of the anchor for every ``window`` consecutive words.

    The anchor is the longest symbol whose context lies in the window and covers at most half of it.
    It depends only on the window's words, so identical windows have identical anchors, and adjacent
    windows usually share an anchor.
    """
    max_context = window // 2
    symbols = Symbols(
        *map(np.concatenate, zip(*_levels(words, max_context), strict=True))
    )
    priority = np.minimum(symbols.length, 255).astype(np.uint64) << 56
    priority |= symbols.name >> 40 << 32
    priority |= np.arange(len(priority), dtype=np.uint64)

    # The windows containing a context form two overlapping ranges of the same fixed width.
    max_priority = np.zeros(len(words), np.uint64)
    np.maximum.at(max_priority, symbols.since, priority)
    np.maximum.at(max_priority, np.maximum(symbols.until - max_context, 0), priority)
    window_max = sliding_max(max_priority, window - max_context + 1)[
        : len(words) - window + 1
    ]
    return symbols, (window_max & 0xFFFFFFFF).view(np.int64)


def _levels(words: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the words, then each round's new symbols while any context fits in ``max_context``."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, np.ones_like(positions), positions, positions + 1)
    yield symbols
    for level in count():
        symbols, is_new = (
            _compress_pairs(symbols, level) if level % 3 else _compress_runs(symbols)
        )
        within_limit = symbols.until <= symbols.since + max_context
        if not within_limit.any():
            return
        yield symbols.take(np.flatnonzero(is_new & within_limit))


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Collapse each run of one symbol. Its context includes the two neighbours that delimit it."""
    starts, run_lengths = find_runs(symbols.name)
    is_run = run_lengths > 1
    hashes = symbols.name.take(starts)
    lengths = symbols.length.take(starts)
    hashes[is_run] = combine(hashes[is_run], run_lengths[is_run].view(np.uint64))
    lengths[is_run] *= run_lengths[is_run]
    return (
        Symbols(hashes, lengths, *_context(symbols, starts, starts + run_lengths)),
        is_run,
    )


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Classify symbols as left or right by one hash bit, then merge adjacent left-right pairs."""
    is_left = symbols.name & np.uint64(1 << level % 40) != 0
    is_pair_end = np.zeros(len(is_left) + 1, bool)
    is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(~is_pair_end[:-1])
    is_pair = is_pair_end[1:].take(starts)
    pair_idx = np.flatnonzero(is_pair)
    right_idx = np.flatnonzero(is_pair_end)
    hashes = symbols.name.take(starts)
    lengths = symbols.length.take(starts)
    hashes[pair_idx] = combine(hashes.take(pair_idx), symbols.name.take(right_idx))
    lengths[pair_idx] += symbols.length.take(right_idx)
    last_inspected = starts + is_left.take(starts)
    return (
        Symbols(hashes, lengths, *_context(symbols, last_inspected, last_inspected)),
        is_pair,
    )


def _context(
    symbols: Symbols, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined context of the symbols from ``low - 1`` through ``high``, inclusive."""
    starts = np.concatenate([-_OUT_OF_RANGE, symbols.since])
    ends = np.concatenate([symbols.until, _OUT_OF_RANGE])
    return starts.take(low), ends.take(high)
