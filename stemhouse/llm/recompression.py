"""Recompression of word sequences, used to select anchors that identical windows always share.

Each round first replaces maximal runs of one symbol, and then pairs of a "left" and a "right"
symbol, with new symbols (Jeż, "Recompression: a simple and powerful technique for word equations",
2013). A new symbol's `name` is a hash of what it replaces, and its side is derived from that hash
and the round number. All tasks therefore compute the same symbols without a shared dictionary.

Identical passages parse identically except near their boundaries. To bound this effect, each symbol
tracks its *support*: the range of words read to build it. Symbols whose support lies within a
window depend only on that window's words, as does the highest-scoring one, the window's *anchor*.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stemhouse.llm.batches import splitmix64
from stemhouse.session import register_module_by_value

register_module_by_value(__name__)


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering words [start, end) with support [low, high)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def pick(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def window_anchors(word_hashes: np.ndarray, window: int) -> tuple[Symbols, np.ndarray]:
    """Return the candidate symbols for `word_hashes` and the index of each window's anchor.

    Identical windows at any position get the same symbol, with the same support and offset.
    """
    target_length = max(window // 6, 2)
    symbols = Symbols(
        *map(np.concatenate, zip(*_recompress(word_hashes, window, target_length)))
    )
    n_windows = len(word_hashes) - window + 1
    first = np.maximum(symbols.high - window, 0)
    last = np.minimum(symbols.low, n_windows - 1)
    eligible = np.flatnonzero(first <= last)
    symbols = symbols.pick(eligible)

    # Prefer long symbols, which rarely match by chance, then narrow support, which fits more windows.
    length = np.minimum(symbols.end - symbols.start, target_length).astype(np.int64)
    score = length * (window + 1) - (symbols.high - symbols.low)
    best = _range_maxima(
        score << 32 | np.arange(len(score)), first[eligible], last[eligible], n_windows
    )
    return symbols, best & 0xFFFFFFFF


def _recompress(
    word_hashes: np.ndarray, window: int, target_length: int
) -> Iterator[Symbols]:
    """Yield the words, then each step's new symbols. Symbols stop merging at `target_length` words."""
    # A long sentinel symbol at each end represents the unknown surrounding text.
    bounds = np.r_[
        -target_length, : len(word_hashes) + 1, len(word_hashes) + target_length
    ].astype(np.int32)
    symbols = Symbols(
        np.pad(word_hashes, 1), bounds[:-1], bounds[1:], bounds[:-1], bounds[1:]
    )
    yield symbols
    # Each round leaves about 3/4 of the symbols, so those from later rounds would not fit a window.
    for round_no in range(math.ceil(math.log(window, 4 / 3))):
        symbols, new_indices = _compress_runs(symbols, word_hashes, target_length)
        yield symbols.pick(new_indices)
        symbols, new_indices = _compress_pairs(symbols, round_no, target_length)
        yield symbols.pick(new_indices)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray, target_length: int
) -> tuple[Symbols, np.ndarray]:
    can_merge = symbols.end - symbols.start < target_length
    heads = np.flatnonzero(
        np.r_[True, (symbols.name[1:] != symbols.name[:-1]) | ~can_merge[1:]]
    )
    tails = np.r_[heads[1:], len(can_merge)] - 1
    hashes = symbols.name[heads]
    start = symbols.start[heads]
    end = symbols.end[tails]
    can_merge = can_merge[heads]
    runs = np.flatnonzero(tails > heads)
    hashes[runs] = splitmix64(
        splitmix64(hashes[runs]) + (tails - heads)[runs].astype(np.uint64)
    )

    # One adjacent word usually confirms a run boundary; otherwise add the neighbour's full support.
    low = np.minimum(np.minimum.reduceat(symbols.low, heads), start - can_merge)
    high = np.maximum(np.maximum.reduceat(symbols.high, heads), end + can_merge)
    for outer, inner, neighbour in (
        (start - 1, end - 1, heads - 1),
        (end, start, tails + 1),
    ):
        is_same_word = word_hashes.take(outer, mode="clip") == word_hashes.take(
            inner, mode="clip"
        )
        ambiguous = np.flatnonzero(is_same_word & can_merge)
        low[ambiguous] = np.minimum(low[ambiguous], symbols.low[neighbour[ambiguous]])
        high[ambiguous] = np.maximum(
            high[ambiguous], symbols.high[neighbour[ambiguous]]
        )
    return Symbols(hashes, start, end, low, high), runs


def _compress_pairs(
    symbols: Symbols, round_no: int, target_length: int
) -> tuple[Symbols, np.ndarray]:
    can_merge = symbols.end - symbols.start < target_length
    is_left = (symbols.name >> round_no & 1).astype(bool)
    left_mask = can_merge & is_left
    right_mask = can_merge & ~is_left
    # The merge decision depends on the potential partner, so add its support even without a merge.
    partner = np.arange(len(can_merge)) + left_mask - right_mask
    low = np.minimum(symbols.low, symbols.low[partner])
    high = np.maximum(symbols.high, symbols.high[partner])

    is_pair_start = np.r_[left_mask[:-1] & right_mask[1:], False]
    heads = np.flatnonzero(np.r_[True, ~is_pair_start[:-1]])
    compressed = symbols._replace(low=low, high=high).pick(heads)
    pairs = np.flatnonzero(is_pair_start[heads])
    compressed.name[pairs] = splitmix64(
        splitmix64(compressed.name[pairs]) + symbols.name[heads[pairs] + 1]
    )
    compressed.end[pairs] = symbols.end[heads[pairs] + 1]
    return compressed, pairs


def _range_maxima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray, size: int
) -> np.ndarray:
    """For each of `size` positions, return the maximum value whose range [first, last] covers it."""
    # Reverse sparse table: cover each range with two power-of-two blocks, then push maxima down.
    level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
    blocks = np.zeros((level.max() + 1, size), np.int64)
    np.maximum.at(blocks.reshape(-1), level * size + first, values)
    np.maximum.at(blocks.reshape(-1), level * size + last + 1 - (1 << level), values)
    for lower in reversed(range(len(blocks) - 1)):
        half = 1 << lower
        np.maximum(blocks[lower], blocks[lower + 1], out=blocks[lower])
        np.maximum(
            blocks[lower, half:], blocks[lower + 1, :-half], out=blocks[lower, half:]
        )
    return blocks[0]
