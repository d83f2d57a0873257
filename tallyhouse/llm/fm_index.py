"""A compressed FM-index over the words of one shard, with search vectorized across patterns.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet trees are laid
out level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm import ragged

SEPARATOR = 0

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class FMIndex:
    """An index over a text of small integers in which every passage ends with :data:`SEPARATOR`.

    Stores two bit-packed wavelet trees instead of the text and its suffix array: one over the Burrows-Wheeler
    transform, for backward search, and one over the suffix positions, to detect earlier occurrences.
    """

    def __init__(self, text: np.ndarray) -> None:
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._positions = WaveletTree(suffix_array)
        first_rows = ragged.sizes_to_offsets(np.bincount(text))[:-1]
        alphabet = np.arange(len(first_rows))
        self._leaf_to_row = first_rows - self._preceding.descend(
            alphabet, np.zeros_like(alphabet)
        )

    def matching_statistics(self, stream: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each position in ``ends``, return the length of the longest substring of ``stream`` ending there that
        occurs at an earlier position in the index. Matches never cross a separator, and ``stream`` must end with one.
        """
        lengths = np.zeros(len(ends), np.int64)
        active, positions = np.arange(len(ends)), ends
        row_ranges = np.repeat([[0], [self._size]], len(ends), axis=1)
        while len(active):
            symbols = stream[positions]
            row_ranges = (
                self._preceding.descend(symbols, row_ranges)
                + self._leaf_to_row[symbols]
            )
            matched = (symbols != SEPARATOR) & (
                self._positions.count_below(positions, row_ranges) > 0
            )
            active = active[matched]
            positions = positions[matched] - 1
            row_ranges = row_ranges.compress(matched, axis=1)
            lengths[active] += 1
        return lengths


class WaveletTree:
    """An integer sequence stored as one bit vector per bit position, each with a rank directory."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.int32)
        self._levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels.append((1 << bit, _BitVector(is_set)))
            values = np.concatenate((values.compress(~is_set), values.compress(is_set)))

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the leaves for ``values``: the leaf offset plus the value's rank at that position."""
        for bit_mask, bits in self._levels:
            ones = bits.rank(positions)
            positions = _branchless_where(
                values & bit_mask != 0, ones + bits.zeros, positions - ones
            )
        return positions

    def count_below(self, limits: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Count the values below each limit within its span. ``spans`` has two rows: starts and stops."""
        counts = np.zeros(len(limits), np.int64)
        for bit_mask, bits in self._levels:
            ones = bits.rank(spans)
            goes_right = limits & bit_mask != 0
            zeros = spans - ones
            counts += (zeros[1] - zeros[0]) * goes_right
            spans = _branchless_where(goes_right, ones + bits.zeros, zeros)
        return counts


class _BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = ragged.sizes_to_offsets(
            np.bitwise_count(self._words)
        ).astype(np.int32)
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        return self._ones_before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & _LOW_BITS.take(positions & 63)
        )


def _branchless_where(
    condition: np.ndarray, if_true: np.ndarray, if_false: np.ndarray
) -> np.ndarray:
    """Select like ``np.where`` but without branches, which are mispredicted half the time on symbol bits."""
    return if_false + (if_true - if_false) * condition


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by sorting on progressively longer prefixes.

    Each separator gets a unique rank, so the longest passage bounds the number of iterations.
    """
    is_separator = text == SEPARATOR
    ranks = np.where(
        is_separator,
        np.cumsum(is_separator),
        text.astype(np.int64) + is_separator.sum(),
    )
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks
        for step in range(1, 63 // rank_bits):
            keys = keys << rank_bits | np.roll(ranks, -step * prefix_length)
        order = np.argsort(keys)
        is_new_key = ragged.changes(keys[order])
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key)
        prefix_length *= 63 // rank_bits
