"""Whitespace tokenization for a chunk of texts. Words are delimited by spaces and ASCII control characters 9 to 13."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm import ragged

WHITE_SPACE = r"\x20\x09-\x0D"
# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words in an array of texts, indexed consecutively across all texts.

    Attributes:
        offsets: the index of each text's first word, followed by the total word count.
        starts, stops: each word's byte offsets in the texts' data buffer.
        strings: the words as an Arrow string array.
    """

    def __init__(self, texts: pa.Array) -> None:
        byte_offsets, data = ragged.get_buffers(texts)
        is_word_byte = (data != 32) & ((data < 9) | (data > 13))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.strings = ragged.to_binary_array(
            ragged.sizes_to_offsets(self.stops - self.starts), data[is_word_byte]
        ).view(pa.large_utf8())

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return ragged.owners(self.offsets)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, so that expensive per-word operations run only once for each."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in :attr:`vocabulary`."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a fast 64-bit hash of each word, stable across machines. Collisions are possible."""
        byte_offsets, data = ragged.get_buffers(self.strings)
        padded = np.pad(data, 8)
        lengths = np.diff(byte_offsets).view(np.uint64)
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        hashes = chain_hashes(
            (uint64_view[byte_offsets[1:]] >> excess_bits) + lengths,
            uint64_view[byte_offsets[:-1] + 8] << excess_bits,
        )
        # The first and last eight bytes cover most words entirely; only longer words need a full hash.
        long_word_indices = np.flatnonzero(lengths > 16)
        hashes[long_word_indices] = hash_strings(self.strings.take(long_word_indices))
        return hashes

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words that lies within one text."""
        return ragged.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - size + 1, 0)
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``[start, stop)`` range, joined by single spaces."""
        byte_offsets, data = ragged.get_buffers(self.strings)
        joined = np.insert(data, byte_offsets[1:], 32).tobytes()
        byte_ranges = zip(
            (byte_offsets[starts] + starts).tolist(),
            (byte_offsets[stops] + stops - 1).tolist(),
            strict=True,
        )
        return (joined[start:stop] for start, stop in byte_ranges)

    def disjoint_phrases(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A faster version of :meth:`phrases` for sorted, non-overlapping ranges."""
        boundaries = np.append(np.column_stack((starts, stops)), len(self))
        with_gaps = pc.binary_join(
            ragged.to_list_array(boundaries, self.strings),
            pa.scalar(" ", self.strings.type),
        )
        return with_gaps.view(pa.large_binary()).to_numpy(zero_copy_only=False)[::2]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element."""
    mixed = (hashes * _HASH_MULTIPLIER + following) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))
