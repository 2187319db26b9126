"""Word tokenization, n-gram hashing and winnowing fingerprints for batches of texts."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logwharf.llm.segments import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    concat_ranges,
    reduce_segments,
)
from logwharf.llm.texts import TextBatch

# Lookup tables of word bytes: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete n-gram of ``ngram_size`` values along the first axis."""
    num_ngrams = max(0, len(hashes) - ngram_size + 1)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngrams *= _GOLDEN
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def ngram_starts(bounds: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the start positions of n-grams that do not cross a sequence boundary."""
    return concat_ranges(
        bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - ngram_size + 1)
    )


class Fingerprints(NamedTuple):
    """Winnowing fingerprints, each selected by every window in its word range from ``starts`` to ``stops``."""

    values: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class Words:
    """Tokenized words of ``texts``, indexed across the batch. ``bounds`` holds each text's word offsets."""

    def __init__(self, texts: TextBatch, word_bytes: bytes = NOT_SPACE):
        self._data = texts.data
        is_word_byte = np.frombuffer(
            b"\0" + texts.data.tobytes().translate(word_bytes) + b"\0", bool
        )
        is_boundary = ~(is_word_byte[:-1] & is_word_byte[1:])
        is_boundary[texts.bounds] = True
        self.first_bytes = np.flatnonzero(is_word_byte[1:] & is_boundary)
        self.stop_bytes = np.flatnonzero(is_word_byte[:-1] & is_boundary)
        self.bounds = np.searchsorted(self.first_bytes, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.first_bytes)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(
            len(self._data) + 1,
            "<u8",
            np.append(self._data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * _GOLDEN
            )

        lengths = self.stop_bytes - self.first_bytes
        hashes = hash_blocks(self.first_bytes, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts + 1)
        tail_hashes = hash_blocks(
            self.first_bytes[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_word_idx] += reduce_segments(
            np.add, tail_hashes, lengths_to_bounds(tail_counts)
        )
        return hashes

    def winnow(self, ngram_size: int, window_size: int) -> Fingerprints:
        """Select the minimum n-gram hash in each window of ``window_size`` words, once per run of windows sharing it.

        Selection depends only on a window's words, so identical windows have identical fingerprints. Ties go
        to the leftmost hash, so a run never contains duplicate windows.
        """
        ngrams = ngram_hashes(self.hashes, ngram_size).view(np.int64)
        window_starts = ngram_starts(self.bounds, window_size)
        minima = ngrams[: max(0, len(self) - window_size + 1)].copy()
        for offset in range(1, window_size - ngram_size + 1):
            np.minimum(minima, ngrams[offset : offset + len(minima)], out=minima)
        minima = minima[window_starts]
        is_run_start = np.ones(len(window_starts) + 1, bool)
        is_run_start[1:-1] = (
            (np.diff(window_starts) > 1)
            | (minima[1:] != minima[:-1])
            | (minima == ngrams[window_starts])[:-1]
        )
        return Fingerprints(
            minima[is_run_start[:-1]],
            window_starts[is_run_start[:-1]],
            window_starts[is_run_start[1:]] + window_size,
        )

    def joined(self, positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with single spaces, producing one value per sequence in ``bounds``."""
        byte_offsets = np.append(
            np.column_stack([self.first_bytes, self.stop_bytes]), len(self._data)
        )
        selected_words = to_binary_array(self._data, byte_offsets).take(2 * positions)
        return pc.binary_join(
            to_list_array(selected_words, bounds), pa.scalar(b" ", pa.large_binary())
        )

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Join the words in each ``[start, stop)`` range with single spaces."""
        return self.joined(
            concat_ranges(starts, stops), lengths_to_bounds(stops - starts)
        )
