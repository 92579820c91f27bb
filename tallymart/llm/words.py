"""Split a batch of texts into words, with their byte offsets and hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymart.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    mix64,
    concat_ranges,
)


@dataclass(frozen=True)
class Words:
    """Byte spans delimited by ASCII whitespace. Hashes are case-insensitive for ASCII letters.

    Byte offsets are relative to the start of the batch. Text ``i`` covers the words
    ``bounds[i]:bounds[i + 1]`` and the bytes ``text_bounds[i]:text_bounds[i + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words and hash each word."""
        data, text_bounds = flatten_bytes(texts)
        in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        hashes = _hash_spans(
            np.frombuffer(data.tobytes().lower(), np.uint8), starts, ends
        )
        return cls(
            starts, ends, hashes, np.searchsorted(starts, text_bounds), text_bounds
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def phrase_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - length + 1, 0)
        )

    def phrase_hashes(self, length: int) -> np.ndarray:
        """Return rolling hashes of n-grams of ``length`` words, valid only at ``phrase_starts``."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(
            self.hashes * _powers(GOLDEN_RATIO, len(self.hashes)), out=prefix_sums[1:]
        )
        window_sums = prefix_sums[length:] - prefix_sums[:-length]
        return mix64(
            window_sums * _powers(pow(GOLDEN_RATIO, -1, 2**64), len(window_sums))
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span's first 8-byte chunk, then add a hash of each later chunk and its offset."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
    hashes = mix64(windows[starts] & masks[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    )

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    chunks = (
        windows[starts[span_indices] + offsets]
        & masks[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks ^ mix64(offsets)), lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes
