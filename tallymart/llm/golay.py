"""Fuzzy matching keys based on the perfect binary Golay code (4,096 codewords of 23 bits).

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Two words at distance 2 or
less have an intermediate word whose codeword is within distance 4 of both. They therefore share at
least one codeword within distance 4, and every word has either one or six such codewords.
"""

from itertools import combinations

import numpy as np

from tallymart.llm.arrays import concat_ranges

WORD_BITS, CHECK_BITS = 23, 11
INDEX_BITS = WORD_BITS - CHECK_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. A word is a codeword if and only if this divides it.
GENERATOR_POLYNOMIAL = 0b110001110101


class GolayCode:
    """Syndrome decoder for the Golay code. A codeword's index is its upper 12 bits."""

    def __init__(self):
        bit_masks = [1 << position for position in range(WORD_BITS)]
        errors = np.array(
            [
                sum(masks)
                for weight in range(5)
                for masks in combinations(bit_masks, weight)
            ]
        )
        syndromes = _compute_syndromes(errors)
        self._errors = errors[np.argsort(syndromes, kind="stable")]
        self._counts = np.bincount(syndromes)
        self._starts = np.cumsum(self._counts) - self._counts

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices and codeword indices of all pairs within Hamming distance 4."""
        syndromes = _compute_syndromes(words)
        counts = self._counts[syndromes]
        word_indices = np.repeat(np.arange(len(words)), counts)
        errors = self._errors[concat_ranges(self._starts[syndromes], counts)]
        return word_indices, (words[word_indices] ^ errors) >> CHECK_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words
