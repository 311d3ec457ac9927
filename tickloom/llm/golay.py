"""Fuzzy hashing with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. If two words
differ by one bit, the nearest codeword to either is therefore within distance 4 of the other. No word has more than
six codewords within that distance.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
MAX_NEARBY_CODEWORDS = 6

_CHECK_BITS = WORD_BITS - INDEX_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, whose multiples are the codewords.
_GENERATOR_POLYNOMIAL = 0b110001110101


def bit_patterns(num_bits: int, max_weight: int) -> list[int]:
    """Return all `num_bits`-bit integers with at most `max_weight` bits set, in order of increasing Hamming weight."""
    position_sets = (
        positions
        for weight in range(max_weight + 1)
        for positions in combinations(range(num_bits), weight)
    )
    return [sum(1 << position for position in positions) for positions in position_sets]


class GolayDecoder:
    """Syndrome decoder: a lookup table maps a word's syndrome to the error pattern for each nearby codeword."""

    def __init__(self):
        errors = np.array(bit_patterns(WORD_BITS, 4))
        by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
        for error, syndrome in zip(
            errors.tolist(), _compute_syndromes(errors).tolist()
        ):
            by_syndrome[syndrome].append(error)
        self._errors = np.array(
            [
                patterns + [-1] * (MAX_NEARBY_CODEWORDS - len(patterns))
                for patterns in by_syndrome
            ]
        )

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return one row per word with the indices of codewords within distance 4, nearest first and padded with -1."""
        errors = self._errors[_compute_syndromes(words)]
        return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
