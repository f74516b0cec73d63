"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. Decoding a word and its 23 neighbours gives one or six codewords. Two words within
Hamming distance 2 share a neighbour, and therefore at least one of those codewords.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
_CHECK_BITS = WORD_BITS - INDEX_BITS

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def error_patterns(n_bits: int, max_weight: int) -> list[int]:
    """Return all masks of width ``n_bits`` with at most ``max_weight`` bits set."""
    bit_sets = (
        bits
        for weight in range(max_weight + 1)
        for bits in combinations(range(n_bits), weight)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_sets]


_CORRECTABLE_ERRORS = np.array(error_patterns(WORD_BITS, 3))
_ERROR_BY_SYNDROME = _CORRECTABLE_ERRORS[np.argsort(_syndromes(_CORRECTABLE_ERRORS))]
_BIT_FLIP_MASKS = np.array(error_patterns(WORD_BITS, 1))


def nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 12-bit indices of the codewords near each word, and their input rows."""
    # Syndromes are linear, so the neighbours' syndromes need only an XOR, not another division.
    errors = _ERROR_BY_SYNDROME[
        _syndromes(words)[:, None] ^ _syndromes(_BIT_FLIP_MASKS)
    ]
    indices = np.sort(
        (words[:, None] ^ _BIT_FLIP_MASKS ^ errors) >> _CHECK_BITS, axis=1
    )
    is_new = np.diff(indices, axis=1, prepend=-1) != 0
    return indices[is_new], np.nonzero(is_new)[0]
