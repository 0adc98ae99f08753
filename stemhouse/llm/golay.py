"""Fuzzy-match keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12, 7) code is perfect: every 23-bit word is within three bits of exactly one of 4,096
codewords. Decoding a word and its one-bit neighbours gives one or six codeword indices. Two words
within Hamming distance 2 share a neighbour, and therefore an index (Berkovich and El-Qawasmeh,
"Reversing the error-correction scheme for a fault-tolerant indexing", 2000).
"""

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np

from stemhouse.llm.batches import splitmix64
from stemhouse.session import register_module_by_value

register_module_by_value(__name__)

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS = 23, 11
# The bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return every `width`-bit mask with at most `max_flips` bits set, starting with zero."""
    bit_sets = (
        positions
        for size in range(max_flips + 1)
        for positions in combinations(range(width), size)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_sets], np.uint64
    )


def _polynomial_remainders(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


_CHECKS_BY_INDEX = _polynomial_remainders(
    np.arange(4096, dtype=np.uint64) << CHECK_BITS
)
_ERRORS_BY_SYNDROME = bit_flip_masks(WORD_BITS, 3)[
    np.argsort(_polynomial_remainders(bit_flip_masks(WORD_BITS, 3)))
]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    syndromes = _CHECKS_BY_INDEX[words >> CHECK_BITS] ^ (words % 2**CHECK_BITS)
    return (words ^ _ERRORS_BY_SYNDROME[syndromes]) >> CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (keys, fingerprints) so that fingerprints within `max_distance` bits share a key.

    Each distribution of bit errors across the three segments gets its own keys, which combine the
    raw bits of the error-free segments with codeword indices of the others. A distance of two
    gives about 46 keys of at least 45 bits each.
    """
    distributions = product(range(max_distance + 1), repeat=len(SEGMENTS))
    for distribution_idx, errors in enumerate(
        counts for counts in distributions if sum(counts) == max_distance
    ):
        rows = np.arange(len(fingerprints))
        keys = np.full(len(fingerprints), distribution_idx, np.uint64)
        for (shift, width), n_errors in zip(SEGMENTS, errors):
            subkeys, emit_mask = _segment_keys(
                (fingerprints >> shift) % 2**width, width, n_errors
            )
            key_idx, subkey_idx = np.nonzero(emit_mask[rows])
            rows = rows[key_idx]
            keys = splitmix64(keys[key_idx]) ^ subkeys[rows, subkey_idx]
        yield keys, fingerprints[rows]


def _segment_keys(
    words: np.ndarray, width: int, n_errors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of candidate keys for each word and a mask of the keys to emit."""
    if n_errors not in (1, 2):
        single_key = np.zeros_like(words) if n_errors else words
        return single_key[:, None], np.ones((len(words), 1), bool)
    candidates = np.sort(decode(words[:, None] ^ bit_flip_masks(width, 1)))
    emit_mask = np.c_[
        np.ones(len(words), bool), candidates[:, 1:] != candidates[:, :-1]
    ]
    if n_errors == 1:
        # Words one bit apart have each other's index as a candidate, so the lower index suffices.
        emit_mask &= candidates <= decode(words)[:, None]
    return candidates, emit_mask
