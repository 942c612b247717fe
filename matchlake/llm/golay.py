"""Generate join keys such that any two 64-bit fingerprints within Hamming distance 4 share a key.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its 4,096 codewords, and
within distance 4 of at most five more. So if two words differ in one bit, the nearest codeword of each is within
distance 4 of the other.

Each fingerprint is split into three segments. With four differing bits, either two segments differ in at most one bit
each, or one segment matches exactly. A key is therefore either the codeword indices of two segments or one raw segment.
Combining two indices makes random collisions about 600 times less likely than using one.
"""

from itertools import combinations, pairwise

import numpy as np

MAX_HAMMING_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101
_LENGTH = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_MOST_NEARBY = 6
_SEGMENT_BOUNDS = (0, 21, 42, 64)


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> shift + _CHECK_BITS & 1) * (_GENERATOR << shift)
    return words


def _error_patterns() -> np.ndarray:
    """Build the syndrome lookup table of error patterns of up to four bits, sorted by weight and padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_LENGTH), weight)
    ]
    table = np.full((1 << _CHECK_BITS, _MOST_NEARBY), -1, np.int32)
    counts = np.zeros(1 << _CHECK_BITS, int)
    for pattern, syndrome in zip(
        patterns, _syndromes(np.array(patterns)).tolist(), strict=True
    ):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


_ERROR_PATTERNS = _error_patterns()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within Hamming distance 4 of each word, nearest first and padded with -1."""
    errors = _ERROR_PATTERNS[_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> dict[str, np.ndarray]:
    """Return the join keys of each fingerprint as the columns ``key, fingerprint, home``.

    ``home`` marks keys built from a raw segment or from nearest codewords only. For any two fingerprints within
    ``MAX_HAMMING_DISTANCE``, each has a ``home`` key that is also among the other's keys.
    """
    segments = [
        fingerprints >> low & (1 << high - low) - 1
        for low, high in pairwise(_SEGMENT_BOUNDS)
    ]
    tables = [
        (segment, fingerprints, np.ones(len(segment), bool)) for segment in segments
    ]
    for left, right in combinations(map(nearby_codewords, segments), 2):
        row, i, j = np.nonzero((left >= 0)[:, :, None] & (right >= 0)[:, None, :])
        tables.append(
            (left[row, i] << _INDEX_BITS | right[row, j], fingerprints[row], i + j == 0)
        )
    tables = [
        (table_id << 2 * _INDEX_BITS | keys, *rest)
        for table_id, (keys, *rest) in enumerate(tables)
    ]
    return dict(
        zip(
            ("key", "fingerprint", "home"),
            map(np.concatenate, zip(*tables, strict=True)),
            strict=True,
        )
    )
