"""Letters, character n-grams and word hashes of whole texts, computed as arrays."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _lower_letters() -> np.ndarray:
    """For each code point, that of its lower-case letter; 0 for all that aren't letters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def letter_codes(text: str) -> np.ndarray:
    """Code points of the text's letters in lower case, each word between single zeros; empty if it has no letter."""
    codes = np.zeros(len(text) + 2, np.uint32)
    codes[1:-1] = _lower_letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = codes > 0
    keep[1:] |= keep[:-1].copy()
    keep[0] = True
    codes = codes[keep]
    return codes if len(codes) > 1 else codes[:0]


def gram_counts(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, count) of the text's 1-, 2- and 3-grams of characters, hashed into a power of two of buckets."""
    n = len(codes)
    hashed = np.empty(3 * n - 3, np.uint32)
    hashed[:n] = codes
    pairs, triples = hashed[n:2 * n - 1], hashed[2 * n - 1:]
    np.multiply(codes[:-1], np.uint32(0x01000193), out=pairs)
    pairs += codes[1:]
    np.multiply(pairs[:-1], np.uint32(0x01000193), out=triples)
    triples += codes[2:]
    hashed *= np.uint32(0x9E3779B1)
    hashed >>= np.uint32(33 - buckets.bit_length())
    counts = np.bincount(hashed, minlength=buckets)
    seen = np.flatnonzero(counts)
    return seen, counts[seen]


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    codes = codes[1:].astype(np.uint64)
    starts = np.flatnonzero((codes > 0) & (np.concatenate([[0], codes[:-1]]) == 0))
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    mixed = codes * (_SPREAD + (place.astype(np.uint64) << np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    mixed ^= mixed >> np.uint64(29)
    total = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), starts)
    return total ^ (total >> np.uint64(32))
