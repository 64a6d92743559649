"""Word spans and 64-bit word fingerprints of many texts at once, in numpy.

A fingerprint is a polynomial hash over random byte values, read off one
running sum for the whole batch, so the cost is a few nanoseconds a byte
however the words fall. Where equality must be certain the callers compare
the words themselves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_PIECE = 1 << 20
_powers = np.ones(1, dtype=np.uint64)

# Lower-cases A-Z and blanks every ASCII byte that is no letter or digit.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


class Words(NamedTuple):
    """Words of several texts in order; ``first[d]`` to ``first[d + 1]`` are those of text ``d``.

    Word ``i`` is ``joined[start[i]:end[i]]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    joined: bytes
    start: np.ndarray
    end: np.ndarray


def powers(n: int) -> np.ndarray:
    """``_BASE ** i`` modulo 2**64 for i below ``n``; kept between calls."""
    global _powers
    if len(_powers) < n:
        with np.errstate(over="ignore"):
            _powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(n, 1 << 20), _BASE))])
    return _powers[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of a byte array, one longer than it."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(_BYTE_VALUES[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of byte spans; equal bytes give equal values within arrays of up to 2**40 bytes."""
    n = len(prefix)
    with np.errstate(over="ignore"):
        shifted = (prefix[end] - prefix[start]) * powers(n)[n - 1 - start]
        return shifted * _inverse_power(n - 1)


def _inverse_power(n: int) -> np.uint64:
    """``_BASE ** -n`` modulo 2**64 (the base is odd), which takes out the array's length."""
    return np.uint64(pow(int(_BASE), -int(n), 1 << 64))


def word_hashes(items: list[bytes], table: bytes = WORD_BYTES) -> Words:
    """Fingerprints of all words of ``items``; ``table`` says what each byte becomes, blanks lie between words."""
    joined = b" ".join(items).translate(table)
    data = np.frombuffer(joined, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = data != 32
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text_starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in items])])
    hashes = np.zeros(len(start), np.uint64)
    low = 0
    while low < len(start):
        # The running sums take eight times the text's room, so long inputs are hashed piece by piece.
        high = max(low + 1, int(np.searchsorted(end, start[low] + _PIECE)))
        first, piece = start[low], data[start[low] : end[high - 1]]
        hashes[low:high] = mix(span_hashes(prefix_hashes(piece), start[low:high] - first, end[low:high] - first))
        low = high
    return Words(hashes, np.searchsorted(start, text_starts), joined, start, end)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` consecutive words, across text borders too."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for j in range(size):
            out = out * np.uint64(0xD6E8FEB86659FD93) + words[j : j + n]
    return mix(out)
