"""Vectorised word and n-gram fingerprints over batches of texts.

Texts are joined into one UTF-8 buffer and every step is a numpy pass over it, so
a batch costs a few nanoseconds a byte and never a Python call a word. Words are
maximal runs of bytes other than ASCII white space. A fingerprint is a polynomial
over random 64-bit values, taken modulo 2**64 and mixed; two seeds give 128 bits
where a fingerprint alone decides equality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

SPACES = b" \t\n\v\f\r"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_ODD = {0: 0x9E3779B97F4A7C15, 1: 0xD1342543DE82EF95}


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(0x5EED + seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for the next call."""
    if base not in _POWERS or len(_POWERS[base]) <= n:
        size = 1 << max(16, int(n + 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][: n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Fingerprints of values[start:end], the same wherever the range lies."""
    base = _ODD[seed]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values))[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(base, -1, 2**64), len(values))[starts])


@dataclass
class Words:
    """The words of a batch: one fingerprint each, and where each text's words begin."""

    hashes: np.ndarray
    #: Text i has the words bounds[i] to bounds[i + 1].
    bounds: np.ndarray
    #: Byte range of each word in ``data``.
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    def beginnings(self, n: int) -> np.ndarray:
        """Fingerprint of the first n bytes of each word."""
        values = _byte_values(0)[np.frombuffer(self.data, np.uint8)]
        return _ranges(values, self.starts, np.minimum(self.starts + n, self.ends), 0)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(text number, fingerprint) of every run of n words; a shorter text is one run."""
        of = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        first = np.arange(len(of))
        end = np.minimum(first + n, self.bounds[1:][of])
        whole = (end - first == n) | (first == self.bounds[:-1][of])
        first, end = first[whole], end[whole]
        return of[whole], _ranges(self.hashes, first, end, 0) + (end - first).astype(np.uint64)

    def grams(self, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint of the n words from each word on, and whether those lie in one text."""
        total = len(self.hashes)
        first = np.arange(max(0, total - n + 1))
        values = self.hashes if seed == 0 else mix(self.hashes + np.uint64(0xA5A5A5A5))
        found = np.zeros(total, np.uint64)
        found[: len(first)] = _ranges(values, first, first + n, seed)
        text_end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return found, np.arange(total) + n <= text_end


def grouped_words(texts: Sequence[str | None], lower: bool = False) -> Words:
    """Fingerprint the words of the texts; null has none. ``lower`` folds A to Z."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join(parts) + b" "
    if lower:
        data = data.translate(LOWER)
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[1:] = ~_IS_SPACE[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)))
    return Words(_ranges(_byte_values(0)[raw], starts, ends, 0), np.searchsorted(starts, offsets), starts, ends, data)
