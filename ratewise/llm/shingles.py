"""Hashed word shingles of whole texts and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word, kept for words seen lately."""

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: WordHashes, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a text.

    ASCII capitals are lower-cased and words end at ASCII white space.  A text
    of fewer words is one shingle of all its words; without words the set is
    empty.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    width = min(width, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:len(found) - width + 1 + k]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class MinHasher:
    """Signatures of ``size`` coordinates; each is the smallest hash under its own permutation."""

    def __init__(self, size: int = 256, seed: int = 7):
        random = np.random.default_rng(seed)
        self.factor = random.integers(0, 1 << 31, (size, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = random.integers(0, 1 << 32, (size, 1), np.uint32)

    def signature(self, shingles: np.ndarray, block: int = 2048) -> np.ndarray:
        least = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), block):
            values = short[start:start + block] * self.factor
            values += self.shift
            np.minimum(least, values.min(axis=1), out=least)
        return least


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    return len(np.intersect1d(left, right, assume_unique=True))


def pair_overlaps(lefts: Iterable[str], rights: Iterable[str], words: WordHashes, width: int = 5) -> list[tuple]:
    """Intersection and union size of the shingle sets of each pair of texts."""
    found, last, known = [], None, None
    for left, right in zip(lefts, rights):
        if known is None or left != last:
            last, known = left, shingle_set(left, words, width)
        other = shingle_set(right, words, width)
        common = overlap(known, other)
        found.append((common, len(known) + len(other) - common))
    return found
