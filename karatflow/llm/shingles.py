"""Hashes of words and word runs, equal in every task and run."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes:
    """64-bit hashes of a text's words, with A-Z as lower case; hashes of up to ``limit`` words are remembered."""

    def __init__(self, limit: int = 500_000):
        self.limit, self.known = limit, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8").translate(LOWER).split()
        known = self.known
        try:
            return np.array(list(map(known.__getitem__, words)), dtype=np.uint64)
        except KeyError:
            if len(known) > self.limit:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = int.from_bytes(blake2b(w, digest_size=8).digest(), "little")
            return np.array(list(map(known.__getitem__, words)), dtype=np.uint64)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, by its start; fewer words are one run, no words none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * FACTOR + words[k : len(words) - width + 1 + k]
    return mixed(total)
