"""Word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from fleamart.llm.hashed_words import WordHasher

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Distinct runs of ``size`` words of a text, lower-cased and without punctuation.

    A text of fewer words is one shingle; a null text or one without words has none.
    """

    def __init__(self, size: int = 5):
        self.size, self.hasher = size, WordHasher()

    def __call__(self, text: str | None) -> np.ndarray:
        words, _ = self.hasher([text])
        if not len(words):
            return words
        size = min(self.size, len(words))
        mixed = words[: len(words) - size + 1].copy()
        for i in range(1, size):
            mixed = (mixed ^ (mixed >> np.uint64(31))) * _FACTOR + words[i : len(words) - size + 1 + i]
        return np.unique(mixed ^ (mixed >> np.uint64(29)))
