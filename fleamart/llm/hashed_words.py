"""Words of many texts as 64-bit hashes, without a Python object per word.

A word is a run of digits, ASCII letters and non-ASCII characters, in lower case. Its hash
is a polynomial of its bytes, read off running sums over all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 300_000

_IS_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_VALUE = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_FACTOR = np.uint64(_BASE)


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count - 1, np.uint64(base))))


class WordHasher:
    """Keeps the powers of the polynomial between calls."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and how many each text has; a null text has none."""
        parts = [(t or "").lower().encode("utf-8") for t in texts]
        data = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
        if len(self.up) <= len(data):
            size = max(len(data) + 1, BYTES_AT_ONCE)
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        inside = _IS_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])  # the bytes before a word and its last ones, in turn
        before, last = edges[::2], edges[1::2]
        sums = _VALUE[data]
        sums *= self.up[: len(data)]
        np.cumsum(sums, out=sums)
        hashes = (sums[last] - sums[before]) * self.down[before]
        borders = np.searchsorted(before, np.cumsum([len(p) + 1 for p in parts]))
        return (hashes ^ (hashes >> np.uint64(31))) * _FACTOR, np.diff(borders, prepend=0)


def text_groups(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[str | None]]]:
    """(first row, texts) of a batch in groups of about ``BYTES_AT_ONCE`` characters."""
    first, held, size = 0, [], 0
    for i, value in enumerate(batch.column(column)):
        held.append(value.as_py())
        size += len(held[-1] or "")
        if size > BYTES_AT_ONCE:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held
