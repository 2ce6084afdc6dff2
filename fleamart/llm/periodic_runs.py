"""Periodic runs: stretches of words that repeat themselves again and again.

A run of period q makes the text from its start on equal to the text q words later, up to
the run's end. So all positions of a text are sorted by the words that follow them, and
neighbours in that order are united by falling length of their common prefix. When two sets of
positions become one, positions that are now next to each other, and no farther apart than
what they have in common, are the start and the second period of a run.

Each text is searched in the task that holds it. Most texts have no phrase twice, which a
pass over all texts of a batch tells first.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleamart.llm.tables import readable, send_fewer_texts

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CHARACTERS_AT_ONCE = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def common_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by the words from there on, and how many words each shares with the next one in that order.

    Ranks by the first 1, 2, 4, ... words are kept, and the common length is read off them.
    """
    size = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() < size - 1:
        width = 1 << (len(ranks) - 1)
        both = ranks[-1].astype(np.int64) * (size + 1)
        both[:-width] += ranks[-1][width:] + 1
        ranks.append(np.unique(both, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(ranks[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((left < size) & (right < size))
        same = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        left[same] += 1 << level
        right[same] += 1 << level
    return order, left - order[:-1]


def find_runs(words: np.ndarray, exponent: int, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a text, given as one number per word, by start and period."""
    order, common = common_prefixes(words)
    edges = np.flatnonzero(common >= _least_common(exponent, shortest))
    edges = edges[np.argsort(-common[edges], kind="stable")]
    text, found = words.tolist(), {}
    parent, members = list(range(len(text))), {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b, shared in zip(order[edges].tolist(), order[edges + 1].tolist(), common[edges].tolist(), strict=True):
        a, b = root(a), root(b)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        previous = None
        for position in small:
            place = bisect_left(large, position)
            before, after = large[place - 1] if place else None, large[place] if place < len(large) else None
            # Two positions of one set share more words, and have met before.
            for start, second in ((None if before == previous else before, position), (position, after)):
                if start is None or second is None:
                    continue
                period = second - start
                # A stretch that the word before it would extend is found from its real start.
                if period + shared >= max(shortest, exponent * period) and (not start or text[start - 1] != text[second - 1]):
                    # Multiples of a period span the same words, so the least one counts.
                    found[start, period + shared] = min(period, found.get((start, period + shared), period))
            large.insert(place, position)
            previous = position
        parent[b] = a
        members[a] = large
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _least_common(exponent: int, shortest: int) -> int:
    """Fewest words that the start of a run shares with its second period."""
    return min(max(shortest, exponent * period) - period for period in range(1, shortest + 1))


def with_repeated_phrase(words: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of several texts, one after the other in ``words``, may hold a phrase of ``size`` words twice."""
    owner = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    starts = max(0, len(words) - size + 1)
    mixed = np.zeros(starts, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(31)) ^ words[i : i + starts].astype(np.uint64)) * _FACTOR
    whole = owner[:starts] == owner[size - 1 : size - 1 + starts]
    phrases = np.sort((mixed & ~np.uint64(0xFFFF) | owner[:starts])[whole])
    return np.unique(phrases[1:][phrases[1:] == phrases[:-1]] & np.uint64(0xFFFF)).astype(int)


def _search(texts: list[str | None], exponent: int, shortest: int) -> list[tuple[int, list[tuple[int, int, int]], str]]:
    """Number of words, runs and collapsed text of each text; up to 65,536 texts."""
    split = [_WORD.findall(t or "") for t in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    numbers: dict[str, int] = {}
    every = np.fromiter(map(numbers.setdefault, (w for words in split for w in words), count()), np.int64, lengths.sum())
    ends = np.cumsum(lengths)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for i in with_repeated_phrase(every, lengths, _least_common(exponent, shortest)):
        runs[i] = find_runs(every[ends[i] - lengths[i] : ends[i]], exponent, shortest)
        kept = np.ones(lengths[i], bool)
        for start, length, period in runs[i]:
            kept[start + period : start + length] = False
        if runs[i]:
            split[i] = [split[i][w] for w in np.flatnonzero(kept)]
    return [(int(n), found, " ".join(words)) for n, found, words in zip(lengths, runs, split, strict=True)]


def collapse_runs(docs: DataFrame, text: str = "text", exponent: int = 4, shortest: int = 6, output: str = "periodic") -> DataFrame:
    """``docs`` with a struct column ``output``: ``n_words``, ``runs`` and the ``collapsed`` text.

    Words are divided by ASCII white space, and numbered from 0. A run is a stretch with
    period q, the smallest one, that the word before or after it would not extend; it counts
    if it has ``exponent`` (2 or more) times q words and ``shortest`` words at least. ``runs``
    holds (start, length, period), by start and then period. The collapsed text has the
    first period of each run only, and single spaces.

    A null text counts as empty, and a byte that is no UTF-8 as a replacement character.
    Texts of any length are searched whole; a column named ``output`` is replaced.
    """
    if exponent < 2 or shortest < 2:
        raise ValueError("a run needs two periods and two words at least")
    send_fewer_texts(docs.sparkSession)

    @F.pandas_udf("n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING")
    def searched(texts: pd.Series) -> pd.DataFrame:
        rows, held, size = [], [], 0
        for value in texts:
            held.append(value)
            size += len(value or "")
            if size > _CHARACTERS_AT_ONCE or len(held) == 1 << 16:
                rows += _search(held, exponent, shortest)
                held, size = [], 0
        rows += _search(held, exponent, shortest)
        fields = ("start", "length", "period")
        return pd.DataFrame([(n, [dict(zip(fields, r, strict=True)) for r in runs], kept) for n, runs, kept in rows], columns=["n_words", "runs", "collapsed"])

    return docs.withColumn(output, searched(readable(text)))
