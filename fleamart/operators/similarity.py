"""Near-duplicate texts: exact Jaccard similarity of character 3-gram sets above a threshold.

Candidates come from prefix filtering (Chaudhuri et al. 2006; Vernica et al.
2010): grams are ordered from rare to common, and two sets with Jaccard similarity
of at least t must share one of the first ``n - ceil(t * n) + 1`` grams of each set of
size n. Of the smaller set, the first ``n - ceil(2 * t / (1 + t) * n) + 1`` are enough
(Xiao et al. 2008).

Texts that share such a gram are compared where they meet, by a sketch of 128 bits: each
gram of a set flips one bit. Two sketches differ in no more bits than the sets do in grams,
and qualifying sets of sizes m and n differ in ``(1 - t) / (1 + t) * (m + n)`` grams at most.
So no qualifying pair is missed, and only the few pairs whose sketches are that close
leave the task. These are verified by their exact similarity.

The smaller texts of a very common gram are split into blocks, each compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleamart.session import checkpoint_root, staged


# Guards size bounds against floating-point error, so a bound is never tighter than exact.
_EPS = 1e-9
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 1 << 16
_BYTES_AT_ONCE = 2_000_000
_COMPARED_AT_ONCE = 1 << 18


def gram_set(text: Column, n: int = 3) -> Column:
    """The distinct character n-grams (of code points) of a text.

    A zero-width lookahead captures the n characters starting at every position, so
    all overlapping n-grams come from one regular-expression scan on the JVM. The
    scan steps through UTF-16 units, so texts holding characters beyond the Basic
    Multilingual Plane (such as emoji) take the slower code-point substring path.
    """
    by_scan = F.regexp_extract_all(text, F.lit("(?s)(?=(.{" + str(n) + "}))"), F.lit(1))
    by_code_point = F.transform(
        F.sequence(F.lit(1), F.char_length(text) - (n - 1)), lambda i: F.substring(text, i, n)
    )
    every_gram = (
        F.when(F.char_length(text) < n, F.array().cast("array<string>"))
        .when(text.rlike("[\\x{10000}-\\x{10FFFF}]"), by_code_point)
        .otherwise(by_scan)
    )
    return F.array_distinct(every_gram)


def gram_sets(texts: DataFrame, col: str = "text", n: int = 3) -> DataFrame:
    """(tid, grams, size): the distinct character n-grams of each text, sorted."""
    return texts.select("tid", F.array_sort(gram_set(F.col(col), n)).alias("grams")).withColumn("size", F.size("grams"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(tid of each text, text number of each gram, 3-gram as one number), for groups of texts; grams can repeat."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        borders = np.flatnonzero(np.diff(ends // _BYTES_AT_ONCE)) + 1
        for start, stop in pairwise([0, *borders.tolist(), len(batch)]):
            part = batch.slice(start, stop - start)
            texts = part.column("text").to_pylist()
            points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
            owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            inside = owner[:-2] == owner[2:]
            grams = points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]
            yield part.column("tid").to_numpy(), owner[:-2][inside], grams[inside]


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * _FACTOR >> np.uint64(48)).astype(np.int64)


def _slot_counts(texts: DataFrame, grams: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How many of the chosen grams of all texts fall into each slot: no fewer than there are of any one gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_SLOTS, np.int64)
        for _, owner, gram in _groups(batches):
            seen += np.bincount(_slots(grams(owner, gram)), minlength=_SLOTS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(seen[used])], ["slot", "n"])

    counts = np.zeros(_SLOTS, np.int64)
    for slot, n in texts.mapInArrow(count, "slot INT, n BIGINT").groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] = n
    return counts


class Prefixes:
    """The first grams of each set, those of the least ``seen`` slots first."""

    def __init__(self, seen: np.ndarray, threshold: float):
        self.seen, self.threshold = seen, threshold

    def __call__(self, owner: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, ...]:
        """(text, gram, set size, whether it is enough for the smaller set) of each prefix gram, and the texts' sketches."""
        order = np.lexsort((gram, self.seen[_slots(gram)], owner))
        owner, gram = owner[order], gram[order]
        new = np.append(True, (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1]))[: len(gram)]
        owner, gram = owner[new], gram[new]
        sizes = np.bincount(owner)
        starts = np.cumsum(sizes) - sizes
        size, rank = sizes[owner], np.arange(len(owner)) - starts[owner]
        bit = gram * _FACTOR >> np.uint64(57)
        flipped = np.uint64(1) << (bit & np.uint64(63))
        sketches = np.zeros((2, len(sizes)), np.uint64)
        held = np.flatnonzero(sizes)
        if len(held):
            for half in range(2):
                sketches[half, held] = np.bitwise_xor.reduceat(np.where(bit >> np.uint64(6) == half, flipped, np.uint64(0)), starts[held])
        t = self.threshold
        kept = np.flatnonzero(rank <= size - np.ceil(t * size - _EPS))
        size, rank = size[kept], rank[kept]
        return owner[kept], gram[kept], size, rank <= size - np.ceil(2 * t / (1 + t) * size - _EPS), sketches


def _near(size: np.ndarray, tid: np.ndarray, smaller: np.ndarray, sketches: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    """Pairs of tids with close sketches, of texts sorted by size; the first one of a pair is a ``smaller`` one."""
    first, differ = np.flatnonzero(smaller), (1 - threshold) / (1 + threshold)
    done = 0
    while done < len(first):
        start = first[done]
        largest = np.searchsorted(size, size[start] / threshold + _EPS, side="right")
        rows = first[done : done + max(1, _COMPARED_AT_ONCE // max(1, int(largest - start)))]
        # Rows of one size class only, so that they have much the same partners.
        rows = rows[size[rows] <= size[start] * 1.1]
        done += len(rows)
        most = size[rows[-1]] / threshold + _EPS
        stop = np.searchsorted(size, most, side="right")
        bits = np.bitwise_count(sketches[0, rows, None] ^ sketches[0, start + 1 : stop])
        a, b = np.nonzero(bits <= min(64, int(differ * (size[rows[-1]] + most) + _EPS)))
        a, b = rows[a], b + start + 1
        apart = np.bitwise_count(sketches[:, a] ^ sketches[:, b]).sum(axis=0, dtype=np.int64)
        close = (b > a) & (apart <= differ * (size[a] + size[b]) + _EPS) & (size[b] * threshold <= size[a] + _EPS) & (tid[a] != tid[b])
        if close.any():
            yield np.sort(np.stack([tid[a[close]], tid[b[close]]]), axis=0)


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, cut only between two keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        if cut := int(np.searchsorted(keys, keys[-1])) if len(keys) else 0:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def candidate_pairs(texts: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Distinct pairs (tid_a < tid_b) that include all texts whose 3-gram similarity is at least ``threshold``.

    ``texts`` has a unique ``tid`` and a ``text`` that is never null.
    """
    prefixes = Prefixes(_slot_counts(texts, lambda owner, gram: gram), threshold)
    blocks = np.maximum(1, -(-_slot_counts(texts, lambda owner, gram: prefixes(owner, gram)[1]) // block_rows))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tid, owner, gram in _groups(batches):
            owner, gram, size, enough, sketches = prefixes(owner, gram)
            copies = blocks[_slots(gram)]
            row = np.repeat(np.arange(len(gram)), copies)
            block = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            text = owner[row]
            # Every block has all texts of the gram, but each is compared as the smaller one in one block only.
            smaller = enough[row] & (block == tid[text] % copies[row])
            # Two keys that become one by chance only add comparisons.
            key = (gram[row] ^ block.astype(np.uint64) * _FACTOR) * _FACTOR
            columns = [key.view(np.int64), size[row].astype(np.int32), tid[text], smaller, *sketches[:, text].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "size", "tid", "smaller", "low", "high"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            key, size, tid, smaller, low, high = (c.to_numpy() for c in table.columns)
            sketches = np.stack([low, high]).view(np.uint64)
            borders = np.append(np.flatnonzero(np.diff(key, prepend=key[:1] - 1)), len(key))
            shared = np.flatnonzero(np.diff(borders) > 1)
            for start, stop in zip(borders[shared].tolist(), borders[shared + 1].tolist(), strict=True):
                for pairs in _near(size[start:stop], tid[start:stop], smaller[start:stop], sketches[:, start:stop], threshold):
                    yield pa.RecordBatch.from_arrays([pa.array(p) for p in pairs], ["tid_a", "tid_b"])

    dealt = texts.mapInArrow(deal, "key BIGINT, size INT, tid BIGINT, smaller BOOLEAN, low BIGINT, high BIGINT")
    met = dealt.repartition("key").sortWithinPartitions("key", "size", "tid")
    return met.mapInArrow(compare, "tid_a BIGINT, tid_b BIGINT").distinct()


def near_duplicate_texts(
    texts: DataFrame, threshold: float = 0.8, min_chars: int = 20, block_rows: int = 20_000
) -> DataFrame:
    """Distinct texts (column ``text``) of at least ``min_chars`` characters paired with
    their near copies: (text_a < text_b by code point, similarity)."""
    checkpoint_root(texts.sparkSession)
    distinct = (
        texts.select("text")
        .where(F.col("text").isNotNull() & (F.char_length("text") >= min_chars))
        .distinct()
        .withColumn("tid", F.monotonically_increasing_id())
    )
    # Staged, so that numbers stay.
    distinct = staged(distinct, "distinct-texts")
    pairs = candidate_pairs(distinct.select("tid", F.make_valid_utf8("text").alias("text")), threshold, block_rows)
    ta = distinct.select(F.col("tid").alias("tid_a"), F.col("text").alias("ta"))
    tb = distinct.select(F.col("tid").alias("tid_b"), F.col("text").alias("tb"))
    grams = {g: gram_set(F.make_valid_utf8(t)) for g, t in (("ga", "ta"), ("gb", "tb"))}
    named = pairs.join(ta, "tid_a").join(tb, "tid_b").select(F.least("ta", "tb").alias("text_a"), F.greatest("ta", "tb").alias("text_b"), *(g.alias(n) for n, g in grams.items()))
    shared = named.select("text_a", "text_b", F.size("ga").alias("a"), F.size("gb").alias("b"), F.size(F.array_intersect("ga", "gb")).alias("both"))
    similarity = (F.col("both") / (F.col("a") + F.col("b") - F.col("both"))).cast("double")
    return shared.select("text_a", "text_b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
