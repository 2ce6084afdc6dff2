"""Removal of repeated passages: every byte of a string that occurs more than once.

Suffixes are not all sorted. As in induced sorting, a sample is, and it settles the rest:

1. Of the short grams in each window of ``length`` bytes, the one with the smallest hash is
   its anchor. Equal windows have equal anchors at the same offset, so only windows of an
   anchor that recurs can recur. Neighbouring windows share an anchor, and the bytes that
   they cover together are its context.
2. A context that recurs as a whole settles all its windows at once. That leaves contexts
   that share an anchor but differ: the edges of repeats.
3. Those are sorted by what follows the anchor, and by what precedes it, read backwards.
   Common-prefix values of neighbours give classes of equal prefixes, and the window that
   starts d bytes before the anchor recurs if some other context is in the same class for
   d bytes to the left and the remaining bytes to the right.

Spark's shuffle sorts and spills the anchors; no task holds more than a block of contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleamart.llm.tables import runs, send_fewer_texts, small_side, text_key, written

GRAM = 24
SLICE = 1 << 20
BLOCK = 20_000
CONTEXTS_AT_ONCE = 30_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(32))) * _FACTOR + right
    return mixed ^ (mixed >> np.uint64(29))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on."""
    one = data.astype(np.uint64) + np.uint64(1)
    two = _mix(one[:-1], one[1:])
    four = _mix(two[:-2], two[2:])
    eight = _mix(four[:-4], four[4:])
    sixteen = _mix(eight[:-8], eight[8:])
    return _mix(sixteen[: len(data) - GRAM + 1], eight[16 : 16 + len(data) - GRAM + 1])


def anchors(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(gram hash, anchor, first window, last window) for all windows of ``length`` bytes.

    The leftmost of equal hashes counts. Long texts are read in slices, which may part the
    windows of an anchor in two.
    """
    for offset in range(0, max(0, len(data) - length + 1), SLICE):
        part = np.frombuffer(data, np.uint8, min(SLICE + length - 1, len(data) - offset), offset)
        hashes = gram_hashes(part)
        least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, length - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & _LOW).astype(np.int64)
        edges = np.flatnonzero(anchor[1:] != anchor[:-1])
        first, last = np.append(0, edges + 1), np.append(edges, len(anchor) - 1)
        found = anchor[first]
        signed = hashes[found].astype(np.int64)
        yield from zip(signed.tolist(), (found + offset).tolist(), (first + offset).tolist(), (last + offset).tolist(), strict=True)


def recurring(left: np.ndarray, right: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
    """Whether the window that starts d bytes before the anchor recurs, per context (row) and d (column).

    ``left`` has the bytes before each anchor, read backwards, and ``right`` those from it
    on, both filled up to fixed widths. Windows exist from d = ``nearest`` to ``farthest``.
    """
    count, length = right.shape
    found = np.zeros((count, left.shape[1] + 1), bool)

    def ordered(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(np.ascontiguousarray(part).view(f"V{part.shape[1]}").ravel())
        differ = part[order[1:]] != part[order[:-1]]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), part.shape[1])
        return order, common

    (by_right, common_right), (by_left, common_left) = ordered(right), ordered(left)
    right_class, left_class = np.zeros(count, np.int64), np.zeros(count, np.int64)
    for d in range(int(nearest.min()), int(farthest.max()) + 1):
        rows = np.flatnonzero((nearest <= d) & (d <= farthest))
        if len(rows) < 2:
            continue
        right_class[by_right[1:]] = np.cumsum(common_right < length - d)
        left_class[by_left[1:]] = np.cumsum(common_left < d)
        both = right_class[rows] * count + left_class[rows]
        order = np.argsort(both, kind="stable")
        same = both[order[1:]] == both[order[:-1]]
        found[rows[order[1:][same]], d] = True
        found[rows[order[:-1][same]], d] = True
    return found


def _occurrences(texts: DataFrame, length: int) -> DataFrame:
    """Anchors of all texts: key, gram, hash of the context and ``windows``.

    The last holds three numbers, as these rows are the bulk of what is shuffled: the first
    window, and how far the anchor and the last window are from it.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "gram", "context", "windows"]
        for batch in batches:
            for start in range(0, len(batch), 1000):
                keys, rows = [], []
                for key, text in zip(batch.column(0)[start : start + 1000].to_pylist(), batch.column(1)[start : start + 1000], strict=True):
                    data = text.as_py()
                    for gram, anchor, first, last in anchors(data, length):
                        keys.append(key)
                        context = xxhash.xxh3_64_intdigest(data[first : last + length], gram & 0xFFFFFFFF)
                        rows.append((gram, context - 2**63, first << 32 | (anchor - first) << 16 | (last - first)))
                columns = np.array(rows, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *map(pa.array, columns)], names)

    return texts.mapInArrow(find, "key BINARY, gram LONG, context LONG, windows LONG")


def _first() -> Column:
    return F.shiftright("windows", 32)


def _last() -> Column:
    return _first() + F.col("windows").bitwiseAND(0xFFFF)


def _edges(texts: DataFrame, contexts: DataFrame, length: int, block_rows: int) -> DataFrame:
    """(key, start, end) of the repeats in contexts that share an anchor with a different context."""
    places = contexts.groupBy("one.key").agg(F.collect_list(F.struct("gram", "whole", "one.windows")).alias("places"))
    with_text = texts.join(small_side(places, 200_000, "places"), "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(*(batch.column(i) for i in range(3)), strict=True):
                data, rows = text.as_py(), found.as_py()
                first = [p["windows"] >> 32 for p in rows]
                anchor = [f + (p["windows"] >> 16 & 0xFFFF) for f, p in zip(first, rows, strict=True)]
                last = [f + (p["windows"] & 0xFFFF) for f, p in zip(first, rows, strict=True)]
                arrays = [pa.array([p[n] for p in rows]) for n in ("gram", "whole")] + [pa.array(x, pa.int64()) for x in (anchor, first, last)]
                parts = pa.array([data[f : e + length] for f, e in zip(first, last, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(rows), pa.binary()), *arrays, parts], ["key", "gram", "whole", "anchor", "first", "last", "bytes"])

    fields = "key BINARY, gram LONG, whole BOOLEAN, anchor LONG, first LONG, last LONG, bytes BINARY"
    cut_out = with_text.select("key", "text", "places").mapInArrow(cut, fields)
    # Contexts of a very common anchor are dealt in blocks, and every two blocks meet.
    large = small_side(contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows), 100_000)
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / block_rows)
    dealt = cut_out.join(large, "gram", "left").withColumn("own", F.pmod(F.xxhash64("key", "first"), blocks))
    dealt = dealt.withColumn("other", F.explode(F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda o: (blocks == 1) | (o != F.col("own")))))
    dealt = dealt.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("n", "own", "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "whole", "anchor", "first", "last", "bytes"]
        held = [[] for _ in names]
        for i, j, *group in runs(batches, ["gram", "i", "j"], ["i", "j", *names]):
            if i[0] != j[0]:  # a context is in several pairs of blocks, and must not meet itself
                yield repeats_in(group)
                continue
            for column, more in zip(held, group, strict=True):
                column += more
            if len(held[0]) >= CONTEXTS_AT_ONCE:
                yield repeats_in(held)
                held = [[] for _ in names]
        if held[0]:
            yield repeats_in(held)

    def repeats_in(columns: list[list]) -> pa.RecordBatch:
        keys, whole, anchor, first, last, parts = columns
        anchor, first, last = np.array(anchor), np.array(first), np.array(last)
        before = length - GRAM
        left = b"".join(p[: a - f][::-1].ljust(before, b"\0") for p, a, f in zip(parts, anchor, first, strict=True))
        right = b"".join(p[a - f :][:length].ljust(length, b"\0") for p, a, f in zip(parts, anchor, first, strict=True))
        found = recurring(
            np.frombuffer(left, np.uint8).reshape(-1, before), np.frombuffer(right, np.uint8).reshape(-1, length), anchor - last, anchor - first
        )
        found[np.array(whole)] = False  # all windows of these are settled already
        # Runs of windows: where d is found but d + 1, or d - 1, is not.
        framed = np.pad(found, ((0, 0), (1, 1)))
        rows, far = np.nonzero(framed[:, 1:-1] & ~framed[:, 2:])
        _, near = np.nonzero(framed[:, 1:-1] & ~framed[:, :-2])
        starts, ends = anchor[rows] - far, anchor[rows] - near + length
        return pa.RecordBatch.from_arrays([pa.array([keys[r] for r in rows], pa.binary()), pa.array(starts), pa.array(ends)], ["key", "start", "end"])

    sorted_contexts = dealt.repartition("gram", "i", "j").sortWithinPartitions("gram", "i", "j")
    return sorted_contexts.mapInArrow(compare, "key BINARY, start LONG, end LONG")


def repeated_spans(docs: DataFrame, text: str, length: int, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Keys of texts that several rows have, and (key, start, end) of the repeats in all other texts."""
    keyed = docs.where(F.col(text).isNotNull() & (F.octet_length(text) >= length)).select(text_key(text).alias("key"), F.col(text).cast("binary").alias("text"))
    copied = small_side(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), 500_000)
    single = keyed.join(copied, "key", "left_anti")
    texts = single.unionByName(keyed.join(copied, "key", "left_semi").dropDuplicates(["key"]))

    found = _occurrences(texts, length)
    place = F.xxhash64("key", "windows")
    placed = found.select("gram", "context", place.alias("place"))
    grams = placed.groupBy("gram").agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("place", "context")))
    grams = grams.where("min_place != max_place").select("gram", (F.col("min_context") != F.col("max_context")).alias("mixed"))
    shared = written(found.join(written(grams, "grams"), "gram"), "shared-anchors")

    contexts = shared.where("mixed").groupBy("gram", "context").agg((F.min(place) != F.max(place)).alias("whole"), F.min(F.struct("key", "windows")).alias("one"))
    contexts = written(contexts, "contexts")
    known = shared.where("mixed").join(small_side(contexts.where("whole").select("gram", "context"), 200_000), ["gram", "context"], "left_semi")
    settled = shared.where("NOT mixed").unionByName(known).select("key", _first().alias("start"), (_last() + length).alias("end"))
    return copied, settled.unionByName(_edges(texts, contexts, length, block_rows))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200, output: str = "kept", block_rows: int = BLOCK) -> DataFrame:
    """``docs`` with a struct column ``output``: what is left of each text's UTF-8 bytes.

    Its fields are ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``bytes``. A byte goes if it is in a string of ``length`` bytes that also starts anywhere
    else, in the same text or another one. Rows with equal texts repeat each other, so
    nothing is left of them unless they are shorter than ``length``. A null text counts as
    empty; a column named ``output`` is replaced. ``length`` must be more than 24.
    """
    send_fewer_texts(docs.sparkSession)
    copied, spans = repeated_spans(docs, text, length, block_rows)
    lists = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    everything = copied.select("key", F.lit(True).alias("_all")).join(lists, "key", "full")
    everything = small_side(everything.withColumnRenamed("key", "_key"), 500_000, "_spans")

    @F.pandas_udf("n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, bytes BINARY")
    def cut(texts: pd.Series, copies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for value, whole, found in zip(texts, copies, spans, strict=True):
            data = bytes(value or b"")
            if whole is True:
                found = [{"start": 0, "end": len(data)}]
            at, kept, removed, count = 0, [], 0, 0
            for span in sorted(found if found is not None else (), key=lambda s: s["start"]):
                if span["start"] > at or not count:
                    count += 1
                    kept.append(data[at : span["start"]])
                    at = span["start"]
                if span["end"] > at:
                    removed += span["end"] - at
                    at = span["end"]
            rows.append((len(data), removed, count, b"".join(kept) + data[at:]))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "bytes"])

    joined = docs.withColumn("_text_key", text_key(text)).join(everything, F.col("_text_key") == F.col("_key"), "left")
    return joined.withColumn(output, cut(F.col(text).cast("binary"), "_all", "_spans")).drop("_text_key", "_key", "_all", "_spans")
