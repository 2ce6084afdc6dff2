"""Near-duplicate texts: a Jaccard join on word shingles with Bayesian pruning.

1. Every text gets MinHash values, and texts that agree on all values of a band meet.
2. Where they meet, values are compared a few at a time. After each step, the matches so
   far give a posterior for the true similarity, and a pair is dropped once the
   probability that it reaches the threshold is below a tolerance. What is left ties
   texts into families.
3. Within a family, the similarity of every pair is computed exactly from the shingles.

Texts with the same shingles are one text up to the last step, and no step lists pairs:
links are counted where they are found. Large buckets and families are dealt in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleamart.llm.shingles import Shingler
from fleamart.llm.tables import readable, runs, send_fewer_texts, small_side, text_key, written

HASHES = 64
BAND_ROWS = 3
BANDS = 18  # a pair of similarity 0.8 meets in one of them but for 3 in a million
STEP = 16
BLOCK = 2_000

_random = np.random.default_rng(20_240_601)
_MULTIPLY = _random.integers(1, 2**63, HASHES, np.uint64) | np.uint64(1)
_ADD = _random.integers(0, 2**63, HASHES, np.uint64)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The upper 16 bits of each of ``HASHES`` minima, taken over 32-bit values."""
    least = np.full(HASHES, np.uint64(2**64 - 1))
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096, None] * _MULTIPLY + _ADD
        np.minimum(least, part.min(axis=0), out=least)
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)


def fewest_matches(threshold: float, tolerance: float, compared: int) -> int:
    """Fewest matches among ``compared`` values that keep a pair.

    With every similarity equally likely beforehand, the posterior is a beta distribution,
    and P(similarity >= t | m of n match) is the binomial probability of at most m
    successes in n + 1 trials of chance t.
    """
    n, reached = compared + 1, 0.0
    for matches in range(compared + 1):
        reached += comb(n, matches) * threshold**matches * (1 - threshold) ** (n - matches)
        if reached >= tolerance:
            return matches
    return compared


def families_in_bucket(values: np.ndarray, needed: list[int]) -> np.ndarray:
    """For each row of MinHash values, the first row of its family within the bucket.

    A text that has joined a family is no longer compared with its other members, so a
    bucket of near copies takes little more than one comparison a text.
    """
    family = np.arange(len(values))
    left = np.arange(1, len(values))
    queue = [0] if len(values) else []
    root = 0
    while queue or len(left):
        if not queue:
            root, left = int(left[0]), left[1:]
            queue = [root]
        current = queue.pop()
        alive, matches = left, np.zeros(len(left), int)
        for step, fewest in enumerate(needed):
            columns = slice(step * STEP, (step + 1) * STEP)
            matches = matches + (values[alive, columns] == values[current, columns]).sum(axis=1)
            keep = matches >= fewest
            alive, matches = alive[keep], matches[keep]
        if len(alive):
            family[alive] = root
            left = np.setdiff1d(left, alive, assume_unique=True)
            queue.extend(alive.tolist())
    return family


def link_sets(sets: list[np.ndarray], others: list[np.ndarray] | None, threshold: float) -> np.ndarray:
    """Which sets reach the Jaccard threshold, as a boolean matrix, from exact overlaps."""
    every = sets if others is None else sets + others
    sizes = np.array([len(s) for s in every])
    owner = np.repeat(np.arange(len(every)), sizes)
    values, token, count = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
    shared = count[token] > 1  # a shingle of one text overlaps with nothing
    owner, token = owner[shared], token[shared]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], np.unique(token[order], return_inverse=True)[1]
    rows, columns = len(sets), len(every) if others is None else len(others)
    overlap = np.zeros((rows, columns), np.float32)
    width = 2048
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        low, high = np.searchsorted(token, [start, start + width])
        present = np.zeros((len(every), width), np.float32)
        present[owner[low:high], token[low:high] - start] = 1
        overlap += present[:rows] @ present[0 if others is None else rows :].T
    left, right = sizes[:rows, None], sizes[None, 0 if others is None else rows :]
    # overlap / union >= t, in whole numbers but for the threshold
    return (overlap >= threshold * (left + right - overlap) - 1e-6) & (overlap > 0)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for undirected ``edges`` (a, b): the smallest node of each connected part.

    Nodes hook to the smallest neighbour, then roots are followed, until nothing changes;
    the number of rounds grows with the logarithm of a part's width.
    """
    links = written(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Every edge (a, b) moves to the smallest neighbour of its lower end.
        moved = both.join(smallest, "a").select(F.col("b").alias("x"), "low").unionByName(smallest.select(F.col("a").alias("x"), "low"))
        following = written(
            moved.where("x != low").select(F.least("x", "low").alias("a"), F.greatest("x", "low").alias("b")).distinct(), "links"
        )
        stars = following.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).count() == 0
        if stars and following.join(following.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count() == 0:
            return following.select(F.col("b").alias("node"), F.col("a").alias("root"))
        links = following


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """(text key, fingerprint of the shingle set, MinHash values) of each text that has words."""
    shingle = Shingler(words)
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found = shingle(text.as_py())
            if len(found):
                rows.append((key, xxhash.xxh3_128_digest(found.tobytes()), min_hashes(found).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*rows, strict=True)] or [pa.array([], pa.binary())] * 3, ["key", "node", "hashes"])


def _families(texts: DataFrame, threshold: float, tolerance: float, bucket_rows: int) -> DataFrame:
    """(node, root) of texts that some chain of surviving pairs connects."""
    needed = [fewest_matches(threshold, tolerance, n) for n in range(STEP, HASHES + 1, STEP)]

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, HASHES).astype(np.int64)
            parts = values[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
            buckets = (np.arange(BANDS) << 48) + (parts[:, :, 0] << 32) + (parts[:, :, 1] << 16) + parts[:, :, 2]
            nodes = batch.column(0).take(pa.array(np.repeat(np.arange(len(values)), BANDS)))
            yield pa.RecordBatch.from_arrays([nodes, pa.array(buckets.ravel())], ["node", "bucket"])

    met = texts.select("node", "hashes").mapInArrow(bands, "node BINARY, bucket LONG")
    # Kept apart from the aggregation, so that the join can split a bucket with very many texts.
    counts = small_side(met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), 500_000)
    # A large bucket is dealt in blocks, and every two blocks meet once.
    blocks = F.ceil(F.col("n") / bucket_rows)
    own = F.pmod(F.xxhash64("node"), blocks)
    other = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda o: (blocks == 1) | (o != F.col("own"))))
    dealt = met.join(counts, "bucket").withColumn("own", own).withColumn("other", other)
    dealt = dealt.select("node", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    together = dealt.join(texts.select("node", "hashes"), "node")
    # Buckets are small as a rule, so each call gets many of them.
    bins = F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(4096))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, hashes in runs(batches, ["bucket", "i", "j"], ["node", "hashes"]):
            root = families_in_bucket(np.frombuffer(b"".join(hashes), np.uint16).reshape(-1, HASHES), needed)
            joined = np.flatnonzero(root != np.arange(len(root)))
            if len(joined):
                yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in joined], pa.binary()), pa.array([nodes[i] for i in root[joined]], pa.binary())], ["a", "b"])

    sorted_buckets = together.repartition(bins).sortWithinPartitions("bucket", "i", "j", "node")
    return components(sorted_buckets.mapInArrow(connect, "a BINARY, b BINARY"))


def _label(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest label that reaches each row and column through the links."""
    top = max(rows.max(initial=0), columns.max(initial=0)) + 1
    while True:
        new_rows = np.minimum(rows, np.where(links, columns[None, :], top).min(axis=1))
        new_columns = np.minimum(columns, np.where(links, new_rows[:, None], top).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _verify(docs: DataFrame, text: str, texts: DataFrame, families: DataFrame, threshold: float, words: int, block_rows: int) -> DataFrame:
    """(node, root, links) per block pair: exact links within each family, weighted by copies."""
    members = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    # One row for every ``block_rows`` texts at most.
    large = F.broadcast(members.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows))
    # About 100 bytes a row.
    wanted = small_side(members.join(large, "root", "left").join(texts.select("node", "key", "copies"), "node"), 500_000)
    # One row of each wanted text; its copies drop out before they are shuffled.
    found = docs.select(text_key(text).alias("key"), readable(text).alias("text")).join(wanted, "key").dropDuplicates(["key"])

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            sets = pa.array([shingle(t.as_py()).tobytes() for t in batch.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], sets], ["root", "node", "n", "copies", "shingles"])

    # Blocks of a large family get these sets several times, but none is made again.
    sets = written(found.select("text", "root", "node", "n", "copies").mapInArrow(shingled, "root BINARY, node BINARY, n LONG, copies LONG, shingles BINARY"), "shingle-sets")
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / block_rows)
    dealt = sets.withColumn("own", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "copies", "shingles")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, j, own, nodes, copies, found in runs(batches, ["root", "i", "j"], ["i", "j", "own", "node", "copies", "shingles"]):
            own, copies, sets = np.array(own), np.array(copies), [np.frombuffer(s, np.uint64) for s in found]
            same = i[0] == j[0]
            left = np.arange(len(own)) if same else np.flatnonzero(own == i[0])
            right = left if same else np.flatnonzero(own == j[0])
            if not len(left) or not len(right):
                continue
            links = link_sets([sets[x] for x in left], None if same else [sets[x] for x in right], threshold)
            if same:
                np.fill_diagonal(links, False)
            rows, columns = _label(links, left, right)
            labels = np.arange(len(own))
            labels[right], labels[left] = columns, rows
            total = np.zeros(len(own), np.int64)
            total[left] = links @ copies[right]
            if same:
                labels[left] = np.minimum(rows, columns)
            else:
                total[right] = copies[left] @ links
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array([nodes[x] for x in labels], pa.binary()), pa.array(total)], ["node", "root", "links"])

    together = dealt.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "node")
    return written(together.mapInArrow(link, "node BINARY, root BINARY, links LONG"), "links")


def similar_texts(
    docs: DataFrame, text: str = "text", threshold: float = 0.8, words: int = 5, tolerance: float = 1e-6, bucket_rows: int = 20_000, block_rows: int = BLOCK
) -> DataFrame:
    """Classes of texts that links of similarity ``threshold`` or more connect.

    Returns one row per distinct text that has words: its ``key`` (see ``text_key``), its
    ``class_key`` and ``links``, the number of other rows whose text is similar, copies
    included. Similarity is the Jaccard index of the sets of runs of ``words`` words,
    lower-cased and without punctuation; a shorter text is one run. Null texts and those
    without words are left out, as they resemble nothing. ``tolerance`` bounds the chance
    that a pair at the threshold is dropped before it is computed.
    """
    send_fewer_texts(docs.sparkSession)
    source = docs.select(text_key(text).alias("key"), readable(text).alias("text")).where("text IS NOT NULL")
    described = written(source.mapInArrow(lambda b: _describe(b, words), "key BINARY, node BINARY, hashes BINARY"), "min-hashes")
    texts = written(described.groupBy("node").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"), F.min("hashes").alias("hashes")), "texts")
    verified = _verify(docs, text, texts, _families(texts, threshold, tolerance, bucket_rows), threshold, words, block_rows)
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = texts.join(links, "node", "left").join(roots, "node", "left")
    classes = classes.select("node", F.coalesce("root", "node").alias("class_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return described.select("key", "node").distinct().join(classes, "node").select("key", "class_key", "links")
