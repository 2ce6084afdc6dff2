"""Approximate nearest neighbours: p-stable hashing with several probes in each table.

A hash function projects a vector on a random direction and cuts the line into steps, so
near vectors tend to share a step. A bucket is the combination of several functions, and
there are a few tables of buckets. A query visits its own bucket and those around it, first
the ones that the distances to the step borders make likeliest to hold a neighbour, and
all that it meets is compared exactly.

Inner products are turned into distances first: data vectors are scaled into the unit ball
and get one more component that puts them on its surface, queries get a zero there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleamart.llm.tables import runs, small_side, written
from fleamart.llm.topk import finite_vectors

TABLES = 2
FUNCTIONS = 5
# Length of a step, where the unit is the length of the longest data vector.
STEP = 2.5
PROBES = 48
# Rows of a bucket that are compared in one go; a larger bucket is dealt in blocks.
BLOCK = 20_000
# A task passes on what it has found after so many queries.
_QUERIES_HELD = 50_000
_NUMBERS_AT_ONCE = 2_000_000


class Hasher:
    """Buckets of vectors with ``size`` components, in all tables; every instance draws the same functions."""

    def __init__(self, size: int, tables: int, functions: int, step: float):
        draw = np.random.default_rng(20_240_601)
        self.shape, self.step = (tables, functions), step
        self.directions = draw.standard_normal((size + 1, tables * functions))
        self.offsets = draw.random(tables * functions)
        self.factors = draw.integers(1, 2**62, (tables, functions)) * 2 + 1
        self.moves = np.array(list(product((-1, 0, 1), repeat=functions)))

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        """Place of each vector on each line, counted in steps: (row, table, function)."""
        return (vectors @ self.directions / self.step + self.offsets).reshape(-1, *self.shape)

    def _numbers(self, steps: np.ndarray) -> np.ndarray:
        """One number for the steps of each bucket; the rare buckets that share one are compared together."""
        with np.errstate(over="ignore"):
            mixed = (steps.astype(np.int64) * self.factors[:, None, :]).sum(axis=-1)
            return mixed * 31 + np.arange(self.shape[0])[:, None]

    def buckets(self, vectors: np.ndarray, longest: float) -> np.ndarray:
        """The bucket of each data vector in each table."""
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return self._numbers(np.floor(self._projected(np.column_stack([scaled, rest])))[:, :, None])[:, :, 0]

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` likeliest buckets of each query in each table: (row, table, probe).

        A neighbour is the less likely in the next step, the farther its border is; for
        several functions the squares of these distances add up.
        """
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        places = self._projected(np.column_stack([unit, np.zeros(len(unit))]))
        steps = np.floor(places)
        below = places - steps
        cost = (below**2) @ (self.moves == -1).T + ((1 - below) ** 2) @ (self.moves == 1).T
        first = np.argsort(cost, axis=-1, kind="stable")[:, :, :count]
        return self._numbers(steps[:, :, None] + self.moves[first])


class Best:
    """The k highest scores of each query, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.rows = k, {}
        self.scores, self.ids = np.empty((0, k)), np.empty((0, k), np.int64)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """More candidates for distinct ``queries``; one that was added before counts once."""
        places = np.array([self.rows.setdefault(q, len(self.rows)) for q in queries.tolist()])
        if len(self.rows) > len(self.scores):
            more = max(len(self.rows), 2 * len(self.scores)) - len(self.scores)
            self.scores = np.concatenate([self.scores, np.full((more, self.k), -np.inf)])
            self.ids = np.concatenate([self.ids, np.zeros((more, self.k), np.int64)])
        scores = np.concatenate([self.scores[places], scores], axis=1)
        ids = np.concatenate([self.ids[places], ids], axis=1)
        for _ in range(2):
            order = np.lexsort((ids, -scores), axis=1)
            scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
            scores[:, 1:][(scores[:, 1:] == scores[:, :-1]) & (ids[:, 1:] == ids[:, :-1])] = -np.inf
        self.scores[places], self.ids[places] = scores[:, : self.k], ids[:, : self.k]

    def compare(self, own: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Add the inner products of all ``queries`` with all ``vectors`` but those of a query's own id.

        Up to k + 1 vectors may be equal, and a matrix product may round their scores
        differently. So 2k + 1 candidates are scored again, each by itself.
        """
        count = min(2 * self.k + 1, len(ids))
        at_once = max(1, _NUMBERS_AT_ONCE // max(len(ids), count * vectors.shape[1]))
        for start in range(0, len(own), at_once):
            part, names = queries[start : start + at_once], own[start : start + at_once]
            scores = part @ vectors.T
            scores[names[:, None] == ids[None, :]] = -np.inf
            near = np.argpartition(-scores, count - 1, axis=1)[:, :count]
            exact = np.einsum("qd,qnd->qn", part, vectors[near])
            exact[np.take_along_axis(scores, near, 1) == -np.inf] = -np.inf
            self.add(names, exact, ids[near])

    def lists(self) -> pa.RecordBatch:
        """One row per query with its k best, filled up with scores of minus infinity: (query_id, ids, scores)."""
        count = len(self.rows)
        ends = pa.array(np.arange(count + 1, dtype=np.int32) * self.k)
        found = [pa.ListArray.from_arrays(ends, pa.array(x[:count].ravel())) for x in (self.ids, self.scores)]
        return pa.RecordBatch.from_arrays([pa.array(list(self.rows), pa.int64()), *found], ["query_id", "ids", "scores"])

    def ranked(self) -> pa.RecordBatch:
        """One row per query and rank: (query_id, rank, id, score)."""
        queries = np.fromiter(self.rows, np.int64, len(self.rows))
        row, place = np.nonzero(self.scores[: len(queries)] > -np.inf)
        columns = queries[row], (place + 1).astype(np.int32), self.ids[row, place], self.scores[row, place]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", "id", "score"])


def _packed(rows: DataFrame, size: int, number: str) -> DataFrame:
    """(id, vector BINARY): components as ``number`` one after the other, short vectors filled up with zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(1).value_lengths())
            out = np.zeros((len(lengths), size), number)
            out[np.arange(size) < lengths[:, None]] = np.asarray(batch.column(1).flatten())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in out], pa.binary())], ["id", "vector"])

    return rows.select("id", "vector").mapInArrow(pack, "id LONG, vector BINARY")


def _in_buckets(packed: DataFrame, number: str, buckets_of) -> DataFrame:
    """A row of ``packed`` for each bucket that ``buckets_of`` (a function of the vectors) gives it."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = buckets_of(_matrix(part.column(1).to_pylist(), number)).reshape(len(part), -1)
                rows = pa.array(np.repeat(np.arange(len(part)), found.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), part.column(0).take(rows), part.column(1).take(rows)], ["bucket", "id", "vector"])

    return packed.mapInArrow(place, "bucket LONG, id LONG, vector BINARY")


def _matrix(vectors: list[bytes], number: str) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), number).reshape(len(vectors), -1).astype(float)


def _search(stored: DataFrame, asked: DataFrame, k: int, number: str, block_rows: int) -> DataFrame:
    """(query_id, rank, id, score) of the k best vectors that each query meets in its buckets.

    A task hands on one row per query, with the best of all buckets it has seen. Buckets with very many vectors or queries are dealt in blocks, and each block of
    vectors meets each block of queries.
    """

    def blocks(side: DataFrame, name: str) -> DataFrame:
        large = side.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
        return small_side(large.select("bucket", F.ceil(F.col("n") / block_rows).alias(name)), 100_000)

    splits = [blocks(stored, "blocks"), blocks(asked, "groups")]
    own = F.xxhash64("id")

    def dealt(side: DataFrame, query: bool) -> DataFrame:
        for split in splits:
            side = side.join(split, "bucket", "left")
        every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(count, F.lit(1)) - 1))
        one = lambda count: F.pmod(own, F.coalesce(count, F.lit(1)))
        side = side.withColumn("i", every("blocks") if query else one("blocks")).withColumn("j", one("groups") if query else every("groups"))
        return side.select(F.xxhash64("bucket", "i", "j").alias("place"), F.lit(query).alias("query"), "id", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, here = Best(k), None
        for places, queries, ids, vectors in runs(batches, ["place", "query"], ["place", "query", "id", "vector"]):
            if not queries[0]:
                here = places[0], np.array(ids), _matrix(vectors, number)
            elif here is not None and here[0] == places[0]:
                best.compare(np.array(ids), _matrix(vectors, number), *here[1:])
                if len(best.rows) > _QUERIES_HELD:
                    yield best.lists()
                    best = Best(k)
        yield best.lists()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k)
        for batch in batches:
            queries = batch.column(0).to_numpy()
            ids, scores = (np.asarray(c.flatten()).reshape(-1, k) for c in batch.columns[1:])
            first = np.searchsorted(queries, queries)
            if len(best.rows) > _QUERIES_HELD and queries[0] not in best.rows:
                yield best.ranked()
                best = Best(k)
            for turn in range(int((np.arange(len(first)) - first).max(initial=-1)) + 1):
                rows = np.flatnonzero(np.arange(len(first)) - first == turn)
                best.add(queries[rows], scores[rows], ids[rows])
        yield best.ranked()

    together = dealt(stored, False).unionByName(dealt(asked, True))
    met = together.repartition("place").sortWithinPartitions("place", "query").mapInArrow(compare, "query_id LONG, ids ARRAY<LONG>, scores ARRAY<DOUBLE>")
    by_query = met.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(merge, "query_id LONG, rank INT, id LONG, score DOUBLE")


def nearest(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    row_id: str = "vec_id",
    vector: str = "embedding",
    tables: int = TABLES,
    functions: int = FUNCTIONS,
    step: float = STEP,
    probes: int = PROBES,
    block_rows: int = BLOCK,
) -> DataFrame:
    """The ``k`` nearest rows found for each query, by inner product in double precision.

    Returns (query_id, rank from 1, row id, score DOUBLE), ties to the smaller id. A row of
    the query's own id is no candidate. More ``tables`` and ``probes``, fewer ``functions`` and
    a longer ``step`` find more neighbours and compare more rows: the defaults find over nine
    in ten even of vectors without any clusters, and clustered data does with many more
    functions. A query that meets fewer than ``k`` rows is compared with all of them, so no
    rank is missing unless there are fewer candidates.

    Vectors that are null, empty, zero, or hold a null or a number that is not finite take no
    part, nor do rows without an id; a shorter vector counts as filled up with zeros.
    Repeated rows count once. Other columns are left out.
    """
    number = "<f4" if isinstance(data.schema[vector].dataType.elementType, T.FloatType) and queries.schema[vector].dataType == data.schema[vector].dataType else "<f8"
    kind = "array<float>" if number == "<f4" else "array<double>"

    def usable(rows: DataFrame) -> DataFrame:
        found = finite_vectors(rows, vector).where(F.col(row_id).isNotNull() & F.exists(vector, lambda x: x != 0))
        return found.select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector")).distinct()

    # Of equal vectors, only the first k + 1 ids can be among a query's k nearest.
    equal = Window.partitionBy("vector").orderBy("id")
    rows = usable(data).withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    asked = usable(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    size, longest = rows.agg(F.max(F.size("vector")), F.max(length)).first()
    size = max(size or 1, asked.agg(F.max(F.size("vector"))).first()[0] or 1)
    longest = longest or 1.0
    rows, asked = written(_packed(rows, size, number), "vectors"), written(_packed(asked, size, number), "queries")

    hasher = Hasher(size, tables, functions, step)
    stored = _in_buckets(rows, number, lambda v: hasher.buckets(v, longest))
    visited = _in_buckets(asked, number, lambda v: hasher.probes(v, probes))

    result = written(_search(stored, visited, k, number, block_rows), "neighbours")
    full = result.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = written(asked.join(full, "id", "left_anti"), "short-queries")
    if not short.isEmpty():
        everywhere = [side.withColumn("bucket", F.lit(0).cast("long")) for side in (rows, short)]
        result = result.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(_search(*everywhere, k, number, block_rows))
    return result.select("query_id", "rank", F.col("id").alias(row_id), "score")
