"""Exact top-k search by inner product with a pair of cover trees.

Queries and data are both indexed by cover trees. For a node of each, the inner product
of any query with any data vector below them is at most that of the node centres plus
what the covering radii allow. A pair of nodes is dropped when this bound is below the
worst k-th score that any query of the group has so far.

The upper level of both trees is spread over the cluster: rows are dealt to common centres.
Queries first meet the data of their own centre, and what they find there tells which other
pairs of groups can be dropped before any row is sent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleamart.llm.tables import written

# Fewer queries than vectors share a leaf, as the worst of them decides what can be dropped.
LEAF, QUERY_LEAF = 256, 32
# Centres are picked among so many vectors for each of them, and so many in all at most.
SAMPLE, LARGEST_SAMPLE = 16, 20_000


@dataclass
class Node:
    """A ball around ``centre`` that holds ``rows``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, leaf: int = LEAF) -> Node:
    """A tree in which each child's centre is a vector of its own, at least half its parent's radius from its siblings.

    Centres are picked farthest first until every vector is within half the radius of one.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own[np.argmin(((own - own.mean(axis=0)) ** 2).sum(axis=1))] if len(rows) else np.zeros(vectors.shape[1])
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    radius = float(distance.max(initial=0.0))
    node = Node(centre, radius, rows, [])
    if len(rows) <= leaf or radius == 0:
        return node
    nearest, owner, count = distance, np.zeros(len(rows), int), 1
    # More than a few dozen children mean that the data has no clusters at this scale.
    while nearest.max() > radius / 2 and count < 32:
        far = np.sqrt(((own - own[int(nearest.argmax())]) ** 2).sum(axis=1))
        owner[far < nearest] = count
        nearest, count = np.minimum(nearest, far), count + 1
    parts = [rows[owner == i] for i in range(count)]
    node.children = [cover_tree(vectors, part, leaf) for part in parts if len(part)] if max(map(len, parts)) < len(rows) else []
    return node


def may_reach(one: tuple[np.ndarray, float], other: tuple[np.ndarray, float], score: float) -> bool:
    """Whether vectors of two balls, each a centre and a radius, can have an inner product of ``score``."""
    (a, r), (b, s) = one, other
    bound = a @ b + r * np.linalg.norm(b) + s * np.linalg.norm(a) + r * s
    # Rounding in the bound must not drop a tie.
    return bound * (1 + 1e-9) + 1e-6 * (1 + abs(bound)) >= score


class Search:
    """The k best (score, then smaller id) data vectors of each query, over any number of data trees.

    ``known`` has a score for each query that k vectors elsewhere reach.
    """

    def __init__(self, queries: np.ndarray, own: np.ndarray, known: np.ndarray, k: int):
        self.queries, self.own, self.known, self.k, self.tree = queries, own, known, k, cover_tree(queries, leaf=QUERY_LEAF)
        self.compared = 0
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def worst(self, rows: np.ndarray) -> float:
        return float(np.maximum(self.scores[rows, -1], self.known[rows]).min())

    def visit(self, query: Node, data: Node, vectors: np.ndarray, ids: np.ndarray) -> None:
        if not may_reach((query.centre, query.radius), (data.centre, data.radius), self.worst(query.rows)):
            return
        if query.children and (query.radius >= data.radius or not data.children):
            for child in query.children:
                self.visit(child, data, vectors, ids)
        elif data.children:
            for child in sorted(data.children, key=lambda c: -(query.centre @ c.centre)):
                self.visit(query, child, vectors, ids)
        else:
            self.compare(query.rows, data.rows, vectors, ids)

    def compare(self, queries: np.ndarray, data: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        self.compared += len(queries) * len(data)
        for start in range(0, len(queries), 1024):
            rows = queries[start : start + 1024]
            scores = self.queries[rows] @ vectors[data].T
            scores[self.own[rows][:, None] == ids[data][None, :]] = -np.inf
            better = scores.max(axis=1) >= self.scores[rows, -1]
            rows, scores = rows[better], scores[better]
            scores = np.concatenate([self.scores[rows], scores], axis=1)
            names = np.concatenate([self.ids[rows], np.broadcast_to(ids[data], (len(rows), len(data)))], axis=1)
            order = np.lexsort((names, -scores), axis=1)[:, : self.k]
            self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)


_NO_ID = np.iinfo(np.int64).max


def finite_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is present and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~bad)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    lengths = np.asarray(column.combine_chunks().value_lengths())
    out = np.zeros((len(lengths), width))
    out[np.arange(width)[None, :] < lengths[:, None]] = np.asarray(column.combine_chunks().flatten())
    return out


def _centres(data: DataFrame, count: int) -> np.ndarray:
    """``count`` vectors far from each other, out of a sample that does not depend on the order of rows."""
    sample = data.orderBy(F.xxhash64("id", "vector"), "id").limit(min(SAMPLE * count, LARGEST_SAMPLE)).toArrow()
    if not len(sample):
        return np.zeros((1, 1))
    vectors = _matrix(sample["vector"], max(1, int(np.asarray(sample["vector"].combine_chunks().value_lengths()).max())))
    chosen, nearest = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return vectors[chosen]


def _dealt(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """``rows`` (id, vector) with the nearest centre, ``part``, and the ``distance`` to it."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                piece = batch.slice(start, 1000)
                column = pa.chunked_array([piece.column(1)])
                vectors = _matrix(column, max(centres.shape[1], int(np.asarray(piece.column(1).value_lengths()).max())))
                wide = np.pad(centres, ((0, 0), (0, vectors.shape[1] - centres.shape[1])))
                part = ((wide**2).sum(axis=1) - 2 * vectors @ wide.T).argmin(axis=1)
                distance = np.sqrt(((vectors - wide[part]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(part), pa.array(distance)], ["id", "vector", "part", "distance"])

    return rows.mapInArrow(deal, "id LONG, vector ARRAY<DOUBLE>, part LONG, distance DOUBLE")


def _best(asked: DataFrame, stored: DataFrame, pairs: list[tuple[int, int]], blocks: dict[int, int], groups: dict[int, int], k: int) -> DataFrame:
    """(query_id, id, score) of the k best in each pair of a query part and a data part.

    ``groups`` and ``blocks`` say into how many pieces a part of queries or data is dealt;
    all pieces of a pair meet, each two in a task of their own.
    """
    spark = asked.sparkSession
    rows = [(q, d, groups[q], blocks[d]) for q, d in pairs]
    # One row per pair of parts, which hold thousands of vectors each.
    listed = F.broadcast(spark.createDataFrame(rows, "q LONG, d LONG, groups LONG, blocks LONG"))
    zero = F.lit(0).cast("long")
    own = F.xxhash64("id", "vector")
    keys = ["q", "d", "i", "j"]
    left = asked.withColumnRenamed("part", "q").join(listed, "q").withColumns({"i": F.pmod(own, "groups"), "j": F.explode(F.sequence(zero, F.col("blocks") - 1))})
    right = stored.withColumnRenamed("part", "d").join(listed, "d").withColumns({"j": F.pmod(own, "blocks"), "i": F.explode(F.sequence(zero, F.col("groups") - 1))})

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        width = max(np.asarray(t["vector"].combine_chunks().value_lengths()).max() for t in (left, right))
        own, ids = left["id"].to_numpy(), right["id"].to_numpy()
        vectors = _matrix(right["vector"], width)
        found = Search(_matrix(left["vector"], width), own, left["known"].to_numpy(), k)
        found.visit(found.tree, cover_tree(vectors), vectors, ids)
        kept = np.isfinite(found.scores) & (found.scores >= found.known[:, None])
        return pa.table([np.repeat(own, k).reshape(-1, k)[kept], found.ids[kept], found.scores[kept]], names)

    sides = left.select(*keys, "id", "vector", "known").groupBy(*keys).cogroup(right.select(*keys, "id", "vector").groupBy(*keys))
    return sides.applyInArrow(search, "query_id LONG, id LONG, score DOUBLE")


def top_k(
    queries: DataFrame, data: DataFrame, k: int, row_id: str = "vec_id", vector: str = "embedding", query_rows: int = 8192, data_rows: int = 8192
) -> DataFrame:
    """The ``k`` highest inner products of each query with data rows of another id.

    Returns (query_id, rank from 1, row id, score DOUBLE), ties to the smaller id, null ids
    last; fewer rows if there are fewer candidates. Components are doubles, so sums of whole
    numbers are exact up to 2**53. Null vectors and those with null or non-finite components
    take no part; a shorter vector counts as filled up with zeros. A query row that occurs
    more than once is asked once; repeated data rows each take a rank.

    There is a centre for every ``data_rows`` vectors. Parts of more than ``query_rows`` queries
    or ``data_rows`` vectors, such as copies of one vector, are dealt in pieces.
    """
    cast = [F.coalesce(F.col(row_id), F.lit(_NO_ID)).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")]
    data, queries = finite_vectors(data, vector).select(*cast), finite_vectors(queries, vector).select(*cast).distinct()
    data = written(data, "vectors")
    centres = _centres(data, max(1, -(-data.count() // data_rows)))
    stored, asked = written(_dealt(data, centres), "dealt-vectors"), written(_dealt(queries, centres), "dealt-queries")

    def balls(rows: DataFrame) -> dict[int, tuple[float, int]]:
        """Radius and size of each part."""
        return {r.part: (r.radius, r.n) for r in rows.groupBy("part").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect()}

    around, of = balls(asked), balls(stored)
    groups, blocks = ({p: -(-n // rows) for p, (_, n) in parts.items()} for parts, rows in ((around, query_rows), (of, data_rows)))
    # Where no data is at a query's own centre, the nearest centre with data takes its place.
    home = [(q, min(of, key=lambda d: ((centres[q] - centres[d]) ** 2).sum())) for q in around if of]
    near = written(_best(asked.withColumn("known", F.lit(float("-inf"))), stored, home, blocks, groups, k), "near-vectors")
    # The k-th best score so far, for queries that have one.
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    known = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("known"))
    reached = written(asked.join(known, "id", "left").withColumn("known", F.coalesce("known", F.lit(float("-inf")))), "known-scores")
    worst = {r.part: r.worst for r in reached.groupBy("part").agg(F.min("known").alias("worst")).collect()}
    done = set(home)
    rest = [
        (q, d) for q in around for d in of if (q, d) not in done and may_reach((centres[q], around[q][0]), (centres[d], of[d][0]), worst[q])
    ]
    best = near.unionByName(_best(reached, stored, rest, blocks, groups, k)) if rest else near
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    real = [F.when(F.col(c) != _NO_ID, F.col(c)).alias(name) for c, name in (("query_id", "query_id"), ("id", row_id))]
    return ranked.select(real[0], "rank", real[1], "score")
