"""Nearest neighbours by hashing against brute force, on vectors built here."""

import numpy as np
import pytest

from fleamart.llm import neighbours

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, rank STRING"


def found_rows(frame, k, **options):
    found = neighbours.nearest(frame.where("vec_id % 20 = 0"), frame, k, **options).collect()
    by_query = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(by_query[row.query_id])
    return by_query


@pytest.mark.parametrize("block_rows", [20_000, 40])
def test_most_neighbours_are_found(spark, block_rows):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((12, 16))
    vectors = np.concatenate([centres[draw.integers(0, 12, 900)] * 2 + draw.standard_normal((900, 16)), np.tile(centres[0], (60, 1))])
    frame = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)], SCHEMA)
    found = found_rows(frame, 10, block_rows=block_rows)
    assert set(found) == set(range(0, 960, 20))
    hits = 0
    for query, rows in found.items():
        scores = np.einsum("nd,d->n", vectors, vectors[query])
        nearest = sorted((i for i in range(960) if i != query), key=lambda i: (-round(scores[i], 9), i))[:10]
        hits += len(set(nearest) & {i for i, _ in rows})
        assert np.allclose([s for _, s in rows], scores[[i for i, _ in rows]])
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
    assert hits >= 0.9 * 10 * len(found)


def test_a_query_that_meets_too_few_rows_sees_all(spark):
    # Opposite vectors never share a bucket when steps are this short.
    rows = [(i, [(-1.0) ** i * (1 + i), 0.5], None) for i in range(30)]
    found = found_rows(spark.createDataFrame(rows, SCHEMA), 25, step=0.01, probes=1)
    for query, got in found.items():
        scores = {i: np.dot(v, rows[query][1]) for i, v, _ in rows if i != query}
        assert [i for i, _ in got] == sorted(scores, key=lambda i: (-scores[i], i))[:25]


def test_odd_vectors(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan")], [float("inf"), 1.0]]
    rows = [(20 * i, v, None) for i, v in enumerate(odd, 5)] + [(None, [1.0], None)]
    good = [(0, [2.0], None), (1, [1.0, 1.0], None), (1, [1.0, 1.0], None), (2, [1.0, 1.0], None), (3, [-1.0, 5.0, 1.0], None)]
    frame = spark.createDataFrame(rows + good, SCHEMA)
    assert found_rows(frame, 3) == {0: [(1, 2.0), (2, 2.0), (3, -2.0)]}
    assert found_rows(frame.where("vec_id < 1"), 3) == {}
    assert found_rows(frame.where("false"), 3) == {}
