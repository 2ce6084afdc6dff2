"""A price index over months that is not moved by what happens to be on offer in them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleamart.session import staged

INDEX_SCHEMA = "month DATE, listings BIGINT, price_index DOUBLE"


def _month_effects(weights: np.ndarray, totals: np.ndarray, base: int) -> list[float | None]:
    """Solve ``weights @ effects = totals`` with effect 0 for ``base``; None for months not linked to it."""
    linked, frontier = {base}, [base]
    while frontier:
        found = set(np.flatnonzero(weights[frontier.pop()]).tolist()) - linked
        linked |= found
        frontier += found
    free = sorted(linked - {base})
    solved = dict(zip(free, np.linalg.solve(weights[np.ix_(free, free)], totals[free]).tolist(), strict=True))
    return [0.0 if i == base else solved.get(i) for i in range(len(totals))]


def monthly_price_index(listings: DataFrame, item: list[str]) -> DataFrame:
    """Per ``month``: its listings, and its prices relative to the month with most listings (100).

    Fits ln(price) = item effect + month effect by least squares, where the ``item`` columns tell
    what is offered. Months that share no items with the base month, not even through others,
    have no index. Item effects are eliminated on Spark: what remains is one equation for each
    month, however many listings and items there are, and that small system is solved on the driver.
    """
    cells = listings.groupBy(*item, "month").agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln("price")).alias("total"))
    # An item has one cell for each month at most.
    items = cells.groupBy(*item).agg(F.collect_list(F.struct("month", "n", "total")).alias("cells"), F.sum("n").alias("_n"), F.sum("total").alias("_total"))
    items = staged(items.select("cells", "_n", "_total"), "index-items")
    per_cell = items.select(F.inline("cells"), "_n", "_total")
    months = per_cell.groupBy("month").agg(F.sum("n"), F.sum(F.col("total") - F.col("n") * F.col("_total") / F.col("_n"))).orderBy("month").collect()
    shared = items.select(F.col("_n"), F.explode("cells").alias("a"), "cells").select("_n", "a", F.explode("cells").alias("b")).where("a.month < b.month")
    pairs = shared.groupBy(F.col("a.month").alias("a"), F.col("b.month").alias("b")).agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("_n"))).collect()
    if not months:
        return listings.sparkSession.createDataFrame([], INDEX_SCHEMA)

    place = {month: i for i, (month, _, _) in enumerate(months)}
    weights = np.zeros((len(months), len(months)))
    for a, b, weight in pairs:
        weights[place[a], place[b]] = weights[place[b], place[a]] = -weight
    np.fill_diagonal(weights, -weights.sum(axis=1))
    counts = [n for _, n, _ in months]
    effects = _month_effects(weights, np.array([total for _, _, total in months]), counts.index(max(counts)))
    rows = [(month, n, None if effect is None else 100 * float(np.exp(effect))) for (month, n, _), effect in zip(months, effects, strict=True)]
    return listings.sparkSession.createDataFrame(rows, INDEX_SCHEMA)
