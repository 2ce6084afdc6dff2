"""Small daily summaries from which distinct counts of any period are estimated.

A summary is a HyperLogLog sketch of at most ``2 ** PRECISION`` bytes, whatever it has seen. Its standard error is
about 0.8%. Merging a sketch with itself, or with one of the same rows, changes nothing, so days may
be processed again and late rows added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRECISION = 14


def daily_sketches(rows: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """One ``sketch`` of the distinct integers ``value`` per ``key`` and ``day``."""
    return rows.groupBy(key, day).agg(F.hll_sketch_agg(value, PRECISION).alias("sketch"))


def merged(stored: DataFrame, key: str, day: str) -> DataFrame:
    """One sketch per key and day of ``stored`` ones, of which several runs may have added some for the same day."""
    return stored.groupBy(key, day).agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_in_period(stored: DataFrame, key: str, day: str, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct values (``distinct``) per key from ``first`` to ``last``, both included."""
    inside = stored.where(F.col(day).between(F.lit(first), F.lit(last)))
    return inside.groupBy(key).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct"))


def trailing_counts(sketches: DataFrame, key: str, day: str, periods: dict[str, int]) -> DataFrame:
    """Per key and day, a column for each of ``periods``: estimated distinct values in that many days up to the day.

    ``sketches`` has one row per key and day, so a window holds one key's calendar of small sketches.
    """
    calendar = Window.partitionBy(key).orderBy(F.unix_date(day))
    counts = [F.hll_sketch_estimate(F.hll_union_agg("sketch").over(calendar.rangeBetween(1 - days, 0))).cast("double").alias(name) for name, days in periods.items()]
    return sketches.select(key, day, *counts)
