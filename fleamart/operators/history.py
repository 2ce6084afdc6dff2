"""Periods in which something kept one state, from rows that each show its state at one time.

A key may hold a very large share of the rows, so its time is cut into buckets. Runs are
found inside buckets first. Only the first and the last run of a bucket can go on in another
one, so these alone are put together over the borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleamart.session import staged


def state_periods(rows: DataFrame, key: str, time: str, state: list[str], bucket: Column) -> DataFrame:
    """One row per longest run of rows of a key, by ``time``, that have equal ``state`` columns.

    Returns the key, ``valid_from``, ``valid_to`` (the start of the key's next run, null for the
    last one), ``rows`` and the state; nulls are equal. A key has one row for each time.
    ``bucket`` must not fall as time rises.
    """
    seen = rows.select(key, F.col(time).alias("_time"), F.struct(*state).alias("_state"), bucket.alias("_bucket"))
    inside = Window.partitionBy(key, "_bucket").orderBy("_time")
    changed = ~F.col("_state").eqNullSafe(F.lag("_state").over(inside))
    counted = seen.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(inside))
    runs = counted.groupBy(key, "_bucket", "_run").agg(F.min("_time").alias("valid_from"), F.count(F.lit(1)).alias("rows"), F.any_value("_state").alias("_state"))
    following = F.lead("valid_from").over(Window.partitionBy(key, "_bucket").orderBy("_run"))
    # Staged, as inner runs and border runs are both read from here.
    runs = staged(runs.withColumns({"_next": following, "_runs": F.max("_run").over(Window.partitionBy(key, "_bucket"))}), "state-runs")

    # Two rows per bucket at most. A bucket's last run is no neighbour of its first one if others are between them.
    along = Window.partitionBy(key).orderBy("valid_from")
    border = runs.where((F.col("_run") == 1) | (F.col("_run") == F.col("_runs")))
    begins = ~F.col("_state").eqNullSafe(F.lag("_state").over(along)) | (F.col("_run") > 2)
    joined = border.withColumn("_begins", begins.cast("int")).withColumn("_period", F.sum("_begins").over(along)).groupBy(key, "_period")
    periods = joined.agg(
        F.max_by("_next", "valid_from").alias("_next"), F.min("valid_from").alias("valid_from"), F.sum("rows").alias("rows"), F.any_value("_state").alias("_state")
    )
    periods = periods.withColumn("valid_to", F.coalesce("_next", F.lead("valid_from").over(along)))
    inner = runs.where((F.col("_run") > 1) & (F.col("_run") < F.col("_runs"))).withColumn("valid_to", F.col("_next"))
    columns = [key, "valid_from", "valid_to", "rows", "_state.*"]
    return periods.select(*columns).unionByName(inner.select(*columns))
