"""How long listings wait for a buyer, counting those that have none yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def waiting_times(pages: DataFrame) -> DataFrame:
    """Per listing ``num``: the title of its latest page, whole days waited (``day``) and whether it ``sold``.

    The wait ends with the first page that shows the listing as sold, else with its last page.
    Listings sold on their first page are left out, as their wait is unknown.
    """
    sold_at = F.min(F.when(F.col("status") == 1, F.col("fetched_at")))
    listings = pages.groupBy("num").agg(
        F.max_by("title", "fetched_at").alias("title"), F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"), sold_at.alias("_sold")
    )
    waited = F.timestamp_diff("DAY", F.col("_first"), F.coalesce("_sold", "_last"))
    waiting = listings.where(F.col("_sold").isNull() | (F.col("_sold") > F.col("_first")))
    return waiting.select("num", "title", waited.cast("int").alias("day"), F.col("_sold").isNotNull().alias("sold"))


def unsold_shares(waits: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per ``group``: the share still unsold after each ``day`` on which something sold.

    ``waits`` has a row per listing with ``day`` and ``sold``. Listings that never sold count as
    at risk up to their last day. The windows run over one row per group and day.
    """
    days = waits.groupBy(group, "day").agg(F.count(F.lit(1)).alias("_ended"), F.count_if("sold").alias("sold"))
    by_day = Window.partitionBy(group).orderBy("day")
    at_risk = F.sum("_ended").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    curve = days.withColumn("at_risk", at_risk)
    curve = curve.withColumn("unsold_share", F.product(1 - F.col("sold") / F.col("at_risk")).over(by_day))
    return curve.where(F.col("sold") > 0).select(group, "day", "at_risk", "sold", "unsold_share")
