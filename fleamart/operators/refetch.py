"""Which listings to fetch again first, by how often their pages have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleamart.operators.ordering import numbered
from fleamart.operators.pages import previous_in_order
from fleamart.session import staged

DAY_MICROSECONDS = 86_400_000_000


def refetch_priorities(pages: DataFrame) -> DataFrame:
    """One row per listing ``num`` with its rate of changes and its ``priority``, from 1.

    ``pages`` holds one row per fetch: num, fetched_at, price and status. A change is a page that
    differs in price or status from the listing's page before. Few fetches say little about a
    listing, so each is given one more change over the mean time that a change takes among all
    listings. Equal rates go by the oldest last fetch, then by number. Without any change all rates are 0.
    """
    # Staged, as the pages are read twice below and would be parsed again.
    seen = staged(pages.select("num", "fetched_at", F.struct("price", "status").alias("state")), "refetch-pages")
    ordered = previous_in_order(seen, "num", "fetched_at", "state", F.to_date("fetched_at"))
    changed = F.col("previous_state").isNotNull() & ~F.col("state").eqNullSafe(F.col("previous_state"))
    listings = ordered.groupBy("num").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(changed).alias("changes"), F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("last_fetched")
    )
    listings = staged(listings.withColumn("_watched", F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("last_fetched"))), "refetch-listings")

    # As decimals: the microseconds of a million listings overflow a long.
    watched, changes = listings.agg(F.sum(F.col("_watched").cast("decimal(28,0)")), F.sum("changes")).first()
    rate = F.lit(0.0)
    if changes:
        days_per_change = float(watched) / DAY_MICROSECONDS / changes
        rate = (F.col("changes") + 1) / (F.col("_watched") / DAY_MICROSECONDS + days_per_change)
    rated = listings.withColumn("changes_per_day", rate)
    ranked = numbered(rated, [F.desc("changes_per_day"), F.asc("last_fetched"), F.asc("num")], "priority")
    return ranked.select("num", "priority", "fetches", "changes", "changes_per_day", "last_fetched")
