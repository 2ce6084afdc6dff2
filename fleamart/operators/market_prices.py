"""Going market prices by week, and the last one known when a listing was posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleamart.session import staged


def weekly_prices(listings: DataFrame) -> DataFrame:
    """Median ``market_price`` per model and ``week`` (its Monday) of dated listings.

    Dates before 2000 stand for partly known ones and are left out.
    """
    dated = listings.where(F.year("upload_date") >= 2000)
    return dated.groupBy("model", F.trunc("upload_date", "week").alias("week")).agg(F.percentile("price", 0.5).alias("market_price"))


def with_price_before(posts: DataFrame, weekly: DataFrame) -> DataFrame:
    """``posts`` with the ``week`` and ``market_price`` of their model's latest week that ended before the upload day.

    Both are null without such a week or without an upload date. Each price is copied to every
    upload week for which it is the latest, so the posts need an equality join only, and no sort
    by time. That table has a row per model and calendar week, whatever the number of posts.
    """
    weekly = staged(weekly, "weekly-prices")
    last = weekly.agg(F.max("week")).first()[0]
    # Uploads after the last market week all take the prices known in the week after it.
    end = F.date_add(F.lit(last).cast("date"), 7)
    following = F.lead("week").over(Window.partitionBy("model").orderBy("week"))
    valid = F.sequence(F.date_add("week", 7), F.coalesce("_following", end), F.expr("INTERVAL 7 DAYS"))
    known = weekly.withColumn("_following", following).withColumn("_upload_week", F.explode(valid)).drop("_following")
    posted = F.trunc("upload_date", "week")
    return posts.withColumn("_upload_week", F.when(posted > end, end).otherwise(posted)).join(known, ["model", "_upload_week"], "left").drop("_upload_week")
