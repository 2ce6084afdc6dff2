"""Jobs with outputs, run on the small scale tables into temporary folders."""

import os

from pyspark.sql import functions as F
from fleamart.plans import acquisition


def test_band_yield_adds_up_to_the_harvest(spark, sf001):
    bands = acquisition.harvest_band_yield(spark, sf001)
    harvest = acquisition.harvest_urls(spark, sf001)
    assert bands.agg(F.sum("sightings")).first()[0] == harvest.count()
    per_keyword = {r.keyword: r.n for r in harvest.groupBy("keyword").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.keyword: r.n for r in bands.groupBy("keyword").agg(F.sum("sightings").alias("n")).collect()}
    assert got == per_keyword
    assert bands.where(F.col("max_price") != F.col("min_price") + 499999).count() == 0
