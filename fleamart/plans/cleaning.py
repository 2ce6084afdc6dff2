"""Cleaning jobs over the raw market exports (table ``raw_listings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleamart.functions import casts, dates
from fleamart.operators import cleaning as ops
from fleamart.plans import sql_snippets as S
from fleamart.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_listings")


def _distinct_listings(raw: DataFrame, *cols: str) -> DataFrame:
    """One row per (market, id); rows equal in both are copies, so any copy will do."""
    return raw.select("market", "id", *cols).dropDuplicates(["market", "id"])


def union_markets(spark: SparkSession, folder: str) -> DataFrame:
    """All export rows, repeats kept, in the eight common columns as text."""
    return ops.listing_rows(_raw(spark, folder))


UNION_MARKETS_SQL = (
    "SELECT id, title, context, price, upload_date, location, status, img_url FROM raw_listings"
)


def encode_partial_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw upload date and its sentinel encoding per listing."""
    df = _distinct_listings(_raw(spark, folder), "upload_date")
    return df.withColumn("encoded", dates.encode_partial_date(F.col("upload_date")))


ENCODE_PARTIAL_DATE_SQL = f"""
SELECT DISTINCT market, id, upload_date, {S.encoded_date('upload_date')} AS encoded FROM raw_listings
"""


def cast_price_status(spark: SparkSession, folder: str) -> DataFrame:
    """Price and status cast leniently to INT per listing."""
    df = _distinct_listings(_raw(spark, folder), "price", "status")
    return df.select(
        "market",
        "id",
        casts.lenient_int(F.col("price")).alias("price"),
        casts.lenient_int(F.col("status")).alias("status"),
    )


CAST_PRICE_STATUS_SQL = f"""
SELECT DISTINCT market, id, {S.lenient_int('price')} AS price, {S.lenient_int('status')} AS status
FROM raw_listings
"""


def parse_upload_date(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose encoded upload date is a valid ``yyyy.MM.dd`` date, with that date."""
    df = _distinct_listings(_raw(spark, folder), "upload_date")
    parsed = dates.parse_export_date(dates.encode_partial_date(F.col("upload_date")))
    return df.select("market", "id", parsed.alias("upload_date")).where(F.col("upload_date").isNotNull())


PARSE_UPLOAD_DATE_SQL = f"""
SELECT * FROM (SELECT DISTINCT market, id, {S.parsed_date('upload_date')} AS upload_date FROM raw_listings)
WHERE upload_date IS NOT NULL
"""


def filter_dealer_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose body is present and free of dealer wording."""
    df = _distinct_listings(_raw(spark, folder), "context")
    return df.where(ops.is_private_post(F.col("context"))).select("market", "id")


FILTER_DEALER_POSTS_SQL = f"""
SELECT DISTINCT market, id FROM raw_listings WHERE context IS NOT NULL AND NOT {S.dealer('context')}
"""


def filter_price_range(
    spark: SparkSession, folder: str, price_range: ops.PriceRange = ops.DEFAULT_PRICE_RANGE
) -> DataFrame:
    """Listings priced within the plausible phone range, with the cast price."""
    df = _distinct_listings(_raw(spark, folder), "price")
    priced = df.select("market", "id", casts.lenient_int(F.col("price")).alias("price"))
    return priced.where(ops.in_price_range(F.col("price"), price_range))


FILTER_PRICE_RANGE_SQL = f"""
SELECT * FROM (SELECT DISTINCT market, id, {S.lenient_int('price')} AS price FROM raw_listings)
WHERE price BETWEEN 200000 AND 3000000
"""


def dedup_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact (title, context): copies, distinct listings and distinct markets."""
    return ops.text_copies(_raw(spark, folder))


DEDUP_LISTINGS_SQL = """
SELECT title, context, count(*) AS copies, count(DISTINCT (market, id)) AS listings,
       count(DISTINCT market) AS markets
FROM raw_listings GROUP BY title, context
"""


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, filtered and de-duplicated listings, one row per exact (title, context)."""
    return ops.clean_listings(_raw(spark, folder))


CLEAN_LISTINGS_SQL = S.clean_listings_sql()


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: rows entering cleaning and rows leaving it.

    Both counts come from one aggregation over a tagged union, so no join is needed.
    """
    raw = _raw(spark, folder)
    tagged = raw.select(F.lit(1).alias("r"), F.lit(0).alias("f")).unionByName(
        ops.clean_listings(raw).select(F.lit(0).alias("r"), F.lit(1).alias("f"))
    )
    return tagged.agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("filtered_rows"),
    )


STAGE_ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM raw_listings) AS raw_rows, (SELECT count(*) FROM ({CLEAN_LISTINGS_SQL})) AS filtered_rows
"""


def raw_listing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per market: rows and the rows each cleaning filter removes, in filter order."""
    return ops.filter_stage_counts(_raw(spark, folder))


RAW_LISTING_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT market, {S.parsed_date('upload_date')} IS NOT NULL AS dated,
         (context IS NOT NULL AND NOT {S.dealer('context')}) AS private,
         coalesce({S.lenient_int('price')} BETWEEN 200000 AND 3000000, false) AS priced
  FROM raw_listings
)
SELECT market, count(*) AS rows,
       count(*) FILTER (WHERE NOT dated) AS date_dropped,
       count(*) FILTER (WHERE dated AND NOT private) AS dealer_dropped,
       count(*) FILTER (WHERE dated AND private AND NOT priced) AS price_dropped,
       count(*) FILTER (WHERE dated AND private AND priced) AS kept
FROM t GROUP BY market
"""


def top_repeated_titles(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` most used exact titles across all exports, ranked 1..n."""
    counts = (
        _raw(spark, folder)
        .where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    order = (F.col("listings").desc(), F.col("title").asc())
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "title", "listings")


TOP_REPEATED_TITLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listings DESC, title ASC) AS INTEGER) AS rank, title, listings
FROM (SELECT title, count(*) AS listings FROM raw_listings WHERE title IS NOT NULL GROUP BY title)
ORDER BY listings DESC, title ASC LIMIT 20
"""
