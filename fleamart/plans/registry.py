"""Jobs over the URL registry, the search terms and the page store's addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleamart.functions import text
from fleamart.operators import registry as ops
from fleamart.sources.tables import read_table


def search_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Every search-result URL to fetch: each term times six price bands times 125 pages."""
    return ops.search_frontier(read_table(spark, folder, "search_terms"))


def missing_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Frontier URLs with no stored page yet: the next crawl's fetch list."""
    frontier = ops.search_frontier(read_table(spark, folder, "search_terms"))
    return ops.missing_search_pages(frontier, read_table(spark, folder, "stored_pages"))


def detail_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Listing-page address of every registry row."""
    return ops.detail_urls(read_table(spark, folder, "url_registry"))


DETAIL_URLS_SQL = "SELECT id, 'https://market.example.com/product/' || CAST(num AS VARCHAR) AS url FROM url_registry"


def listings_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listings and sightings per search keyword."""
    return ops.listings_per_keyword(read_table(spark, folder, "url_registry"))


LISTINGS_PER_KEYWORD_SQL = (
    "SELECT keyword, count(DISTINCT num) AS listings, count(*) AS sightings FROM url_registry GROUP BY keyword"
)


def approx_distinct_listings_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listings (within about 1% standard error) and exact sightings per keyword."""
    return ops.approx_listings_per_keyword(read_table(spark, folder, "url_registry"))


def dedup_url_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (num, site, keyword) with its first id and its number of sightings."""
    return ops.dedup_registry(read_table(spark, folder, "url_registry"))


DEDUP_URL_REGISTRY_SQL = """
SELECT num, site_name, keyword, min(id) AS first_id, count(*) AS sightings
FROM url_registry GROUP BY num, site_name, keyword
"""


def missing_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Registry listings whose listing page was never stored, with their sightings."""
    return ops.missing_detail_pages(read_table(spark, folder, "url_registry"), read_table(spark, folder, "stored_pages"))


MISSING_DETAIL_PAGES_SQL = """
SELECT num, count(*) AS sightings FROM url_registry r
WHERE NOT EXISTS (SELECT 1 FROM stored_pages p WHERE p.url = 'https://market.example.com/product/' || CAST(r.num AS VARCHAR))
GROUP BY num
"""


def latest_stored_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Newest saved copy of every page with its number of fetches."""
    return ops.latest_pages(read_table(spark, folder, "stored_pages"))


LATEST_STORED_PAGES_SQL = """
SELECT url, arg_max(html, fetched_at) AS html, max(fetched_at) AS fetched_at, count(DISTINCT fetched_at) AS fetches
FROM stored_pages GROUP BY url
"""


def listings_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct extracted listings per stated meeting place (trimmed; missing places as a dash)."""
    posts = read_table(spark, folder, "posts")
    place = text.fill_location(F.regexp_replace(F.col("location"), r"(?U)^\s+|\s+$", ""))
    return posts.groupBy(place.alias("place")).agg(F.count_distinct("id").alias("listings"))


LISTINGS_PER_LOCATION_SQL = r"""
SELECT place, count(DISTINCT id) AS listings FROM (
  SELECT id, coalesce(nullif(regexp_replace(location, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS place FROM posts)
GROUP BY place
"""


SEARCH_FRONTIER_SQL = """
SELECT keyword, b.min_price, b.min_price + 499999 AS max_price, p.page,
       'https://market.example.com/search/' || replace(replace(url_encode(term), '%20', '+'), '~', '%7E')
       || '?page=' || p.page || '&saleYn=SALE_Y&sort=RECENT_SORT&minPrice=' || b.min_price
       || '&maxPrice=' || (b.min_price + 499999) || '&productFilterType=APP' AS url
FROM search_terms,
     (SELECT CAST(unnest(range(0, 3000000, 500000)) AS INTEGER) AS min_price) b,
     (SELECT CAST(unnest(range(1, 126)) AS INTEGER) AS page) p
"""

MISSING_SEARCH_PAGES_SQL = f"""
SELECT * FROM ({SEARCH_FRONTIER_SQL}) f WHERE NOT EXISTS (SELECT 1 FROM stored_pages s WHERE s.url = f.url)
"""
