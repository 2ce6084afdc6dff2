"""URL registry and search frontier operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Site:
    """A marketplace: its address, registry label and search layout."""

    base_url: str = "https://market.example.com"
    label: str = "MarketSite"
    band_width: int = 500_000
    price_ceiling: int = 3_000_000
    pages: int = 125

    @property
    def product_prefix(self) -> str:
        return self.base_url + "/product/"

    @property
    def search_prefix(self) -> str:
        return self.base_url + "/search/"


DEFAULT_SITE = Site()


def form_encode(term: Column) -> Column:
    """UTF-8 form encoding: letters, digits, ``-``, ``_`` and ``.`` stay, space becomes ``+``,
    every other byte becomes upper-case ``%XX``."""
    return F.replace(F.url_encode(term), F.lit("*"), F.lit("%2A"))


def search_frontier(terms: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Every search-result URL per search term: price bands of ``band_width`` times pages.

    Bands and pages come from ``sequence`` generators, so the frontier is built
    per term row without any join.
    """
    bands = F.sequence(F.lit(0), F.lit(site.price_ceiling - 1), F.lit(site.band_width))
    pages = F.sequence(F.lit(1), F.lit(site.pages))
    df = terms.select(
        "keyword",
        form_encode(F.col("term")).alias("_t"),
        F.explode(bands).alias("min_price"),
    ).select("keyword", "_t", "min_price", F.explode(pages).alias("page"))
    url = F.format_string(
        site.search_prefix + "%s?page=%d&saleYn=SALE_Y&sort=RECENT_SORT&minPrice=%d&maxPrice=%d&productFilterType=APP",
        F.col("_t"),
        F.col("page"),
        F.col("min_price"),
        F.col("min_price") + (site.band_width - 1),
    )
    return df.select(
        "keyword",
        F.col("min_price").cast("int").alias("min_price"),
        (F.col("min_price") + (site.band_width - 1)).cast("int").alias("max_price"),
        F.col("page").cast("int").alias("page"),
        url.alias("url"),
    )


def detail_url(num: Column, site: Site = DEFAULT_SITE) -> Column:
    return F.concat(F.lit(site.product_prefix), num.cast("string"))


def detail_urls(registry: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    return registry.select("id", detail_url(F.col("num"), site).alias("url"))


def listings_per_keyword(registry: DataFrame) -> DataFrame:
    return registry.groupBy("keyword").agg(
        F.count_distinct("num").alias("listings"), F.count(F.lit(1)).alias("sightings")
    )


def approx_listings_per_keyword(registry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimate per keyword (relative standard deviation ``rsd``)."""
    return registry.groupBy("keyword").agg(
        F.approx_count_distinct("num", rsd).cast("double").alias("approx_listings"),
        F.count(F.lit(1)).alias("sightings"),
    )


def dedup_registry(registry: DataFrame) -> DataFrame:
    return registry.groupBy("num", "site_name", "keyword").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("sightings")
    )


def missing_detail_pages(registry: DataFrame, pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Registry listings with no stored listing page, with their sighting counts."""
    per_num = registry.groupBy("num").agg(F.count(F.lit(1)).alias("sightings"))
    stored = pages.select("url").where(F.col("url").startswith(site.product_prefix)).distinct()
    keyed = per_num.withColumn("url", detail_url(F.col("num"), site))
    return keyed.join(stored, "url", "left_anti").select("num", "sightings")


def missing_search_pages(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    stored = pages.select("url").distinct()
    return frontier.join(stored, "url", "left_anti").select("keyword", "min_price", "max_price", "page", "url")


def latest_pages(pages: DataFrame) -> DataFrame:
    """Most recent copy of each page with its number of distinct fetch times.

    ``max_by`` keeps the newest html while aggregating partially on the map side,
    so a page fetched very often does not gather all its copies in one task. Fetch times
    are counted apart from it, so that the html is shuffled once.
    """
    latest = pages.groupBy("url").agg(F.max_by("html", "fetched_at").alias("html"), F.max("fetched_at").alias("fetched_at"))
    fetches = pages.select(F.col("url").alias("_url"), "fetched_at").distinct().groupBy("_url").agg(F.count("fetched_at").alias("fetches"))
    return latest.join(fetches, F.col("url").eqNullSafe(F.col("_url"))).select("url", "html", "fetched_at", "fetches")
