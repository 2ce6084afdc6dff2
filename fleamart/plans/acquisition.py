"""Acquisition jobs over the page store: result links, listing fields, posts and rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleamart.functions import casts
from fleamart.operators import history, refetch, sellers, sketches
from fleamart.operators import pages as ops
from fleamart.operators import registry as reg_ops
from fleamart.operators.registry import DEFAULT_SITE, Site
from fleamart.session import checkpointed, fresh_work_dir, staged
from fleamart.sources.tables import read_table

POST_COLUMNS = ("id", *ops.POST_FIELDS)


SEARCH_MARKER, LISTING_MARKER = "/search/", "/product/"


def parsed_pages(spark: SparkSession, folder: str, marker: str | None = None) -> DataFrame:
    """Parsed stored pages; with ``marker``, only pages whose url contains it are read and
    parsed (the filter reaches the Parquet scan, before any Python runs)."""
    pages = read_table(spark, folder, "stored_pages")
    if marker:
        pages = pages.where(F.col("url").contains(marker))
    return ops.parse_pages(pages)


def _listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.listing_columns(ops.listing_fetches(parsed_pages(spark, folder, LISTING_MARKER)))


def extract_result_links(spark: SparkSession, folder: str) -> DataFrame:
    """Result-item links of every stored search-page fetch, with their positions."""
    return ops.result_links(parsed_pages(spark, folder, SEARCH_MARKER))


def parse_listing_num(spark: SparkSession, folder: str) -> DataFrame:
    """Listing numbers of result-item links; links that give no number are dropped."""
    return ops.listing_numbers(ops.result_links(parsed_pages(spark, folder, SEARCH_MARKER)))


def extract_article_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of the first article of every listing-page fetch (null without one)."""
    return ops.listing_fetches(parsed_pages(spark, folder, LISTING_MARKER)).select("url", "fetched_at", "article_text")


def split_body_location(spark: SparkSession, folder: str) -> DataFrame:
    """Body and meeting place of every listing-page fetch that has article text."""
    rows = _listing_rows(spark, folder).where(F.col("article_text").isNotNull())
    return rows.select("url", "fetched_at", "context", "location")


def extract_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Title, price label and meta line of every listing-page fetch with an h1."""
    rows = _listing_rows(spark, folder).where(F.col("has_h1"))
    return rows.select("url", "fetched_at", "title", "price_label", "meta_line")


def parse_price_label(spark: SparkSession, folder: str) -> DataFrame:
    """Asking price in won of every fetch with a price label; null when the label is no number."""
    rows = _listing_rows(spark, folder).where(F.col("has_h1") & F.col("price_label").isNotNull())
    return rows.select("url", "fetched_at", "price")


def extract_date_token(spark: SparkSession, folder: str) -> DataFrame:
    """Upload-date token of every fetch with a meta line."""
    rows = _listing_rows(spark, folder).where(F.col("has_h1") & F.col("meta_line").isNotNull())
    return rows.select("url", "fetched_at", "upload_token")


def resolve_relative_date(spark: SparkSession, folder: str) -> DataFrame:
    """Upload tokens resolved into timestamps against each fetch's time."""
    rows = _listing_rows(spark, folder).where(F.col("has_h1") & F.col("meta_line").isNotNull())
    return rows.select("url", "fetched_at", "upload_token", "upload_date")


def extract_image_url(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute image address of every listing-page fetch."""
    return ops.listing_fetches(parsed_pages(spark, folder, LISTING_MARKER)).select("url", "fetched_at", "img_url")


def extract_sold_status(spark: SparkSession, folder: str) -> DataFrame:
    """1 for listing-page fetches whose badge says sold, else 0."""
    return _listing_rows(spark, folder).select("url", "fetched_at", "status")


def reject_unparsable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing-page fetch that cannot become a post, with the first reason it fails."""
    rows = _listing_rows(spark, folder).where(F.col("reject_reason").isNotNull())
    return rows.select("url", "fetched_at", F.col("reject_reason").alias("reason"))


def searched_pages(terms: DataFrame, parsed: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Every frontier URL with the ``links`` and ``fetched_at`` of its latest fetch, null if it was never stored."""
    # Copies of one fetch are identical, so the latest fetch needs no de-duplication first.
    latest = ops.latest_fetch(parsed.where(F.col("url").contains("/search/")), "url", ["links"])
    return reg_ops.search_frontier(terms, site).join(latest, "url", "left")


def harvest_links(terms: DataFrame, parsed: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Registry rows (num, site_name, keyword) from the latest fetch of each frontier URL,
    with the band and page they came from."""
    pages = searched_pages(terms, parsed, site).where(F.col("links").isNotNull())
    links = pages.select("keyword", "min_price", "page", "url", "fetched_at", F.inline("links"))
    num = casts.parse_listing_num(F.col("href"))
    return links.withColumn("num", num).where(F.col("num").isNotNull()).select(
        "num", F.lit(site.label).alias("site_name"), "keyword", "min_price", "page", "url", "pos"
    )


def harvest_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Listing numbers found on the latest stored search page of every frontier URL."""
    terms = read_table(spark, folder, "search_terms")
    return harvest_links(terms, parsed_pages(spark, folder, SEARCH_MARKER)).select("num", "site_name", "keyword")


def latest_listing_pages(parsed: DataFrame) -> DataFrame:
    """Per listing-page URL, the typed fields and reject reason of its latest fetch."""
    rows = ops.listing_columns(parsed.where(F.col("url").contains("/product/")))
    return ops.latest_fetch(rows, "url", [*ops.POST_FIELDS, "reject_reason"])


def posts_and_rejects(registry: DataFrame, parsed: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Registry rows joined to the latest fetch of their listing page, reject reason included."""
    keyed = registry.select("id", "num", reg_ops.detail_url(F.col("num"), site).alias("url"))
    # Staged, so that the registry rows of a listing sighted very often can be split over tasks.
    return keyed.join(staged(latest_listing_pages(parsed), "latest-pages"), "url")


def extract_posts(spark: SparkSession, folder: str) -> DataFrame:
    """A post per registry row from the latest stored fetch of its listing page."""
    registry = read_table(spark, folder, "url_registry")
    joined = posts_and_rejects(registry, parsed_pages(spark, folder, LISTING_MARKER))
    return joined.where(F.col("reject_reason").isNull()).select(*POST_COLUMNS)


def resume_post_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Posts for registry rows whose id has no post yet."""
    registry = read_table(spark, folder, "url_registry")
    done = read_table(spark, folder, "posts").select("id")
    pending = registry.join(done, "id", "left_anti")
    joined = posts_and_rejects(pending, parsed_pages(spark, folder, LISTING_MARKER))
    return joined.where(F.col("reject_reason").isNull()).select(*POST_COLUMNS)


def latest_parsable_listings(registry: DataFrame, parsed: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per registry listing number, the fields of its latest parsable page fetch and that fetch time."""
    nums = registry.select("num").distinct().withColumn("url", reg_ops.detail_url(F.col("num"), site))
    listing = parsed.where(F.col("url").contains("/product/"))
    rows = ops.listing_columns(listing).where(F.col("reject_reason").isNull())
    latest = ops.latest_fetch(rows, "url", list(ops.POST_FIELDS))
    return nums.join(latest, "url").select("num", *ops.POST_FIELDS, "fetched_at")


def merge_latest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registry listing with the state of its latest parsable stored page."""
    return latest_parsable_listings(read_table(spark, folder, "url_registry"), parsed_pages(spark, folder, LISTING_MARKER))


def time_to_sell(spark: SparkSession, folder: str) -> DataFrame:
    """First sighting, first sold sighting and hours between them per listing."""
    rows = _listing_rows(spark, folder).withColumn("num", ops.listing_num_of_url(F.col("url")))
    rows = rows.where(F.col("num").isNotNull())
    out = rows.groupBy("num").agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.min("fetched_at").alias("first_seen"),
        F.min(F.when(F.col("status") == 1, F.col("fetched_at"))).alias("first_sold"),
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("first_seen"), F.col("first_sold")) / F.lit(3_600_000_000.0)
    return out.withColumn("hours_to_sold", hours)


def price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Every price cut between consecutive priced fetches of a listing page."""
    rows = _listing_rows(spark, folder).withColumn("num", ops.listing_num_of_url(F.col("url")))
    priced = rows.where(F.col("num").isNotNull() & F.col("has_h1") & F.col("price").isNotNull())
    # Kept, as the step below reads these rows twice and would parse every page again.
    priced = checkpointed(priced.select("num", "fetched_at", "price"))
    with_prev = ops.previous_in_order(priced, "num", "fetched_at", "price", F.to_date("fetched_at"))
    drops = with_prev.where(F.col("price") < F.col("previous_price"))
    return drops.select("num", "fetched_at", "previous_price", "price")


def accepted_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct fetch of a listing page that can become a post, with its listing number."""
    return ops.accepted_listings(_listing_rows(spark, folder))


STATE_FIELDS = ["title", "context", "price", "location", "status", "img_url"]


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that a listing's page has shown, with the period in which it was valid.

    Shows when sellers cut prices, reword their text or take a sale back, without reading pages again.
    """
    periods = history.state_periods(accepted_fetches(spark, folder), "num", "fetched_at", STATE_FIELDS, F.to_date("fetched_at"))
    return periods.select("num", "valid_from", "valid_to", F.col("rows").alias("fetches"), *STATE_FIELDS)


def seller_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: listings, repeated texts, dealer wording and sales, to tell dealers from private sellers.

    The latest page of each listing that can become a post tells its text and status.
    """
    pages = read_table(spark, folder, "stored_pages").where(F.col("url").contains(SEARCH_MARKER))
    latest = ops.latest_fetch(accepted_fetches(spark, folder), "num", ["title", "context", "status"])
    return sellers.seller_profiles(sellers.listing_sellers(pages), latest)


def harvest_band_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per search keyword and price band: result pages stored, registry rows they give and
    distinct listing numbers, from the latest fetch of each frontier URL. Blocked and empty
    pages count as stored, and a band without any page has zeros.

    Shows which bands are exhausted before their last page and which keep yielding,
    so the band width and page depth of the crawl can be tuned.
    """
    terms = read_table(spark, folder, "search_terms")
    pages = searched_pages(terms, parsed_pages(spark, folder, SEARCH_MARKER))
    rows = pages.select("keyword", "min_price", F.when(F.col("fetched_at").isNotNull(), F.col("url")).alias("url"), F.inline_outer("links"))
    return rows.withColumn("num", casts.parse_listing_num(F.col("href"))).groupBy("keyword", "min_price").agg(
        F.count_distinct("url").alias("pages"),
        F.count("num").alias("sightings"),
        F.count_distinct("num").alias("listings"),
    ).select("keyword", "min_price", (F.col("min_price") + (DEFAULT_SITE.band_width - 1)).alias("max_price"), "pages", "sightings", "listings")


def listing_refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """All stored listings in the order to fetch them again: those whose price or status changes most often first."""
    return refetch.refetch_priorities(accepted_fetches(spark, folder))


def band_truncation(spark: SparkSession, folder: str) -> DataFrame:
    """Search bands of full crawls whose last result page still shows listings that none of their other pages has.

    Such a band has more results than a search can show, so it should be cut into narrower ones.
    """
    crawls = read_table(spark, folder, "search_crawls").where(F.col("url").contains(SEARCH_MARKER))
    links = harvest_links(read_table(spark, folder, "search_terms"), ops.parse_pages(crawls))
    on_last = F.col("page") == DEFAULT_SITE.pages
    # One row for each listing of a band first, so that neither a long band nor a sponsored listing fills a task.
    shown = links.groupBy("keyword", "min_price", "num").agg(F.max(on_last).alias("_last"), F.min(on_last).alias("_new"))
    bands = shown.groupBy("keyword", "min_price").agg(
        F.count_if("_last").alias("last_page_listings"), F.count_if("_new").alias("new_listings"), F.count(F.lit(1)).alias("band_listings")
    )
    max_price = (F.col("min_price") + (DEFAULT_SITE.band_width - 1)).alias("max_price")
    return bands.where(F.col("new_listings") > 0).select("keyword", "min_price", max_price, "last_page_listings", "new_listings", "band_listings")


def add_daily_sketches(spark: SparkSession, folder: str, store: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Append to ``store`` a sketch of the listings that each keyword's search pages showed on each day.

    Only pages fetched from ``first`` to ``last`` are read, so a daily run reads that day alone.
    ``operators.sketches`` merges the stored sketches; a day that is added twice counts once.
    """
    found = None
    for table in ("stored_pages", "search_crawls"):
        pages = read_table(spark, folder, table).where(F.col("url").contains(SEARCH_MARKER))
        if first:
            pages = pages.where(F.col("fetched_at") >= F.lit(first).cast("timestamp_ntz"))
        if last:
            pages = pages.where(F.col("fetched_at") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
        links = ops.parse_pages(pages).select("url", F.to_date("fetched_at").alias("day"), F.inline("links"))
        found = links if found is None else found.unionByName(links)
    numbers = found.select("url", "day", casts.parse_listing_num(F.col("href")).alias("num")).where(F.col("num").isNotNull())
    frontier = reg_ops.search_frontier(read_table(spark, folder, "search_terms")).select("url", "keyword")
    sketches.daily_sketches(numbers.join(frontier, "url"), "keyword", "day", "num").write.mode("append").parquet(store)


def daily_listing_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword and day, about how many distinct listings its search pages showed on that day and in the 7 and 30 days up to it.

    Counted from stored daily sketches, without reading pages again.
    """
    store = fresh_work_dir(spark, "daily-sketches")
    add_daily_sketches(spark, folder, store)
    daily = sketches.merged(spark.read.parquet(store), "keyword", "day")
    return sketches.trailing_counts(daily, "keyword", "day", {"listings_1d": 1, "listings_7d": 7, "listings_30d": 30})
