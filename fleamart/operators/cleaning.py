"""Cleaning of raw market exports: typing, filters and de-duplication.

Filters run before de-duplication: the order changes which copy of a text
survives, so it is part of the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleamart.functions import casts, dates
from fleamart.functions import patterns as P

LISTING_COLUMNS = ("id", "title", "context", "price", "upload_date", "location", "status", "img_url")

# Column only one market exports; it is dropped before the union.
MARKET_SPECIFIC_COLUMNS = ("condition",)


@dataclass(frozen=True)
class PriceRange:
    """Plausible asking prices for a phone in won, inclusive. The floor removes case listings."""

    lo: int = 200_000
    hi: int = 3_000_000


DEFAULT_PRICE_RANGE = PriceRange()


def drop_source_columns(df: DataFrame) -> DataFrame:
    return df.drop(*MARKET_SPECIFIC_COLUMNS)


def union_markets(frames: Sequence[DataFrame]) -> DataFrame:
    """Positional UNION ALL of market exports, under the first export's column names."""
    frames = [drop_source_columns(f) for f in frames]
    names = frames[0].columns
    aligned = [f.toDF(*names) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), aligned)


def listing_rows(raw: DataFrame) -> DataFrame:
    """The eight common listing columns of an export table that carries a ``market`` column."""
    return raw.select(*LISTING_COLUMNS)


def has_dealer_wording(context: Column) -> Column:
    return reduce(lambda a, b: a | b, [context.contains(w) for w in P.DEALER_WORDS])


def is_private_post(context: Column) -> Column:
    """Body present and free of dealer wording; a null body is not a private post."""
    return context.isNotNull() & ~has_dealer_wording(context)


def in_price_range(price: Column, price_range: PriceRange = DEFAULT_PRICE_RANGE) -> Column:
    return price.between(price_range.lo, price_range.hi)


def type_listing_columns(df: DataFrame) -> DataFrame:
    """Encode and parse the upload date; cast price and status leniently to INT."""
    return df.withColumns(
        {
            "upload_date": dates.parse_export_date(dates.encode_partial_date(F.col("upload_date"))),
            "price": casts.lenient_int(F.col("price")),
            "status": casts.lenient_int(F.col("status")),
        }
    )


def typed_posts(posts: DataFrame) -> DataFrame:
    """Extracted posts in the columns and types of ``type_listing_columns``. Prices beyond INT become null."""
    return posts.withColumns(
        {"id": F.col("id").cast("string"), "upload_date": F.to_date("upload_date"), "price": F.col("price").try_cast("int")}
    ).select(*LISTING_COLUMNS)


def filter_listings(df: DataFrame, price_range: PriceRange = DEFAULT_PRICE_RANGE) -> DataFrame:
    """Keep dated, private posts priced in range (typed columns expected)."""
    return df.where(
        F.col("upload_date").isNotNull()
        & is_private_post(F.col("context"))
        & in_price_range(F.col("price"), price_range)
    )


# Which copy of a (title, context) text survives: latest date, lowest price, then the
# smallest remaining values, nulls last. Always a copy a plain distinct could keep.
def preference() -> list[Column]:
    return [
        F.col("upload_date").desc_nulls_last(),
        F.col("price").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("img_url").asc_nulls_last(),
        F.col("location").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
    ]


def keep_preferred_copy(df: DataFrame) -> DataFrame:
    """One row per exact (title, context), nulls equal, by ``preference()``.

    ``row_number() = 1`` plans a group limit before the shuffle as well as after it,
    so a text repeated in a large share of rows reaches the reducer as at most one
    row per map task.
    """
    w = Window.partitionBy("title", "context").orderBy(*preference())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def clean_listings(listings: DataFrame, price_range: PriceRange = DEFAULT_PRICE_RANGE) -> DataFrame:
    """Typed, filtered and de-duplicated listings in the eight listing columns."""
    typed = filter_listings(type_listing_columns(listings.select(*LISTING_COLUMNS)), price_range)
    return keep_preferred_copy(typed).select(*LISTING_COLUMNS)


def text_copies(raw: DataFrame) -> DataFrame:
    """Per exact (title, context): copies (rows), listings (distinct market, id), markets.

    Rows are first counted per (title, context, market, id), so each long text is
    shuffled once, spread by listing even when one text fills a large share of rows;
    the second aggregation then works on one row per listing. The set of markets per
    text is bounded by the handful of export sources, so it is collected directly.
    """
    per_listing = raw.groupBy("title", "context", "market", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_listing.groupBy("title", "context").agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("listings"),
        F.size(F.collect_set("market")).cast("long").alias("markets"),
    )


def filter_stage_counts(raw: DataFrame, price_range: PriceRange = DEFAULT_PRICE_RANGE) -> DataFrame:
    """Per market: rows, and the rows each filter removes in order, and the rows kept."""
    typed = type_listing_columns(raw)
    dated = F.col("upload_date").isNotNull()
    private = is_private_post(F.col("context"))
    priced = F.coalesce(in_price_range(F.col("price"), price_range), F.lit(False))
    as_count = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    return typed.groupBy("market").agg(
        F.count(F.lit(1)).alias("rows"),
        as_count(~dated).alias("date_dropped"),
        as_count(dated & ~private).alias("dealer_dropped"),
        as_count(dated & private & ~priced).alias("price_dropped"),
        as_count(dated & private & priced).alias("kept"),
    )
