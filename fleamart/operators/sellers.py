"""Sellers of listings, read from the links of search pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleamart.functions import casts, html_fields
from fleamart.operators.cleaning import has_dealer_wording


def listing_sellers(pages: DataFrame) -> DataFrame:
    """Distinct (seller, num) of all result items on search pages that link to a listing and a seller."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [item for page in batch.column(0).to_pylist() for item in html_fields.result_sellers(html_fields.parse(page or ""))]
            yield pa.RecordBatch.from_arrays([pa.array([i[0] for i in items], pa.string()), pa.array([i[1] for i in items], pa.int64())], ["href", "seller"])

    items = pages.select("html").mapInArrow(read, "href STRING, seller BIGINT")
    return items.select("seller", casts.parse_listing_num(F.col("href")).alias("num")).where("num IS NOT NULL").distinct()


def seller_profiles(sellers: DataFrame, listings: DataFrame) -> DataFrame:
    """Per seller: listings, and of those with a row in ``listings`` their texts, dealer adverts and sales.

    ``listings`` has one row per num with title, context and status. Rows are summed up per
    seller and text first, so a seller with very many listings is spread over tasks.
    """
    text = F.sha2(F.concat(F.char_length("title").cast("string"), F.lit(":"), F.col("title"), F.col("context")), 256)
    known = listings.select("num", text.alias("text"), has_dealer_wording(F.col("context")).cast("long").alias("dealer"), "status")
    by_text = sellers.join(known, "num", "left").groupBy("seller", "text")
    parts = by_text.agg(F.count(F.lit(1)).alias("n"), F.sum("dealer").alias("dealer"), F.sum("status").alias("sold"))
    return parts.groupBy("seller").agg(
        F.sum("n").alias("listings"),
        F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col("n"))), F.lit(0)).alias("parsed_listings"),
        F.count("text").alias("texts"),
        F.coalesce(F.sum("dealer"), F.lit(0)).alias("dealer_listings"),
        F.coalesce(F.sum("sold"), F.lit(0)).alias("sold_listings"),
    )
