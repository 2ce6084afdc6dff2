"""Extraction from stored pages: search-result links and listing-page fields.

Every stored page is parsed once, inside the tasks that scan it, by
``mapInArrow`` over Arrow batches; only the extracted fields, never the html,
cross a shuffle afterwards. All typing is done with built-in expressions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleamart.functions import casts, dates, html_fields
from fleamart.functions import patterns as P
from fleamart.operators.registry import DEFAULT_SITE, Site, detail_url

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField(
            "links",
            T.ArrayType(T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("href", T.StringType())])),
        ),
        T.StructField("article_text", T.StringType()),
        T.StructField("has_h1", T.BooleanType()),
        T.StructField("header_text", T.StringType()),
        T.StructField("img_url", T.StringType()),
        T.StructField("badge", T.StringType()),
    ]
)

_LINKS_TYPE = pa.list_(pa.struct([("pos", pa.int32()), ("href", pa.string())]))
_LISTING_KEYS = ("article_text", "has_h1", "header_text", "img_url", "badge")


def _page_fields(url: str, html: str, search_marker: str, listing_marker: str) -> tuple[list | None, dict]:
    """Result links (search pages) and listing fields (listing pages) of one page."""
    root = html_fields.parse(html)
    links = html_fields.result_links(root) if search_marker in url else None
    return links, html_fields.listing_fields(root, url) if listing_marker in url else dict.fromkeys(_LISTING_KEYS)


def _parse_batches(batches, search_marker: str, listing_marker: str):
    for batch in batches:
        urls = batch.column("url").to_pylist()
        htmls = batch.column("html").to_pylist()
        links, fields = [], {k: [] for k in _LISTING_KEYS}
        for url, html in zip(urls, htmls):
            try:
                found, listing = _page_fields(url, html or "", search_marker, listing_marker)
            except Exception:
                # A page that cannot be read counts as an empty page and is rejected later.
                found, listing = _page_fields(url, "", search_marker, listing_marker)
            links.append(found)
            for k in _LISTING_KEYS:
                fields[k].append(listing[k])
        link_values = [None if ls is None else [{"pos": p, "href": h} for p, h in ls] for ls in links]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("url"),
                batch.column("fetched_at"),
                pa.array(link_values, type=_LINKS_TYPE),
                pa.array(fields["article_text"], type=pa.string()),
                pa.array(fields["has_h1"], type=pa.bool_()),
                pa.array(fields["header_text"], type=pa.string()),
                pa.array(fields["img_url"], type=pa.string()),
                pa.array(fields["badge"], type=pa.string()),
            ],
            names=[f.name for f in PARSED_SCHEMA.fields],
        )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Raw fields of each stored page row: links of search pages, fields of listing pages.

    Exact repeated rows (equal url and fetch time) are parsed like any other and
    collapse afterwards on the small extracted fields.
    """
    marker_search, marker_listing = "/search/", "/product/"
    return pages.select("url", "html", "fetched_at").mapInArrow(
        lambda it: _parse_batches(it, marker_search, marker_listing), PARSED_SCHEMA
    )


def distinct_fetches(parsed: DataFrame) -> DataFrame:
    """One row per (url, fetched_at); rows equal in both are copies of one fetch."""
    return parsed.dropDuplicates(["url", "fetched_at"])


def search_fetches(parsed: DataFrame) -> DataFrame:
    return distinct_fetches(parsed.where(F.col("url").contains("/search/")))


def listing_fetches(parsed: DataFrame) -> DataFrame:
    return distinct_fetches(parsed.where(F.col("url").contains("/product/")))


def result_links(parsed: DataFrame) -> DataFrame:
    """(url, fetched_at, pos, href) for every linked result item of every search fetch."""
    return search_fetches(parsed).select("url", "fetched_at", F.inline("links"))


def listing_numbers(links: DataFrame) -> DataFrame:
    num = casts.parse_listing_num(F.col("href"))
    return links.select("url", "fetched_at", "pos", num.alias("num")).where(F.col("num").isNotNull())


def header_lines(header_text: Column) -> Column:
    """Lines of a header block; null if it has none."""
    return F.when(header_text != "", F.split(header_text, "\n"))


def listing_columns(df: DataFrame) -> DataFrame:
    """Typed listing fields and the first reason, if any, a fetch cannot become a post.

    Adds title, price_label, meta_line, context, location, price, upload_token,
    upload_date, status and reject_reason to rows of parsed listing fetches. The
    fields are derived in stages, so each split and token is computed once per row.
    """
    lines = df.withColumns(
        {
            "_lines": header_lines(F.col("header_text")),
            "_pieces": F.split(F.col("article_text"), P.LOCATION_MARKER, -1),
        }
    )
    fields = lines.withColumns(
        {
            "title": F.get("_lines", 0),
            "price_label": F.get("_lines", 1),
            "meta_line": F.get("_lines", 2),
            "context": F.get("_pieces", 0),
            "location": F.get("_pieces", 1),
            "_line_count": F.coalesce(F.size("_lines"), F.lit(0)),
        }
    ).drop("_lines", "_pieces")
    typed = fields.withColumns(
        {
            "price": casts.parse_price_label(F.col("price_label")),
            "upload_token": dates.extract_date_token(F.col("meta_line")),
            "status": F.coalesce(F.col("badge") == P.SOLD_BADGE, F.lit(False)).cast("int"),
        }
    )
    reason = (
        F.when(F.col("article_text").isNull(), F.lit("no_article"))
        .when(~F.col("has_h1"), F.lit("no_title"))
        .when(F.col("_line_count") < 3, F.lit("short_header"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(dates.day_count_is_bad(F.col("upload_token")), F.lit("bad_day_count"))
    )
    return typed.withColumns(
        {
            "upload_date": dates.resolve_relative_date(F.col("upload_token"), F.col("fetched_at")),
            "reject_reason": reason,
        }
    ).drop("_line_count")


POST_FIELDS = ("title", "context", "price", "upload_date", "location", "status", "img_url", "upload_token")


def listing_num_of_url(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Listing number of a listing-page address ``<site>/product/<num>``; null for other pages."""
    pattern = "^" + site.product_prefix.replace(".", "\\.") + "([0-9]+)$"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1).try_cast("long"))


def accepted_listings(rows: DataFrame) -> DataFrame:
    """Rows of ``listing_columns`` that can become a post, with their listing number ``num``.

    Numbers with leading zeros are other pages and are left out.
    """
    accepted = rows.where(F.col("reject_reason").isNull()).withColumn("num", listing_num_of_url(F.col("url")))
    return accepted.where(F.col("url") == detail_url(F.col("num")))


def latest_fetch(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key, the fields of the row with the greatest fetched_at, and that fetched_at.

    ``max_by`` over a struct aggregates partially before the shuffle, so a page
    fetched very many times never gathers all its fetches in one task.
    """
    latest = F.max_by(F.struct(*fields), F.col("fetched_at"))
    return df.groupBy(key).agg(latest.alias("_latest"), F.max("fetched_at").alias("fetched_at")).select(
        key, "_latest.*", "fetched_at"
    )


def previous_in_order(df: DataFrame, key: str, order: str, value: str, bucket: Column) -> DataFrame:
    """Add ``previous_<value>``: the value of the preceding row of the same key by ``order``.

    Rows are windowed per (key, bucket), and each bucket's first row takes the last
    value of the key's preceding bucket from a table with one row per (key, bucket).
    A key with a very large share of the rows is thus spread over many tasks.
    """
    prev_name = f"previous_{value}"
    b = df.withColumn("_bucket", bucket)
    inner = F.lag(value).over(Window.partitionBy(key, "_bucket").orderBy(order))
    first_in_bucket = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(order)) == 1
    last = b.groupBy(key, "_bucket").agg(F.max_by(value, order).alias("_last"))
    carried = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
    b = b.withColumns({"_inner": inner, "_first": first_in_bucket})
    joined = b.join(carried.select(key, "_bucket", "_carry"), [key, "_bucket"])
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_inner"))
    return joined.withColumn(prev_name, prev).drop("_bucket", "_inner", "_first", "_carry")
