"""Page extraction on small stored pages built here (made-up listings for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from fleamart.functions import html_fields
from fleamart.operators import pages as ops
from fleamart.operators import registry
from fleamart.plans import acquisition as acq

SEARCH_PAGE = """<html><head><style>.x{}</style></head><body><main><div class="w-full text"><ul class="grid gap-2">
  <li><a href="/product/101">a</a><a href="/product/999">second anchor</a></li>
  <li><a href="https://ads.example.com/x">advert</a></li>
  <li>no anchor</li>
  <li><a href="/product/102?x=1&amp;y=2">b</a></li>
  <li><a href="/product/103">c</a></li>
</ul></div></main></body></html>"""

BLOCKED_PAGE = "<html><body><main><div class='flex'>blocked</div></main></body></html>"

LISTING_PAGE = """<html><head><script>var x = "<p>not text</p>";</script></head><body>
<div class="col-span-1"><img src="/images/101.jpg"><div class="absolute top-0"> 판매완료 </div></div>
<div><div><div><h1>아이폰 14 프로 256GB</h1></div><div>1,250,000원</div><div>3일 전 · 조회 12</div></div></div>
<article><p>배터리 효율 87% &amp; 깨끗</p><div>거래희망지역</div><div>역삼동</div></article><footer>신고</footer></body></html>"""

UNCLOSED_PAGE = """<html><body><div class="col-span-1"><img src="https://img.example.com/7.jpg"><div class="absolute">예약중</div></div>
<div><div><div><h1>아이폰13</h1></div><div>무료나눔</div><div>2024-03-15 · 조회 3</div></div></div>
<article><p>본문</p><footer>신고</footer></body></html>"""

NO_ARTICLE_PAGE = "<html><body><div><div><h1>t</h1></div><div>1원</div><div>1일 전</div></div></body></html>"
H2_PAGE = "<html><body><div><div><h2>t</h2></div><div>1원</div></div><article>x</article></body></html>"
SHORT_PAGE = "<html><body><div><div><h1>t</h1></div><div>1원</div></div><article>x</article></body></html>"
BAD_DAYS_PAGE = "<html><body><div><div><h1>t</h1></div><div>1원</div><div>일주일 전 · 조회 1</div></div><article>x</article></body></html>"

SITE = "https://market.example.com"
T0 = dt.datetime(2024, 8, 10, 12, 0, 0)


def test_text_rules():
    root = html_fields.parse(LISTING_PAGE)
    fields = html_fields.listing_fields(root, SITE + "/product/101")
    assert fields["article_text"] == "배터리 효율 87% & 깨끗\n거래희망지역\n역삼동"
    assert fields["header_text"] == "아이폰 14 프로 256GB\n1,250,000원\n3일 전 · 조회 12"
    assert fields["img_url"] == SITE + "/images/101.jpg"
    assert fields["badge"] == "판매완료"
    unclosed = html_fields.listing_fields(html_fields.parse(UNCLOSED_PAGE), SITE + "/product/7")
    assert unclosed["article_text"] == "본문\n신고"


def test_result_links():
    links = html_fields.result_links(html_fields.parse(SEARCH_PAGE))
    assert links == [(0, "/product/101"), (1, "https://ads.example.com/x"), (3, "/product/102?x=1&y=2"), (4, "/product/103")]
    assert html_fields.result_links(html_fields.parse(BLOCKED_PAGE)) is None


def _pages(spark):
    rows = [
        (SITE + "/search/x?page=1", SEARCH_PAGE, T0),
        (SITE + "/search/x?page=1", SEARCH_PAGE, T0),
        (SITE + "/search/x?page=2", BLOCKED_PAGE, T0),
        (SITE + "/product/101", LISTING_PAGE, T0),
        (SITE + "/product/101", LISTING_PAGE.replace("1,250,000", "1,300,000").replace("판매완료", ""), T0 - dt.timedelta(days=2)),
        (SITE + "/product/7", UNCLOSED_PAGE, T0),
        (SITE + "/product/8", NO_ARTICLE_PAGE, T0),
        (SITE + "/product/9", H2_PAGE, T0),
        (SITE + "/product/10", SHORT_PAGE, T0),
        (SITE + "/product/11", BAD_DAYS_PAGE, T0),
        (SITE + "/product/12", "<<<not html at all", T0),
    ]
    return spark.createDataFrame(rows, "url string, html string, fetched_at timestamp_ntz")


def test_links_and_numbers(spark):
    parsed = ops.parse_pages(_pages(spark))
    links = ops.result_links(parsed)
    assert links.count() == 4
    nums = sorted(r.num for r in ops.listing_numbers(links).collect())
    assert nums == [101, 103]


def test_rejects_and_fields(spark):
    rows = ops.listing_columns(ops.listing_fetches(ops.parse_pages(_pages(spark))))
    got = {r.url.rsplit("/", 1)[1]: r for r in rows.where(F.col("fetched_at") == T0).collect()}
    assert got["101"].reject_reason is None
    assert (got["101"].title, got["101"].price, got["101"].status) == ("아이폰 14 프로 256GB", 1250000, 1)
    assert (got["101"].context, got["101"].location) == ("배터리 효율 87% & 깨끗\n", "\n역삼동")
    assert got["101"].upload_date == T0 - dt.timedelta(days=3)
    assert got["7"].reject_reason == "bad_price" and got["7"].location is None and got["7"].status == 0
    assert got["8"].reject_reason == "no_article"
    assert got["9"].reject_reason == "no_title"
    assert got["10"].reject_reason == "short_header"
    assert got["11"].reject_reason == "bad_day_count"
    assert got["12"].reject_reason == "no_article"


def test_posts_follow_latest_fetch(spark):
    registry = spark.createDataFrame(
        [(1, 101, "MarketSite", "k"), (2, 101, "MarketSite", "k"), (3, 8, "MarketSite", "k"), (4, 555, "MarketSite", "k")],
        "id long, num long, site_name string, keyword string",
    )
    joined = acq.posts_and_rejects(registry, ops.parse_pages(_pages(spark)))
    posts = joined.where(F.col("reject_reason").isNull()).select(*acq.POST_COLUMNS).orderBy("id").collect()
    assert [(p.id, p.price, p.status) for p in posts] == [(1, 1250000, 1), (2, 1250000, 1)]
    rejects = joined.where(F.col("reject_reason").isNotNull()).collect()
    assert [(r.id, r.reject_reason) for r in rejects] == [(3, "no_article")]


def test_price_drops_across_buckets(spark):
    rows = [(5, T0 + dt.timedelta(hours=h), p) for h, p in [(0, 100), (1, 90), (30, 95), (50, 80), (51, 80), (80, 70)]]
    df = spark.createDataFrame(rows, "num long, fetched_at timestamp_ntz, price long")
    out = ops.previous_in_order(df, "num", "fetched_at", "price", F.to_date("fetched_at"))
    got = sorted((r.fetched_at, r.previous_price) for r in out.collect())
    assert [p for _, p in got] == [None, 100, 90, 95, 80, 80]


def test_sell_times_and_price_drops_match_per_fetch_rows(spark, sf001):
    import re as _re

    def num_of(url):
        m = _re.fullmatch(r"https://market\.example\.com/product/([0-9]+)", url)
        return int(m.group(1)) if m else None

    fetches = {}
    for r in acq.extract_sold_status(spark, sf001).collect():
        n = num_of(r.url)
        if n is not None:
            fetches.setdefault(n, []).append((r.fetched_at, r.status))
    want_sell = {}
    for n, rows in fetches.items():
        seen = min(t for t, _ in rows)
        sold = min((t for t, s in rows if s == 1), default=None)
        hours = None if sold is None else (sold - seen).total_seconds() / 3600
        want_sell[n] = (len({t for t, _ in rows}), seen, sold, hours)
    got_sell = {r.num: (r.fetches, r.first_seen, r.first_sold, r.hours_to_sold) for r in acq.time_to_sell(spark, sf001).collect()}
    assert got_sell.keys() == want_sell.keys()
    for n, (f, seen, sold, hours) in want_sell.items():
        g = got_sell[n]
        assert g[:3] == (f, seen, sold)
        assert (g[3] is None and hours is None) or abs(g[3] - hours) < 1e-9

    priced = {}
    for r in acq.parse_price_label(spark, sf001).collect():
        n = num_of(r.url)
        if n is not None and r.price is not None:
            priced.setdefault(n, []).append((r.fetched_at, r.price))
    want_drops = set()
    for n, rows in priced.items():
        rows.sort()
        for (_, before), (t, now) in zip(rows, rows[1:]):
            if now < before:
                want_drops.add((n, t, before, now))
    got_drops = {(r.num, r.fetched_at, r.previous_price, r.price) for r in acq.price_drops(spark, sf001).collect()}
    assert got_drops == want_drops and want_drops


def test_unknown_declarations_are_skipped():
    for odd in ("<![bad x]>", "<![if IE]>", "<![endif]>", "<![x", "<![CDATA[y]]>"):
        page = LISTING_PAGE.replace("<footer>", odd + "<footer>")
        assert html_fields.listing_fields(html_fields.parse(page), SITE)["article_text"] == "배터리 효율 87% & 깨끗\n거래희망지역\n역삼동"
    links = html_fields.result_links(html_fields.parse(SEARCH_PAGE.replace("<main>", "<![bad x]><main>")))
    assert [href for _, href in links][0] == "/product/101" and len(links) == 4


def test_an_empty_header_block_has_no_lines(spark):
    page = "<html><body><div><div><h1></h1></div></div><article>x</article></body></html>"
    stored = spark.createDataFrame([(SITE + "/product/1", page, T0)], "url STRING, html STRING, fetched_at TIMESTAMP_NTZ")
    row = ops.listing_columns(ops.listing_fetches(ops.parse_pages(stored))).first()
    assert (row.has_h1, row.title, row.price_label, row.meta_line, row.reject_reason) == (True, None, None, None, "short_header")


def test_band_yield_counts_pages_without_results(spark, tmp_path):
    terms = spark.createDataFrame([("k", "x")], "keyword STRING, term STRING")
    urls = [r.url for r in registry.search_frontier(terms).where("min_price < 1000000").orderBy("min_price", "page").collect()]
    rows = [(urls[0], SEARCH_PAGE, T0), (urls[1], BLOCKED_PAGE, T0), (urls[125], BLOCKED_PAGE, T0)]
    terms.write.parquet(str(tmp_path / "search_terms.parquet"))
    spark.createDataFrame(rows, "url STRING, html STRING, fetched_at TIMESTAMP_NTZ").write.parquet(str(tmp_path / "stored_pages.parquet"))
    found = {r.min_price: (r.pages, r.sightings, r.listings) for r in acq.harvest_band_yield(spark, str(tmp_path)).collect()}
    assert found == {0: (2, 2, 2), 500_000: (1, 0, 0)} | {low: (0, 0, 0) for low in range(1_000_000, 3_000_000, 500_000)}
