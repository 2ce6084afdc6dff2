"""Malformed pages, old dates, clock changes and hand-built fetch histories (all pages are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleamart.functions import catalogue, dates
from fleamart.operators.registry import latest_pages
from fleamart.plans import acquisition, registry
from fleamart.session import checkpoint_root

SITE = "https://market.example.com"


def listing(num, price="1,000원", body="<p>본문</p>", src="/a.jpg", token="3일 전"):
    head = f'<div class="col-span-1"><img src="{src}"></div><div><div><div><h1>글 {num}</h1></div><div>{price}</div><div>{token} · 조회 1</div></div></div>'
    return f"{SITE}/product/{num}", f"<html><body>{head}<article>{body}</article></body></html>"


def tables(spark, folder, pages, registry_rows, posts=()):
    spark.createDataFrame(pages, "url STRING, html STRING, fetched_at TIMESTAMP_NTZ").write.parquet(f"{folder}/stored_pages.parquet")
    spark.createDataFrame(registry_rows, "id LONG, num LONG, site_name STRING, keyword STRING").write.parquet(f"{folder}/url_registry.parquet")
    schema = "id LONG, title STRING, context STRING, price LONG, upload_date TIMESTAMP_NTZ, location STRING, status INT, img_url STRING, upload_token STRING"
    spark.createDataFrame(list(posts), schema).write.parquet(f"{folder}/posts.parquet")
    return str(folder)


def test_no_page_stops_the_run(spark, tmp_path):
    when = dt.datetime(2024, 8, 1)
    odd = [listing(1, src="//[x/y.jpg"), listing(2, body="<p>" * 1200 + "깊은 글"), listing(3, body="<div>" * 2000 + "x" + "</div>" * 2000), listing(4)]
    folder = tables(spark, tmp_path, [(u, h, when) for u, h in odd], [(n, n, "MarketSite", "k") for n in (1, 2, 3, 4)])
    posts = {r.id: r for r in acquisition.extract_posts(spark, folder).collect()}
    assert sorted(posts) == [1, 2, 3, 4]
    assert (posts[1].img_url, posts[2].context, posts[4].img_url) == ("//[x/y.jpg", "깊은 글", SITE + "/a.jpg")


def test_latest_readable_fetch_counts(spark, tmp_path):
    days = [dt.datetime(2024, 8, d) for d in (1, 2, 3)]
    url, first = listing(7, "1,000원")
    pages = [(url, first, days[0]), (url, listing(7, "900원")[1], days[1]), (url, "<html>gone</html>", days[2]), (*listing(8), days[0])]
    post = (1, "t", "c", 1, None, None, 0, None, "1일 전")
    folder = tables(spark, tmp_path, pages, [(1, 8, "MarketSite", "k"), (2, 8, "MarketSite", "k"), (3, 7, "MarketSite", "k")], [post])
    merged = {r.num: (r.price, r.fetched_at) for r in acquisition.merge_latest_posts(spark, folder).collect()}
    assert merged[7] == (900, days[1])
    assert [r.id for r in acquisition.resume_post_extraction(spark, folder).collect()] == [2]
    drops = acquisition.price_drops(spark, folder)
    assert [tuple(r) for r in drops.collect()] == [(7, days[1], 1000, 900)]
    assert "MapInArrow" not in drops._jdf.queryExecution().executedPlan().toString()
    latest = {r.url: (r.fetched_at, r.fetches) for r in registry.latest_stored_pages(spark, folder).collect()}
    assert latest[url] == (days[2], 3)


def test_pages_without_a_url_keep_their_latest_copy(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2)]
    pages = spark.createDataFrame([(None, "old", days[0]), (None, "new", days[1]), ("u", "x", days[0])], "url STRING, html STRING, fetched_at TIMESTAMP_NTZ")
    assert {tuple(r) for r in latest_pages(pages).collect()} == {(None, "new", days[1], 2), ("u", "x", days[0], 1)}


def test_callers_own_family(spark):
    known = catalogue.family("iPhone14")
    title = spark.createDataFrame([("아이폰 14 프로",)], "title STRING")
    labels = title.select(catalogue.classify_model(F.col("title"), known), catalogue.classify_model(F.col("title"))).first()
    assert labels[0] == labels[1]


def test_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            get = staticmethod(lambda key, default: default)

    with pytest.raises(ValueError, match="shared storage"):
        checkpoint_root(Session())
