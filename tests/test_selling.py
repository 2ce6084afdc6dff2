"""Refetch order, sale times, market prices, search bands and daily sketches against plain loops on made-up rows."""

import datetime as dt
import random
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from fleamart.operators import market_prices, refetch, sales, sketches
from fleamart.operators.ordering import numbered
from fleamart.plans import acquisition
from tests.test_history import SITE, START, search


@pytest.mark.parametrize("parts", [None, 1, 13])
def test_numbers_have_no_gaps(spark, parts):
    values = random.Random(3).sample(range(10_000), 500)
    rows = spark.createDataFrame([(v % 7, v) for v in values], "a INT, b INT").repartition(6)
    found = numbered(rows, [F.desc("a"), F.asc("b")], "place", parts).collect()
    wanted = sorted(((v % 7, v) for v in values), key=lambda r: (-r[0], r[1]))
    assert {(r.a, r.b): r.place for r in found} == {row: i for i, row in enumerate(wanted, 1)}


def test_refetch_priorities_match_a_loop(spark):
    dice = random.Random(5)
    # Listing 0 has a third of all fetches; listings from 20 on are seen once, some at the same time.
    rows = [(dice.choice([0, dice.randint(1, 19), dice.randint(1, 19)]), START + dt.timedelta(hours=7 * i), dice.choice([5, 5, 5, 6]), dice.choice([0, 0, 0, 1])) for i in range(300)]
    rows += [(num, START + dt.timedelta(days=num % 3), 5, 0) for num in range(20, 30)]
    found = refetch.refetch_priorities(spark.createDataFrame(rows, "num LONG, fetched_at TIMESTAMP_NTZ, price LONG, status INT").repartition(5)).collect()
    listings = {}
    for num, at, *state in sorted(rows, key=lambda r: r[1]):
        seen = listings.setdefault(num, [0, 0, at, at, state])
        seen[1] += seen[4] != state
        seen[0], seen[3], seen[4] = seen[0] + 1, at, state
    days = {num: (last - first) / dt.timedelta(days=1) for num, (_, _, first, last, _) in listings.items()}
    per_change = sum(days.values()) / sum(seen[1] for seen in listings.values())
    rates = {num: (listings[num][1] + 1) / (days[num] + per_change) for num in listings}
    order = sorted(listings, key=lambda num: (-round(rates[num], 12), listings[num][3], num))
    assert [r.num for r in sorted(found, key=lambda r: r.priority)] == order
    assert sorted(r.priority for r in found) == list(range(1, len(order) + 1))
    assert all((r.fetches, r.changes, r.last_fetched) == (*listings[r.num][:2], listings[r.num][3]) for r in found)
    assert all(r.changes_per_day == pytest.approx(rates[r.num]) for r in found)


def test_refetch_without_changes(spark):
    rows = [(2, START, 5, 0), (1, START, 5, 0), (3, START - dt.timedelta(days=1), 5, 0), (3, START, 5, 0)]
    pages = spark.createDataFrame(rows, "num LONG, fetched_at TIMESTAMP_NTZ, price LONG, status INT")
    assert [(r.num, r.priority, r.changes_per_day) for r in refetch.refetch_priorities(pages).orderBy("priority").collect()] == [(1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0)]
    assert refetch.refetch_priorities(pages.where("num > 9")).count() == 0


def test_unsold_shares_by_hand(spark):
    def page(num, hours, status, title="phone"):
        return num, START + dt.timedelta(hours=hours), status, title

    rows = [page(1, 0, 0), page(1, 47, 1), page(1, 90, 0)]  # sold after a day, then offered again
    rows += [page(2, 0, 0), page(2, 25, 1, "renamed")]
    rows += [page(3, 0, 0), page(3, 30, 0)]  # unsold, watched for a day
    rows += [page(4, 0, 0), page(4, 80, 1), page(5, 0, 1), page(5, 99, 1), page(6, 0, 0)]
    waits = sales.waiting_times(spark.createDataFrame(rows, "num LONG, fetched_at TIMESTAMP_NTZ, status INT, title STRING"))
    assert {tuple(r) for r in waits.collect()} == {(1, "phone", 1, True), (2, "renamed", 1, True), (3, "phone", 1, False), (4, "phone", 3, True), (6, "phone", 0, False)}
    curve = sales.unsold_shares(waits.withColumn("model", F.lit("m")), "model").orderBy("day").collect()
    assert [tuple(r) for r in curve] == [("m", 1, 4, 2, 0.5), ("m", 3, 1, 1, 0.0)]


def test_price_before_matches_a_loop(spark):
    dice = random.Random(8)
    monday = dt.date(2024, 1, 1)
    weeks = {(model, monday + dt.timedelta(days=7 * i)): 100.0 * i + 1 for model in "ab" for i in range(20) if dice.random() < 0.4}
    posts = [(i, dice.choice("abc"), START - dt.timedelta(days=170, hours=-13 * i)) for i in range(400)] + [(400, "a", None)]
    weekly = spark.createDataFrame([(*key, price) for key, price in weeks.items()], "model STRING, week DATE, market_price DOUBLE")
    frame = spark.createDataFrame(posts, "id LONG, model STRING, upload_date TIMESTAMP_NTZ")
    found = market_prices.with_price_before(frame, weekly)
    for row in found.collect():
        ended = [week for model, week in weeks if row.upload_date and model == row.model and week + dt.timedelta(days=6) < row.upload_date.date()]
        assert (row.week, row.market_price) == ((max(ended), weeks[row.model, max(ended)]) if ended else (None, None))
    assert found.count() == len(posts)
    assert market_prices.with_price_before(frame, weekly.where("week IS NULL")).where("week IS NULL").count() == len(posts)


def frontier_url(term, page, low):
    return f"{SITE}/search/{quote_plus(term)}?page={page}&saleYn=SALE_Y&sort=RECENT_SORT&minPrice={low}&maxPrice={low + 499_999}&productFilterType=APP"


@pytest.fixture
def crawled(spark, tmp_path):
    """A folder with two search terms: one band is cut off at page 125, one repeats old listings there, one ends before."""
    spark.createDataFrame([("one", "폰 1"), ("two", "b*")], "keyword STRING, term STRING").write.parquet(str(tmp_path / "search_terms.parquet"))
    shown = {("폰 1", 1, 0): range(10), ("폰 1", 2, 0): range(8, 20), ("폰 1", 125, 0): range(18, 25), ("b*", 1, 0): range(5), ("b*", 125, 0): range(2, 4), ("b*", 7, 500_000): range(50, 99)}
    rows = [(frontier_url(*key), search([(n, "/store/1") for n in nums]), START) for key, nums in shown.items()]
    # An older fetch, which only the daily counts use, and a page that no search asks for.
    rows += [(frontier_url("폰 1", 125, 0), search([(n, "/store/1") for n in range(300, 340)]), START - dt.timedelta(days=6)), (f"{SITE}/search/x?page=125", search([(1, "")]), START)]
    pages = spark.createDataFrame(rows + rows[:3], "url STRING, html STRING, fetched_at TIMESTAMP_NTZ")
    pages.write.parquet(str(tmp_path / "search_crawls.parquet"))
    pages.limit(2).write.parquet(str(tmp_path / "stored_pages.parquet"))
    return str(tmp_path)


def test_band_cut_off_at_the_last_page(spark, crawled):
    assert [tuple(r) for r in acquisition.band_truncation(spark, crawled).collect()] == [("one", 0, 499_999, 7, 5, 25)]


def test_daily_sketches_from_pages(spark, crawled, tmp_path):
    found = {(r.keyword, r.day): tuple(map(round, r[2:])) for r in acquisition.daily_listing_sketches(spark, crawled).collect()}
    day, before = START.date(), START.date() - dt.timedelta(days=6)
    assert found == {("one", before): (40, 40, 40), ("one", day): (25, 65, 65), ("two", day): (54, 54, 54)}
    # Added day by day, and one day twice, the store gives the same counts.
    store = str(tmp_path / "store")
    for one in (before, day, day):
        acquisition.add_daily_sketches(spark, crawled, store, one, one)
    stored = spark.read.parquet(store)
    assert sketches.merged(stored, "keyword", "day").count() == 3
    for first, last, wanted in ((before, day, {"one": 65, "two": 54}), (before, before, {"one": 40})):
        counts = sketches.distinct_in_period(stored, "keyword", "day", first, last).collect()
        assert {r.keyword: round(r.distinct) for r in counts} == wanted


def test_sketches_stay_near_exact_counts(spark):
    rows = spark.range(400_000).select((F.col("id") % 3).alias("key"), F.date_add(F.lit(START.date()), (F.col("id") % 40).cast("int")).alias("day"), (F.hash("id") % 90_000).cast("long").alias("value"))
    daily = sketches.daily_sketches(rows, "key", "day", "value")
    found = sketches.trailing_counts(daily, "key", "day", {"month": 30}).where(F.col("day") == START.date() + dt.timedelta(days=35))
    exact = rows.where(F.col("day").between(START.date() + dt.timedelta(days=6), START.date() + dt.timedelta(days=35))).groupBy("key").agg(F.count_distinct("value").alias("exact"))
    for row in found.join(exact, "key").collect():
        assert abs(row.month / row.exact - 1) < 0.05
