"""Listing histories and seller profiles against plain loops, on made-up pages and states."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleamart.functions import html_fields
from fleamart.operators import history
from fleamart.plans import acquisition

START = dt.datetime(2024, 6, 1)
SITE = "https://market.example.com"


@pytest.mark.parametrize("hours", [1, 7, 1000])
def test_periods_match_a_loop(spark, hours):
    dice = random.Random(hours)
    # Listing 0 has half of all rows; states recur, and some are null.
    rows = [(dice.choice([0, 0, 0, 1, 2, 3]), START + dt.timedelta(minutes=13 * i), dice.choice(["a", "a", "a", "b", None]), dice.choice([1, 1, 1, None])) for i in range(600)]
    frame = spark.createDataFrame(rows, "num LONG, seen TIMESTAMP_NTZ, title STRING, price LONG")
    bucket = F.floor(F.timestamp_diff("HOUR", F.lit(START).cast("timestamp_ntz"), F.col("seen")) / hours)
    found = history.state_periods(frame.repartition(5), "num", "seen", ["title", "price"], bucket).collect()
    wanted = set()
    for num in range(4):
        own, runs = [r for r in rows if r[0] == num], []
        for _, seen, *state in own:
            if runs and runs[-1][2] == state:
                runs[-1][1] += 1
            else:
                runs.append([seen, 1, state])
        ends = [r[0] for r in runs[1:]] + [None]
        wanted |= {(num, seen, end, count, *state) for (seen, count, state), end in zip(runs, ends, strict=True)}
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def listing(title, body, badge=""):
    return f"""<html><body><div class="col-span-1"><img src="/i.jpg"><div class="absolute">{badge}</div></div>
<div><div><div><h1>{title}</h1></div><div>500,000원</div><div>3일 전 · 조회 12</div></div></div><article><p>{body}</p></article></body></html>"""


def search(items):
    rows = "".join(f'<li><a href="/product/{num}">x</a><a href="/store/x">y</a><a href="{store}">z</a></li>' for num, store in items)
    return f'<html><body><main><div class="w-full text"><ul class="grid">{rows}</ul></div></main></body></html>'


def test_sellers_and_histories_from_pages(spark, tmp_path):
    dice = random.Random(6)
    # Seller 1 has half of the listings; every fourth has no page, and the last one has two sellers.
    owners = {num: 1 if num % 2 else dice.randint(2, 5) for num in range(40)}
    texts = {num: (dice.choice(["a", "b"]), dice.choice(["매입 합니다", "깨끗", "좋음"]), dice.choice(["판매완료", ""])) for num in owners if num % 4}
    shown = [search([(n, f"/store/{owners[n]}") for n in range(i, i + 10)]) for i in (0, 10, 20, 30, 30)]
    shown.append(search([(39, "/store/7"), (38, "/store/99999999999999999999"), (37, "/store/8?x"), ("x", "/store/9")]))
    rows = [(f"{SITE}/search/{i}", page, START) for i, page in enumerate(shown)]
    for num, (title, body, badge) in texts.items():
        rows += [(f"{SITE}/product/{num}", listing("old", body), START), (f"{SITE}/product/{num}", listing(title, body, badge), START + dt.timedelta(days=3))]
        rows += [(f"{SITE}/product/{num}", "<html>gone</html>", START + dt.timedelta(days=5)), (f"{SITE}/product/0{num}", listing("other", body), START)]
    spark.createDataFrame(rows + rows[:9], "url STRING, html STRING, fetched_at TIMESTAMP_NTZ").write.parquet(str(tmp_path / "stored_pages.parquet"))
    wanted = set()
    for seller in {*owners.values(), 7}:
        own = [n for n in owners if owners[n] == seller or (n, seller) == (39, 7)]
        told = [texts[n] for n in own if n in texts]
        wanted.add((seller, len(own), len(told), len({t[:2] for t in told}), sum("매입" in t[1] for t in told), sum(t[2] != "" for t in told)))
    assert {tuple(r) for r in acquisition.seller_profiles(spark, str(tmp_path)).collect()} == wanted
    periods = acquisition.listing_history(spark, str(tmp_path)).collect()
    assert len(periods) == 2 * len(texts)
    assert {(r.num, r.title, r.fetches) for r in periods} == {(n, t, 1) for n, x in texts.items() for t in ("old", x[0])}


def test_store_links():
    root = html_fields.parse(search([(1, "/store/007"), (2, "/store/1/"), (3, "/store/9223372036854775808"), (4, "/store/9223372036854775807")]))
    assert html_fields.result_sellers(root) == [("/product/1", 7), ("/product/4", 2**63 - 1)]
