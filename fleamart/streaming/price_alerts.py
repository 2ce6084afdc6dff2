"""Alerts on listings still for sale that have become clearly cheaper, kept current as pages arrive.

The state holds the pages of one listing and one span of time as long as the alert rule looks
back, together with those of the span before. So a listing that is fetched very often fills no
single state. A page that arrives late may add, change or remove alerts; the stored table then
gets a newer version of those rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleamart.operators import pages as page_ops
from fleamart.streaming import update_log
from fleamart.streaming.jobs import StreamPaths, run_until_caught_up

ALERT_COLUMNS = ("num", "fetched_at", "title", "price", "highest_price")
ALERT_SCHEMA = "num BIGINT, fetched_at TIMESTAMP_NTZ, title STRING, price BIGINT, highest_price BIGINT, version BIGINT"
STATE_SCHEMA = "version BIGINT, times ARRAY<BIGINT>, titles ARRAY<STRING>, prices ARRAY<BIGINT>, statuses ARRAY<INT>"

DAY = 86_400_000_000  # microseconds


@dataclass(frozen=True)
class DropRule:
    """A price counts as a drop if it is ``percent`` below the highest, and below every other, of the last ``days`` days."""

    percent: int = 5
    days: int = 30


def price_ranges(pages: list[tuple[int, int]], span: int) -> Iterator[tuple[int, int] | None]:
    """For each (time, price), by rising time: the lowest and highest price in the ``span`` before it, None without one."""
    low, high = deque(), deque()
    for time, price in pages:
        for kept in (low, high):
            while kept and kept[0][0] < time - span:
                kept.popleft()
        yield (low[0][1], high[0][1]) if low else None
        while low and low[-1][1] >= price:
            low.pop()
        while high and high[-1][1] <= price:
            high.pop()
        low.append((time, price))
        high.append((time, price))


def find_alerts(pages: dict[int, tuple[str, int, int]], start: int, rule: DropRule) -> dict[int, tuple[str, int, int]]:
    """(title, price, highest price) by time of the pages from ``start`` on that deserve an alert.

    ``pages`` has the title, price and status of each page by its time.
    """
    times = sorted(pages)
    found = {}
    for time, seen in zip(times, price_ranges([(time, pages[time][1]) for time in times], rule.days * DAY), strict=True):
        title, price, status = pages[time]
        if time >= start and status == 0 and seen and price < seen[0] and price * 100 <= seen[1] * (100 - rule.percent):
            found[time] = (title, price, seen[1])
    return found


def _updater(rule: DropRule, expires: bool):
    """The state function: takes in new pages and gives the alerts that differ from before, removed ones without a highest price."""

    def update(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        num, span = key
        start = int(span) * rule.days * DAY
        version, *columns = state.get if state.exists else (0, [], [], [], [])
        before = {time: tuple(page) for time, *page in zip(*columns, strict=True)}
        after = dict(before)
        for frame in frames:
            times = frame["fetched_at"].astype("datetime64[us]").astype("int64")
            for time, title, price, status in zip(times.tolist(), frame["title"], frame["price"].tolist(), frame["status"].tolist(), strict=True):
                after.setdefault(time, (title, price, status))
        if len(after) == len(before):
            return
        titles, prices, statuses = zip(*after.values(), strict=True)
        state.update((version + 1, list(after), list(titles), list(prices), list(statuses)))
        if expires:
            # From then on, pages of this span are too late.
            state.setTimeoutTimestamp((start + rule.days * DAY) // 1000)
        old, new = find_alerts(before, start, rule), find_alerts(after, start, rule)
        changed = [(time, *new.get(time, (None, None, None))) for time in sorted({*old, *new}) if old.get(time) != new.get(time)]
        if changed:
            out = pd.DataFrame(changed, columns=["fetched_at", "title", "price", "highest_price"], dtype="object")
            out["fetched_at"] = pd.to_datetime(out["fetched_at"].astype("int64"), unit="us")
            out[["price", "highest_price"]] = out[["price", "highest_price"]].astype("Int64")
            yield out.assign(num=num, version=version + 1)[[*ALERT_COLUMNS, "version"]]

    return update


def changed_alerts(pages_stream: DataFrame, rule: DropRule = DropRule(), lateness: str | None = None) -> DataFrame:
    """Stream of new versions of alerts. With ``lateness`` (such as ``"60 days"``), pages that arrive
    later than that are ignored and the state of past spans is dropped; without it every page counts."""
    listing = page_ops.parse_pages(pages_stream.where(F.col("url").contains("/product/")))
    pages = page_ops.accepted_listings(page_ops.listing_columns(listing))
    # A watermark needs a moment in time, so fetch times are taken as UTC for it.
    since_epoch = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("fetched_at"))
    pages = pages.withColumn("event_time", F.timestamp_micros(since_epoch))
    if lateness:
        pages = pages.withWatermark("event_time", lateness)
    span = F.floor(F.unix_date(F.to_date("fetched_at")) / rule.days)
    # Each page also counts as a past price for the span that follows.
    spans = pages.select("num", F.explode(F.array(span, span + 1)).alias("span"), "fetched_at", "event_time", "title", "price", "status")
    timeout = GroupStateTimeout.EventTimeTimeout if lateness else GroupStateTimeout.NoTimeout
    return spans.groupBy("num", "span").applyInPandasWithState(_updater(rule, bool(lateness)), ALERT_SCHEMA, STATE_SCHEMA, "update", timeout)


def newest_versions(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("title", "price", "highest_price"), "version")
    return rows.groupBy("num", "fetched_at").agg(newest.alias("_newest"), F.max("version").alias("version")).select("num", "fetched_at", "_newest.*", "version")


def run_price_alerts(pages_stream: DataFrame, paths: StreamPaths, rule: DropRule = DropRule(), lateness: str | None = None) -> StreamingQuery:
    return run_until_caught_up(changed_alerts(pages_stream, rule, lateness), paths, ALERT_SCHEMA, newest_versions)


def price_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The alerts that hold after all pages so far."""
    newest = newest_versions(update_log.read_updates(spark, paths.table, ALERT_SCHEMA))
    return newest.where(F.col("highest_price").isNotNull()).select(*ALERT_COLUMNS)
