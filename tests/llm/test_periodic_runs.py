"""Periodic runs against a scan over all periods, on made-up texts of few letters."""

import hashlib
import random

import pytest

from fleamart.llm import periodic_runs, queries


def scanned(words, exponent, shortest):
    """All runs, by comparing the text with itself moved by each period."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(shortest, exponent * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def text(seed):
    dice = random.Random(seed)
    words = [dice.choice("abc"[: dice.randint(1, 3)]) for _ in range(dice.randint(0, 70))]
    stretch = [dice.choice("abcd") for _ in range(dice.randint(1, 8))]
    place = dice.randint(0, len(words))
    return words[:place] + (stretch * 12)[: dice.randint(0, 60)] + words[place:]


@pytest.mark.parametrize(("exponent", "shortest"), [(4, 6), (2, 2), (3, 5)])
def test_runs_match_a_scan(spark, exponent, shortest):
    texts = [text(seed) for seed in range(400)]
    frame = spark.createDataFrame([(i, " \n".join(t), "clash") for i, t in enumerate(texts)], "doc_id LONG, text STRING, periodic STRING")
    for row in periodic_runs.collapse_runs(frame, exponent=exponent, shortest=shortest).collect():
        words = texts[row.doc_id]
        wanted = scanned(words, exponent, shortest)
        assert [tuple(r) for r in row.periodic.runs] == wanted
        gone = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert row.periodic.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.periodic.n_words == len(words)


def test_long_and_odd_texts(spark):
    long = "one two three " * 50_000
    rows = [(0, long), (1, None), (2, " \t"), (3, "no-break space " * 6), (4, "short text")]
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING").selectExpr("doc_id", "text").unionByName(
        spark.sql("SELECT 5L AS doc_id, CAST(X'61FF20' AS STRING) AS text")
    )
    found = {r.doc_id: r for r in queries.periodic_passages(frame).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    longest = lambda r: (r.n_runs, r.start, r.length, r.period, r.exponent_milli)
    assert longest(found[0]) == (1, 0, 150_000, 3, 50_000_000)
    assert found[0].collapsed_sha256 == digest("one two three") and found[0].runs_sha256 == digest("0,150000,3\n")
    assert longest(found[3]) == (1, 0, 6, 1, 6000)
    for doc, left in ((1, ""), (2, ""), (4, "short text"), (5, "a�")):
        assert longest(found[doc]) == (0, None, None, None, None)
        assert (found[doc].runs_sha256, found[doc].collapsed_sha256) == (digest(""), digest(left))
    assert queries.periodic_passages(frame.where("false")).count() == 0


def test_a_batch_may_end_with_a_very_long_text(spark):
    frame = spark.createDataFrame([(0, "one two three " * 80_000)], "doc_id LONG, text STRING")
    assert len(frame.first().text) > periodic_runs._CHARACTERS_AT_ONCE
    (found,) = periodic_runs.collapse_runs(frame).collect()
    assert [tuple(r) for r in found.periodic.runs] == [(0, 240_000, 3)] and found.periodic.collapsed == "one two three"
