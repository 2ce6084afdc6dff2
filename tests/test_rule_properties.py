"""String rules against plain Python restatements, on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleamart.functions import casts, dates

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def lenient_int(s):
    if s is None:
        return None
    t = s.strip(" \t\n\x0b\f\r")
    m = re.fullmatch(r"([+-]?[0-9]+)(?:\.[0-9]+)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def encode(s):
    if s is None:
        return None
    if "00.00" in s:
        return "0023.01.01"
    if "00" in s:
        return s.replace("00", "01").replace("20", "10")
    return s


def token(s):
    p = s.find("·")
    if p >= 1:
        return s[: p - 1]
    if p == 0:
        return s[:-1]
    return s[:-2]


numeric_text = st.text(alphabet="0123456789+-. \t,x", max_size=14)
date_text = st.text(alphabet="0123456789.-", max_size=12)
meta_text = st.text(alphabet="3일전 ·조회12x", max_size=12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), numeric_text), min_size=30, max_size=80))
def test_lenient_int_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(casts.lenient_int(F.col("s")).alias("v")).collect()]
    assert got == [lenient_int(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), date_text), min_size=30, max_size=80))
def test_partial_date_encoding_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(dates.encode_partial_date(F.col("s")).alias("v")).collect()]
    assert got == [encode(v) for v in values]


@SETTINGS
@given(st.lists(meta_text, min_size=30, max_size=80))
def test_date_token_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(dates.extract_date_token(F.col("s")).alias("v")).collect()]
    assert got == [token(v) for v in values]


# Python's backtracking engine, with Unicode \s and \d and '.' stopping only at a
# line feed, restates the rules for generated text.
PY_UNIT = re.compile(r".*배터리.{0,7}(\d{2,3}).{0,3}\s*(?:퍼센트|프로|%|퍼)")
PY_BARE = re.compile(r".*배터리.{0,7}(\d{2,3})")
PY_STORAGE = re.compile(r"(?<!\d)(64|128|256|512|1)(?!\d)")
PY_PREFIX = r"(?i)(?:iphone|아이폰)\s?"
PY_MODELS = [
    ("iPhone14", PY_PREFIX + r"14(?!\s?(?:pro|plus|프로|플러스))"),
    ("iPhone14Plus", PY_PREFIX + r"14\s?(?:plus|플러스)"),
    ("iPhone14Pro", PY_PREFIX + r"14\s?(?:pro|프로)(?!\s?(?:max|맥스))"),
    ("iPhone14ProMax", PY_PREFIX + r"14\s?(?:pro|프로)\s?(?:max|맥스)"),
]


def battery(ctx):
    if ctx is None:
        return -1
    if "미개봉" in ctx:
        return 100
    m = PY_UNIT.search(ctx) or PY_BARE.search(ctx)
    if not m:
        return -1
    digits = m.group(1)
    return 100 if digits == "00" else int(digits)


def storage(title, ctx):
    for text in (title or "", ctx or ""):
        m = PY_STORAGE.search(text)
        if m:
            return "1024GB" if m.group(1) == "1" else m.group(1) + "GB"
    return None


def model(title):
    if title is None:
        return "None"
    return next((label for label, p in PY_MODELS if re.search(p, title)), "None")


body_words = ["배터리", "미개봉", "효율", " ", "  ", "\n", "\r", " ", "%", "프로", "퍼센트", "퍼", "x", "1", "00", "05", "87", "100", "250", "８５", "64", "128", "1024"]
title_words = ["아이폰", "iPhone", "IPHONE", "14", "13", " ", " ", "  ", "프로", "pro", "Pro", "max", "맥스", "plus", "플러스", "x", "128", "1"]
bodies = st.lists(st.sampled_from(body_words), max_size=16).map("".join)
titles = st.lists(st.sampled_from(title_words), max_size=8).map("".join)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), titles), st.one_of(st.none(), bodies)), min_size=30, max_size=80))
def test_regex_rules_match_python(spark, rows):
    from fleamart.functions import catalogue, text

    df = spark.createDataFrame(rows, "title string, context string")
    got = df.select(
        text.extract_battery(F.col("context")).alias("b"),
        text.extract_storage(F.col("title"), F.col("context")).alias("s"),
        catalogue.classify_model(F.col("title"), "iPhone14").alias("m"),
    ).collect()
    assert [(r.b, r.s, r.m) for r in got] == [(battery(c), storage(t, c), model(t)) for t, c in rows]


DEFECT_WORDS = ["기스", "깨짐", "잔상", "흠집", "파손", "찍힘"]
PY_CARE = re.compile(r"(?:케어|캐어|애케|애캐).{0,15}(?:포함|까지|있|적용)")


def condition_tags(ctx):
    if ctx is None:
        return []
    if "미개봉" in ctx:
        return ["미개봉"]
    tags = [w for w in DEFECT_WORDS if re.search(w + r".{0,10}(?:있|존재|정도)", ctx)]
    return tags + (["부품용"] if "부품용" in ctx else [])


tag_words = DEFECT_WORDS + ["있", "존재", "정도", "미개봉", "부품용", "케어", "애케", "포함", "까지", "적용", "x", "xxxxx", " ", "\n", "\r"]
tag_bodies = st.lists(st.sampled_from(tag_words), max_size=12).map("".join)


@SETTINGS
@given(st.lists(st.one_of(st.none(), tag_bodies), min_size=30, max_size=80))
def test_condition_and_care_rules_match_python(spark, values):
    from fleamart.functions import text

    df = spark.createDataFrame([(v,) for v in values], "context string")
    got = df.select(text.tag_condition(F.col("context")).alias("t"), text.has_care_plan(F.col("context")).alias("c")).collect()
    want = [(condition_tags(v), v is not None and PY_CARE.search(v) is not None) for v in values]
    assert [(list(r.t), r.c) for r in got] == want
