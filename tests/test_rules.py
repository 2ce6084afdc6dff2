"""Golden cases for the column rules, evaluated by Spark on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleamart.functions import casts, catalogue, dates, text

MODEL_CASES = [
    ("iPhone14", "아이폰14 128기가", "iPhone14"),
    ("iPhone14", "iPhone 14 Plus", "iPhone14Plus"),
    ("iPhone14", "아이폰 14 프로 256GB", "iPhone14Pro"),
    ("iPhone14", "IPHONE14PROMAX 1TB", "iPhone14ProMax"),
    ("iPhone14", "아이폰14 프로 맥스 512", "iPhone14ProMax"),
    ("iPhone14", "아이폰 14 프로", "iPhone14Pro"),
    ("iPhone14", "아이폰 14  프로", "iPhone14"),
    ("iPhone14", "아이폰14 프로 또는 아이폰14", "iPhone14"),
    ("iPhone14", "iPhone 14 product red", "iPhone14Pro"),
    ("iPhone14", "아이폰14 프맥 64", "iPhone14"),
    ("iPhone14", "아이폰14128", "iPhone14"),
    ("iPhone14", "갤럭시 S23", "None"),
    ("iPhone14", None, "None"),
    ("iPhone13", "아이폰 13 미니", "iPhone13Mini"),
    ("iPhone13", "iphone13", "iPhone13"),
    ("iPhone13", "아이폰13프로", "iPhone13Pro"),
    ("iPhone13", "아이폰 13 Pro Max", "iPhone13ProMax"),
    ("iPhone13", "아이폰 13 플러스", "None"),
    ("iPhone13", "아이폰14", "None"),
]


@pytest.mark.parametrize("family", ["iPhone14", "iPhone13"])
def test_classify_model(spark, family):
    cases = [(t, m) for f, t, m in MODEL_CASES if f == family]
    df = spark.createDataFrame(cases, "title string, want string")
    got = df.select("want", catalogue.classify_model(F.col("title"), family).alias("got")).collect()
    assert [(r.want, r.got) for r in got] == [(r.want, r.want) for r in got]


def test_unknown_family_names_known_ones():
    with pytest.raises(ValueError, match="iPhone13, iPhone14"):
        catalogue.family("Galaxy")


STORAGE_CASES = [
    ("아이폰14 128기가", "256", "128GB"),
    ("아이폰14", "용량 256GB", "256GB"),
    ("아이폰14 1TB", None, "1024GB"),
    ("아이폰14 1024GB", None, None),
    ("아이폰14128", None, None),
    ("아이폰14", "1년 사용 512GB", "1024GB"),
    ("아이폰14 64만원", "128GB", "64GB"),
    (None, None, None),
    ("아이폰 ６４", "128", "128GB"),
]


def test_extract_storage(spark):
    df = spark.createDataFrame(STORAGE_CASES, "title string, context string, want string")
    got = df.select("want", text.extract_storage(F.col("title"), F.col("context")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


BODY_CASES = [
    (None, [], -1),
    ("깨끗합니다 256GB", [], -1),
    ("미개봉 기스 있음 부품용 배터리 80%", ["미개봉"], 100),
    ("미개봉 애플케어 포함", ["미개봉", "애플케어플러스"], 100),
    ("미개봉 아님", ["미개봉"], 100),
    ("찍힘 있고 기스 약간 존재", ["기스", "찍힘"], -1),
    ("깨짐 잔상 흠집 파손 있음", ["깨짐", "잔상", "흠집", "파손"], -1),
    ("기스 없고 케이스 있음", ["기스"], -1),
    ("기스 없음", [], -1),
    ("기스xxxxxxxxxx정도", ["기스"], -1),
    ("기스xxxxxxxxxxx정도", [], -1),
    ("기스\n있음", [], -1),
    ("기스\r있음", ["기스"], -1),
    ("부품용 파손 있음", ["파손", "부품용"], -1),
    ("애플케어 미포함", ["애플케어플러스"], -1),
    ("애케xxxxxxxxxxxxxxx까지", ["애플케어플러스"], -1),
    ("애케xxxxxxxxxxxxxxxx까지", [], -1),
    ("배터리 효율 87%", [], 87),
    ("배터리 100%", [], 100),
    ("배터리 105%", [], 5),
    ("배터리 성능 상태 250회", [], 250),
    ("배터리 91", [], 91),
    ("배터리 9%", [], -1),
    ("배터리 90% 배터리 85%", [], 85),
    ("배터리 90%\n배터리 85%", [], 90),
    ("배터리 77\n배터리 88퍼센트", [], 88),
    ("배터리 2023년 교체", [], 23),
    ("배터리 사이클 200회", [], 100),
    ("배터리 85 14프로", [], 14),
    ("배터리 ８５%", [], 85),
    ("최고가 매입 업체", [], -1),
]


def test_body_tags_and_battery(spark):
    df = spark.createDataFrame(
        [(c, t, b) for c, t, b in BODY_CASES], "context string, tags array<string>, battery int"
    )
    ctx = F.col("context")
    got = df.select(
        "context",
        "tags",
        "battery",
        F.concat(text.tag_condition(ctx), F.when(text.has_care_plan(ctx), F.array(F.lit("애플케어플러스"))).otherwise(F.array())).alias("got_tags"),
        text.extract_battery(ctx).alias("got_battery"),
    ).collect()
    for r in got:
        assert (r.context, list(r.got_tags), r.got_battery) == (r.context, list(r.tags), r.battery)


def test_feature_list_text(spark):
    df = spark.createDataFrame(
        [("아이폰14 128GB", "기스 있음", "['128GB', '기스']"), ("아이폰14", None, "[]"), (None, "애케 포함", "['애플케어플러스']")],
        "title string, context string, want string",
    )
    got = df.select("want", text.feature_list_text(F.col("title"), F.col("context")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


DATE_CASES = [
    ("2024.03.20", "2024.03.20", dt.date(2024, 3, 20)),
    ("2024.03.00", "1024.03.01", dt.date(1024, 3, 1)),
    ("2023.00.00", "0023.01.01", dt.date(23, 1, 1)),
    ("2022.00.00", "0023.01.01", dt.date(23, 1, 1)),
    ("2020.05.00", "1010.05.01", dt.date(1010, 5, 1)),
    ("2001.05.20", "1011.05.10", dt.date(1011, 5, 10)),
    ("2024.02.30", "2024.02.30", None),
    ("2024-03-15", "2024-03-15", None),
    ("2024.5.3", "2024.5.3", None),
    ("2024.05.03.", "2024.05.03.", None),
    (None, None, None),
]


def test_partial_dates(spark):
    df = spark.createDataFrame(DATE_CASES, "raw string, enc string, parsed date")
    enc = dates.encode_partial_date(F.col("raw"))
    got = df.select("enc", "parsed", enc.alias("e"), dates.parse_export_date(enc).alias("p")).collect()
    assert [(r.e, r.p) for r in got] == [(r.enc, r.parsed) for r in got]


PRICE_CASES = [
    ("199999", 199999),
    ("200000", 200000),
    ("3000000", 3000000),
    ("250000.9", 250000),
    ("250,000", None),
    ("3000000000", None),
    (" 850000 ", 850000),
    ("850000.0", 850000),
    ("1.0", 1),
    (" 1", 1),
    ("true", None),
    ("가격협의", None),
    (None, None),
    ("-5", -5),
]


def test_lenient_int(spark):
    df = spark.createDataFrame(PRICE_CASES, "raw string, want int")
    got = df.select("want", casts.lenient_int(F.col("raw")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_date_token_and_relative_date(spark):
    as_of = dt.datetime(2024, 8, 10, 12, 0, 0)
    cases = [
        ("3일 전 · 조회 12", "3일 전", dt.datetime(2024, 8, 7, 12, 0, 0)),
        ("5시간 전 · 조회 1", "5시간 전", as_of),
        ("2달 전 · 조회 9", "2달 전", as_of),
        ("2024-03-15 · 조회 3", "2024-03-15", dt.datetime(2024, 3, 15)),
        ("3일 전", "3일", None),
        ("일주일 전 · 조회 1", "일주일 전", None),
        ("·x", "·", None),
    ]
    df = spark.createDataFrame(
        [(m, t, w, as_of) for m, t, w in cases], "meta string, token string, want timestamp_ntz, as_of timestamp_ntz"
    )
    tok = dates.extract_date_token(F.col("meta"))
    got = df.select(
        "token", "want", tok.alias("t"), dates.resolve_relative_date(tok, F.col("as_of")).alias("ts")
    ).collect()
    assert [(r.t, r.ts) for r in got] == [(r.token, r.want) for r in got]


def test_listing_num_and_price_label(spark):
    df = spark.createDataFrame(
        [("/product/123456", "1,250,000원"), ("/product/12?x=1", "무료나눔"), ("/category77", " 5,000원 ")],
        "href string, label string",
    )
    got = df.select(casts.parse_listing_num(F.col("href")).alias("n"), casts.parse_price_label(F.col("label")).alias("p")).collect()
    assert [(r.n, r.p) for r in got] == [(123456, 1250000), (None, None), (77, 5000)]


def test_fill_location(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("\n역삼동",)], "loc string")
    got = [r.f for r in df.select(text.fill_location(F.col("loc")).alias("f")).collect()]
    assert got == ["-", "-", " ", "\n역삼동"]


def test_day_counts_up_to_the_end_of_time(spark):
    rows = [("105000000일 전",), ("-105000000일 전",), ("2147483647일 전",), ("99999999999일 전",)]
    as_of = F.lit(dt.datetime(2024, 6, 1, 1, 2, 3)).cast("timestamp_ntz")
    found = spark.createDataFrame(rows, "token STRING").select("token", dates.resolve_relative_date(F.col("token"), as_of).cast("string").alias("date"))
    assert [r.date for r in found.collect()] == ["-285456-03-07 01:02:03", "+289504-08-27 01:02:03", None, None]


def test_the_longer_care_words_start_the_gap(spark):
    rows = [("애케플" + "x" * 15 + "까지", True), ("애캐플" + "x" * 16 + "까지", False), ("애케" + "x" * 15 + "있", True), ("애케플\n까지", False)]
    found = spark.createDataFrame(rows, "context STRING, care BOOLEAN").withColumn("got", text.has_care_plan(F.col("context")))
    assert found.where("got != care").count() == 0
