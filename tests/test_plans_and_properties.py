"""Plan shapes of the core jobs, and properties of the rules on generated rows."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleamart.functions import patterns as P
from fleamart.functions import text
from fleamart.operators import cleaning, enrichment
from fleamart.plans import cleaning as clean_plans
from fleamart.plans import enrichment as enrich_plans
from tests.helpers import rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_cleaning_plan_has_one_exchange_and_no_python(spark, sf001, capsys):
    plan = _plan(clean_plans.clean_listings(spark, sf001), capsys)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_enrichment_plan_has_no_exchange_and_no_python(spark, sf001, capsys):
    plan = _plan(enrich_plans.enrich_listings(spark, sf001), capsys)
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


# Generated bodies mix rule words, digits of several widths, white space and line breaks.
WORDS = ["배터리", "미개봉", "기스", "있음", "정도", "존재", "부품용", "케어", "애케", "포함", "까지", "%", "프로", "퍼센트",
         "아이폰", "iPhone", "14", "13", "Pro", "맥스", "128", "1", "64", "00", "105", "８５", "업체", "매입", " ", "\n", "\r", " ", "x"]
body = st.lists(st.sampled_from(WORDS), max_size=14).map("".join)
row = st.tuples(st.one_of(st.none(), body), st.one_of(st.none(), body))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=20, max_size=60))
def test_body_rule_properties(spark, rows):
    df = spark.createDataFrame(rows, "title string, context string")
    out = df.select(
        "context",
        text.extract_battery(F.col("context")).alias("battery"),
        text.tag_condition(F.col("context")).alias("tags"),
        text.feature_list_text(F.col("title"), F.col("context")).alias("features"),
    ).collect()
    for r in out:
        assert r.features is not None and r.features.startswith("[") and r.features.endswith("]")
        if r.context is not None and P.SEALED_WORD in r.context:
            assert r.battery == 100 and list(r.tags) == [P.SEALED_WORD]
        if r.context is None:
            assert r.battery == -1 and list(r.tags) == []


def test_cleaning_ignores_partitioning_and_is_idempotent(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_listings.parquet")
    once = cleaning.clean_listings(raw)
    spread = cleaning.clean_listings(raw.repartition(13, "id"))
    assert rows_of(once) == rows_of(spread)
    # Cleaning as a whole is not idempotent (a sentinel date such as 0023.01.01 holds "00"
    # and would be encoded again); the de-duplication step is.
    typed = cleaning.filter_listings(cleaning.type_listing_columns(raw.select(*cleaning.LISTING_COLUMNS)))
    deduped = cleaning.keep_preferred_copy(typed)
    assert rows_of(cleaning.keep_preferred_copy(deduped)) == rows_of(deduped)
    assert rows_of(deduped.select(*cleaning.LISTING_COLUMNS)) == rows_of(once)
    assert rows_of(enrichment.enrich_listings(once)) == rows_of(enrichment.enrich_listings(once.repartition(7)))
