"""Price analytics jobs over cleaned, classified listings of one product family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleamart.functions import catalogue
from fleamart.operators import analytics as ops
from fleamart.plans import sql_snippets as S
from fleamart.plans.enrichment import classified_clean_listings


def _listings(spark: SparkSession, folder: str, family: str) -> DataFrame:
    return classified_clean_listings(spark, folder, family)


def approx_price_quantiles_by_model(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Approximate price quartiles and 90th percentile per model."""
    return ops.price_quantiles(_listings(spark, folder, family))


def monthly_price_by_model(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Price level per model and period, at the precision each date is known to."""
    return ops.monthly_prices(_listings(spark, folder, family))


def price_by_model_and_storage(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Price range and average per model and storage size."""
    return ops.prices_by_storage(_listings(spark, folder, family))


def sold_rate_by_model(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Share already sold per model, with average prices of sold and unsold listings."""
    return ops.sold_rates(_listings(spark, folder, family))


def battery_health_distribution(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Listings per battery-health band and model, with each band's share of the model."""
    return ops.battery_bands(_listings(spark, folder, family))


def price_by_condition(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Average and median price of sealed, for-parts, defective and clean listings per model."""
    return ops.prices_by_condition(_listings(spark, folder, family))


def care_plan_price_premium(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Average price with and without a care plan per model, and the difference."""
    return ops.care_plan_premium(_listings(spark, folder, family))


def price_percentile_within_model(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Each classified listing's price position within its model."""
    out = ops.price_percentiles(_listings(spark, folder, family))
    return out.select("title", "context", "model", "price", "pct")


def rolling_price_by_model(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Seven-day trailing listing count and median price per model and day."""
    return ops.rolling_median(_listings(spark, folder, family))


def battery_price_correlation(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Pearson correlation of stated battery health (50-100) and price per model."""
    return ops.battery_price_correlation(_listings(spark, folder, family))


def price_outliers_by_model(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Listings priced outside 1.5 interquartile ranges of their model's quartiles."""
    out = ops.price_outliers(_listings(spark, folder, family))
    return out.select("title", "context", "model", "price", "lower", "upper")


def predict_listing_price(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """A fair price per cleaned, classified listing from its model, storage, condition,
    care plan and battery, learned on four fifths of the listings."""
    from fleamart.operators import pricing

    scored = pricing.predict_prices(_listings(spark, folder, family))
    return scored.select("title", "context", "model", "price", "predicted_price", "held_out")


# Reference SQL (DuckDB) over cleaned, classified listings of the default family.
_CLASSIFIED = S.classified_sql(S.clean_listings_sql())

MONTHLY_PRICE_BY_MODEL_SQL = f"""
SELECT model, precision, period, count(*) AS listings, avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price
FROM (
  SELECT model, price,
         CASE WHEN year(upload_date) = 23 THEN 'year' WHEN year(upload_date) BETWEEN 1000 AND 1999 THEN 'month' ELSE 'day' END AS precision,
         CASE WHEN year(upload_date) = 23 THEN DATE '2023-01-01'
              WHEN year(upload_date) BETWEEN 1000 AND 1999 THEN make_date(year(upload_date) + 1000, month(upload_date), 1)
              ELSE make_date(year(upload_date), month(upload_date), 1) END AS period
  FROM ({_CLASSIFIED}))
GROUP BY model, precision, period
"""

PRICE_BY_MODEL_AND_STORAGE_SQL = f"""
SELECT model, storage, count(*) AS listings, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM (SELECT model, price, CASE WHEN features[1] LIKE '%GB' THEN features[1] END AS storage FROM ({_CLASSIFIED}))
GROUP BY model, storage
"""

SOLD_RATE_BY_MODEL_SQL = f"""
SELECT model, count(*) AS listings, count(*) FILTER (WHERE status = 1) AS sold, count(*) FILTER (WHERE status = 0) AS unsold,
       CASE WHEN count(*) FILTER (WHERE status IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE status = 1) / count(*) FILTER (WHERE status IN (0, 1)) END AS sold_share,
       avg(price) FILTER (WHERE status = 1) AS avg_price_sold, avg(price) FILTER (WHERE status = 0) AS avg_price_unsold
FROM ({_CLASSIFIED}) GROUP BY model
"""

BATTERY_HEALTH_DISTRIBUTION_SQL = f"""
SELECT model, band, listings, listings / sum(listings) OVER (PARTITION BY model) AS share FROM (
  SELECT model, CASE WHEN battery = -1 THEN 'unknown' WHEN battery BETWEEN 0 AND 79 THEN 'below_80'
                     WHEN battery BETWEEN 80 AND 89 THEN '80_89' WHEN battery BETWEEN 90 AND 99 THEN '90_99'
                     WHEN battery = 100 THEN '100' WHEN battery > 100 THEN 'over_100' END AS band,
         count(*) AS listings
  FROM ({_CLASSIFIED}) GROUP BY 1, 2)
"""

PRICE_BY_CONDITION_SQL = f"""
SELECT model, condition, count(*) AS listings, avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price FROM (
  SELECT model, price,
         CASE WHEN list_contains(features, '미개봉') THEN 'sealed' WHEN list_contains(features, '부품용') THEN 'parts'
              WHEN len(list_intersect(features, ['기스', '깨짐', '잔상', '흠집', '파손', '찍힘'])) > 0 THEN 'defect'
              ELSE 'clean' END AS condition
  FROM ({_CLASSIFIED}))
GROUP BY model, condition
"""

CARE_PLAN_PRICE_PREMIUM_SQL = f"""
SELECT model, count(*) FILTER (WHERE care) AS listings_with, count(*) FILTER (WHERE NOT care) AS listings_without,
       avg(price) FILTER (WHERE care) AS avg_with, avg(price) FILTER (WHERE NOT care) AS avg_without,
       avg(price) FILTER (WHERE care) - avg(price) FILTER (WHERE NOT care) AS premium
FROM (SELECT model, price, list_contains(features, '애플케어플러스') AS care FROM ({_CLASSIFIED})) GROUP BY model
"""

PRICE_PERCENTILE_WITHIN_MODEL_SQL = f"""
SELECT title, context, model, price, percent_rank() OVER (PARTITION BY model ORDER BY price) AS pct FROM ({_CLASSIFIED})
"""

ROLLING_PRICE_BY_MODEL_SQL = f"""
WITH x AS (SELECT model, upload_date AS day, price FROM ({_CLASSIFIED}) WHERE year(upload_date) >= 2000),
     days AS (SELECT DISTINCT model, day FROM x)
SELECT d.model, d.day, count(*) AS listings_7d, quantile_cont(x.price, 0.5) AS median_7d
FROM days d JOIN x ON x.model = d.model AND x.day BETWEEN d.day - 6 AND d.day
GROUP BY d.model, d.day
"""

BATTERY_PRICE_CORRELATION_SQL = f"""
SELECT model, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(battery) <> max(battery) AND min(price) <> max(price) THEN corr(battery, price) END AS r
FROM ({_CLASSIFIED}) WHERE battery BETWEEN 50 AND 100 GROUP BY model
"""

PRICE_OUTLIERS_BY_MODEL_SQL = f"""
WITH c AS ({_CLASSIFIED}),
     b AS (SELECT model, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM c GROUP BY model)
SELECT title, context, c.model, price, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM c JOIN b ON c.model = b.model
WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)
"""


def price_model_accuracy(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Held-out error of the fair-price model per phone model, next to a per-model
    median baseline learned on the same training rows."""
    from pyspark.sql import functions as F

    from fleamart.operators import pricing

    scored = pricing.predict_prices(_listings(spark, folder, family))
    medians = scored.where(~F.col("held_out")).groupBy("model").agg(F.percentile("price", 0.5).alias("_median"))
    test = scored.where(F.col("held_out")).join(F.broadcast(medians), "model", "left")
    return test.groupBy("model").agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg(F.abs(F.col("predicted_price") - F.col("price"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("_median") - F.col("price"))).alias("median_baseline_abs_error"),
    )
