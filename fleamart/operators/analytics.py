"""Price analytics over cleaned, classified listings.

Inputs carry at least ``model``, ``price`` and ``upload_date``; the structured
attribute columns come from ``operators.enrichment.with_attributes``.

Exact medians and percentiles use Spark's ``percentile`` aggregate, whose buffer
holds one counter per distinct price: cleaned prices lie in a fixed won range, so
the buffer is bounded however many listings a model has, and partial aggregation
runs before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleamart.functions import patterns as P


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def price_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per model: exact listing count and approximate 25/50/75/90th percentile prices."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = df.groupBy("model").agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
    return out.select(
        "model",
        "listings",
        *[F.get("q", i).cast("int").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
    )


def date_precision(upload_date: Column) -> tuple[Column, Column]:
    """(precision, period) of an encoded upload date.

    Year 23 marks year-only dates (period 2023-01-01); years 1000-1999 mark
    month-only dates (period: the real year, that month, day 1); others are day
    precision (period: first day of the month).
    """
    year = F.year(upload_date)
    precision = F.when(year == 23, F.lit("year")).when(year.between(1000, 1999), F.lit("month")).otherwise(F.lit("day"))
    period = (
        F.when(year == 23, F.make_date(F.lit(2023), F.lit(1), F.lit(1)))
        .when(year.between(1000, 1999), F.make_date(year + 1000, F.month(upload_date), F.lit(1)))
        .otherwise(F.trunc(upload_date, "month"))
    )
    return precision, period


def monthly_prices(df: DataFrame) -> DataFrame:
    precision, period = date_precision(F.col("upload_date"))
    return (
        df.withColumns({"precision": precision, "period": period})
        .groupBy("model", "precision", "period")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("price").alias("avg_price"),
            F.percentile("price", 0.5).alias("median_price"),
        )
    )


def storage_of_features(features: Column) -> Column:
    first = F.get(features, 0)
    return F.when(first.endswith("GB"), first)


def prices_by_storage(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("storage", storage_of_features(F.col("features")))
        .groupBy("model", "storage")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.min("price").cast("int").alias("min_price"),
            F.max("price").cast("int").alias("max_price"),
            F.avg("price").alias("avg_price"),
        )
    )


def sold_rates(df: DataFrame) -> DataFrame:
    sold, unsold = F.col("status") == 1, F.col("status") == 0
    out = df.groupBy("model").agg(
        F.count(F.lit(1)).alias("listings"),
        _count_if(sold).alias("sold"),
        _count_if(unsold).alias("unsold"),
        F.avg(F.when(sold, F.col("price"))).alias("avg_price_sold"),
        F.avg(F.when(unsold, F.col("price"))).alias("avg_price_unsold"),
    )
    total = F.col("sold") + F.col("unsold")
    share = F.when(total > 0, F.col("sold") / total)
    return out.select("model", "listings", "sold", "unsold", share.alias("sold_share"), "avg_price_sold", "avg_price_unsold")


def battery_band(battery: Column) -> Column:
    return (
        F.when(battery == -1, F.lit("unknown"))
        .when(battery.between(0, 79), F.lit("below_80"))
        .when(battery.between(80, 89), F.lit("80_89"))
        .when(battery.between(90, 99), F.lit("90_99"))
        .when(battery == 100, F.lit("100"))
        .when(battery > 100, F.lit("over_100"))
    )


def battery_bands(df: DataFrame) -> DataFrame:
    counts = df.groupBy("model", battery_band(F.col("battery")).alias("band")).agg(F.count(F.lit(1)).alias("listings"))
    # One row per (model, band): the window runs over a handful of rows per model.
    total = F.sum("listings").over(Window.partitionBy("model"))
    return counts.withColumn("share", F.col("listings") / total)


def condition_of_features(features: Column) -> Column:
    has = lambda w: F.array_contains(features, w)
    any_defect = F.exists(features, lambda t: t.isin(*P.DEFECT_WORDS))
    return (
        F.when(has(P.SEALED_WORD), F.lit("sealed"))
        .when(has(P.PARTS_WORD), F.lit("parts"))
        .when(any_defect, F.lit("defect"))
        .otherwise(F.lit("clean"))
    )


def prices_by_condition(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("condition", condition_of_features(F.col("features")))
        .groupBy("model", "condition")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("price").alias("avg_price"),
            F.percentile("price", 0.5).alias("median_price"),
        )
    )


def care_plan_premium(df: DataFrame) -> DataFrame:
    care = F.array_contains(F.col("features"), P.CARE_TAG)
    out = df.groupBy("model").agg(
        _count_if(care).alias("listings_with"),
        _count_if(~care).alias("listings_without"),
        F.avg(F.when(care, F.col("price"))).alias("avg_with"),
        F.avg(F.when(~care, F.col("price"))).alias("avg_without"),
    )
    return out.withColumn("premium", F.col("avg_with") - F.col("avg_without"))


def price_percentiles(df: DataFrame) -> DataFrame:
    """Each row's price position within its model: (rank - 1) / (n - 1), 0 when n = 1.

    Ranks come from per-(model, price) counts, whose number is bounded by the
    distinct prices, and join back on (model, price); the join strategy and any
    skew split are left to adaptive execution.
    """
    per_price = df.groupBy("model", "price").agg(F.count(F.lit(1)).alias("_n"))
    by_price = Window.partitionBy("model").orderBy("price")
    lower = F.coalesce(F.sum("_n").over(by_price.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("_n").over(Window.partitionBy("model"))
    ranks = per_price.select(
        "model",
        "price",
        F.when(total > 1, lower / (total - 1)).otherwise(F.lit(0.0)).alias("pct"),
    )
    return df.join(ranks, ["model", "price"])


def rolling_median(df: DataFrame, days: int = 7) -> DataFrame:
    """Per (model, day) with listings: rows and median price over that day and the ``days - 1`` before.

    Each (model, day, price) count is sent to the days whose window contains it,
    so every output day aggregates independently, with no window over a whole model.
    """
    dated = df.where(F.year("upload_date") >= 2000).withColumn("day", F.col("upload_date").cast("date"))
    counts = dated.groupBy("model", "day", "price").agg(F.count(F.lit(1)).alias("_n"))
    spread = counts.withColumn("target", F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))))
    windows = spread.groupBy("model", "target").agg(
        F.sum("_n").cast("long").alias("listings_7d"),
        F.percentile(F.col("price"), F.lit(0.5), F.col("_n")).alias("median_7d"),
    )
    present = counts.select("model", F.col("day").alias("target")).distinct()
    return windows.join(present, ["model", "target"], "left_semi").select(
        "model", F.col("target").alias("day"), "listings_7d", "median_7d"
    )


def battery_price_correlation(df: DataFrame, lo: int = 50, hi: int = 100) -> DataFrame:
    rows = df.where(F.col("battery").between(lo, hi))
    out = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("battery", "price").alias("_r"),
        (F.min("battery") == F.max("battery")).alias("_flat_b"),
        (F.min("price") == F.max("price")).alias("_flat_p"),
    )
    r = F.when((F.col("n") >= 2) & ~F.col("_flat_b") & ~F.col("_flat_p"), F.col("_r"))
    return out.select("model", "n", r.alias("r"))


def price_outliers(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Rows whose price lies outside [q1 - k*IQR, q3 + k*IQR] of their model.

    The per-model bounds table has one row per catalogue label, so it is broadcast.
    """
    bounds = df.groupBy("model").agg(F.percentile("price", [0.25, 0.75]).alias("_q"))
    q1, q3 = F.get("_q", 0), F.get("_q", 1)
    bounds = bounds.select("model", (q1 - k * (q3 - q1)).alias("lower"), (q3 + k * (q3 - q1)).alias("upper"))
    joined = df.join(F.broadcast(bounds), "model")
    return joined.where((F.col("price") < F.col("lower")) | (F.col("price") > F.col("upper")))
