"""The price model on made-up listings whose price follows a known rule, checked on held-out rows."""

import random

from pyspark.sql import functions as F

from fleamart.operators import pricing


def test_price_model_learns_a_pricing_rule(spark):
    rng = random.Random(7)
    models = {"iPhone14": 900_000, "iPhone14Plus": 1_000_000, "iPhone14Pro": 1_200_000, "iPhone14ProMax": 1_400_000}
    storage = {"128GB": 1.0, "256GB": 1.1, "512GB": 1.25, None: 1.0}
    rows = []
    for i in range(3000):
        m = rng.choice(list(models))
        s = rng.choice(list(storage))
        defect = rng.random() < 0.3
        care = rng.random() < 0.2
        battery = rng.choice([-1, 80, 90, 100])
        price = models[m] * storage[s] * (0.8 if defect else 1.0) * (1.05 if care else 1.0)
        price *= 1 + (battery - 90) / 400 if battery >= 0 else 1
        price = int(price * rng.uniform(0.97, 1.03))
        features = [t for t in [s, "기스" if defect else None, "애플케어플러스" if care else None] if t]
        rows.append((f"title {i}", f"body {i}", m, s, features, battery, price))
    df = spark.createDataFrame(rows, "title string, context string, model string, storage string, features array<string>, battery int, price int")
    scored = pricing.predict_prices(df)
    assert scored.count() == len(rows)
    test = scored.where("held_out")
    err = test.agg(F.avg(F.abs(F.col("predicted_price") / F.col("price") - 1))).first()[0]
    baseline = test.agg(F.avg(F.abs(F.lit(1_100_000) / F.col("price") - 1))).first()[0]
    assert test.count() > 400
    assert err < 0.05 < baseline
