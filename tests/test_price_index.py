"""The price index against a direct least-squares fit on made-up listings."""

import datetime as dt
import random

import numpy as np
import pytest

from fleamart.operators.price_index import monthly_price_index


def test_index_equals_a_direct_fit(spark):
    dice = random.Random(4)
    months = [dt.date(2024, m, 1) for m in range(1, 13)]
    # Items 0-5 are offered until August, items 6-8 from September on only; item 0 has half of the rows.
    rows = [(dice.choice([0] * 6 + list(range(1, 6))), dice.choice(months[:8])) for _ in range(300)] + [(dice.choice([6, 7, 8]), dice.choice(months[8:])) for _ in range(60)]
    rows = [(f"m{item % 3}", str(item), month, int(400_000 * 1.1**item * 0.97**month.month * dice.uniform(0.8, 1.2))) for item, month in rows]
    frame = spark.createDataFrame(rows, "model STRING, kind STRING, month DATE, price INT").repartition(5)
    found = {r.month: r for r in monthly_price_index(frame, ["model", "kind"]).collect()}

    design = np.array([[row[1] == str(i) for i in range(9)] + [row[2] == month for month in months] for row in rows], dtype=float)
    fitted = np.linalg.lstsq(design, np.log([row[3] for row in rows]), rcond=None)[0][9:]
    counts = [sum(row[2] == month for row in rows) for month in months]
    base = counts.index(max(counts))
    for i, month in enumerate(months):
        assert found[month].listings == counts[i]
        assert found[month].price_index == (pytest.approx(100 * np.exp(fitted[i] - fitted[base])) if i < 8 else None)
    assert monthly_price_index(frame.where("price < 0"), ["model", "kind"]).count() == 0
    assert [r.price_index for r in monthly_price_index(frame.limit(1), ["model", "kind"]).collect()] == [100.0]
