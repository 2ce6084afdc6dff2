"""Places of all rows in one global order, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleamart.session import staged


def numbered(df: DataFrame, order: list[Column], name: str, parts: int | None = None) -> DataFrame:
    """``df`` with each row's place in ``order``, from 1 without gaps, as the column ``name``.

    Rows are dealt into ranges of the order and numbered inside each; the rows of all earlier
    ranges are added. ``order`` must tell all rows apart, or a range may grow with the ties.
    """
    ranged = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    # Staged, so that every later read sees the same ranges.
    placed = staged(ranged.withColumn("_part", F.spark_partition_id()), "ordered")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return placed.withColumn(name, inside).join(F.broadcast(before), "_part").withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")
