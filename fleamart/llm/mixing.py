"""Mixing sources to target weights by pivotal rounding of copy counts.

Every source gets a target size, so each of its documents should be copied
``target / source size`` times. The whole part of that is certain; the fraction is rounded
so that the source's total stays put: two documents with fractions meet, and chance moves
weight from one to the other until one of them has 0 or 1. Documents meet in order of
size, so what one loses another of about that size gains.

The rounding runs as a tree. The leaves are hash groups of each source's documents, and
each passes on the one document it could not settle; groups of those go on the same way.

This keeps the number of copies, while a source's words may still miss their target by a few
documents. So a few roundings are turned round at the end, those of large documents first,
wherever that brings the source nearer to its target.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleamart.llm.tables import small_side, written

LEAF_ROWS = 20_000
FAN_IN = 1_000
# Up to this many sources, their table is broadcast (about 100 bytes a row).
BROADCAST_SOURCES = 100_000
# Up to this many rows, their numbers and copies are broadcast (under 50 bytes a row).
BROADCAST_ROWS = 500_000

# Documents of each source, rounding and power of two in size that may have their rounding turned.
TURNED_PER_SIZE = 32

WORD = r"[^\x20\x09-\x0D]+"


def size_in_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, max_copies: float) -> DataFrame:
    """``sizes`` (source, source_size, docs) with each source's ``target``.

    Targets share the total size by weight, but none is above ``max_copies`` times its
    source's size; what is cut off is shared among the others by weight. Sources reach
    their cap in the order of cap / weight, so one ordered pass over the sources finds
    where capping ends. The table has one row per source, with no texts.
    """
    by_room = Window.orderBy("room", "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    capped = ranked.withColumns({"weight": weight, "cap": F.col("source_size") * F.lit(float(max_copies))}).withColumn("room", F.col("cap") / F.col("weight"))
    left = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_room), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0.0))
    )
    levelled = capped.withColumn("level", left)
    # The first source, in this order, that has room for its share sets the level for all that do.
    level = F.min(F.when(F.col("room") > F.col("level"), F.struct("room", "rank", "level"))).over(everything).level
    return levelled.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))).drop("weight", "cap", "room", "level", "rank")


def _settle(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Round the fractions of sorted rows, group by group; rows leave as soon as they are settled.

    Each batch has ``_group``, ``_fraction`` and ``_extra`` (null: not settled). At most one row
    is held back, so memory does not depend on the size of a group.
    """
    held: pa.RecordBatch | None = None
    held_group, held_fraction, dice = None, 0.0, random.Random()
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        names = batch.schema.names
        groups = batch.column(names.index("_group")).to_pylist()
        fractions = batch.column(names.index("_fraction")).to_numpy(zero_copy_only=False).copy()
        extra: list[int | None] = [None] * len(groups)
        current = 0 if held is not None else None
        for i in range(1 if held is not None else 0, len(groups)):
            if current is None or groups[i] != held_group:
                held_group, current = groups[i], i
                dice = random.Random(f"{seed} {held_group}")
                held_fraction = fractions[i]
                continue
            a, b = held_fraction, fractions[i]
            together, roll = a + b, dice.random()
            if together < 1:
                # One of the two gets nothing, the other both fractions.
                winner, loser = (current, i) if roll * together < a else (i, current)
                extra[loser], rest = 0, together
            else:
                # One gets a copy, the other what is left.
                loser, winner = (current, i) if roll * (2 - together) < 1 - a else (i, current)
                extra[winner], rest, winner = 1, together - 1, loser
            current, held_fraction = winner, rest
        if current is None:
            continue
        fractions[current] = held_fraction
        position = names.index("_fraction")
        batch = batch.set_column(position, batch.schema.field(position), pa.array(fractions))
        batch = batch.set_column(names.index("_extra"), batch.schema.field(names.index("_extra")), pa.array(extra, pa.int32()))
        held = batch.slice(current, 1)
        yield batch.filter(pa.array(np.arange(len(groups)) != current))
    if held is not None:
        yield held


def _turned(rounded: DataFrame) -> DataFrame:
    """(_row, _turned): the roundings to turn round, and the new ones.

    From the largest document down, each is turned if its source is then nearer to its target.
    What is missing soon is less than the size of the next documents, so a few of each
    size are enough, and no task sees more of a source.
    """
    taken = F.sum(F.col("_size") * (F.floor("_wanted") + F.col("_extra")))
    missing = rounded.groupBy("_group").agg((F.first("target") - taken).alias("missing"))
    open_rows = rounded.where(F.col("_wanted") > F.floor("_wanted"))
    size = F.floor(F.log2("_size"))
    largest = Window.partitionBy("_group", "_extra", size).orderBy(F.col("_size").desc(), "_tie", "_row")
    few = open_rows.withColumn("_rank", F.row_number().over(largest)).where(F.col("_rank") <= TURNED_PER_SIZE)

    def turn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_size", "_tie", "_row"], ascending=[False, True, True])
        left, sizes, extra = rows["missing"].iloc[0], rows["_size"].tolist(), rows["_extra"].tolist()
        before = None
        while before != left:  # every turn brings the source nearer, so this ends
            before = left
            for i, size in enumerate(sizes):
                change = -size if extra[i] else size
                if abs(left - change) < abs(left):
                    left, extra[i] = left - change, 1 - extra[i]
        return pd.DataFrame({"_row": rows["_row"], "_turned": extra})[rows["_extra"].to_numpy() != extra]

    joined = few.select("_group", "_row", "_tie", "_size", "_extra").join(missing, "_group")
    return joined.groupBy("_group").applyInPandas(turn, "_row LONG, _turned INT")


def mix(
    docs: DataFrame, size: str, source: str = "source", weights: tuple[float, ...] = (5, 2, 1), max_copies: float = 3, seed: int = 0, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """``docs`` with ``source_size`` and ``target`` of each row's source, and its number of ``copies``.

    ``weights`` repeat over the sources in code-point order, a null source last. Each row
    is copied at most ``max_copies`` times, rounded up. Sizes that are null count as 0, and
    rows of size 0 get no copies. The result depends on the rows, the seed and ``leaf_rows`` alone, so reruns
    agree; repeated rows are rounded one by one. Columns named like the three are replaced.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn(size, F.coalesce(F.col(size), F.lit(0)))
    tie = F.xxhash64(*(F.col(c).cast("string") for c in docs.columns))
    # Rows get a number and stay where they are; only numbers and sizes go through the tree.
    numbered = written(docs.select(F.struct("*").alias("doc"), tie.alias("_tie"), F.monotonically_increasing_id().alias("_row")), "mix-rows")
    sizes = numbered.select("_row", "_tie", F.col("doc").getField(source).alias("_of"), F.col("doc").getField(size).alias("_size"))
    totals = sizes.groupBy(F.col("_of").alias("source")).agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    targets = written(source_targets(totals, weight, max_copies), "mix-targets")
    known = targets.withColumnRenamed("source", "_source").withColumnRenamed("docs", "_docs")
    if targets.count() <= BROADCAST_SOURCES:
        known = F.broadcast(known)
    each = sizes.join(known, F.col("_of").eqNullSafe(F.col("_source")), "left").drop("_of")

    wanted = F.when(F.col("_size") > 0, F.least(F.lit(float(max_copies)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    leaf = F.pmod("_tie", F.ceil(F.col("_docs") / leaf_rows))
    each = each.withColumns({"_wanted": wanted, "_leaf": leaf}).drop("_docs")
    each = each.withColumn("_fraction", F.col("_wanted") - F.floor("_wanted")).withColumn("_extra", F.lit(None).cast("int"))
    settled, level = [each.where("_fraction = 0").withColumn("_extra", F.lit(0))], 0
    open_rows = each.where("_fraction > 0")
    while True:
        grouped = open_rows.withColumn("_group", F.concat_ws("/", F.lit(str(level)), "_leaf", F.coalesce(F.concat(F.lit("="), F.hex("_source")), F.lit("null"))))
        dealt = grouped.repartition("_group").sortWithinPartitions("_group", "_size", "_tie")
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in dealt.schema])
        result = written(dealt.mapInArrow(lambda batches: _settle(batches, seed), schema), "mix-level").drop("_group")
        settled.append(result.where("_extra IS NOT NULL"))
        open_rows = result.where("_extra IS NULL")
        if open_rows.agg(F.max("_leaf")).first()[0] in (None, 0):
            break
        open_rows, level = open_rows.withColumn("_leaf", F.floor(F.col("_leaf") / FAN_IN)), level + 1
    # One row per source is left; its fraction is the chance of one more copy.
    roll = (F.pmod(F.xxhash64(F.lit(seed), "_tie"), F.lit(1 << 30))) / float(1 << 30)
    settled.append(open_rows.withColumn("_extra", (roll < F.col("_fraction")).cast("int")))
    rounded = reduce(DataFrame.unionByName, settled).withColumn("_group", F.coalesce(F.concat(F.lit("="), F.hex("_source")), F.lit("null")))
    rounded = written(rounded.select("_row", "_tie", "_size", "_wanted", "_extra", "_group", "source_size", "target"), "rounded")
    turned = small_side(_turned(rounded), BROADCAST_ROWS)
    copies = (F.floor("_wanted") + F.coalesce("_turned", "_extra")).cast("int").alias("copies")
    rounded = rounded.join(turned, "_row", "left").select("_row", "source_size", "target", copies)
    return numbered.join(small_side(rounded, BROADCAST_ROWS), "_row").select("doc.*", "source_size", "target", "copies")
