"""Reading input tables and keeping intermediate ones in the shared checkpoint folder."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleamart.session import fresh_work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder.rstrip("/"), f"{name}.parquet"))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new folder on shared storage, and read from there.

    This cuts the lineage: later steps read files that every executor can open, so a
    lost executor costs no recomputation of what came before.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_fewer_texts(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB, unless the session sets a limit of its own.

    Spark sends up to 64 MB at once, and a Python worker holds whole texts several times over.
    The setting stays, as the caller runs the plan later; batches of short rows are as before.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) == "67108864b":
        spark.conf.set(name, "1m")


def readable(text: str) -> Column:
    """A text column that Python can decode: bytes that are no UTF-8 become replacement characters."""
    return F.make_valid_utf8(F.col(text).cast("string"))


def small_side(df: DataFrame, rows: int, lists: str | None = None) -> DataFrame:
    """``df`` on shared storage, marked for broadcast if it has at most ``rows`` rows.

    The entries of the array column ``lists`` count as rows too, as one row may hold many.
    """
    kept = written(df, "join-side")
    size = F.count(F.lit(1)) + (F.coalesce(F.sum(F.size(lists)), F.lit(0)) if lists else 0)
    return F.broadcast(kept) if kept.agg(size).first()[0] <= rows else kept


def text_key(text: str) -> Column:
    """A 128-bit key of a text column, to find the same text again; null for null."""
    return F.unhex(F.md5(F.col(text)))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str], values: list[str]) -> Iterator[list[list]]:
    """The value columns of each run of rows with equal keys, over sorted batches."""
    current, held = None, [[] for _ in values]
    for batch in batches:
        names = batch.schema.names
        rows = list(zip(*(batch.column(names.index(k)).to_pylist() for k in keys), strict=True))
        columns = [batch.column(names.index(v)).to_pylist() for v in values]
        start = 0
        for i, key in enumerate(rows):
            if key != current:
                for total, column in zip(held, columns, strict=True):
                    total += column[start:i]
                if held[0]:
                    yield held
                current, held, start = key, [[] for _ in values], i
        for total, column in zip(held, columns, strict=True):
            total += column[start:]
    if held[0]:
        yield held
