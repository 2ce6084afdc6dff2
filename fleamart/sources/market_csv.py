"""Market export CSV files: the cleaning job's reader and the export writer.

Exports are CSV with a header row, bodies spanning several lines and doubled
quotes. Every value is read as text. A path may be a single file or a folder of
part files, on any file system Spark reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

_READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}
_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


@dataclass(frozen=True)
class MarketFiles:
    """File names of one product's exports: ``<base><product><num>_<market>.csv`` for
    numbered markets and ``<base><product>_<market>.csv`` for the others."""

    numbered: tuple[str, ...] = ("market_a", "market_b", "market_c")
    unnumbered: tuple[str, ...] = ("market_d",)

    @property
    def markets(self) -> tuple[str, ...]:
        return self.numbered + self.unnumbered

    def path(self, base: str, product: str, num: str, market: str) -> str:
        if market in self.numbered:
            return f"{base}{product}{num}_{market}.csv"
        return f"{base}{product}_{market}.csv"


DEFAULT_MARKET_FILES = MarketFiles()


def export_path(base: str, product: str, num: str) -> str:
    return f"{base}{product}{num}_filtering.csv"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text; a leading byte-order mark is not part of the first name."""
    df = spark.read.options(**_READ_OPTIONS).csv(path)
    first = df.columns[0]
    return df.withColumnRenamed(first, first.lstrip(BOM)) if first.startswith(BOM) else df


def read_market_exports(
    spark: SparkSession, base: str, product: str, num: str, files: MarketFiles = DEFAULT_MARKET_FILES
) -> dict[str, DataFrame]:
    return {m: read_csv_text(spark, files.path(base, product, num, m)) for m in files.markets}


def write_csv(df: DataFrame, path: str, bom: bool = False, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write with header, doubled quotes and untrimmed values.

    ``bom`` starts each file with a UTF-8 byte-order mark (written as part of the
    first header name). ``single_file`` writes one part file.
    """
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def empty_as_null(df: DataFrame) -> DataFrame:
    """CSV cannot tell an empty string from a missing value; both read as null."""
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])
