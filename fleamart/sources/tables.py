"""Parquet tables of a data folder, read with explicit schemas."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "search_terms": "keyword STRING, term STRING",
    "stored_pages": "url STRING, html STRING, fetched_at TIMESTAMP_NTZ",
    "search_crawls": "url STRING, html STRING, fetched_at TIMESTAMP_NTZ",
    "url_registry": "id BIGINT, num BIGINT, site_name STRING, keyword STRING",
    "posts": (
        "id BIGINT, title STRING, context STRING, price BIGINT, upload_date TIMESTAMP_NTZ, "
        "location STRING, status INT, img_url STRING, upload_token STRING"
    ),
    "raw_listings": (
        "market STRING, id STRING, title STRING, context STRING, price STRING, upload_date STRING, "
        "location STRING, status STRING, img_url STRING, condition STRING"
    ),
}


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written to the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
