"""Grouping raw listings: repost components and near-duplicate bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleamart.operators import components, similarity
from fleamart.session import staged
from fleamart.sources.tables import read_table


def repost_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Reposts grouped transitively: listings sharing a body, or a title and a price text.

    Each (market, id) gets the least ``market/id`` of its group and the group's size.
    """
    # Texts are compared by their SHA-256 digests, so that whole texts are never shuffled.
    # The length keeps a title apart from the price after it.
    body = F.when(F.col("context") != "", F.sha2(F.concat(F.lit("body:"), "context"), 256))
    title = F.when(F.col("title") != "", F.sha2(F.concat(F.lit("title:"), F.octet_length("title"), F.lit(":"), "title", "price"), 256))
    # The de-duplicated listings feed the nodes and both kinds of hubs; they are
    # written once so their shuffle is not repeated for each use.
    raw = staged(
        read_table(spark, folder, "raw_listings")
        .select("market", "id", F.unhex(body).alias("body"), F.unhex(title).alias("title"))
        .dropDuplicates(["market", "id"])
        .withColumn("node", F.concat("market", F.lit("/"), "id")),
        "listing-hubs",
    )
    nodes = raw.select("node", "market", "id")
    hubs = raw.select("node", F.explode(F.array("body", "title")).alias("hub")).where(F.col("hub").isNotNull())
    labels = components.components(hubs, nodes.select("node"))
    sized = components.component_sizes(labels)
    return nodes.join(sized, "node").select("market", "id", F.col("label").alias("group_id"), "group_size")


def near_duplicate_listings(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct listing bodies (20+ characters) whose 3-gram Jaccard similarity
    is at least ``threshold``, with that exact similarity."""
    bodies = read_table(spark, folder, "raw_listings").select(F.col("context").alias("text"))
    pairs = similarity.near_duplicate_texts(bodies, threshold)
    return pairs.select(F.col("text_a").alias("context_a"), F.col("text_b").alias("context_b"), "similarity")
