"""Connected components of listings linked through shared values ("hubs").

Listings are linked when they share a hub value, such as a body text. Instead of
emitting every pair of listings that share a hub, each listing is linked to the least
one of its hub. These links are then contracted: every node merges into its least
neighbour, and links within a merged node drop out, until none is left. Each round
leaves a fraction of the nodes, so all rounds together take little more than the first,
however long the chains of reposts are.
Nodes and hub values are replaced by 64-bit ids once (hashes checked to be
collision-free, else exact numbering), so the rounds shuffle only small keys. Hashes
also put the nodes in random order, which keeps the number of rounds low.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleamart.session import checkpointed, staged


_log = logging.getLogger(__name__)

# Links of one hub that are kept together; a larger hub is split into blocks of about this size.
BLOCK_ROWS = 20_000


def hub_links(edges: DataFrame, hub_hash=F.xxhash64) -> DataFrame:
    """Distinct (node, hub_id) pairs, with a 64-bit id standing for each hub value.

    Hub values are hashed, and one aggregation checks that every hash stands for a
    single value (its least and greatest value per hash are equal). Only if two
    values share a hash are ids assigned exactly instead, by numbering the distinct
    values and joining them back; either way no two hubs share an id.
    """
    keyed = edges.withColumn("hub_id", hub_hash(F.col("hub")))
    spans = keyed.groupBy("hub_id").agg(F.min("hub").alias("_lo"), F.max("hub").alias("_hi"))
    if spans.where(F.col("_lo") != F.col("_hi")).limit(1).count() == 0:
        return keyed.select("node", "hub_id").distinct()
    _log.warning("hub hashes collide; numbering hub values exactly")
    hub_ids = checkpointed(edges.select("hub").distinct().withColumn("hub_id", F.monotonically_increasing_id()))
    return edges.join(hub_ids, "hub").select("node", "hub_id").distinct()


def in_blocks(links: DataFrame, block_rows: int) -> DataFrame:
    """``links`` with the number of ``blocks`` their hub is split into, and the ``block`` of each link.

    Only hubs of more than ``block_rows`` links are split. They are broadcast, as there
    is at most one for every ``block_rows`` links.
    """
    sizes = links.groupBy("hub_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > block_rows)
    split = sizes.select("hub_id", F.ceil(F.col("_rows") / block_rows).cast("int").alias("_split"))
    blocked = links.join(F.broadcast(split), "hub_id", "left").withColumn("blocks", F.coalesce("_split", F.lit(1)))
    return blocked.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).drop("_split")


def node_ids(nodes: DataFrame, node_hash=F.xxhash64) -> tuple[DataFrame, bool]:
    """Distinct (node, id) with a 64-bit id for each node, and whether the ids are the nodes' hashes.

    Nodes are numbered instead if two of them share a hash.
    """
    named = staged(nodes.select("node").where(F.col("node").isNotNull()).distinct().withColumn("id", node_hash("node").cast("long")), "node-ids")
    if named.groupBy("id").agg(F.count(F.lit(1)).alias("_nodes")).where(F.col("_nodes") > 1).limit(1).count() == 0:
        return named, True
    _log.warning("node hashes collide; numbering nodes exactly")
    return staged(named.select("node").withColumn("id", F.monotonically_increasing_id()), "node-ids"), False


def linked_pairs(links: DataFrame, block_rows: int) -> DataFrame:
    """Distinct pairs (a, b), a > b, that connect the nodes of each hub: (node, hub_id) ``links`` without a pair for every two nodes.

    Each node is paired with the least one of its block, and that one with the least of the hub.
    """
    block = Window.partitionBy("hub_id", "block")
    headed = in_blocks(links, block_rows).withColumn("head", F.min("node").over(block))
    heads = headed.where(F.col("blocks") > 1).select("hub_id", "head").distinct()
    tops = heads.withColumn("top", F.min("head").over(Window.partitionBy("hub_id")))
    pairs = headed.select(F.col("node").alias("a"), F.col("head").alias("b")).unionByName(tops.select(F.col("head").alias("a"), F.col("top").alias("b")))
    return pairs.where(F.col("a") != F.col("b")).distinct()


def contracted(pairs: DataFrame) -> DataFrame:
    """(id, root) of every node in ``pairs`` (a, b); nodes have the same root if pairs connect them."""
    merges = []
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Staged, so that the joins can split a node with very many neighbours.
        merged = staged(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("root")), "merged-nodes")
        merges.append(merged)
        moved = pairs.join(merged.select(F.col("id").alias("a"), F.col("root").alias("root_a")), "a")
        moved = moved.join(merged.select(F.col("id").alias("b"), F.col("root").alias("root_b")), "b").where(F.col("root_a") != F.col("root_b"))
        pairs = staged(moved.select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b")).distinct(), "links")
        left = pairs.count()
        _log.info("contraction round %d: %d links left", len(merges), left)
        if left == 0:
            break
    roots = merges.pop()
    while merges:
        later = roots.select(F.col("id").alias("root"), F.col("root").alias("later"))
        roots = staged(merges.pop().join(later, "root", "left").select("id", F.coalesce("later", "root").alias("root")), "roots")
    return roots


def components(edges: DataFrame, nodes: DataFrame, hub_hash=F.xxhash64, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Label every node with the least node key of its component.

    ``edges`` has columns (node STRING, hub) and ``nodes`` has (node STRING). Nodes
    without edges form components of their own. Returns (node, label). ``hub_hash``
    gives the ids of hubs and nodes.
    """
    named, hashed = node_ids(nodes, hub_hash)
    links = hub_links(edges.where(F.col("node").isNotNull()), hub_hash)
    links = links.withColumn("node", hub_hash("node").cast("long")) if hashed else links.join(named, "node").select(F.col("id").alias("node"), "hub_id")
    pairs = staged(linked_pairs(staged(links, "hub-links"), block_rows), "links")
    rooted = staged(named.join(contracted(pairs), "id").select("node", "root"), "rooted-nodes")
    least = staged(rooted.groupBy("root").agg(F.min("node").alias("label")), "labels")
    linked = rooted.join(least, "root").select("node", "label")
    return staged(named.select("node").join(linked, "node", "left").select("node", F.coalesce("label", "node").alias("label")), "labels")


def component_sizes(labels: DataFrame) -> DataFrame:
    """Every node with its label and ``group_size``, the number of nodes that share the label."""
    # Staged, so that the nodes of a very large group can be split over tasks in the join.
    sizes = staged(labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")), "group-sizes")
    return labels.join(sizes, "label")
