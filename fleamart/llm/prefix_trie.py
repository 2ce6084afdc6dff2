"""Prefix trie of conversations: which openings they share, and what computing them once would save.

1. A conversation becomes a row of turn digests. Equal conversations become one sequence, and
   sequences are sorted over all partitions.
2. In each partition, every two neighbours are an edge as deep as the turns they share. Edges
   are taken deepest first, and union-find joins the parts they connect: each merge is a
   branching node, with everything below it complete.
3. Nodes that reach over a partition's border are known there in part only. They are named by
   a digest of their turns, and their parts are added up.

Only digests and lengths are shuffled, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleamart.llm.tables import runs, small_side, written

_DIGEST = 16
# Up to this many nodes cross borders, their names and ids are broadcast (under 100 bytes a row).
_BROADCAST_ROWS = 500_000
_NODE = "conversation LONG, depth LONG, parent LONG, n_conversations LONG, n_children LONG, n_leaves LONG, saved LONG, sequence BINARY, name BINARY, parent_name BINARY"


class Trie(NamedTuple):
    """``nodes`` of the trie, and the ``sequence`` of turns that each ``conversation`` has."""

    nodes: DataFrame
    conversations: DataFrame


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two sequences have in common from their start."""
    low, high = 0, min(len(one), len(other)) // _DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if one[low * _DIGEST : middle * _DIGEST] == other[low * _DIGEST : middle * _DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def _names(sequence: bytes, deepest: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``deepest`` turns."""
    state, names = hashlib.md5(usedforsecurity=False), []
    for depth in range(deepest + 1):
        names.append(state.copy().digest())
        state.update(sequence[depth * _DIGEST : (depth + 1) * _DIGEST])
    return names


class Forest:
    """The nodes of sorted, distinct sequences.

    ``left`` and ``right`` say how many turns the first and the last sequence share with their
    neighbours in other partitions; -1 if there is none. What several partitions see of a
    node adds up: a turn is counted where the first sequence with it is.
    """

    def __init__(self, sequences: list[bytes], copies: list[int], smallest: list[int], lengths: list[list[int]], left: int, right: int):
        self.sequences, self.left, self.right, self.size = sequences, left, right, len(sequences)
        # Characters up to each depth, for all sequences one after the other.
        self.offset = np.cumsum([0, *(len(n) + 1 for n in lengths[:-1])])
        self.characters = np.concatenate([np.cumsum([0, *n]) for n in lengths])
        # Columns of a node: the first ``size`` are the sequences' last turns, then come branching nodes.
        self.depth = [len(s) // _DIGEST for s in sequences]
        self.parent = [-1] * self.size
        self.first, self.last = list(range(self.size)), list(range(self.size))
        self.count, self.least = list(copies), list(smallest)
        self.leaves, self.children, self.saved = [1] * self.size, [0] * self.size, [0] * self.size
        self.leaves[-1] = int(self.depth[-1] > right)
        self._connect()

    def _connect(self) -> None:
        common = [shared_turns(a, b) for a, b in zip(self.sequences, self.sequences[1:], strict=False)]
        group, top = list(range(self.size)), list(range(self.size))

        def root(x: int) -> int:
            while group[x] != x:
                group[x] = x = group[group[x]]
            return x

        # Equally deep edges go from left to right, so the node at their depth is on the left.
        for edge in sorted(range(self.size - 1), key=lambda i: -common[i]):
            a, b = root(edge), root(edge + 1)
            node = top[a]
            if self.depth[node] > common[edge]:
                node = self._branch(node, common[edge])
            elif node == self.last[node]:
                self.leaves[node] = 0  # a sequence that others go on from
            self._attach(top[b], node)
            group[b], top[a] = a, node

    def _branch(self, child: int, depth: int) -> int:
        for column, value in (
            (self.depth, depth),
            (self.parent, -1),
            (self.first, self.first[child]),
            (self.last, self.last[child]),
            (self.count, 0),
            (self.least, self.least[child]),
            (self.leaves, 0),
            (self.children, 0),
            (self.saved, 0),
        ):
            column.append(value)
        self._attach(child, len(self.depth) - 1)
        return len(self.depth) - 1

    def _attach(self, child: int, node: int) -> None:
        self.parent[child] = node
        start, depth = self.first[child], self.depth[node]
        known = self.left if start == 0 else -1
        self.count[node] += self.count[child]
        self.least[node] = min(self.least[node], self.least[child])
        self.leaves[node] += self.leaves[child]
        self.children[node] += depth + 1 > known
        self.last[node] = max(self.last[node], self.last[child])
        at = lambda d: int(self.characters[self.offset[start] + d])
        below, deep = at(self.depth[child]), self.depth[child]
        self.saved[node] += self.saved[child] + self.count[child] * (below - at(depth)) - (below - at(min(deep, max(depth, known))))

    def rows(self) -> pa.RecordBatch:
        """A row per depth: a node stands for all depths down from its parent, which the same conversations have."""
        parent = np.array(self.parent)
        depth, first, last, least, count, leaves, children, saved = (
            np.array(c, np.int64) for c in (self.depth, self.first, self.last, self.least, self.count, self.leaves, self.children, self.saved)
        )
        above = np.where(parent >= 0, depth[parent], -1)
        node = np.repeat(np.arange(len(depth)), depth - above)
        level = np.arange(len(node)) - np.repeat(np.cumsum(depth - above) - depth - 1, depth - above)
        known = np.where(first[node] == 0, self.left, -1)
        at = lambda d: self.characters[self.offset[first[node]] + d]
        below, bottom = at(depth[node]), level == depth[node]
        total = saved[node] + count[node] * (below - at(np.maximum(level - 1, 0))) - (below - at(np.minimum(depth[node], np.maximum(np.maximum(level - 1, 0), known))))
        over = np.where(level == above[node] + 1, parent[node], node)

        names = [_names(self.sequences[i], limit) for i, limit in ((0, self.left), (-1, self.right))]

        def crossing(nodes: np.ndarray, levels: np.ndarray) -> list[bytes | None]:
            """Names of the nodes that other partitions may have too."""
            left, right = (first[nodes] == 0) & (levels <= self.left), (last[nodes] == self.size - 1) & (levels <= self.right)
            out: list[bytes | None] = [None] * len(nodes)
            for i in np.flatnonzero((left | right) & (levels >= 0)):
                out[i] = names[0][levels[i]] if left[i] else names[1][levels[i]]
            return out

        own, higher = crossing(node, level), crossing(over, level - 1)
        hidden = np.array([h is not None for h in higher], bool) | (level == 0)
        ends = [hashlib.md5(self.sequences[n], usedforsecurity=False).digest() if e else None for n, e in zip(node.tolist(), (bottom & (node < self.size)).tolist(), strict=True)]
        columns = [
            pa.array(least[node]),
            pa.array(level),
            pa.array(least[over], mask=hidden),
            pa.array(count[node]),
            pa.array(np.where(bottom, children[node], level + 1 > known).astype(np.int64)),
            pa.array(leaves[node]),
            pa.array(total),
            *(pa.array(c, pa.binary()) for c in (ends, own, higher)),
        ]
        return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _NODE.split(", ")])


def _sequences(turns: DataFrame, conversations: DataFrame | None, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conversation, sequence, turns BINARY, lengths): digests of all turns in order, and their characters."""
    told, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    digest = F.md5(F.concat(F.char_length(told).cast("string"), F.lit(":"), told, said))
    row = F.struct(F.col(turn).alias("turn"), told.alias("role"), digest.alias("digest"), F.char_length(said).alias("length"))
    rows = turns.select(F.col(conversation).cast("long").alias("conversation"), row.alias("row"))
    if conversations is not None:
        named = conversations.select(F.col(conversation).cast("long").alias("conversation"))
        rows = rows.unionByName(named, allowMissingColumns=True)
    ordered = rows.where("conversation IS NOT NULL").groupBy("conversation").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    digests = F.unhex(F.array_join(F.transform("rows", lambda r: r.digest), ""))
    return ordered.select("conversation", digests.alias("turns"), F.transform("rows", lambda r: r.length).alias("lengths")).select(
        "conversation", F.unhex(F.md5("turns")).alias("sequence"), "turns", "lengths"
    )


def joined_where_present(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """A left join on ``key``; rows without a key stay where they are instead of meeting in one task."""
    return left.where(F.col(key).isNotNull()).join(right, key, "left").unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Trie:
    """The trie of all conversations: a node for each distinct sequence of first turns.

    ``nodes`` has, for each node: ``conversation``, the smallest one that starts this way;
    ``depth``, its number of turns, 0 for the root; ``parent``, the parent's conversation (null
    for the root); ``n_conversations``; ``n_children``; ``n_leaves``, the nodes below or at it without
    children; ``saved``, the characters that need not be processed again if each turn below or at it
    is computed once for all conversations that share it; and ``sequence``, which is null unless
    conversations end here. ``Trie.conversations`` has the sequence of each conversation.

    Turns are equal if role and text are. They are ordered by number, null first, and
    equal numbers by role and then by a digest of the text; repeated rows stay. Null roles and
    texts are empty, and rows without a conversation id are left out. ``conversations`` may
    name some that have no turns: these end at the root. Other columns are ignored. Without
    any conversation there are no nodes. The turn digests of one conversation (16 bytes a turn) must fit in a task.
    """
    each = written(_sequences(turns, conversations, conversation, turn, role, text), "sequences")
    # Copies are counted before they are shuffled.
    distinct = each.groupBy("sequence").agg(
        F.count(F.lit(1)).alias("copies"), F.min("conversation").alias("smallest"), F.any_value(F.struct("turns", "lengths")).alias("one")
    )
    in_order = distinct.select("copies", "smallest", "one.*").repartitionByRange("turns").sortWithinPartitions("turns")
    placed = written(in_order.withColumn("part", F.spark_partition_id()), "sorted-sequences")

    # Two sequences for each partition.
    borders = placed.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).orderBy("part").collect()
    between = [shared_turns(a["last"], b["first"]) for a, b in zip(borders, borders[1:], strict=False)]
    sides = {b.part: (left, right) for b, left, right in zip(borders, [-1, *between], [*between, -1], strict=False)}

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, *columns in runs(batches, ["part"], ["part", "turns", "copies", "smallest", "lengths"]):
            yield Forest(*columns, *sides[part[0]]).rows()

    forests = written(placed.repartition("part").sortWithinPartitions("part", "turns").mapInArrow(grow, _NODE), "forests")
    sums = [F.sum(c).alias(c) for c in ("n_conversations", "n_children", "n_leaves", "saved")]
    same = [F.max(c).alias(c) for c in ("depth", "parent", "sequence", "parent_name")]
    crossing = small_side(forests.where("name IS NOT NULL").groupBy("name").agg(F.min("conversation").alias("conversation"), *sums, *same), _BROADCAST_ROWS)
    nodes = forests.where("name IS NULL").unionByName(crossing)
    parents = crossing.select(F.col("name").alias("parent_name"), F.col("conversation").alias("_parent"))
    named = joined_where_present(nodes, parents, "parent_name").withColumn("parent", F.coalesce("parent", "_parent"))
    columns = ("conversation", "depth", "parent", "n_conversations", "n_children", "n_leaves", "saved", "sequence")
    return Trie(named.select(*columns), each.select("conversation", "sequence"))


def id_digests(conversations: DataFrame) -> DataFrame:
    """(sequence, ids_sha256): SHA-256 of the ids of each sequence's conversations, ascending, with commas between.

    Ids pass through in order, so a sequence may have any number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            names, ids, done = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            for name, number in zip(names, ids, strict=True):
                if name == current:
                    state.update(b",%d" % number)
                    continue
                if current is not None:
                    done.append((current, state.hexdigest()))
                current, state = name, hashlib.sha256(b"%d" % number)
            yield _digested(done)
        yield _digested([(current, state.hexdigest())] if current is not None else [])

    dealt = conversations.select("sequence", "conversation").repartition("sequence").sortWithinPartitions("sequence", "conversation")
    return dealt.mapInArrow(digest, "sequence BINARY, ids_sha256 STRING")


def _digested(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["sequence", "ids_sha256"])
