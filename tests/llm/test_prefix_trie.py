"""The trie of conversations against one built turn by turn, on made-up chat turns."""

import hashlib
import random

import pytest

from fleamart.llm import prefix_trie, queries

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING, depth STRING"


def nodes_of(conversations):
    """(smallest id, depth, parent, conversations, children, leaves, saved characters, digest of the ids that end here)."""
    members = {}
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(number)
    rows = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ended = ",".join(str(n) for n in sorted(own) if len(conversations[n]) == len(path))
        rows.add(
            (
                min(own),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(own),
                sum(len(p) == len(path) + 1 for p in below),
                sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below),
                sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                hashlib.sha256(ended.encode()).hexdigest(),
            )
        )
    return rows


def made(seed, count):
    """Conversations of a few different turns, so that openings recur; some are copies, some have no turns."""
    dice = random.Random(seed)
    spoken = [("user", "ä"), ("user", "hello"), ("assistant", "hello"), ("system", "")]
    return {dice.randrange(10_000): [dice.choice(spoken[: dice.randint(1, 4)]) for _ in range(dice.choice([0, 1, 2, 3, 5, 9]))] for _ in range(count)}


def frames(spark, conversations):
    rows = [(c, t, *said, "clash") for c, turns in conversations.items() for t, said in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id LONG")


@pytest.mark.parametrize("parts", [1, 7, 60])
def test_nodes_match_a_plain_trie(spark, parts):
    conversations = made(parts, 300)
    # Small partitions are merged otherwise, and nodes would cross few borders.
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = queries.shared_openings(*frames(spark, conversations)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == nodes_of(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first", None), (1, 0, None, None, None), (1, 0, None, None, None), (None, 0, "user", "lost", None), (2, 5, "user", "first", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    trie = prefix_trie.build_trie(frame)
    shown = {(r.conversation, r.depth, r.parent, r.n_conversations, r.saved) for r in trie.nodes.collect()}
    assert shown == {(1, 0, None, 2, 5), (1, 1, 1, 2, 5), (1, 2, 1, 1, 0), (1, 3, 1, 1, 0)}
    assert trie.conversations.count() == 2
    assert prefix_trie.build_trie(frame.where("false")).nodes.count() == 0


def test_a_long_conversation(spark):
    long = [("user", str(i % 7)) for i in range(3000)]
    conversations = {1: long, 2: long[:2000], 3: long[:2000] + [("user", "other")]}
    found = queries.shared_openings(*frames(spark, conversations)).collect()
    rows = {(r.conv_id, r.depth): r for r in found}
    assert len(found) == 3002 and rows[1, 0].saved_tokens == 4000
    assert (rows[1, 2000].n_children, rows[1, 2000].n_leaves, rows[3, 2001].parent_conv_id) == (2, 2, 1)
