"""Repost groups and near copies against brute-force versions on small data."""

from itertools import combinations

import pytest

from fleamart.operators import similarity
from fleamart.plans import listing_groups
from fleamart.sources.tables import read_table


def _grams(t):
    return {t[i : i + 3] for i in range(len(t) - 2)}


def test_repost_groups_match_union_find(spark, sf0001):
    rows = read_table(spark, sf0001, "raw_listings").dropDuplicates(["market", "id"]).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    hubs = {}
    for r in rows:
        node = f"{r.market}/{r.id}"
        parent.setdefault(node, node)
        keys = []
        if r.context:
            keys.append(("c", r.context))
        if r.title and r.price is not None:
            keys.append(("t", r.title, r.price))
        for k in keys:
            if k in hubs:
                a, b = find(node), find(hubs[k])
                parent[max(a, b)] = min(a, b)
            else:
                hubs[k] = node
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    want = {}
    for group in members.values():
        for n in group:
            want[n] = (min(group), len(group))
    got = {f"{r.market}/{r.id}": (r.group_id, r.group_size) for r in listing_groups.repost_groups(spark, sf0001).collect()}
    assert got == want


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_near_copies_match_all_pairs(spark, sf0001, block_rows):
    bodies = [r.context for r in read_table(spark, sf0001, "raw_listings").select("context").distinct().collect()]
    # Made-up near copies of one body for the test: one character changed, one appended.
    base = next(b for b in bodies if b and len(b) > 60)
    extra = [base[:30] + "X" + base[31:], base + " 끝", "짧은 글"]
    texts = sorted({b for b in bodies + extra if b is not None and len(b) >= 20})
    want = {}
    for a, b in combinations(texts, 2):
        ga, gb = _grams(a), _grams(b)
        s = len(ga & gb) / len(ga | gb)
        if s >= 0.8:
            want[(min(a, b), max(a, b))] = round(s, 9)
    df = spark.createDataFrame([(t,) for t in bodies + extra], "text string")
    got = {(r.text_a, r.text_b): round(r.similarity, 9) for r in similarity.near_duplicate_texts(df, 0.8, block_rows=block_rows).collect()}
    assert got == want
    assert len(want) >= 2


def test_gram_sets_count_code_points(spark):
    texts = ["급매🔥🔥 아이폰\r\n14 프로", "ab\ncd", "abc", "x y z🔥", "🔥", "ab"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "tid long, text string")
    got = {r.tid: (sorted(r.grams), r.size) for r in similarity.gram_sets(df).collect()}
    for i, t in enumerate(texts):
        want = sorted(_grams(t))
        assert got[i] == (want, len(want))


def test_components_on_a_long_chain(spark):
    from fleamart.operators import components

    # Made-up chain for the test: node i shares hub i with node i + 1, plus two lone nodes.
    n = 150
    names = [f"n{i:04d}" for i in range(n)]
    edges = [(names[i], f"h{i}") for i in range(n - 1)] + [(names[i + 1], f"h{i}") for i in range(n - 1)]
    edges_df = spark.createDataFrame(edges, "node string, hub string")
    nodes_df = spark.createDataFrame([(x,) for x in names + ["z1", "z2"]], "node string")
    got = {r.node: r.label for r in components.components(edges_df, nodes_df).collect()}
    assert all(got[x] == "n0000" for x in names)
    assert got["z1"] == "z1" and got["z2"] == "z2"


def test_long_chains_take_few_rounds(spark, caplog):
    from fleamart.operators import components

    # Made-up chain for the test: each of 300 nodes shares a hub with the next one.
    edges = spark.createDataFrame([(f"n{i + j:04d}", f"h{i}") for i in range(299) for j in (0, 1)], "node string, hub string")
    with caplog.at_level("INFO", logger=components.__name__):
        got = components.components(edges, edges.select("node")).collect()
    assert {r.label for r in got} == {"n0000"} and len(got) == 300
    assert 1 <= sum("round" in r.getMessage() for r in caplog.records) <= 20


def test_components_of_a_hot_hub_are_split_and_stay_whole(spark):
    from fleamart.operators import components

    # Made-up links for the test: half of all nodes share one hub, the others come in pairs.
    edges = [(f"a{i:04d}", "hot") for i in range(1000)] + [(f"b{i:04d}", f"h{i // 2}") for i in range(1000)]
    edges_df = spark.createDataFrame(edges, "node string, hub string")
    blocks = components.in_blocks(components.hub_links(edges_df), 100).groupBy("hub_id", "block").count()
    assert max(r["count"] for r in blocks.collect()) < 200
    got = {r.node: r.label for r in components.components(edges_df, edges_df.select("node"), block_rows=100).collect()}
    assert got == {n: "a0000" if h == "hot" else f"b{int(n[1:]) // 2 * 2:04d}" for n, h in edges}


def test_components_stay_exact_when_hub_hashes_collide(spark, sf0001):
    from pyspark.sql import functions as F

    from fleamart.operators import components

    raw = read_table(spark, sf0001, "raw_listings").dropDuplicates(["market", "id"])
    node = F.concat(F.col("market"), F.lit("/"), F.col("id"))
    edges = raw.where(F.col("context").isNotNull() & (F.col("context") != "")).select(node.alias("node"), F.col("context").alias("hub"))
    nodes = raw.select(node.alias("node"))
    exact = {r.node: r.label for r in components.components(edges, nodes).collect()}
    # A hash with only a few values forces collisions, and so the exact numbering path.
    few = lambda c: F.pmod(F.xxhash64(c), F.lit(3))
    forced = {r.node: r.label for r in components.components(edges, nodes, hub_hash=few).collect()}
    assert forced == exact
    assert len(set(exact.values())) < len(exact)


def test_texts_that_only_share_phrases_are_no_candidates(spark):
    import random

    dice = random.Random(5)
    # Made-up phrases for the test: every text shares most of its own with many others.
    phrases = ["".join(dice.choice("abcdefghijklmnop") for _ in range(20)) for _ in range(24)]
    texts = [" ".join(dice.sample(phrases, 5)) for _ in range(500)]
    sets = [_grams(t) for t in texts]
    want = {(a, b) for a, b in combinations(range(500), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    found = similarity.candidate_pairs(spark.createDataFrame(list(enumerate(texts)), "tid long, text string"), 0.8, 200).collect()
    assert want <= {tuple(r) for r in found}
    assert len(found) < len(want) + 100
