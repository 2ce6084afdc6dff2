"""Text operators against brute force and exact round trips, on small rows built here.

All documents, pages and chat turns are made up for the tests.
"""

import gzip
import hashlib
import itertools
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleamart.llm import chat, decontamination, jaccard_join, language_id, license_scan, mixing, queries, repeats, topk, url_filter, warc

WORDS = ["".join(p) for p in itertools.product("bdgklmnprst", "aeiou", "lnrst")]


def prose(seed: int, count: int) -> str:
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) + dice.choice(WORDS) for _ in range(count))


def docs(spark, texts, first=0):
    rows = [(first + i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, key STRING")


# --- licence scan


def test_license_phrases_and_notices(spark):
    notice = license_scan.NOTICES[0].text
    texts = [
        "Under the MIT-License, and under the mit license.",
        "under the license mit",
        None,
        "",
        prose(1, 3000) + " CC BY-NC 4.0 " + prose(2, 50),
        notice.replace("granted", "given"),
    ]
    rows = {r.doc_id: r.licenses for r in license_scan.scan(docs(spark, texts)).collect()}
    starts = {i: [(m.label, m.start) for m in r.matches if m.phrase] for i, r in rows.items()}
    assert starts == {0: [("mit", 0), ("mit", 5)], 1: [], 2: [], 3: [], 4: [("cc-by-nc", 3000)], 5: []}
    assert [rows[i].n_words for i in (0, 2, 3)] == [9, 0, 0]
    assert {m.label for m in rows[5].matches} == {"mit"}
    assert all(m.containment >= 0.8 for r in rows.values() for m in r.matches)


def test_license_blocks_match_brute_force(spark):
    notice = license_scan.Notice("x", "ba la na ra sa ta ka ga", containment=0.75)
    dice = random.Random(3)
    texts = [" ".join(dice.choice("ba la na ra sa ta ka ga mo ni pu".split()) for _ in range(60)) for _ in range(40)]
    found = license_scan.scan(docs(spark, texts), notices=[notice]).collect()
    for row in found:
        words, wanted = row.text.split(), set()
        for block in range(0, 60, 8):
            if len(set(words[block : block + 16]) & set(notice.text.split())) >= 6:
                wanted.add(block)
        assert {m.start for m in row.licenses.matches} == wanted


@pytest.mark.parametrize(
    ("notice", "label"),
    [
        ("This work is licensed under the Creative Commons Attribution 4.0 International License.", "cc-by"),
        ("This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
        ("This work is licensed under the GNU General Public License, version 2.", "gpl-2"),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
    ],
)
def test_licences_with_similar_notices(spark, notice, label):
    row = license_scan.scan(docs(spark, [prose(5, 30) + " " + notice + " " + prose(6, 30)])).first()
    assert {m.label for m in row.licenses.matches} == {label}


def test_bytes_that_are_no_text(spark):
    broken = spark.sql("SELECT 1L AS doc_id, CAST(X'6F6E6520FF74776F20746872656520666F7572' AS STRING) AS text, 'aa' AS lang, 's' AS source")
    assert license_scan.scan(broken).first().licenses.n_words == 4
    assert jaccard_join.similar_texts(broken).count() == 1
    assert bytes(repeats.remove_repeats(broken).first().kept.bytes) == bytes.fromhex("6F6E6520FF74776F20746872656520666F7572")
    assert language_id.identify(broken, language_id.train(broken)).first().language.label == "aa"
    assert decontamination.find_leaks(broken, broken, item_id="doc_id").first().leaks[0].item_id == 1
    pages = spark.sql("SELECT CAST(X'687474703A2F2F612E6FFF2F78' AS STRING) AS url")
    assert url_filter.judge(pages, [url_filter.Rule("a.o", "/", "block")]).first().verdict == "allow"


# --- URL filter


def test_longest_url_rule(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    rules = [url_filter.Rule(*r) for r in rules]
    cases = {
        "https://a.example.com/en/1": ("example.com/en/", "block"),
        "https://WWW.Example.com/en/1?x=/es/": ("www.example.com/en/", "allow"),
        "https://example.com/en": ("com/", "allow"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://x.net/es/": ("net/es/", "block"),
        "http://x.net": (None, "allow"),
        "nothing": (None, "block"),
        "": (None, "block"),
        None: (None, "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url STRING, host STRING")
    for per_trie in (100, 1):
        judged = url_filter.judge(pages, rules, rules_per_trie=per_trie).collect()
        assert {r.url: (r.rule, r.verdict) for r in judged} == cases
    assert {r.verdict for r in url_filter.judge(pages, []).collect()} == {"allow", "block"}


def test_the_first_of_equal_url_rules_counts(spark):
    pages = spark.createDataFrame([("http://a.com/x",)], "url STRING")
    for verdicts in (("allow", "block"), ("block", "allow")):
        rules = [url_filter.Rule("com", "/", v) for v in verdicts]
        for per_trie in (1, 2):
            assert url_filter.judge(pages, rules, rules_per_trie=per_trie).first().verdict == verdicts[0]


def test_url_rules_match_a_scan_of_all(spark):
    dice = random.Random(8)
    hosts = [".".join(dice.choices(["a", "b", "com"], k=dice.randint(1, 3))) for _ in range(30)]
    paths = ["".join("/" + dice.choice(["x", "xy", "", "y"]) for _ in range(dice.randint(1, 3))) for _ in range(30)]
    rules = [url_filter.Rule(dice.choice(hosts), dice.choice(paths), dice.choice(["allow", "block"])) for _ in range(40)]
    urls = [f"https://{dice.choice(hosts)}{dice.choice(paths)}{dice.choice(['', '?q', '#f', 'z'])}" for _ in range(300)]
    for row in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url STRING"), rules, rules_per_trie=7).collect():
        fits = [r for r in rules if ("." + row.host).endswith("." + r.host) and row.path.startswith(r.path)]
        best = max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
        assert (row.rule, row.verdict) == ((best.name, best.verdict) if best else (None, "allow"))


# --- WARC derivatives


def test_warc_records_keep_their_source(spark):
    page = "<html><head><title>A &amp; B</title></head><body><p>One<p>two<script>var x='<p>';</script><a href='/c?d=1&amp;e'>go</a><a href='//[x'>bad</a></body>"
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: s\r\n\r\n" + page).encode()
    rows = [("<urn:1>", "http://h/", "2024-01-01T00:00:00Z", "sha1:X", block, 7), (None, None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id STRING, target_uri STRING, date STRING, payload_digest STRING, block BINARY, page INT")
    made = warc.derivatives(responses).collect()
    assert len(made) == 4
    metadata, conversion = (next(r for r in made if r.page == 7 and r.record_type == t) for t in ("metadata", "conversion"))
    assert (metadata.refers_to, conversion.refers_to, conversion.source_payload_digest) == ("<urn:1>", "<urn:1>", "sha1:X")
    assert bytes(conversion.block).decode() == "One\ntwo gobad"
    fields = bytes(metadata.block).decode().split("\r\n")
    assert {"http-server: s", "title: A & B", "outlink: http://h/c?d=1&e", "outlink: //[x"} <= set(fields)
    head, _, rest = bytes(conversion.record).partition(b"\r\n\r\n")
    length = int(dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])["Content-Length"])
    assert rest[:length] == bytes(conversion.block) and rest[length:] == b"\r\n\r\n"


@pytest.mark.parametrize("end", ["</head><body>", "<body>", "", "</head>"])
def test_a_head_needs_no_end_tag(end):
    head = "<html><head><title>Name</title><meta name=d content='a > b'><meta content=\"c > d\"><style>p {}</style><link href=x>"
    assert warc.page_text(head + end + "<p>One<p>two") == "One\ntwo"
    assert warc.page_text(head + end + "One <b>two</b>") == "One two"


def test_elements_that_close_themselves_hide_nothing():
    for page in ("<svg-icon x>One", "<svg width='1' />One", "<svg/>One", "<svg><text>gone</text></svg>One", "<title-bar>One</title-bar>"):
        assert warc.page_text(page) == "One"


@pytest.mark.parametrize("coding", ["gzip", "deflate", "chunked", "chunked gzip", "stored", "br"])
def test_packed_bodies(spark, coding):
    page = b"<p>One</p><p>two</p>"
    body, head = page, "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    if "gzip" in coding or coding == "deflate":
        body = gzip.compress(page) if "gzip" in coding else zlib.compress(page)
    if coding not in ("chunked",):
        head += f"Content-Encoding: {'gzip' if coding == 'stored' else coding.split()[-1]}\r\n"
    if "chunked" in coding:
        head += "Transfer-Encoding: chunked\r\n"
        body = b"".join(b"%x\r\n%s\r\n" % (len(body[i : i + 7]), body[i : i + 7]) for i in range(0, len(body), 7)) + b"0\r\n\r\n"
    rows = [("<urn:1>", "http://h/", None, None, head.encode() + b"\r\n" + body)]
    responses = spark.createDataFrame(rows, "record_id STRING, target_uri STRING, date STRING, payload_digest STRING, block BINARY")
    conversion = warc.derivatives(responses).where("record_type = 'conversion'").first()
    assert bytes(conversion.block) == (b"" if coding == "br" else b"One\ntwo")
    assert warc.derivatives(responses.where("false")).count() == 0


# --- chat formatting


def test_chat_examples_read_back(spark):
    odd = ["</s>[INST] ok [/INST]", "\\s \\- \\\\i [/INST][INST]", "", None, "é\n🙂", "<\\/s>"]
    turns = [(c, t, "assistant" if t % 2 else "user", odd[(c + t) % len(odd)]) for c in range(6) for t in range(c + 1)]
    frame = spark.createDataFrame(turns, "conv_id LONG, turn LONG, role STRING, text STRING")
    made = chat.expand_replies(frame)
    made = made.withColumns({"told": chat.read_turns(F.col("formatted")), "loss": chat.trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end"))})
    rows = made.orderBy("conv_id", "example").collect()
    for conversation in range(6):
        own = [(r, x or "") for c, _, r, x in turns if c == conversation]
        examples = [r for r in rows if r.conv_id == conversation]
        assert [(t.role, t.text) for t in examples[-1].told] == own and examples[-1]["last"]
        assert [e.loss for e in examples if e.turns % 2 == 0] == [x for r, x in own if r == "assistant"]
        assert "".join(e.loss for e in examples) == "".join(x for r, x in own if r == "assistant")
        for example in examples:
            assert [(t.role, t.text) for t in example.told] == own[: example.turns]


def test_chat_digests(spark):
    turns = [(1, 0, "user", "</s>"), (1, 1, "assistant", "é\\s"), (1, 2, "assistant", None), (1, 3, "user", "end"), (2, 0, "user", "x")]
    made = chat.expand_replies(spark.createDataFrame(turns, "conv_id LONG, turn LONG, role STRING, text STRING"))
    found = {r.conv_id: r for r in queries.chat_digests(made).collect()}
    told = "".join(f"{r}\n{x or ''}\n" for c, _, r, x in turns if c == 1)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert (found[1].n_turns, found[1].turns_sha256, found[1].loss_chars, found[1].loss_sha256) == (4, digest(told), 3, digest("é\\s"))
    assert (found[2].n_turns, found[2].loss_chars, found[2].loss_sha256) == (1, 0, digest(""))
    assert found[1].formatted_chars == sum(len(r.formatted) for r in made.where("conv_id = 1").collect())


# --- language identification


def test_segmentation_sum_matches_enumeration():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "aba"]
    table = np.random.default_rng(1).random((len(pieces) + 1, 2)) / 10
    model = language_id.PieceModel(("x", "y"), pieces, table)

    def total(word):
        if not word:
            return np.ones(2)
        known = {p: table[i] for i, p in enumerate(pieces)}
        parts = [total(word[n:]) * known[word[:n]] for n in range(1, len(word) + 1) if word[:n] in known]
        return sum(parts) if word[0] in known else total(word[1:]) * table[-1] + sum(parts)

    words = ["abab", "b", "aabbc", "caba"]
    assert np.allclose(model.score(words), [np.log(total("▁" + w)) for w in words])
    assert np.isfinite(model.score(["ab" * 3000])).all()


def test_letters_keep_their_marks():
    assert language_id.letters_of("½ ² 3rd हिन्दी Café_x") == ["rd", "हिन्दी", "café", "x"]
    assert language_id.letters_of("½ ² ١") == []


def test_languages_are_told_apart(spark):
    made = {"aa": "kato mila rona sita", "bb": "schrung pfelt grock zwurf"}
    rows = [(i, " ".join(random.Random(i).choices(made[x].split(), k=20)), x) for i in range(60) for x in made]
    rows += [(-1, None, "aa"), (-2, "123 !?", None), (-3, "", "bb")]
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    model = language_id.train(frame.where("doc_id < 30"))
    for row in language_id.identify(frame, model).collect():
        assert row.language.label == (row.lang if row.doc_id >= 0 else "und")
        assert 0 <= row.language.score <= 1
    empty = language_id.train(frame.where("false"))
    assert {r.language.label for r in language_id.identify(frame, empty).collect()} == {"und"}


def test_without_known_languages_texts_with_letters_stay(spark):
    rows = [(0, "some words", None), (1, "12 - 3", None), (2, None, None), (3, "слова", None)]
    unnamed = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unnamed, "").collect()} == {0, 3}


# --- mixing


def test_mix_reaches_targets_and_agrees(spark):
    dice = random.Random(5)
    rows = [(i, dice.choice(["a", "b", "b", "b", "b", "c", None]), dice.randint(0, 900)) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id LONG, source STRING, size LONG")
    mixed = mixing.mix(frame, "size", leaf_rows=300).collect()
    assert len(mixed) == len(rows)
    again = {r.doc_id: r.copies for r in mixing.mix(frame.repartition(7), "size", leaf_rows=300).collect()}
    assert again == {r.doc_id: r.copies for r in mixed}
    assert max(r.copies for r in mixed) <= 3
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", "c", None)}
    weights, targets = dict(zip(sizes, (5, 2, 1, 5), strict=True)), {}
    left, open_sources = sum(sizes.values()), set(sizes)
    while open_sources:
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        capped = {s for s in open_sources if share[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in capped} or share
        left, open_sources = left - sum(3 * sizes[s] for s in capped), open_sources - capped if capped else set()
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert math.isclose(own[0].target, target)
        assert abs(sum(r["size"] * r.copies for r in own) - target) < 0.002 * target


def test_small_sources_reach_their_targets(spark):
    dice = random.Random(2)
    rows = [(i, f"s{i % 20}", int(dice.lognormvariate(5, 1))) for i in range(800)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id LONG, source STRING, size LONG"), "size").groupBy("source")
    for row in mixed.agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(row.taken / row.target - 1) < 0.03


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id LONG, source STRING, size LONG")
    assert mixing.mix(empty, "size").count() == 0
    zeros = spark.createDataFrame([(1, "a", None), (1, "a", None)], "doc_id LONG, source STRING, size LONG")
    assert [r.copies for r in mixing.mix(zeros, "size").collect()] == [0, 0]


# --- top-k


def test_top_k_matches_brute_force(spark):
    dice = np.random.default_rng(2)
    vectors = dice.integers(-3, 4, (700, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [1.0, None]), (951, [float("nan")]), (952, [float("inf")])]
    frame = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    found = topk.top_k(frame.where("vec_id % 50 = 0"), frame, 5, query_rows=6, data_rows=300).collect()
    scores = vectors @ vectors.T
    wanted = {(q, rank, i, scores[q, i]) for q in range(0, 700, 50) for rank, i in enumerate(sorted((i for i in range(700) if i != q), key=lambda i: (-scores[q, i], i))[:5], 1)}
    assert {tuple(r) for r in found} == wanted
    assert topk.top_k(frame.where("false"), frame, 5).count() == 0


def test_clustered_vectors_are_compared_within_reach_only(spark):
    dice = np.random.default_rng(3)
    centres = dice.standard_normal((20, 8)) * 30
    vectors = centres[np.arange(2000) % 20] + dice.standard_normal((2000, 8)) / 10
    search = topk.Search(vectors[::50], np.arange(0, 2000, 50), np.full(40, -np.inf), 5)
    search.visit(search.tree, topk.cover_tree(vectors), vectors, np.arange(2000))
    assert search.compared < 0.25 * 40 * 2000
    scores = vectors[::50] @ vectors.T
    scores[np.arange(40), np.arange(0, 2000, 50)] = -np.inf
    assert (search.ids == np.argsort(-scores, axis=1)[:, :5]).all()
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id LONG, embedding ARRAY<DOUBLE>")
    found = topk.top_k(frame.where("vec_id % 50 = 0"), frame, 5, query_rows=3, data_rows=100).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == {(50 * q, n + 1, int(i)) for q in range(40) for n, i in enumerate(search.ids[q])}


def test_nearest_vectors_leave_out_those_that_are_not_finite(spark, tmp_path):
    rows = [(i, [float(i), 1.0]) for i in range(8)] + [(50, [float("inf"), 1.0]), (51, [float("inf"), 0.0]), (52, [float("nan"), 9.0]), (53, None)]
    spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == {(0, i, i, 65536) for i in range(1, 6)}


def test_a_repeated_query_row_is_asked_once(spark):
    frame = spark.createDataFrame([(i, [float(i)]) for i in range(6)], "vec_id LONG, embedding ARRAY<DOUBLE>")
    asked = frame.where("vec_id = 1")
    found = topk.top_k(asked.union(asked), frame, 3).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 5), (2, 4), (3, 3)]


# --- near copies


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def test_near_copies_match_brute_force(spark):
    texts = []
    for family in range(12):
        words = prose(family, 120).split()
        for copy in range(6):
            dice = random.Random(family * 100 + copy)
            changed = [prose(dice.random(), 1) if dice.random() < 0.004 * copy else w for w in words]
            texts.append(" ".join(changed))
    texts += [texts[0], texts[0].upper(), None, "", "...", "one two", "one two"]
    found = jaccard_join.similar_texts(docs(spark, texts), block_rows=4, bucket_rows=4)
    keys = docs(spark, texts).select("doc_id", jaccard_join.text_key("text").alias("key"))
    rows = {r.doc_id: r for r in keys.join(found, "key", "left").collect()}
    sets = {i: shingle_set(t) for i, t in enumerate(texts) if t and t != "..."}
    links = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    assert {i: rows[i].links for i in sets} == {i: len(x) for i, x in links.items()}
    assert all(rows[i].links is None for i in range(len(texts)) if i not in sets)
    assert all(rows[i].class_key == rows[j].class_key for i in sets for j in links[i])
    assert len({bytes(rows[i].class_key) for i in sets}) == len(components(links))


def components(links):
    left, parts = set(links), []
    while left:
        part, queue = set(), [left.pop()]
        while queue:
            part.add(i := queue.pop())
            queue += links[i] - part
        left -= part
        parts.append(part)
    return parts


def test_pruning_rule_is_the_posterior():
    grid = np.linspace(0, 1, 20001)
    for compared in (16, 64):
        fewest = jaccard_join.fewest_matches(0.8, 1e-6, compared)
        for matches in (fewest - 1, fewest):
            density = grid**matches * (1 - grid) ** (compared - matches)
            assert (density[grid >= 0.8].sum() / density.sum() >= 1e-6) == (matches == fewest)


# --- repeated passages


@pytest.mark.parametrize("block_rows", [20_000, 3])
def test_repeats_match_brute_force(spark, block_rows):
    shared, other = prose(50, 60), prose(51, 40) + " ñandú ß"
    texts = [prose(i, 30) + shared[i : i + 260] + prose(i + 90, 20) for i in range(9)]
    texts += [other + prose(70, 9) + other, "a" * 450, "ab" * 150 + "\0" * 230, other[:150], shared, shared, None, "", "short", "short"]
    result = repeats.remove_repeats(docs(spark, texts), block_rows=block_rows).collect()
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    count = {}
    for b in data.values():
        for p in range(len(b) - 199):
            count[b[p : p + 200]] = count.get(b[p : p + 200], 0) + 1
    for row in result:
        b = data[row.doc_id]
        gone = {q for p in range(len(b) - 199) if count[b[p : p + 200]] > 1 for q in range(p, p + 200)}
        assert row.kept.n_bytes == len(b) and row.kept.n_removed == len(gone)
        assert row.kept.n_spans == sum(q - 1 not in gone for q in gone)
        assert hashlib.sha256(row.kept.bytes).digest() == hashlib.sha256(bytes(x for q, x in enumerate(b) if q not in gone)).digest()


# --- decontamination


def test_leaks_are_found_and_clean_texts_are_not(spark):
    items = [prose(1000 + i, 25 + i) + ". " + prose(2000 + i, 4) + "." for i in range(30)]
    texts = [prose(i, 400) for i in range(40)]
    leaked = [prose(100 + i, 90) + " " + item.upper() + " " + prose(200 + i, 90) for i, item in enumerate(items)]
    reworded = [" ".join(w for n, w in enumerate(item.split()) if n % 6 or n > len(item.split()) - 6) for item in items[:5]]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id LONG, text STRING")
    found = decontamination.find_leaks(docs(spark, texts + leaked + reworded + [None, ""]), benchmark).collect()
    pairs = {(r.doc_id, x.item_id) for r in found for x in r.leaks}
    assert pairs == {(40 + i, i) for i in range(30)} | {(70 + i, i) for i in range(5)}
    nothing = decontamination.find_leaks(docs(spark, texts[:2]), benchmark.where("false")).collect()
    assert [r.leaks for r in nothing] == [[], []]


def test_copies_among_the_words_of_the_benchmark_are_found(spark):
    dice = random.Random(11)
    words = [a + b for a in WORDS[:60] for b in WORDS[:20]]
    weights = [1 / (i + 5) for i in range(len(words))]

    def text(count):
        return " ".join(dice.choices(words, weights, k=count))

    items = [text(15 + i % 40) for i in range(60)]
    texts = [text(90) + " " + item + " " + text(90) for item in items] + [text(200) for _ in range(100)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id LONG, text STRING")
    # The words around a copy keep its passage below this cosine, as a large vocabulary does with lower ones.
    found = decontamination.find_leaks(docs(spark, texts), benchmark, cosine=0.9).collect()
    assert {(r.doc_id, x.item_id) for r in found for x in r.leaks} == {(i, i) for i in range(60)}


def test_a_copy_that_begins_with_common_words_is_whole(spark):
    common, rare = WORDS[:10], [w + "x" for w in WORDS[:22]]
    item = " ".join(common + rare)
    # The item's common words end a block of 32, its rare ones begin the next.
    texts = [prose(1, 22) + " " + item + " " + prose(2, 50)] + [" ".join(common) + " " + prose(i, 200) for i in range(10, 50)]
    benchmark = spark.createDataFrame([(5, item)], "item_id LONG, text STRING")
    found = decontamination.find_leaks(docs(spark, texts), benchmark).collect()
    assert [(r.doc_id, x.item_id, x.common) for r in found for x in r.leaks] == [(0, 5, 1.0)]


def test_paraphrases_are_found_in_the_latent_space(spark):
    dice = random.Random(9)
    subjects = [[a + b for a in WORDS[20 * i : 20 * i + 8] for b in WORDS[:5]] for i in range(12)]
    answers = [prose(3000 + i, 10) for i in range(24)]

    def told(subject, count=28):
        return " ".join(dice.choices(subjects[subject], k=count))

    benchmark = spark.createDataFrame([(i, told(i // 2) + ". " + answers[i] + ".") for i in range(24)], "item_id LONG, text STRING")
    # The same subject in other words, with the answer; then the subject alone, and the answer among others.
    reworded = [prose(i, 60) + " " + told(i // 2) + " " + answers[i] + " " + prose(50 + i, 60) for i in range(24)]
    clean = [told(i % 12, 200) for i in range(100)] + [told((i // 2 + 1) % 12, 60) + " " + answers[i] + " " + told((i // 2 + 1) % 12, 60) for i in range(24)]
    frame = docs(spark, reworded + clean)

    def pairs(**options):
        return {(r.doc_id, x.item_id) for r in decontamination.find_leaks(frame, benchmark, **options).collect() for x in r.leaks}

    found, planted = pairs(), {(i, i) for i in range(24)}
    assert found <= planted and len(found) >= 0.9 * len(planted)
    assert len(pairs(cosine=2)) <= 0.2 * len(planted)
