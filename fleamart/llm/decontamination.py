"""Benchmark decontamination: find benchmark items in texts, also when reworded.

Passages become TF-IDF vectors over the benchmark's telling words and are projected into
a latent space, the leading right singular vectors of all the corpus' passages. These come
from a randomised decomposition that reads the corpus once: each task sums A'(A R) for its
passages A and a fixed random R, and the small sums are all that is brought together.

Two kinds of passages are compared with an item word by word. Those that hold enough of its
distinct words may be copies: a longest common subsequence of most of the item's words is a
leak, and with somewhat fewer the passage must also contain the item's answer. Those near it
in the latent space may be paraphrases, as words that occur in the same surroundings lie
close together there: with the answer, a small part of the item's words is enough.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleamart.llm.hashed_words import WordHasher, text_groups
from fleamart.llm.tables import readable, send_fewer_texts

_SENTENCE = re.compile(r"(?<=[.!?])\s+")

PASSAGE = 64
RANK = 256
OVERSAMPLING = 10
ITEMS_AT_ONCE = 10_000  # their vectors take about 10 MB
CHUNK = 256
COMMON = 0.01  # words in more than this share of passages tell little
SHORTEST = 32

LEAK_TYPE = "ARRAY<STRUCT<item_id: BIGINT, start: BIGINT, words: BIGINT, cosine: DOUBLE, common: DOUBLE, answer: BOOLEAN>>"


def word_places(words: list[int]) -> dict[int, int]:
    """For each word, a bit at every place where it stands."""
    places = defaultdict(int)
    for i, word in enumerate(words):
        places[word] |= 1 << i
    return dict(places)


def common_subsequence(places: dict[int, int], length: int, other: list[int]) -> int:
    """Length of the longest common subsequence of ``other`` and the ``length`` words of ``places``."""
    full = row = (1 << length) - 1
    for word in other:
        if word in places:
            hit = row & places[word]
            row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


class Vocabulary:
    """Numbers the words of a benchmark, given by hash; other words get -1."""

    def __init__(self, words: np.ndarray):
        self.words = np.unique(words)
        # Most words of a text are none of these; a table of 2**20 flags says so at once.
        self.flags = np.zeros(1 << 20, bool)
        slots = self.words >> np.uint64(44)
        self.flags[slots] = True
        self.first = np.searchsorted(slots, np.arange(1 << 20, dtype=np.uint64)).astype(np.int32)
        self.deepest = int(np.unique(slots, return_counts=True)[1].max(initial=1))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -1)
        likely = np.flatnonzero(self.flags[hashes >> np.uint64(44)])
        wanted = hashes[likely]
        place = self.first[wanted >> np.uint64(44)]
        for _ in range(self.deepest - 1):
            place = np.minimum(place + (self.words[place] < wanted), len(self.words) - 1)
        right = self.words[place] == wanted
        out[likely[right]] = place[right]
        return out


@dataclass(frozen=True)
class Item:
    id: int
    words: np.ndarray
    answer: np.ndarray


def _items(rows: pd.DataFrame) -> list[Item]:
    """Items with words. Without an answer of its own, an item's last sentence counts as one."""
    found, hasher = [], WordHasher()
    for row in rows.itertuples():
        words, _ = hasher([row.text])
        if len(words):
            sentences = [row.answer, *reversed(_SENTENCE.split(row.text)), row.text]
            found.append(Item(row.id, words, next(w for s in sentences if len(w := hasher([s])[0]))))
    return found


def _hits(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(passage, word) of every benchmark word, and the number of passages, for groups of texts."""
    hasher = WordHasher()
    for batch in batches:
        for _, texts in text_groups(batch, 0):
            hashes, counts = hasher(texts)
            passages = -(-counts // PASSAGE)
            inside = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
            passage = np.repeat(np.cumsum(passages) - passages, counts) + inside // PASSAGE
            word = vocabulary.number(hashes)
            known = np.flatnonzero(word >= 0)
            yield passage[known], word[known], int(passages.sum())


def _passage_counts(texts: DataFrame, vocabulary: Vocabulary) -> tuple[int, np.ndarray]:
    """Number of passages in all texts, and of those with each word."""
    size = len(vocabulary.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        for passage, word, passages in _hits(batches, vocabulary):
            seen[:size] += np.bincount(np.unique(passage * size + word) % size, minlength=size)
            seen[size] += passages
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1, dtype=np.int32)), pa.array(seen)], ["word", "n"])

    rows = texts.mapInArrow(count, "word INT, n BIGINT").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size + 1, np.int64)
    for row in rows:
        counts[row.word] = row.n
    return int(counts[-1]), counts[:-1]


def _sums(rows: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Sums of the rows of each run of equal groups: first members, then second ones, and so on."""
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    counts = np.diff(starts, append=len(group))
    out = rows[starts]
    for i in range(1, int(counts.max())):
        more = np.flatnonzero(counts > i)
        out[more] += rows[starts[more] + i]
    return out


def _sketch(texts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, random: np.ndarray) -> np.ndarray:
    """A'(A R) over all passages A, each of length 1, summed in the tasks and then by chunks of words."""
    chunks = -(-len(random) // CHUNK)
    weighted = (random * weights[:, None]).astype(np.float32)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((chunks * CHUNK, random.shape[1]), np.float32)
        for passage, word, _ in _hits(batches, vocabulary):
            telling = weights[word] > 0
            passage, word = passage[telling], word[telling]
            if not len(word):
                continue
            squares = _sums(weights[word] ** 2, passage)
            projected = (_sums(weighted[word], passage) / squares[:, None]).astype(np.float32)
            row = np.cumsum(np.append(0, passage[1:] != passage[:-1]))
            order = np.argsort(word, kind="stable")
            found = word[order]
            used = found[np.append(True, found[1:] != found[:-1])]
            total[used] += _sums(projected[row[order]], found) * weights[used, None]
        parts = total.reshape(chunks, -1)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["chunk", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(sums.as_buffer(), np.float32).astype(np.float64)
                total[chunk] = total[chunk] + part if chunk in total else part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([t.astype(np.float32).tobytes() for t in total.values()], pa.binary())], ["chunk", "sums"]
        )

    schema = "chunk INT, sums BINARY"
    # Two levels, so that no task reads the sums of all others.
    level = texts.mapInArrow(gather, schema).withColumn("part", F.spark_partition_id() % 64)
    level = level.repartition("chunk", "part").select("chunk", "sums").mapInArrow(add, schema)
    out = np.zeros((chunks, CHUNK * random.shape[1]))
    for row in level.repartition("chunk").mapInArrow(add, schema).collect():
        out[row.chunk] = np.frombuffer(row.sums, np.float32)
    return out.reshape(-1, random.shape[1])[: len(random)]


def singular_vectors(sketch: np.ndarray, random: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of A from A'(A R), by the Nystroem method."""
    shift = np.finfo(np.float32).eps * max(float(np.linalg.norm(sketch)), 1e-12)
    shifted = sketch + shift * random
    values, vectors = np.linalg.eigh((random.T @ shifted + shifted.T @ random) / 2)
    kept = values > max(float(values.max(initial=0)), 0) * 1e-9
    left, _, _ = np.linalg.svd(shifted @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return left[:, :rank]


class SharedWords:
    """Finds the passages that hold the share ``least`` of an item's words, in any order.

    Only an item's rarest words are looked up. Those left out fill a known number of its
    places, so a passage that holds the share must hold what remains of it in the others.
    """

    def __init__(self, items: list[np.ndarray], seen: np.ndarray, least: float):
        words, owners, places, needed = [], [], [], []
        for i, item in enumerate(items):
            own, counts = np.unique(item, return_counts=True)
            order = np.argsort(seen[own], kind="stable")
            filled = np.cumsum(counts[order])
            # Any depth above 1 - least finds all; a deeper one lets fewer other passages through.
            last = int(np.searchsorted(filled, (1 - least * 0.7) * len(item)))
            rare = order[: last + 1]
            words.append(own[rare])
            owners.append(np.full(len(rare), i))
            places.append(counts[rare])
            needed.append(max(1, math.ceil(least * len(item)) - len(item) + int(counts[rare].sum())))
        word = np.concatenate(words)
        order = np.argsort(word, kind="stable")
        self.owners, self.places = np.concatenate(owners)[order], np.concatenate(places)[order].astype(np.int32)
        self.counts = np.bincount(word, minlength=len(seen))
        self.first = np.cumsum(self.counts) - self.counts
        self.needed = np.array(needed, np.int32)

    def find(self, passage: np.ndarray, word: np.ndarray, passages: int) -> np.ndarray:
        """Whether each passage (row) may hold enough of each item (column); words can repeat."""
        known = np.flatnonzero(self.counts[word])
        pairs = np.sort(passage[known] * len(self.counts) + word[known])
        passage, word = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(self.counts))
        counts = self.counts[word]
        entry = np.repeat(self.first[word] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        cell = np.repeat(passage * len(self.needed), counts) + self.owners[entry]
        held = np.bincount(cell, weights=self.places[entry], minlength=passages * len(self.needed))
        return held.reshape(passages, -1) >= self.needed


class Detector:
    """Finds the items of one block in texts, with everything it needs to do so.

    ``seen`` has the number of passages with each word.
    """

    def __init__(self, items: list[Item], vocabulary: Vocabulary, latent: np.ndarray, seen: np.ndarray, cosine: float, enough: float, reworded: float, paraphrased: float):
        self.items, self.vocabulary, self.latent = items, vocabulary, latent.astype(np.float32)
        self.telling, self.places = latent.any(axis=1), [word_places(item.words.tolist()) for item in items]
        self.cosine, self.enough, self.reworded, self.paraphrased = cosine, enough, reworded, paraphrased
        self.groups: dict[int, list[int]] = defaultdict(list)
        for i, item in enumerate(items):
            self.groups[max(SHORTEST, 1 << (len(item.words) - 1).bit_length())].append(i)
        numbers = [vocabulary.number(item.words) for item in items]
        self.vectors = {n: self._unit(np.stack([self.latent[numbers[i]].sum(axis=0) for i in group])) for n, group in self.groups.items()}
        self.shared = {n: SharedWords([numbers[i] for i in group], seen, reworded) for n, group in self.groups.items()}
        self.searched = self.telling | np.any([shared.counts > 0 for shared in self.shared.values()], axis=0)

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-12)

    def find(self, hashes: np.ndarray, counts: np.ndarray) -> list[list[dict]]:
        """The best match of each item, per text. Passages are twice as long as an item and overlap by half."""
        best: list[dict[int, dict]] = [{} for _ in counts]
        word = self.vocabulary.number(hashes)
        at = np.flatnonzero(word >= 0)
        at = at[self.searched[word[at]]]
        if not len(at):
            return [[] for _ in counts]
        word = word[at]
        telling = np.flatnonzero(self.telling[word])
        rows = self.latent[word[telling]]
        ends = np.cumsum(counts)
        text = np.searchsorted(ends, at, side="right")
        for length, group in self.groups.items():
            # Blocks of each text are numbered apart from the next text's by one that stays empty.
            blocks = -(-counts // length) + 1
            first = np.cumsum(blocks) - blocks
            block = first[text] + (at - (ends - counts)[text]) // length
            # A passage is a block with its successor. An item may begin with other words in the block before its first searched one.
            used = np.sort(np.append(block, block[block > first[text]] - 1))
            used = used[np.diff(used, prepend=-1) > 0]
            own = np.searchsorted(used, block)
            sums = np.zeros((len(used), rows.shape[1]), np.float32)
            if len(telling):
                told = own[telling]
                sums[told[np.diff(told, prepend=-1) > 0]] = _sums(rows, told)
            alone = sums.copy()
            follower = np.diff(used, prepend=-2) == 1
            after = np.flatnonzero(follower)
            sums[after - 1] += alone[after]
            near = self._unit(sums) @ self.vectors[length].T
            second = np.flatnonzero(follower[own])
            holds = self.shared[length].find(np.append(own, own[second] - 1), np.append(word, word[second]), len(used))
            passages, likely = np.nonzero((near >= self.cosine) | holds)
            numbers = np.searchsorted(first, used[passages], side="right") - 1
            starts = (used[passages] - first[numbers]) * length
            begins = (ends - counts)[numbers] + starts
            stops = np.minimum(begins + 2 * length, ends[numbers])
            for passage, i, number, start, begin, stop in zip(*(x.tolist() for x in (passages, likely, numbers, starts, begins, stops)), strict=True):
                inside = hashes[begin:stop]
                found = self._compare(group[i], inside, self.paraphrased if near[passage, i] >= self.cosine else self.reworded)
                if found and found["common"] > best[number].get(group[i], {"common": 0})["common"]:
                    best[number][group[i]] = found | {"start": start, "words": len(inside), "cosine": float(near[passage, i])}
        return [list(b.values()) for b in best]

    def _compare(self, index: int, passage: np.ndarray, least: float) -> dict | None:
        """What an item and a passage have in common, if it is ``least`` with the answer, or ``enough``."""
        item = self.items[index]
        words, places = passage.tolist(), self.places[index]
        # Distinct shared words can only stand for the places that they fill in the item.
        if sum(places[w].bit_count() for w in places.keys() & set(words)) < least * len(item.words):
            return None
        starts = np.flatnonzero(passage[: len(passage) - len(item.answer) + 1] == item.answer[0]) if len(passage) >= len(item.answer) else []
        answer = any((passage[p : p + len(item.answer)] == item.answer).all() for p in starts)
        if not answer and least < self.reworded:
            least = self.enough
        common = common_subsequence(places, len(item.words), words) / len(item.words)
        if common < least:
            return None
        return {"item_id": item.id, "common": common, "answer": answer} if common >= self.enough or answer else None


def _fit(texts: DataFrame, items: list[Item], rank: int, **shares: float) -> Detector:
    vocabulary = Vocabulary(np.concatenate([item.words for item in items]))
    passages, counts = _passage_counts(texts, vocabulary)
    telling = counts <= COMMON * passages
    for item in items:
        own = np.unique(vocabulary.number(item.words))
        if telling[own].sum() < 3:  # an item of common words only is known by these
            telling[own] = True
    weights = np.where(telling, np.log((1 + passages) / (1 + counts)) + 0.01, 0.0)
    random = np.random.default_rng(7).standard_normal((len(weights), min(len(weights), rank + OVERSAMPLING)))
    latent = singular_vectors(_sketch(texts, vocabulary, weights, random), random, rank)
    return Detector(items, vocabulary, latent * weights[:, None], counts, **shares)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    answer: str | None = None,
    rank: int = RANK,
    cosine: float = 0.5,
    enough: float = 0.8,
    reworded: float = 0.6,
    paraphrased: float = 0.3,
    output: str = "leaks",
) -> DataFrame:
    """``docs`` with an array column ``output`` of the benchmark items that each text contains.

    An item is contained where a common subsequence of it and a passage has the share
    ``enough`` of its words, or ``reworded`` if its answer stands in the passage word for
    word. Where the latent cosine of item and passage is ``cosine`` or more, the share
    ``paraphrased`` and the answer are enough. Each item is listed once, with its best passage
    (first word, words), cosine and share. Null texts and texts or items without words
    match nothing; repeated items are each listed; a column named ``output`` is replaced.
    Large benchmarks are searched in blocks of ``ITEMS_AT_ONCE`` items.
    """
    send_fewer_texts(docs.sparkSession)
    named = benchmark.select(
        F.col(item_id).cast("long").alias("id"), readable(item_text).alias("text"), (readable(answer) if answer else F.lit(None).cast("string")).alias("answer")
    ).where("id IS NOT NULL AND text IS NOT NULL")
    blocks = max(1, -(-named.count() // ITEMS_AT_ONCE))
    found = F.array().cast(LEAK_TYPE)
    shares = {"cosine": cosine, "enough": enough, "reworded": reworded, "paraphrased": paraphrased}
    for block in range(blocks):
        items = _items(named.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toPandas())
        if items:
            detector = docs.sparkSession.sparkContext.broadcast(_fit(docs.select(readable(text)), items, rank, **shares))
            found = F.concat(found, _finder(detector)(readable(text)))
    return docs.withColumn(output, found)


def _finder(detector):
    hasher = WordHasher()

    @F.pandas_udf(LEAK_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        return pd.Series([leaks for _, group in text_groups(batch, 0) for leaks in detector.value.find(*hasher(group))], dtype=object)

    return find
