"""Language identification by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary. The
probability of a word is the sum over every way to cut it into pieces, computed by a
forward pass over its characters, for all languages at once. A text's probability is the
product over its words, so nothing depends on one tokenizer's choice of a cut.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleamart.llm.tables import readable, send_fewer_texts, small_side

UNDETERMINED = "und"
PIECE_MODEL = "piece_bpe_32k.model"

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_SPACE = "▁"  # stands for the space before a word in the vocabulary
_CACHED_WORDS = 100_000
_CHARACTERS_AT_ONCE = 1_000_000


def letters_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters with their vowel signs and accents; digits and punctuation say little about a language."""
    return _LETTERS.findall((text or "").lower())


class PieceTable:
    """Finds many strings at once among the pieces of a vocabulary and their beginnings, by 64-bit hashes.

    Pieces come first, in their order, then beginnings that are no pieces; ``goes_on`` tells
    which of them a longer piece starts with. A string sits in the slot that one half of
    its hash names, or else the other half.
    """

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        beginnings = {p[:i] for p in pieces for i in range(1, len(p))}
        pieces = pieces + sorted(beginnings.difference(pieces))
        self.goes_on = np.array([p in beginnings for p in pieces] + [False])
        for seed in range(1, 100):
            self.factor = np.uint64(0x9E3779B97F4A7C15 * (2 * seed + 1) % 2**64)
            self.hashes = np.append(self._hash(pieces), np.uint64(0))
            self.slots = np.full((2, 1 << 20), len(pieces), np.int32)
            places = np.arange(len(pieces))
            first, second = self._halves(self.hashes[:-1])
            placed = np.unique(first, return_index=True)[1]
            self.slots[0, first[placed]] = placed
            rest = np.setdiff1d(places, placed)
            self.slots[1, second[rest]] = rest
            if len(np.unique(second[rest])) == len(rest):
                return
        raise ValueError("no collision-free table for these pieces")

    def extend(self, hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The hashes of strings with one more character each."""
        mixed = (hashes + characters + np.uint64(1)) * self.factor
        return mixed ^ (mixed >> np.uint64(29))

    def _hash(self, pieces: list[str]) -> np.ndarray:
        hashes, lengths = np.zeros(len(pieces), np.uint64), np.array([len(p) for p in pieces], int)
        for i in range(self.longest):
            longer = np.flatnonzero(lengths > i)
            hashes[longer] = self.extend(hashes[longer], np.array([ord(pieces[j][i]) for j in longer], np.uint64))
        return hashes

    def _halves(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> np.uint64(44), (hashes >> np.uint64(20)) & np.uint64((1 << 20) - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash's piece or beginning, or how many there are if it is none."""
        first, second = self._halves(hashes)
        found = self.slots[0, first]
        missed = np.flatnonzero(self.hashes[found] != hashes)
        other = self.slots[1, second[missed]]
        other[self.hashes[other] != hashes[missed]] = len(self.hashes) - 1
        found[missed] = other
        return found


@dataclass(frozen=True)
class PieceModel:
    """``table[i]`` has the probability of ``pieces[i]`` in each language, its last row that of a character in no piece."""

    languages: tuple[str, ...]
    pieces: list[str]
    table: np.ndarray

    @cached_property
    def lookup(self) -> PieceTable:
        return PieceTable(self.pieces)

    def score(self, words: list[str]) -> np.ndarray:
        """log P(word | language) over all segmentations; a row per word, a column per language."""
        out = np.empty((len(words), len(self.languages)))
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for places in by_length.values():
            out[places] = self._forward([_SPACE + words[i] for i in places])
        return out

    def _forward(self, words: list[str]) -> np.ndarray:
        """The forward pass over words of one length, all at once.

        ``reached[i]`` has the probability of the first i characters, and gets its last
        share before position i is left. Values are scaled up when they get small, so
        words of any length work.
        """
        lookup, table, length, other = self.lookup, self.table, len(words[0]), len(self.pieces)
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).T.astype(np.uint64)
        scale = np.zeros((len(words), 1))
        reached = {0: np.ones((len(words), len(self.languages)))}
        for start in range(length):
            here = reached.pop(start)
            least = here.max(axis=1, keepdims=True)
            if least.min() < 1e-100:
                scale += np.log(least)
                here = here / least
                reached = {i: values / least for i, values in reached.items()}
            rows, hashes = np.arange(len(words)), np.zeros(len(words), np.uint64)
            for end in range(start + 1, length + 1):
                hashes = lookup.extend(hashes, characters[end - 1, rows])
                piece = lookup.find(hashes)
                if end == start + 1:  # a single character always has a probability
                    reached[end] = reached.get(end, 0.0) + here * table[np.minimum(piece, other)]
                else:
                    hits = np.flatnonzero(piece < other)
                    target = reached.setdefault(end, np.zeros_like(here))
                    target[rows[hits]] += here[rows[hits]] * table[piece[hits]]
                # Only words that a longer piece may match here are looked at further.
                longer = np.flatnonzero(lookup.goes_on[piece])
                if not len(longer):
                    break
                rows, hashes = rows[longer], hashes[longer]
        return np.log(np.maximum(reached[length], 1e-300)) + scale


def vocabulary_path(path: str | None) -> str:
    """``path``, or the 32k piece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def train(
    docs: DataFrame, text: str = "text", language: str = "lang", vocabulary: str | None = None, texts_per_language: int = 5_000, smoothing: float = 0.1
) -> PieceModel:
    """Piece probabilities per language from labelled texts.

    Up to ``texts_per_language`` texts of each language are used, those with the smallest
    text hash, so the choice does not depend on row order. Texts that are null or have no
    letter, and rows without a language, teach nothing. Languages must number under a few
    thousand, since the model (vocabulary x languages) is sent to every executor.
    """
    path = vocabulary_path(vocabulary)
    with open(path, "rb") as file:
        proto = file.read()
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).cast("string").alias("language"), readable(text).alias("text")
    )
    # A threshold on the hash keeps about the wanted number of texts without a sort or a hot group.
    counts = labelled.groupBy("language").agg(F.count(F.lit(1)).alias("texts"))
    share = F.lit(float(texts_per_language)) / F.col("texts")
    hashed = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.join(small_side(counts, 100_000), "language").where(hashed < share).select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total = seen.setdefault(name, np.zeros(processor.vocab_size(), np.int64))
                ids = processor.encode(" ".join(letters_of(value)), num_threads=1)
                total += np.bincount(ids, minlength=len(total))
        for name, total in seen.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])], ["language", "piece", "n"]
            )

    rows = chosen.mapInArrow(count, "language STRING, piece INT, n BIGINT").groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas()
    processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
    languages = tuple(sorted(rows["language"].unique()))
    size = processor.vocab_size()
    table = np.full((size, len(languages)), smoothing)
    np.add.at(table, (rows["piece"].to_numpy(), rows["language"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)), rows["n"].to_numpy())
    table /= table.sum(axis=0)
    whole = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    # A character outside the vocabulary is spelled in bytes: two at least.
    bytes_only = [i for i in range(size) if processor.is_byte(i)]
    other = table[bytes_only].max(axis=0) ** 2 if bytes_only else table.min(axis=0)
    return PieceModel(languages, [processor.id_to_piece(i) for i in whole], np.concatenate([table[whole], other[None]]))


class Scorer:
    """Labels texts with a model, keeping the scores of words seen before."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}
        self.scores = np.empty((_CACHED_WORDS, len(model.languages)))

    def word_scores(self, words: np.ndarray) -> np.ndarray:
        """A row of scores per word; ``words`` are distinct."""
        if len(self.known) + len(words) > _CACHED_WORDS:
            self.known = {}
        if len(words) > _CACHED_WORDS:
            return self.model.score(words.tolist())
        known = self.known
        new = [w for w in words if w not in known]
        self.scores[len(known) : len(known) + len(new)] = self.model.score(new)
        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        return self.scores[[known[w] for w in words]]

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        split = [letters_of(t) for t in texts]
        counts = np.array([len(words) for words in split])
        out = [(UNDETERMINED, 0.0)] * len(texts)
        filled = np.flatnonzero(counts)
        if not len(filled) or not self.model.languages:
            return out
        codes, words = pd.factorize(np.array([w for words in split for w in words], object))
        starts = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
        totals = np.add.reduceat(self.word_scores(words)[codes], starts)
        best = totals.argmax(axis=1)
        certainty = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        for place, language, share in zip(filled, best, certainty, strict=True):
            out[place] = (self.model.languages[language], float(share))
        return out


def identify(docs: DataFrame, model: PieceModel, text: str = "text", output: str = "language") -> DataFrame:
    """``docs`` with a struct column ``output``: ``label`` and ``score``, the label's posterior probability.

    Every language is held equally likely beforehand. Texts that are null or have no
    letter get ``und`` and 0, as does everything if the model knows no language. Texts of
    any length are scored whole; a column named ``output`` is replaced.
    """
    send_fewer_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[Scorer] = []

    @F.pandas_udf("label STRING, score DOUBLE")
    def identified(texts: pd.Series) -> pd.DataFrame:
        if not scorers:
            scorers.append(Scorer(shared.value))
        rows, held, size = [], [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size > _CHARACTERS_AT_ONCE:
                rows += scorers[0].label(held)
                held, size = [], 0
        return pd.DataFrame(rows + scorers[0].label(held), columns=["label", "score"])

    return docs.withColumn(output, identified(readable(text)))


def in_fold(key: Column, fold: int, folds: int) -> Column:
    """Whether a row is in one of ``folds`` parts, dealt by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))
