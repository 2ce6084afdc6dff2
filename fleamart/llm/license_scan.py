"""License scan: find every text block that contains enough of a licence notice.

Notices are token sets, ordered by how often each token occurs in the whole corpus,
rarest first. A block of text can only reach a notice's containment threshold if it
holds one of the notice's first few (rarest) tokens, so only blocks around those tokens
are looked at; a length and a positional bound drop most of the rest before the
overlap is counted. All three filters are exact: no qualifying block is missed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleamart.llm.tables import readable, send_fewer_texts

# Runs of digits, lower-case ASCII letters and all non-ASCII characters, on UTF-8 bytes.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Notice:
    """Words that point to a licence.

    A ``phrase`` must stand in the text word for word; any other notice is found where a
    block of twice its length holds the share ``containment`` of its distinct words, all of
    the ``required`` ones, and none of the ``barred`` ones: these tell licences with nearly the
    same notice apart.
    """

    label: str
    text: str
    phrase: bool = False
    containment: float = 0.8
    required: str = ""
    barred: str = ""


PHRASES = (
    Notice("mit", "under the mit license", phrase=True),
    Notice("apache-2", "apache license version 2", phrase=True),
    Notice("cc-by-nc", "cc by nc", phrase=True),
)

# Opening sentences of public licence notices.
NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction",
    ),
    Notice(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    ),
    Notice("gpl-2", "This work is licensed under the GNU General Public License, version 2.", required="gnu 2", barred="3"),
    Notice("gpl-3", "This work is licensed under the GNU General Public License, version 3.", required="gnu 3", barred="2"),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Notice(
        "cc-by",
        "This work is licensed under the Creative Commons Attribution 4.0 International License",
        required="creative commons",
        barred="noncommercial sharealike noderivatives",
    ),
    Notice(
        "cc-by-sa",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License",
        required="creative commons sharealike",
        barred="noncommercial",
    ),
    Notice(
        "cc-by-nc",
        "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License",
        required="creative commons noncommercial",
    ),
)

SCAN_TYPE = (
    "n_words BIGINT, matches ARRAY<STRUCT<label: STRING, phrase: BOOLEAN, start: BIGINT, words: BIGINT, containment: DOUBLE>>"
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: ASCII letters lower-cased, other characters as they are."""
    return _WORD.findall((text or "").encode("utf-8").lower())


def token_frequencies(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each vocabulary word occurs in all texts; the result has one entry per word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(w for w in words_of(value.as_py()) if w in vocabulary)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    rows = docs.select(readable(text)).mapInArrow(count, "word BINARY, n BIGINT").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r.word): r.n for r in rows}


class _Pattern:
    """One notice with its distinct words in global order and the bounds of its filters."""

    def __init__(self, notice: Notice, rank: dict[bytes, int]):
        self.notice = notice
        self.sequence = [rank[w] for w in words_of(notice.text)]
        self.tokens = sorted(set(self.sequence))
        share = 1.0 if notice.phrase else notice.containment
        self.needed = max(1, math.ceil(share * len(self.tokens) - 1e-9))
        self.prefix = self.tokens[: len(self.tokens) - self.needed + 1]
        self.stride = len(self.sequence)
        self.required, self.barred = ({rank[w] for w in words_of(t)} for t in (notice.required, notice.barred))


def _matches(pattern: _Pattern, at: list[int], ranks: list[int], places: dict[int, list[int]]) -> Iterator[tuple[int, int, float]]:
    """(first word, words, containment) of each place or block that holds the notice.

    ``at`` and ``ranks`` list the vocabulary words of the text by position; ``places``
    has the positions of each rank. Blocks start at multiples of the notice's length and
    are twice as long, so every place of that length lies wholly in the block it starts in.
    """
    stride, seen = pattern.stride, set()
    tokens = set(pattern.tokens)
    for i, rank in enumerate(pattern.prefix):
        for position in places.get(rank, ()):
            for block in (position // stride - 1, position // stride):
                if block < 0 or block in seen:
                    continue
                low, high = bisect_left(at, block * stride), bisect_left(at, (block + 2) * stride)
                if high - low < pattern.needed:
                    continue
                inside = sorted(set(ranks[low:high]))
                if min(len(pattern.tokens) - i, len(inside) - bisect_left(inside, rank)) < pattern.needed:
                    continue
                seen.add(block)
                shared = sum(r in tokens for r in inside)
                if shared < pattern.needed or not pattern.required.issubset(inside) or not pattern.barred.isdisjoint(inside):
                    continue
                if not pattern.notice.phrase:
                    yield block * stride, at[high - 1] - block * stride + 1, shared / len(pattern.tokens)
                    continue
                span = range(len(pattern.sequence))
                for j in range(low, high):
                    if at[j] >= (block + 1) * stride or j + len(span) > len(at):
                        break
                    if all(ranks[j + k] == pattern.sequence[k] and at[j + k] == at[j] + k for k in span):
                        yield at[j], len(span), 1.0


def scan(docs: DataFrame, text: str = "text", notices: Sequence[Notice] = PHRASES + NOTICES, output: str = "licenses") -> DataFrame:
    """``docs`` with a struct column ``output``: ``n_words`` and the ``matches`` of every whole text.

    A match has its label, first word (from 0), length in words and containment. A text
    that is null or has no words gives 0 and no matches; repeated rows are scanned alike;
    a column that already has the name ``output`` is replaced. Notices must have words.
    """
    if any(not words_of(n.text) for n in notices):
        raise ValueError("a notice without words matches nothing")
    send_fewer_texts(docs.sparkSession)
    vocabulary = {w for n in notices for t in (n.text, n.required, n.barred) for w in words_of(t)}
    counts = token_frequencies(docs, text, vocabulary)
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    patterns = [_Pattern(n, rank) for n in notices]

    def find(value: str | None) -> dict:
        words = words_of(value)
        hits = [(i, rank[w]) for i, w in enumerate(words) if w in rank]
        at, ranks = [i for i, _ in hits], [r for _, r in hits]
        places = defaultdict(list)
        for i, r in hits:
            places[r].append(i)
        found = [(p.notice, m) for p in patterns for m in _matches(p, at, ranks, places)]
        return {
            "n_words": len(words),
            "matches": [
                {"label": n.label, "phrase": n.phrase, "start": start, "words": length, "containment": share}
                for n, (start, length, share) in found
            ],
        }

    @F.pandas_udf(SCAN_TYPE)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find(t) for t in texts], columns=["n_words", "matches"])

    return docs.withColumn(output, scanned(readable(text)))
