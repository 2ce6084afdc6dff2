"""Words and word pairs that are typical of one of two sets of titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleamart.session import staged

WORD = r"[\p{L}\p{M}\p{N}]+"


def phrases(title: Column) -> Column:
    """The distinct lower-case words of a title, and its pairs of neighbouring words."""
    words = F.transform(F.regexp_extract_all(title, F.lit(WORD), F.lit(0)), F.lower)
    # The last word has no neighbour: its pair is null and goes.
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda word, following: F.concat(word, F.lit(" "), following))
    return F.array_distinct(F.array_compact(F.concat(words, pairs)))


def phrase_scores(titles: DataFrame) -> DataFrame:
    """Per phrase: the ``missed_titles`` and ``known_titles`` that hold it, and its log-likelihood ratio ``score``.

    ``titles`` has distinct titles and whether each is ``known``. The score compares the four
    counts of titles, with or without the phrase and missed or known, with those expected if
    phrase and recognition had nothing to do with each other.
    """
    titles = staged(titles.select("title", "known"), "titles")
    missed, known = titles.agg(F.count_if(~F.col("known")), F.count_if("known")).first()
    counts = titles.select("known", F.explode(phrases(F.col("title"))).alias("phrase")).groupBy("phrase").agg(
        F.count_if(~F.col("known")).alias("missed_titles"), F.count_if("known").alias("known_titles")
    )
    holding = (F.col("missed_titles") + F.col("known_titles")).cast("double")

    def part(observed: Column, row: Column, column: int) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / row * ((missed + known) / max(column, 1)))).otherwise(0.0)

    cells = [
        part(F.col("missed_titles"), holding, missed),
        part(F.col("known_titles"), holding, known),
        part(missed - F.col("missed_titles"), missed + known - holding, missed),
        part(known - F.col("known_titles"), missed + known - holding, known),
    ]
    score = F.round(2 * sum(cells[1:], cells[0]), 3)
    return counts.select("phrase", "missed_titles", "known_titles", F.when(score > 0, score).otherwise(0.0).alias("score"))
