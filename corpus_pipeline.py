"""Web documents to a training mix: language, near copies, repeated passages, benchmark leaks, source weights.

Each stage takes ``(spark, docs, sf_dir)``; ``run`` writes its result as Parquet to the shared
checkpoint folder and hands what it reads from there to the next stage. All stages but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleamart.llm import decontamination, jaccard_join, language_id, mixing, repeats
from fleamart.llm.tables import read, small_side, text_key, written

LEAST_CERTAINTY = 0.5


def with_text(docs: DataFrame) -> DataFrame:
    """Each document as a whole in ``row``, beside its ``text``, so that its columns clash with no others."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters, or torn between languages, go.

    If no document names its language, there is nothing to tell them by, and all with letters stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language_id.identify(with_text(docs), model)
    kept = (F.col("language.label") != language_id.UNDETERMINED) & (F.col("language.score") >= LEAST_CERTAINTY)
    return named.where(kept).select("row.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-copy class; texts without words stay."""
    classes = small_side(jaccard_join.similar_texts(docs).select("key", "class_key"), 500_000)
    keyed = with_text(docs).withColumn("key", text_key("text")).join(classes, "key", "left")
    first = keyed.where("class_key IS NOT NULL").groupBy("class_key").agg(F.min_by("row", F.struct("row.doc_id", "key")).alias("row"))
    return first.select("row.*").unionByName(keyed.where("class_key IS NULL").select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that occur elsewhere too; documents with nothing left go."""
    cleaned = repeats.remove_repeats(with_text(docs))
    # A cut can part a character of several bytes; what is left of it is dropped.
    text = F.replace(F.make_valid_utf8(F.col("kept.bytes").cast("string")), F.lit("\ufffd"), F.lit(""))
    changed = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    left = cleaned.withColumn("row", F.when(F.col("kept.n_removed") > 0, changed).otherwise(F.col("row")))
    return left.where((F.col("kept.n_removed") == 0) | (F.trim("row.text") != "")).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.find_leaks(with_text(docs), read(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, each with its number of ``copies``."""
    return mixing.mix(docs.withColumn("size", mixing.size_in_words(F.col("text"))), "size").where("copies > 0")


STAGES = [
    ("language ID", keep_known_languages),
    ("near copies", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
