"""The operators applied to the tables of a data folder, each returning its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleamart.llm import chat, decontamination, jaccard_join, language_id, license_scan, mixing, neighbours, periodic_runs, prefix_trie, repeats, topk, url_filter
from fleamart.llm.tables import read, small_side, text_key, written

# The longest fitting rule decides: a host with its subdomains, below a path.
URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document, with the labels they stand for."""
    found = license_scan.scan(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    phrases = F.filter("matches", lambda m: m.phrase)

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    starts = F.transform(phrases, lambda m: m.start)
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.containment)), F.lit(0.0)).alias("score"),
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the most specific URL rule for every page."""
    return url_filter.judge(read(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document so that sources reach their target sizes."""
    sizes = read(spark, folder, "documents").select("doc_id", "source", mixing.size_in_words(F.col("text")).alias("size"))
    mixed = mixing.mix(sizes, "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner-product matches of every fiftieth embedding, on components in 256ths."""
    # floor() makes whole numbers of NaN and infinity, so these go before it.
    scaled = topk.finite_vectors(read(spark, folder, "embeddings"), "embedding").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("embedding")
    )
    found = topk.top_k(scaled.where(F.col("vec_id") % 50 == 0), scaled, 5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest neighbours found for every twentieth embedding."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = language_id.in_fold(F.col("doc_id"), 1, 3)
    model = language_id.train(docs.where(~held_out))
    named = language_id.identify(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), F.col("language.label").alias("lang_pred"), F.col("language.score").alias("score"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy class of every document, named by its smallest doc_id, and the number of similar documents."""
    docs = read(spark, folder, "documents")
    classes = small_side(jaccard_join.similar_texts(docs), 500_000)
    keyed = written(docs.select("doc_id", text_key("text").alias("key")).join(classes, "key", "left"), "classed")
    named = keyed.where("class_key IS NOT NULL").groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    found = keyed.join(small_side(named.where("class_size > 1"), 500_000), "class_key", "left")
    return found.select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    cleaned = repeats.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.bytes", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the longest of them, and what is left with one period of each."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie of conversations, named by its smallest conversation and its depth."""
    trie = prefix_trie.build_trie(turns, conversations)
    ended = prefix_trie.joined_where_present(trie.nodes, prefix_trie.id_digests(trie.conversations), "sequence")
    return ended.select(
        F.col("conversation").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        F.col("n_conversations").alias("n_convs"),
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def chat_digests(examples: DataFrame) -> DataFrame:
    """Per conversation: its turns as the longest example has them, and all trained text in order."""
    turns = chat.read_turns(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read_back = examples.select(
        "conv_id",
        F.when(F.col("last"), F.size(turns).cast("long")).alias("n_turns"),
        F.when(F.col("last"), F.sha2(told, 256)).alias("turns_sha256"),
        F.struct("example", chat.trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("text")).alias("trained"),
        F.char_length("formatted").cast("long").alias("chars"),
    )
    trained = F.array_join(F.transform(F.array_sort("trained"), lambda x: x.text), "")
    return (
        read_back.groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.collect_list("trained").alias("trained"),
            F.sum("chars").alias("formatted_chars"),
            F.count(F.lit(1)).alias("examples"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.char_length(trained).cast("long").alias("loss_chars"),
            F.sha2(trained, 256).alias("loss_sha256"),
            "formatted_chars",
            "examples",
        )
    )
