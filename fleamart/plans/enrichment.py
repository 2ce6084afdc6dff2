"""Enrichment jobs: attributes of extracted posts, and cleaning chained with enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleamart.functions import catalogue, text
from fleamart.operators import cleaning as clean_ops
from fleamart.operators import enrichment as ops
from fleamart.plans import sql_snippets as S
from fleamart.sources.tables import read_table


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def classify_model(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Model label of every distinct post title for one product family."""
    titles = _posts(spark, folder).select("title").distinct()
    return titles.withColumn("model", catalogue.classify_model(F.col("title"), family))


def classify_model_all_families(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct title of posts and exports matched against all families at once."""
    titles = (
        _posts(spark, folder)
        .select("title")
        .unionByName(read_table(spark, folder, "raw_listings").select("title"))
        .where(F.col("title").isNotNull())
        .distinct()
    )
    labels = F.array(
        *[
            F.struct(F.lit(name).alias("family"), catalogue.classify_model(F.col("title"), name).alias("model"))
            for name in catalogue.FAMILIES
        ]
    )
    return (
        titles.select("title", F.inline(labels))
        .where(F.col("model") != catalogue.UNCLASSIFIED)
        .select("title", "family", "model")
    )


def extract_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Stated storage size of every distinct (title, context) of posts."""
    pairs = _posts(spark, folder).select("title", "context").distinct()
    return pairs.withColumn("storage", text.extract_storage(F.col("title"), F.col("context")))


def tag_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Condition tags of every distinct post body."""
    bodies = _posts(spark, folder).select("context").distinct()
    return bodies.withColumn("tags", text.tag_condition(F.col("context")))


def tag_care_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each distinct non-null post body claims a care plan."""
    bodies = _posts(spark, folder).select("context").where(F.col("context").isNotNull()).distinct()
    return bodies.withColumn("care", text.has_care_plan(F.col("context")))


def extract_battery(spark: SparkSession, folder: str) -> DataFrame:
    """Stated battery health of every distinct post body."""
    bodies = _posts(spark, folder).select("context").distinct()
    return bodies.withColumn("battery", text.extract_battery(F.col("context")))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature list text of every distinct (title, context) of posts."""
    pairs = _posts(spark, folder).select("title", "context").distinct()
    return pairs.withColumn("feature_list", text.feature_list_text(F.col("title"), F.col("context")))


def fill_location(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct post location, null included, with missing places as a dash."""
    places = _posts(spark, folder).select("location").distinct()
    return places.withColumn("filled", text.fill_location(F.col("location")))


FILL_LOCATION_SQL = """
SELECT DISTINCT location, CASE WHEN location IS NULL OR location = '' THEN '-' ELSE location END AS filled
FROM posts
"""


def enrich_listings(spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Model, features, battery and filled location of every classified post."""
    return ops.enrich_listings(_posts(spark, folder), family)


def preview_enriched_listings(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Fixed preview: the first ``n`` enriched posts in ascending order of all columns."""
    return ops.preview(enrich_listings(spark, folder), n)


def clean_and_enrich(raw: DataFrame, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Cleaned listings classified for one family, in the enriched columns."""
    return ops.enrich_listings(clean_ops.clean_listings(raw), family)


def clean_and_enrich_listings(
    spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY
) -> DataFrame:
    """Raw market exports to classified listings with model, features and battery."""
    return clean_and_enrich(read_table(spark, folder, "raw_listings"), family)


def classified_clean_listings(
    spark: SparkSession, folder: str, family: str = catalogue.DEFAULT_FAMILY
) -> DataFrame:
    """Cleaned, classified listings keeping title, body and the structured attribute columns."""
    cleaned = clean_ops.clean_listings(read_table(spark, folder, "raw_listings"))
    return ops.classified(cleaned, family)


# Reference SQL (DuckDB) for the enrichment jobs; see plans/sql_snippets.py.
CLASSIFY_MODEL_SQL = f"SELECT DISTINCT title, {S.model_case('title', 'iPhone14')} AS model FROM posts"

CLASSIFY_MODEL_ALL_FAMILIES_SQL = f"""
WITH titles AS (SELECT title FROM posts UNION SELECT title FROM raw_listings)
SELECT * FROM (
  SELECT title, 'iPhone14' AS family, {S.model_case('title', 'iPhone14')} AS model FROM titles WHERE title IS NOT NULL
  UNION ALL
  SELECT title, 'iPhone13' AS family, {S.model_case('title', 'iPhone13')} AS model FROM titles WHERE title IS NOT NULL
) WHERE model <> 'None'
"""

EXTRACT_STORAGE_SQL = f"SELECT DISTINCT title, context, {S.storage_expr('title', 'context')} AS storage FROM posts"

TAG_CONDITION_SQL = f"""
SELECT DISTINCT context, list_filter([{', '.join(S.tag_exprs('title', 'context')[1:-1])}], lambda x: x IS NOT NULL) AS tags
FROM posts
"""

TAG_CARE_PLAN_SQL = f"""
SELECT DISTINCT context, regexp_matches(context, '{S.CARE}') AS care FROM posts WHERE context IS NOT NULL
"""

EXTRACT_BATTERY_SQL = f"SELECT DISTINCT context, {S.battery_expr('context')} AS battery FROM posts"

ASSEMBLE_FEATURES_SQL = f"SELECT DISTINCT title, context, {S.feature_list('title', 'context')} AS feature_list FROM posts"

ENRICH_LISTINGS_SQL = S.enriched_sql("SELECT * FROM posts")

PREVIEW_ENRICHED_LISTINGS_SQL = f"""
SELECT * FROM ({ENRICH_LISTINGS_SQL})
ORDER BY model NULLS FIRST, feature_list NULLS FIRST, battery NULLS FIRST, upload_date NULLS FIRST,
         price NULLS FIRST, status NULLS FIRST, location NULLS FIRST, img_url NULLS FIRST
LIMIT 20
"""

CLEAN_AND_ENRICH_LISTINGS_SQL = S.enriched_sql(S.clean_listings_sql())


def enrich_listings_all_families(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched posts for every known product family at once.

    Feature tags, battery and location are computed once per post; each post then
    gives one row per family whose rules recognise its title (a title may match
    several), so one pass serves every family instead of one job per family.
    """
    posts = _posts(spark, folder)
    title, context = F.col("title"), F.col("context")
    labels = F.array(
        *[F.struct(F.lit(name).alias("family"), catalogue.classify_model(title, name).alias("model")) for name in catalogue.FAMILIES]
    )
    rows = posts.select(
        F.inline(labels),
        text.feature_list_text(title, context).alias("feature_list"),
        text.extract_battery(context).alias("battery"),
        "upload_date",
        "price",
        "status",
        text.fill_location(F.col("location")).alias("location"),
        "img_url",
    )
    return rows.where(F.col("model") != catalogue.UNCLASSIFIED)


ENRICH_LISTINGS_ALL_FAMILIES_SQL = f"""
SELECT 'iPhone14' AS family, * FROM ({S.enriched_sql("SELECT * FROM posts", "iPhone14")})
UNION ALL
SELECT 'iPhone13' AS family, * FROM ({S.enriched_sql("SELECT * FROM posts", "iPhone13")})
"""
