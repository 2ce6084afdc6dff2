"""Enrichment of listings: model, feature tags, battery health and filled location.

Everything is one projection of built-in expressions with no shuffle; the
catalogue and vocabularies become literal patterns in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleamart.functions import catalogue, text

ENRICHED_COLUMNS = ("model", "feature_list", "battery", "upload_date", "price", "status", "location", "img_url")


def with_attributes(df: DataFrame, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Add model, structured feature columns and battery to rows with title and context.

    Added columns: ``model``, ``storage``, ``condition_tags`` (array), ``care`` (bool),
    ``features`` (array, never null), ``feature_list`` (text) and ``battery``.
    """
    catalogue.family(family)
    title, context = F.col("title"), F.col("context")
    tags = text.feature_tag_columns(title, context)
    return df.withColumns(
        {
            "model": catalogue.classify_model(title, family),
            "storage": text.extract_storage(title, context),
            "condition_tags": text.tag_condition(context),
            "care": text.has_care_plan(context),
            "features": F.filter(F.array(*tags), lambda x: x.isNotNull()),
            "feature_list": text.format_features(tags),
            "battery": text.extract_battery(context),
        }
    )


def classified(df: DataFrame, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Rows with attributes whose model is recognised, location filled."""
    return (
        with_attributes(df, family)
        .where(F.col("model") != catalogue.UNCLASSIFIED)
        .withColumn("location", text.fill_location(F.col("location")))
    )


def enrich_listings(df: DataFrame, family: str = catalogue.DEFAULT_FAMILY) -> DataFrame:
    """Classified rows in the eight enriched columns; id, title and body are not returned."""
    catalogue.family(family)
    title, context = F.col("title"), F.col("context")
    model = catalogue.classify_model(title, family)
    return (
        df.withColumn("model", model)
        .where(F.col("model") != catalogue.UNCLASSIFIED)
        .select(
            "model",
            text.feature_list_text(title, context).alias("feature_list"),
            text.extract_battery(context).alias("battery"),
            "upload_date",
            "price",
            "status",
            text.fill_location(F.col("location")).alias("location"),
            "img_url",
        )
    )


CATALOGUE_COLUMNS = ("title", "context", "family", "model", "feature_list", "battery", "upload_date", "price", "status", "location", "img_url")


def catalogue_rows(df: DataFrame, families: Sequence[catalogue.Family]) -> DataFrame:
    """A row per listing and family with a rule for its title, with text and enriched columns."""
    title, context = F.col("title"), F.col("context")
    labels = F.array(*[F.struct(F.lit(f.name).alias("family"), catalogue.classify_model(title, f).alias("model")) for f in families])
    found = df.withColumn("_labels", F.filter(labels, lambda label: label["model"] != catalogue.UNCLASSIFIED)).where(F.size("_labels") > 0)
    enriched = found.withColumns(
        {
            "feature_list": text.feature_list_text(title, context),
            "battery": text.extract_battery(context),
            "location": text.fill_location(F.col("location")),
        }
    )
    return enriched.select("*", F.inline("_labels")).select(*CATALOGUE_COLUMNS)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending order of every column, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
