"""Listing attributes read from titles and bodies: storage, condition, care plan, battery."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleamart.functions import patterns as P


def _first_storage(c: Column) -> Column:
    return F.nullif(F.regexp_extract(F.coalesce(c, F.lit("")), P.STORAGE, 1), F.lit(""))


def extract_storage(title: Column, context: Column) -> Column:
    """Storage tag such as ``128GB``: leftmost stated size in the title, else in the body.

    A bare ``1`` means a terabyte and gives ``1024GB``; no unit is required, so
    ``1년`` (one year) and ``64만원`` (a price) are read as sizes. Null text counts as
    empty; null when neither text states a size.
    """
    size = F.coalesce(_first_storage(title), _first_storage(context))
    return F.when(size == "1", F.lit("1024GB")).when(size.isNotNull(), F.concat(size, F.lit("GB")))


def is_sealed(context: Column) -> Column:
    """True when the body says the phone is unopened; false for a null body."""
    return F.coalesce(context.contains(P.SEALED_WORD), F.lit(False))


def defect_tags(context: Column) -> list[Column]:
    """One nullable tag column per defect word, in tag order; null for sealed or null bodies."""
    sealed = is_sealed(context)
    return [F.when(~sealed & context.rlike(P.defect_pattern(w)), F.lit(w)) for w in P.DEFECT_WORDS]


def parts_tag(context: Column) -> Column:
    return F.when(~is_sealed(context) & context.contains(P.PARTS_WORD), F.lit(P.PARTS_WORD))


def sealed_tag(context: Column) -> Column:
    return F.when(is_sealed(context), F.lit(P.SEALED_WORD))


def condition_tag_columns(context: Column) -> list[Column]:
    """Sealed tag, or else the defect tags then the for-parts tag; each column nullable."""
    return [sealed_tag(context), *defect_tags(context), parts_tag(context)]


def tag_condition(context: Column) -> Column:
    """Condition tags as an array: ``['미개봉']`` alone for sealed bodies, else defects then parts."""
    return F.filter(F.array(*condition_tag_columns(context)), lambda x: x.isNotNull())


def has_care_plan(context: Column) -> Column:
    """True when the body claims the care plan is included or still valid (negation ignored)."""
    return F.coalesce(context.rlike(P.CARE), F.lit(False))


def care_tag(context: Column) -> Column:
    return F.when(has_care_plan(context), F.lit(P.CARE_TAG))


def _battery_value(captured: Column) -> Column:
    ascii_digits = F.translate(captured, P.FULLWIDTH_DIGITS, P.ASCII_DIGITS)
    return F.when(captured == "00", F.lit(100)).otherwise(ascii_digits.try_cast("int"))


def extract_battery(context: Column) -> Column:
    """Stated battery health: -1 when unknown, 100 for sealed phones.

    The number after the last usable ``배터리`` (battery) on the first matching line,
    preferring a match followed by a unit. A captured ``00`` means 100 (from ``100%``);
    there is no range check, so ``105%`` gives 5.
    """
    with_unit = F.nullif(F.regexp_extract(context, P.BATTERY_WITH_UNIT, 1), F.lit(""))
    bare = F.nullif(F.regexp_extract(context, P.BATTERY_BARE, 1), F.lit(""))
    captured = F.coalesce(with_unit, bare)
    return (
        F.when(context.isNull(), F.lit(-1))
        .when(is_sealed(context), F.lit(100))
        .otherwise(F.coalesce(_battery_value(captured), F.lit(-1)))
    )


def feature_tag_columns(title: Column, context: Column) -> list[Column]:
    """All feature tags in list order, each a nullable column: storage, condition, care plan."""
    return [extract_storage(title, context), *condition_tag_columns(context), care_tag(context)]


def feature_array(title: Column, context: Column) -> Column:
    """Feature tags as an array, never null."""
    return F.filter(F.array(*feature_tag_columns(title, context)), lambda x: x.isNotNull())


def format_features(tags: list[Column]) -> Column:
    """Render nullable tag columns as list text, ``['128GB', '기스']`` or ``[]``.

    ``concat_ws`` skips null tags and keeps the projection inside whole-stage codegen.
    """
    quoted = [F.concat(F.lit("'"), t, F.lit("'")) for t in tags]
    return F.concat(F.lit("["), F.concat_ws(", ", *quoted), F.lit("]"))


def feature_list_text(title: Column, context: Column) -> Column:
    return format_features(feature_tag_columns(title, context))


def fill_location(location: Column) -> Column:
    """Null or empty meeting place becomes ``-``; white-space-only text is kept."""
    return F.coalesce(F.nullif(location, F.lit("")), F.lit("-"))
