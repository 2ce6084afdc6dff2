"""Product catalogue: ordered title rules per product family.

A family maps to an ordered list of (label, rule) pairs. A title gets the label
of the first rule that matches anywhere in it, ignoring case, else ``'None'``.
Each rule is the model prefix (``iphone`` or ``아이폰`` and at most one white-space
character) followed by the text below. There are no word boundaries, and only one
white-space character is allowed between tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_PREFIX = r"(?Ui)(?:iphone|아이폰)\s?"

UNCLASSIFIED = "None"


@dataclass(frozen=True)
class Family:
    name: str
    rules: tuple[tuple[str, str], ...]

    def patterns(self) -> list[tuple[str, str]]:
        return [(label, MODEL_PREFIX + rule) for label, rule in self.rules]


# Rules in priority order: label, then the text that follows the model prefix.
IPHONE14 = Family(
    "iPhone14",
    (
        ("iPhone14", r"14(?!\s?(?:pro|plus|프로|플러스))"),
        ("iPhone14Plus", r"14\s?(?:plus|플러스)"),
        ("iPhone14Pro", r"14\s?(?:pro|프로)(?!\s?(?:max|맥스))"),
        ("iPhone14ProMax", r"14\s?(?:pro|프로)\s?(?:max|맥스)"),
    ),
)

IPHONE13 = Family(
    "iPhone13",
    (
        ("iPhone13Mini", r"13\s?(?:mini|미니)"),
        ("iPhone13", r"13(?!\s?(?:mini|pro|plus|미니|프로|플러스))"),
        ("iPhone13Pro", r"13\s?(?:pro|프로)(?!\s?(?:max|맥스))"),
        ("iPhone13ProMax", r"13\s?(?:pro|프로)\s?(?:max|맥스)"),
    ),
)

FAMILIES: dict[str, Family] = {f.name: f for f in (IPHONE14, IPHONE13)}

DEFAULT_FAMILY = "iPhone14"


def successor(of: Family, old: str, new: str) -> Family:
    """The same models one generation on: ``of`` with the number ``new`` in place of ``old`` in labels and rules."""
    return Family(of.name.replace(old, new), tuple((label.replace(old, new), rule.replace(old, new)) for label, rule in of.rules))


# Families of the listing catalogue, which also covers the generation that has no family of its own yet.
CATALOGUE_FAMILIES = (IPHONE14, IPHONE13, successor(IPHONE14, "14", "15"))


def family(name: str | Family) -> Family:
    """A family by name, or the caller's own as it is; unknown names raise ``ValueError`` listing the known ones."""
    if isinstance(name, Family):
        return name
    try:
        return FAMILIES[name]
    except KeyError:
        known = ", ".join(sorted(FAMILIES))
        raise ValueError(f"unknown product family {name!r}; known families: {known}") from None


def classify_model(title: Column, family_name: str | Family = DEFAULT_FAMILY) -> Column:
    """Label of the first matching rule of the family, else ``'None'`` (also for a null title)."""
    rules = family(family_name).patterns()
    expr = None
    for label, pattern in rules:
        cond = title.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(UNCLASSIFIED)), F.lit(UNCLASSIFIED))


def models_in(title: Column) -> Column:
    """The labels of all known families that a title matches, at most one for each family; empty for none."""
    return F.array_remove(F.array(*[classify_model(title, known) for known in FAMILIES]), UNCLASSIFIED)
