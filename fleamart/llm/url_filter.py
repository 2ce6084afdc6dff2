"""URL filter: allow and block rules on hosts and paths, the most specific rule first.

Rules form a trie over reversed host labels (``com``, ``example``, ``www``) followed by
path segments. It is broadcast to the executors, and one walk per URL finds the
longest matching rule, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A trie of this many rules takes a few hundred MB in a Python worker. Longer lists are
# broadcast and matched one trie after the other.
RULES_PER_TRIE = 500_000

_RULE = object()
_PATH = object()


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host`` and its subdomains, below the path ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return f"{self.host}{self.path}"


def build_trie(rules: Sequence[Rule]) -> dict:
    """Nested dicts: host labels from the right, then ``_PATH``, then whole path segments.

    What follows the last slash of a rule's path may be the start of a longer segment, so
    it is kept in the node's ``_RULE`` entry, by that text. The first of equal rules counts.
    """
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")) if rule.host else ():
            node = node.setdefault(label, {})
        *segments, rest = rule.path.split("/")
        node = node.setdefault(_PATH, {})
        for segment in segments:
            node = node.setdefault(segment, {})
        node.setdefault(_RULE, {}).setdefault(rest, rule)
    return root


def longest_match(trie: dict, host: str, path: str) -> Rule | None:
    """The matching rule with the most host labels, and among those the longest path."""
    nodes, node = [trie], trie
    for label in reversed(host.split(".")) if host else ():
        node = node.get(label)
        if node is None:
            break
        nodes.append(node)
    segments = path.split("/")
    for node in reversed(nodes):
        node, found = node.get(_PATH), None
        for segment in segments:
            if node is None:
                break
            fits = [r for rest, r in node.get(_RULE, {}).items() if segment.startswith(rest)]
            found = max(fits, key=lambda r: len(r.path), default=found)
            node = node.get(segment)
        if found:
            return found
    return None


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow", rules_per_trie: int = RULES_PER_TRIE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    Without a fitting rule the verdict is ``default``, or ``block`` if the URL has no host
    (null, empty or no ``://``), as nothing could be fetched from it. The first of equal rules counts. Only A-Z is
    lower-cased in hosts. Columns of ``pages`` with these four names are replaced.
    """
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = judged.withColumn("host", F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    best = F.lit(None).cast("struct<labels: int, length: int, earlier: int, rule: string, verdict: string>")
    for start in range(0, len(rules), rules_per_trie):
        part = pages.sparkSession.sparkContext.broadcast(list(rules[start : start + rules_per_trie]))
        best = F.greatest(best, _matcher(part, -start)(F.make_valid_utf8("host"), F.make_valid_utf8("path")))
    judged = judged.withColumn("rule", best)
    verdict = F.coalesce("rule.verdict", F.when(F.col("host") == "", "block").otherwise(F.lit(default)))
    return judged.withColumn("verdict", verdict).withColumn("rule", F.col("rule.rule"))


def _matcher(rules, earlier: int):
    """Finds the longest rule of one list; of equal rules in several lists, the one with the greatest ``earlier`` counts."""
    tries: list[dict] = []

    @F.pandas_udf("labels INT, length INT, earlier INT, rule STRING, verdict STRING")
    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        if not tries:
            tries.append(build_trie(rules.value))
        found = [longest_match(tries[0], h, p) for h, p in zip(hosts, paths, strict=True)]
        rows = [(r.host.count(".") + bool(r.host), len(r.path), earlier, r.name, r.verdict) if r else (-1, -1, 0, None, None) for r in found]
        return pd.DataFrame(rows, columns=["labels", "length", "earlier", "rule", "verdict"])

    return match
