"""Judge URLs by a policy and, where it is silent, by association rules mined from what it decided.

FP-growth finds the combinations of URL tokens that go with a verdict. Rules
that are too rare, too uncertain or no better than a shorter one are pruned.
The rest are matched through an inverted index from tokens to rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspan.llm.columns import add_columns, named, unused, without

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VERDICT = "verdict:"


class Rule(NamedTuple):
    """A verdict on URLs that have all of ``tokens``."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query, fragment or end, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def policy_rule(host: Column, path: Column, policy: Sequence[tuple[str, str]]) -> Column:
    """The longest pattern ``host/path`` that fits, as ``struct<pattern, verdict>``; null if none does.

    A pattern fits its host and all subdomains when the URL's path starts with the pattern's.
    """
    fits = []
    for pattern, verdict in policy:
        domain, slash, folder = pattern.partition("/")
        fit = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + folder)
        fits.append(F.when(fit, F.struct(F.lit(len(pattern)).alias("length"), F.lit(pattern).alias("pattern"),
                                         F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def url_tokens(host: str, path: str) -> set[str]:
    """All host labels and folders; numbers in folders stand for any number."""
    folders = {re.sub(r"\d+", "0", p) for p in path.split("/") if p}
    return {*(f"host:{x}" for x in host.split(".") if x), *(f"path:{x}" for x in folders)}


def mine_rules(judged: DataFrame, min_support: float = 0.005, min_confidence: float = 0.9) -> list[Rule]:
    """Rules from ``host, path, verdict``, best first.

    Tokens of less than ``min_support`` drop out first, so few of a long URL's
    take part in combinations, and the number of rules does not grow with that of URLs.
    """
    with_tokens = add_columns(
        judged.select("host", "path", "verdict").distinct(), "items array<string>",
        lambda: lambda *columns: [[sorted(url_tokens(h, p)) + [_VERDICT + v] for h, p, v in
                                   zip(*(c.to_pylist() for c in columns), strict=True)]],
        F.col("host"), F.col("path"), F.col("verdict")).select("items")
    if with_tokens.isEmpty():
        return []
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(with_tokens)
    found = (model.associationRules.filter(F.col("consequent")[0].startswith(_VERDICT))
             .select("antecedent", F.col("consequent")[0], "confidence", "support").collect())
    return prune([Rule(frozenset(a), v.removeprefix(_VERDICT), c, s) for a, v, c, s in found])


def prune(rules: list[Rule]) -> list[Rule]:
    """The rules that are surer than any of the same verdict with fewer of their tokens."""
    kept: list[Rule] = []
    index = _Index(kept)
    for rule in sorted(rules, key=lambda r: (len(r.tokens), sorted(r.tokens), r.verdict)):
        if not any(r.verdict == rule.verdict and r.confidence >= rule.confidence for r in index.matching(rule.tokens)):
            kept.append(rule)
            index.add(len(kept) - 1)
    return sorted(kept, key=lambda r: (-r.confidence, -r.support, sorted(r.tokens), r.verdict))


class _Index:
    """Finds the rules whose tokens are all among those of a URL."""

    def __init__(self, rules: list[Rule]):
        self.rules, self.postings = rules, defaultdict(list)
        for number in range(len(rules)):
            self.add(number)

    def add(self, number: int) -> None:
        for token in self.rules[number].tokens:
            self.postings[token].append(number)

    def matching(self, tokens: set[str] | frozenset[str]) -> list[Rule]:
        seen: dict[int, int] = defaultdict(int)
        for token in tokens:
            for number in self.postings.get(token, ()):
                seen[number] += 1
        return [self.rules[n] for n in sorted(seen) if seen[n] == len(self.rules[n].tokens)]


def judge_urls(pages: DataFrame, policy: Sequence[tuple[str, str]], url: str = "url", default: str = "allow",
               min_support: float = 0.005, min_confidence: float = 0.9) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the policy's pattern, or null) and ``verdict``.

    Where no pattern fits, the surest mined rule decides, and ``default`` where
    none matches either. A null URL or one without ``://`` has an empty host and path.
    """
    rest = without(pages, ["host", "path", "rule", "verdict"])
    address = named(url).cast("string")
    parsed = pages.select(*rest, host_of(address).alias("host"), path_of(address).alias("path"))
    (name,) = unused(parsed, "_fit")
    fit = F.col(name)
    ruled = parsed.withColumn(name, policy_rule(F.col("host"), F.col("path"), policy))
    decided = ruled.filter(fit.isNotNull()).select("host", "path", fit["verdict"].alias("verdict"))
    rules = mine_rules(decided, min_support, min_confidence)

    def prepare():
        index = _Index(rules)

        def verdict(host: str, path: str, given: str | None) -> str:
            if given is not None:
                return given
            fitting = index.matching(url_tokens(host, path))
            return fitting[0].verdict if fitting else default

        return lambda *columns: [[verdict(*row) for row in zip(*(c.to_pylist() for c in columns), strict=True)]]

    judged = add_columns(ruled, "verdict string", prepare, F.col("host"), F.col("path"), fit["verdict"])
    return judged.select(*[named(c) for c in parsed.columns], fit["pattern"].alias("rule"), "verdict")
