"""Find credentials in texts and link their parts.

Single patterns find assigned secrets, access identifiers and long hexadecimal
strings. An access rarely works with one of them alone: it takes an identifier,
a secret and often an endpoint. So the parts of each paragraph are joined: if
they complement one another, they share a link. Weaker candidates,
random-looking strings and endpoints, are reported only with such a link.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame

from keyspan.llm.columns import add_columns, named

KINDS = ("assign", "access", "hex", "candidate", "endpoint")

_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+")
#: What a part contributes to an access. A long hexadecimal string may be a checksum and is not linked.
ROLES = {"access": "identifier", "assign": "secret", "candidate": "secret", "endpoint": "endpoint"}
#: Blank lines separate paragraphs and blocks of settings.
_BLANK_LINE = re.compile(r"\n[ \t\r]*(?=\n)")
#: Bits of entropy per character from which a string looks random.
RANDOM = 3.5


def single_parts(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of what one pattern proves by itself."""
    lowered = text.lower()
    found = []
    if any(name in lowered for name in _NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def looks_random(value: str) -> bool:
    counts = Counter(value)
    entropy = -sum(n / len(value) * log2(n / len(value)) for n in counts.values())
    return entropy >= RANDOM and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


class _Places:
    """Spans, for asking whether any overlaps another one."""

    def __init__(self, spans: list[tuple[int, int, str]]):
        ordered = sorted(spans)
        self.starts = [s for s, _, _ in ordered]
        self.furthest = list(accumulate((e for _, e, _ in ordered), max))

    def overlap(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.furthest[before - 1] > start


def linked_parts(text: str, single: list[tuple[int, int, str]]) -> list[tuple[int, int, str, int | None]]:
    """``single`` and the weak candidates that have complements, each with the number of its link.

    All parts of a paragraph share a link if they have two roles or more among
    identifier, secret and endpoint. Paragraphs are looked up by bisection, so
    no pairs are listed. Links are numbered from 1 in the order of the text.
    """
    endpoints = [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)] if "://" in text else []
    if not endpoints and not any(kind == "access" for _, _, kind in single):
        return [(*s, None) for s in single]
    taken = _Places([*single, *endpoints])
    weak = [(*m.span(), "candidate") for m in _CANDIDATE.finditer(text)
            if not taken.overlap(*m.span()) and looks_random(m[0])]
    breaks = [m.end() for m in _BLANK_LINE.finditer(text)]
    parts = [(s, bisect_right(breaks, s[0])) for s in (*single, *endpoints, *weak)]
    roles = defaultdict(set)
    for (_, _, kind), paragraph in parts:
        roles[paragraph].add(ROLES.get(kind))
    complete = sorted(p for p, found in roles.items() if len(found - {None}) > 1)
    numbers = {p: n for n, p in enumerate(complete, 1)}
    linked = [(*s, numbers.get(p) if s[2] in ROLES else None) for s, p in parts]
    return [s for s in linked if s[3] or s[2] not in ("candidate", "endpoint")]


def find_credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``credentials``: an array of ``start, end, kind, link`` in code points, end exclusive.

    Ordered by start, then by kind as in ``KINDS``. Kinds ``assign``, ``access`` and
    ``hex`` stand for themselves; ``candidate`` and ``endpoint`` are there only if their
    paragraph has complementary parts. Parts that belong together have the same
    ``link``, and others a null one. A null or empty text has none.
    """
    def prepare():
        def find(value: str | None) -> list[dict]:
            if not value:
                return []
            spans = sorted(linked_parts(value, single_parts(value)), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
            return [{"start": s, "end": e, "kind": k, "link": n} for s, e, k, n in spans]

        return lambda texts: [[find(v.as_py()) for v in texts]]

    return add_columns(docs, "credentials array<struct<start: bigint, end: bigint, kind: string, link: int>>", prepare,
                       named(text).cast("string"))
