"""Find passages of a test set in documents by Wu-Manber multi-pattern search.

The patterns are windows of consecutive words of the test items. The search
looks at the last words of a possible window: a shift table says how far the
next occurrence is at least, so most positions are never looked at; where the
shift is zero, the bucket of that suffix holds the windows to compare.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.llm.columns import add_columns, as_bytes, named
from keyspan.llm.storage import settle
from keyspan.llm.words import plain_words

Words = tuple[bytes, ...]

#: Words that a shift looks at.
BLOCK = 3
#: Test text that one pass over the documents searches for; the tables built from it take some 100 times as much memory.
PASS_BYTES = 2 << 20


class WindowSearch:
    """Wu-Manber tables for windows that all have the same number of words."""

    def __init__(self, windows: dict[Words, set[str | None]]):
        self.length = len(next(iter(windows)))
        self.block = min(BLOCK, self.length)
        self.furthest = self.length - self.block + 1
        self.shifts: dict[Words, int] = {}
        self.buckets: dict[Words, dict[Words, set[str | None]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, self.length + 1):
                seen = window[end - self.block:end]
                self.shifts[seen] = min(self.shifts.get(seen, self.furthest), self.length - end)
            self.buckets[window[-self.block:]][window] = items

    def find(self, words: Words) -> Iterator[tuple[int, set[str | None]]]:
        """The start of each occurrence and the items that hold the window."""
        end, block, furthest, shifts = self.length, self.block, self.furthest, self.shifts
        while end <= len(words):
            suffix = words[end - block:end]
            shift = shifts.get(suffix, furthest)
            if shift:
                end += shift
                continue
            items = self.buckets[suffix].get(words[end - self.length:end])
            if items is not None:
                yield end - self.length, items
            end += 1


def build_searches(items: list[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """One search for each window length; an item of fewer words than ``window`` is one window."""
    by_length: dict[int, dict[Words, set[str | None]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(plain_words(text.encode() if text else None))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][words[start:start + length]].add(item)
    return [WindowSearch(windows) for windows in by_length.values()]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ``(start, end)`` spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  passage: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (word spans, end exclusive) and ``items`` (ids as strings).

    A word is hit when it lies in an occurrence of ``window`` consecutive words
    of a test item. Case, punctuation and spacing don't matter. A null or empty
    text has no words; an item without words matches nothing. An item without
    an id marks words but is not listed, and items that share an id count once.

    The test set is searched in blocks of a bounded size: one pass over the
    documents for each 2 MB of test text, without a shuffle. Between
    passes the documents are written to the checkpoint folder.
    """
    tests = benchmark.select(named(item).cast("string").alias("item"), named(passage).cast("string").alias("passage"))
    size = tests.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found = docs
    for k in range(passes):
        block = tests.filter(F.pmod(F.xxhash64("passage"), F.lit(passes)) == k) if passes > 1 else tests
        found = _search(found, [tuple(r) for r in block.collect()], text, window, first=k == 0)
        if k + 1 < passes:
            found = settle(found)
    return found


def _search(docs: DataFrame, tests: list[tuple[str | None, str | None]], text: str, window: int,
            first: bool) -> DataFrame:
    def prepare():
        searches = build_searches(tests, window)

        def compute(texts, *earlier):
            counts, hits, items = [], [], []
            before = zip(*(c.to_pylist() for c in earlier), strict=True) if earlier else (([], []) for _ in texts)
            for raw, (spans, ids) in zip(as_bytes(texts), before, strict=True):
                words = tuple(plain_words(raw))
                spans, ids = [(s["start"], s["end"]) for s in spans], set(ids)
                for search in searches:
                    for start, named_items in search.find(words):
                        spans.append((start, start + search.length))
                        ids |= named_items
                counts.append(len(words))
                hits.append([{"start": s, "end": e} for s, e in merge_spans(spans)])
                items.append(sorted(ids - {None}))
            return counts, hits, items

        return compute

    return add_columns(docs, "n_words bigint, hits array<struct<start: bigint, end: bigint>>, items array<string>",
                       prepare, named(text).cast("string"), *([] if first else [F.col("hits"), F.col("items")]))
