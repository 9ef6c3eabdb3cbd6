"""Align the tokens of two tokenizers and count which of their ids belong together.

Where tokens of both end at the same byte, a text can be cut; between two cuts
every token of the one is linked to every token of the other. How often an id
pair is linked is kept in an inverted index: for each pair and block of
documents, bitmaps of the documents that hold it. A document is in bitmap k if
the k-th binary digit of its number of links is 1. So joined by OR and counted, the
bitmaps give the pair's documents, and weighed by powers of two its links. The
same bitmaps then carry each pair's score back to its documents.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from keyspan.llm.columns import add_columns, named
from keyspan.llm.storage import fresh_folder

#: A single space between two visible characters; tokens of neither tokenizer reach across it.
_CUT = re.compile(r"(?<=[^\s\u180e\u200b\ufeff]) (?=[^\s\u180e\u200b\ufeff])")
#: Stretches between cuts whose alignment a worker keeps, in each of two generations.
REMEMBERED = 300_000
#: Documents tokenized together.
TOGETHER = 256
#: Documents in a block, and (document, pair) entries after which a block ends.
BLOCK_DOCS, BLOCK_ENTRIES = 1 << 16, 1 << 21


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1 ones stand for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def _loaded(byte_level: str, pieces: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    first.encode_special_tokens = True
    alphabet = byte_level_alphabet()
    first_bytes = {i: bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
                   for token, i in first.get_vocab().items()}
    second_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in enumerate(map(second.id_to_piece, range(second.get_piece_size())))]
    return first, first_bytes, second, second_bytes, {}, {}


class Aligner:
    """Aligns texts; remembers the stretches between single spaces, which repeat a lot."""

    def __init__(self, byte_level: str, pieces: str):
        self.first, self.first_bytes, self.second, self.second_bytes, self.known, self.older = _loaded(byte_level, pieces)
        self.size = len(self.second_bytes)
        self.first_lengths = {i: len(b) for i, b in self.first_bytes.items()}
        self.second_lengths = [len(b) for b in self.second_bytes]

    def stretches(self, texts: Sequence[str | None]) -> Iterator[list[tuple[str, bytes, bytes]]]:
        """For each text the alignment of its stretches: groups as text, sizes and links; nothing if the tokens don't give it back.

        Sizes are the tokens of both, groups and links. Links are pairs of a
        number for the two ids and how often they are linked. The texts are tokenized together.
        """
        split = [_CUT.split(t) if t else [] for t in texts]
        new = {p for parts in split for p in parts if p not in self.known}
        if new:
            self._learn(new, split)
        for parts in split:
            found = [self.known[p] for p in parts]
            yield [] if None in found else found

    def _learn(self, new: set[str], split: list[list[str]]) -> None:
        known, older = self.known, self.older
        if len(known) + len(new) > REMEMBERED:
            older.clear()
            older.update(known)
            known.clear()
            new = {p for parts in split for p in parts}
        known.update((p, older[p]) for p in new if p in older)
        new = [p for p in new if p not in known]
        first = [e.ids for e in self.first.encode_batch_fast([" " + p for p in new], add_special_tokens=False)]
        second = self.second.encode(new, num_threads=1)
        if self._give_back(new, first, second):
            known.update(zip(new, map(self._aligned, first, second), strict=True))
        else:
            known.update((p, self._aligned(a, b) if self._give_back([p], [a], [b]) else None)
                         for p, a, b in zip(new, first, second, strict=True))

    def _give_back(self, parts: list[str], first: list[list[int]], second: list[list[int]]) -> bool:
        """Whether the tokens of both, put together, are the parts' bytes, each after a space."""
        whole = "".join(" " + p for p in parts).encode()
        return (b"".join(self.first_bytes[i] for ids in first for i in ids) == whole
                and b"".join(self.second_bytes[i] for ids in second for i in ids) == whole)

    def _aligned(self, a: list[int], b: list[int]) -> tuple[str, bytes, bytes]:
        if len(a) == 1 or len(b) == 1:
            links = array("q", [v for x in a for y in b for v in (x * self.size + y, 1)])
            return f"{_listed(a)}|{_listed(b)}", array("q", (len(a), len(b), 1, len(a) * len(b))).tobytes(), links.tobytes()
        groups, links, n_links, i, j, to_b, end, other_end = [], [], 0, 0, 0, 0, 0, 0
        for to_a, token in enumerate(a, 1):
            end += self.first_lengths[token]
            while other_end < end:
                other_end += self.second_lengths[b[to_b]]
                to_b += 1
            if end != other_end:
                continue
            left, right = a[i:to_a], b[j:to_b]
            groups.append(f"{_listed(left)}|{_listed(right)}")
            n_links += len(left) * len(right)
            if len(left) > 1 and len(right) > 1:
                times = Counter(right)
                links += [v for x, n in Counter(left).items() for y, m in times.items() for v in (x * self.size + y, n * m)]
            else:
                links += [v for x in left for y in right for v in (x * self.size + y, 1)]
            i, j = to_a, to_b
        return (";".join(groups), array("q", (len(a), len(b), len(groups), n_links)).tobytes(),
                array("q", links).tobytes())


def _listed(ids: list[int]) -> str:
    return str(ids[0]) if len(ids) == 1 else ",".join(map(str, ids))


def align(docs: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """``docs`` with ``groups``: the ids of both tokenizers as ``a1,a2|b1;a3|b2,b3``, empty where a text has no tokens."""
    def prepare():
        aligner = Aligner(byte_level, pieces)
        return lambda texts: [[";".join(s[0] for s in found) for found in aligner.stretches(texts.to_pylist())]]

    return add_columns(docs, "groups string", prepare, named(text).cast("string"))


class _Block:
    """Documents and the links in them, until they are written as one block."""

    def __init__(self):
        self.docs, self.links, self.entries = [], [], 0

    def add(self, key: object, stretches: list[tuple[str, bytes, bytes]]) -> None:
        sizes = np.frombuffer(b"".join(s[1] for s in stretches), np.int64).reshape(-1, 4).sum(0).tolist()
        links = np.frombuffer(b"".join(s[2] for s in stretches), np.int64).reshape(-1, 2)
        pairs, which = np.unique(links[:, 0], return_inverse=True)
        times = np.bincount(which, weights=links[:, 1], minlength=len(pairs)).astype(np.int64)
        digest = sha256(";".join(s[0] for s in stretches).encode()).hexdigest() if stretches else ""
        self.links.append((pairs, np.full(len(pairs), len(self.docs), np.uint16), times))
        self.docs.append((key, *sizes, digest))
        self.entries += len(pairs)

    def full(self) -> bool:
        return len(self.docs) >= BLOCK_DOCS or self.entries >= BLOCK_ENTRIES

    def postings(self) -> tuple[np.ndarray, pa.Array]:
        """The pairs in the block and the bitmaps of each."""
        pairs, slots, times = (np.concatenate(c) for c in zip(*self.links, strict=True))
        order = np.argsort(pairs, kind="stable")
        pairs, slots, times = pairs[order], slots[order], times[order]
        different, begins = np.unique(pairs, return_index=True)
        if not len(different):
            return different, pa.array([], pa.list_(pa.binary()))
        digits = np.frexp(np.maximum.reduceat(times, begins).astype(float))[1]
        first = np.append(0, np.cumsum(digits))
        row = np.repeat(first[:-1], np.diff(np.append(begins, len(pairs))))
        held = [np.flatnonzero(times >> k & 1) for k in range(int(digits.max()))]
        plane = np.concatenate([row[h] + k for k, h in enumerate(held)])
        slots = np.concatenate([slots[h] for h in held])
        order = np.argsort(plane, kind="stable")
        slots, ends = slots[order], np.cumsum(np.bincount(plane, minlength=first[-1]))
        width = bitmap_bytes(len(self.docs))
        sizes = np.diff(np.append(0, ends))
        raw = slots.tobytes()
        bitmaps = [raw[2 * (end - n):2 * end] if 2 * n < width else pack(slots[end - n:end], width)
                   for end, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
        return different, pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(bitmaps, pa.binary()))


def bitmap_bytes(docs: int) -> int:
    """Bytes of an uncompressed bitmap; odd, so that no list of two-byte numbers has that length."""
    return -(-docs // 8) | 1


def pack(slots: np.ndarray, width: int) -> bytes:
    bits = np.zeros(8 * width, bool)
    bits[slots] = True
    return np.packbits(bits).tobytes()


def unpack(bitmap: bytes, width: int) -> np.ndarray:
    """The documents in a bitmap, which is packed bits or, where these are few, a list of two-byte numbers."""
    if len(bitmap) == width:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
    return np.frombuffer(bitmap, np.uint16)


def index_links(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of ``docs`` and its inverted index, written to the shared folder.

    Rows with a ``slot`` are documents, with the ``key`` and what is counted in them. Rows with a
    ``pair`` hold its bitmaps of a ``block`` of documents, ``width`` bytes when not compressed.
    """
    schema = StructType([StructField("key", docs.schema[key].dataType), *StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, slot int, block long, "
        "pair long, width int, bitmaps array<binary>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)
        aligner = Aligner(byte_level, pieces)
        number = TaskContext.get().partitionId() << 32
        block = _Block()

        def rows(**columns) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns
                                               else pa.nulls(size, f.type) for f in types], schema=types)

        def written(block: _Block, number: int) -> Iterator[pa.RecordBatch]:
            columns = dict(zip(types.names, zip(*block.docs, strict=True)))
            yield rows(**columns, slot=range(len(block.docs)), block=np.full(len(block.docs), number))
            pairs, bitmaps = block.postings()
            yield rows(block=np.full(len(pairs), number), pair=pairs, bitmaps=bitmaps,
                       width=np.full(len(pairs), bitmap_bytes(len(block.docs))))

        parts = (batch.slice(at, TOGETHER) for batch in batches for at in range(0, batch.num_rows, TOGETHER))
        for part in parts:
            for doc, found in zip(part.column(0).to_pylist(), aligner.stretches(part.column(1).to_pylist()), strict=True):
                block.add(doc, found)
                if block.full():
                    yield from written(block, number)
                    block, number = _Block(), number + 1
        if block.docs:
            yield from written(block, number)

    folder = fresh_folder(docs.sparkSession, "alignment")
    (docs.select(named(key).alias("key"), named(text).cast("string").alias("text")).mapInArrow(run, schema)
     .write.parquet(folder))
    return docs.sparkSession.read.schema(schema).parquet(folder)


def pair_scores(index: DataFrame, second_size: int) -> DataFrame:
    """Per linked pair: its number ``pair``, the ids ``a`` and ``b``, ``n_docs``, ``n_links``, and ``best``.

    ``best`` is true if no pair of the same ``a`` stands in more documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, links = [], []
            for width, bitmaps in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                held = [unpack(b, width) for b in bitmaps]
                links.append(sum(len(h) << k for k, h in enumerate(held)))
                union = np.bitwise_or.reduce([np.frombuffer(pack(h, width), np.uint8) for h in held]) if held[1:] else None
                docs.append(len(held[0]) if union is None else int(np.bitwise_count(union).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(docs, pa.int64()), pa.array(links, pa.int64())],
                                             names=["pair", "n_docs", "n_links"])

    counted = (index.filter("pair IS NOT NULL").select("pair", "width", "bitmaps")
               .mapInArrow(count, "pair long, n_docs long, n_links long")
               .groupBy("pair").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links")))
    most = F.max("n_docs").over(Window.partitionBy("a"))
    return (counted.withColumn("a", F.floor(F.col("pair") / second_size).cast("int"))
            .withColumn("b", (F.col("pair") % second_size).cast("int")).withColumn("best", F.col("n_docs") == most))


def score_documents(index: DataFrame, scores: DataFrame) -> DataFrame:
    """Each document of ``index`` with ``count_sum``, its links' ``n_docs`` summed up, and ``n_best``, its links that are ``best``."""
    documents = index.filter("slot IS NOT NULL").select("block", "slot", "key", "n_a", "n_b", "n_groups", "n_links",
                                                        "groups_sha256")
    postings = (index.filter("pair IS NOT NULL").select("pair", F.col("block").alias("of"), "width", "bitmaps")
                .join(scores.select("pair", "n_docs", "best"), "pair").drop("pair"))
    schema = StructType([*documents.drop("block", "slot").schema.fields,
                         *StructType.fromDDL("n_best long, count_sum long").fields])

    def give_back(documents: pa.Table, postings: pa.Table) -> pa.Table:
        size = documents.num_rows
        n_best, count_sum = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for width, bitmaps, n_docs, best in zip(*(postings[c].to_pylist() for c in ("width", "bitmaps", "n_docs", "best")),
                                                strict=True):
            for k, bitmap in enumerate(bitmaps):
                held = unpack(bitmap, width)
                count_sum[held] += n_docs << k
                if best:
                    n_best[held] += 1 << k
        slots = documents["slot"].to_numpy()
        found = documents.drop_columns(["block", "slot"])
        return (found.append_column("n_best", pa.array(n_best[slots])).append_column("count_sum", pa.array(count_sum[slots]))
                .cast(to_arrow_schema(schema)))

    # a block is a bounded number of documents and links
    return documents.groupBy("block").cogroup(postings.groupBy("of")).applyInArrow(give_back, schema)


def align_and_score(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers meet in each text, and how common its links are among all of ``docs``.

    ``key``, the tokens of both (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``groups_sha256`` (of what :func:`align`
    returns), ``n_best`` and ``count_sum``. Both tokenizers read the text after a
    space. A text that is null or empty, or that either's tokens don't give back byte by byte, counts
    as having no tokens: zeros and an empty digest. Repeated rows are documents of their own. Other
    columns are left out.
    """
    index = index_links(docs, byte_level, pieces, key, text)
    scores = pair_scores(index, Aligner(byte_level, pieces).size)
    return score_documents(index, scores).withColumnRenamed("key", key)
