"""Score texts for toxicity with two Kneser-Ney language models, one for each label.

Both models count after how many different words an expression stands in texts
of their label, so copies of a text add nothing. Word pairs back off to words,
words to all words that begin alike, so that inflected and compound forms which
no training text has still count, and these to counts over all documents of
the corpus, which the models share. For a word with an unknown beginning, the
shared chance is a factor of both models and cancels out, so only the counts of
the training texts' words and beginnings are kept, and the sum of all others. Toxic remarks are short, so the log-likelihoods are compared per word of each passage, and
the most suspicious passages count beside the whole text.

The models are fitted in a Spark task and go on from there as bytes, so the
process that starts the job holds neither the training texts nor the models.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.llm.columns import add_columns, as_bytes, named, release_memory
from keyspan.llm.words import plain_words

#: What may be taken off each expression's count; expressions with no more than that are left to the shared
#: counts. Small samples need a small discount, and large ones, where chance brings higher counts, a larger one.
DISCOUNTS = (0.75, 2, 4, 8, 16, 32)
#: Lengths of passages in words.
PASSAGES = (1, 4, 12)
#: Bytes of a word that make its beginning.
BEGINNING = 6
#: Bits of a hash that tells preceding words apart, at most; a very large vocabulary leaves fewer of a code's 63.
CONTEXT_BITS = 24
#: Parts of the training rows; each is scored by models of the others to fit the final score.
FOLDS = 3


@dataclass
class PairModel:
    """What word pairs and words are worth in the toxic model against the ordinary one."""

    pairs: np.ndarray  # sorted codes of the pairs that either label has often enough
    chances: np.ndarray  # their discounted chances, a row for each label
    weights: np.ndarray  # by first word, the weight of the words' own chances, for each label
    words: np.ndarray  # the words' own chances, for each label

    def ratios(self, ids: np.ndarray) -> np.ndarray:
        """For each word the log of its chance as toxic over that as ordinary."""
        first, second = ids[:-1], ids[1:]
        start = self.words[:, ids[:1]]
        chances = self.weights[:, first] * self.words[:, second]
        if len(self.pairs):
            codes = _codes(first, second, self.words.shape[1])
            at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
            known = np.flatnonzero(self.pairs[at] == codes)
            chances[:, known] += self.chances[:, at[known]]
        chances = np.concatenate([start, chances], axis=1)
        return np.log(chances[0] / chances[1])


def _codes(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    return first.astype(np.int64) * size + second


class TrainingText:
    """A text's words as numbers, with the codes of its words and pairs together with what precedes them."""

    def __init__(self, words: list[bytes], vocabulary: dict[bytes, int]):
        size = len(vocabulary) + 1
        self.ids = numbered(words, vocabulary).astype(np.int32)
        mask = (1 << min(CONTEXT_BITS, 63 - 2 * size.bit_length())) - 1
        before = np.fromiter((crc32(w) & mask for w in words), np.int64, len(words))
        before = np.append([0, 0], before)
        self.words = np.unique(before[1:-1] * size + self.ids) if len(words) else self.ids
        self.pairs = np.unique((before[1:-2] * size + self.ids[:-1]) * size + self.ids[1:]) if len(words) else self.ids


def _continuations(codes: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each expression and after how many different words it stands."""
    found, _ = _runs(np.concatenate(codes) if codes else np.empty(0, np.int64))
    found %= size
    return _runs(found)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values and how often each occurs; sorts ``values`` in place, as they can be many."""
    values.sort()
    begins = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return values[begins], np.diff(np.append(begins, len(values)))


class LabelCounts:
    """Continuation counts of the words and pairs of texts of one label."""

    def __init__(self, texts: list[TrainingText], size: int):
        seen, counts = _continuations([t.words for t in texts], size)
        self.words = np.zeros(size, np.int64)
        self.words[seen] = counts
        self.pairs, self.pair_counts = _continuations([t.pairs for t in texts], size * size)
        self.after = np.bincount(self.pairs // size, weights=self.pair_counts, minlength=size)


def compare(toxic: LabelCounts, ordinary: LabelCounts, shared: np.ndarray, alike: np.ndarray,
            discount: float) -> PairModel:
    """The models of both labels; ``shared`` is the chance of each word in the corpus, ``alike`` numbers its beginning."""
    size = len(shared)
    within = shared / np.bincount(alike, weights=shared)[alike]  # a word's share of all words that begin alike
    counted, words, weights = [], [], []
    for label in (toxic, ordinary):
        total = max(int(label.words.sum()), 1)
        own = np.maximum(label.words - discount, 0) / total
        begun = np.maximum(np.bincount(alike, weights=label.words) - discount, 0) / total
        words.append(own + (1 - own.sum()) * (begun[alike] * within + (1 - begun.sum()) * shared))
        often = label.pair_counts > discount
        pairs = label.pairs[often]
        chances = (label.pair_counts[often] - discount) / label.after[pairs // size]
        weights.append(1 - np.bincount(pairs // size, weights=chances, minlength=size))
        counted.append((pairs, chances))
    both = np.union1d(counted[0][0], counted[1][0])
    chances = np.zeros((2, len(both)))
    for row, (pairs, values) in zip(chances, counted, strict=True):
        row[np.searchsorted(both, pairs)] = values
    return PairModel(both, chances, np.array(weights), np.array(words))


def features(ratios: np.ndarray) -> list[float]:
    """The mean of the most toxic passage of each length, and that of the whole text."""
    if not len(ratios):
        return [0.0] * (len(PASSAGES) + 1)
    sums = np.append(0, np.cumsum(ratios))
    widths = [min(n, len(ratios)) for n in PASSAGES]
    return [*(float((sums[n:] - sums[:-n]).max() / n) for n in widths), float(sums[-1] / len(ratios))]


def fit_logistic(values: np.ndarray, labels: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    inputs = np.column_stack([values, np.ones(len(values))])
    weights = np.zeros(inputs.shape[1])
    penalty = ridge * np.eye(len(weights))
    penalty[-1, -1] = 1e-6
    for _ in range(steps):
        chance = _sigmoid(inputs @ weights)
        slope = inputs.T @ (labels - chance) - penalty @ weights
        step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty, slope)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _loss(values: np.ndarray, weights: np.ndarray, labels: np.ndarray) -> float:
    chance = _sigmoid(np.column_stack([values, np.ones(len(values))]) @ weights)
    return -float(np.log(np.where(labels, chance, 1 - chance)).mean())


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Scorer:
    """Scores texts that have words."""

    vocabulary: dict[bytes, int]
    pairs: PairModel
    weights: np.ndarray

    def score(self, ids: np.ndarray) -> float:
        return float(_sigmoid(np.dot(self.weights, [*features(self.pairs.ratios(ids)), 1])))


@dataclass
class ToxicityModel:
    """Scores texts; ``base`` is the share of toxic rows, for texts without words and where a label is missing."""

    base: float
    packed: bytes | None = None  # the scorer, pickled and compressed; only processes that score texts unpack it

    @cached_property
    def scorer(self) -> Scorer:
        return pickle.loads(decompress(self.packed))

    def score(self, text: bytes | None) -> float:
        if self.packed is None:
            return self.base
        ids = word_numbers(text, self.scorer.vocabulary)
        return self.scorer.score(ids) if len(ids) else self.base


def word_numbers(text: bytes | None, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The text's words as numbers; unknown words share one for each known beginning, and the last."""
    return numbered(plain_words(text), vocabulary)


def numbered(words: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    unknown = len(vocabulary)
    return np.fromiter((vocabulary[w] if w in vocabulary else vocabulary.get(_beginning(w), unknown) for w in words),
                       np.int64, len(words))


def _beginning(word: bytes) -> bytes:
    """What stands in the vocabulary for all unknown words that begin like this one."""
    return word[:BEGINNING] + b"*"


def make_vocabulary(words: set[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """Numbers for ``words`` and their beginnings, and by number, with one more for all else, which begin alike."""
    entries = sorted(words | {_beginning(w) for w in words})
    beginnings = {b: i for i, b in enumerate(e for e in entries if e[-1:] == b"*")}
    alike = [beginnings[e if e[-1:] == b"*" else _beginning(e)] for e in entries]
    return {e: i for i, e in enumerate(entries)}, np.array([*alike, len(beginnings)])


def training_words(texts: DataFrame) -> pa.ChunkedArray:
    """The vocabulary's entries for the column ``text``, in their order."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {word for batch in batches for raw in as_bytes(batch.column(0)) for word in plain_words(raw)}
        yield pa.RecordBatch.from_arrays([pa.array(words | {_beginning(w) for w in words}, pa.binary())], names=["word"])

    return texts.select("text").mapInArrow(split, "word binary").distinct().toArrow().sort_by("word").column(0)


def document_counts(docs: DataFrame, vocabulary: Iterable[bytes], text: str) -> np.ndarray:
    """In how many of all documents each word of the vocabulary occurs; entries for several words have the sum of theirs."""
    entries = pa.array(vocabulary, pa.binary())
    size = len(entries) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {word: i for i, word in enumerate(entries.to_pylist())}
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for raw in as_bytes(batch.column(0)):
                np.add.at(counts, numbered([*set(plain_words(raw))], numbers), 1)
        del numbers
        release_memory()
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["word", "n"])

    summed = docs.select(named(text).cast("string")).mapInArrow(count, "word bigint, n bigint").groupBy("word").sum("n")
    counts = np.zeros(size, np.int64)  # the vocabulary comes from a bounded sample, and so does this
    found = summed.toArrow()
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return counts


def _each(texts: pa.ChunkedArray) -> Iterator[bytes]:
    return (raw for chunk in texts.chunks for raw in as_bytes(chunk))


def label_sample(labelled: DataFrame, sample: int) -> DataFrame:
    """At most ``sample`` rows of each label, by a hash of ``key``; a task sends on no more than that."""
    first, second = (labelled.filter(F.col("toxic") == value).orderBy(F.xxhash64("key"), "key").limit(sample)
                     for value in (0, 1))
    return first.unionAll(second)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = 3000) -> ToxicityModel:
    """A model from the documents that ``labels`` (``key``, ``label`` 0 or 1) covers.

    At most ``sample`` documents of each label, spread evenly by a hash of the
    key, are read for the models' own counts; the shared counts cover all of ``docs``.
    The share of each label among all labels sets how likely it is beforehand.
    Rows with a null key, label or text are not learned from.
    """
    labelled = (labels.select(named(key).alias("key"), named(label).cast("int").alias("toxic"))
                .filter("key IS NOT NULL AND toxic IN (0, 1)").distinct())
    total = dict(labelled.groupBy("toxic").count().collect())
    base = total.get(1, 0) / max(sum(total.values()), 1)
    rows = (docs.select(named(key).alias("key"), named(text).cast("string").alias("text"))
            .filter("text IS NOT NULL").join(F.broadcast(label_sample(labelled, sample)), "key")  # twice ``sample`` rows at most
            .select("key", "text", "toxic").persist())
    try:
        if rows.groupBy("toxic").count().count() < 2:
            return ToxicityModel(base)
        counts = document_counts(docs, _each(training_words(rows)), text)
        odds = float(np.log(total[1] / total[0]))

        def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packed = compress(pickle.dumps(fit(pa.Table.from_batches(batches), counts, odds)), level=1)
            release_memory()
            yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], names=["packed"])

        found = rows.coalesce(1).mapInArrow(fitted, "packed binary").toArrow()
        return ToxicityModel(base, found.column(0)[0].as_py())
    finally:
        rows.unpersist()


def fit(rows: pa.Table, counts: np.ndarray, odds: float) -> Scorer:
    """A scorer learned from ``rows`` (``key, text, toxic``).

    ``counts`` are the vocabulary's document counts in the corpus, and ``odds``
    is the logarithm of how many toxic labels there are for each ordinary one.
    """
    rows = rows.sort_by([("key", "ascending"), ("text", "ascending"), ("toxic", "ascending")])
    toxic = rows.column("toxic").to_numpy() == 1
    texts = rows.column("text")
    vocabulary, alike = make_vocabulary({word for raw in _each(texts) for word in plain_words(raw)})
    shared = (counts + 0.5) / (counts + 0.5).sum()

    size = len(shared)
    numbers = [TrainingText(plain_words(raw), vocabulary) for raw in _each(texts)]
    # Copies of a text go to one fold, or a text would be scored by models that know it.
    fold = np.array([crc32(raw) % FOLDS for raw in _each(texts)])

    def count(wanted: np.ndarray) -> tuple[LabelCounts, LabelCounts]:
        return tuple(LabelCounts([numbers[i] for i in np.flatnonzero(wanted & (toxic == label))], size)
                     for label in (True, False))

    inputs = np.zeros((len(DISCOUNTS), len(toxic), len(PASSAGES) + 1))
    for k in range(FOLDS):
        both = count(fold != k)
        for found, discount in zip(inputs, DISCOUNTS, strict=True):
            model = compare(*both, shared, alike, discount)
            for i in np.flatnonzero(fold == k):
                found[i] = features(model.ratios(numbers[i].ids))
    fitted = [fit_logistic(found, toxic.astype(float)) for found in inputs]
    best = int(np.argmin([_loss(found, weights, toxic) for found, weights in zip(inputs, fitted, strict=True)]))
    weights, model = fitted[best], compare(*count(np.ones(len(toxic), bool)), shared, alike, DISCOUNTS[best])
    weights[-1] += odds - np.log(toxic.sum() / (~toxic).sum())
    return Scorer(vocabulary, model, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; above a half the text is likelier toxic than not.

    A text without words, or null, gets the share of toxic rows in training.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        score = shared.value.score
        return lambda texts: [[score(raw) for raw in as_bytes(texts)]]

    return add_columns(docs, "toxicity double", prepare, named(text).cast("string"))
