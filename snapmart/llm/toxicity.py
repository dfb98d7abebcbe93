"""Scoring texts for toxicity from confirmed examples and unlabelled text.

Only some toxic texts have been confirmed, and a text that nobody confirmed
may be toxic too. So the classifier learns from confirmed examples and a
sample of all text, without clean examples. With the share ``prior`` of toxic
text known, the risk on clean text is the risk on all text less the toxic
part of it. This difference can't be negative, so where a step makes it so,
the step goes back (the non-negative estimator).

The features are words that confirmed examples hold clearly more often than
the whole corpus does. All documents are dealt into blocks, and numpy trains a
logistic classifier on each block beside the confirmed examples. The model is
their average, so every document counts and no task holds more than a block.
Every document is then scored in full in one pass.

A null or empty text scores as one without any such word. Labels that are
null or belong to no document are ignored. Without a confirmed example every
text scores the same. Repeated rows score alike, and extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import bytes_of, map_rows, settled
from snapmart.llm.overlap import split_words

FOLDS = 4
HELD_OUT_FOLD = 2
THRESHOLD = 0.3

# The most confirmed examples that training reads.
CONFIRMED_SAMPLE = 10_000
# Documents that one classifier is trained on.
BLOCK_ROWS = 20_000

# A word tells something if at least three confirmed examples and one in a thousand hold it, and if
# their share is this many standard deviations above that of all documents. So there are at most a
# thousand times as many telling words as an example has on average.
LEAST_EXAMPLES = 3
LEAST_SHARE = 0.001
LEAST_Z = 4.0

EPOCHS = 60
BATCHES = 20
STEP = 0.1
DECAY = 1e-4


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


@dataclass(frozen=True)
class Model:
    weights: dict[bytes, float]
    bias: float

    def score(self, data: bytes) -> float:
        found = self.weights.keys() & set(split_words(data))
        return 1 / (1 + np.exp(-self.bias - sum(self.weights[w] for w in sorted(found))))


def training_fold(rows: DataFrame) -> DataFrame:
    return rows.filter(fold(F.col("doc_id")) != HELD_OUT_FOLD)


def example_words(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """The distinct words (hexadecimal) of up to ``most`` confirmed examples, one row for each doc_id."""
    ids = training_fold(labels.filter("toxic = 1").select("doc_id")).distinct().orderBy(F.xxhash64("doc_id")).limit(most)
    # There are at most so many ids, so they go to the texts and not the other way.
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", bytes_of())
    # Words cross as hexadecimal text so that any bytes are kept.
    as_text = lambda: lambda doc_id, data: ((doc_id, " ".join(sorted(w.hex() for w in set(split_words(data))))),)
    found = map_rows(texts, {"doc_id": "long", "words": "string"}, as_text)
    return settled(found.groupBy("doc_id").agg(F.min("words").alias("words")))


def held_words(docs: DataFrame, words: list[str]) -> DataFrame:
    """``number`` of every training document and, in ``held``, the places of those ``words`` that it holds."""
    place = {bytes.fromhex(w): i for i, w in enumerate(words)}
    start = lambda: lambda data: (([place[w] for w in place.keys() & set(split_words(data))],),)
    found = map_rows(training_fold(docs.select("doc_id", "text")).select(bytes_of()), {"held": "array<int>"}, start)
    return settled(found.withColumn("number", F.monotonically_increasing_id()))


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None, block_rows: int = BLOCK_ROWS, seed: int = 0) -> Model:
    """Learn from the training folds. ``prior`` is by default the toxic share of their labels."""
    if prior is None:
        prior = training_fold(labels).agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(prior, 1e-3), 0.5)
    nothing = Model({}, float(np.log(prior / (1 - prior))))

    examples = example_words(docs, labels, CONFIRMED_SAMPLE)
    n = examples.count()
    in_examples = examples.select(F.explode(F.split("words", " ")).alias("word")).filter("word <> ''").groupBy("word").count()
    common = dict(in_examples.filter(F.col("count") >= max(LEAST_EXAMPLES, LEAST_SHARE * n)).collect())
    if not common:
        return nothing
    words = sorted(common)
    held = held_words(docs, words)
    m = held.count()
    in_all = dict(held.select(F.explode("held").alias("place")).groupBy("place").count().collect())
    p, u = np.array([common[w] for w in words]), np.array([in_all.get(i, 0) for i in range(len(words))])
    pooled = (p + u + 1) / (n + m + 2)
    z = (p / n - u / m) / np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    telling = [i for i in range(len(words)) if z[i] > LEAST_Z]
    if not telling:
        return nothing

    column = {place: i for i, place in enumerate(telling)}
    of_word = {words[place]: i for place, i in column.items()}
    confirmed = Rows.of([[of_word[w] for w in r.words.split(" ") if w in of_word] for r in examples.orderBy("doc_id").collect()])

    def trained(block: pa.Table) -> pa.Table:
        # Rows arrive in any order; their numbers bring them back into one.
        rows = [[column[i] for i in sorted(held) if i in column] for held in block.sort_by("number")["held"].to_pylist()]
        theta = fit(confirmed, Rows.of(rows), len(telling), prior, np.random.default_rng(seed))
        return pa.table({"place": pa.array(range(len(theta)), pa.int32()), "weight": theta})

    blocks = held.withColumn("block", F.pmod(F.xxhash64("number"), F.lit(-(-m // block_rows))))
    weights = blocks.groupBy("block").applyInArrow(trained, "place int, weight double").groupBy("place").agg(F.avg("weight"))
    theta = [weight for _, weight in sorted(map(tuple, weights.collect()))]
    return Model({bytes.fromhex(words[place]): theta[i] for place, i in column.items()}, theta[-1])


@dataclass(frozen=True)
class Rows:
    """Documents as the places of their words: for each word held, its row and its column."""

    n: int
    row: np.ndarray
    column: np.ndarray

    @staticmethod
    def of(rows: list[list[int]]) -> Rows:
        lengths = [len(r) for r in rows]
        return Rows(len(rows), np.repeat(np.arange(len(rows)), lengths), np.array([i for r in rows for i in r], int))

    def dealt(self, parts: int, rng: np.random.Generator) -> list[Rows]:
        """All rows in random order, in parts of equal size."""
        place = rng.permutation(self.n)[self.row]
        order = np.argsort(place, kind="stable")
        place, column = place[order], self.column[order]
        ends = np.linspace(0, self.n, parts + 1).astype(int)
        cuts = np.searchsorted(place, ends)
        return [Rows(b - a, place[i:j] - a, column[i:j]) for a, b, i, j in zip(ends, ends[1:], cuts, cuts[1:])]

    def scores(self, theta: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-theta[-1] - np.bincount(self.row, theta[self.column], self.n)))

    def mean(self, values: np.ndarray, size: int) -> np.ndarray:
        """The mean of a value of each row, over all rows, for each word and for the constant."""
        return np.append(np.bincount(self.column, values[self.row], size), values.sum()) / self.n


def risks(theta: np.ndarray, confirmed: Rows, unlabelled: Rows, prior: float) -> tuple[float, np.ndarray, float, np.ndarray]:
    """The risk on toxic text and on clean text, each with its gradient.

    Clean text is all text less its toxic part, which the confirmed examples stand for.
    """
    p, u, size = confirmed.scores(theta), unlabelled.scores(theta), len(theta) - 1
    log = lambda x: np.log(np.maximum(x, 1e-12))
    toxic = -prior * log(p).mean()
    clean = prior * log(1 - p).mean() - log(1 - u).mean()
    return toxic, prior * confirmed.mean(p - 1, size), clean, unlabelled.mean(u, size) - prior * confirmed.mean(p, size)


def fit(confirmed: Rows, unlabelled: Rows, size: int, prior: float, rng: np.random.Generator) -> np.ndarray:
    """The weight of each of ``size`` words and the constant that minimise the risk, where the clean part counts as 0 at least."""
    theta = np.zeros(size + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square, t = np.zeros_like(theta), np.zeros_like(theta), 0
    batches = min(BATCHES, confirmed.n, unlabelled.n)
    for _ in range(EPOCHS):
        for examples, others in zip(confirmed.dealt(batches, rng), unlabelled.dealt(batches, rng)):
            _, of_toxic, clean, of_clean = risks(theta, examples, others, prior)
            gradient = (-of_clean if clean < 0 else of_toxic + of_clean) + DECAY * np.append(theta[:-1], 0)
            t += 1
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
            theta -= STEP * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return theta


def toxicity(model: Model, text_column: str = "text") -> Column:
    """The score of a text column between 0 and 1."""

    def scored(data: pa.Array) -> pa.Array:
        return pa.array((model.score(x.as_py()) for x in data), pa.float64())

    return F.arrow_udf(scored, "double")(bytes_of(text_column))


def toxicity_report(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> DataFrame:
    """Score and verdict of every document, and whether its label was held out of training.

    Give the share ``prior`` of toxic text where labels leave many toxic texts unconfirmed.
    """
    return docs.select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        toxicity(train(docs, labels, prior)).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
