"""A quality classifier learned from preferences between pairs of documents.

In the Bradley-Terry model a document with score a is preferred to one with score b with
probability 1 / (1 + exp(b - a)). Scores are linear in a text's features, so the model is
a logistic regression on feature differences. The document at a chosen quantile of scores
is the threshold: a text's final score is the probability that it is preferred to that one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import bounded, stored
from quotelake.llm.labelled import held_out
from quotelake.llm.words import hashed_words, text_bytes
from quotelake.sources.folder import read_table

#: Labelled documents that are paired with each other, about, and pairs that each of the rarer
#: label takes part in.
BLOCK_DOCS = 4096
PAIRS_EACH = 16
#: Kinds of bytes whose share of a text is a feature.
KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|<>", b"#$%&*@^~=_+", b"\n", b" \t", b"'\"()[]{}/\\-",
)


def text_features(column: pa.Array) -> np.ndarray:
    """By text: length, word length, shares of byte kinds, and how much is repeated."""
    data, ends = text_bytes(column)
    size = np.maximum(np.diff(ends), 1)
    shares = []
    for kind in KINDS:
        table = np.zeros(256, bool)
        table[list(kind)] = True
        running = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        shares.append(np.diff(running[ends]) / size)
    words = hashed_words(column, lower=True)
    n = np.diff(words.bounds)
    repeated = np.array([[np.count_nonzero(w[1:] == w[:-1]), len(w) - len(c), c.max() if len(c) else 0]
                         for w in words for c in [np.unique(w, return_counts=True)[1]]], float).reshape(-1, 3)
    repeated /= np.maximum(n, 1)[:, None]
    # Small shares matter most, so they are taken as logarithms as well.
    plain = np.column_stack([*shares, repeated])
    return np.column_stack([np.log1p(n), np.log1p(size / np.maximum(n, 1)), n == 0, plain, np.log(plain + 0.003)])


@dataclass
class Model:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -5, 5)

    def rank(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.threshold - self.rank(features), -30, 30)))


def features_of(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every text; null texts count as empty."""

    def measure(batches):
        for batch in bounded(batches):
            features = pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), features], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, features array<double>")


def labelled_blocks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(good, bad): the features of all labelled documents, dealt by hash into blocks of about
    ``BLOCK_DOCS``. A document labelled twice counts once, with its higher label."""
    known = (labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("quality").cast("int").alias("label")))
    blocks = 1 + known.count() // BLOCK_DOCS

    def gather(table):
        table = table.sort_by("doc_id")
        x = np.array(table.column("features").to_pylist(), float)
        y = table.column("label").to_numpy()
        return pa.table({"good": [x[y == 1].tobytes()], "bad": [x[y == 0].tobytes()]})

    # Texts are measured before the join, so it moves only their features.
    rows = features_of(docs).join(known, "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    return stored(rows.groupBy("block").applyInArrow(gather, "good binary, bad binary"), "labelled-features")


def _matrices(batches, width: int):
    """The features of good and of bad documents, block by block."""
    for batch in batches:
        for row in batch.to_pylist():
            yield tuple(np.frombuffer(row[k]).reshape(-1, width) for k in ("good", "bad"))


def _total(blocks: DataFrame, width: int, measure) -> np.ndarray | int:
    """The sum over all blocks of what ``measure(good, bad)`` gives, added up in the tasks first."""

    def add_up(batches):
        total = sum(measure(good, bad) for good, bad in _matrices(batches, width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    return sum(np.array(r["total"]) for r in blocks.mapInArrow(add_up, "total array<double>").collect())


def _threshold(blocks: DataFrame, model: Model, bad_share: float, n: float) -> float:
    """Half way between the scores on both sides of the ``bad_share`` quantile."""

    def rank(batches):
        for both in _matrices(batches, len(model.weights)):
            yield pa.RecordBatch.from_arrays([pa.array(model.rank(np.concatenate(both)))], ["rank"])

    ends = F.percentile_approx("rank", [bad_share, min(1.0, bad_share + 1 / n)], 100_000)
    return float(np.mean(blocks.mapInArrow(rank, "rank double").agg(ends).first()[0]))


def fit(docs: DataFrame, labels: DataFrame, penalty: float = 1.0) -> Model:
    """Learn from pairs of a good and a bad document; every labelled one takes part.

    The threshold lies at the quantile of scores that equals the share of bad documents.
    Without both labels, every text scores one half."""
    blocks, width = labelled_blocks(docs, labels), len(text_features(pa.array([""]))[0])
    sums = _total(blocks, width, lambda good, bad: np.concatenate(
        [[len(good), len(bad)], good.sum(0) + bad.sum(0), (good ** 2).sum(0) + (bad ** 2).sum(0)]))
    if not np.ndim(sums) or not sums[:2].all():
        return Model(np.zeros(width), np.ones(width), np.zeros(width))
    n = sums[:2].sum()
    mean, squares = sums[2:].reshape(2, width) / n
    model = Model(mean, np.sqrt(np.maximum(squares - mean ** 2, 0)) + 1e-6, np.zeros(width))

    def slope_and_bend(good, bad):
        """What a block's pairs add to the first and second derivatives."""
        if not len(good) or not len(bad):
            return np.zeros(width + width ** 2)
        size = max(PAIRS_EACH * min(len(good), len(bad)), len(good), len(bad))
        partner = np.random.default_rng(7).permutation(size) % len(bad)
        pairs = model.scaled(good)[np.arange(size) % len(good)] - model.scaled(bad)[partner]
        lose = 1 / (1 + np.exp(np.clip(pairs @ model.weights, -30, 30)))
        return np.concatenate([pairs.T @ lose, ((pairs * (lose * (1 - lose))[:, None]).T @ pairs).ravel()])

    for _ in range(25):  # Newton's steps: the better of each pair should win
        slope, bend = np.split(_total(blocks, width, slope_and_bend), [width])
        step = np.linalg.solve(bend.reshape(width, width) + penalty * np.eye(width), slope - penalty * model.weights)
        model.weights += step
        if np.abs(step).max() < 1e-6:
            break
    model.threshold = _threshold(blocks, model, float(sums[1] / n), float(n))
    return model


def rank_quality(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in bounded(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.probability(text_features(batch.column("text"))))],
                ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, having learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out(3, 1)))
    return rank_quality(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
