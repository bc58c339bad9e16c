"""Finding toxic passages as maximum-scoring segments of word log-odds.

Each word scores by how much more often it occurs in toxic documents than in others. The
estimate of a word has its beginnings as prior (a Dirichlet prior at every step: all words,
then the first 5, 6, 7 and 8 bytes, then the word), so unseen forms of a known word count.
A linear scan finds every maximal segment of a text, and extreme-value statistics tell how
likely a text of that length has such a segment by chance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import bounded
from quotelake.llm.labelled import held_out, labelled_sample
from quotelake.llm.words import ALPHANUMERIC, Words, hashed_words, mix
from quotelake.sources.folder import read_table

#: Labelled documents to learn from; three quarters teach words, the rest the calibration.
LABELLED_DOCS = 20_000
BEGINNINGS = (5, 6, 7, 8)
PRIOR = 8.0
#: Words and beginnings found in fewer toxic documents than this score as their prior.
LEAST_TOXIC = 4
#: Taken off every word's log-odds, so that ordinary text scores below zero.
DRIFT = 0.7
#: Passages expected by chance in fewer than one of so many texts are reported.
SIGNIFICANT = 1 / 100


def feature_chain(words: Words, chosen: np.ndarray) -> np.ndarray:
    """By word: hashes of its beginnings (0 where it is no longer than that), and its own."""
    starts, lengths = words.starts[chosen], words.lengths[chosen]
    chain, running = np.zeros((len(chosen), len(BEGINNINGS) + 1), np.uint64), np.zeros(len(chosen), np.uint64)
    for k in range(max(BEGINNINGS)):
        letter = words.letters[np.minimum(starts + k, len(words.letters) - 1)] if len(chosen) else running
        running = mix(running + letter + np.uint64(k + 1))
        if k + 1 in BEGINNINGS:
            chain[:, BEGINNINGS.index(k + 1)] = np.where(lengths > k + 1, running, 0)
    chain[:, -1] = words.hashes[chosen]
    return chain


@dataclass
class Model:
    """``values`` are the log-odds of the sorted ``features``; ``rate`` (lambda) and
    ``size`` (K) describe chance segments; ``slope`` and ``shift`` turn evidence into a
    probability."""

    features: np.ndarray
    values: np.ndarray
    rate: float = 1.0
    size: float = 1.0
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, words: Words) -> np.ndarray:
        """The score of every word: that of its longest known feature."""
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        score = np.zeros(len(first))
        if len(self.features):
            for hashes in feature_chain(words, first).T:
                at = np.searchsorted(self.features, hashes).clip(max=len(self.features) - 1)
                score = np.where(self.features[at] == hashes, self.values[at], score)
        again = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])[:len(which)]
        return np.where(again, 0.0, score[which]) - DRIFT  # a word said again adds nothing

    def evidence(self, score, n_words: int):
        """Minus the logarithm of how many such segments a text has by chance."""
        return self.rate * score - np.log(self.size * max(n_words, 1))

    def total(self, scores: list[float], n_words: int) -> float:
        """Evidence of a whole text: of its significant segments together, else of the best."""
        each = self.evidence(np.array([0.0, *scores]), n_words)
        return max(0.0, each.max(), each[each > -np.log(SIGNIFICANT)].sum())

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.shift, -30, 30)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, score) of all maximal-scoring segments, in order and in linear time.

    Only words that score above zero are visited; the fall between them comes from running
    totals. Each open segment has the totals before and at its end, and a link to the nearest
    earlier one that begins lower, the only kind that can be the start of a longer segment."""
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, totals[i], totals[i + 1]
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                break
            start, low = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((start, i + 1, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _estimate(toxic: float, clean: float, prior: float) -> float:
    """Share of toxic documents among those counted, drawn towards the prior."""
    return (toxic + PRIOR * prior) / (toxic + clean + PRIOR)


def _base_rate(toxic: int, clean: int) -> float:
    """Log-odds of the share of toxic documents, which all texts have while nothing is known
    about them. Without any labelled document it is as good as zero."""
    return float(np.log(toxic + 1e-6) - np.log(clean + 1))


def _fit_words(sample: DataFrame) -> Model:
    """Log-odds of features from the documents of each label that have them."""

    def features(batches):
        for batch in bounded(batches):
            words = hashed_words(batch.column("text"), ALPHANUMERIC, lower=True)
            for a, b, label in zip(words.bounds[:-1], words.bounds[1:], batch.column("label").to_pylist()):
                chain = feature_chain(words, a + np.unique(words.hashes[a:b], return_index=True)[1])
                rows = {}
                for links in chain.tolist():
                    parent = 0
                    for level, link in enumerate(links):
                        if link:
                            rows[link] = (level, parent)
                            parent = link
                if rows:
                    level, parent = zip(*rows.values())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(list(rows), np.uint64).view(np.int64)), pa.array(level, pa.int64()),
                         pa.array(np.array(parent, np.uint64).view(np.int64)), pa.array([label] * len(rows), pa.int64())],
                        ["feature", "level", "parent", "toxic"])

    docs = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = docs.get(1, 0), docs.get(0, 0)
    if not toxic or not clean:
        return Model(np.zeros(0, np.uint64), np.zeros(0), slope=0.0, shift=_base_rate(toxic, clean))
    found = (sample.select("text", "label").mapInArrow(features, "feature long, level long, parent long, toxic long")
             .groupBy("feature", "level", "parent").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
             .where(F.col("toxic") >= LEAST_TOXIC).orderBy("level").toPandas())
    level_size = 2 * toxic * clean / (toxic + clean)  # counts as if either label had as many
    # The prior of a word is estimated from the other words that begin like it.
    known = {0: (0.0, 0.0, 0.5)}
    share = {}
    for feature, parent, t, n in zip(found["feature"], found["parent"], found["toxic"], found["n"]):
        t, c = t / toxic * level_size, (n - t) / clean * level_size
        others_t, others_c, prior = known.get(parent, known[0])
        prior = _estimate(max(others_t - t, 0), max(others_c - c, 0), prior)
        known[feature] = t, c, prior
        share[feature] = _estimate(t, c, prior)
    features = np.array(list(share), np.int64).view(np.uint64)
    order, odds = np.argsort(features), np.array(list(share.values()))
    return Model(features[order], np.log(odds / (1 - odds))[order], slope=0.0, shift=_base_rate(toxic, clean))


def _measured(sample: DataFrame, model: Model) -> DataFrame:
    """By labelled text: label, n_words, its ``highest`` segment, its total ``evidence``, and how
    often its words have each score."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in bounded(batches):
            words = hashed_words(batch.column("text"), ALPHANUMERIC, lower=True)
            scores = shared.value.scores(words)
            own = [scores[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
            segments = [[score for _, _, score in maximal_segments(x)] for x in own]
            counts = [np.unique(np.round(x, 1), return_counts=True) for x in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(np.diff(words.bounds)), pa.array([max(s, default=0.0) for s in segments], pa.float64()),
                 pa.array([shared.value.total(s, len(x)) for s, x in zip(segments, own)], pa.float64()),
                 pa.array([list(v) for v, _ in counts], pa.list_(pa.float64())),
                 pa.array([list(n) for _, n in counts], pa.list_(pa.int64()))],
                ["label", "n_words", "highest", "evidence", "values", "counts"])

    return sample.select("text", "label").mapInArrow(
        measure, "label int, n_words long, highest double, evidence double, values array<double>, counts array<long>")


def _calibrate(sample: DataFrame, model: Model) -> Model:
    """Fit the extreme-value distribution to the clean texts of a bounded sample, and the
    probability to both labels, by the evidence that this distribution gives whole texts."""
    docs = _measured(sample, model).toPandas()
    clean = docs[(docs["label"] == 0) & (docs["n_words"] > 0)]
    if not len(clean) or docs["label"].nunique() < 2 or not len(model.features):
        return model
    values, counts = np.concatenate(clean["values"].to_list()), np.concatenate(clean["counts"].to_list())
    low, high = 1e-3, 20.0
    for _ in range(60):  # the rate at which the mean of exp(rate * score) is one
        middle = (low + high) / 2
        low, high = (low, middle) if (counts * np.exp(middle * values)).sum() > counts.sum() else (middle, high)
    model.rate = low
    model.size = float(len(clean) / (clean["n_words"] * np.exp(-low * clean["highest"])).sum())
    docs = _measured(sample, model).select("label", "evidence").toPandas()
    x = np.log1p(docs["evidence"].to_numpy())
    design, y = np.stack([x, np.ones(len(x))], 1), docs["label"].to_numpy()
    fitted = np.zeros(2)
    for _ in range(50):  # Newton's steps for logistic regression, lightly regularised
        p = 1 / (1 + np.exp(-np.clip(design @ fitted, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * fitted
        bend = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        fitted += np.clip(np.linalg.solve(bend, slope), -2, 2)
    model.slope, model.shift = float(fitted[0]), float(fitted[1])
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_DOCS) -> Model:
    """Learn from up to ``sample`` documents with a ``toxic`` label of 0 or 1."""
    known = labelled_sample(docs, labels, "toxic", sample)
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    return _calibrate(known.where(part == 0), _fit_words(known.where(part > 0)))


def find_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, passages) for every row: the probability that the text is toxic,
    and its significant passages as (start, end, evidence), in words from 0.

    Null and empty texts have no passage and the score of a text without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))

    def find(batches):
        model = shared.value
        for batch in bounded(batches):
            words = hashed_words(batch.column("text"), ALPHANUMERIC, lower=True)
            scores, best, passages = model.scores(words), [], []
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                segments = maximal_segments(scores[a:b])
                best.append(model.total([s for _, _, s in segments], b - a))
                known = [(start, end, model.evidence(s, b - a)) for start, end, s in segments]
                passages.append([x for x in known if x[2] > -np.log(SIGNIFICANT)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.probability(np.array(best))), pa.array(passages, kind)],
                ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, score double, passages array<struct<start:int,end:int,evidence:double>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, having learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out(5, 0)))
    return find_toxic(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages")
