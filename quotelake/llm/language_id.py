"""Language identification with unigram models that sum over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. The
probability of a word is the sum, over all ways to cut it into pieces, of the product of
the pieces' probabilities, which the forward algorithm gives in one pass over the word.
The piece probabilities are learned by expectation maximisation from labelled documents.
"""

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import bounded, put_back, set_apart
from quotelake.llm.labelled import held_out
from quotelake.llm.words import hashed_words, mix
from quotelake.sources.folder import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Longest piece in use, and longest part of a word scored at once; longer words are
#: scored in parts. Both in bytes.
PIECE = 12
PART = 24
#: Labelled documents to learn from, for each language; whole texts, chosen by hash.
SAMPLE_DOCS = 400
ROUNDS = 4
UNKNOWN = "und"


def _substring_hashes(parts: np.ndarray):
    """For n = 1, 2, ...: the hash of the n bytes from each place of each row on."""
    h = np.zeros(parts.shape, np.uint64)
    for n in range(1, min(PIECE, parts.shape[1]) + 1):
        h = h[:, :parts.shape[1] - n + 1]
        h = h * np.uint64(0x9E3779B97F4A7C15) + parts[:, n - 1:] + np.uint64(1)
        yield n, mix(h)


def read_pieces(path: str) -> np.ndarray:
    """Sorted hashes of the vocabulary's pieces of up to ``PIECE`` bytes."""
    with open(path, "rb") as lines:
        pieces = [p for p in (base64.b64decode(line.split()[0]) for line in lines) if len(p) <= PIECE]
    hashes = []
    for size in range(1, PIECE + 1):
        same = np.array([list(p) for p in pieces if len(p) == size], np.uint64).reshape(-1, size)
        for n, h in _substring_hashes(same):
            if n == size:
                hashes.append(h[:, 0])
    return np.sort(np.concatenate(hashes))


@dataclass
class Lattice:
    """All pieces in a set of word parts: ``edges[n][:, i]`` is the number of the piece of
    ``n`` bytes at place ``i``, or the vocabulary's size where there is none."""

    sizes: np.ndarray
    edges: dict[int, np.ndarray]

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Summed probability of every prefix, by part, place and language."""
        width = self.edges[1].shape[1]
        total = np.zeros((width + 1, len(self.sizes), probability.shape[1]))
        total[0] = 1
        for end in range(1, width + 1):
            for n in range(1, min(PIECE, end) + 1):
                total[end] += total[end - n] * probability[self.edges[n][:, end - n]]
        return total

    def expected_counts(self, probability: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected uses of every piece by language, over parts that occur ``weights`` times."""
        before = self.forward(probability)
        rows = np.arange(len(self.sizes))
        width = self.edges[1].shape[1]
        after = np.zeros_like(before)
        after[self.sizes, rows] = weights / before[self.sizes, rows]
        counts = np.zeros_like(probability)
        for start in range(width - 1, -1, -1):
            for n in range(1, min(PIECE, width - start) + 1):
                piece = self.edges[n][:, start]
                flow = probability[piece] * after[start + n]
                after[start] += flow
                for language in range(counts.shape[1]):
                    counts[:, language] += np.bincount(piece, before[start][:, language] * flow[:, language], len(counts))
        return counts


def lattice(pieces: np.ndarray, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Lattice:
    """Look up all pieces of the parts ``letters[start:start + size]``, each after a space."""
    width = int(sizes.max())
    place = np.arange(width)
    parts = np.concatenate([np.full((len(starts), 1), 32, np.uint64), letters[
        np.minimum(starts[:, None] + place, len(letters) - 1)].astype(np.uint64)], axis=1)
    edges = {}
    for n, h in _substring_hashes(parts):
        inside = np.arange(h.shape[1]) + n <= sizes[:, None] + 1
        found = np.full(h.shape, len(pieces), np.int32)
        at = np.searchsorted(pieces, h[inside]).clip(max=len(pieces) - 1)
        found[inside] = np.where(pieces[at] == h[inside], at, len(pieces))
        edges[n] = found
    return Lattice(sizes + 1, edges)


@dataclass
class Model:
    languages: list[str]
    pieces: np.ndarray
    probability: np.ndarray  # by piece and language; a last row of zeros for "no piece"

    def word_scores(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of each word by language."""
        n_parts = -(-lengths // PART)
        word = np.repeat(np.arange(len(starts)), n_parts)
        skip = (np.arange(len(word)) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts)) * PART
        sizes = np.minimum(lengths[word] - skip, PART)
        scores = np.zeros((len(starts), len(self.languages)))
        order = np.argsort(sizes, kind="stable")  # parts of like size share a table
        for some in np.array_split(order, len(order) // 4096 + 1):
            table = lattice(self.pieces, letters, starts[word[some]] + skip[some], sizes[some])
            ends = table.forward(self.probability)[table.sizes, np.arange(len(some))]
            np.add.at(scores, word[some], np.log(ends))
        return scores


def _parts(word: Column) -> Column:
    """A word's bytes in parts of ``PART``, as they are scored. Languages written without
    spaces have hardly any shorter words."""
    starts = F.sequence(F.lit(1), F.octet_length(word), F.lit(PART))
    return F.transform(starts, lambda start: F.substring(word, start, F.lit(PART)))


def fit(labelled: DataFrame, vocabulary: str | None = None, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Learn from ``lang`` and ``text`` of up to ``sample_docs`` documents per language.

    Rows without a language or text teach nothing. The driver gets the sample's distinct
    words, long ones in parts, with their counts."""
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = (known.select("doc_id", "lang").withColumn("_n", F.row_number().over(by_hash))
              .where(F.col("_n") <= sample_docs).select("doc_id").distinct())
    words = (known.join(F.broadcast(chosen), "doc_id", "left_semi")
             .select("lang", F.explode(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                               r"[\x20\x09-\x0D]+")).alias("word"))
             .where("word != ''").select("lang", F.explode(_parts(F.col("word").cast("binary"))).alias("word"))
             .groupBy("lang", "word").count().toPandas())
    words["word"] = words["word"].map(bytes)
    languages = sorted(words["lang"].unique())
    shape = (len(pieces) + 1, len(languages))
    probability = np.full(shape, 1 / len(pieces))
    probability[-1] = 0
    if not len(words):
        return Model(languages, pieces, probability)
    table = words.pivot_table(index="word", columns="lang", values="count", fill_value=0)[languages]
    spelled = list(table.index)
    lengths = np.array([len(w) for w in spelled])
    letters, starts = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    tables = [(lattice(pieces, letters, starts[some], lengths[some]), table.to_numpy()[some])
              for some in np.array_split(order, len(order) // 4096 + 1)]
    for _ in range(ROUNDS):
        counts = sum(t.expected_counts(probability, weights) for t, weights in tables)[:-1] + 0.01
        probability[:-1] = counts / counts.sum(axis=0)
    return Model(languages, pieces, probability)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred and score, the language's share of the total probability.

    Null texts and texts without a letter, or a model without languages, give ``und``
    with score 0. Columns of those names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = set_apart(docs.select(columns))

    def score(batches):
        model = shared.value
        for batch in bounded(batches):
            words = hashed_words(batch.column("text"), lower=True)
            _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            readable = batch.column("_letters").to_numpy(zero_copy_only=False) & (np.diff(words.bounds) > 0)
            if readable.any() and model.languages:
                each = model.word_scores(words.letters, words.starts[first], words.lengths[first])
                total = np.array([each[which[a:b]].sum(axis=0) for a, b in zip(words.bounds[:-1], words.bounds[1:])])
                share = np.exp(total - total.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                names[readable] = np.array(model.languages, object)[share.argmax(axis=1)][readable]
                scores[readable] = share.max(axis=1)[readable]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)],
                [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return put_back(docs.withColumn("_letters", has_letter).mapInArrow(score, schema), columns, "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out(5, 0)))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
