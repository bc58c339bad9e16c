"""Best-fit packing of documents into fixed-length token sequences.

The plan is made over a histogram of piece lengths, at most ``capacity`` numbers however
large the corpus is. Best fit (longest pieces first, each into the fullest sequence that
still has room) then works on counts of equal sequences instead of single documents.
Every piece finds its planned slot by its rank among pieces of the same length.
"""

import base64
import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import bounded, stored
from quotelake.sources.folder import read_table

CAPACITY = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = "<|endoftext|>"
#: How the vocabulary's tokenizer splits text before it merges bytes (published with it).
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64())])


def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file. Its one special token, whose id follows the ranks, is also
    recognised where a text spells it out, as the published tokenizer does."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens; only the first may be short."""
    first = (n - 1) % capacity + 1
    return [(0, first)] + [(s, capacity) for s in range(first, n, capacity)]


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Tokenize whole texts (null counts as empty), end each with ``END_ID``, and cut
    those longer than ``capacity``. One row per piece with a checksum of its ids."""

    def pieces(batches):
        # Executors resolve the default themselves: each machine has its own folder.
        encode = encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).encode_to_numpy
        for batch in bounded(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                rows += [(doc_id, k, start, length, zlib.crc32(ids[start:start + length]))
                         for k, (start, length) in enumerate(cut(len(ids), capacity))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


@dataclass(frozen=True)
class Slots:
    """Pieces of one length with ranks from ``first_rank`` on fill ``n`` places, ``per``
    next to each other in every sequence from ``first_sequence`` on, from ``offset`` on."""

    length: int
    first_rank: int
    n: int
    per: int
    first_sequence: int
    offset: int


def best_fit_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Slots]:
    """Best-fit decreasing over counts. Equal sequences stay together as runs of sequence
    numbers, so the work and the plan depend on ``capacity``, not on the corpus."""
    plan: list[Slots] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, how many)
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = next((r for r in range(length, capacity) if room.get(r)), None)
            if free is None:
                free, first = capacity, opened
                there = -(-left // (capacity // length))
                opened += there
            else:
                first, there = room[free].pop()
            per = free // length
            full = min(there, left // per)
            if full:
                plan.append(Slots(length, rank, full * per, per, first, capacity - free))
                room.setdefault(free - per * length, []).append((first, full))
                rank, left = rank + full * per, left - full * per
            if full < there and left:  # the last few share one more sequence
                plan.append(Slots(length, rank, left, left, first + full, capacity - free))
                room.setdefault(free - left * length, []).append((first + full, 1))
                left, full = 0, full + 1
            if full < there:
                room.setdefault(free, []).append((first + full, there - full))
    return plan


def rank_within_length(pieces: DataFrame, rows_per_group: int = 4096) -> DataFrame:
    """Add ``rank``, a gapless number from 0 among pieces of one length. Ranks are counted
    in groups of about ``rows_per_group`` rows and shifted by the sizes of earlier groups,
    so a length that most pieces share is still numbered by many tasks."""
    groups = max(64, pieces.count() // rows_per_group)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n")).select(
        "length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    return (grouped.withColumn("rank", F.row_number().over(inside) - 1)
            .join(shifts, ["length", "_group"])
            .withColumn("rank", F.col("rank") + F.col("_shift")).drop("_group", "_shift"))


def pack(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Each row of ``docs`` is a document of its own, also when a doc_id is null or repeated.
    An empty table gives no rows."""
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, capacity, vocabulary), "token-pieces")
    # At most ``capacity`` rows reach the driver, and the plan is a few per length.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        [(s.length, s.first_rank, s.n, s.per, s.first_sequence, s.offset) for s in best_fit_plan(histogram, capacity)],
        "length long, first_rank long, n long, per long, first_sequence long, first_offset long")
    place = F.col("rank") - F.col("first_rank")
    return (rank_within_length(pieces)
            .join(F.broadcast(plan), "length").where((place >= 0) & (place < F.col("n")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(place / F.col("per"))).alias("sequence_id"),
                    (F.col("first_offset") + place % F.col("per") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack(read_table(spark, folder, "documents"))
