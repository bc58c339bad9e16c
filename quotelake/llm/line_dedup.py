"""Removal of lines that many documents share, such as licence and navigation lines.

A first pass fills two Bloom filters over line hashes: once-seen and twice-seen. Only
lines whose hash is in the twice-seen filter can repeat, and only those are shuffled, as
16-byte digests, for the exact count and for choosing the document that keeps the line.
The filters have a fixed size. With more lines than they are made for, more lines are
suspected and shuffled, and the result stays the same.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import bounded, put_back, set_apart, stored
from quotelake.sources.folder import read_table

MIN_CHARS = 20
MIN_DOCS = 3
#: Bits of each filter, in segments that are merged by separate tasks.
FILTER_BITS = 1 << 26
SEGMENT_BITS = 1 << 22


def line_keys(text: bytes | None, min_chars: int) -> dict[bytes, list[int]]:
    """Digest of every distinct key in a text with the numbers of its lines. A key is the
    line without white space at its ends, A-Z in lower case; shorter keys don't count."""
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate((text or b"").lower().split(b"\n")):
        key = line.strip(b" \t\n\x0b\x0c\r")
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            found.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(number)
    return found


def _bits(digests: list[bytes]) -> np.ndarray:
    """The filter position of each digest."""
    return np.frombuffer(b"".join(digests), "<u8")[::2] % np.uint64(FILTER_BITS)


def merged_filters(batches):
    """The twice-seen bits of each segment. Rows (segment, once, twice) are taken one by one into
    two filters of fixed size, however many tasks sent them."""
    filters = {}
    for batch in batches:
        for segment, a, b in zip(batch.column("segment").to_pylist(), batch.column("once"), batch.column("twice")):
            if segment not in filters:
                filters[segment] = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
            once, twice = filters[segment]
            a, b = np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")
            twice[a[once[a]]] = True
            twice[b] = True
            once[a] = True
    for segment, (_, twice) in filters.items():
        yield pa.RecordBatch.from_pydict({"segment": [segment], "bits": [np.packbits(twice).tobytes()]})


def twice_seen(texts: DataFrame, min_chars: int) -> np.ndarray:
    """The twice-seen filter over the lines of all documents, packed to bytes. What comes
    to the driver has the fixed size of the filter."""

    def local_filters(batches):
        # A task sends the set bits of its own two filters, by segment.
        once = twice = np.zeros(0, np.uint64)
        for batch in bounded(batches):
            bits = [_bits(list(line_keys(t.as_py(), min_chars))) for t in batch.column("text")]
            seen, counts = np.unique(np.concatenate(bits), return_counts=True)
            again = np.concatenate([seen[counts > 1], np.intersect1d(once, seen, assume_unique=True)])
            once, twice = np.union1d(once, seen), np.union1d(twice, again)
        for segment in np.unique(once // SEGMENT_BITS):
            a, b = ((x[x // SEGMENT_BITS == segment] % SEGMENT_BITS).astype("<u4").tobytes() for x in (once, twice))
            yield pa.RecordBatch.from_pydict({"segment": [int(segment)], "once": [a], "twice": [b]})

    merged = (texts.mapInArrow(local_filters, "segment long, once binary, twice binary")
              .repartition(FILTER_BITS // SEGMENT_BITS, "segment").mapInArrow(merged_filters, "segment long, bits binary"))
    packed = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in merged.collect():
        start = row["segment"] * SEGMENT_BITS // 8
        packed[start:start + SEGMENT_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return packed


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, drop): the numbers of the lines that each document loses, where any."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    shared = docs.sparkSession.sparkContext.broadcast(twice_seen(texts, min_chars))

    def suspects(batches):
        packed = shared.value
        for batch in bounded(batches):
            rows = [(digest, doc_id, numbers)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for digest, numbers in line_keys(text.as_py(), min_chars).items()]
            if rows:
                digests, ids, lines = zip(*rows)
                bits = _bits(list(digests))
                hit = pa.array(packed[bits >> np.uint64(3)] >> (7 - (bits & np.uint64(7))).astype(np.uint8) & 1 > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(lines, pa.list_(pa.int32()))],
                    ["digest", "doc_id", "lines"]).filter(hit)

    suspected = stored(texts.mapInArrow(suspects, "digest binary, doc_id long, lines array<int>"), "suspected-lines")
    # Counted partially in every task, so a line of all documents is no burden to any.
    confirmed = stored(suspected.groupBy("digest").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
                       .where(F.col("docs") >= min_docs).drop("docs"), "repeated-lines")
    loses = F.coalesce(F.col("doc_id") < F.col("keeper"), F.col("keeper").isNotNull())
    return (suspected.join(confirmed, "digest").where(loses)
            .groupBy("doc_id").agg(F.flatten(F.collect_list("lines")).alias("drop")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with ``text`` rewritten, plus n_lines (before) and n_dropped.

    Lines whose key has at least ``min_chars`` characters and is found in at least
    ``min_docs`` documents stay only in the document with the largest doc_id. A document
    that loses all its lines stays as an empty text, and a null text stays null with one
    line. A row without a doc_id counts as the smallest one. Rows that share a doc_id
    should be copies: each loses the lines found for any of them."""
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    drops = repeated_lines(docs, min_chars, min_docs).withColumnRenamed("doc_id", "_id")
    joined = set_apart(docs.select(columns)).join(drops, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "drop")
    kept = F.array_join(F.transform(numbers, lambda i: F.get("_lines", i)), "\n")
    cleaned = (joined.withColumn("_lines", lines)
               .withColumn("n_lines", F.size("_lines").cast("long"))
               .withColumn("n_dropped", F.coalesce(F.size(F.array_distinct("drop")), F.lit(0)).cast("long"))
               .withColumn("text", F.when(F.col("drop").isNull(), F.col("text")).otherwise(kept)))
    return put_back(cleaned, columns, "n_lines", "n_dropped")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a checksum of the text that remains."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
