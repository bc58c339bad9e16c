"""Exact removal of long repeated passages, as a suffix array over all documents finds them.

Two suffixes that agree on ``LENGTH`` bytes lie next to each other in sorted order. Sorting
every suffix of a corpus is out of reach, so a difference cover comes first: the places
whose remainder by ``PERIOD`` is in ``COVER`` are a small sample of all places, and any two
suffixes have sampled places at the same distance from their starts. The sample is ranked
alone, by the bytes that a repeated passage must share there. Only suffixes close before a
sampled place with a repeated rank can be repeated at all. Those go into buckets, and each
bucket is sorted on its own, by a 64-bit hash in place of the suffix's first bytes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import bounded, stored
from quotelake.llm.words import mix, text_bytes
from quotelake.sources.folder import read_table

LENGTH = 400
#: A perfect difference cover: every remainder is the difference of two of its members.
PERIOD = 183
COVER = (0, 12, 19, 20, 22, 43, 60, 71, 76, 85, 89, 115, 121, 168)
#: Bytes that two equal passages share from a common sampled place on, wherever it falls.
SAMPLE_LENGTH = LENGTH - PERIOD + 1
#: Text for each bucket of the sort, which bounds what one task holds.
BUCKET_BYTES = 32 << 20
#: Text that is hashed at once. Many short texts share each step over an array.
BLOCK = 256 << 10
#: Bytes of a hash that are sent. The bucket's number stands for at least four more bits.
SENT = 7

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)


class PrefixHashes:
    """Hashes of all stretches of a text, from running sums of powers of a base."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        if len(text) >= len(self.up):
            steps = np.full(2 * len(text) + 1, _BASE, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            self.down = np.cumprod(steps, dtype=np.uint64)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[text] * self.up[:len(text)], out=sums[1:])
        return mix((sums[starts + length] - sums[starts]) * self.down[starts])


def _numbered(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on for each of ``counts`` in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def sampled_places(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the difference cover that can hold a repeated passage, and how many each text
    has. The texts lie one after another; text ``t`` goes from ``ends[t]`` to ``ends[t + 1]``."""
    sizes = np.diff(ends)
    cover = (np.arange(0, sizes.max(initial=0) + 1, PERIOD)[:, None] + np.array(COVER)).ravel()
    counts = np.where(sizes < LENGTH, 0, np.searchsorted(cover, sizes - SAMPLE_LENGTH, side="right"))
    return np.repeat(ends[:-1], counts) + cover[_numbered(counts)], counts


def suspected_starts(ends: np.ndarray, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of passages with one of the sampled ``places`` less than a period ahead, and how many
    each text has. ``counts`` says how many of the places are in each text."""
    first = np.maximum(places - PERIOD + 1, np.repeat(ends[:-1], counts))
    edges = np.bincount(first, minlength=ends[-1] + 1) - np.bincount(places + 1, minlength=ends[-1] + 1)
    starts = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    last = np.repeat(ends[1:] - LENGTH, np.diff(np.searchsorted(starts, ends)))
    starts = starts[starts <= last]  # a passage ends with its text
    return starts, np.diff(np.searchsorted(starts, ends))


def _buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, its first bits, in the smallest type: numpy sorts short integers
    in linear time."""
    return (hashes >> np.uint64(64 - (buckets - 1).bit_length())).astype(np.min_scalar_type(buckets - 1))


def _repeats(texts: DataFrame, hashes_of, buckets: int) -> DataFrame:
    """(row, found): which of the hashes that ``hashes_of(hasher, batch)`` gives for a text
    occur again anywhere, as a bit for each in order, by bucket.

    Hashes travel in bulk, a bucket's share of a whole batch in one row."""
    def deal(batches):
        hasher = PrefixHashes()
        for batch in bounded(batches):
            each = [hashes_of(hasher, block)[1:] for block in bounded([batch], limit=BLOCK)]
            hashes, counts = map(np.concatenate, zip(*each))
            doc = np.repeat(np.arange(len(counts)), counts)
            bucket = _buckets_of(hashes, buckets)
            order = np.argsort(bucket, kind="stable")
            ids = batch.column("row").to_numpy()
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(part):
                    counts = np.bincount(doc[part])
                    docs = np.flatnonzero(counts)
                    sent = hashes[part].view(np.uint8).reshape(-1, 8)[:, :SENT]
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array([int(bucket[part[0]])], pa.int64()), "rows": [ids[docs].tobytes()],
                        "counts": [counts[docs].astype("<u4").tobytes()], "hashes": [sent.tobytes()]})

    def sort_bucket(key, table):
        sent = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint8).reshape(-1, SENT)
        hashes = np.zeros((len(sent), 8), np.uint8)
        hashes[:, :SENT] = sent
        hashes = hashes.view("<u8").ravel()
        order = np.argsort(hashes)
        same = np.concatenate([[False], hashes[order][1:] == hashes[order][:-1], [False]])
        again = np.zeros(len(hashes), bool)
        again[order] = same[1:] | same[:-1]  # equal to a neighbour in sorted order
        rows = np.frombuffer(b"".join(table.column("rows").to_pylist()), np.int64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), "<u4").astype(np.int64)
        starts = np.cumsum(counts) - counts
        hit = np.flatnonzero(np.add.reduceat(again, starts, dtype=np.int64))
        bits = [np.packbits(again[s:s + n]).tobytes() for s, n in zip(starts[hit].tolist(), counts[hit].tolist())]
        return pa.table({"row": rows[hit], "bucket": pa.array([key[0].as_py()] * len(hit), pa.int64()),
                         "bits": pa.array(bits, pa.binary())})

    return (texts.mapInArrow(deal, "bucket long, rows binary, counts binary, hashes binary")
            .groupBy("bucket").applyInArrow(sort_bucket, "row long, bucket long, bits binary")
            .groupBy("row").agg(F.collect_list(F.struct("bucket", "bits")).alias("found")))


def _repeated(hashes: np.ndarray, counts: np.ndarray, found: pa.Array, buckets: int) -> np.ndarray:
    """Turn the bits that came back for each text into one flag for each of its hashes."""
    bucket = _buckets_of(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    # Hashes by bucket and text, as they were dealt out, and where those of each part are.
    key = bucket[order].astype(np.int64) * len(counts) + np.repeat(np.arange(len(counts)), counts)[order]
    parts = found.flatten()
    text = np.repeat(np.arange(len(found)), pa.compute.list_value_length(found).fill_null(0).to_numpy(zero_copy_only=False))
    wanted = parts.field("bucket").to_numpy(zero_copy_only=False) * len(counts) + text
    start, stop = (np.searchsorted(key, wanted, side) for side in ("left", "right"))
    bits, ends = text_bytes(parts.field("bits"))
    n, within = stop - start, _numbered(stop - start)
    again = np.zeros(len(hashes), bool)
    again[order[np.repeat(start, n) + within]] = np.unpackbits(bits)[np.repeat(8 * ends[:-1], n) + within]
    return again


def _sample_hashes(hasher: PrefixHashes, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, their hashes, and how many each text has."""
    data, ends = text_bytes(batch.column("text"))
    places, counts = sampled_places(ends)
    return places - np.repeat(ends[:-1], counts), hasher(data, places, SAMPLE_LENGTH), counts


def _suspect_hashes(hasher: PrefixHashes, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of suspected passages, their hashes, and how many each text has."""
    data, ends = text_bytes(batch.column("text"))
    places, place_ends = text_bytes(batch.column("places"))
    counts = np.diff(place_ends) // 4
    places = places.view("<u4") + np.repeat(ends[:-1], counts)
    starts, counts = suspected_starts(ends, places, counts)
    return starts, hasher(data, starts, LENGTH), counts


def cut_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``docs``.

    ``spans`` are the (start, end) runs of bytes, in UTF-8, that lie in a stretch of
    ``LENGTH`` bytes which also starts elsewhere, in this or another document; ``kept`` is
    what remains, as bytes, since a cut can fall inside a character. Null texts are empty.
    Every copy of a passage goes, none is kept. Rows are told apart by a hash of doc_id and
    text, so rows that repeat both count as separate documents with the same result."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 1 << max(4, (size // BUCKET_BYTES).bit_length())
    sample = _repeats(texts, _sample_hashes, buckets)

    def suspect(batches):
        hasher = PrefixHashes()
        for batch in bounded(batches, limit=BLOCK):
            hit = batch.filter(batch.column("found").is_valid())
            at, hashes, counts = _sample_hashes(hasher, hit)
            again = _repeated(hashes, counts, hit.column("found"), buckets)
            text = np.repeat(np.arange(len(counts)), counts)[again]
            parts = np.split(at[again].astype("<u4"), np.searchsorted(text, np.arange(1, len(counts))))
            each = iter(parts)
            places = [next(each).tobytes() if found else None for found in batch.column("found").is_valid().to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "text", "row")), pa.array(places, pa.binary())],
                ["doc_id", "text", "row", "places"])

    # Written once: texts without a suspected place are read back only for the result.
    seen = stored(texts.join(sample, "row", "left").select("doc_id", "text", "row", "found").mapInArrow(
        suspect, "doc_id long, text binary, row long, places binary"), "suspected-passages")
    suspects = seen.where(F.col("places").isNotNull())
    repeats = _repeats(suspects, _suspect_hashes, buckets)

    def cut(batches):
        hasher = PrefixHashes()
        for batch in bounded(batches, limit=BLOCK):
            data, ends = text_bytes(batch.column("text"))
            starts, hashes, counts = _suspect_hashes(hasher, batch)
            starts = starts[_repeated(hashes, counts, batch.column("found"), buckets)]
            edges = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + LENGTH, minlength=len(data) + 1)
            all_gone = np.cumsum(edges[:-1]) > 0
            spans, kept = [], []
            for a, b in zip(ends[:-1], ends[1:]):
                gone = all_gone[a:b]
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                spans.append([{"start": x, "end": y} for x, y in turns.tolist()])
                kept.append(data[a:b][~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends)),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    changed = suspects.join(repeats, "row", "left").select("doc_id", "text", "places", "found").mapInArrow(cut, schema)
    same = seen.where(F.col("places").isNull()).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"), F.col("text").alias("kept"))
    return changed.union(same)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document loses, and a checksum of what it keeps."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
