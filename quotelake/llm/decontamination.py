"""Finding benchmark passages in training documents with a positional inverted index.

The index stores, for each term and document, the positions at which the term occurs. A
phrase is looked up from its two rarest terms: their position lists, each shifted by the
term's place in the phrase, are intersected, and what is left is compared word by word.
Words are runs of digits, letters a-z (A-Z count as lower case) and characters outside
ASCII. Only terms that a lookup starts from are indexed.

Reworded copies are found by proximity: of the passage around an item's rarest term, the
rarest terms must stand close together in a document, in any order.
"""


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import bounded, put_back, set_apart, stored
from quotelake.llm.words import ALPHANUMERIC, hashed_words
from quotelake.sources.folder import read_table

WINDOW = 10
#: A proximity match has so many different terms of a passage within so many words.
NEAR_TERMS = 5
NEAR_SPAN = 20
#: Benchmark items are looked up in blocks of about so many bytes, which bounds what every
#: task has to hold.
BLOCK_BYTES = 16 << 20


def terms_of(column: pa.Array):
    return hashed_words(column, ALPHANUMERIC, lower=True)


def term_counts(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``terms`` occurs in all documents."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        total = np.zeros(len(wanted.value), np.int64)
        for batch in bounded(batches):
            found = terms_of(batch.column("text")).hashes
            at = np.searchsorted(wanted.value, found).clip(max=len(total) - 1)
            total += np.bincount(at[wanted.value[at] == found], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    counts = np.zeros(len(terms), np.int64)
    if len(terms):
        for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").sum("n").collect():
            counts[row[0]] = row[1]
    return counts


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Postings (term, doc_id, positions) of the given sorted term hashes."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def postings(batches):
        for batch in bounded(batches):
            words = terms_of(batch.column("text"))
            at = np.searchsorted(wanted.value, words.hashes).clip(max=len(wanted.value) - 1)
            hits = np.flatnonzero(wanted.value[at] == words.hashes)
            doc = np.searchsorted(words.bounds, hits, side="right") - 1
            order = np.lexsort((hits, at[hits], doc))
            hits, doc = hits[order], doc[order]
            new = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(at[hits], prepend=-1))
            positions = pa.ListArray.from_arrays(
                pa.array(np.append(new, len(hits)), pa.int32()), pa.array(hits - words.bounds[doc], pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(wanted.value[at[hits[new]]].view(np.int64)), batch.column("doc_id").take(pa.array(doc[new])),
                 positions], ["term", "doc_id", "positions"])

    schema = "term long, doc_id long, positions array<int>"
    if not len(terms):
        return docs.sparkSession.createDataFrame([], schema)
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(postings, schema), "postings")


def _shifted(places: str, by: str) -> Column:
    return F.transform(places, lambda p: p - F.col(by))


def _with_both_terms(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Documents that have both lookup terms of a phrase, with the ``starts`` that the first
    one allows and the positions of the second in ``_at``.

    ``phrases`` has phrase, term_1, place_1, term_2 and place_2, and comes in blocks of
    bounded size, so it is sent to every task."""
    first = index.join(F.broadcast(phrases), F.col("term") == F.col("term_1")).select(
        "doc_id", "phrase", "place_1", "term_2", "place_2", _shifted("positions", "place_1").alias("starts"))
    other = index.select(F.col("doc_id").alias("_id"), F.col("term").alias("_term"), F.col("positions").alias("_at"))
    return first.join(other, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("term_2") == F.col("_term")))


def phrase_starts(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(doc_id, phrase, start) where both lookup terms of a phrase stand at their places."""
    return _with_both_terms(index, phrases).select("doc_id", "phrase", F.explode(F.array_intersect(
        "starts", _shifted("_at", "place_2"))).alias("start")).where("start >= 0")


def phrases_nearby(index: DataFrame, phrases: DataFrame, span: int) -> DataFrame:
    """(doc_id, phrase) where both lookup terms of a phrase may stand within ``span`` words.

    Positions are compared by the stretch of 2 * ``span`` words that they fall in or next to,
    which takes time in proportion to the lists and misses none."""
    stretch = lambda p: F.floor(p / (2 * span))
    first = F.transform("starts", lambda p: stretch(p + F.col("place_1")))
    other = F.flatten(F.transform("_at", lambda p: F.array(stretch(p - span), stretch(p + span))))
    return _with_both_terms(index, phrases).where(F.arrays_overlap(first, other)).select("doc_id", "phrase")


def near_each_other(index: DataFrame, terms: list[int], span: int) -> DataFrame:
    """Proximity search: (doc_id, start) of the first place in every document where all
    the (few, different) terms occur within ``span`` words, in any order."""
    found = index.where(F.col("term").isin(terms)).groupBy("doc_id").agg(
        F.count_distinct("term").alias("n"), F.collect_list("positions").alias("lists")).where(F.col("n") == len(set(terms)))
    # A smallest window starts at an occurrence: keep starts that reach every list in time.
    reach = lambda start: F.forall("lists", lambda at: F.exists(at, lambda p: (p >= start) & (p < start + span)))
    return found.select("doc_id", F.array_min(F.filter(F.flatten("lists"), reach)).alias("start")).where("start >= 0")


def _windows(items: list[tuple], width: int) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """The items' words, and (item, start) of every window; a short item is one window."""
    words = list(terms_of(pa.array([text for _, text in items], pa.string())))
    return words, [(i, s) for i, w in enumerate(words) if len(w) for s in range(max(1, len(w) - width + 1))]


def rare_passage(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[int, np.ndarray] | None:
    """Where the ``width`` words around an item's rarest one start, and the rarest different
    terms among them; None if there are too few. ``counts`` says how often each word occurs."""
    if not len(words):
        return None
    start = max(0, min(int(np.argmin(counts)) - width // 2, len(words) - width))
    terms, first = np.unique(words[start:start + width], return_index=True)
    rarest = np.argsort(counts[start + first], kind="stable")[:NEAR_TERMS]
    return (start, np.sort(terms[rarest])) if len(rarest) == NEAR_TERMS else None


def all_within(words: np.ndarray, terms: np.ndarray, span: int) -> bool:
    """Whether all the sorted ``terms`` occur within ``span`` consecutive words somewhere."""
    which = np.searchsorted(terms, words).clip(max=len(terms) - 1)
    at = np.flatnonzero(terms[which] == words)
    oldest = at
    for k in range(len(terms)):  # the last place of each term, up to every place
        oldest = np.minimum(oldest, np.maximum.accumulate(np.where(which[at] == k, at, -span - 1)))
    return bool((at - oldest < span).any())


def _block_hits(docs: DataFrame, items: list[tuple], width: int) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """(doc_id, item, start, place) of candidate windows of one block of items, and the terms
    of each item's rare passage. Candidates for a proximity match have a null start."""
    spark = docs.sparkSession
    words, windows = _windows(items, width)
    terms = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
    counts = term_counts(docs, terms)
    rows = []
    for n, (i, s) in enumerate(windows):
        window = words[i][s:s + width]
        rarity = np.argsort(counts[np.searchsorted(terms, window)], kind="stable")
        a, b = int(rarity[0]), int(rarity[min(1, len(rarity) - 1)])
        if counts[np.searchsorted(terms, window[a])]:  # else the phrase is nowhere
            rows.append((n, int(window[a].view(np.int64)), a, int(window[b].view(np.int64)), b))
    index = build_index(docs, np.unique(np.array([t for r in rows for t in (r[1], r[3])], np.int64).view(np.uint64)))
    phrases = spark.createDataFrame(rows, "phrase long, term_1 long, place_1 int, term_2 long, place_2 int")
    places = spark.createDataFrame([(n, i, s) for n, (i, s) in enumerate(windows)], "phrase long, item int, place int")
    passages = {i: rare_passage(w, counts[np.searchsorted(terms, w)], width) for i, w in enumerate(words)}
    passages = {i: p for i, p in passages.items() if p}
    chosen = {(i, start) for i, (start, _) in passages.items()}
    rare = [row for row in rows if windows[row[0]] in chosen]
    near = phrases_nearby(index, spark.createDataFrame(rare, phrases.schema), NEAR_SPAN)
    found = phrase_starts(index, phrases).unionByName(near.withColumn("start", F.lit(None).cast("int")))
    return (found.join(F.broadcast(places), "phrase").select("doc_id", "item", "start", "place"),
            {i: rarest for i, (_, rarest) in passages.items()})


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, ``hits`` (runs of words found in benchmark items, as
    (start, end) pairs), ``items`` (item_ids found, as sorted strings) and ``near_items``
    (likewise, of items whose rare passage has a proximity match, exact copies included).

    A document word is hit if it lies in any occurrence of ``width`` consecutive words of
    an item, or of a whole shorter item. Null and empty texts have no words. Rows of
    ``docs`` that share a doc_id are compared each with its own text, and items without
    an item_id count as hits but aren't listed."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    columns = [c for c in docs.columns if c not in ("n_words", "hits", "items", "near_items")]
    out = set_apart(docs.select(columns)).withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<struct<start:int,end:int>>"),
         "items": F.array().cast("array<string>"), "near_items": F.array().cast("array<string>")})
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        items = [tuple(r) for r in part.select("item_id", "text").distinct().collect()]
        out = _compare(out, *_block_hits(docs, items, width), items, width)
    return put_back(out, columns, "n_words", "hits", "items", "near_items")


def _compare(docs: DataFrame, candidates: DataFrame, passages: dict[int, np.ndarray], items: list[tuple],
             width: int) -> DataFrame:
    """Check candidates word by word, and add what holds to each document's findings."""
    words, _ = _windows(items, width)
    known = docs.sparkSession.sparkContext.broadcast((words, [None if i is None else str(i) for i, _ in items], passages))
    found = candidates.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set(F.struct("start", "item", "place")).alias("_found"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")

    def check(batches):
        items_words, names, rarest = known.value
        for batch in bounded(batches):
            doc_words = terms_of(batch.column("text"))
            hits, listed, near = [], [], []
            earlier = (batch.column(c) for c in ("_found", "hits", "items", "near_items"))
            for own, found, had, had_items, had_near in zip(doc_words, *earlier):
                runs, ids = [(h["start"], h["end"]) for h in had.as_py()], set(had_items.as_py())
                near_ids = set(had_near.as_py())
                for f in found.as_py() or ():
                    if f["start"] is None:
                        if names[f["item"]] not in near_ids and all_within(own, rarest[f["item"]], NEAR_SPAN):
                            near_ids |= {names[f["item"]]} - {None}
                        continue
                    phrase = items_words[f["item"]][f["place"]:f["place"] + width]
                    if np.array_equal(own[f["start"]:f["start"] + len(phrase)], phrase):
                        runs.append((f["start"], f["start"] + len(phrase)))
                        ids |= {names[f["item"]]} - {None}
                merged = []
                for start, end in sorted(runs):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                hits.append(merged)
                listed.append(sorted(ids))
                near.append(sorted(near_ids))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "_found"}
            columns["n_words"] = pa.array(np.diff(doc_words.bounds), pa.int64())
            columns["hits"] = pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            columns["items"] = pa.array(listed, pa.list_(pa.string()))
            columns["near_items"] = pa.array(near, pa.list_(pa.string()))
            yield pa.RecordBatch.from_pydict(columns)

    return joined.mapInArrow(check, docs.schema)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that benchmark items contain, and a checksum of the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        "near_items")
