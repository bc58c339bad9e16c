"""Near-duplicate documents by Order MinHash, with candidates verified by alignment.

A text is a sequence of five-word shingles, each labelled with how often it has occurred
before. Every one of ``SKETCHES`` hash functions picks the ``PICKS`` smallest shingles and keeps
them in text order, so two texts share a sketch only if they agree on content and order.
Texts that share a sketch are aligned: runs of equal shingles near the diagonal are chained in
order, and the words between them compared in place. They are linked if the aligned words are
at least ``SIMILARITY`` of all words of both texts. Shingles run over both ends of a text, so
one rule fits texts of every length.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import bounded, stored
from quotelake.llm.words import hashed_words, mix, shingles
from quotelake.sources.folder import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: One changed word changes five shingles. Of texts with every tenth word changed half the
#: shingles agree, or 0.42 of both texts' together. They share one of 48 sketches with
#: probability 1 - (1 - 0.42 ** 3) ** 48 = 0.97; with every twentieth word changed it is above 0.9999.
SKETCHES = 48
PICKS = 3
#: Size of the filter that finds the texts of candidates.
FILTER_BITS = 1 << 26
#: Texts that a task holds to compare others with, and about how many pass by them.
BLOCK = 256
SLICE = 4096
_FACTORS = np.random.default_rng(48).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labelled(values: np.ndarray) -> np.ndarray:
    """Hashes of numbers in their order, each mixed with how often it has occurred before."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    earlier = np.arange(len(values)) - np.repeat(first, np.diff(first, append=len(values)))
    out = np.empty(len(values), np.uint64)
    out[order] = mix(ordered.astype(np.uint64) + (earlier.astype(np.uint64) << np.uint64(32)))
    return out


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Labelled hashes of a text's shingles. The first ends with the first word, and the last
    starts with the last word."""
    beyond = np.zeros(SHINGLE - 1 if len(words) else 0, np.uint64)
    return labelled(shingles(np.concatenate([beyond, words.astype(np.uint64), beyond]), SHINGLE))


def sketch(marks: np.ndarray) -> np.ndarray:
    """One value for each hash function, from the labelled shingles with its smallest numbers."""
    if not len(marks):
        return marks
    chosen = np.argpartition(marks * _FACTORS[:, None], PICKS - 1, axis=1)[:, :PICKS]
    chosen.sort(axis=1)  # text order
    out = np.arange(SKETCHES, dtype=np.uint64)
    for k in range(PICKS):
        out = mix(out + marks[chosen[:, k]])
    return out


def _chain(at: np.ndarray, to: np.ndarray) -> list[tuple[int, int, int]]:
    """(start in a, start in b, length) of runs of equal shingles that follow one another in
    both texts, with most shingles in all."""
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(to) != 1)) + 1
    starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(at)]])
    first, last, best, before = to[starts], to[ends - 1], ends - starts, np.full(len(starts), -1)
    for k in range(1, len(starts)):
        reached = np.where(last[:k] < first[k], best[:k], 0)
        if (top := int(reached.argmax())) >= 0 and reached[top]:
            best[k] += reached[top]
            before[k] = top
    runs, k = [], int(best.argmax())
    while k >= 0:
        runs.append((int(at[starts[k]]), int(to[starts[k]]), int(ends[k] - starts[k])))
        k = int(before[k])
    return runs[::-1]


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words of ``a`` and ``b`` aligned in order, as a share of all words of both. With at least
    ``least`` in common, texts can't be shifted by more than the band below."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    marks_a, marks_b = labelled_shingles(a), labelled_shingles(b)
    _, at, to = np.intersect1d(marks_a, marks_b, assume_unique=True, return_indices=True)
    near = np.abs(at - to) <= (1 - least) / least * max(len(a), len(b)) + 1
    if not near.any():
        return 0.0
    order = np.argsort(at[near])
    common, i, j = 0, 0, 0  # aligned words, and where each text is aligned up to
    for start, other, n in [*_chain(at[near][order], to[near][order]), (len(marks_a), len(marks_b), 0)]:
        # A run of shingles covers the words from its first shingle's first to its last one's last.
        x, y = min(max(start - SHINGLE + 1, 0), len(a)), min(max(other - SHINGLE + 1, 0), len(b))
        gap = min(x - i, y - j)
        if gap > 0:  # words between runs, compared from the left or from the right
            common += max(np.count_nonzero(a[i:i + gap] == b[j:j + gap]), np.count_nonzero(a[x - gap:x] == b[y - gap:y]))
        i, j, covered = min(start + n, len(a)), min(other + n, len(b)), min(gap, 0)
        common += max(min(i - x, j - y) + covered, 0) if n else 0
    return float(common / (len(a) + len(b) - common))


def _sketched(docs: DataFrame) -> DataFrame:
    """(doc_id, words, sketches): ``words`` is a digest that only texts of equal words share."""

    def describe(batches):
        for batch in bounded(batches):
            texts = list(hashed_words(batch.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([hashlib.blake2b(t.tobytes(), digest_size=16).digest() for t in texts]),
                 pa.array([sketch(labelled_shingles(t)).view(np.int64) for t in texts], pa.list_(pa.int64()))],
                ["doc_id", "words", "sketches"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, words binary, sketches array<long>")


def _filter_bit(doc_id) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, words): the texts to compare, as 32-bit numbers of their words.

    A bit filter of fixed size over the wanted ids picks documents where they are read, so
    no text is shuffled. It lets a few others through, which find no partner later."""
    bit = _filter_bit("doc_id") + 1
    parts = wanted.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in parts:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def cut(batches):
        for batch in bounded(batches):
            bit = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array(shared.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([(t >> np.uint64(32)).astype("<u4").tobytes()
                                                   for t in hashed_words(batch.column("text"), lower=True)], pa.binary())],
                ["doc_id", "words"])

    return docs.select(F.col("doc_id").cast("long"), "text").withColumn("bit", _filter_bit("doc_id")).mapInArrow(
        cut, "doc_id long, words binary")


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) that are similar enough. The side with many partners comes last,
    so its text is copied inside the join and never shuffled more than once."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("words").alias(f"text_{name}"))

    def compare(batches):
        for batch in batches:
            similar = [aligned_similarity(*(np.frombuffer(t.as_buffer(), "<u4") for t in pair), least) >= least
                       for pair in zip(batch.column("text_a"), batch.column("text_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, group_id) of linked documents: the smallest doc_id that links lead to.

    Every round takes the smallest label among neighbours and then that label's own label,
    so long chains shrink quickly. Changes are counted while a round's labels are written."""
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = edges.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("group_id"))
    labels, changed = stored(labels, "labels"), 1
    while changed:
        near = edges.join(labels, edges["b"] == labels["doc_id"]).groupBy("a").agg(F.min("group_id").alias("_near"))
        step = labels.join(near, labels["doc_id"] == near["a"]).select(
            "doc_id", F.col("group_id").alias("_old"), F.least("group_id", "_near").alias("_new"))
        jump = labels.select(F.col("doc_id").alias("_new"), F.col("group_id").alias("_next"))
        step = step.join(jump, "_new").select("doc_id", "_old", F.least("_new", "_next").alias("group_id"))
        round_ = Observation()
        labels = stored(step.observe(round_, F.count_if(F.col("_old") != F.col("group_id")).alias("changed"))
                        .select("doc_id", "group_id"), "labels")
        changed = round_.get.get("changed", 0)
    return labels


def _with_centres(members: DataFrame) -> DataFrame:
    """(doc_id, sketch, centre) of every sketch that several texts share. Its centre is the text
    that meets most others over all its sketches, such as the original of edited copies."""
    sizes = members.groupBy("sketch").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "sketch"), "shared-sketches")
    met = shared.groupBy("doc_id").agg(F.sum("size").alias("met"))
    centres = shared.join(met, "doc_id").groupBy("sketch").agg(
        F.max_by("doc_id", F.struct("met", "doc_id")).alias("centre"))
    return stored(shared.join(centres, "sketch").select("doc_id", "sketch", "centre"), "centred-sketches")


def _grouped(rows: DataFrame, groups: DataFrame, doc: str, name: str) -> DataFrame:
    """``rows`` with the group of the text in column ``doc``; a text without links is its own."""
    known = groups.select(F.col("doc_id").alias("_doc"), F.col("group_id").alias("_group"))
    return (rows.join(known, F.col(doc) == F.col("_doc"), "left")
            .withColumn(name, F.coalesce("_group", doc)).drop("_doc", "_group"))


def _cells(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(sketch, block, slice, held, doc_id, group_id): every two texts that share a sketch but
    no group meet in one cell of that sketch, where at least one of them is held.

    Texts outside a sketch's largest group are held, in blocks. All others of the sketch pass
    by each block, in slices, so a cell has a bounded size however many texts share a sketch."""
    grouped = stored(_grouped(shared.select("doc_id", "sketch"), groups, "doc_id", "group_id"), "grouped-sketches")
    sizes = grouped.groupBy("sketch", "group_id").agg(F.count(F.lit(1)).alias("n"))
    still_open = (sizes.groupBy("sketch").agg(
        F.max_by("group_id", F.struct("n", "group_id")).alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most"))
        .where("all > most")
        .select("sketch", "largest", F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("blocks"),
                F.ceil(F.col("all") / SLICE).alias("slices")))
    place = F.xxhash64("doc_id")
    rows = (grouped.join(still_open, "sketch").withColumn("apart", F.col("group_id") != F.col("largest"))
            .withColumn("own", F.when(F.col("apart"), F.pmod(place, "blocks")).otherwise(F.col("blocks"))))
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    cell = lambda block, part, held: ["sketch", block.alias("block"), part.alias("slice"), F.lit(held).alias("held"), "doc_id", "group_id"]
    held = rows.where("apart").select(*cell(F.col("own"), upto(F.col("slices")), True))
    passing = rows.where("own > 0").select(*cell(upto(F.col("own")), F.pmod(F.shiftright(place, 20), "slices"), False))
    return held.union(passing)


class Held:
    """Texts of one cell that others are compared with, and an index of all their words."""

    def __init__(self, least: float):
        self.share, self.rows, self.index = least / (1 + least), [], None

    def possible(self, words: np.ndarray, marks: np.ndarray) -> list[int]:
        """The numbers of the texts held that have enough words in common with a text, in any
        order, to be similar. ``marks`` are the text's labelled words."""
        if self.index is None:
            sizes = np.array([len(words) for _, words, _ in self.rows], np.int64)
            values = np.concatenate([np.zeros(0, np.uint64), *(marks for _, _, marks in self.rows)])
            order = np.argsort(values)
            self.index = values[order], np.repeat(np.arange(len(sizes)), sizes)[order], sizes
        values, owners, sizes = self.index
        low, high = np.searchsorted(values, marks, "left"), np.searchsorted(values, marks, "right")
        n = high - low
        hits = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        common = np.bincount(owners[hits], minlength=len(sizes))
        return np.flatnonzero(common >= self.share * (sizes + len(words))).tolist()


def _links_across_groups(shared: DataFrame, groups: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between groups with similar texts in a common sketch. Two groups that a
    link has joined aren't compared again by the same task."""

    def compare(batches):
        joined, cell, held, complete = {}, (None, None, None), Held(least), True

        def top(group):
            while (above := joined.get(group, group)) != group:
                joined[group] = group = joined.get(above, above)
            return group

        def compared(row, most):
            """Links of a text with the first ``most`` texts held."""
            group, words, marks = row
            for k in held.possible(words, marks):
                other, its_words, _ = held.rows[k]
                if k < most and top(group) != top(other) and aligned_similarity(words, its_words, least) >= least:
                    joined[top(group)] = top(other)
                    yield group, other

        def among_held():
            # Texts held meet one another in the cell's first slice only.
            return [link for k, row in enumerate(held.rows) for link in compared(row, k)] if cell[2] == 0 else []

        def in_batch(links):
            return pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in bounded(batches, "words"):
            links = []
            for *key, holds, group, words in zip(*(batch.column(c).to_pylist() for c in (
                    "sketch", "block", "slice", "held", "group_id", "words"))):
                if not complete and (key != cell or not holds):
                    links += among_held()
                    complete = True
                if key != cell:
                    cell, held = key, Held(least)
                words = np.frombuffer(words, "<u4")
                row = group, words, labelled(words)
                if holds:
                    held.rows.append(row)
                    complete = False
                else:
                    links += compared(row, len(held.rows))
            yield in_batch(links)
        if not complete:
            yield in_batch(among_held())

    cell = ["sketch", "block", "slice"]
    return (_cells(shared, groups).join(texts, "doc_id").repartition(*cell).sortWithinPartitions(*cell, F.desc("held"))
            .select(*cell, "held", "group_id", "words").mapInArrow(compare, "a long, b long"))


def _linked_groups(members: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """(doc_id, group_id) of linked texts.

    The texts of a sketch are compared with its centre. That joins most of a large family at a
    cost that grows with its size only. What still shares a sketch but no group is then
    compared text by text, which gives links between groups."""
    shared = _with_centres(members)
    texts = stored(_texts(docs, shared.select("doc_id").distinct()), "candidate-texts")
    pairs = shared.where("doc_id != centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    groups = components(_verified(pairs, texts, least))
    links = stored(_links_across_groups(shared, groups, texts, least), "links-across-groups")
    if links.isEmpty():
        return groups
    apart = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    both = groups.union(apart.join(groups, "doc_id", "left_anti").select("doc_id", F.col("doc_id").alias("group_id")))
    return _grouped(both.withColumnRenamed("group_id", "_mine"), components(links), "_mine", "group_id").drop("_mine")


def near_duplicate_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id) for every row: documents linked directly or through others share
    a group, named by its smallest doc_id.

    Texts with equal words (ignoring A-Z case and white space) are one text from the start,
    so copies are never compared; null and empty texts are copies of each other. Texts that
    share a sketch are compared until they are in one group or all differ. Rows that share a
    doc_id are one document; a null doc_id only has the group of equal texts."""
    described = stored(_sketched(docs), "sketches")
    originals = stored(described.groupBy("words").agg(
        F.min("doc_id").alias("original"), F.first("sketches").alias("sketches")), "originals")
    members = originals.where("original IS NOT NULL").select(F.col("original").alias("doc_id"), F.explode("sketches").alias("sketch"))
    groups = _linked_groups(members, docs, least).withColumnRenamed("doc_id", "original")
    return (described.select("doc_id", "words").join(originals.select("words", "original"), "words")
            .join(groups, "original", "left")
            .select("doc_id", F.coalesce("group_id", "original").alias("group_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_groups(read_table(spark, folder, "documents"))
