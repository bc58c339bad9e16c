"""Stretches of text that repeat themselves back to back, such as a sentence written ten
times in a row, found on an enhanced suffix array of each text's words.

A run is a stretch of words with a smallest period ``q``, at least ``2 * q`` words long, that
no neighbouring word extends. Its last two periods are a square: suffixes ``i`` and ``i + q``
that share exactly ``q`` words. Those two lie in one LCP interval of that depth, under different
children. So every suffix outside an interval's largest child looks up, in the inverse suffix
array, whether the suffix one depth ahead or behind lies in the interval too. Squares are
then rotated to the left as far as their words allow, and merged into runs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import bounded

#: Shorter runs, such as a word written twice, are ordinary language.
MIN_WORDS = 12

RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_array(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, rank, shared) of all suffixes of several texts in a row.

    ``ends`` says for each word where its text ends. Suffixes are sorted text by text, and
    ``shared`` is the number of words that each has in common with the one before it. Ranks by
    the first 1, 2, 4, ... words give the order, and read backwards the common words."""
    n, place = len(codes), np.arange(len(codes))
    _, rank = np.unique(ends * (codes.max() + 1) + codes, return_inverse=True)
    levels = [rank + 1]
    while levels[-1].max() < n:
        ahead = np.zeros(n, np.int64)  # 0: the text ends there
        width = 1 << len(levels) - 1
        inside = np.flatnonzero(place + width < ends)
        ahead[inside] = levels[-1][inside + width]
        _, rank = np.unique(levels[-1] * (n + 1) + ahead, return_inverse=True)
        levels.append(rank + 1)
    rank = levels.pop() - 1
    order = np.empty(n, np.int64)
    order[rank] = place
    one, other, shared = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for k in reversed(range(len(levels))):
        a, b = one + shared, other + shared
        inside = np.flatnonzero((a < ends[one]) & (b < ends[other]))
        same = levels[k][a[inside]] == levels[k][b[inside]]
        shared[inside[same]] += 1 << k
    return order, rank, np.concatenate([[0], shared])


def next_smaller(values: np.ndarray) -> np.ndarray:
    """The place of the next smaller value after each; the number of values if there is none.
    Minima of blocks of 1, 2, 4, ... values are climbed up to a smaller one, then down."""
    n = len(values)
    tree = [np.full(1 << n.bit_length(), -1, np.int64)]
    tree[0][:n] = values
    while len(tree[-1]) > 1:
        tree.append(np.minimum(tree[-1][::2], tree[-1][1::2]))
    top, at = np.zeros(n, np.int64), np.zeros(n, np.int64)
    waiting = block = np.arange(n)
    for level, minima in enumerate(tree[:-1]):
        hit = (block & 1 == 0) & (minima[block | 1] < values[waiting])
        top[waiting[hit]], at[waiting[hit]] = level, block[hit] + 1
        waiting, block = waiting[~hit], block[~hit] >> 1
    for level in range(int(top.max(initial=0)), 0, -1):
        down = np.flatnonzero(top >= level)
        left = 2 * at[down]
        at[down] = left + (tree[level - 1][left] >= values[down])
    return at


def squares(order: np.ndarray, rank: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square whose next word breaks the period."""
    n = len(order)
    inner = np.flatnonzero(shared)
    low = (n - 1 - next_smaller(shared[::-1])[::-1])[inner]
    high = next_smaller(shared)[inner]
    # Borders between children, interval by interval; each interval's first child starts at ``low``.
    inner, low, high = (x[np.argsort(low * (n + 1) + high, kind="stable")] for x in (inner, low, high))
    first = np.flatnonzero((np.diff(low, prepend=-1) != 0) | (np.diff(high, prepend=-1) != 0))
    interval = np.repeat(np.arange(len(first)), np.diff(first, append=len(inner)) + 1)
    starts = np.insert(inner, first, low[first])
    stops = np.append(starts[1:], 0)
    stops[np.flatnonzero(np.diff(interval, append=-1))] = high[first]
    sizes = stops - starts
    largest = np.flatnonzero(sizes == np.maximum.reduceat(sizes, first + np.arange(len(first)))[interval]) if len(first) else first
    largest = largest[np.unique(interval[largest], return_index=True)[1]]
    small = np.delete(np.arange(len(sizes)), largest)

    sizes = sizes[small]
    child = np.repeat(small, sizes)
    suffix = order[np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes - starts[small], sizes)]
    border = first[interval[child]]
    depth, low, high = shared[inner[border]], low[border], high[border]
    found = []
    for start, other in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        inside = (other >= 0) & (other < n)
        at = rank[np.where(inside, other, 0)]
        inside &= (at >= low) & (at < high) & ((at < starts[child]) | (at >= stops[child]))
        found.append(start[inside] * (n + 1) + depth[inside])
    found = np.unique(np.concatenate(found))
    return found // (n + 1), found % (n + 1)


def _rotated(codes: np.ndarray, start: int, period: int, first: int) -> int:
    """How far to the left of ``start`` the period goes on, not beyond ``first``."""
    step = 64
    while start > first:
        low = max(first, start - step)
        broken = np.flatnonzero(codes[low:start] != codes[low + period:start + period])
        if len(broken):
            return low + int(broken[-1]) + 1
        start, step = low, 2 * step
    return first


def find_runs(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least ``least`` words in texts in a row."""
    start, period = squares(*suffix_array(codes, ends))
    for k in range(1, least - 1):  # squares too short by themselves need k words more
        before = np.maximum(start - k, 0)
        long = (least - 2 * period < k) | ((start - k >= begins[start]) & (codes[before] == codes[before + period]))
        start, period = start[long], period[long]
    stop = start + 2 * period
    runs, last, here = [], -1, []
    by_stop = np.lexsort((period, stop))
    for i, q, end in zip(start[by_stop].tolist(), period[by_stop].tolist(), stop[by_stop].tolist()):
        if end != last:
            last, here = end, []
        if not any(q % smaller == 0 and i >= low for low, smaller in here):  # else two or more periods of a run
            low = _rotated(codes, i, q, int(begins[i]))
            here.append((low, q))
            runs.append((low, end - low, q))
    return runs


def _with_repeats(codes: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """The texts in which some ``width`` words in a row occur twice; a few others may pass."""
    n = len(codes) - width + 1
    if n < 2:
        return np.zeros(0, np.int64)
    hashes = text[:n].astype(np.uint64)
    for k in range(width):
        hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + codes[k:n + k].astype(np.uint64)
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(text[:n][np.isin(hashes, again)]) if len(again) else np.zeros(0, np.int64)


def text_runs(texts: list[list[bytes]], least: int = MIN_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as its words, by start and period."""
    found = [[] for _ in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices
    codes, text = words.to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), sizes)
    # A run's start and the word one period later share at least half of the run.
    chosen = _with_repeats(codes, text, (least + 1) // 2)
    if len(chosen):
        codes = codes[np.isin(text, chosen)]
        ends = np.cumsum(sizes[chosen])
        begins = ends - sizes[chosen]
        runs = find_runs(codes, np.repeat(begins, sizes[chosen]), np.repeat(ends, sizes[chosen]), least)
        for low, length, period in runs:
            k = int(np.searchsorted(ends, low, side="right"))
            found[chosen[k]].append((low - int(begins[k]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        gone = np.zeros(len(words), bool)
        for start, length, period in runs:
            gone[start + period:start + length] = True
        words = [w for w, drop in zip(words, gone.tolist()) if not drop]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``, whatever other columns it has.

    ``runs`` has (start, length, period), counted in words from 0, of all runs of at least
    ``least`` words, by start and period. ``collapsed`` is the text with one period left of every
    run, its words joined by one space. Words are separated by ASCII white space. Null, empty
    and blank texts have no runs and collapse to an empty text; a null doc_id stays null, and
    repeated rows each have their result. A task holds about 4 MB of text at a time, or one
    longer text, which takes some 200 bytes of memory a word if it repeats itself."""

    def find(batches):
        for batch in bounded(batches):
            texts = [(t or b"").split() for t in batch.column("text").to_pylist()]
            runs = text_runs(texts, least)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
                         pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                pa.array([_collapsed(*pair) for pair in zip(texts, runs)], pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        find, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one (of several the first, then the one
    with the smallest period; null without runs) with its exponent in thousandths, and
    checksums of the list of runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    period = -F.col("longest.period")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), period.alias("period"),
        F.floor(F.col("longest.length") * 1000 / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
