"""Operators with one right answer, against plain versions that look at every text."""

import bisect
import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from quotelake.llm import decontamination, language_id, line_dedup, near_duplicates, packing, quality_rules, repeated_passages
from quotelake.sources.folder import read_table

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


def test_repeated_passages_match_a_search_of_all_windows(spark, small):
    texts = {d: t.encode() for d, t in texts_of(read_table(spark, small, "documents").where("doc_id < 400")).items()}
    docs = spark.createDataFrame([(d, t.decode()) for d, t in texts.items()], "doc_id long, text string")
    size = repeated_passages.LENGTH
    seen = collections.Counter(hash(t[i:i + size]) for t in texts.values() for i in range(len(t) - size + 1))
    found = {r["doc_id"]: r for r in repeated_passages.cut_repeats(docs).collect()}
    assert len(found) == len(texts) and any(r["spans"] for r in found.values())
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[hash(text[i:i + size])] > 1:
                gone[i:i + size] = b"\1" * size
        assert found[doc_id]["kept"] == bytes(b for b, g in zip(text, gone) if not g)
        assert [(s["start"], s["end"]) for s in found[doc_id]["spans"]] == [m.span() for m in re.finditer(b"\1+", gone)]


def test_difference_cover_has_every_remainder():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_short_texts_are_hashed_together():
    """As many steps for many texts as for one, and no passage reaches into the next text."""
    import numpy as np
    import pyarrow as pa
    size, period = repeated_passages.LENGTH, repeated_passages.PERIOD
    lengths = [0, size - 1, size, 0, size + 1, 3000, 7, 900, 0]
    texts = [bytes(i % 251 for i in range(n)) for n in lengths]
    cover = [[p for p in range(n - size + period) if p % period in repeated_passages.COVER] if n >= size else [] for n in lengths]
    chosen = [c[::5] for c in cover]
    batch = pa.record_batch({"text": pa.array(texts), "places": pa.array([np.array(c, "<u4").tobytes() for c in chosen])})
    calls = []

    class Counted(repeated_passages.PrefixHashes):
        def __call__(self, text, starts, length):
            calls.append(length)
            return super().__call__(text, starts, length)

    places, _, counts = repeated_passages._sample_hashes(Counted(), batch)
    assert places.tolist() == sum(cover, []) and counts.tolist() == [len(c) for c in cover]
    starts, hashes, counts = repeated_passages._suspect_hashes(Counted(), batch)
    want = [[s for s in range(n - size + 1) if any(0 <= p - s < period for p in c)] for n, c in zip(lengths, chosen)]
    before = [sum(lengths[:i]) for i in range(len(lengths))]
    assert starts.tolist() == [b + s for b, w in zip(before, want) for s in w] and counts.tolist() == [len(w) for w in want]
    passages = [t[s:s + size] for t, w in zip(texts, want) for s in w]
    assert len(set(zip(passages, hashes.tolist()))) == len(set(passages)) == len(set(hashes.tolist()))
    assert len(calls) == 2


def test_line_dedup_matches_a_count_of_all_lines(spark, small):
    docs = read_table(spark, small, "documents")
    texts, holders = texts_of(docs), collections.defaultdict(set)
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    drop = lambda d, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != d
    for r in line_dedup.deduplicated_lines(spark, small).collect():
        lines = texts[r["doc_id"]].split("\n")
        kept = [line for line in lines if not drop(r["doc_id"], line)]
        assert (r["n_lines"], r["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert r["kept_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_line_filters_are_merged_in_bounded_memory():
    """What many tasks send for a segment is never held at once."""
    import numpy as np
    import pyarrow as pa
    bits = np.arange(1 << 18, dtype="<u4").tobytes()
    start, most = pa.total_allocated_bytes(), []

    def sent():
        for _ in range(40):
            most.append(pa.total_allocated_bytes() - start)
            yield pa.RecordBatch.from_pydict({"segment": [3], "once": [bits], "twice": [b""]})

    merged, = line_dedup.merged_filters(sent())
    found = np.unpackbits(np.frombuffer(merged.column("bits")[0].as_py(), np.uint8))
    assert found[:1 << 18].all() and found.sum() == 1 << 18 and max(most) < 5 * len(bits)


def test_contamination_matches_a_search_of_all_windows(spark, small):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = collections.defaultdict(set)
    items = [(r["item_id"], r["text"]) for r in read_table(spark, small, "benchmark").collect()] + [(9001, "De la"), (9002, None)]
    for item, text in items:
        found = cut(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i:i + 10])].add(item)
    docs = read_table(spark, small, "documents")
    texts = texts_of(docs)
    compared = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    for r in compared.collect():
        own, hit, found = cut(texts[r["doc_id"]]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(own[i:i + size])]
        assert r["n_words"] == len(own) and r["items"] == sorted(map(str, found))
        assert {i for h in r["hits"] for i in range(h["start"], h["end"])} == hit


def test_words_near_each_other_are_found_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red fox and blue bird"), (2, "blue " + "x " * 9 + "red"), (3, "red")],
                                 "doc_id long, text string")
    import numpy as np
    import pyarrow as pa
    terms = np.unique(decontamination.terms_of(pa.array(["blue red"])).hashes)
    index = decontamination.build_index(docs, terms)
    near = decontamination.near_each_other(index, terms.view(np.int64).tolist(), span=5)
    assert [tuple(r) for r in near.collect()] == [(1, 0)]


def test_reworded_passages_match_by_proximity(spark):
    """Texts are words drawn at random; the rare passage of an item is around its rarest word."""
    rng = random.Random(12)
    common = [f"c{i}" for i in range(30)]
    filler = lambda n: [rng.choice(common) for _ in range(n)]
    rare = [f"rare{i}" for i in range(7)]
    item = filler(20) + rare + filler(20)
    mixed = [w for r in reversed(rare) for w in (r, rng.choice(common))]
    apart = [w for r in rare for w in (r, *filler(8))]
    texts = [filler(50) + item, filler(70) + mixed + filler(5), apart, filler(300), rare[:3], []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (None, " ".join(item))], "item_id long, text string")
    found = {r["doc_id"]: (r["items"], r["near_items"]) for r in decontamination.contamination(docs, items).collect()}
    assert found == {0: (["7"], ["7"]), 1: ([], ["7"])} | {i: ([], []) for i in (2, 3, 4, 5)}


def test_closest_places_of_terms_match_a_plain_search():
    import numpy as np
    rng = np.random.default_rng(4)
    for _ in range(300):
        words, terms = rng.integers(0, 12, 40).astype(np.uint64), np.array([2, 5, 7], np.uint64)
        want = any(set(terms) <= set(words[i:i + 6]) for i in range(35))
        assert decontamination.all_within(words, terms, 6) == want
    assert not decontamination.all_within(words[:0], terms, 6)


def test_packing_fills_sequences_without_gaps(spark, small):
    docs = read_table(spark, small, "documents")
    pieces = packing.pack(docs).toPandas()
    assert pieces["doc_id"].nunique() == docs.count()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered["length"] == ordered["offset"]).all() and ends.max() <= packing.CAPACITY
    room = []  # best fit, one piece at a time
    for length in sorted(pieces["length"], reverse=True):
        at = bisect.bisect_left(room, length)
        bisect.insort(room, (room.pop(at) if at < len(room) else packing.CAPACITY) - length)
    assert pieces["sequence_id"].nunique() == len(room)


def test_tokens_are_those_of_the_published_tokenizer():
    import os
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    published = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ours = packing.encoder(os.path.join(folder, packing.VOCABULARY))
    for text in ["It's 1,024 words\n\n  of text ", "Éàü ñ 漢字 🙂​", "<|endoftext|> a<|endoftext|>", "\t\r\n x", "a" * 700]:
        assert ours.encode(text, allowed_special="all") == published.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("histogram", [{1: 5000}, {1024: 3, 1: 1}, {700: 10, 300: 7, 24: 50}, {513: 4, 512: 4, 511: 4}])
def test_plan_places_every_piece_once(histogram):
    used = collections.defaultdict(list)
    ranks = collections.Counter()
    for slot in packing.best_fit_plan(histogram):
        assert slot.first_rank == ranks[slot.length]
        ranks[slot.length] += slot.n
        for k in range(slot.n):
            start = slot.offset + k % slot.per * slot.length
            used[slot.first_sequence + k // slot.per].append((start, start + slot.length))
    assert ranks == collections.Counter(histogram)
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1] <= 1024


def test_quality_measures_match_counts_in_python(spark, small):
    texts = texts_of(read_table(spark, small, "documents"))
    for r in quality_rules.document_quality_rules(spark, small).collect():
        text = texts[r["doc_id"]]
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
        again = {i + k for i in range(len(found) - 4) if runs[tuple(found[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(BLANKS)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(again))


def test_edited_copies_are_grouped_through_their_original(spark):
    """Each copy is similar to the original, which has neither the first nor the last
    doc_id, while most copies are too different from one another."""
    rng = random.Random(3)
    original = [f"w{rng.randrange(10 ** 6)}" for _ in range(300)]
    rows = [(200, " ".join(original)), (1000, "a text of its own that nothing else is like")]
    for doc_id in [*range(200), *range(201, 400)]:
        words = list(original)
        for place in rng.sample(range(0, 300, 8), 6):
            words[place] = f"x{rng.randrange(10 ** 9)}"
        rows.append((doc_id, " ".join(words)))
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["group_id"] for r in groups.collect()} == {d: 0 for d in range(400)} | {1000: 1000}


def word_similarity(a, b):
    """The longest common subsequence of two lists of words as a share of all their words."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def groups_of_all_pairs(texts, linked):
    """Groups by comparing all pairs of texts with ``linked``."""
    parent = {d: d for d in texts}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(texts, key=lambda d: len(texts[d]))
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if len(texts[a]) < 0.8 * len(texts[b]):
                break
            if top(a) != top(b) and linked(texts[a], texts[b]):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    return {d: top(d) for d in texts}


def split(texts):
    return {d: t.lower().split() for d, t in texts.items()}


def shingle_sets_agree(a, b):
    a, b = ({tuple(x[i:i + 5]) for i in range(max(1, len(x) - 4))} for x in (a, b))
    return len(a & b) >= 0.8 * len(a | b)


def shares_words(a, b):
    """Whether texts may be similar: a bound on the words that they can have in common."""
    common = sum((collections.Counter(a) & collections.Counter(b)).values())
    return common >= 0.8 * (len(a) + len(b) - common)


def test_near_duplicates_match_a_comparison_of_all_pairs(spark, small):
    docs = read_table(spark, small, "documents").where("text is not null")
    texts = split(texts_of(docs))
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    # No pair of texts whose shingles agree is lost, ...
    for doc_id, group in groups_of_all_pairs(texts, shingle_sets_agree).items():
        assert groups[doc_id] == groups[group]
    # ... hardly any pair whose words do, and nothing else is joined.
    want = groups_of_all_pairs(texts, lambda a, b: a == b or shares_words(a, b) and word_similarity(a, b) >= 0.8)
    joined = [d for d, group in want.items() if group != d]
    assert sum(groups[d] == groups[want[d]] for d in joined) >= 0.97 * len(joined) > 0
    assert all(want[d] == want[group] for d, group in groups.items())


def edited_copies(rng, size, n, places):
    original = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
    for _ in range(n):
        words = list(original)
        for place in rng.sample(range(size), places):
            words[place] = rng.choice([f"x{rng.randrange(10 ** 9)}", "", f"{words[place]} x{rng.randrange(10 ** 9)}"])
        yield " ".join(words)


def test_copies_with_every_twentieth_word_changed_are_found(spark):
    rng = random.Random(3)
    texts = [t for size in (40, 100, 300, 1500) for _ in range(30) for t in edited_copies(rng, size, 2, size // 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert all(group in (d, d - d % 2) for d, group in groups.items())
    assert sum(groups[d] == d - 1 for d in range(1, len(texts), 2)) >= 0.95 * len(texts) / 2


def test_edited_copies_without_their_original_match_a_comparison_of_all_pairs(spark, monkeypatch):
    """Most copies are too different from one another, so groups hang together by few links."""
    monkeypatch.setattr(near_duplicates, "SLICE", 50)  # several slices and blocks for a sketch
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng = random.Random(5)
    texts = dict(enumerate(t for n in (80, 40) for t in edited_copies(rng, 120, n, 8)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    want = groups_of_all_pairs(split(texts), lambda a, b: shares_words(a, b) and word_similarity(a, b) >= 0.8)
    assert all(want[d] == want[group] for d, group in groups.items())
    assert sum(groups[d] == group for d, group in want.items()) >= 0.95 * len(texts)


def test_short_texts_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    texts = {}
    for size in [*range(8, 21)] * 10:
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
        for text in (words, words[:-1], [*words[:-1], "other"]):
            texts[len(texts)] = " ".join(text)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    want = groups_of_all_pairs(split(texts), lambda a, b: shares_words(a, b) and word_similarity(a, b) >= 0.8)
    assert sum(groups[d] != group for d, group in want.items()) <= 0.02 * len(texts)


def test_columns_named_like_inner_ones_come_out_unchanged(spark):
    """Callers may have columns of any name."""
    import corpus_pipeline
    names = ["drop", "_id", "_lines", "_found", "_letters", "others", "digest", "hits", "items", "near_items", "n_words", "n_lines",
             "n_dropped", "score", "lang_pred", "words", "group_id"]
    docs = spark.createDataFrame([(i, f"this is text number {i} of a few", "en", 0, *range(len(names))) for i in range(3)],
                                 ["doc_id", "text", "lang", "n_chars", *names])
    item = spark.createDataFrame([(1, "text number 1 of a few")], "item_id long, text string")
    own = {"n_words", "hits", "items", "near_items", "n_lines", "n_dropped", "score", "lang_pred"}
    for result in (line_dedup.drop_repeated_lines(docs), decontamination.contamination(docs, item),
                   language_id.identify(docs, language_id.fit(docs))):
        assert all([r[n] for n in names if n not in own] == [k for k, n in enumerate(names) if n not in own] for r in result.collect())
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_repeated_lines, corpus_pipeline.without_near_duplicates):
        kept = stage(spark, docs, "").collect()
        assert kept and all(tuple(r)[4:] == tuple(range(len(names))) and r["text"] for r in kept)


def test_awkward_rows_have_defined_results(awkward, nothing, spark):
    n = awkward.count()
    cleaned = line_dedup.drop_repeated_lines(awkward)
    assert cleaned.count() == n and cleaned.where("text is null").count() == 1
    assert packing.pack(awkward).where("piece = 0").count() == n
    assert quality_rules.judge(awkward).count() == n
    assert near_duplicates.near_duplicate_groups(awkward).where("doc_id in (5, 6, 7) and group_id = 5").count() == 4
    cut = repeated_passages.cut_repeats(awkward)
    assert cut.count() == n and cut.where("doc_id = 5 and size(spans) = 1 and octet_length(kept) = 0").count() == 2
    items = spark.createDataFrame([(None, "one"), (2, ""), (3, None)], "item_id long, text string")
    compared = decontamination.contamination(awkward, items)
    assert [r["doc_id"] for r in compared.where(F.size("hits") > 0).collect()] == [3]
    assert set(awkward.columns) <= set(compared.columns) and compared.count() == n
    for result in (line_dedup.drop_repeated_lines(nothing), packing.pack(nothing), quality_rules.judge(nothing),
                   near_duplicates.near_duplicate_groups(nothing), repeated_passages.cut_repeats(nothing),
                   decontamination.contamination(nothing, items)):
        assert result.count() == 0
