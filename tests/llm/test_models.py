"""Operators that learn: accuracy on documents they haven't seen, and awkward rows."""

import collections
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from quotelake.llm import language_id, quality_ranking, toxicity, url_filter
from quotelake.sources.folder import read_table


@pytest.fixture(scope="session")
def large() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("score, label, least", [
    (toxicity.document_toxicity, "toxic", 0.95), (quality_ranking.document_quality, "quality", 0.95)])
def test_held_out_labels_are_predicted(spark, large, score, label, least):
    seen = score(spark, large).where("held_out").join(read_table(spark, large, "labels"), "doc_id").toPandas()
    for value in (0, 1):
        own = seen[seen[label] == value]
        assert len(own) > 50 and (own["predicted"] == value).mean() >= least - 0.1 * (value == (label == "toxic"))


def test_held_out_languages_are_predicted(spark, large):
    docs = read_table(spark, large, "documents").select("doc_id", "lang")
    seen = language_id.document_languages(spark, large).where("held_out").join(docs, "doc_id").toPandas()
    assert (seen["lang"] == seen["lang_pred"]).mean() > 0.99


def test_languages_without_spaces_are_learned(spark):
    """The texts are characters drawn at random for the test, not real sentences."""
    chance = random.Random(4)
    draw = lambda letters: "".join(chance.choice(letters) for _ in range(60))
    letters = {"ja": "あいうえおかきくけこさしすせそ", "th": "กขคงจชซญดตถทธน", "en": "abcdefgh "}
    docs = spark.createDataFrame([(i, lang, draw(letters[lang])) for i, lang in enumerate([*letters] * 8)],
                                 "doc_id long, lang string, text string")
    model = language_id.fit(docs.where("doc_id < 15"))
    assert language_id.identify(docs, model).where("lang_pred = lang").count() == docs.count()


def test_word_probability_sums_over_all_segmentations():
    pieces = {b" ": 0.1, b"a": 0.2, b"b": 0.3, b" a": 0.15, b"ab": 0.25}
    hashes = np.array([h[0, 0] for p in pieces for n, h in language_id._substring_hashes(
        np.array([list(p)], np.uint64)) if n == len(p)])
    order = np.argsort(hashes)
    values = np.append(np.array(list(pieces.values()))[order], 0)[:, None]
    model = language_id.Model(["x"], hashes[order], values)
    letters = np.frombuffer(b"ab", np.uint8)
    score = model.word_scores(letters, np.array([0]), np.array([2]))
    assert np.isclose(np.exp(score[0, 0]), 0.1 * 0.2 * 0.3 + 0.15 * 0.3 + 0.1 * 0.25)


def test_maximal_segments_match_their_definition():
    def best_first(x):
        spans = [(sum(x[i:j]), -i, j) for i in range(len(x)) for j in range(i + 1, len(x) + 1)]
        total, start, end = max(spans, default=(0, 0, 0))
        if total <= 0:
            return []
        return best_first(x[:-start]) + [(-start, end)] + [(a + end, b + end) for a, b in best_first(x[end:])]

    chance = random.Random(3)
    for _ in range(200):
        x = [chance.choice([-3, -2, -1, 1, 2, 3]) + chance.random() / 10 for _ in range(chance.randrange(14))]
        assert [s[:2] for s in toxicity.maximal_segments(np.array(x, float))] == best_first(x)


def test_a_text_of_a_million_words_is_scanned_in_linear_time():
    chance = np.random.default_rng(3)
    began = time.perf_counter()
    for scores in (chance.normal(-0.5, 1, 1_000_000), np.tile([1.0, -2.0], 500_000), np.tile([2.0, -1.0], 500_000)):
        assert toxicity.maximal_segments(scores)
    assert time.perf_counter() - began < 60


def test_without_toxic_labels_no_text_is_predicted_toxic(spark):
    docs = spark.createDataFrame([(i, f"plain text {i}") for i in range(200)], "doc_id long, text string")
    for labels in ([], [(i, 0) for i in range(200)], [(0, 1)] + [(i, 0) for i in range(1, 200)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.find_toxic(docs, model).where("score >= 0.5").count() == 0


def test_awkward_rows_and_missing_labels(spark, awkward, nothing):
    labels = spark.createDataFrame([(1, 1, None), (3, None, 5)], "doc_id long, quality int, toxic int")
    for docs in (awkward, nothing):
        n = docs.count()
        assert toxicity.find_toxic(docs, toxicity.fit(docs, labels)).where("score between 0 and 1").count() == n
        assert quality_ranking.rank_quality(docs, quality_ranking.fit(docs, labels)).where("score = 0.5").count() == n
        labelled = docs.selectExpr("*", "if(doc_id = 5, 'x', null) lang")
        found = language_id.identify(docs, language_id.fit(labelled))
        assert found.count() == n and found.where("doc_id in (0, 1, 2, 10) and lang_pred != 'und'").count() == 0


def test_links_carry_trust_and_distrust(spark):
    link = lambda *hosts: "".join(f'<a href="http://{h}/x">' for h in hosts)
    pages = spark.createDataFrame([
        (1, "http://bad.net/a", ""), (2, "http://farm.com/a", link("bad.net", "bad.net")),
        (3, "http://good.org/fr/1", link("friend.com")), (4, "HTTP://Friend.com", None),
        (5, "http://alone.com/?q=://x/y", "<a href='/z'>"), (6, None, None), (7, "no scheme", ""),
        (8, "http://a.example.net/en/1?x", ""), (9, "http://example.com/de/1#x", ""), (9, "http://example.com/de/1#x", "")],
        "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert found == {
        1: ("bad.net", "/a", "net/", "block"), 2: ("farm.com", "/a", None, "block"),
        3: ("good.org", "/fr/1", "org/fr/", "allow"), 4: ("friend.com", "", None, "allow"),
        5: ("alone.com", "/", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("a.example.net", "/en/1", "example.net/en/", "allow"), 9: ("example.com", "/de/1", "example.com/de/", "block")}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_links_without_a_scheme_count(spark):
    pages = spark.createDataFrame([
        (1, "http://bad.net/a", ""), (2, "http://farm.com/a", "<a href='//bad.net/?from=http://farm.com/'>")],
        "page_id long, url string, html string")
    assert {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()} == {1: "block", 2: "block"}


def test_distrust_passes_any_number_of_links(spark):
    """A chain of made-up hosts, each linking to the next; the last has a blocked page."""
    hosts = [*(f"farm{i}.com" for i in range(16)), "bad.net"]
    pages = [(i, f"http://{a}/", f"<a href='http://{b}/'>") for i, (a, b) in enumerate(zip(hosts, [*hosts[1:], "other.com"]))]
    judged = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["verdict"] for r in judged.collect()} == {"block"}


def test_pipeline_keeps_clean_documents_and_columns(spark, small):
    docs = read_table(spark, small, "documents")
    kept, copies = docs, 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, small)
        assert after.columns == docs.columns, name
        before, kept = kept, corpus_pipeline.stored(after, "test-stage")
        if name == "near_duplicates":  # all that goes has nearly the same words as another document
            words = {r["doc_id"]: collections.Counter((r["text"] or "").lower().split()) for r in before.collect()}
            gone = words.keys() - {r["doc_id"] for r in kept.collect()}
            for d in gone:
                assert any(5 * (words[d] & w).total() >= 4 * (words[d] | w).total() for o, w in words.items() if o != d), d
            copies = len(gone)
    assert 0.93 * (docs.count() - copies) < kept.count() < docs.count()
    assert corpus_pipeline.run(spark, small).select("doc_id").distinct().count() == kept.count()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small).count() == 0, name


def test_quality_is_learned_from_every_labelled_document(spark):
    texts = ["### " * (i % 9 + 1) if i % 3 else "plain words, " * (i % 50 + 1) for i in range(20_500)]
    rows = spark.createDataFrame([(i, t, int(i % 3 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    model = quality_ranking.fit(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert np.allclose(model.mean, quality_ranking.text_features(pa.array(texts)).mean(0), rtol=1e-9)
    scores = quality_ranking.rank_quality(rows, model).join(rows, "doc_id")
    assert scores.where("(score >= 0.5) = (quality = 1)").count() == len(texts)
