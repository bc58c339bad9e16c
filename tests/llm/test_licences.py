"""Licence notices against a plain search of all words. Odd texts are made up for the tests."""

import re

from quotelake.llm import licences as L
from quotelake.sources.folder import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def places(text, phrase):
    words, phrase = WORD.findall((text or "").translate(LOWER)), phrase.split()
    return [i for i in range(len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase]


def check(texts, rows):
    for r in rows:
        text = texts[r["doc_id"]]
        found = {n.label: places(text, n.key) for n in L.DECLARATIONS}
        starts = sorted(s for at in found.values() for s in at)
        assert r["n_words"] == len(WORD.findall((text or "").translate(LOWER)))
        assert (r["n_base"], r["first_word"], r["last_word"]) == (
            len(starts), *((starts[0], starts[-1]) if starts else (None, None)))
        assert r["base_labels"] == ",".join(sorted(k for k, at in found.items() if at))
        possible = {n.label for n in L.DECLARATIONS + L.NOTICES if places(text, n.key)}
        labels = set(filter(None, r["labels"].split(",")))
        assert {k for k, at in found.items() if at} <= labels <= possible
        assert (r["score"] > 0) == bool(labels) and 0 <= r["score"] <= 1


def test_declarations_match_a_search_of_all_words(spark, small):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, small, "documents").collect()}
    rows = L.document_licences(spark, small).collect()
    assert len(rows) == len(texts) and any("gpl-3" in r["labels"] for r in rows)
    check(texts, rows)


def test_odd_texts(spark, tmp_path):
    texts = {
        1: "under the MIT license, under the mit-license", 2: "the MIT license version 2", 3: "cc by nc by nc cc/BY/nc",
        4: None, 5: "", 6: "...", 7: "license", 8: "under the MİT license", 9: "x" * 100_000 + " CC BY-NC 4.0",
        10: "See the GNU General Public License, version 3", 11: "general public license version 3",
        12: "\u212a cc by nc", 13: "Apache License Version 2.0 " * 3000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS words", "2 AS found")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = L.document_licences(spark, str(tmp_path)).collect()
    check(texts, rows)
    assert {r["doc_id"] for r in rows if r["labels"] == "gpl-3"} == {10}


def test_awkward_rows(spark, awkward, nothing):
    found = L.licence_places(awkward).collect()
    assert len(found) == awkward.count() and not any(r["places"] for r in found)
    assert L.licence_places(nothing).collect() == []
