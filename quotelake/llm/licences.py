"""Licence notices in documents, found with a positional index of their rarest words.

A notice is a text with a mandatory key phrase. Document frequencies over the whole corpus
tell which of a phrase's words are rarest. A document is looked up by those words alone: the
places of the two rarest, each shifted by its place in the phrase, are intersected, and where
they agree the whole phrase is compared. Around a phrase that stands there, the other words of
its notice are compared by relative position and weighted by their rarity.

All of it is Spark's own expressions: one aggregation for the frequencies, and one projection
without a shuffle for the search. Words are runs of digits, letters a-z (A-Z count as lower
case) and characters outside ASCII.
"""

from dataclasses import dataclass
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.folder import read_table


@dataclass(frozen=True)
class Notice:
    """``text`` is how a licence announces itself, and ``key`` the part that must be there
    word for word; both in lower case, words separated by spaces."""

    label: str
    text: str
    key: str


#: Short declarations, which are mandatory as a whole.
DECLARATIONS = tuple(Notice(label, phrase, phrase) for label, phrase in (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
))

#: Longer notices of common licences.
NOTICES = (
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "permission to use copy modify and or distribute this software"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "mozilla public license v 2"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution 4 0"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
           "creative commons attribution sharealike"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           "creative commons attribution noncommercial"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "unencumbered software released into the public domain"),
)

#: A key phrase counts if at least this share of its notice, by rarity, stands around it.
LEAST_SHARE = 0.5

_KELVIN = "\u212a"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text in lower case; none for null. Of all characters outside ASCII only
    the Kelvin sign would become a letter a-z, so texts with one are translated instead."""
    lower = F.when(F.contains(text, F.lit(_KELVIN)), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_weights(docs: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of those ``words`` that occur, over all documents. What
    comes to the driver is one number for each of the given words."""
    known = F.array_intersect(F.array(*map(F.lit, words)), words_of(F.col("text")))
    # An empty word for every document counts them.
    counts = docs.select(F.explode(F.concat(F.array(F.lit("")), known)).alias("word")).groupBy("word").count().collect()
    found = {r["word"]: r["count"] for r in counts}
    total = found.pop("", 0)
    return {word: math.log((total + 1) / n) for word, n in found.items()}


def _starts(word: str, place: int) -> Column:
    """Where a phrase starts if ``word``, its word number ``place``, is one of those found."""
    return F.transform(F.filter("found", lambda f: f["word"] == word), lambda f: f["place"] - place)


def _places(notice: Notice, weights: dict[str, float]) -> Column:
    """(label, phrase, start, share) of every place where the notice's key phrase stands."""
    key, text = notice.key.split(), notice.text.split()
    one, other = _rarest(key, weights)
    starts = F.array_intersect(_starts(key[one], one), _starts(key[other], other))
    phrase = F.array(*map(F.lit, key))
    stands = F.filter(starts, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(key)) == phrase))
    before = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
    total = sum(weights.get(w, 0.0) for w in text)
    around = [(k - before, w) for k, w in enumerate(text) if not before <= k < before + len(key) and w in weights]
    inside = sum(weights[w] for w in key)

    def share(start):
        weight = F.lit(inside)
        for shift, word in around:
            weight = weight + F.when(F.get("words", start + shift) == word, weights[word]).otherwise(0.0)
        return F.least(weight / total, F.lit(1.0)) if total else F.lit(1.0)

    return F.transform(stands, lambda s: F.struct(
        F.lit(notice.label).alias("label"), F.lit(notice.key).alias("phrase"),
        s.cast("long").alias("start"), share(s).alias("share")))


def _rarest(key: list[str], weights: dict[str, float]) -> tuple[int, int]:
    """The places of a phrase's two rarest words, or twice the same if it has one word."""
    ranked = sorted(range(len(key)), key=lambda k: (-weights[key[k]], k))
    return ranked[0], ranked[min(1, len(ranked) - 1)]


def licence_places(docs: DataFrame, notices: tuple[Notice, ...] = DECLARATIONS + NOTICES,
                   least: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, n_words, places) for every row of ``docs``, whatever other columns it has.

    ``places`` lists each place where a key phrase stands and at least ``least`` of its notice
    around it: label, phrase, start (a word's number, from 0) and share. Null and empty texts
    have no words. Repeated rows each have their result, and a null doc_id stays null."""
    texts = docs.select("doc_id", "text")
    weights = word_weights(texts, sorted({w for n in notices for w in n.text.split()}))
    # A phrase with a word that no document has is nowhere.
    possible = [n for n in notices if all(w in weights for w in n.key.split())]
    rare = sorted({key[k] for key in (n.key.split() for n in possible) for k in _rarest(key, weights)})
    place = "struct<label:string,phrase:string,start:bigint,share:double>"
    none = F.array().cast(f"array<{place}>")
    # Each step is a column of its own, so that it is computed once for a row.
    steps = texts.select("doc_id", words_of(F.col("text")).alias("words"))
    if not possible:
        return steps.select("doc_id", F.size("words").cast("long").alias("n_words"), none.alias("places"))
    at = F.transform("words", lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("place"))))
    has_rare = F.arrays_overlap("words", F.array(*map(F.lit, rare)))
    steps = steps.withColumn("found", F.when(has_rare, F.filter(at, lambda f: f.isNotNull())))
    places = F.filter(F.concat(*(_places(n, weights) for n in possible)), lambda p: p["share"] >= least)
    return steps.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        F.when(F.col("found").isNotNull(), places).otherwise(none).alias("places"))


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of words, how many short declarations it has and where the
    first and last of them start, the labels of these and of all notices, and a score that is
    the greatest share of a notice found."""
    declared = F.filter("places", lambda p: p["phrase"].isin([n.key for n in DECLARATIONS]))
    starts = F.transform("declared", lambda p: p["start"])
    return licence_places(read_table(spark, folder, "documents")).withColumn("declared", declared).select(
        "doc_id", "n_words", F.size("declared").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(F.col("declared")).alias("base_labels"), _labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
