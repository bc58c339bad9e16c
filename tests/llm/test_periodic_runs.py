"""Runs against a plain search of all periods. All texts are made up for the tests."""

import random

import pytest

from quotelake.llm import periodic_runs as P


def plain_runs(words, least=P.MIN_WORDS):
    """Every run by trying every period; the smallest period of a stretch comes first."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            stop = start
            while stop + q < n and words[stop] == words[stop + q]:
                stop += 1
            if stop + q - start >= max(least, 2 * q):
                found.setdefault((start, stop + q), q)
            start = stop + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


CHANCE = random.Random(11)
TEXTS = [
    "", "a", "a" * 11, "a" * 12, "a" * 500, "ab" * 40 + "a", "abc" * 4, "abcab" * 3 + "x" + "abcab" * 3,
    fibonacci(400), "".join("ab"[bin(i).count("1") % 2] for i in range(300)),
    *["".join(CHANCE.choice("abc"[:2 + k % 2]) for _ in range(CHANCE.randrange(1, 120))) for k in range(150)],
    *[("".join(CHANCE.choice("abcdefgh") for _ in range(CHANCE.randrange(1, 30))) * 6)[CHANCE.randrange(9):] for _ in range(50)],
]


@pytest.mark.parametrize("least", [2, 5, P.MIN_WORDS])
def test_runs_match_a_search_of_all_periods(least):
    texts = [[c.encode() for c in t] for t in TEXTS]
    assert P.text_runs(texts, least) == [plain_runs(t, least) for t in texts]


def test_a_text_of_one_repeated_word_takes_linear_work():
    assert P.text_runs([[b"a"] * 200_000]) == [[(0, 200_000, 1)]]


def test_next_smaller_value():
    values = P.np.array([CHANCE.randrange(9) for _ in range(300)] + list(range(50)) + list(range(50, 0, -1)))
    want = [next((j for j in range(i + 1, len(values)) if values[j] < v), len(values)) for i, v in enumerate(values)]
    assert P.next_smaller(values).tolist() == want


def test_awkward_rows(spark, awkward, nothing):
    found = P.periodic_runs(awkward).collect()
    texts = awkward.select("doc_id", "text").collect()
    assert sorted((r["doc_id"] or -1, r["collapsed"]) for r in found) == sorted(
        (r["doc_id"] or -1, " ".join((r["text"] or "").split())) for r in texts)
    assert not any(r["runs"] for r in found)
    assert P.periodic_runs(nothing).collect() == P.run_report(nothing).collect() == []


def test_one_period_of_a_run_is_kept(spark):
    docs = spark.createDataFrame([(1, "so it " + "goes on\n" * 9 + "then"), (2, None)], "doc_id long, text string")
    first, second = P.run_report(docs).orderBy("doc_id").collect()
    assert first[1:6] == (1, 1, 18, 2, 9000)
    assert second[1:6] == (0, None, None, None, None)
    assert P.periodic_runs(docs).where("doc_id = 1").first()["collapsed"] == "so it goes on then"
