"""Small document tables with awkward rows. All texts are made up for the tests."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, score double, row long, found string"


def words(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefghijklmnop") for _ in range(chance.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def awkward(spark):
    """Nulls, empty and blank texts, repeated rows, a very long text, ties, and columns
    named like those that operators use inside."""
    long = words(1, 30_000)
    texts = [None, "", "  \n\t ", "one", long, words(2, 150), words(2, 150), words(2, 150), words(3, 12), "é" * 500, "### $$$"]
    rows = [(i, t, 1.0, 7, "x") for i, t in enumerate(texts)]
    rows += [rows[5], (None, words(4, 40), None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
