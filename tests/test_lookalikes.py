"""Lookalike coins against a comparison of all pairs. Names of the small table are made up."""

import itertools
import random

from quotelake.operators.lookalikes import lookalike_coins
from quotelake.plans import snapshot_reports


def distance(a, b):
    """0, 1, or 2 for anything further apart."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:] else 2


def all_pairs(coins):
    named = sorted(((i, k) for i, k in coins if k), key=lambda c: c[0].encode())
    return sorted((i, j, a, b, distance(a, b)) for (i, a), (j, b) in itertools.combinations(named, 2) if distance(a, b) < 2)


def test_pairs_match_a_comparison_of_all(spark):
    chance = random.Random(6)
    names = ["".join(chance.choice("aab\U0001F600") for _ in range(chance.randrange(0, 6))) for _ in range(150)] + [None, "a", "b"]
    coins = [(f"{chance.choice('xYé')}{n}", name) for n, name in enumerate(names)]
    got = lookalike_coins(spark.createDataFrame(coins, "id string, name_key string"))
    assert sorted(map(tuple, got.collect())) == all_pairs(coins)


def test_lookalikes_of_the_price_table(spark, folder):
    coins = snapshot_reports.coin_directory(spark, folder).select("id", "name_key").collect()
    got = snapshot_reports.lookalike_coins(spark, folder)
    assert got.columns == ["id", "lookalike_id", "name_key", "lookalike_name_key", "distance"]
    assert sorted(map(tuple, got.collect())) == all_pairs([tuple(c) for c in coins])
