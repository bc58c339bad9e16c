"""Pairs of coins whose names are equal or one character apart.

Names that differ in one place are equal once that place is left out, so pairs meet in joins
on shortened names. Each join gives only pairs that count, and each pair once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def names_one_apart(names: DataFrame) -> DataFrame:
    """(a, b): pairs of the different, non-empty strings in column ``name`` of which one
    becomes the other by replacing, inserting or deleting one character."""
    places = F.sequence(F.lit(1), F.length("name"))
    without = lambda i: F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1))
    shorter = names.select("name", F.posexplode(F.transform(places, without)).alias("place", "rest"))
    other = shorter.select(F.col("name").alias("b"), "place", "rest")
    replaced = shorter.join(other, ["place", "rest"]).where("name < b").select(F.col("name").alias("a"), "b")
    # Leaving out either of two equal neighbours gives the same string.
    deleted = names.select(F.col("name").alias("b"), F.explode(F.array_distinct(F.transform(places, without))).alias("a"))
    return replaced.union(deleted.join(names.select(F.col("name").alias("a")), "a").select("a", "b"))


def lookalike_coins(coins: DataFrame) -> DataFrame:
    """Pairs of different ids in ``coins`` (id, name_key; one row per id) with equal names
    (distance 0) or names one character apart (1). Null and empty names are in no pair."""
    named = coins.where("name_key != ''").select("id", "name_key")
    apart = names_one_apart(named.select(F.col("name_key").alias("name")).distinct())
    other = named.select(F.col("id").alias("other_id"), F.col("name_key").alias("other_key"))
    same = named.join(other, (F.col("name_key") == F.col("other_key")) & (F.col("id") < F.col("other_id")))
    near = apart.join(named, F.col("a") == F.col("name_key")).join(other, F.col("b") == F.col("other_key"))
    pairs = same.withColumn("distance", F.lit(0)).unionByName(near.drop("a", "b").withColumn("distance", F.lit(1)))
    first = F.col("id") < F.col("other_id")
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return pairs.select(pick("id", "other_id").alias("id"), pick("other_id", "id").alias("lookalike_id"),
                        pick("name_key", "other_key").alias("name_key"),
                        pick("other_key", "name_key").alias("lookalike_name_key"), "distance")
