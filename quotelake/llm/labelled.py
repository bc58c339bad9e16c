"""Labelled documents to learn from, and documents set aside for testing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """Whether a document is set aside for testing, by the checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of up to ``most`` documents with a 0 or 1 in ``label``, chosen by
    hash. ``most`` bounds the keys that are sent to every task. A document labelled twice
    counts once, with its higher label."""
    chosen = (labels.where(F.col(label).isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    return docs.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
