"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before kept,
and returns a DataFrame. All but the last return the columns of ``docs``. Between stages
the rows are written as Parquet and read again, so a lost executor costs one stage at most.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from quotelake.llm.batches import put_back, set_apart, stored
from quotelake.sources.folder import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; a missing label is
    filled in. Texts without a letter are in none."""
    model = language_id.fit(docs)
    found = language_id.identify(set_apart(docs), model).where(F.col("lang_pred") != language_id.UNKNOWN)
    known = F.coalesce(F.col("others.lang"), F.col("lang_pred"))
    return put_back(found.withColumn("others", F.col("others").withField("lang", known)), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    cleaned = line_dedup.drop_repeated_lines(set_apart(docs))
    n_chars = F.length("text").cast("long")
    return put_back(cleaned.withColumn("others", F.col("others").withField("n_chars", n_chars)), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    others = stored(groups.where("doc_id != group_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    compared = decontamination.contamination(set_apart(docs), read_table(spark, folder, "benchmark"))
    return put_back(compared.where(F.size("hits") == 0), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents in sequences of equal length."""
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
