"""Helpers for operators that work on Arrow batches of texts inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.workspace import scratch_path


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text",
            limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts add up to about ``limit`` bytes, so that a
    task's memory doesn't depend on how many rows Spark puts in one batch. A text longer
    than that has a slice of its own."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def set_apart(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one, so that none of a caller's columns can have
    the name of one that an operator uses inside."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def put_back(df: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The given ``columns`` as they were before ``set_apart``, with the text as it is now, and
    ``more`` columns of ``df`` after them."""
    return df.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns], *more)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the shared scratch folder and read them back: cuts lineage,
    and a lost executor costs no recomputation of what came before."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
