"""Stream raw envelope lines into the price table, each line loaded exactly once.

Lines arrive as files (raw JSON lines under ``dt=`` folders, or any file stream of the
raw line shape). Each micro-batch becomes one append, stamped with one instant per
batch. Structured Streaming replays a batch that did not finish; the append is made
idempotent by recording the batch's instant before writing and, on a replay, appending
only those rows of that instant which the table doesn't hold yet.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.envelopes import quote_rows
from quotelake.plans.loading import now_utc, path_exists
from quotelake.sources import table as tables


def read_raw_stream(spark: SparkSession, root: str, files_per_batch: int | None = None,
                    bytes_per_batch: int | None = None) -> DataFrame:
    """A stream of landed raw lines under ``root/dt=.../``: ``path``, ``dt``, ``value``.

    A batch is bounded by its number of files or by their size, not by both. Every batch has
    a fixed cost, so for many small files a size is the better bound."""
    reader = spark.readStream.schema("value STRING, dt STRING")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    df = reader.text(root)
    return df.select(F.col("_metadata.file_path").alias("path"), "dt", "value")


class BatchLoader:
    """foreachBatch sink that appends each batch's quote rows once."""

    def __init__(self, table: str, ledger: str):
        self.table, self.ledger = table, ledger.rstrip("/")

    def _instant(self, spark: SparkSession, batch_id: int) -> datetime.datetime | None:
        entry = f"{self.ledger}/batch={batch_id}"
        if not path_exists(spark, f"{entry}/_SUCCESS"):
            return None
        got = spark.read.parquet(entry).first()
        return None if got is None else got["at"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = self._instant(spark, batch_id)
        if at is not None:
            tables.append_missing(spark, quote_rows(batch, F.col("dt"), at), self.table, at)
        else:
            at = now_utc()
            spark.createDataFrame([(at,)], "at TIMESTAMP").write.mode("overwrite").parquet(
                f"{self.ledger}/batch={batch_id}")
            tables.append_rows(spark, quote_rows(batch, F.col("dt"), at), self.table)


def start_raw_to_table(lines: DataFrame, table: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Start loading the stream ``lines`` (raw line shape with ``dt`` and ``value``)
    into ``table``; progress and the batch ledger live under ``checkpoint``."""
    writer = (lines.writeStream.foreachBatch(BatchLoader(table, f"{checkpoint}/batches"))
              .option("checkpointLocation", f"{checkpoint}/progress"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
