"""The load as a job to submit, with a raw path and a date as its two arguments:

    spark-submit quotelake/submit_load.py s3a://bucket/raw/dt=2024-06-14 2024-06-14

It appends the path's lines under that date and prints how many rows it wrote. The session
setting ``spark.quotelake.table`` names the price table.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.casts import day_from_text
from quotelake.plans import loading as L
from quotelake.sources.folder import read_table

USAGE = "usage: submit_load.py RAW_PATH DATE   (DATE as year-month-day)"
TABLE_SETTING, DEFAULT_TABLE = "spark.quotelake.table", "quotes.price_snapshots"


def main(arguments: list[str]) -> int:
    """Run the job; returns its exit status, which is 1 for any other number of arguments."""
    if len(arguments) != 2:
        print(USAGE, file=sys.stderr)
        return 1
    path, date = arguments
    spark = SparkSession.builder.appName("quotelake-load").getOrCreate()
    table = spark.conf.get(TABLE_SETTING, DEFAULT_TABLE)
    report = L.ingest_snapshot(spark, spark.read.text(path), table, date)
    print(f"{report.rows} rows written to {table} for {report.ingestion_date}")
    return 0


def load_each_run(spark: SparkSession, folder: str) -> DataFrame:
    """The job for every landed run of the folder, in one pass: the rows that each run's raw
    path gives under its date argument. Runs without lines or rows are reported with 0."""
    runs = read_table(spark, folder, "fetch_runs").where(F.col("raw_path").isNotNull())
    rows = L.load_runs(spark, runs, read_table(spark, folder, "raw_envelopes"), L.new_price_table(spark))
    written = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_written"))
    return runs.join(written, "run_id", "left").select(
        "run_id", "raw_path", day_from_text(F.col("logical_date")).alias("ingestion_date"),
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"))


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
