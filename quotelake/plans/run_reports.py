"""Checks of run descriptors (the hand-off from the fetch task to the load job)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.casts import day_from_text, epoch_millis as to_epoch_millis
from quotelake.plans.raw_reports import day_sql
from quotelake.sources.folder import read_table


def fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_runs")


def epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's trigger instant as whole epoch milliseconds."""
    runs = fetch_runs(spark, folder)
    is_ntz = isinstance(runs.schema["triggered_at"].dataType, T.TimestampNTZType)
    return runs.select("run_id", to_epoch_millis(F.col("triggered_at"), is_ntz).alias("triggered_ms"))


def folder_value(path):
    """The text between ``dt=`` and the next ``/`` of a path; NULL without ``dt=``."""
    return F.when(path.contains("dt="), F.regexp_extract(path, r"dt=([^/]*)", 1))


def argument_faults(runs: DataFrame) -> DataFrame:
    """Runs whose date argument is unreadable (bad_date) or disagrees with, or finds
    unreadable, the day folder of their raw path (folder_mismatch)."""
    folder_dt = folder_value(F.col("raw_path"))
    arg_day = day_from_text(F.col("logical_date"))
    folder_day = day_from_text(F.col("folder_dt"))
    fault = (F.when(arg_day.isNull(), "bad_date")
             .when(F.col("raw_path").isNotNull()
                   & (folder_day.isNull() | (folder_day != arg_day)), "folder_mismatch"))
    out = runs.select("run_id", "logical_date", "raw_path", folder_dt.alias("folder_dt"))
    return (out.withColumn("fault", fault).where(F.col("fault").isNotNull())
            .select("run_id", "logical_date", "folder_dt", "fault"))


def run_argument_faults(spark: SparkSession, folder: str) -> DataFrame:
    return argument_faults(fetch_runs(spark, folder))


# ---- the same checks as DuckDB SQL over a ``fetch_runs`` view ------------------------
# Written independently of the DataFrame code above; the tests compare the two.

EPOCH_MILLIS_SQL = """
SELECT run_id, CAST(floor(epoch_us(triggered_at) / 1000) AS BIGINT) AS triggered_ms FROM fetch_runs
"""

RUN_ARGUMENT_FAULTS_SQL = f"""
WITH r AS (
  SELECT run_id, logical_date, raw_path,
         CASE WHEN contains(raw_path, 'dt=') THEN regexp_extract(raw_path, 'dt=([^/]*)', 1) END AS folder_dt
  FROM fetch_runs
), judged AS (
  SELECT run_id, logical_date, folder_dt,
         CASE WHEN {day_sql('logical_date')} IS NULL THEN 'bad_date'
              WHEN raw_path IS NOT NULL
                   AND ({day_sql('folder_dt')} IS NULL OR {day_sql('folder_dt')} <> {day_sql('logical_date')})
              THEN 'folder_mismatch' END AS fault
  FROM r
)
SELECT run_id, logical_date, folder_dt, fault FROM judged WHERE fault IS NOT NULL
"""
