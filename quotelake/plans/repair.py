"""Bringing the price table in line with the raw zone.

The table can hold a load twice, after a retry, or lack one, after a failure. Both sides are
compared snapshot by snapshot, by row counts alone: a snapshot is what was fetched at one
``api_timestamp`` for one ``ingestion_date``. Only snapshots that differ are read in full, and
only the dates that hold them are written again.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.casts import day_from_text
from quotelake.operators.envelopes import parse_lines, quote_rows
from quotelake.plans import loading as L
from quotelake.plans.jobs import LINE_ROWS_CTE
from quotelake.plans.raw_reports import day_sql
from quotelake.schemas import LOAD_KEY, PRICE_COLUMNS
from quotelake.sources import table as tables

SNAPSHOT = ["ingestion_date", "api_timestamp"]


def ranked_loads(prices: DataFrame) -> DataFrame:
    """Every load of each snapshot in ``prices`` with its ``rows`` and ``rank``: 1 for the one
    with most rows, of several the earliest. Rows without an api_timestamp are in no snapshot."""
    sizes = prices.where(F.col("api_timestamp").isNotNull()).groupBy(*LOAD_KEY).agg(F.count(F.lit(1)).alias("rows"))
    best = Window.partitionBy(*SNAPSHOT).orderBy(F.desc("rows"), "ingestion_time")
    return sizes.withColumn("rank", F.row_number().over(best))


def dated_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw lines with the text of their date in ``day``: the argument of the run that landed
    their file (of several, the one with the least run_id), else their folder's."""
    arguments = (runs.where(F.col("raw_path").isNotNull())
                 .groupBy("raw_path").agg(F.min_by("logical_date", "run_id").alias("argument")))
    return (lines.join(arguments, lines["path"] == arguments["raw_path"], "left")
            .select("path", F.coalesce("argument", "dt").alias("day"), "value"))


def landed_snapshots(lines: DataFrame) -> DataFrame:
    """Per file and snapshot in the raw zone: how many rows its lines give."""
    parsed = parse_lines(lines).select("path", day_from_text(F.col("day")).alias("ingestion_date"), "api_timestamp",
                                       F.array_size("data").alias("rows"))
    return parsed.where("rows > 0 AND ingestion_date IS NOT NULL AND api_timestamp IS NOT NULL").groupBy(
        "path", *SNAPSHOT).agg(F.sum("rows").alias("rows"))


def _same(a: DataFrame, b: DataFrame, columns: list[str]):
    condition = F.lit(True)
    for c in columns:
        condition = condition & a[c].eqNullSafe(b[c])
    return condition


def repair(spark: SparkSession, table: str, lines: DataFrame, runs: DataFrame,
           at: datetime.datetime | None = None) -> DataFrame:
    """Remove re-appended loads from ``table``, and load the landed snapshots of which it holds
    fewer rows than the raw zone, or none; returns the rows added per ingestion_date.

    Kept rows are unchanged and new ones stamped ``at``. Each date changes in one step, so a
    job that is cut off leaves whole dates, and running it again does what is left."""
    at = at or L.now_utc()
    lines = dated_lines(lines, runs)
    loads = L.stage(spark, ranked_loads(spark.table(table)), "ranked-loads")
    landed = L.stage(spark, landed_snapshots(lines), "landed-snapshots")

    held = loads.where("rank = 1").select(*SNAPSHOT, F.col("rows").alias("held"))
    wanted = landed.groupBy(*SNAPSHOT).agg(F.sum("rows").alias("rows"))
    short = L.stage(spark, wanted.join(held, SNAPSHOT, "left").where(F.coalesce("held", F.lit(0)) < F.col("rows"))
                    .select(*SNAPSHOT), "short-snapshots")
    surplus = loads.where("rank > 1").select(*LOAD_KEY).union(
        loads.where("rank = 1").join(short, SNAPSHOT, "left_semi").select(*LOAD_KEY))
    # One entry for each calendar day at most.
    days = [r[0] for r in surplus.select("ingestion_date").union(short.select("ingestion_date")).distinct().collect()]

    files = landed.join(short, SNAPSHOT, "left_semi").select("path").distinct()
    new = quote_rows(lines.join(files, "path", "left_semi"), F.col("day"), at).join(short, SNAPSHOT, "left_semi")
    old = spark.table(table).where(tables.of_days(days))
    kept = old.join(surplus, _same(old, surplus, LOAD_KEY), "left_anti")
    if days:
        tables.replace_partitions(spark, kept.select(*PRICE_COLUMNS).unionByName(new.select(*PRICE_COLUMNS)), table, days)
    return tables.report_written(spark, tables.rows_written_per_date(spark, table, at), table, "date", at)


def repair_price_table(spark: SparkSession, table: str, lines: DataFrame, runs: DataFrame,
                       at: datetime.datetime | None = None) -> DataFrame:
    """All rows of ``table`` after its repair."""
    repair(spark, table, lines, runs, at)
    return spark.table(table).select(*PRICE_COLUMNS)


# The same repair as DuckDB SQL. New rows have a NULL ingestion_time, which only the job knows.
REPAIR_PRICE_TABLE_SQL = LINE_ROWS_CTE + f"""
, loads AS (
  SELECT ingestion_date, api_timestamp, ingestion_time, count(*) AS n FROM price_snapshots
  WHERE api_timestamp IS NOT NULL GROUP BY ALL
), best AS (
  SELECT * FROM loads
  QUALIFY row_number() OVER (PARTITION BY ingestion_date, api_timestamp ORDER BY n DESC, ingestion_time) = 1
), arguments AS (
  SELECT raw_path, arg_min(logical_date, run_id) AS argument FROM fetch_runs WHERE raw_path IS NOT NULL GROUP BY raw_path
), dated AS (
  SELECT q.*, coalesce(a.argument, q.dt) AS day FROM line_rows q LEFT JOIN arguments a ON a.raw_path = q.path
), landed AS (
  SELECT id, symbol, name, price_usd, market_cap, volume_24h, api_timestamp, {day_sql('day')} AS ingestion_date FROM dated
), short AS (
  SELECT l.ingestion_date, l.api_timestamp FROM landed l
  LEFT JOIN best b ON b.ingestion_date = l.ingestion_date AND b.api_timestamp = l.api_timestamp
  WHERE l.ingestion_date IS NOT NULL AND l.api_timestamp IS NOT NULL
  GROUP BY ALL HAVING count(*) > coalesce(max(b.n), 0)
)
SELECT id, symbol, name, price_usd, market_cap, volume_24h, p.api_timestamp, p.ingestion_time, p.ingestion_date
FROM price_snapshots p
WHERE api_timestamp IS NULL OR (
  EXISTS (SELECT 1 FROM best b WHERE b.ingestion_date IS NOT DISTINCT FROM p.ingestion_date
          AND b.api_timestamp = p.api_timestamp AND b.ingestion_time = p.ingestion_time)
  AND NOT EXISTS (SELECT 1 FROM short s WHERE s.ingestion_date = p.ingestion_date AND s.api_timestamp = p.api_timestamp))
UNION ALL
SELECT id, symbol, name, price_usd, market_cap, volume_24h, l.api_timestamp, NULL, l.ingestion_date
FROM landed l JOIN short s ON s.ingestion_date = l.ingestion_date AND s.api_timestamp = l.api_timestamp
"""
