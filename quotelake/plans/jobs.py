"""Whole jobs: loading the raw zone into the price table, landing fetched pages as raw
JSON, replacing a day, resuming pending loads and keeping a current-price table.

Each job writes to a table or raw zone it is given; the ``*_job`` wrappers that take
``(spark, folder)`` create fresh ones in the session's scratch space, run the job on
the folder's tables and return what the job wrote, read back from storage.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import all_fields
from quotelake.operators import pages as P
from quotelake.operators.envelopes import envelope_summary, quote_rows
from quotelake.plans import raw_reports
from quotelake.plans import loading as L
from quotelake.plans.page_reports import JUDGED_PAGES_CTE, KEPT_RECORDS_CTE
from quotelake.plans.raw_reports import ELEMENTS_CTE, MEASURE_SQL, day_sql
from quotelake.schemas import PRICE_COLUMNS
from quotelake.sources import raw_zone, table as tables
from quotelake.sources.folder import read_table
from quotelake.sources.workspace import scratch_path, unique_name

DEFAULT_DAY_FOLDER = "2024-06-14"


# ---- raw zone -> price table -------------------------------------------------------

def fullest_day_folder(lines: DataFrame) -> str | None:
    """The day folder with most lines, of several the greatest; None without lines."""
    row = lines.groupBy("dt").count().orderBy(F.desc("count"), F.desc("dt")).first()
    return None if row is None else row["dt"]


def load_wide_table(spark: SparkSession, lines: DataFrame, path: str) -> list[all_fields.Field]:
    """Write every record of ``lines`` with all its fields as Parquet under ``path``; returns the
    fields. Nothing is written if there are none. The parsed records are written too, since
    the types are known only after all of them have been read."""
    records = L.stage(spark, all_fields.wide_records(lines), "wide-records")
    fields = all_fields.infer_fields(records)
    if fields:
        all_fields.wide_rows(records, fields).write.parquet(path)
    return fields


def load_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw zone into a wide table with every field that the service sent; returns
    its columns and nested fields with their types and how many rows have them."""
    path = scratch_path(spark, "all-fields")
    fields = load_wide_table(spark, raw_reports.raw_lines(spark, folder), path)
    if not fields:
        return spark.createDataFrame([], "field string, column_type string, filled_rows long")
    return all_fields.describe_fields(spark.read.parquet(path), fields)


def ingest_snapshot(spark: SparkSession, folder: str, day_folder: str | None = None,
                    date_text: str | None = None, at: datetime.datetime | None = None) -> DataFrame:
    """Load the lines of one day folder (default: the fullest) into a new price table under
    ``date_text`` (default: the folder value); returns the table's rows."""
    lines = read_table(spark, folder, "raw_envelopes")
    day_folder = fullest_day_folder(lines) if day_folder is None else day_folder
    lines = lines.where(F.col("dt") == F.lit(day_folder))
    table = f"{unique_name('quotes')}.price_snapshots"
    L.ingest_snapshot(spark, lines, table, day_folder if date_text is None else date_text, at,
                      namespace_location=scratch_path(spark, "namespace"))
    return spark.table(table)


def backfill_raw_zone(spark: SparkSession, folder: str, at: datetime.datetime | None = None) -> DataFrame:
    """Load every line of the raw zone under its own folder date in one job; returns
    the rows appended."""
    table = L.new_price_table(spark)
    L.backfill(spark, read_table(spark, folder, "raw_envelopes"), table, at)
    return spark.table(table)


def load_with_quarantine(spark: SparkSession, folder: str, table: str | None = None,
                         at: datetime.datetime | None = None) -> DataFrame:
    """Write the lines that give no rows apart, with the reason, and load all others under
    their folder dates; returns the lines set apart."""
    rejected = L.stage(spark, raw_reports.quarantine_corrupt_envelopes(spark, folder), "rejected-lines")
    L.backfill(spark, read_table(spark, folder, "raw_envelopes"), table or L.new_price_table(spark), at)
    return rejected


def stamp_ingestion_time(spark: SparkSession, folder: str, at: datetime.datetime | None = None) -> DataFrame:
    """Rows a whole-zone load makes, how many carry a load instant, and how many
    distinct instants there are (one per job)."""
    rows = quote_rows(read_table(spark, folder, "raw_envelopes"), F.col("dt"), at)
    return rows.agg(F.count(F.lit(1)).alias("row_count"),
                    F.count("ingestion_time").alias("stamped"),
                    F.countDistinct("ingestion_time").alias("instants"))


def append_twice(spark: SparkSession, lines: DataFrame, table: str,
                 at: datetime.datetime | None = None) -> DataFrame:
    """Append the whole-zone rows of ``lines`` to ``table`` twice, the second time with
    the columns in reverse order, and return rows per ingestion_date afterwards."""
    staged = L.stage(spark, quote_rows(lines, F.col("dt"), at or L.now_utc()), "append-rows")
    tables.append_rows(spark, staged, table)
    tables.append_rows(spark, staged.select(*reversed(staged.columns)), table)
    return spark.table(table).groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("row_count"))


def load_landed_runs(spark: SparkSession, folder: str, at: datetime.datetime | None = None) -> DataFrame:
    """Load each run's landed file under the run's date argument; rows carry run_id."""
    runs = read_table(spark, folder, "fetch_runs")
    lines = read_table(spark, folder, "raw_envelopes")
    table = L.new_price_table(spark)
    return L.load_runs(spark, runs, lines, table, at).select("run_id", *PRICE_COLUMNS)


def replace_day_partition(spark: SparkSession, lines: DataFrame, table: str,
                          day: str = DEFAULT_DAY_FOLDER, at: datetime.datetime | None = None) -> DataFrame:
    """Replace partition ``day`` of ``table`` with a fresh load of the lines whose
    folder reads as that date; returns the partition afterwards."""
    d = datetime.date.fromisoformat(day)
    L.replace_day(spark, lines, table, d, at)
    return spark.table(table).where(F.col("ingestion_date") == F.lit(d))


# ---- pages -> raw zone -> price table ----------------------------------------------

def split_pages(spark: SparkSession, pages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write kept and dropped pages to separate folders under ``path`` in one pass. Returns
    the kept pages unchanged, and the dropped ones with the reason."""
    judged = P.judge_pages(pages).select(*pages.columns, "reason", "kept")
    judged.write.partitionBy("kept").parquet(path)
    both = spark.read.schema(judged.schema).parquet(path)
    return both.where("kept").select(*pages.columns), both.where("NOT kept").drop("kept")


def set_bad_pages_apart(spark: SparkSession, folder: str) -> DataFrame:
    """Split the folder's pages by the stop rule; returns the dropped ones with the reason."""
    _, rejected = split_pages(spark, read_table(spark, folder, "api_pages"), scratch_path(spark, "judged-pages"))
    return rejected.select("run_id", "dt", "page", "status", "reason")


def land_envelopes(spark: SparkSession, envelopes: DataFrame, root: str) -> DataFrame:
    """Land envelopes as if run by run in timestamp order (ties by run_id), each landing
    replacing its day: only each day's last run survives, so one dynamic-overwrite
    write of those envelopes gives the same raw zone. Returns the surviving envelopes and
    the ``location`` each was written to."""
    survivors = P.last_landed(envelopes)
    raw_zone.land_lines(survivors.select("dt", "value"), root)
    return survivors.withColumn("location", raw_zone.day_folder(root, F.col("dt")))


def fetch_and_land(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Cut, wrap and land every run of the folder's pages; one row per run with the
    day, run stamp, raw location, envelope timestamp and record count."""
    root = root or scratch_path(spark, "raw")
    env = L.stage(spark, P.build_envelopes(read_table(spark, folder, "api_pages")), "envelopes")
    land_envelopes(spark, env, root)
    runs = read_table(spark, folder, "fetch_runs").select("run_id", "ts_nodash")
    per_run = env.groupBy("run_id").agg(
        F.max("dt").alias("dt"), F.max("timestamp").alias("timestamp"),
        F.sum("record_count").cast("int").alias("record_count"))
    return per_run.join(runs, "run_id", "left").select(
        "run_id", F.date_format("dt", "yyyy-MM-dd").alias("execution_date"), "ts_nodash",
        raw_zone.day_folder(root, F.col("dt")).alias("raw_path"), "timestamp", "record_count")


def raw_landing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the folder's envelopes and describe the raw zone afterwards, per day."""
    root = root or scratch_path(spark, "raw")
    env = L.stage(spark, P.build_envelopes(read_table(spark, folder, "api_pages")), "envelopes")
    survivors = land_envelopes(spark, env, root)
    return describe_raw_zone(spark, root, survivors.select("dt", "run_id").distinct())


def describe_raw_zone(spark: SparkSession, root: str, runs_per_day: DataFrame) -> DataFrame:
    """Per day folder under ``root``: timestamp, record count and line count, next to
    the run that landed it."""
    landed = envelope_summary(raw_zone.read_lines(spark, root), ["dt"])
    per_day = landed.groupBy(F.col("dt").cast("date").alias("dt")).agg(
        F.max("api_timestamp").alias("timestamp"),
        F.coalesce(F.sum("data_size"), F.lit(0)).cast("int").alias("record_count"),
        F.count(F.lit(1)).cast("int").alias("line_count"))
    return per_day.join(runs_per_day, "dt", "left").select(
        "dt", "run_id", "timestamp", "record_count", "line_count")


def pages_to_table(spark: SparkSession, folder: str, root: str | None = None,
                   at: datetime.datetime | None = None) -> DataFrame:
    """The whole flow on the folder's pages: land every run's envelope per day, then append
    each run's rows to a new price table under the run's day.

    The run that a day ends up with is loaded from the landed files. Runs whose files a later
    run of the day replaced are loaded from their envelopes."""
    root = root or scratch_path(spark, "raw")
    at = at or L.now_utc()
    env = L.stage(spark, P.build_envelopes(read_table(spark, folder, "api_pages")), "envelopes")
    last = land_envelopes(spark, env, root).select("dt", "run_id").distinct()
    day = F.date_format("dt", "yyyy-MM-dd").alias("day")
    landed = (raw_zone.read_lines(spark, root).select(F.col("dt").alias("day"), "value")
              .join(last.select("run_id", day), "day").select("run_id", "day", "value"))
    replaced = env.join(last, ["dt", "run_id"], "left_anti").select("run_id", day, "value")
    rows = quote_rows(landed.unionByName(replaced), F.col("day"), at, keep=["run_id"])
    return L.append_run_rows(spark, rows, L.new_price_table(spark), at)


# ---- current prices ----------------------------------------------------------------

def merge_in_time_order(spark: SparkSession, prices: DataFrame, current: L.CurrentPrices,
                        batches: int = 4) -> DataFrame:
    """Merge loads into ``current`` in ingestion_time order, ``batches`` groups of loads
    at a time. The merge keeps the newest row per id, so merging a group of loads at
    once equals merging its loads one by one in time order."""
    cuts = (prices.select("ingestion_time").distinct()
            .agg(F.percentile_approx(F.unix_micros("ingestion_time"),
                                     [i / batches for i in range(1, batches)]).alias("q"))
            .first()["q"]) if batches > 1 else []
    edges = [None] + sorted(set(cuts or [])) + [None]
    # Compared with timestamp literals, so that the bounds reach the scan.
    instant = F.col("ingestion_time")
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (instant > F.timestamp_micros(F.lit(lo)))
        if hi is not None:
            cond = cond & (instant <= F.timestamp_micros(F.lit(hi)))
        current.merge(prices.where(cond))
    return current.read()


def merge_current_prices(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """A current-price table keyed by id, built by merging the folder's loads in turn."""
    current = L.CurrentPrices(spark, unique_name("current_prices"), scratch_path(spark, "current"))
    return merge_in_time_order(spark, read_table(spark, folder, "price_snapshots"), current, batches)



# ---- the same jobs as DuckDB SQL over the tables as views ---------------------------
# Written independently of the DataFrame code above; the tests compare the two. The
# load instant is taken when a job runs, so the SQL leaves ingestion_time out where a
# job stamps it; the tests check it separately.

_QUOTE_FIELDS = f"""json_extract_string(record, '$.id') AS id,
       json_extract_string(record, '$.symbol') AS symbol,
       json_extract_string(record, '$.name') AS name,
       {MEASURE_SQL.format(f='current_price')} AS price_usd,
       {MEASURE_SQL.format(f='market_cap')} AS market_cap,
       {MEASURE_SQL.format(f='total_volume')} AS volume_24h"""

# Every record of every raw line as a table row, with the line's path and folder value.
LINE_ROWS_CTE = ELEMENTS_CTE + f"""
, line_rows AS (SELECT path, dt, {_QUOTE_FIELDS}, api_timestamp FROM elements)
"""

_ROW_COLUMNS = "id, symbol, name, price_usd, market_cap, volume_24h, api_timestamp"

INGEST_SNAPSHOT_SQL = LINE_ROWS_CTE + f"""
SELECT {_ROW_COLUMNS}, {day_sql('dt')} AS ingestion_date FROM line_rows
WHERE dt = (SELECT dt FROM raw_envelopes GROUP BY dt ORDER BY count(*) DESC, dt DESC LIMIT 1)
"""

BACKFILL_RAW_ZONE_SQL = LINE_ROWS_CTE + f"""
SELECT {_ROW_COLUMNS}, {day_sql('dt')} AS ingestion_date FROM line_rows
"""

STAMP_INGESTION_TIME_SQL = ELEMENTS_CTE + """
SELECT count(*) AS row_count, count(*) AS stamped,
       CAST(CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS BIGINT) AS instants
FROM elements
"""

LOAD_LANDED_RUNS_SQL = LINE_ROWS_CTE + f"""
SELECT r.run_id, {_ROW_COLUMNS}, {day_sql('r.logical_date')} AS ingestion_date
FROM fetch_runs r JOIN line_rows q ON q.path = r.raw_path
"""

# Per run: day, envelope timestamp and the number of kept records.
_RUN_ENVELOPES_CTE = JUDGED_PAGES_CTE + """
, run_envelopes AS (
  SELECT run_id, max(dt) AS dt, max(run_ms) AS timestamp,
         CAST(coalesce(sum(record_count) FILTER (WHERE kept), 0) AS INTEGER) AS record_count
  FROM judged GROUP BY run_id
)
"""

RAW_LANDING_SQL = _RUN_ENVELOPES_CTE + """
SELECT dt, run_id, timestamp, record_count, CAST(1 AS INTEGER) AS line_count FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY timestamp DESC, run_id DESC) AS rn
  FROM run_envelopes)
WHERE rn = 1
"""

# fetch_and_land without raw_path, which names wherever the raw zone was put.
FETCH_AND_LAND_SQL = _RUN_ENVELOPES_CTE + """
SELECT e.run_id, strftime(e.dt, '%Y-%m-%d') AS execution_date, r.ts_nodash, e.timestamp, e.record_count
FROM run_envelopes e LEFT JOIN fetch_runs r ON r.run_id = e.run_id
"""

PAGES_TO_TABLE_SQL = KEPT_RECORDS_CTE + f"""
SELECT n.run_id, {_QUOTE_FIELDS}, e.run_ms AS api_timestamp, n.dt AS ingestion_date
FROM numbered n JOIN (SELECT DISTINCT run_id, run_ms FROM judged) e ON e.run_id = n.run_id
"""

MERGE_CURRENT_PRICES_SQL = """
SELECT id, symbol, name, price_usd, market_cap, volume_24h, api_timestamp, ingestion_time AS updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY api_timestamp DESC, ingestion_time DESC, price_usd DESC NULLS LAST,
             market_cap DESC NULLS LAST, volume_24h DESC NULLS LAST) AS rn
  FROM price_snapshots
  WHERE id IS NOT NULL AND price_usd IS NOT NULL AND api_timestamp IS NOT NULL
) WHERE rn = 1
"""

__all__ = [
    "append_twice", "backfill_raw_zone", "describe_raw_zone", "fetch_and_land", "ingest_snapshot",
    "land_envelopes", "load_landed_runs", "load_with_quarantine", "merge_current_prices", "merge_in_time_order",
    "pages_to_table", "raw_landing", "replace_day_partition", "set_bad_pages_apart", "split_pages", "stamp_ingestion_time",
]
