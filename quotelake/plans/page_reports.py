"""Reports over fetched pages: the stop rule, records, envelopes and feed health.

Every function takes ``(spark, folder)`` and reads the folder's ``api_pages`` table.
All per-run work shares one shuffle by ``run_id``; a run has a handful of pages, so no
group grows with the data, and the hot day is spread over many runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.casts import number_from_text
from quotelake.functions.json import field_text, object_entries
from quotelake.operators import pages as P
from quotelake.plans.raw_reports import MEASURE_SQL
from quotelake.schemas import MEASURE_FIELDS
from quotelake.sources.folder import read_table


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def page_cutoff(spark: SparkSession, folder: str, max_pages: int = P.DEFAULT_MAX_PAGES) -> DataFrame:
    """Pages kept by the stop rule, with their record counts."""
    return P.page_cutoff(api_pages(spark, folder), max_pages)


def quarantine_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages the stop rule drops, with the reason."""
    return P.quarantine_pages(api_pages(spark, folder))


def page_fault_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and runs per day and outcome."""
    return P.page_outcomes(api_pages(spark, folder))


def run_fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: pages seen, first bad page, pages and records kept, envelope stamp."""
    return P.run_summary(api_pages(spark, folder))


def decode_page_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every page body that is a JSON array, with its id and field count."""
    recs = P.body_records(api_pages(spark, folder))
    entries = object_entries(F.col("record"))
    return recs.select(
        "run_id", "page", F.col("pos").cast("int"),
        field_text(F.col("record"), "id").alias("record_id"),
        F.when(entries.isNotNull(), F.size(entries)).cast("int").alias("field_count"),
    )


def concat_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of each run's kept pages as one ordered list."""
    recs = P.concat_pages(api_pages(spark, folder))
    return recs.select("run_id", "dt", "page", F.col("pos").cast("int"), "seq",
                       field_text(F.col("record"), "id").alias("id"))


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Price, market cap and volume of every kept record as DOUBLE, NULL for non-numbers."""
    recs = P.concat_pages(api_pages(spark, folder))
    measures = [number_from_text(field_text(F.col("record"), src)).alias(dst) for src, dst in MEASURE_FIELDS.items()]
    return recs.select("run_id", "seq", *measures)


def build_envelope(spark: SparkSession, folder: str,
                   pages_per_envelope: int = P.DEFAULT_PAGES_PER_ENVELOPE) -> DataFrame:
    """Each run's envelopes: number, day, timestamp, record count and record ids."""
    env = P.build_envelopes(api_pages(spark, folder), pages_per_envelope)
    return env.select("run_id", "envelope_no", "dt", "timestamp", "record_count", "ids")


def encode_envelope_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each envelope as one line of JSON keeping every record field."""
    env = P.build_envelopes(api_pages(spark, folder))
    return env.select("run_id", "envelope_no", "value", "timestamp", "record_count")


# ---- the same reports as DuckDB SQL over an ``api_pages`` view ----------------------
# Written independently of the DataFrame code above; the tests compare the two.

# Distinct page rows with their own fault, the run's cut (first bad or missing page
# number) and whether the page is kept under the default cap of 4 pages.
JUDGED_PAGES_CTE = """
WITH pages AS (SELECT DISTINCT * FROM api_pages), faults AS (
  SELECT *,
         CASE WHEN status IS NULL THEN 'transport_failure'
              WHEN status >= 400 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable'
              WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
              WHEN json_array_length(body) = 0 THEN 'empty' END AS fault,
         row_number() OVER (PARTITION BY run_id ORDER BY page) AS rn
  FROM pages
), cuts AS (
  SELECT run_id, min(CASE WHEN page <> rn THEN rn WHEN fault IS NOT NULL THEN page END) AS cut,
         max(fetched_ms) AS run_ms, count(DISTINCT page) AS pages_seen
  FROM faults GROUP BY run_id
), judged AS (
  SELECT f.*, c.cut, c.run_ms, c.pages_seen,
         (c.cut IS NULL OR f.page < c.cut) AND f.page BETWEEN 1 AND 4 AS kept,
         CASE WHEN f.fault IS NULL THEN CAST(json_array_length(f.body) AS INTEGER) END AS record_count
  FROM faults f JOIN cuts c USING (run_id)
)
"""

# Every record of every kept page, in run order.
KEPT_RECORDS_CTE = JUDGED_PAGES_CTE + """
, records AS (
  SELECT run_id, dt, page, unnest(json_extract(body, '$[*]')) AS record,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM judged WHERE kept
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page, pos) AS seq FROM records
)
"""

PAGE_CUTOFF_SQL = JUDGED_PAGES_CTE + """
SELECT run_id, dt, page, record_count FROM judged WHERE kept
"""

QUARANTINE_BAD_PAGES_SQL = JUDGED_PAGES_CTE + """
SELECT run_id, dt, page, status,
       coalesce(fault, CASE WHEN cut IS NOT NULL AND page >= cut THEN 'after_bad_page' ELSE 'over_cap' END) AS reason
FROM judged WHERE NOT kept
"""

RUN_FETCH_SUMMARY_SQL = JUDGED_PAGES_CTE + """
SELECT run_id, max(dt) AS dt, CAST(max(pages_seen) AS INTEGER) AS pages_seen,
       CAST(max(cut) AS INTEGER) AS first_bad_page,
       CAST(count(*) FILTER (WHERE kept) AS INTEGER) AS pages_kept,
       CAST(coalesce(sum(record_count) FILTER (WHERE kept), 0) AS BIGINT) AS records_kept,
       max(run_ms) AS envelope_ms
FROM judged GROUP BY run_id
"""

PAGE_FAULT_SUMMARY_SQL = JUDGED_PAGES_CTE + """
SELECT dt, outcome, count(*) AS page_count, count(DISTINCT run_id) AS run_count FROM (
  SELECT dt, run_id,
         CASE WHEN kept THEN 'kept'
              ELSE coalesce(fault, CASE WHEN cut IS NOT NULL AND page >= cut THEN 'after_bad_page'
                                        ELSE 'over_cap' END) END AS outcome
  FROM judged)
GROUP BY dt, outcome
"""

DECODE_PAGE_JSON_SQL = """
WITH pages AS (SELECT DISTINCT run_id, page, body FROM api_pages
               WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
records AS (
  SELECT run_id, page, unnest(json_extract(body, '$[*]')) AS record,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM pages
)
SELECT run_id, page, CAST(pos AS INTEGER) AS pos, json_extract_string(record, '$.id') AS record_id,
       CASE WHEN json_type(record) = 'OBJECT' THEN CAST(len(json_keys(record)) AS INTEGER) END AS field_count
FROM records
"""

CONCAT_PAGES_SQL = KEPT_RECORDS_CTE + """
SELECT run_id, dt, page, CAST(pos AS INTEGER) AS pos, seq, json_extract_string(record, '$.id') AS id
FROM numbered
"""

CAST_MEASURES_SQL = KEPT_RECORDS_CTE + f"""
SELECT run_id, seq,
       {MEASURE_SQL.format(f='current_price')} AS price_usd,
       {MEASURE_SQL.format(f='market_cap')} AS market_cap,
       {MEASURE_SQL.format(f='total_volume')} AS volume_24h
FROM numbered
"""

BUILD_ENVELOPE_SQL = KEPT_RECORDS_CTE + """
, envelopes AS (
  SELECT DISTINCT run_id, dt, run_ms,
         CASE WHEN kept THEN CAST((page - 1) // 4 + 1 AS INTEGER) END AS envelope_no
  FROM judged WHERE kept
)
SELECT r.run_id, coalesce(e.envelope_no, 1) AS envelope_no, r.dt, r.run_ms AS timestamp,
       CAST(count(n.seq) AS INTEGER) AS record_count,
       coalesce(list(json_extract_string(n.record, '$.id') ORDER BY n.seq) FILTER (WHERE n.seq IS NOT NULL),
                CAST([] AS VARCHAR[])) AS ids
FROM (SELECT DISTINCT run_id, dt, run_ms FROM judged) r
LEFT JOIN envelopes e ON e.run_id = r.run_id
LEFT JOIN numbered n ON n.run_id = r.run_id AND (n.page - 1) // 4 + 1 = e.envelope_no
GROUP BY r.run_id, coalesce(e.envelope_no, 1), r.dt, r.run_ms
"""
