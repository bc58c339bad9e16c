"""Reports over the raw zone: one row per line, per record or per day folder.

Every function takes ``(spark, folder)``, reads the ``raw_envelopes`` table of lines
from the folder (the shape :func:`quotelake.sources.raw_zone.read_lines` gives for a
landed raw zone) and returns a DataFrame. Lines are parsed once into VARIANT; per-day
reports aggregate partially on the map side, so a hot day folder is spread over tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.casts import day_from_text
from quotelake.functions.json import json_type, object_entries
from quotelake.operators import envelopes as E
from quotelake.sources.folder import read_table

LINE_KEY = ["path", "line_no"]


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_envelopes")


def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with whether it is corrupt, its array size and its timestamp."""
    return E.envelope_summary(raw_lines(spark, folder), LINE_KEY + ["dt"]).select(
        "path", "line_no", "dt", "is_corrupt", F.col("data_size").cast("int"), "api_timestamp")


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every parseable line, with the line's timestamp."""
    recs = E.explode_records(raw_lines(spark, folder), LINE_KEY)
    return recs.select("path", "line_no", F.col("pos").cast("int"),
                       E.field_text(F.col("record"), "id").alias("id"), "api_timestamp")


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The six table fields of every record, measures as DOUBLE."""
    recs = E.explode_records(raw_lines(spark, folder), LINE_KEY)
    rows = E.project_fields(recs.withColumn("pos", F.col("pos").cast("int")), LINE_KEY + ["pos"])
    return rows.select("path", "line_no", "pos", "id", "symbol", "name", "price_usd", "market_cap", "volume_24h")


def cast_api_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """The timestamp of every line that is a JSON object, as BIGINT milliseconds."""
    p = E.parse_lines(raw_lines(spark, folder))
    return E.keep_where(p, "is_object").select("path", "line_no", "api_timestamp")


def stamp_ingestion_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct folder value, the partition date it reads as, and its line count."""
    g = raw_lines(spark, folder).groupBy("dt").agg(F.count(F.lit(1)).alias("line_count"))
    return g.select("dt", day_from_text(F.col("dt")).alias("ingestion_date"), "line_count")


def quarantine_corrupt_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that give no rows when loaded, with the reason and their length."""
    return E.quarantine_lines(raw_lines(spark, folder), LINE_KEY + ["dt"]).select(
        "path", "line_no", "dt", "reason", F.col("length").cast("int"))


def unparseable_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measure values that the load turns into NULL because they are not numbers."""
    out = E.unparseable_measures(raw_lines(spark, folder), LINE_KEY)
    return out.select("path", "line_no", F.col("pos").cast("int"), "id", "field", "raw_value")


def raw_zone_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per day folder: files, lines, corrupt lines, records and timestamp range."""
    s = E.envelope_summary(raw_lines(spark, folder), ["path", "dt"])
    return s.groupBy("dt").agg(
        F.countDistinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_corrupt")).alias("corrupt_lines"),
        F.coalesce(F.sum("data_size"), F.lit(0)).cast("bigint").alias("records"),
        F.min("api_timestamp").alias("min_timestamp"),
        F.max("api_timestamp").alias("max_timestamp"),
    )


def latest_raw_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day folder, the file a one-object-per-day store would keep: the one whose
    lines carry the greatest timestamp, ties to the greatest path."""
    s = E.envelope_summary(raw_lines(spark, folder), ["path", "dt"])
    files = s.groupBy("dt", "path").agg(
        F.max("api_timestamp").alias("api_timestamp"),
        F.coalesce(F.sum("data_size"), F.lit(0)).cast("bigint").alias("record_count"))
    best = (files.where(F.col("api_timestamp").isNotNull()).groupBy("dt")
            .agg(F.max_by(F.struct("path", "api_timestamp", "record_count"),
                          F.struct("api_timestamp", "path")).alias("f")))
    return best.select("dt", "f.path", "f.api_timestamp", "f.record_count")


def written_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per day folder, the rows one load of that folder writes."""
    s = E.envelope_summary(raw_lines(spark, folder), ["dt"])
    return s.groupBy("dt").agg(F.coalesce(F.sum("data_size"), F.lit(0)).cast("bigint").alias("written"))


def raw_rows_per_date(lines: DataFrame) -> DataFrame:
    """Rows a load of every line would make, per date its folder reads as."""
    s = E.envelope_summary(lines, ["dt"])
    return (s.select(day_from_text(F.col("dt")).alias("ingestion_date"), "data_size")
            .groupBy("ingestion_date").agg(F.coalesce(F.sum("data_size"), F.lit(0)).cast("bigint").alias("raw_records")))


def reconcile_raw_and_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, rows the raw zone would load next to rows the table holds."""
    raw = raw_rows_per_date(raw_lines(spark, folder)).where(F.col("ingestion_date").isNotNull())
    table = (read_table(spark, folder, "price_snapshots").where(F.col("ingestion_date").isNotNull())
             .groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("table_rows")))
    both = raw.join(table, "ingestion_date", "full_outer")
    return both.select(
        "ingestion_date",
        F.coalesce("raw_records", F.lit(0)).cast("bigint").alias("raw_records"),
        F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"),
    ).withColumn("diff", F.col("table_rows") - F.col("raw_records"))


def field_types(records: DataFrame, source: str) -> DataFrame:
    """Per top-level field name and JSON type, the records that carry it."""
    entries = records.select(F.explode(object_entries(F.col("record"))).alias("field", "value"))
    return (entries.groupBy("field", json_type(F.col("value")).alias("json_type"))
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.lit(source).alias("source"), "field", "json_type", "record_count"))


def record_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields quote records carry, with which JSON types, in page bodies and raw."""
    from quotelake.operators.pages import body_records
    pages = body_records(read_table(spark, folder, "api_pages"))
    raw = E.explode_records(raw_lines(spark, folder), [])
    return field_types(pages, "page").unionByName(field_types(raw, "raw"))


# ---- the same reports as DuckDB SQL over a ``raw_envelopes`` view -------------------
# Written independently of the DataFrame code above; the tests compare the two.

# Every line with whether it is a JSON object, its data array (JSON, NULL unless an
# array) and its timestamp as BIGINT milliseconds, fractions truncated toward zero.
PARSED_LINES_CTE = r"""
WITH parsed AS (
  SELECT path, line_no, dt, value,
         coalesce(json_valid(value), false) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
           AS is_object
  FROM raw_envelopes
), lines AS (
  SELECT path, line_no, dt, value, is_object,
         CASE WHEN is_object AND json_type(value, '$.data') = 'ARRAY' THEN json_extract(value, '$.data') END AS data,
         CASE WHEN is_object AND regexp_full_match(json_extract_string(value, '$.timestamp'),
                                                   '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(value, '$.timestamp')) AS DECIMAL(38, 10))) AS BIGINT)
         END AS api_timestamp
  FROM parsed
)
"""

def day_sql(text: str) -> str:
    """SQL reading the year-month-day text ``text`` as a DATE, NULL when impossible."""
    return (rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') "
            rf"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END")


# One row per element of every line's data array, with its 0-based place.
ELEMENTS_CTE = PARSED_LINES_CTE + r""", elements AS (
  SELECT path, line_no, dt, api_timestamp,
         unnest(json_extract(data, '$[*]')) AS record,
         unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos
  FROM lines WHERE data IS NOT NULL
)
"""

# A measure field as DOUBLE: JSON numbers and number text, else NULL.
MEASURE_SQL = r"""CASE WHEN json_type(record, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
             OR (json_type(record, '$.{f}') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(record, '$.{f}'),
                                       '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'))
           THEN TRY_CAST(trim(json_extract_string(record, '$.{f}')) AS DOUBLE) END"""

RAW_SCAN_SQL = PARSED_LINES_CTE + """
SELECT path, line_no, dt, NOT is_object AS is_corrupt,
       CAST(json_array_length(data) AS INTEGER) AS data_size,
       api_timestamp
FROM lines
"""

EXPLODE_RECORDS_SQL = ELEMENTS_CTE + """
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, json_extract_string(record, '$.id') AS id, api_timestamp
FROM elements
"""

PROJECT_FIELDS_SQL = ELEMENTS_CTE + f"""
SELECT path, line_no, CAST(pos AS INTEGER) AS pos,
       json_extract_string(record, '$.id') AS id,
       json_extract_string(record, '$.symbol') AS symbol,
       json_extract_string(record, '$.name') AS name,
       {MEASURE_SQL.format(f='current_price')} AS price_usd,
       {MEASURE_SQL.format(f='market_cap')} AS market_cap,
       {MEASURE_SQL.format(f='total_volume')} AS volume_24h
FROM elements
"""

CAST_API_TIMESTAMP_SQL = PARSED_LINES_CTE + """
SELECT path, line_no, api_timestamp FROM lines WHERE is_object
"""

STAMP_INGESTION_DATE_SQL = r"""
SELECT dt,
       CASE WHEN regexp_full_match(dt, '\d{4}-\d{1,2}-\d{1,2}')
            THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS ingestion_date,
       count(*) AS line_count
FROM raw_envelopes GROUP BY dt
"""

QUARANTINE_CORRUPT_ENVELOPES_SQL = PARSED_LINES_CTE + """
SELECT path, line_no, dt, reason, CAST(length(value) AS INTEGER) AS length FROM (
  SELECT *, CASE WHEN NOT coalesce(json_valid(value), false) THEN 'unparseable'
                 WHEN NOT is_object THEN 'not_object'
                 WHEN data IS NULL THEN 'no_data'
                 WHEN json_array_length(data) = 0 THEN 'empty_data' END AS reason
  FROM lines)
WHERE reason IS NOT NULL
"""

RAW_ZONE_INVENTORY_SQL = PARSED_LINES_CTE + """
SELECT dt, count(DISTINCT path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE NOT is_object) AS corrupt_lines,
       CAST(coalesce(sum(json_array_length(data)), 0) AS BIGINT) AS records,
       min(api_timestamp) AS min_timestamp, max(api_timestamp) AS max_timestamp
FROM lines GROUP BY dt
"""

LATEST_RAW_PER_DAY_SQL = PARSED_LINES_CTE + """
, files AS (
  SELECT dt, path, max(api_timestamp) AS api_timestamp,
         CAST(coalesce(sum(json_array_length(data)), 0) AS BIGINT) AS record_count
  FROM lines GROUP BY dt, path
)
SELECT dt, path, api_timestamp, record_count FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY api_timestamp DESC, path DESC) AS rn
  FROM files WHERE api_timestamp IS NOT NULL)
WHERE rn = 1
"""

WRITTEN_COUNT_SQL = PARSED_LINES_CTE + """
SELECT dt, CAST(coalesce(sum(json_array_length(data)), 0) AS BIGINT) AS written FROM lines GROUP BY dt
"""

RECONCILE_RAW_AND_TABLE_SQL = PARSED_LINES_CTE + r"""
, raw AS (
  SELECT CASE WHEN regexp_full_match(dt, '\d{4}-\d{1,2}-\d{1,2}')
              THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS ingestion_date,
         CAST(coalesce(sum(json_array_length(data)), 0) AS BIGINT) AS raw_records
  FROM lines GROUP BY 1
), tab AS (
  SELECT ingestion_date, count(*) AS table_rows FROM price_snapshots
  WHERE ingestion_date IS NOT NULL GROUP BY 1
)
SELECT ingestion_date, raw_records, table_rows, table_rows - raw_records AS diff FROM (
  SELECT coalesce(raw.ingestion_date, tab.ingestion_date) AS ingestion_date,
         coalesce(raw_records, 0) AS raw_records, coalesce(table_rows, 0) AS table_rows
  FROM (SELECT * FROM raw WHERE ingestion_date IS NOT NULL) raw
  FULL OUTER JOIN tab ON raw.ingestion_date = tab.ingestion_date)
"""

RECORD_FIELD_INVENTORY_SQL = ELEMENTS_CTE + """
, page_records AS (
  SELECT unnest(json_extract(body, '$[*]')) AS record
  FROM (SELECT DISTINCT run_id, page, body FROM api_pages WHERE json_valid(body) AND json_type(body) = 'ARRAY')
), typed AS (
  SELECT 'page' AS source, e.key AS field, e.type AS t
  FROM page_records, json_each(page_records.record) e WHERE json_type(page_records.record) = 'OBJECT'
  UNION ALL
  SELECT 'raw' AS source, e.key AS field, e.type AS t
  FROM elements, json_each(elements.record) e WHERE json_type(elements.record) = 'OBJECT'
)
SELECT source, field,
       CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS record_count
FROM typed GROUP BY ALL
"""
