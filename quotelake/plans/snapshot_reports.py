"""Analyses of the price table, each a function of ``(spark, folder)`` reading the
folder's ``price_snapshots`` table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import lookalikes
from quotelake.operators import snapshots as S
from quotelake.plans.loading import stage
from quotelake.sources.folder import read_table
from quotelake.sources.table import scan_dates

DEFAULT_SCAN_START = "2024-06-10"
DEFAULT_SCAN_END = "2024-06-16"


def prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_snapshots")


def table_scan(spark: SparkSession, folder: str, start: str | None = DEFAULT_SCAN_START,
               end: str | None = DEFAULT_SCAN_END) -> DataFrame:
    """Rows whose ingestion_date lies in ``[start, end]``; the bounds prune partitions."""
    return scan_dates(prices(spark, folder), start, end)


def latest_price_per_coin(spark, folder):
    return S.latest_price_per_coin(prices(spark, folder)).drop("ingestion_time")


def daily_price_summary(spark, folder):
    return S.daily_price_summary(prices(spark, folder))


def price_change_between_loads(spark, folder):
    return S.price_change_between_loads(prices(spark, folder))


def coin_listing_spans(spark, folder):
    return S.coin_listing_spans(prices(spark, folder))


def coin_attribute_history(spark, folder):
    return S.coin_attribute_history(prices(spark, folder))


def symbol_collisions(spark, folder):
    return S.symbol_collisions(prices(spark, folder))


def market_cap_rank_per_load(spark, folder):
    return S.market_cap_rank_per_load(prices(spark, folder))


def coin_directory(spark, folder):
    return S.coin_directory(prices(spark, folder))


def lookalike_coins(spark, folder):
    """Coins whose names are equal or one character apart. The directory is written first, as
    its names are compared in several ways."""
    return lookalikes.lookalike_coins(stage(spark, S.coin_directory(prices(spark, folder)), "coin-directory"))


def partition_row_counts(spark, folder):
    return S.partition_row_counts(prices(spark, folder))


def load_summary(spark, folder):
    return S.load_summary(prices(spark, folder))


def repeated_loads(spark, folder):
    return S.repeated_loads(prices(spark, folder))


def repeated_ids_in_load(spark, folder):
    return S.repeated_ids_in_load(prices(spark, folder))


def backfilled_loads(spark, folder):
    return S.backfilled_loads(prices(spark, folder))


def ingestion_lag_stats(spark, folder):
    return S.ingestion_lag_stats(prices(spark, folder))


def dedup_snapshots(spark, folder):
    return S.dedup_snapshots(prices(spark, folder))


def market_totals_per_load(spark, folder):
    return S.market_totals_per_load(prices(spark, folder))


def approx_distinct_coins_per_day(spark, folder):
    return S.approx_distinct_coins_per_day(prices(spark, folder))


def top_market_cap_per_day(spark, folder, k: int = 10):
    return S.top_market_cap_per_day(prices(spark, folder), k)


def delisted_coins(spark, folder):
    return S.delisted_coins(prices(spark, folder))


def daily_vwap(spark, folder):
    return S.daily_vwap(prices(spark, folder))


def stale_prices(spark, folder, min_points: int = 3):
    return S.stale_prices(prices(spark, folder), min_points)

# ---- the same reports as DuckDB SQL over a ``price_snapshots`` view -----------------
# Written independently of the DataFrame code above; the tests compare the two.

TABLE_SCAN_SQL = """
SELECT * FROM price_snapshots
WHERE ingestion_date BETWEEN DATE '2024-06-10' AND DATE '2024-06-16'
"""

LATEST_PRICE_PER_COIN_SQL = """
SELECT id, symbol, name, price_usd, market_cap, volume_24h, api_timestamp, ingestion_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY api_timestamp DESC, ingestion_time DESC, price_usd DESC NULLS LAST,
             market_cap DESC NULLS LAST, volume_24h DESC NULLS LAST) AS rn
  FROM price_snapshots
  WHERE id IS NOT NULL AND price_usd IS NOT NULL AND api_timestamp IS NOT NULL
) WHERE rn = 1
"""

DAILY_PRICE_SUMMARY_SQL = """
SELECT id, ingestion_date, count(*) AS snapshots,
       arg_min(price_usd, (api_timestamp, ingestion_time, price_usd)) AS first_price,
       arg_max(price_usd, (api_timestamp, ingestion_time, price_usd)) AS last_price,
       min(price_usd) AS min_price, max(price_usd) AS max_price, avg(price_usd) AS avg_price
FROM price_snapshots
WHERE id IS NOT NULL AND ingestion_date IS NOT NULL AND api_timestamp IS NOT NULL AND price_usd IS NOT NULL
GROUP BY id, ingestion_date
"""

PRICE_CHANGE_BETWEEN_LOADS_SQL = """
WITH points AS (
  SELECT id, api_timestamp, max(price_usd) AS price_usd FROM price_snapshots
  WHERE id IS NOT NULL AND api_timestamp IS NOT NULL AND price_usd IS NOT NULL
  GROUP BY id, api_timestamp
), paired AS (
  SELECT id, api_timestamp, price_usd,
         lag(api_timestamp) OVER (PARTITION BY id ORDER BY api_timestamp) AS prev_api_timestamp,
         lag(price_usd) OVER (PARTITION BY id ORDER BY api_timestamp) AS prev_price
  FROM points
)
SELECT *, CASE WHEN prev_price <> 0 THEN price_usd / prev_price - 1 END AS change_ratio FROM paired
"""

COIN_LISTING_SPANS_SQL = """
SELECT id, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       count(DISTINCT ingestion_date) AS days_present,
       count(DISTINCT (ingestion_date, ingestion_time, api_timestamp)) AS loads_present,
       count(*) AS rows
FROM price_snapshots WHERE id IS NOT NULL GROUP BY id
"""

COIN_ATTRIBUTE_HISTORY_SQL = """
WITH ordered AS (
  SELECT DISTINCT id, api_timestamp, ingestion_time, symbol, name FROM price_snapshots
  WHERE id IS NOT NULL AND api_timestamp IS NOT NULL
), marked AS (
  SELECT *, lag(symbol) OVER w IS NOT DISTINCT FROM symbol
            AND lag(name) OVER w IS NOT DISTINCT FROM name
            AND row_number() OVER w > 1 AS same
  FROM ordered
  WINDOW w AS (PARTITION BY id ORDER BY api_timestamp, ingestion_time, symbol NULLS FIRST, name NULLS FIRST)
), starts AS (
  SELECT id, api_timestamp, ingestion_time, symbol, name FROM marked WHERE NOT same
)
SELECT id, api_timestamp AS valid_from, symbol, name,
       lead(api_timestamp) OVER w AS valid_to,
       lead(api_timestamp) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY id ORDER BY api_timestamp, ingestion_time, symbol NULLS FIRST, name NULLS FIRST)
"""

SYMBOL_COLLISIONS_SQL = """
SELECT symbol_key, count(*) AS id_count, list_sort(list(id)) AS ids
FROM (SELECT DISTINCT lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol_key, id
      FROM price_snapshots WHERE id IS NOT NULL AND symbol IS NOT NULL)
GROUP BY symbol_key HAVING count(*) >= 2
"""

MARKET_CAP_RANK_PER_LOAD_SQL = """
SELECT ingestion_date, ingestion_time, api_timestamp, id,
       CAST(row_number() OVER (PARTITION BY ingestion_date, ingestion_time, api_timestamp
                               ORDER BY market_cap DESC, id) AS INTEGER) AS rank,
       market_cap
FROM (SELECT ingestion_date, ingestion_time, api_timestamp, id, max(market_cap) AS market_cap
      FROM price_snapshots WHERE id IS NOT NULL AND market_cap IS NOT NULL
      GROUP BY ALL)
"""

PARTITION_ROW_COUNTS_SQL = """
SELECT ingestion_date, count(*) AS row_count,
       count(DISTINCT (ingestion_time, api_timestamp)) AS load_count,
       count(DISTINCT id) AS coin_count
FROM price_snapshots GROUP BY ingestion_date
"""

LOAD_SUMMARY_SQL = """
SELECT ingestion_date, ingestion_time, api_timestamp, count(*) AS row_count,
       count(DISTINCT id) AS coin_count,
       count(*) FILTER (WHERE price_usd IS NULL) AS null_price_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id_rows
FROM price_snapshots GROUP BY ALL
"""

REPEATED_LOADS_SQL = """
SELECT ingestion_date, api_timestamp, count(DISTINCT ingestion_time) AS load_count,
       min(ingestion_time) AS first_ingestion_time, max(ingestion_time) AS last_ingestion_time,
       count(*) AS row_count
FROM price_snapshots WHERE api_timestamp IS NOT NULL
GROUP BY ingestion_date, api_timestamp HAVING count(DISTINCT ingestion_time) > 1
"""

REPEATED_IDS_IN_LOAD_SQL = """
SELECT ingestion_date, ingestion_time, api_timestamp, id, count(*) AS occurrences,
       count(DISTINCT price_usd) AS distinct_prices, min(price_usd) AS min_price, max(price_usd) AS max_price
FROM price_snapshots WHERE id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

BACKFILLED_LOADS_SQL = """
SELECT ingestion_date, ingestion_time, api_timestamp, api_date,
       CAST(api_date - ingestion_date AS INTEGER) AS lag_days, row_count
FROM (SELECT ingestion_date, ingestion_time, api_timestamp,
             CAST(DATE '1970-01-01' + CAST(floor(api_timestamp / 86400000) AS INTEGER) AS DATE) AS api_date,
             count(*) AS row_count
      FROM price_snapshots WHERE ingestion_date IS NOT NULL AND api_timestamp IS NOT NULL
      GROUP BY ingestion_date, ingestion_time, api_timestamp)
WHERE api_date <> ingestion_date
"""

INGESTION_LAG_STATS_SQL = """
SELECT ingestion_date, count(*) AS load_count, min(lag) AS min_lag_s,
       quantile_cont(lag, 0.5) AS median_lag_s, max(lag) AS max_lag_s
FROM (SELECT DISTINCT ingestion_date, ingestion_time, api_timestamp,
             (epoch_us(ingestion_time) - api_timestamp * 1000) / 1e6 AS lag
      FROM price_snapshots WHERE ingestion_date IS NOT NULL AND api_timestamp IS NOT NULL)
GROUP BY ingestion_date
"""

DEDUP_SNAPSHOTS_SQL = """
SELECT id, symbol, name, price_usd, market_cap, volume_24h, api_timestamp, ingestion_time, ingestion_date
FROM (SELECT *, min(ingestion_time) OVER (PARTITION BY ingestion_date, api_timestamp) AS first_time
      FROM price_snapshots)
WHERE api_timestamp IS NULL OR ingestion_time = first_time
"""

MARKET_TOTALS_PER_LOAD_SQL = """
SELECT ingestion_date, ingestion_time, api_timestamp,
       sum(market_cap) AS total_market_cap, sum(volume_24h) AS total_volume,
       CASE WHEN sum(market_cap) <> 0 THEN max(market_cap) / sum(market_cap) END AS top_share
FROM price_snapshots GROUP BY ALL
"""

TOP_MARKET_CAP_PER_DAY_SQL = """
SELECT ingestion_date, rank, id, market_cap FROM (
  SELECT ingestion_date, id, market_cap,
         CAST(row_number() OVER (PARTITION BY ingestion_date ORDER BY market_cap DESC, id) AS INTEGER) AS rank
  FROM (SELECT ingestion_date, id, max(market_cap) AS market_cap FROM price_snapshots
        WHERE ingestion_date IS NOT NULL AND id IS NOT NULL AND market_cap IS NOT NULL
        GROUP BY ingestion_date, id))
WHERE rank <= 10
"""

DELISTED_COINS_SQL = """
WITH present AS (
  SELECT DISTINCT ingestion_date, api_timestamp, ingestion_time, id FROM price_snapshots
  WHERE ingestion_date IS NOT NULL AND api_timestamp IS NOT NULL AND ingestion_time IS NOT NULL
), loads AS (
  SELECT ingestion_date, api_timestamp, ingestion_time, count(id) AS coins,
         row_number() OVER (ORDER BY ingestion_date, api_timestamp, ingestion_time) AS n
  FROM present GROUP BY ingestion_date, api_timestamp, ingestion_time
), numbered AS (
  SELECT p.*, n FROM present p JOIN loads USING (ingestion_date, api_timestamp, ingestion_time) WHERE id IS NOT NULL
)
SELECT a.ingestion_date, a.api_timestamp, a.ingestion_time, a.id, b.ingestion_date AS next_ingestion_date,
       b.api_timestamp AS next_api_timestamp, b.ingestion_time AS next_ingestion_time,
       b.coins AS next_coin_count, a.n < l.last AS seen_again
FROM numbered a JOIN loads b ON b.n = a.n + 1
JOIN (SELECT id, max(n) AS last FROM numbered GROUP BY id) l ON l.id = a.id
WHERE NOT EXISTS (SELECT 1 FROM numbered c WHERE c.id = a.id AND c.n = a.n + 1)
"""

DAILY_VWAP_SQL = """
SELECT id, ingestion_date, count(*) AS snapshots, sum(volume_24h) AS total_volume,
       sum(price_usd * volume_24h) / sum(volume_24h) AS vwap
FROM price_snapshots
WHERE id IS NOT NULL AND ingestion_date IS NOT NULL AND price_usd IS NOT NULL AND volume_24h > 0
GROUP BY id, ingestion_date
"""

STALE_PRICES_SQL = """
WITH points AS (
  SELECT id, api_timestamp, max(price_usd) AS price_usd FROM price_snapshots
  WHERE id IS NOT NULL AND api_timestamp IS NOT NULL AND price_usd IS NOT NULL
  GROUP BY id, api_timestamp
), flagged AS (
  SELECT *, CASE WHEN lag(price_usd) OVER (PARTITION BY id ORDER BY api_timestamp) = price_usd
                 THEN 0 ELSE 1 END AS starts
  FROM points
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY api_timestamp ROWS UNBOUNDED PRECEDING) AS run_no
  FROM flagged
)
SELECT id, min(price_usd) AS price_usd, min(api_timestamp) AS first_api_timestamp,
       max(api_timestamp) AS last_api_timestamp, count(*) AS points
FROM numbered GROUP BY id, run_no HAVING count(*) >= 3
"""
