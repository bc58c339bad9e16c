"""Reports on the market as a whole, each with the same query as DuckDB SQL."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import market
from quotelake.plans.loading import stage
from quotelake.sources.folder import read_table


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily level of an index of all coins, weighted by market cap."""
    quotes = market.daily_quotes(read_table(spark, folder, "price_snapshots"))
    return market.index_levels(market.daily_returns(stage(spark, quotes, "daily-quotes")))


def coin_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility of every coin, and its beta and correlation with the index."""
    quotes = market.daily_quotes(read_table(spark, folder, "price_snapshots"))
    returns = stage(spark, market.daily_returns(stage(spark, quotes, "daily-quotes")), "daily-returns")
    return market.coin_betas(returns, market.index_levels(returns))


# ---- the same reports as DuckDB SQL over a ``price_snapshots`` view -------------------
# Written independently of the DataFrame code above; the tests compare the two.

_INDEX_CTE = """
WITH RECURSIVE quotes AS (
  SELECT id, CAST(make_timestamp(api_timestamp * 1000) AS DATE) AS day, price_usd, market_cap
  FROM price_snapshots
  WHERE id IS NOT NULL AND api_timestamp BETWEEN -62135596800000 AND 253402300799999
    AND price_usd > 0 AND market_cap > 0 AND isfinite(price_usd) AND isfinite(market_cap)
  QUALIFY row_number() OVER (PARTITION BY id, api_timestamp // 86400000
                             ORDER BY api_timestamp DESC, price_usd DESC, market_cap DESC) = 1
), days AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS before, row_number() OVER (ORDER BY day) AS n
  FROM (SELECT DISTINCT day FROM quotes)
), pairs AS (
  SELECT q.id, q.day, q.price_usd / p.price_usd - 1 AS coin_return, p.market_cap AS weight
  FROM quotes q JOIN days d ON d.day = q.day JOIN quotes p ON p.id = q.id AND p.day = d.before
), moves AS (
  SELECT d.day, d.n, count(p.id) AS common_coins,
         CASE WHEN d.n > 1 THEN coalesce(sum(weight * (1 + coin_return)) / sum(weight) - 1, 0) END AS day_return
  FROM days d LEFT JOIN pairs p ON p.day = d.day GROUP BY d.day, d.n
), levels AS (
  SELECT n, CAST(1000 AS DOUBLE) AS index_level FROM moves WHERE n = 1
  UNION ALL
  SELECT m.n, l.index_level * (1 + m.day_return) FROM levels l JOIN moves m ON m.n = l.n + 1
)
"""

MARKET_INDEX_SQL = _INDEX_CTE + """
SELECT day, common_coins, day_return, index_level FROM moves JOIN levels USING (n)
"""

COIN_MARKET_BETA_SQL = _INDEX_CTE + """
SELECT id, count(*) AS return_days, stddev_samp(coin_return) AS volatility,
       CASE WHEN min(day_return) < max(day_return) THEN covar_samp(coin_return, day_return) / var_samp(day_return) END AS beta,
       CASE WHEN min(day_return) < max(day_return) AND min(coin_return) < max(coin_return)
            THEN corr(coin_return, day_return) END AS correlation
FROM pairs JOIN moves USING (day) GROUP BY id HAVING count(*) >= 2
"""
