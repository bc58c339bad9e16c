"""The market as a whole: a chained index of all coins, and how each coin moves with it.

Everything rests on one quote per coin and UTC day. The price table is read once for these, and
what follows is as large as the number of coins times days, not of loads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.casts import utc_date_from_millis

BASE_LEVEL = 1000.0


def _positive(name: str) -> Column:
    value = F.col(name)
    return (value > 0) & (value < float("inf"))  # NaN compares as greater


def daily_quotes(prices: DataFrame) -> DataFrame:
    """(id, day, price_usd, market_cap): the last quote of each coin and UTC day, by the instant
    it was fetched; ties go to the greater price, then market cap. Quotes whose price or
    market cap isn't a finite number above 0 don't count, nor do instants outside years 1 to 9999."""
    quotes = prices.where(F.col("id").isNotNull() & _positive("price_usd") & _positive("market_cap")).select(
        "id", utc_date_from_millis(F.col("api_timestamp")).alias("day"),
        F.struct("api_timestamp", "price_usd", "market_cap").alias("quote")).where("day IS NOT NULL")
    return quotes.groupBy("id", "day").agg(F.max("quote").alias("quote")).select(
        "id", "day", "quote.price_usd", "quote.market_cap")


def daily_returns(quotes: DataFrame) -> DataFrame:
    """(id, day, price_usd, market_cap, coin_return, weight) of all daily quotes.

    The previous day is the latest earlier one on which any coin has a quote. coin_return and
    weight, the market cap before, are NULL unless the coin has a quote on that day too."""
    # One row per calendar day with quotes.
    numbered = quotes.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    coin = Window.partitionBy("id").orderBy("number")
    follows = F.lag("number").over(coin) == F.col("number") - 1
    return quotes.join(numbered, "day").select(
        "id", "day", "price_usd", "market_cap",
        F.when(follows, F.col("price_usd") / F.lag("price_usd").over(coin) - 1).alias("coin_return"),
        F.when(follows, F.lag("market_cap").over(coin)).alias("weight"))


def index_levels(returns: DataFrame) -> DataFrame:
    """(day, common_coins, day_return, index_level) from ``daily_returns``.

    Each day's return is that of the coins quoted on it and on the previous day, weighted by
    their market caps before, so coins that come or go don't move the index. A day without such
    coins leaves it unchanged. The first day has no return."""
    days = returns.groupBy("day").agg(
        F.count("weight").alias("common_coins"),
        (F.sum(F.col("weight") * (1 + F.col("coin_return"))) / F.sum("weight") - 1).alias("day_return"))
    # One row per calendar day with quotes.
    by_day = Window.orderBy("day")
    first = F.lag("day").over(by_day).isNull()
    days = days.withColumn("day_return", F.when(~first, F.coalesce("day_return", F.lit(0.0))))
    factor = F.when(F.col("day_return").isNull(), BASE_LEVEL).otherwise(1 + F.col("day_return"))
    level = F.product(factor).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("day", "common_coins", "day_return", level.alias("index_level"))


def coin_betas(returns: DataFrame, levels: DataFrame) -> DataFrame:
    """Per coin with at least two returns: return_days, volatility (their standard deviation),
    and beta and correlation with the index on the same days. beta is NULL if the index doesn't
    vary on them, and correlation also if the coin doesn't."""
    both = returns.where("coin_return IS NOT NULL").join(levels.select("day", "day_return"), "day")
    varies = lambda c: F.min(c) != F.max(c)
    return both.groupBy("id").agg(
        F.count(F.lit(1)).alias("return_days"),
        F.when(varies("coin_return"), F.stddev_samp("coin_return")).otherwise(0.0).alias("volatility"),
        F.when(varies("day_return"), F.covar_samp("coin_return", "day_return") / F.var_samp("day_return")).alias("beta"),
        F.when(varies("day_return") & varies("coin_return"), F.covar_samp("coin_return", "day_return")
               / (F.stddev_samp("coin_return") * F.stddev_samp("day_return"))).alias("correlation"),
    ).where("return_days >= 2")
