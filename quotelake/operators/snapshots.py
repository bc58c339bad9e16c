"""Analyses of the price table.

A *load* is one write: rows equal in ingestion_date, ingestion_time and api_timestamp
(NULLs equal, as GROUP BY compares them). Every analysis aggregates before it ranks or
orders, so windows run over one row per coin and load, or per coin and day, never
over raw rows; per-day aggregates combine partially on the map side, so a hot day is
no single-task bottleneck.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.casts import utc_date_from_millis
from quotelake.functions.text import search_key, symbol_key
from quotelake.schemas import LOAD_KEY, PRICE_COLUMNS

_DAY = "ingestion_date"
_DAY_MS = 86_400_000
_LAG_RANGE_S = 3600


def with_previous(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each row with ``previous``, a struct of ``columns`` of the same coin's row before it
    (NULL for its first), and ``span``, its day. ``columns`` give the order and start with
    api_timestamp.

    A coin's rows grow with the loads, so a window holds one coin and day. The first row of
    a day takes the last row of the coin's day before, from a table of one row per coin and day.
    """
    row = F.struct(*columns)
    w = Window.partitionBy("id", "span").orderBy(*columns)
    spanned = rows.withColumn("span", F.floor(F.col("api_timestamp") / _DAY_MS)).select(
        "*", F.lag(row).over(w).alias("__inside"), F.lead(row).over(w).isNull().alias("__last"))
    before = F.lag("__row").over(Window.partitionBy("id").orderBy("span"))
    carried = spanned.where("__last").select("id", "span", row.alias("__row")).select("id", "span", before.alias("__carried"))
    return (spanned.join(carried, ["id", "span"])
            .withColumn("previous", F.coalesce("__inside", "__carried")).drop("__inside", "__last", "__carried"))


def price_points(prices: DataFrame, span: Column | None = None) -> DataFrame:
    """One price per coin and fetch instant: the greatest of its rows at that instant.

    With ``span``, made from api_timestamp, the points have it as a column and are dealt out by
    coin and span, so grouping or sorting them by both takes no other shuffle."""
    known = prices.where(F.col("id").isNotNull() & F.col("api_timestamp").isNotNull()
                         & F.col("price_usd").isNotNull())
    if span is None:
        return known.groupBy("id", "api_timestamp").agg(F.max("price_usd").alias("price_usd"))
    dealt = known.select("id", span.alias("span"), "api_timestamp", "price_usd").repartition("id", "span")
    # Structs are compared in sorted order. That takes less memory here than a hash table of all
    # points, and the order serves later groupings by coin and span.
    greatest = F.max(F.struct("price_usd"))["price_usd"]
    return dealt.groupBy("id", "span", "api_timestamp").agg(greatest.alias("price_usd"))


def newest_first_key():
    """Order of "newer" rows of a coin: api_timestamp, then ingestion_time, then price,
    market cap and volume; as a struct, NULL fields compare lowest."""
    return F.struct("api_timestamp", "ingestion_time", "price_usd", "market_cap", "volume_24h")


def latest_price_per_coin(prices: DataFrame) -> DataFrame:
    """Per id, its newest priced row (greatest api_timestamp, then ingestion_time, then
    price, market cap and volume)."""
    priced = prices.where(F.col("id").isNotNull() & F.col("price_usd").isNotNull()
                          & F.col("api_timestamp").isNotNull())
    order_key = newest_first_key()
    row = F.struct(*[c for c in PRICE_COLUMNS])
    best = priced.groupBy("id").agg(F.max_by(row, order_key).alias("r"))
    return best.select("r.id", "r.symbol", "r.name", "r.price_usd", "r.market_cap", "r.volume_24h",
                       "r.api_timestamp", "r.ingestion_time", "r.ingestion_date")


def daily_price_summary(prices: DataFrame) -> DataFrame:
    rows = prices.where(F.col("id").isNotNull() & F.col(_DAY).isNotNull()
                        & F.col("api_timestamp").isNotNull() & F.col("price_usd").isNotNull())
    order = F.struct("api_timestamp", "ingestion_time", "price_usd")
    return rows.groupBy("id", _DAY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("price_usd", order).alias("first_price"),
        F.max_by("price_usd", order).alias("last_price"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        F.avg("price_usd").alias("avg_price"),
    )


def price_change_between_loads(prices: DataFrame) -> DataFrame:
    out = with_previous(price_points(prices), ["api_timestamp", "price_usd"]).select(
        "id", "api_timestamp", "price_usd", F.col("previous.api_timestamp").alias("prev_api_timestamp"),
        F.col("previous.price_usd").alias("prev_price"))
    ratio = F.when(F.col("prev_price").isNotNull() & (F.col("prev_price") != 0),
                   F.col("price_usd") / F.col("prev_price") - 1)
    return out.withColumn("change_ratio", ratio)


def coin_listing_spans(prices: DataFrame) -> DataFrame:
    per_load = (prices.where(F.col("id").isNotNull())
                .groupBy("id", *LOAD_KEY).agg(F.count(F.lit(1)).alias("n")))
    return per_load.groupBy("id").agg(
        F.min(_DAY).alias("first_date"),
        F.max(_DAY).alias("last_date"),
        F.countDistinct(_DAY).alias("days_present"),
        F.count(F.lit(1)).alias("loads_present"),
        F.sum("n").alias("rows"),
    )


def coin_attribute_history(prices: DataFrame) -> DataFrame:
    """Validity periods of each coin's (symbol, name): runs of equal values in time order."""
    order = ["api_timestamp", "ingestion_time", "symbol", "name"]
    rows = (prices.where(F.col("id").isNotNull() & F.col("api_timestamp").isNotNull())
            .select("id", *order))
    same = (F.col("previous").isNotNull() & F.col("previous.symbol").eqNullSafe(F.col("symbol"))
            & F.col("previous.name").eqNullSafe(F.col("name")))
    runs = with_previous(rows, order).where(~same)
    # Only the changes are left, which are few for any coin.
    w2 = Window.partitionBy("id").orderBy(*order)
    nxt = F.lead("api_timestamp").over(w2)
    return runs.select("id", F.col("api_timestamp").alias("valid_from"), "symbol", "name",
                       nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


def symbol_collisions(prices: DataFrame) -> DataFrame:
    pairs = (prices.where(F.col("id").isNotNull() & F.col("symbol").isNotNull())
             .select(symbol_key(F.col("symbol")).alias("symbol_key"), "id").distinct())
    g = pairs.groupBy("symbol_key").agg(F.count(F.lit(1)).alias("id_count"),
                                        F.array_sort(F.collect_list("id")).alias("ids"))
    return g.where(F.col("id_count") >= 2)


def market_cap_rank_per_load(prices: DataFrame) -> DataFrame:
    best = (prices.where(F.col("id").isNotNull() & F.col("market_cap").isNotNull())
            .groupBy(*LOAD_KEY, "id").agg(F.max("market_cap").alias("market_cap")))
    w = Window.partitionBy(*LOAD_KEY).orderBy(F.col("market_cap").desc(), F.col("id"))
    return best.select(*LOAD_KEY, "id", F.row_number().over(w).alias("rank"), "market_cap")


def top_market_cap_per_day(prices: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` largest coins by their largest market cap that day. The rank
    filter lets Spark keep only ``k`` rows per day before the final shuffle."""
    best = (prices.where(F.col(_DAY).isNotNull() & F.col("id").isNotNull() & F.col("market_cap").isNotNull())
            .groupBy(_DAY, "id").agg(F.max("market_cap").alias("market_cap")))
    w = Window.partitionBy(_DAY).orderBy(F.col("market_cap").desc(), F.col("id"))
    ranked = best.select(_DAY, F.row_number().over(w).alias("rank"), "id", "market_cap")
    return ranked.where(F.col("rank") <= k)


def coin_directory(prices: DataFrame) -> DataFrame:
    """One row per coin with its newest symbol and name and case-, space- and
    Unicode-insensitive search keys. Normalisation runs once per coin, after the
    newest row has been picked."""
    order = F.struct("api_timestamp", "ingestion_time", "symbol", "name")
    latest = (prices.where(F.col("id").isNotNull())
              .groupBy("id").agg(F.max_by(F.struct("symbol", "name"), order).alias("r")))
    return latest.select("id", "r.symbol", "r.name",
                         search_key(F.col("r.symbol")).alias("symbol_key"),
                         search_key(F.col("r.name")).alias("name_key"))


def partition_row_counts(prices: DataFrame) -> DataFrame:
    loads = (prices.groupBy(*LOAD_KEY).agg(F.count(F.lit(1)).alias("n")).groupBy(_DAY)
             .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("load_count")))
    coins = (prices.select(F.col(_DAY).alias("__day"), "id").distinct().groupBy("__day")
             .agg(F.count("id").alias("coin_count")))
    return loads.join(coins, F.col(_DAY).eqNullSafe(F.col("__day"))).drop("__day")


def load_summary(prices: DataFrame) -> DataFrame:
    return prices.groupBy(*LOAD_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("id").alias("coin_count"),
        F.count_if(F.col("price_usd").isNull()).alias("null_price_rows"),
        F.count_if(F.col("id").isNull()).alias("null_id_rows"),
    )


def repeated_loads(prices: DataFrame) -> DataFrame:
    g = (prices.where(F.col("api_timestamp").isNotNull())
         .groupBy(_DAY, "api_timestamp").agg(
             F.countDistinct("ingestion_time").alias("load_count"),
             F.min("ingestion_time").alias("first_ingestion_time"),
             F.max("ingestion_time").alias("last_ingestion_time"),
             F.count(F.lit(1)).alias("row_count")))
    return g.where(F.col("load_count") > 1)


def repeated_ids_in_load(prices: DataFrame) -> DataFrame:
    g = (prices.where(F.col("id").isNotNull()).groupBy(*LOAD_KEY, "id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("price_usd").alias("distinct_prices"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price")))
    return g.where(F.col("occurrences") > 1)


def backfilled_loads(prices: DataFrame) -> DataFrame:
    loads = (prices.where(F.col(_DAY).isNotNull() & F.col("api_timestamp").isNotNull())
             .groupBy(*LOAD_KEY).agg(F.count(F.lit(1)).alias("row_count")))
    api_date = utc_date_from_millis(F.col("api_timestamp"))
    out = loads.select(*LOAD_KEY, api_date.alias("api_date"), "row_count")
    out = out.where(F.col("api_date") != F.col(_DAY))
    return out.select(*LOAD_KEY, "api_date",
                      F.datediff("api_date", _DAY).cast("int").alias("lag_days"), "row_count")


def ingestion_lag_stats(prices: DataFrame) -> DataFrame:
    loads = (prices.where(F.col(_DAY).isNotNull() & F.col("api_timestamp").isNotNull())
             .select(*LOAD_KEY).distinct())
    # As doubles, which are exact for real instants and don't overflow for absurd ones.
    lag = (F.unix_micros("ingestion_time").cast("double") - F.col("api_timestamp").cast("double") * 1000) / F.lit(1e6)
    # A day may hold very many loads. Counts per range of lags tell which ranges hold the
    # middle ranks, and only those ranges are put in order.
    lags = loads.select(_DAY, lag.alias("lag")).withColumn("range", F.floor(F.col("lag") / _LAG_RANGE_S))
    ranges = lags.groupBy(_DAY, "range").agg(
        F.count(F.lit(1)).alias("n"), F.min("lag").alias("least"), F.max("lag").alias("most"))
    days = ranges.groupBy(_DAY).agg(F.sum("n").alias("load_count"), F.min("least").alias("min_lag_s"),
                                    F.max("most").alias("max_lag_s"))
    upto = Window.partitionBy(_DAY).orderBy("range")
    low, high = F.floor((F.col("load_count") + 1) / 2), F.floor(F.col("load_count") / 2) + 1
    middle = (ranges.select(_DAY, "range", "n", (F.sum("n").over(upto) - F.col("n")).alias("before"))
              .join(days.select(_DAY, "load_count"), _DAY)
              .where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)))
    rank = F.col("before") + F.row_number().over(Window.partitionBy(_DAY, "range").orderBy("lag"))
    medians = (lags.join(middle, [_DAY, "range"]).withColumn("rank", rank)
               .where((F.col("rank") == low) | (F.col("rank") == high))
               .groupBy(_DAY).agg(F.avg("lag").alias("median_lag_s")))
    return days.join(medians, _DAY).select(_DAY, "load_count", "min_lag_s", "median_lag_s", "max_lag_s")


def dedup_snapshots(prices: DataFrame) -> DataFrame:
    """Keep each snapshot's first load: per (ingestion_date, api_timestamp) only rows with
    the least ingestion_time; rows with NULL api_timestamp all stay."""
    first = F.col("__first")
    repeated = (prices.where(F.col("api_timestamp").isNotNull())
                .groupBy(F.col(_DAY).alias("__day"), F.col("api_timestamp").alias("__api"))
                .agg(F.min("ingestion_time").alias("__first"), F.max("ingestion_time").alias("__latest"),
                     F.count_if(F.col("ingestion_time").isNull()).alias("__unstamped"))
                .where((first != F.col("__latest")) | (F.col("__unstamped") > 0)))
    later = F.coalesce(F.col("ingestion_time") != first, F.lit(True))
    return prices.join(repeated, F.col(_DAY).eqNullSafe(F.col("__day"))
                       & (F.col("api_timestamp") == F.col("__api")) & later, "left_anti").select(*PRICE_COLUMNS)


def market_totals_per_load(prices: DataFrame) -> DataFrame:
    g = prices.groupBy(*LOAD_KEY).agg(
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("volume_24h").alias("total_volume"),
        F.max("market_cap").alias("top"))
    share = F.when(F.col("total_market_cap").isNotNull() & (F.col("total_market_cap") != 0),
                   F.col("top") / F.col("total_market_cap"))
    return g.select(*LOAD_KEY, "total_market_cap", "total_volume", share.alias("top_share"))


def approx_distinct_coins_per_day(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ids per day (relative standard error ``rsd``)."""
    return (prices.where(F.col(_DAY).isNotNull()).groupBy(_DAY)
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_coins")))


def delisted_coins(prices: DataFrame) -> DataFrame:
    """Coins of a load that the next load lacks, with that load, its number of coins (low if
    its pages were cut short) and whether the coin is seen again (if not, it was delisted).

    Loads are ordered by date, fetch instant and load instant; those with a NULL in any are
    left out. They are put in order within a date and hour. The last load of an hour takes
    the first of the following one, from a table of one row per date and hour.
    """
    key = [_DAY, "api_timestamp", "ingestion_time"]
    present = prices.dropna(subset=key).select(*key, "id").distinct()
    loads = (present.groupBy(*key).agg(F.count("id").alias("coins"))
             .withColumn("hour", F.floor(F.col("api_timestamp") / 3_600_000)))
    load = F.struct(*key, "coins")
    within = Window.partitionBy(_DAY, "hour").orderBy("api_timestamp", "ingestion_time")
    ordered = loads.select("*", F.lead(load).over(within).alias("__inside"),
                           (F.row_number().over(within) == 1).alias("__first"))
    hours = ordered.where("__first").select(_DAY, "hour", load.alias("__load")).select(
        _DAY, "hour", F.lead("__load").over(Window.orderBy(_DAY, "hour")).alias("__after"))
    following = (ordered.join(hours, [_DAY, "hour"]).select(*key, F.coalesce("__inside", "__after").alias("next"))
                 .where("next IS NOT NULL"))
    due = present.where(F.col("id").isNotNull()).join(following, key).select(
        *key, "id", *[F.col(f"next.{c}").alias(f"next_{c}") for c in key], F.col("next.coins").alias("next_coin_count"))
    there = present.select(F.col("id"), *[F.col(c).alias(f"next_{c}") for c in key])
    gone = due.join(there, ["id", *[f"next_{c}" for c in key]], "left_anti")
    last = present.groupBy("id").agg(F.max(F.struct(*key)).alias("__last"))
    return gone.join(last, "id").select(
        *key, "id", *[f"next_{c}" for c in key], "next_coin_count", (F.col("__last") > F.struct(*key)).alias("seen_again"))


def daily_vwap(prices: DataFrame) -> DataFrame:
    """Per coin and ingestion date, the mean price weighted by 24-hour volume, over rows
    with a price and a positive volume, with the number of such rows and their volume."""
    rows = prices.where(F.col("id").isNotNull() & F.col(_DAY).isNotNull() & F.col("price_usd").isNotNull()
                        & F.col("volume_24h").isNotNull() & (F.col("volume_24h") > 0))
    g = rows.groupBy("id", _DAY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("volume_24h").alias("total_volume"),
        F.sum(F.col("price_usd") * F.col("volume_24h")).alias("__weighted"))
    return g.select("id", _DAY, "snapshots", "total_volume",
                    (F.col("__weighted") / F.col("total_volume")).alias("vwap"))


def stale_prices(prices: DataFrame, min_points: int = 3) -> DataFrame:
    """Runs of at least ``min_points`` consecutive fetch instants of a coin with the same
    price: a coin whose quote stops moving while its instants advance.

    A coin's price at an instant is the greatest price of its rows at that instant, as
    in the load-to-load price change; repeated loads of one instant count once. Runs are
    numbered within a coin's day, counting on from the runs that its earlier days started.
    """
    same = F.coalesce(F.col("previous.price_usd") == F.col("price_usd"), F.lit(False))
    points = (with_previous(price_points(prices), ["api_timestamp", "price_usd"])
              .withColumn("__starts", F.when(same, 0).otherwise(1)))
    w = Window.partitionBy("id", "span").orderBy("api_timestamp")
    earlier = Window.partitionBy("id").orderBy("span")
    days = (points.groupBy("id", "span").agg(F.sum("__starts").alias("__n"))
            .select("id", "span", (F.sum("__n").over(earlier) - F.col("__n")).alias("__earlier")))
    runs = (points.withColumn("__within", F.sum("__starts").over(w)).join(days, ["id", "span"])
            .withColumn("__run", F.col("__earlier") + F.col("__within")))
    g = runs.groupBy("id", "__run").agg(
        F.min("price_usd").alias("price_usd"),
        F.min("api_timestamp").alias("first_api_timestamp"),
        F.max("api_timestamp").alias("last_api_timestamp"),
        F.count(F.lit(1)).alias("points"))
    return g.where(F.col("points") >= min_points).drop("__run")
