"""Realised gains: matching every sale of coins with the oldest purchases still held.

The units that an account buys are numbered in the order of purchase. Sales use them up in
that order, so a sale's units are a range of numbers, and what they cost is the difference of
the running cost at both ends. Both the ranges and the running costs come from running sums.
An account's history grows without bound, so sums run within pieces of it, and what one
piece hands on to the next is one row.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.casts import utc_date_from_millis
from quotelake.operators.as_of import last_before, price_as_of
from quotelake.operators.snapshots import price_points
from quotelake.plans.loading import stage

ACCOUNT = ["user_id", "id"]
#: The running sums of an account are taken within periods of 30 days.
PERIOD_MS = 30 * 86_400_000
#: Trades of an account whose purchases are sorted as one piece.
PIECE_ROWS = 1_000_000


def _running(trades: DataFrame) -> DataFrame:
    """``trades`` with sums over the account's trades of the same period so far, and ``low``, the
    least of bought minus sold units; ``low_before`` leaves the trade itself out."""
    period = Window.partitionBy(*ACCOUNT, "period").orderBy("traded_at", "is_sale", "event_id", "units")
    so_far = period.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bought = F.when(F.col("is_sale"), 0).otherwise(F.col("units"))
    sums = trades.withColumn("period", F.floor(F.unix_millis("traded_at") / PERIOD_MS)).withColumns({
        "bought": F.sum(bought).over(so_far), "sold": F.sum(F.col("units") - bought).over(so_far),
        "cost": F.sum(bought * F.col("price_usd")).over(so_far)})
    balance = F.col("bought") - F.col("sold")
    return sums.withColumns({"low": F.min(balance).over(so_far),
                             "low_before": F.min(balance).over(period.rowsBetween(Window.unboundedPreceding, -1))})


def _opening(running: DataFrame) -> DataFrame:
    """Per account and period: the sums of all earlier periods, the least balance in them (0 at
    most), and the account's number of trades and units bought in all."""
    periods = running.groupBy(*ACCOUNT, "period").agg(
        *[F.max(c).alias(c) for c in ("bought", "sold", "cost")], F.min("low").alias("low"), F.count(F.lit(1)).alias("n"))
    account = Window.partitionBy(*ACCOUNT)
    earlier = account.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    sums = periods.select(*ACCOUNT, "period", "low", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_0") for c in ("bought", "sold", "cost")],
        F.sum("n").over(account).alias("n_trades"), F.sum("bought").over(account).alias("all_bought"))
    lowest = F.min(F.col("bought_0") - F.col("sold_0") + F.col("low")).over(earlier)
    return sums.withColumn("low_0", F.least(F.lit(0), lowest)).drop("low")


def realised_gains(trades: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Every sale with covered_units, the units it finds of those bought earlier and not sold
    yet, with proceeds_usd at the sale's price and cost_usd at their purchase.

    ``trades`` has user_id, id (the coin), event_id, traded_at, is_sale, units (whole, above 0)
    and price_usd, none of them null. An account is a user's trades of one coin, in the order of
    traded_at, purchases before sales, then event_id and units. Repeated rows are trades of
    their own. A sale of more than is held is covered in part, or not at all."""
    running = stage(trades.sparkSession, _running(trades).withColumn("trade", F.monotonically_increasing_id()), "account-trades")
    # Purchases and both ends of sales are read from it.
    rows = stage(trades.sparkSession, running.join(_opening(running), [*ACCOUNT, "period"]), "opened-trades")
    opening = F.col("bought_0") - F.col("sold_0")
    # Units sold without being held, up to and before each trade.
    short, short_before = (-F.least("low_0", opening + F.col(c)) for c in ("low", "low_before"))
    covered = F.col("units") - short + short_before
    piece = lambda at: F.floor(at / (F.col("all_bought") + 1) * F.ceil(F.col("n_trades") / piece_rows)).alias("span")

    start = F.col("bought_0") + F.col("bought") - F.col("units")
    paid = F.col("cost_0") + F.col("cost") - F.col("units") * F.col("price_usd")
    purchases = rows.where(~F.col("is_sale")).select(
        *ACCOUNT, piece(start), start.alias("at"), F.struct(start.alias("start"), paid.alias("paid"), "price_usd").alias("point"))
    sales = rows.where("is_sale").select(*ACCOUNT, "event_id", "traded_at", "units", "trade", "price_usd", "all_bought", "n_trades",
                                         covered.alias("covered_units"), (F.col("sold_0") + F.col("sold") - short).alias("used"))
    ends = sales.where("covered_units > 0").select("*", F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), (F.col("used") - F.col("covered_units")).alias("at")),
        F.struct(F.lit(1).alias("sign"), F.col("used").alias("at")))).alias("end"))
    ends = ends.select(*ACCOUNT, piece(F.col("end.at")), F.col("end.at").alias("at"),
                       F.struct("trade", "end.sign", "end.at").alias("row"))
    cost_at = F.col("point.paid") + (F.col("row.at") - F.col("point.start")) * F.col("point.price_usd")
    costs = last_before(ends, purchases, ACCOUNT).groupBy("row.trade").agg(F.sum(F.col("row.sign") * cost_at).alias("cost_usd"))
    return sales.join(costs, "trade", "left").select(
        *ACCOUNT, "event_id", "traded_at", "units", "covered_units",
        (F.col("covered_units") * F.col("price_usd")).alias("proceeds_usd"), F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"))


def gains_of_trades(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """``realised_gains`` of trades without a price: each takes its coin's last quote before it.
    Trades without such a quote are left out."""
    return realised_gains(price_as_of(trades, prices).where("price_usd IS NOT NULL"))


def _until(keys: list[str], last_day: datetime.date) -> Column:
    """The day before the next row of the same keys, or ``last_day``."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return F.coalesce(F.date_sub(following, 1), F.lit(last_day))


def _months(first: Column, until: Column) -> Column:
    """The first day of each month that has days from ``first`` to ``until``; none if there are no days."""
    return F.explode(F.when(first <= until, F.sequence(F.trunc(first, "MM"), until, F.expr("INTERVAL 1 MONTH")))).alias("month")


def closing_prices(prices: DataFrame, first_day: datetime.date, last_day: datetime.date) -> DataFrame:
    """(id, day, price_usd): each coin's last price when a UTC day ends, however old it is."""
    points = price_points(prices, utc_date_from_millis(F.col("api_timestamp"))).withColumnRenamed("span", "day")
    last = points.where(F.col("day") <= F.lit(last_day)).groupBy("id", "day").agg(
        F.max(F.struct("api_timestamp", "price_usd")).alias("quote"))
    first, until = F.greatest("day", F.lit(first_day)), _until(["id"], last_day)
    days = last.select("id", "quote.price_usd", first.alias("first"), until.alias("until")).where("first <= until")
    return days.select("id", F.explode(F.sequence("first", "until")).alias("day"), "price_usd")


def portfolio_value(trades: DataFrame, prices: DataFrame, last_day: datetime.date) -> DataFrame:
    """(user_id, day, coins_held, value_usd, cost_usd) for each user and UTC day from their first
    trade to ``last_day``: what their coins are worth when the day ends, and what they cost.

    ``trades`` are those of ``gains_of_trades``; later ones don't count."""
    day = utc_date_from_millis(F.unix_millis("traded_at")).alias("day")
    priced = price_as_of(trades, prices).where("price_usd IS NOT NULL").where(day <= F.lit(last_day))
    priced = stage(trades.sparkSession, priced, "priced-trades")
    first_day = priced.select(F.min(day)).first()[0] or last_day
    bought = priced.where(~F.col("is_sale")).select(*ACCOUNT, day, "units", (F.col("units") * F.col("price_usd")).alias("cost"))
    used = realised_gains(priced).select(*ACCOUNT, day, -F.col("covered_units"), -F.col("cost_usd"))
    changes = bought.union(used).groupBy(*ACCOUNT, "day").agg(F.sum("units").alias("units"), F.sum("cost").alias("cost"))
    # One row per account and day with trades from here.
    so_far = Window.partitionBy(*ACCOUNT).orderBy("day")
    held = changes.select(*ACCOUNT, F.sum("units").over(so_far).alias("units"), F.sum("cost").over(so_far).alias("cost"),
                          F.col("day").alias("first"), _until(ACCOUNT, last_day).alias("until")).where("units > 0 AND user_id IS NOT NULL")
    # What is held is dealt out by month, and spread over the days only then.
    month = F.trunc("day", "MM").alias("month")
    closing = closing_prices(prices, first_day, last_day).select("*", month)
    worth = held.select("*", _months(F.col("first"), F.col("until"))).join(closing, ["id", "month"]).where(
        "day BETWEEN first AND until").select("user_id", "month", "day", "cost", (F.col("units") * F.col("price_usd")).alias("value"))
    users = priced.groupBy("user_id").agg(F.min(day).alias("first"))
    months = users.select("*", _months(F.col("first"), F.lit(last_day))).repartition("user_id", "month")
    days = months.select("user_id", "month", F.explode(F.sequence(
        F.greatest("first", "month"), F.least(F.last_day("month"), F.lit(last_day)))).alias("day"))
    # A user's days of one month stay together, so days and what is held on them meet without another shuffle.
    both = worth.repartition("user_id", "month").unionByName(days, allowMissingColumns=True)
    zero = F.lit(0.0)
    return both.groupBy("user_id", "month", "day").agg(
        F.count("value").alias("coins_held"), F.coalesce(F.sum("value"), zero).alias("value_usd"),
        F.coalesce(F.sum("cost"), zero).alias("cost_usd")).drop("month")
