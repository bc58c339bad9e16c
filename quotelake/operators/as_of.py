"""The last quote before an instant: joining trades, or anything else with a coin and an
instant, to the price table.

Quotes and trades are sorted together by time, and each trade takes the last quote before it.
Sorting is done within one coin and day, because a coin's history grows without bound. A quote
that is still the last when a day begins is put at the start of that day, so no day needs
another one's rows, and no trade is compared with a range of quotes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.casts import epoch_millis
from quotelake.operators.snapshots import price_points

DAY_MS = 86_400_000


def last_before(rows: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """(row, point): each of ``rows`` with the last of the ``points`` of its keys at or before it.

    ``rows`` has the keys, ``span``, ``at`` and ``row``, and ``points`` the keys, ``span``, ``at``
    and ``point``, a struct that grows with ``at``. ``span`` numbers the pieces that are
    sorted on their own, in the order of ``at``. None of these is null."""
    nothing = F.lit(None).cast(points.schema["point"].dataType)
    # Points, the only rows that can be many more than ``rows``, are dealt out once for all steps.
    points, rows = (df.repartition(*keys, "span") for df in (points, rows))
    # One row per key and span from here, however many points it has.
    last = points.groupBy(*keys, "span").agg(F.max(F.struct("at", "point"))["point"].alias("point"))
    asked = rows.select(*keys, "span").distinct().select("*", nothing.alias("point"), F.lit(True).alias("asked"))
    spans = last.repartition(*keys).unionByName(asked.repartition(*keys), allowMissingColumns=True)
    earlier = Window.partitionBy(*keys).orderBy("span").rangeBetween(Window.unboundedPreceding, -1)
    # Only spans with rows need what came before them.
    carried = spans.withColumn("point", F.last("point", ignorenulls=True).over(earlier)).where(
        "asked AND point IS NOT NULL").drop("asked").repartition(*keys, "span")

    merged = points.unionByName(carried, allowMissingColumns=True).unionByName(rows, allowMissingColumns=True)
    # NULL, the point carried into the span, comes first, and a point before rows of its instant.
    so_far = (Window.partitionBy(*keys, "span").orderBy("at", F.col("row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return merged.select("row", F.last("point", ignorenulls=True).over(so_far).alias("point")).where("row IS NOT NULL")


def price_as_of(trades: DataFrame, prices: DataFrame, at: str = "traded_at", span_ms: int = DAY_MS) -> DataFrame:
    """Every row of ``trades`` with ``api_timestamp`` and ``price_usd`` of its coin's last quote
    fetched at or before the instant in column ``at`` (TIMESTAMP, or UTC wall-clock time).

    ``trades`` has the coin in ``id``; all its columns stay, but for ones named like the two new
    ones. Of several prices fetched at one instant the greatest counts. Trades without a coin,
    an instant or an earlier quote get NULLs. Repeated trades stay. ``span_ms`` is the time that
    is sorted as one piece; with more than some millions of trades a coin and day, take less."""
    is_ntz = dict(trades.dtypes)[at] == "timestamp_ntz"
    span = F.floor(F.col("at") / span_ms).alias("span")
    rows = trades.select(F.struct(*[c for c in trades.columns if c not in ("api_timestamp", "price_usd")]).alias("row"),
                         F.col("id").cast("string").alias("id"), epoch_millis(F.col(at), is_ntz).alias("at"))
    points = price_points(prices, F.floor(F.col("api_timestamp") / span_ms)).select(
        "id", "span", F.col("api_timestamp").alias("at"), F.struct("api_timestamp", "price_usd").alias("point"))
    known = F.col("id").isNotNull() & F.col("at").isNotNull()
    priced = last_before(rows.where(known).select("*", span), points, ["id"])
    rest = rows.where(~known).select("row", F.lit(None).cast(points.schema["point"].dataType).alias("point"))
    return priced.union(rest).select("row.*", "point.*")


def priced_trades(trades: DataFrame, prices: DataFrame, at: str = "traded_at", value: str = "value") -> DataFrame:
    """``price_as_of`` with ``units``: how much of the coin a trade of that USD value is; NULL
    without a value or a price other than 0."""
    units = F.when(F.col("price_usd") != 0, F.col(value) / F.col("price_usd"))
    return price_as_of(trades, prices, at).withColumn("units", units)
