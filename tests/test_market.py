"""Market index, betas and as-of prices: against DuckDB SQL and plain loops. Prices and trades
of the small tables are made up for the tests."""

import datetime
import math
import random
import re

import pytest

from compare import assert_same_rows, duck
from quotelake.operators import market
from quotelake.operators.as_of import price_as_of, priced_trades
from quotelake.plans import market_reports as M

DAY_MS = 86_400_000
PRICES = "id string, api_timestamp long, price_usd double, market_cap double"


def test_market_index_matches_sql(spark, folder):
    assert assert_same_rows(M.market_index(spark, folder), folder, M.MARKET_INDEX_SQL, digits=8) > 0


def test_coin_market_beta_matches_sql(spark, folder):
    got = M.coin_market_beta(spark, folder).collect()
    want = {r[0]: r[1:] for r in duck(folder, M.COIN_MARKET_BETA_SQL)[1]}
    assert {r["id"] for r in got} == set(want)
    for r in got:
        for a, b in zip(r[1:], want[r["id"]]):
            assert a is b is None or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9), (r, want[r["id"]])


def test_coins_that_come_and_go_do_not_move_the_index(spark):
    """Days 0, 1 and 3 have quotes. ``new`` enters on day 1 and ``old`` leaves after it."""
    quotes = [("a", 0, 10.0, 100.0), ("old", 0, 1.0, 300.0), ("a", 1, 20.0, 200.0), ("old", 1, 1.0, 300.0),
              ("new", 1, 5.0, 9e9), ("a", 3, 10.0, 100.0), ("new", 3, 5.0, 9e9), ("bad", 3, -1.0, 5.0), ("bad", 3, math.nan, 5.0)]
    prices = spark.createDataFrame([(i, d * DAY_MS + 5, p, c) for i, d, p, c in quotes * 2], PRICES)
    returns = market.daily_returns(market.daily_quotes(prices))
    levels = [tuple(r)[1:] for r in market.index_levels(returns).orderBy("day").collect()]
    assert levels[0] == (0, None, 1000.0)
    assert levels[1] == (2, pytest.approx(0.25), pytest.approx(1250.0))
    assert levels[2][0] == 2 and levels[2][1] == pytest.approx((100 + 9e9) / (200 + 9e9) - 1, abs=1e-12)
    betas = {r["id"]: r for r in market.coin_betas(returns, market.index_levels(returns)).collect()}
    assert set(betas) == {"a"} and betas["a"]["return_days"] == 2


def test_constant_prices_have_no_volatility(spark):
    prices = spark.createDataFrame([("a", d * DAY_MS, 0.1, 7.0) for d in range(5)], PRICES)
    returns = market.daily_returns(market.daily_quotes(prices))
    row = market.coin_betas(returns, market.index_levels(returns)).first()
    assert tuple(row) == ("a", 4, 0.0, None, None)


def test_trades_take_the_last_quote_before_them(spark):
    chance = random.Random(5)
    start = datetime.datetime(2024, 1, 1)
    quotes = [(chance.choice("abc"), chance.randrange(0, 9 * DAY_MS, 3_600_000), chance.choice([None, 1.0, 2.0, 3.0])) for _ in range(150)]
    trades = [(n, chance.choice(["a", "b", "c", "z", None]), chance.choice([None, chance.randrange(0, 12 * DAY_MS, 1_800_000)]) if n % 9 == 0
               else chance.randrange(0, 12 * DAY_MS, 1_800_000)) for n in range(300)]
    trades += trades[:20]
    offset = int(start.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
    prices = spark.createDataFrame([(i, offset + t, p, 1.0) for i, t, p in quotes], PRICES)
    rows = spark.createDataFrame([(n, i, None if t is None else start + datetime.timedelta(milliseconds=t), 6.0) for n, i, t in trades],
                                 "n long, id string, traded_at timestamp_ntz, value double")

    def last_quote(coin, at):
        found = [(t, p) for i, t, p in quotes if i == coin and p is not None and at is not None and t <= at]
        return (max(found)[0] + offset, max(found)[1]) if found else (None, None)

    want = sorted((n, *last_quote(i, t)) for n, i, t in trades)
    for span in (DAY_MS, 3_600_000):
        got = price_as_of(rows, prices, span_ms=span)
        assert got.columns == ["n", "id", "traded_at", "value", "api_timestamp", "price_usd"]
        assert sorted((r["n"], r["api_timestamp"], r["price_usd"]) for r in got.collect()) == want
    assert {r["units"] for r in priced_trades(rows, prices).collect()} == {None, 2.0, 3.0, 6.0}


def test_quotes_are_sorted_where_they_are_dealt_out(spark, plan_of):
    prices = spark.createDataFrame([("a", 0, 2.0, 1.0)], PRICES)
    trades = spark.createDataFrame([("a", datetime.datetime(2024, 1, 1))], "id string, traded_at timestamp")
    plan = plan_of(price_as_of(trades, prices))
    # No exchange between the sort by time and the quotes and trades put together.
    assert re.search(r"Sort \[id#\d+ .* at#.*\n\W*Union", plan)
