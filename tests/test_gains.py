"""Sales matched with the oldest purchases, against a queue for each account. All trades are
made up for the test."""

import bisect
import collections
import datetime
import random

import pytest

from quotelake.plans.gains import closing_prices, portfolio_value, realised_gains

TRADES = "user_id long, id string, event_id long, traded_at timestamp, is_sale boolean, units long, price_usd double"


def with_queues(trades):
    held, found = collections.defaultdict(collections.deque), []
    for user, coin, event, at, is_sale, units, price in sorted(trades, key=lambda t: (t[3], t[4], t[2], t[5])):
        queue, left, cost = held[user, coin], units, 0.0
        if not is_sale:
            queue.append([units, price])
            continue
        while left and queue:
            taken = min(left, queue[0][0])
            cost += taken * queue[0][1]
            left -= taken
            queue[0][0] -= taken
            if not queue[0][0]:
                queue.popleft()
        found.append((user, coin, event, at, units, units - left, (units - left) * price, cost))
    return sorted(found)


@pytest.mark.parametrize("piece_rows", [1_000_000, 7])
def test_sales_match_queues_of_purchases(spark, piece_rows):
    chance = random.Random(9)
    start = datetime.datetime(2024, 1, 1)
    trades = [(chance.choice([1, 1, 1, 2]), chance.choice("ab"), n % 350, start + datetime.timedelta(days=chance.randrange(200)),
               chance.random() < 0.5, chance.choice([1, 5, 5, 40, 10 ** 9]) if n % 40 == 0 else chance.randrange(1, 30),
               chance.choice([0.25, 2.0, 3.5])) for n in range(400)]
    trades += [t for t in trades[:30]] + [(3, "a", 1, start, True, 5, 1.0)]
    # Equal times of an account have one price, as they have in a price table.
    price = {}
    trades = [(*t[:6], price.setdefault((t[1], t[3]), t[6])) for t in trades]
    got = sorted(map(tuple, realised_gains(spark.createDataFrame(trades, TRADES), piece_rows).collect()))
    want = with_queues(trades)
    assert [g[:6] for g in got] == [w[:6] for w in want]
    assert [g[6:] for g in got] == [pytest.approx(w[6:], rel=1e-9, abs=1e-6) for w in want]
    assert realised_gains(spark.createDataFrame([], TRADES)).count() == 0


def day_by_day(trades, quotes, last_day):
    """Every user's coins at the end of each day, from the units and costs that sales leave."""
    one, found = datetime.timedelta(days=1), []
    changes = collections.defaultdict(list)
    trades = [t for t in trades if t[3].date() <= last_day]
    for user, coin, _, at, is_sale, units, price in trades:
        if not is_sale:
            changes[user, at.date()].append((coin, units, units * price))
    for user, coin, _, at, _, covered, _, cost in with_queues(trades):
        changes[user, at.date()].append((coin, -covered, -cost))
    series = collections.defaultdict(list)
    for coin, at, price in sorted(quotes):
        series[coin].append((at, price))
    for user in {t[0] for t in trades}:
        day, held = min(t[3].date() for t in trades if t[0] == user), collections.defaultdict(lambda: [0, 0.0])
        while day <= last_day:
            for coin, units, cost in changes.get((user, day), ()):
                held[coin][0] += units
                held[coin][1] += cost
            ends = datetime.datetime.combine(day + one, datetime.time())
            own = [(units, cost, series[c][bisect.bisect_left(series[c], (ends,)) - 1][1]) for c, (units, cost) in held.items() if units]
            found.append((user, day, len(own), sum(u * p for u, _, p in own), sum(c for _, c, _ in own)))
            day += one
    return sorted(found)


def test_portfolios_match_a_walk_through_all_days(spark):
    chance = random.Random(2)
    start = datetime.datetime(2024, 1, 1)
    at = lambda hours: start + datetime.timedelta(hours=chance.randrange(hours))
    quotes = [(c, start - datetime.timedelta(days=9), 1.5) for c in "ab"] + [
        (c, t, chance.choice([0.5, 2.0, 7.0])) for c in "ab" for t in {at(900) for _ in range(25)}]
    trades = [(chance.randrange(4), chance.choice("ab"), n, at(1200), chance.random() < 0.5, chance.randrange(1, 9)) for n in range(60)]
    last = lambda coin, t: max(q[1:] for q in quotes if q[0] == coin and q[1] <= t)[1]
    millis = lambda t: int(t.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
    prices = spark.createDataFrame([(c, millis(t), p) for c, t, p in quotes], "id string, api_timestamp long, price_usd double")
    rows = spark.createDataFrame([(u, c, n, t.replace(tzinfo=datetime.timezone.utc), s, k) for u, c, n, t, s, k in trades],
                                 TRADES.rpartition(",")[0])
    end = datetime.date(2024, 2, 15)
    want = day_by_day([(*t, last(t[1], t[3])) for t in trades], quotes, end)
    got = sorted(map(tuple, portfolio_value(rows, prices, end).collect()))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3:] for g in got] == [pytest.approx(w[3:], rel=1e-9, abs=1e-9) for w in want]


def test_trades_without_a_user_are_worth_nothing(spark):
    at = datetime.datetime(2024, 1, 30, 12, tzinfo=datetime.timezone.utc)
    trades = spark.createDataFrame([(None, "a", 1, at, False, 5), (1, "a", 2, at, False, 5)], TRADES.rpartition(",")[0])
    prices = spark.createDataFrame([("a", 0, 2.0)], "id string, api_timestamp long, price_usd double")
    days = [datetime.date(2024, 1, 30), datetime.date(2024, 1, 31), datetime.date(2024, 2, 1)]
    got = {tuple(r) for r in portfolio_value(trades, prices, days[-1]).collect()}
    assert got == {(1, d, 1, 10.0, 10.0) for d in days} | {(None, d, 0, 0.0, 0.0) for d in days}


def test_closing_prices_deal_quotes_out_once(spark, plan_of):
    prices = spark.createDataFrame([("a", 0, 2.0)], "id string, api_timestamp long, price_usd double")
    plan = plan_of(closing_prices(prices, datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)))
    # By coin and day, and then one row of each day by coin.
    assert plan.count("Exchange hashpartitioning") == 2
