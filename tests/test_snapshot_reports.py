"""Price-table analyses against independent DuckDB SQL, on a scale folder and the odd folder."""

import pytest

from compare import assert_same_rows, duck
from quotelake.plans import snapshot_reports as R

CASES = [
    (R.table_scan, R.TABLE_SCAN_SQL),
    (R.latest_price_per_coin, R.LATEST_PRICE_PER_COIN_SQL),
    (R.daily_price_summary, R.DAILY_PRICE_SUMMARY_SQL),
    (R.price_change_between_loads, R.PRICE_CHANGE_BETWEEN_LOADS_SQL),
    (R.coin_listing_spans, R.COIN_LISTING_SPANS_SQL),
    (R.coin_attribute_history, R.COIN_ATTRIBUTE_HISTORY_SQL),
    (R.symbol_collisions, R.SYMBOL_COLLISIONS_SQL),
    (R.market_cap_rank_per_load, R.MARKET_CAP_RANK_PER_LOAD_SQL),
    (R.partition_row_counts, R.PARTITION_ROW_COUNTS_SQL),
    (R.load_summary, R.LOAD_SUMMARY_SQL),
    (R.repeated_loads, R.REPEATED_LOADS_SQL),
    (R.repeated_ids_in_load, R.REPEATED_IDS_IN_LOAD_SQL),
    (R.backfilled_loads, R.BACKFILLED_LOADS_SQL),
    (R.ingestion_lag_stats, R.INGESTION_LAG_STATS_SQL),
    (R.dedup_snapshots, R.DEDUP_SNAPSHOTS_SQL),
    (R.market_totals_per_load, R.MARKET_TOTALS_PER_LOAD_SQL),
    (R.top_market_cap_per_day, R.TOP_MARKET_CAP_PER_DAY_SQL),
    (R.daily_vwap, R.DAILY_VWAP_SQL),
    (R.stale_prices, R.STALE_PRICES_SQL),
    (R.delisted_coins, R.DELISTED_COINS_SQL),
]


@pytest.mark.parametrize("report, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    assert_same_rows(report(spark, folder), folder, sql)


def test_approx_distinct_within_five_percent(spark, folder):
    got = {r["ingestion_date"]: r["approx_coins"] for r in R.approx_distinct_coins_per_day(spark, folder).collect()}
    _, exact = duck(folder, "SELECT ingestion_date, count(DISTINCT id) FROM price_snapshots "
                            "WHERE ingestion_date IS NOT NULL GROUP BY 1")
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_coin_directory_keys_fold_case_space_and_unicode_form(spark):
    from quotelake.operators.snapshots import coin_directory
    # Made-up coins: one name in composed and one in combining-accent form, odd spacing and case.
    rows = [
        ("a", "ABC ", "Café  Coin", 1.0, 1.0, 1.0, 10, None, None),
        ("b", " abc", "café\tcoin", 1.0, 1.0, 1.0, 10, None, None),
        ("c", None, None, 1.0, 1.0, 1.0, 10, None, None),
    ]
    from quotelake.schemas import PRICE_SCHEMA
    out = {r["id"]: r for r in coin_directory(spark.createDataFrame(rows, PRICE_SCHEMA)).collect()}
    assert out["a"]["name_key"] == out["b"]["name_key"] == "café coin"
    assert out["a"]["symbol_key"] == out["b"]["symbol_key"] == "abc"
    assert out["c"]["name_key"] is None and out["c"]["symbol_key"] is None


def test_stale_prices_on_hand_made_points(spark):
    """Made-up quotes: coin a holds 2.0 over three instants (one loaded twice, one with
    a NULL price row beside it), moves to 3.0, then returns to 2.0 for two instants."""
    import datetime
    t = datetime.datetime(2024, 1, 1)
    rows = [("a", 2.0, 1), ("a", 2.0, 2), ("a", 2.0, 2), ("a", None, 3), ("a", 2.0, 3),
            ("a", 3.0, 4), ("a", 2.0, 5), ("a", 2.0, 6), ("b", 1.0, 1), (None, 1.0, 2)]
    df = spark.createDataFrame(
        [(i, i, i, p, None, None, ts, t, datetime.date(2024, 1, 1)) for i, p, ts in rows],
        "id string, symbol string, name string, price_usd double, market_cap double, volume_24h double, "
        "api_timestamp bigint, ingestion_time timestamp, ingestion_date date")
    from quotelake.operators.snapshots import stale_prices
    got = [tuple(r) for r in stale_prices(df).collect()]
    assert got == [("a", 2.0, 1, 3, 3)]
    assert sorted(tuple(r) for r in stale_prices(df, 2).collect()) == [("a", 2.0, 1, 3, 3), ("a", 2.0, 5, 6, 2)]
    # The same with two days between instants: runs go on from day to day.
    days = 2 * 86_400_000
    apart = stale_prices(df.withColumn("api_timestamp", df["api_timestamp"] * days), 2)
    assert sorted(tuple(r) for r in apart.collect()) == [("a", 2.0, days, 3 * days, 3), ("a", 2.0, 5 * days, 6 * days, 2)]
