"""No load loses or repeats rows: odd raw lines, failing jobs, restarts and reopened tables.

All lines, runs and prices are made up for the test.
"""

import datetime
import functools

import pytest
from pyspark.sql import functions as F

from quotelake.functions.casts import day_from_text
from quotelake.operators import snapshots
from quotelake.operators.envelopes import envelope_summary, quarantine_lines, quote_rows
from quotelake.plans import loading
from quotelake.schemas import PRICE_COLUMNS, PRICE_DDL
from quotelake.sources import table as tables
from quotelake.sources.workspace import scratch_path, unique_name

DAY = datetime.date(2024, 6, 14)
AT = datetime.datetime(2024, 6, 14, 12)


def lines_of(spark, *values, day="2024-06-14"):
    rows = [(f"part-{n}.json", day, v) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, "path string, dt string, value string")


def prices_of(spark, *ids, at=AT, day=DAY, stamp=1):
    rows = [(i, "s", "n", float(stamp), 1.0, 1.0, stamp, at, day) for i in ids]
    return spark.createDataFrame(rows, PRICE_DDL).select(*PRICE_COLUMNS)


def ids_in(df):
    return sorted(r["id"] for r in df.select("id").collect())


@pytest.mark.parametrize("text", ['{"data":[{"id":"a"}]}{"data":[{"id":"b"}]}', '{"data":[{"id":"a"}]},{"data":[]}',
                                  '{"data":[{"id":"a"}]}]', '{"data":[{"id":"a"}]} x',
                                  '{"data":[{"id":"a"}]},{"data":[{"id":"b"}]}]'])
def test_text_after_the_object_sends_a_line_to_quarantine(spark, text):
    lines = lines_of(spark, text)
    assert quote_rows(lines, F.col("dt"), AT).count() == 0
    assert [r["reason"] for r in quarantine_lines(lines, ["path"]).collect()] == ["unparseable"]


def test_the_last_value_of_a_repeated_key_counts(spark):
    lines = lines_of(spark, '{"data":[{"id":"a","id":"b"},{"id":"c"}],"timestamp":1,"timestamp":2}')
    rows = quote_rows(lines, F.col("dt"), AT)
    assert ids_in(rows) == ["b", "c"]
    assert {r["api_timestamp"] for r in rows.collect()} == {2}


def test_a_line_larger_than_a_variant_is_loaded(spark):
    record = F.concat(F.lit('{"id":"a","pad":"'), F.repeat(F.col("id").cast("string"), 1_000_000), F.lit('"},'))
    value = F.concat(F.lit('{"data":['), F.repeat(record, 140), F.lit('{"id":"last"}],"timestamp":1}'))
    lines = spark.range(1).select(F.lit("2024-06-14").alias("dt"), value.alias("value"))
    assert quote_rows(lines, F.col("dt"), AT).groupBy("id").count().orderBy("id").collect() == [("a", 140), ("last", 1)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lines_without_data_have_no_size_in_either_ansi_mode(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = envelope_summary(lines_of(spark, '{"data":null}', '{"data":[1]}', "x"), ["path"]).orderBy("path").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert [(r["is_corrupt"], r["data_size"]) for r in got] == [(False, None), (False, 1), (True, None)]


def test_a_date_text_has_no_line_end(spark):
    got = spark.createDataFrame([("2024-06-14\n",), ("2024-06-14",)], "d string").select(day_from_text(F.col("d")))
    assert [r[0] for r in got.collect()] == [None, DAY]


def test_one_absurd_timestamp_fails_no_report(spark):
    prices = prices_of(spark, "a", stamp=1_718_366_400_000).union(prices_of(spark, "b", stamp=9_000_000_000_000_000_000))
    assert snapshots.backfilled_loads(prices).collect() == []
    assert snapshots.ingestion_lag_stats(prices).first()["load_count"] == 2


def test_a_failed_replacement_leaves_the_day_complete(spark):
    table = loading.new_price_table(spark, prices_of(spark, "a", "b"))
    failing = prices_of(spark, "c").withColumn("name", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        tables.replace_partition(spark, failing, table, DAY)
    assert ids_in(spark.table(table)) == ["a", "b"]
    assert tables.replace_partition(spark, prices_of(spark, "c"), table, DAY) == 1
    tables.append_rows(spark, prices_of(spark, "d"), table)
    assert ids_in(spark.table(table)) == ["c", "d"]
    tables.replace_partition(spark, prices_of(spark, "e").limit(0), table, DAY)
    assert spark.table(table).count() == 0


def test_runs_that_land_between_two_starts_are_loaded_once(spark):
    def landed(*ids):
        runs = [(i, f"part-{i}.json", "2024-06-14", "PENDING") for i in ids]
        return spark.createDataFrame(runs, "run_id long, raw_path string, logical_date string, load_state string")

    lines = lines_of(spark, *[f'{{"data":[{{"id":"r{i}"}}],"timestamp":1}}' for i in range(9)])
    table, state = loading.new_price_table(spark), scratch_path(spark, "pending")
    with pytest.raises(InterruptedError):
        loading.PendingLoads(spark, table, state, chunks=4).run(landed(0, 1, 2, 3, 4), lines, stop_after=1)
    got = loading.PendingLoads(spark, table, state, chunks=3).run(landed(*range(9)), lines)
    assert ids_in(got) == ids_in(spark.table(table)) == [f"r{i}" for i in range(9)]


def test_an_append_of_which_only_some_files_arrived_is_completed(spark):
    rows = prices_of(spark, "a", "b", "b", "c")
    table = loading.new_price_table(spark, prices_of(spark, "a", at=AT - datetime.timedelta(1)))
    tables.append_rows(spark, prices_of(spark, "a", "b"), table)  # the part that arrived
    assert tables.append_missing(spark, rows, table, AT) == 2
    assert tables.append_missing(spark, rows, table, AT) == 0
    assert ids_in(spark.table(table)) == ["a", "a", "b", "b", "c"]


def test_current_prices_can_be_reopened_and_merged_again(spark):
    reopened = functools.partial(loading.CurrentPrices, spark, unique_name("current"), scratch_path(spark, "current"))
    assert reopened().read() is None
    reopened().merge(prices_of(spark, "a", "b", stamp=1))
    reopened().merge(prices_of(spark, "b", stamp=2))
    state = sorted(reopened().read().collect())
    assert [(r["id"], r["price_usd"]) for r in state] == [("a", 1.0), ("b", 2.0)]
    reopened().merge(prices_of(spark, "a", "b", stamp=1))
    assert sorted(reopened().read().collect()) == state
