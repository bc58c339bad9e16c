"""Load and landing jobs against independent DuckDB SQL.

The jobs stamp rows with the instant they run, which SQL cannot know, so those
comparisons leave ingestion_time out and check it on its own: one non-NULL instant
per job.
"""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from quotelake.plans import jobs as J
from quotelake.plans import loading
from quotelake.plans import run_reports as R
from quotelake.plans.page_reports import QUARANTINE_BAD_PAGES_SQL
from quotelake.plans.raw_reports import QUARANTINE_CORRUPT_ENVELOPES_SQL
from quotelake.sources import raw_zone
from quotelake.sources.workspace import scratch_path

STAMPED = [
    (J.ingest_snapshot, J.INGEST_SNAPSHOT_SQL),
    (J.backfill_raw_zone, J.BACKFILL_RAW_ZONE_SQL),
    (J.load_landed_runs, J.LOAD_LANDED_RUNS_SQL),
    (J.pages_to_table, J.PAGES_TO_TABLE_SQL),
]

EXACT = [
    (J.stamp_ingestion_time, J.STAMP_INGESTION_TIME_SQL),
    (J.raw_landing, J.RAW_LANDING_SQL),
    (J.merge_current_prices, J.MERGE_CURRENT_PRICES_SQL),
    (R.epoch_millis, R.EPOCH_MILLIS_SQL),
    (R.run_argument_faults, R.RUN_ARGUMENT_FAULTS_SQL),
]


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def job_folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job, sql", STAMPED, ids=[c[0].__name__ for c in STAMPED])
def test_loaded_rows_match_sql(spark, job_folder, job, sql):
    rows = job(spark, job_folder)
    assert_same_rows(rows.drop("ingestion_time"), job_folder, sql)
    stamps = rows.agg(F.count(F.lit(1)).alias("n"), F.count("ingestion_time").alias("stamped"),
                      F.countDistinct("ingestion_time").alias("instants")).first()
    assert stamps["stamped"] == stamps["n"]
    assert stamps["instants"] == (1 if stamps["n"] else 0)


@pytest.mark.parametrize("job, sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_job_matches_sql(spark, job_folder, job, sql):
    assert_same_rows(job(spark, job_folder), job_folder, sql)


def test_fetch_and_land_reports_each_run_and_its_day_folder(spark, job_folder):
    got = J.fetch_and_land(spark, job_folder)
    assert_same_rows(got.drop("raw_path"), job_folder, J.FETCH_AND_LAND_SQL)
    for r in got.collect():
        assert r["raw_path"].endswith(f"/dt={r['execution_date']}")


def test_quarantined_lines_are_set_apart_and_the_others_loaded(spark, job_folder):
    table = loading.new_price_table(spark)
    assert_same_rows(J.load_with_quarantine(spark, job_folder, table), job_folder, QUARANTINE_CORRUPT_ENVELOPES_SQL)
    assert_same_rows(spark.table(table).drop("ingestion_time"), job_folder, J.BACKFILL_RAW_ZONE_SQL)
    log = spark.table(f"{table}_written_per_date")
    assert_same_rows(log.drop("ingestion_time"), job_folder,
                     f"SELECT ingestion_date, count(*) AS rows_written FROM ({J.BACKFILL_RAW_ZONE_SQL}) GROUP BY 1")


def test_pages_are_split_into_kept_and_dropped(spark, job_folder):
    pages = spark.read.parquet(os.path.join(job_folder, "api_pages.parquet"))
    kept, dropped = J.split_pages(spark, pages, scratch_path(spark, "split"))
    assert_same_rows(dropped.select("run_id", "dt", "page", "status", "reason"), job_folder, QUARANTINE_BAD_PAGES_SQL)
    assert kept.exceptAll(pages).isEmpty()
    assert kept.count() + dropped.count() == pages.select("run_id", "page").distinct().count()


def test_loads_report_rows_per_run_and_read_what_was_landed(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = []
    new_table = loading.new_price_table
    monkeypatch.setattr(loading, "new_price_table", lambda s: tables.append(new_table(s)) or tables[-1])
    for job, sql in [(J.load_landed_runs, J.LOAD_LANDED_RUNS_SQL), (J.pages_to_table, J.PAGES_TO_TABLE_SQL)]:
        job(spark, folder)
        log = spark.table(f"{tables[-1]}_written_per_run").drop("ingestion_time")
        assert_same_rows(log, folder, f"SELECT run_id, count(*) AS rows_written FROM ({sql}) GROUP BY 1")
    # Without landed files, the last run of each day has nothing to load.
    whole = spark.table(tables[-1]).count()
    monkeypatch.setattr(raw_zone, "read_lines", lambda s, root: s.createDataFrame(
        [], "path string, line_no int, dt string, value string"))
    assert J.pages_to_table(spark, folder).count() < whole


def test_landing_twice_gives_the_same_raw_zone(spark, job_folder):
    root = scratch_path(spark, "raw-twice")
    first = {tuple(r) for r in J.raw_landing(spark, job_folder, root).collect()}
    second = {tuple(r) for r in J.raw_landing(spark, job_folder, root).collect()}
    assert first == second
    _, want = duck(job_folder, J.RAW_LANDING_SQL)
    assert first == set(want)


def test_date_text_wins_over_the_folder_and_bad_dates_read_as_null(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    short = J.ingest_snapshot(spark, folder, date_text="2024-6-14")
    assert {r[0] for r in short.select("ingestion_date").distinct().collect()} == {datetime.date(2024, 6, 14)}
    impossible = J.ingest_snapshot(spark, folder, date_text="2024-02-30")
    assert impossible.count() == short.count() > 0
    assert impossible.where(F.col("ingestion_date").isNotNull()).count() == 0


def test_given_load_instant_is_used(spark, job_folder):
    at = datetime.datetime(2024, 12, 31, 23, 59, 58, 123456)
    got = J.stamp_ingestion_time(spark, job_folder, at).first()
    assert got["stamped"] == got["row_count"] and got["instants"] == (1 if got["row_count"] else 0)
    rows = J.backfill_raw_zone(spark, job_folder, at)
    assert {r[0] for r in rows.select("ingestion_time").distinct().collect()} <= {at}


def test_hot_day_is_written_by_several_tasks(spark):
    """Every raw line filed under one day: the backfill still spreads that day over
    several writers (files), and every row arrives once."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lines = spark.read.parquet(os.path.join(folder, "raw_envelopes.parquet"))
    # Many input tasks, as a large raw zone has; a skewed partition is split along them.
    hot = lines.crossJoin(spark.range(4)).drop("id").withColumn("dt", F.lit("2024-06-14")).repartition(16)
    _, base = duck(folder, "SELECT count(*) FROM (" + J.BACKFILL_RAW_ZONE_SQL + ")")
    table = loading.new_price_table(spark)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "256k")
    try:
        loading.backfill(spark, hot, table)
    finally:
        spark.conf.set(key, old)
    day = spark.table(table).where(F.col("ingestion_date") == F.lit("2024-06-14").cast("date"))
    assert day.count() == spark.table(table).count() == 4 * base[0][0]
    files = day.select(F.input_file_name()).distinct().count()
    assert files > 1
